import math

import numpy as np
import pytest

from orbitloom.llm import projections
from orbitloom.llm.embedding_duplicates import find_embedding_groups
from orbitloom.llm.projections import CollisionSearch
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import assert_rows, create_df, table_to_rows


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.standard_normal(vectors.shape)
    orthogonal = normalize_vectors(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "vec_id BIGINT, embedding ARRAY<DOUBLE>")
    )


def deduplicate_brute_force(vectors):
    adjacency = (
        normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9
    ) & ~np.eye(len(vectors), dtype=bool)
    roots = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (node, int(adjacency[node].sum()), root, node == root)
        for node, root in roots.items()
    ]


def test_collisions_count_projections_within_window():
    query_vectors, candidate_vectors = np.split(
        normalize_vectors(np.random.default_rng(0).standard_normal((300, 16))), [44]
    )
    search = CollisionSearch.calibrate(300, 0.9, 0.99, 1024, 48, seed=0)
    distances = np.abs(
        search.positions(query_vectors)[:, None] - search.positions(candidate_vectors)
    )
    assert np.array_equal(
        search.collisions(query_vectors, candidate_vectors),
        (distances <= search.window).sum(axis=2),
    )


@pytest.mark.parametrize("corpus_size", [1_000, 1_000_000, 1_000_000_000])
def test_recall_at_threshold_matches_calibration_across_corpus_sizes(corpus_size):
    rng, hits = np.random.default_rng(1), []
    for seed in range(8):
        search = CollisionSearch.calibrate(corpus_size, 0.9, 0.95, 1024, 48, seed)
        left = normalize_vectors(rng.standard_normal((250, 64)))
        right = make_vectors_at_cosine(left, 0.9, rng)
        is_candidate = search.collisions(left, right) >= search.min_collisions
        hits.append(
            is_candidate.diagonal()
            & (search.cells(left) == search.cells(right)).any(axis=1)
        )
        assert is_candidate.sum() - is_candidate.trace() < 0.001 * is_candidate.size
    assert 0.94 <= np.mean(hits) < 1


def test_recall_against_brute_force_with_the_default_settings(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_vectors(rng.standard_normal((1200, 64)))
    vectors = np.vstack(
        [
            base_vectors,
            make_vectors_at_cosine(base_vectors[:600], 0.9001, rng),
            3 * make_vectors_at_cosine(base_vectors[600:], 0.8999, rng),
        ]
    )
    actual_degrees = {
        row[0]: row[1]
        for row in table_to_rows(
            find_embedding_groups(
                make_embeddings_df(spark, enumerate(vectors.tolist()))
            )
        )
    }
    expected_degrees = {row[0]: row[1] for row in deduplicate_brute_force(vectors)}
    assert all(
        actual_degrees[node] <= degree for node, degree in expected_degrees.items()
    )
    assert sum(actual_degrees.values()) >= 0.98 * sum(expected_degrees.values()) > 0


def generate_clustered_vectors():
    rng = np.random.default_rng(3)
    random_vectors = normalize_vectors(rng.standard_normal((60, 32)))
    cluster = make_vectors_at_cosine(
        np.repeat(random_vectors[:1], 70, axis=0), 0.95, rng
    )
    return rng.permutation(
        np.vstack([random_vectors, cluster, np.repeat(cluster[:2], 25, axis=0)])
    )


@pytest.mark.parametrize("region_bytes", [6_000, 20_000])
def test_skewed_region_is_split_without_dropping_or_duplicating_edges(
    shuffling, region_bytes
):
    vectors = generate_clustered_vectors()
    embeddings_df = make_embeddings_df(shuffling, enumerate(vectors.tolist()))
    actual_df = find_embedding_groups(
        embeddings_df, recall=1 - 1e-6, cell_vectors=12, region_bytes=region_bytes
    )
    assert_rows(actual_df, deduplicate_brute_force(vectors))


def test_each_edge_is_emitted_once_across_sweeps_rounds_and_tiles(monkeypatch):
    monkeypatch.setattr(projections, "_TILE_VECTORS", 40)
    vectors, edges = generate_clustered_vectors(), []
    search = CollisionSearch.calibrate(len(vectors), 0.9, 1 - 1e-6, 12, 48, seed=0)
    assert search.rounds_per_sweep > 1
    first_chunk, second_chunk = np.split(np.arange(len(vectors)), [70])
    for sweep in range(search.sweeps):
        for chunks in (
            (first_chunk, None),
            (second_chunk, None),
            (first_chunk, second_chunk),
        ):
            edges += [
                sorted(pair)
                for tile in search.links(vectors, sweep, *chunks)
                for pair in np.transpose(tile)
            ]
    assert (
        sorted(edges)
        == np.argwhere(
            np.triu(normalize_vectors(vectors) @ normalize_vectors(vectors).T >= 0.9, 1)
        ).tolist()
    )


def test_vector_region_is_constant_across_rounds_of_a_sweep():
    search = CollisionSearch.calibrate(100_000_000, 0.9, 0.995, 512, 48, seed=0)
    cells = search.cells(np.random.default_rng(4).standard_normal((50, 64)))
    regions = (cells % (1 << search.region_bits)).reshape(
        50, search.sweeps, search.rounds_per_sweep
    )
    assert (regions == regions[:, :, :1]).all() and search.sweeps < 30


def test_handles_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        (1, [1e300, 1e300]),
        (2, [1e-310, 1e-310]),
        (3, [1.0, 1.0, 0.0]),
        (4, [1.0, 1.0, -0.0]),
        (5, [-1.0, -1.0]),
    ]
    rows += [
        (1, [1e300, 1e300]),
        (5, None),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    expected = [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 1, 3, True),
        (4, 1, 3, False),
        (None, 0, None, True),
    ]
    assert_rows(
        find_embedding_groups(make_embeddings_df(spark, rows)),
        expected + [(n, 0, n, True) for n in (5, *range(10, 22))],
    )
