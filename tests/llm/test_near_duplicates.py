from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from orbitloom.llm.arrays import GOLDEN_GAMMA, lengths_to_bounds, mix64
from orbitloom.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from orbitloom.llm.superminhash import compute_signatures
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_prose,
    find_connected_components,
    split_words,
)
from tests.support import assert_rows


def shingle_set(text):
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def deduplicate_brute_force(texts, threshold_percent):
    shingles = dict(enumerate(map(shingle_set, texts)))
    pairs = (
        (a, b)
        for a, b in combinations(shingles, 2)
        if not shingles[a].isdisjoint(shingles[b])
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in find_connected_components(shingles, edges).items()
    ]


def compute_signature_without_early_stopping(elements, size):
    signature = [2**64 - 1] * size
    for element in elements:
        slots = list(range(size))
        for rank, random_bits in enumerate(
            mix64(
                element + GOLDEN_GAMMA * np.arange(1, size + 1, dtype=np.uint64)
            ).tolist()
        ):
            swap_index = rank + ((random_bits & 0xFFFFFFFF) * (size - rank) >> 32)
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                signature[slots[rank]], (rank << 32) + (random_bits >> 32)
            )
    return signature


def test_early_stopping_does_not_change_signatures():
    bounds = lengths_to_bounds([1, 0, 2, 17, 400])
    elements = np.random.default_rng(0).integers(0, 2**64, bounds[-1], np.uint64)
    expected = [
        compute_signature_without_early_stopping(set_elements, 24)
        for set_elements in np.split(elements, bounds[1:-1])
    ]
    assert compute_signatures(elements, bounds, 24).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    num_pairs, size = 2000, 64
    unions = np.random.default_rng(1).integers(0, 2**64, (num_pairs, 40), np.uint64)
    left, right = (
        compute_signatures(part.ravel(), lengths_to_bounds([30] * num_pairs), size)
        for part in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / size


def test_shingling_yields_one_hash_per_distinct_shingle():
    _, bounds = SimilarityConfig().shingles(pa.array(EDGE_CASE_TEXTS))
    assert np.diff(bounds).tolist() == [
        len(shingle_set(text)) for text in EDGE_CASE_TEXTS
    ]


def test_matches_brute_force_on_edge_cases_and_threshold_boundary(spark):
    # Each full text has 100 shingles; the truncated copies share exactly 85 and 84 of them.
    first = generate_prose(1, 104).split()
    second = generate_prose(2, 104).split()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "one two three four",
        "École",
        "école",
    ]
    texts += [" ".join(words) for words in (first, first[:89], second, second[:88])]
    expected = deduplicate_brute_force(texts, 85)
    assert [is_kept for *_, is_kept in expected[-4:]] == [True, False, True, True]
    assert_rows(
        find_near_duplicate_groups(
            documents(spark, enumerate(texts)), SimilarityConfig(85)
        ),
        expected,
    )


def test_splitting_skewed_buckets_into_small_cells_preserves_components(shuffling):
    passage = generate_prose(3, 150)
    chain = [generate_prose(4, 200)]
    for step in range(25):
        chain.append(replace_random_words(chain[-1], step, 2))
    # The shared passage causes bucket collisions, but only texts with the same seed are near-duplicates.
    overlapping_texts = [
        f"{passage} {generate_prose(100 + i % 30, 20)} end{i}" for i in range(60)
    ]
    near_duplicates = [
        replace_random_words(generate_prose(5, 200), seed, 1 + seed % 4)
        for seed in range(70)
    ]
    texts = [
        *overlapping_texts,
        *near_duplicates,
        *chain[::-1],
        *[near_duplicates[9]] * 40,
    ]
    groups_df = find_near_duplicate_groups(
        documents(shuffling, enumerate(texts)), SimilarityConfig(85, cell_nodes=6)
    )
    assert_rows(groups_df, deduplicate_brute_force(texts, 85))


def test_handles_null_and_duplicate_ids(spark):
    rows = [(doc_id, generate_prose(1)) for doc_id in (None, None, 2, 2, 3)] + [
        (3, generate_prose(2)),
        (4, generate_prose(2)),
    ]
    docs_df = documents(spark, rows)
    expected = (
        [(None, None, True)] * 2
        + [(2, 2, True)] * 2
        + [(3, 2, False)] * 2
        + [(4, 2, False)]
    )
    assert_rows(find_near_duplicate_groups(docs_df).drop("n_shingles"), expected)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows(deduplicated_df.select("doc_id"), [(None,), (None,), (2,)])
