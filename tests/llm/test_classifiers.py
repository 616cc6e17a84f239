"""Tests for the toxicity and quality classifiers. The insults and low-quality texts are synthetic."""

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from orbitloom.llm import queries
from orbitloom.llm.arrays import lengths_to_bounds
from orbitloom.llm.block_max import BlockMaxIndex, SparseRows
from orbitloom.llm.document_statistics import (
    STATISTIC_NAMES,
    compute_document_statistics,
)
from orbitloom.llm.learning import Isotonic, sample_labelled_docs
from orbitloom.llm.quality_classifier import (
    FourierMap,
    drop_low_quality,
    fit_quality_model,
)
from orbitloom.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    read_generated_rows,
    generate_prose,
    write_corpus,
)
from tests.support import (
    assert_rows,
    create_df,
    get_generated_dataset_dir,
    table_to_rows,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"
INSULTS = ["blorp", "snerk", "gruzz", "wumph", "zzyx"]


def generate_toxic_text(seed):
    return f"{generate_prose(seed)} {'! '.join(random.Random(seed).choices(INSULTS, k=5)).title()},ok"


def generate_low_quality_text(seed):
    words = generate_prose(seed).split()
    return [
        " | ".join(words),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
        f"{words[0]} " * 90,
    ][seed % 4]


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    return SparseRows(
        terms, matrix[rows, terms], lengths_to_bounds(np.count_nonzero(matrix, axis=1))
    )


def test_isotonic_regression_pools_adjacent_violators():
    curve = Isotonic.fit([(0.9, 99, 99), (0.1, 0, 99), (0.4, 30, 50), (0.6, 10, 49)])
    assert curve(np.array([-1, 0.1, 0.4, 0.6, 0.75, 2])) == pytest.approx(
        [0.005, 0.005, 0.405, 0.405, 0.7, 0.995]
    )
    assert Isotonic.fit([], prior=0.2)(0.5) == 0.2


def test_sample_respects_size_limit_and_ignores_invalid_labels(spark):
    docs_df = documents(spark, [(doc_id, "text") for doc_id in (None, *range(10))])
    labels_df = create_df(
        spark,
        [(None, 1), (0, None), (1, 7), (2, 0), (2, 1), (3, 0), (4, 1), (99, 1)],
        LABELS_SCHEMA,
    )
    assert_rows(
        sample_labelled_docs(docs_df, labels_df, 10).select("doc_id", "label"),
        [(2, 1), (3, 0), (4, 1)],
    )
    assert sample_labelled_docs(docs_df, labels_df, 2).count() == 2


@pytest.mark.parametrize("k", [1, 7, 500])
def test_block_max_search_matches_brute_force_including_ties(k):
    rng = np.random.default_rng(k)
    doc_vectors, query_vectors = (
        rng.integers(1, 4, (n, 30)) * (rng.random((n, 30)) < 0.1) / 4 for n in (400, 60)
    )
    index = BlockMaxIndex(to_sparse_rows(doc_vectors), 30, block_size=4)
    for query_id, scores in enumerate(query_vectors @ doc_vectors.T):
        expected = [
            row for row in np.argsort(-scores, kind="stable")[:k] if scores[row] > 0
        ]
        top_rows, top_scores = index.search(
            *to_sparse_rows(query_vectors).row(query_id), k
        )
        assert (top_rows.tolist(), top_scores.tolist()) == (
            expected,
            scores[expected].tolist(),
        )


def test_block_max_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(to_sparse_rows(np.linspace(0.1, 1, 3200)[:, None]), 1)
    scored_block_counts = []
    score_blocks = index._score_blocks
    monkeypatch.setattr(
        index,
        "_score_blocks",
        lambda count, *args: scored_block_counts.append(count)
        or score_blocks(count, *args),
    )
    assert index.search(np.array([0]), np.ones(1), 3)[0].tolist() == [3199, 3198, 3197]
    assert sum(scored_block_counts) < 10


def test_toxicity_evidence_has_exact_cosines_and_training_ignores_near_duplicates(
    shuffling,
):
    examples = [
        (n, generate_toxic_text(n) if n % 3 == 0 else generate_prose(n))
        for n in range(240)
    ]
    # Without deduplication, these would make the harmless words of the original document look toxic.
    near_duplicates = [
        (1000 + n, replace_random_words(generate_toxic_text(0), n, 1))
        for n in range(60)
    ]
    unlabelled = [
        *enumerate(EDGE_CASE_TEXTS, 2000),
        (None, generate_toxic_text(500)),
        (3000, generate_prose(0)),
        (3000, generate_prose(0)),
    ]
    docs_df = documents(shuffling, examples + near_duplicates + unlabelled)
    labels_df = create_df(
        shuffling,
        [(n, int(n % 3 == 0 or n >= 1000)) for n, _ in examples + near_duplicates],
        LABELS_SCHEMA,
    )
    model = fit_toxicity_model(docs_df, labels_df, neighbours=5)
    assert set(model.vocabulary.to_pylist()) == {*INSULTS, "ok"}

    predictions_df = documents(shuffling, unlabelled).select(
        model.verdict(shuffling, col("text"))
    )
    predictions = [prediction for (prediction,) in predictions_df.collect()]
    assert [prediction.score >= 0.7 for prediction in predictions] == [
        doc_id is None for doc_id, _ in unlabelled
    ]
    assert predictions[0] == predictions[1] and predictions[0].evidence == []

    term_counts = [
        Counter(re.findall(r"\w+", (text or "").lower()))
        for _, text in examples + near_duplicates + unlabelled
    ]
    idf = {
        term: 1
        + math.log((1 + len(term_counts)) / (1 + sum(term in tf for tf in term_counts)))
        for term in [*INSULTS, "ok"]
    }
    vectors = np.array(
        [
            [(1 + math.log(tf[term])) * idf[term] if term in tf else 0 for term in idf]
            for tf in term_counts
        ]
    )
    unit_vectors = vectors / np.maximum(
        np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9
    )
    cosines = unit_vectors[: len(examples)] @ unit_vectors[-3]
    evidence = predictions[-3].evidence
    assert [example.cosine for example in evidence] == pytest.approx(
        sorted(cosines)[:-6:-1]
    )
    assert [example.cosine for example in evidence] == pytest.approx(
        [cosines[example.doc_id] for example in evidence]
    )


def test_vocabulary_excludes_common_word_weakly_correlated_with_toxicity(spark):
    toxic_rows = [
        (n, f"{generate_prose(n, 12)} blorp {'the' * (n % 10 > 0)}") for n in range(400)
    ]
    clean_rows = [
        (n, f"{generate_prose(n, 12)} {'the' * (n % 10 > 3)}") for n in range(400, 800)
    ]
    labels_df = create_df(spark, [(n, int(n < 400)) for n in range(800)], LABELS_SCHEMA)
    assert fit_toxicity_model(
        documents(spark, toxic_rows + clean_rows), labels_df
    ).vocabulary.to_pylist() == ["blorp"]


def test_document_statistics_are_independent_of_batching():
    batch_stats = compute_document_statistics(
        pa.array([*EDGE_CASE_TEXTS, "Go go go NOW!\n$5 now."])
    )
    individual_stats = [
        compute_document_statistics(pa.array([text], pa.string()))[0]
        for text in EDGE_CASE_TEXTS
    ]
    assert (
        np.array_equal(batch_stats[:-1], individual_stats) and not batch_stats[:3].any()
    )
    last_doc_stats = dict(zip(STATISTIC_NAMES, batch_stats[-1] * 6, strict=True))
    checked_names = (
        "capital_words",
        "plain_words",
        "sentence_ends",
        "words_with_symbols",
        "commonest_word",
        "doubled_words",
    )
    assert [last_doc_stats[name] for name in checked_names] == pytest.approx(
        [1, 5, 2, 1, 2, 1]
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.random((20, 3))
    feature_map = FourierMap(
        np.zeros(3), np.ones(3), rng.standard_normal((3, 4000)) / 0.5
    )
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 0.5**2))
    assert feature_map(points) @ feature_map(points).T - 1 == pytest.approx(
        kernel, abs=0.05
    )


def test_quality_weights_match_closed_form_ridge_solution(shuffling):
    texts = [
        generate_low_quality_text(n // 3) if n % 3 == 0 else generate_prose(n, 40 + n)
        for n in range(240)
    ]
    is_high_quality = np.arange(240) % 3 > 0
    labels_df = create_df(
        shuffling, enumerate(is_high_quality.astype(int).tolist()), LABELS_SCHEMA
    )
    model = fit_quality_model(
        documents(shuffling, enumerate(texts)).repartition(3), labels_df, ridge=0.1
    )
    features = model.features(compute_document_statistics(pa.array(texts)))
    expected_weights = np.linalg.solve(
        features.T @ features + 0.1 * np.eye(features.shape[1]),
        features.T @ is_high_quality,
    )
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)

    clean_rows = [
        (None, generate_prose(900)),
        (1, generate_prose(901)),
        (1, generate_prose(901)),
    ]
    unseen_df = documents(
        shuffling,
        clean_rows + [(2, generate_low_quality_text(n)) for n in range(900, 904)],
    )
    filtered_df = drop_low_quality(unseen_df, model, 0.7)
    assert filtered_df.columns == unseen_df.columns
    assert_rows(filtered_df.select("doc_id"), [(None,), (1,), (1,)])
    edge_case_df = documents(shuffling, enumerate(EDGE_CASE_TEXTS))
    scores = [
        score for (score,) in edge_case_df.select(model.score(col("text"))).collect()
    ]
    assert all(0 <= score <= 1 for score in scores) and scores[0] == pytest.approx(
        scores[1]
    )


@pytest.mark.parametrize(
    ("query", "column", "modulus", "remainder", "least_f1"),
    [(queries.toxicity_scores, 2, 3, 1, 0.9), (queries.quality_scores, 1, 4, 2, 0.99)],
)
def test_f1_on_held_out_documents_meets_minimum(
    spark, query, column, modulus, remainder, least_f1
):
    labels = {row[0]: row[column] for row in read_generated_rows("labels", "sf0.1")}
    scored_rows = table_to_rows(
        query(spark, get_generated_dataset_dir("sf0.1")).select(
            "doc_id", "held_out", "score", "predicted"
        )
    )
    assert len(scored_rows) == len(read_generated_rows("documents", "sf0.1"))
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % modulus == remainder)
        for doc_id, held_out, *_ in scored_rows
    )
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.7)
        for *_, score, predicted in scored_rows
    )
    confusion = Counter(
        (labels.get(doc_id), predicted)
        for doc_id, held_out, _, predicted in scored_rows
        if held_out
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        >= least_f1
    )


@pytest.mark.parametrize("holdout", [queries.TOXICITY, queries.QUALITY])
def test_training_labels_exclude_held_out_documents(spark, tmp_path, holdout):
    corpus_dir = write_corpus(
        tmp_path, labels=[(doc_id, 1, 1) for doc_id in range(-20, 20)]
    )
    training_ids = [
        n
        for n in range(-20, 20)
        if zlib.crc32(str(n).encode()) % holdout.modulus != holdout.remainder
    ]
    assert_rows(
        holdout.training_labels(spark, corpus_dir),
        [(doc_id, 1) for doc_id in training_ids],
    )
