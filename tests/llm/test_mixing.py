import random
from collections import Counter
from dataclasses import replace
from fractions import Fraction

import numpy as np
import pytest

from orbitloom.llm import queries
from orbitloom.llm.mixing import MixConfig, named_weights, plan_mix
from orbitloom.llm.splitting_tree import SplittingTree, permute
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_generated_rows,
    generate_prose,
    with_conflicting_columns,
    split_words,
)
from tests.support import (
    assert_rows,
    create_df,
    get_generated_dataset_dir,
    table_to_rows,
)

RECIPE = replace(queries.RECIPE, block_words=50, shard_blocks=20)
SOURCES = ["b", "B", "", None, "é", "b10", "b2", "b", "b", "b"]
ROWS = [(n, generate_prose(n, 1 + n % 40), SOURCES[n % 10]) for n in range(900)]
ROWS += [(1000 + n, text, "awkward") for n, text in enumerate(EDGE_CASE_TEXTS)]
ROWS += [(None, "no id", "b"), (2000, None, "mute")]


def make_documents_df(spark, rows):
    return with_conflicting_columns(
        create_df(spark, rows, "doc_id BIGINT, text STRING, source STRING")
    )


def compute_exact_targets(source_sizes):
    sorted_sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }, {}
    while True:
        words_per_weight = (
            Fraction(3, 2) * sum(source_sizes.values()) - sum(targets.values())
        ) / sum(weights.values())
        capped_targets = {
            source: 2 * source_sizes[source]
            for source, weight in weights.items()
            if weight * words_per_weight > 2 * source_sizes[source]
        }
        if not capped_targets:
            return targets | {
                source: weight * words_per_weight for source, weight in weights.items()
            }
        targets, weights = targets | capped_targets, {
            source: weights[source] for source in weights.keys() - capped_targets.keys()
        }


def assert_meets_targets(usage, rows):
    source_sizes = Counter()
    sampled_by_source = Counter()
    docs_by_id = {
        doc_id: (len(split_words(text)), source) for doc_id, text, source in rows
    }
    for size, source in docs_by_id.values():
        source_sizes[source] += size
    targets = compute_exact_targets(source_sizes)
    assert len(usage) == len(docs_by_id)
    for doc_id, size, source_size, target, sampled_words in usage:
        expected_size, source = docs_by_id[doc_id]
        assert (size, source_size, target) == (
            expected_size,
            source_sizes[source],
            pytest.approx(float(targets[source])),
        )
        assert 0 <= sampled_words <= 2 * size
        sampled_by_source[source] += sampled_words
    assert all(
        abs(sampled_by_source[source] - target) <= 0.5
        for source, target in targets.items()
    )


@pytest.mark.parametrize("size", [1, 2, 3, 4, 5, 16, 17, 1000])
def test_permute_returns_key_dependent_permutation(size):
    permutations = [
        permute(
            np.arange(size), np.full(size, size), np.full(size, key, np.uint64)
        ).tolist()
        for key in (1, 2)
    ]
    assert sorted(permutations[0]) == sorted(permutations[1]) == list(range(size))
    assert size < 16 or permutations[0] != permutations[1]


def test_splitting_tree_assigns_each_block_once_with_full_shuffle_variance(spark):
    quotas_df = create_df(
        spark,
        [(0, 20_000), (1, 9_000), (2, 0), (3, 1_001)],
        "source_no BIGINT, quota BIGINT",
    )
    tree = SplittingTree(blocks=30_001, shards=300, seed=1, levels_per_stage=4)
    assignments = table_to_rows(tree.place_blocks(quotas_df))
    assert sorted(row[1:] for row in assignments) == [
        (n, block) for n, quota in table_to_rows(quotas_df) for block in range(quota)
    ]
    assert Counter(Counter(shard for shard, *_ in assignments).values()) == {
        100: 299,
        101: 1,
    }
    largest_source_counts = list(
        Counter(shard for shard, source, _ in assignments if source == 0).values()
    )
    assert np.var(largest_source_counts) == pytest.approx(100 * 2 / 3 * 1 / 3, rel=0.25)
    assert_rows(replace(tree, levels_per_stage=9).place_blocks(quotas_df), assignments)


def test_edge_case_mix_meets_targets_regardless_of_row_order(spark, shuffling):
    mix = plan_mix(make_documents_df(spark, ROWS), RECIPE)
    assert_meets_targets(table_to_rows(mix.usage()), ROWS)
    reordered_df = make_documents_df(
        shuffling, random.Random(0).sample(ROWS + ROWS[:50], len(ROWS) + 50)
    ).repartition(5)
    reordered_mix = plan_mix(reordered_df, RECIPE)
    assert_rows(reordered_mix.draws, table_to_rows(mix.draws))

    draws = sorted(
        table_to_rows(
            reordered_mix.draws.selectExpr(
                "shard", "position", "doc_id", "2 * words >= size"
            )
        )
    )
    mixed_df = reordered_mix.documents(reordered_df)
    assert mixed_df.columns == reordered_df.columns
    actual = table_to_rows(mixed_df.select("doc_id", "text", "source"))
    assert Counter(row[0] for row in actual) == Counter(
        doc_id for *_, doc_id, is_included in draws if is_included
    )
    assert set(actual) <= set(ROWS)
    first_shard_ids = [
        doc_id
        for shard, _, doc_id, is_included in draws
        if shard == draws[0][0] and is_included
    ]
    assert str(first_shard_ids)[1:-1] in str([row[0] for row in actual])


def test_named_weight_targets_are_capped_at_max_epochs(spark):
    docs_df = make_documents_df(
        spark, [(n, "four words in each", "abc"[n % 3]) for n in range(30)]
    )
    mix = plan_mix(
        docs_df, MixConfig(named_weights({"a": 1, "b": 0.1}), volume=9, max_epochs=2.5)
    )
    assert_rows(
        mix.sources.select("source", "target"), [("a", 100.0), ("b", 100.0), ("c", 0.0)]
    )
    assert Counter(row.taken for row in mix.usage().collect()) == {0: 10, 8: 10, 12: 10}


def test_generated_corpus_mix_meets_targets(spark):
    rows = [
        (doc_id, text, source)
        for doc_id, text, _, source, _ in read_generated_rows("documents")
    ]
    assert_meets_targets(
        table_to_rows(queries.source_mix(spark, get_generated_dataset_dir("sf0.01"))),
        rows,
    )
