import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from orbitloom.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_rule_ablations,
    apply_policy,
    build_rule_mask,
    filter_by_policy,
    write_quality_ledger,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, split_words
from tests.support import assert_rows, get_physical_plan, table_to_rows

WORDS = generate_prose(1, 100).split()
# Synthetic texts paired with the rules they are expected to fail.
QUALITY_RULE_CASES = [
    (generate_prose(2), []),
    (" ".join(WORDS[:50]), []),
    (" ".join(WORDS[:49]), ["too_short"]),
    (" ".join(WORDS[:75] + WORDS[:25]), []),
    (" ".join(WORDS[:74] + WORDS[:26]), ["repeated_phrases"]),
    (" ".join(word * 4 for word in WORDS), ["word_length"]),
    (" #".join(WORDS), ["symbols"]),
    (generate_prose(3).upper(), ["shouting"]),
    (" ".join(str(1000 + 37 * i) for i in range(60)), ["few_letters"]),
    (
        "".join(
            f"{word} {other}\nmenu\n"
            for word, other in zip(WORDS, WORDS[::-1], strict=True)
        ),
        ["repeated_lines"],
    ),
    ("".join(f"• {word}\n" for word in WORDS), ["bullet_lines"]),
    ("".join(f"• {word}…\n" for word in WORDS), ["bullet_lines", "cut_off_lines"]),
    (generate_prose(4, 100_001), ["too_long"]),
    (" #".join(WORDS).upper(), ["symbols", "shouting"]),
]


def compute_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@pytest.fixture(scope="module")
def flawed(spark):
    return documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(QUALITY_RULE_CASES)]
    )


@pytest.fixture(scope="module")
def ledger(flawed, tmp_path_factory):
    return write_quality_ledger(
        flawed, str(tmp_path_factory.mktemp("rules") / "ledger")
    )


def get_kept_ids(ledger_df, policy):
    return sorted(
        row.doc_id for row in apply_policy(ledger_df, policy).filter("kept").collect()
    )


def test_quality_metrics_for_edge_case_and_repetitive_texts(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices("aab  \n#\t", k=length)) for length in range(150)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one")]
    ledger_df = write_quality_ledger(documents(spark, rows), str(tmp_path / "ledger"))
    metrics_df = ledger_df.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_rows(
        metrics_df, [(doc_id, *compute_quality_metrics(text)) for doc_id, text in rows]
    )


def test_each_rule_sets_its_own_bit(ledger):
    assert {rule for _, rules in QUALITY_RULE_CASES for rule in rules} == RULES.keys()
    assert_rows(
        ledger.select("doc_id", "failed_bits"),
        [
            (doc_id, build_rule_mask(*rules))
            for doc_id, (_, rules) in enumerate(QUALITY_RULE_CASES)
        ],
    )


def test_policies_keep_different_documents_from_same_ledger(ledger):
    assert get_kept_ids(ledger, BASE_POLICY) == [0, 1, 3, *range(5, 14)]
    assert get_kept_ids(ledger, STANDARD_POLICY) == [0, 1, 3, 9, 10, 12]
    assert get_kept_ids(ledger, STRICT_POLICY) == [0, 1, 3]


def test_policy_raises_when_ledger_is_missing_required_rules(ledger):
    stale_ledger_df = ledger.withColumn(
        "evaluated_bits", col("evaluated_bits").bitwiseAND(BASE_POLICY.hard)
    )
    assert get_kept_ids(stale_ledger_df, BASE_POLICY) == get_kept_ids(
        ledger, BASE_POLICY
    )
    with pytest.raises(PySparkException, match="standard-1"):
        get_kept_ids(stale_ledger_df, STANDARD_POLICY)


def test_ablations_match_policy_with_each_rule_removed(ledger):
    report = {row.rule: row for row in compute_rule_ablations(ledger).collect()}
    baseline_count = len(get_kept_ids(ledger, STANDARD_POLICY))
    for rule in RULES:
        ablated_policy = replace(
            STANDARD_POLICY,
            hard=STANDARD_POLICY.hard & ~build_rule_mask(rule),
            soft=STANDARD_POLICY.soft & ~build_rule_mask(rule),
        )
        assert (
            report[rule].n_recovered
            == len(get_kept_ids(ledger, ablated_policy)) - baseline_count
        )
        assert report[rule].n_failed == sum(
            rule in rules for _, rules in QUALITY_RULE_CASES
        )
    assert (report["symbols"].always_with, report["symbols"].ever_with) == (
        0,
        build_rule_mask("shouting"),
    )
    assert report["cut_off_lines"].always_with == build_rule_mask("bullet_lines")


def test_filter_matches_ledger_without_python_udfs_or_shuffle(flawed, ledger):
    filtered_df = filter_by_policy(flawed)
    assert filtered_df.columns == flawed.columns
    assert sorted(row[0] for row in table_to_rows(filtered_df)) == get_kept_ids(
        ledger, STANDARD_POLICY
    )
    plan = get_physical_plan(
        filter_by_policy(flawed.sparkSession.range(9).selectExpr("string(id) AS text"))
    )
    assert not re.search("Python|Arrow|Exchange", plan)
