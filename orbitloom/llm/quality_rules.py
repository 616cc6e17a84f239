"""Rule-based quality filtering using only built-in Spark functions.

Texts are scanned once. Each document's metrics and a bitmask of its failed rules are stored in a
*ledger* table. *Policies* are masks over those bits, so applying a new policy or running a rule ablation
only reads the small ledger and never rescans the corpus.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_and,
    bit_count,
    bit_or,
    coalesce,
    col,
    concat_ws,
    exists,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    posexplode,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from orbitloom.llm.frames import select_texts
from orbitloom.llm.text import WORD_PATTERN

# Failure predicate for each rule, given the text metrics. A rule's position is its bit index, which stored
# ledgers depend on: only append new rules, even to change a threshold.
RULES: dict[str, Callable[[Column], Column]] = {
    "too_short": lambda m: m.n_words < 50,
    "repeated_phrases": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "word_length": lambda m: (m.word_chars < 3 * m.n_words)
    | (m.word_chars > 12 * m.n_words),
    "symbols": lambda m: 100 * m.n_symbols > 10 * m.n_words,
    "shouting": lambda m: 100 * m.n_capitals > 50 * m.n_letters,
    "few_letters": lambda m: 100 * m.n_letters < 60 * m.word_chars,
    "repeated_lines": lambda m: 100 * m.n_dup_lines > 30 * m.n_lines,
    "bullet_lines": lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines,
    "cut_off_lines": lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines,
    "too_long": lambda m: m.n_words > 100_000,
}

_SYMBOLS = "#*$%&|<>"
_BULLET_LINE = r"^\s*[-*•‣◦]\s"
_ELLIPSES = ["...", "…", "...\r", "…\r"]
_NGRAM_SIZE = 3


def build_rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    return sum(1 << list(RULES).index(rule) for rule in set(rules))


@dataclass(frozen=True)
class QualityPolicy:
    """Keeps documents that fail no rules in the `hard` mask and at most `tolerated` rules in the `soft` mask."""

    version: str
    hard: int
    soft: int = 0
    tolerated: int = 0

    def keeps(self, failed_bits: Column) -> Column:
        """Return whether a document with the given failed-rule bitmask passes this policy."""
        within_tolerance = (
            bit_count(failed_bits.bitwiseAND(self.soft)) <= self.tolerated
        )
        return (failed_bits.bitwiseAND(self.hard) == 0) & within_tolerance


BASE_POLICY = QualityPolicy("base-1", build_rule_mask("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    "standard-1",
    hard=BASE_POLICY.hard
    | build_rule_mask("word_length", "symbols", "shouting", "few_letters"),
    soft=build_rule_mask("repeated_lines", "bullet_lines", "cut_off_lines", "too_long"),
    tolerated=1,
)
STRICT_POLICY = QualityPolicy("strict-1", STANDARD_POLICY.hard | STANDARD_POLICY.soft)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `func`. The optimizer might otherwise inline it into an array loop."""
    return transform(array(value), func)[0]


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once. Sorting makes duplicate n-grams adjacent."""

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(
            " ", *(words[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return struct(ngram.alias("phrase"), start.alias("start"))

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            prev_ngram = get(sorted_ngrams, index - 1)
            next_ngram = get(sorted_ngrams, index + 1)
            return (ngram.phrase == prev_ngram.phrase) | (
                ngram.phrase == next_ngram.phrase
            )

        spans = transform(
            F.filter(sorted_ngrams, is_duplicate).start,
            lambda start: sequence(start, start + (_NGRAM_SIZE - 1)),
        )
        return size(array_distinct(flatten(spans)))

    ngrams = transform(sequence(lit(0), size(words) - _NGRAM_SIZE), build_ngram)
    return when(
        size(words) > _NGRAM_SIZE,
        _evaluate_once(sort_array(ngrams), count_covered_words),
    ).otherwise(0)


def compute_text_metrics(text: Column) -> Column:
    """Return a struct of the metrics used by the rules. Runs in O(n log n) for n words; null is treated as empty."""
    text = coalesce(text, lit(""))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace(text, f"[^{char_class}]+", ""))

    def ends_with_ellipsis(line: Column) -> Column:
        trimmed = rtrim(line)
        return exists(lit(_ELLIPSES), lambda suffix: trimmed.endswith(suffix))

    def build_metrics(parts: Column) -> Column:
        words, lines = parts.words, parts.lines
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars(_SYMBOLS),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words),
            "n_lines": size(lines),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(_BULLET_LINE))
            ),
            "n_ellipsis_lines": size(F.filter(lines, ends_with_ellipsis)),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return _evaluate_once(
        struct(all_words.alias("words"), lines_with_words.alias("lines")), build_metrics
    )


def _failed_bits(measured: Column) -> Column:
    bits = (
        shiftleft(predicate(measured).cast("long"), bit)
        for bit, predicate in enumerate(RULES.values())
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def write_quality_ledger(docs: DataFrame, location: str) -> DataFrame:
    """Write each row's `doc_id`, metrics, `failed_bits` and `evaluated_bits` to a new `location` and return them.

    Texts are never truncated. Null or empty text has all-zero metrics and fails the `too_short` rule.
    Each input row produces one output row, including duplicates and rows with a null id. Other columns are
    ignored, and empty input produces an empty ledger.
    """
    entry = _evaluate_once(
        compute_text_metrics(col("text")),
        lambda m: m.withField("failed_bits", _failed_bits(m)),
    )
    evaluated_bits = lit(build_rule_mask(*RULES)).cast("long").alias("evaluated_bits")
    ledger = select_texts(docs).select("doc_id", inline(array(entry)), evaluated_bits)
    ledger.write.parquet(location)
    return docs.sparkSession.read.schema(ledger.schema).parquet(location)


def _validated_failed_bits(policy: QualityPolicy) -> Column:
    required_bits = policy.hard | policy.soft
    stale_ledger_error = raise_error(
        f"the ledger was written before some rules of policy {policy.version} existed"
    )
    return when(
        col("evaluated_bits").bitwiseAND(required_bits) == required_bits,
        col("failed_bits"),
    ).otherwise(stale_ledger_error)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the `kept` flag and `policy` version to a ledger. Fails if the ledger lacks a rule the policy requires."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(_validated_failed_bits(policy)),
            "policy": lit(policy.version),
        }
    )


def filter_by_policy(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the documents that pass a policy, with all columns. Use this when no reusable ledger is needed."""
    return docs.filter(
        _evaluate_once(
            _evaluate_once(compute_text_metrics(col("text")), _failed_bits),
            policy.keeps,
        )
    )


def compute_rule_ablations(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute the effect of removing each rule from a policy, for rules with at least one failure.

    `n_failed` counts the documents that fail `rule`. Removing it would keep `n_recovered` more documents, totalling
    `words_recovered` words. `always_with` and `ever_with` are bitmasks of the other rules failed by all and by any
    of the failing documents, respectively. The ledger is pre-aggregated by failure bitmask.
    """
    mask_counts = ledger.groupBy(_validated_failed_bits(policy).alias("bits")).agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    bits = col("bits")
    rule_bit = expr("shiftleft(1L, bit)")
    rules = posexplode(lit(list(RULES))).alias("bit", "rule")
    rule_failures = mask_counts.select("*", rules).filter(
        bits.bitwiseAND(rule_bit) != 0
    )
    other_bits = bits.bitwiseXOR(rule_bit)
    recovered = (policy.keeps(other_bits) & ~policy.keeps(bits)).cast("long")
    return rule_failures.groupBy("rule").agg(
        F.sum("documents").alias("n_failed"),
        F.sum(recovered * col("documents")).alias("n_recovered"),
        F.sum(recovered * col("words")).alias("words_recovered"),
        bit_and(other_bits).alias("always_with"),
        bit_or(other_bits).alias("ever_with"),
    )
