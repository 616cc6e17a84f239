"""Aggregate over a range join on `a.start >= b.start AND b.end BETWEEN a.first_end AND a.last_end` without generating its pairs.

Time is divided into *blocks* (dyadic intervals) of 1, 2, 4, ... seconds. An end time falls in one block per level,
and a range of end times decomposes into at most two per level, so a matching end and range share exactly one block.
Within a block, rows are pre-aggregated by start, and a running aggregate answers all queries. The cost is linear
in the number of rows, and a window partition holds at most one row per distinct start time.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from orbitloom.operators.skew import lookup_join

# Maps each column to its aggregate function: `F.sum`, `F.min` or `F.max`.
Measures = Mapping[str, Callable[[str], Column]]

# Blocks span up to 2 ** (_NUM_BLOCK_LEVELS - 1) seconds, which supports ranges shorter than 2 ** _NUM_BLOCK_LEVELS.
_NUM_BLOCK_LEVELS = 13


def _block_id_sql(index_sql: str) -> str:
    return f"({index_sql}) * {_NUM_BLOCK_LEVELS} + size"


_BLOCKS_CONTAINING_END_SQL = f"transform(sequence(0, {_NUM_BLOCK_LEVELS - 1}), size -> {_block_id_sql('shiftright(bigint(end), size)')})"

# At each level, a range contains the blocks in [`_LOW`, `_HIGH`). Keep those not covered by a larger block in the range.
_LOW = "shiftright(first_end - 1L, size) + 1"
_HIGH = "shiftright(last_end + 1L, size)"
_BLOCKS_COVERING_RANGE_SQL = f"""array_compact(flatten(transform(sequence(0, {_NUM_BLOCK_LEVELS - 1}), size -> array(
    if({_LOW} < {_HIGH} AND ({_LOW}) % 2 != 0, {_block_id_sql(_LOW)}, NULL),
    if({_LOW} < {_HIGH} AND {_HIGH} % 2 != 0, {_block_id_sql(f"{_HIGH} - 1")}, NULL)))))"""


def _aggregate_by_block(
    queries: DataFrame,
    keys: list[str],
    facts: DataFrame,
    order: Column,
    measures: Measures,
) -> DataFrame:
    """For each query key, aggregate the measures of the `facts` in its blocks, up to its start in the given order."""
    agg_exprs = [aggregate(name).alias(name) for name, aggregate in measures.items()]
    running_window = (
        Window.partitionBy("block")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_aggregates = (
        facts.select("block", "start", *measures)
        .unionByName(
            queries.selectExpr("block", "start", "true AS asked"),
            allowMissingColumns=True,
        )
        .groupBy("block", "start")
        .agg(F.max("asked").alias("asked"), *agg_exprs)
        .withColumns(
            {
                name: aggregate(name).over(running_window)
                for name, aggregate in measures.items()
            }
        )
        .filter("asked")
    )
    return (
        lookup_join(queries, running_aggregates, ["block", "start"])
        .groupBy(*keys)
        .agg(*agg_exprs)
        .dropna(subset=list(measures))
    )


def _explode_blocks(df: DataFrame, blocks_sql: str) -> DataFrame:
    return df.selectExpr("*", f"explode({blocks_sql}) AS block")


def aggregate_spans_per_range(
    ranges: DataFrame, spans: DataFrame, measures: Measures
) -> DataFrame:
    """Add the aggregated measures of matching spans (`start`, `end`) to each range (`start`, `first_end`, `last_end`).

    Unmatched ranges are dropped. `ranges` is read three times.
    """
    keys = ["start", "first_end", "last_end"]
    queries = _explode_blocks(
        ranges.select(keys).distinct(), _BLOCKS_COVERING_RANGE_SQL
    )
    return lookup_join(
        ranges,
        _aggregate_by_block(
            queries,
            keys,
            _explode_blocks(spans, _BLOCKS_CONTAINING_END_SQL),
            asc("start"),
            measures,
        ),
        keys,
    )


def aggregate_ranges_per_span(
    spans: DataFrame, ranges: DataFrame, measures: Measures
) -> DataFrame:
    """Add the aggregated measures of matching ranges to each span; the counterpart of `aggregate_spans_per_range`."""
    keys = ["start", "end"]
    queries = _explode_blocks(spans.select(keys).distinct(), _BLOCKS_CONTAINING_END_SQL)
    return lookup_join(
        spans,
        _aggregate_by_block(
            queries,
            keys,
            _explode_blocks(ranges, _BLOCKS_COVERING_RANGE_SQL),
            desc("start"),
            measures,
        ),
        keys,
    )
