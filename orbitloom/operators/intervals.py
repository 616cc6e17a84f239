"""Operations on closed intervals of whole seconds."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode

from orbitloom.functions.times import DAY, to_period_index, periods_between


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
    aggregations: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most `max_gap` seconds apart.

    `aggregations` maps additional columns to functions, such as `sum` or `min`, that can be reapplied to partial results.

    Intervals that start in the same bucket of `max_gap + 1` seconds always merge, so they are
    pre-aggregated. The size of each window partition is then bounded by the overall time range
    rather than by the number of intervals per key.
    """
    agg_exprs = [
        aggregate(name).alias(name)
        for name, aggregate in {start: F.min, end: F.max, **aggregations}.items()
    ]
    window = Window.partitionBy(*keys).orderBy(start)
    previous_max_end = F.max(end).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, to_period_index(start, max_gap + 1).alias("slot"))
        .agg(*agg_exprs)
        .withColumn("after_gap", col(start).cast("long") - previous_max_end > max_gap)
        .withColumn("gaps_before", count_if("after_gap").over(window))
        .groupBy(*keys, "gaps_before")
        .agg(*agg_exprs)
        .drop("gaps_before")
    )


def split_intervals_by_day(intervals: DataFrame, start: str, end: str) -> DataFrame:
    """Explode each interval into one row per `day`, with its bounds clipped to that day as `first` and `last`."""
    return intervals.withColumn(
        "day", explode(periods_between(start, end, DAY))
    ).selectExpr(
        "*",
        f"greatest({start}, day * {DAY}) AS first",
        f"least({end}, (day + 1) * {DAY} - 1) AS last",
    )
