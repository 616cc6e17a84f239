"""Coverage of catalogued observation files by stored positions.

Many files can share a stem and overlap in time, so files are not joined directly to fixes. Solved epochs
are bucketed by stem and hour, and each distinct time span of a stem joins to one row per hour. Fully
covered hours use a precomputed summary, so only the first and last hour need their epochs scanned.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, explode, expr, greatest, least

from orbitloom.analytics.catalog import observation_files
from orbitloom.analytics.offsets import get_valid_fixes
from orbitloom.functions.names import stem, stem_of
from orbitloom.functions.sql import let
from orbitloom.functions.times import HOUR, to_period_index, periods_between
from orbitloom.operators.skew import lookup_join, salted_join
from orbitloom.sources.scratch import materialise

_FILE_COLUMNS = ["name", "path", "time_start", "time_end"]
_SPAN_KEYS = ["stem", "time_start", "time_end"]


def _epoch_summary_sql(epochs_sql: str) -> str:
    """Build SQL that summarises a sorted array of (timestamp, profile) structs."""
    summary_sql = """named_struct(
        'profiles', array_distinct(solved.profile),
        'seconds', size(array_distinct(solved.timestamp)),
        'first', array_min(solved.timestamp),
        'last', array_max(solved.timestamp),
        'inner_gap', array_max(transform(solved, (fix, i) -> fix.timestamp - get(solved, i - 1).timestamp)))"""
    return let("solved", epochs_sql, summary_sql)


def _aggregate_hourly_epochs(positions: DataFrame) -> DataFrame:
    """Collect distinct (timestamp, profile) pairs per stem and hour as `epochs`, with their summary as `whole`."""
    return (
        get_valid_fixes(positions)
        .groupBy(
            stem_of("name").alias("stem"),
            to_period_index("timestamp", HOUR).alias("hour"),
        )
        .agg(expr("sort_array(collect_set(struct(timestamp, profile))) AS epochs"))
        .selectExpr("*", f"{_epoch_summary_sql('epochs')} AS whole")
    )


def join_spans_to_hours(files: DataFrame, positions: DataFrame) -> DataFrame:
    """Join each stem's distinct time spans to their hourly buckets of fixes. Hot keys are salted across tasks."""
    time_bounds = positions.groupBy(stem_of("name").alias("stem")).agg(
        F.min("timestamp").alias("earliest"), F.max("timestamp").alias("latest")
    )
    spans = lookup_join(files.select(_SPAN_KEYS).distinct(), time_bounds, ["stem"])
    spans = spans.filter("time_start <= latest AND earliest <= time_end")
    hours = explode(
        periods_between(
            greatest("time_start", "earliest"), least("time_end", "latest"), HOUR
        )
    )
    span_hours = materialise(spans.select(*_SPAN_KEYS, hours.alias("hour")))
    return salted_join(
        span_hours,
        _aggregate_hourly_epochs(positions),
        ["stem", "hour"],
        deal_by=_SPAN_KEYS,
    )


def compute_solution_availability(
    catalog: DataFrame, positions: DataFrame
) -> DataFrame:
    """Return the profile count, solved seconds and longest gap within each observation file's time span."""
    files = observation_files(catalog).withColumn("stem", stem("name"))
    partial_hour_sql = (
        "if(whole.first < time_start OR whole.last > time_end, epochs, NULL)"
    )
    partial_summary_sql = _epoch_summary_sql(
        "filter(cut_hour, fix -> fix.timestamp >= time_start AND fix.timestamp <= time_end)"
    )
    preceding_window = (
        Window.partitionBy(_SPAN_KEYS)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    span_stats = (
        join_spans_to_hours(files, positions)
        .selectExpr(*_SPAN_KEYS, "hour", "whole", f"{partial_hour_sql} AS cut_hour")
        .selectExpr(
            *_SPAN_KEYS,
            "hour",
            f"if(cut_hour IS NULL, whole, {partial_summary_sql}) AS part",
        )
        .withColumn(
            "reached", coalesce(F.max("part.last").over(preceding_window), "time_start")
        )
        .groupBy(_SPAN_KEYS)
        .agg(
            expr(
                "size(array_distinct(flatten(collect_set(part.profiles)))) AS profiles"
            ),
            expr("sum(part.seconds) AS seconds"),
            expr("greatest(max(part.inner_gap), max(part.first - reached)) AS gap"),
            expr("max(part.last) AS last"),
        )
    )
    return lookup_join(files, span_stats, _SPAN_KEYS, "left").selectExpr(
        *_FILE_COLUMNS,
        "coalesce(profiles, 0L) AS profiles",
        "coalesce(seconds, 0) AS solved_seconds",
        "greatest(gap, time_end - coalesce(last, time_start)) AS longest_gap_s",
    )
