"""Reports on position time series that need no reference coordinates.

For order-dependent calculations, fixes are first aggregated to one row per second and windows are partitioned
by day, which limits each window partition to 86,400 rows regardless of the receiver's sampling rate.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, struct, when

from orbitloom.analytics.offsets import BEST_FIX, get_valid_fixes, get_surveyed_stations
from orbitloom.functions.geodesy import distance_m
from orbitloom.functions.solutions import KINDS_BY_QUALITY
from orbitloom.operators.skew import lookup_join

CONVERGENCE_THRESHOLD_M = 0.1

_SERIES_KEYS = ["name", "day"]


def summarise_results(positions: DataFrame) -> DataFrame:
    """Return the row count, distinct timestamp count, and first and last timestamps for each result name."""
    return positions.groupBy("name").agg(
        expr("count(*) AS result_rows"),
        expr("count(DISTINCT timestamp) AS solved_seconds"),
        expr("min(timestamp) AS first_timestamp"),
        expr("max(timestamp) AS last_timestamp"),
    )


def compute_convergence_times(positions: DataFrame) -> DataFrame:
    """Compute, per name and day, the time from which the north and east standard deviations stay below 0.1 m."""
    last_unconverged = F.max(
        expr(f"if(deviation >= {CONVERGENCE_THRESHOLD_M}, timestamp, NULL)")
    )
    return (
        get_valid_fixes(positions)
        .groupBy(*_SERIES_KEYS, "timestamp")
        .agg(
            expr("count(*) AS fixes"), expr("max(greatest(sdn_m, sde_m)) AS deviation")
        )
        .withColumn(
            "last_unsettled", last_unconverged.over(Window.partitionBy(_SERIES_KEYS))
        )
        .groupBy(_SERIES_KEYS)
        .agg(
            expr("sum(fixes) AS fixes"),
            expr("min(timestamp) AS first_timestamp"),
            expr(
                "min(if(timestamp <= last_unsettled, NULL, timestamp)) AS converged_at"
            ),
        )
        .withColumn("convergence_s", expr("converged_at - first_timestamp"))
    )


def select_best_epoch_solutions(positions: DataFrame) -> DataFrame:
    """Select the best fix per station and second, ranked by solution quality and then by vertical precision."""
    rank_cases = " ".join(
        f"WHEN {kind} THEN {rank}" for rank, kind in enumerate(KINDS_BY_QUALITY)
    )
    sort_key = f"struct(CASE q {rank_cases} ELSE {len(KINDS_BY_QUALITY)} END, sdu_m, name, latitude, longitude, height, q)"
    best_columns = (
        f"best.{name}"
        for name in ("name", "latitude", "longitude", "height", "q", "sdu_m")
    )
    return (
        get_valid_fixes(positions)
        .groupBy("station", "timestamp")
        .agg(expr(f"min({sort_key}) AS best"), expr("count(*) AS candidates"))
        .select("station", "timestamp", *best_columns, "candidates")
    )


def summarise_tracks(positions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return the point count, duration, length and maximum speed of each daily track of an unsurveyed receiver."""
    unsurveyed_fixes = lookup_join(
        get_valid_fixes(positions),
        get_surveyed_stations(stations).select("station"),
        ["station"],
        "left_anti",
    )
    track_window = Window.partitionBy(_SERIES_KEYS).orderBy("timestamp")
    previous_point = lag(struct("timestamp", "latitude", "longitude")).over(
        track_window
    )
    segment_length = distance_m(
        "previous.latitude", "previous.longitude", "latitude", "longitude"
    )
    return (
        unsurveyed_fixes.groupBy(*_SERIES_KEYS, "timestamp")
        .agg(expr(f"min({BEST_FIX}) AS point"))
        .select(*_SERIES_KEYS, "timestamp", "point.latitude", "point.longitude")
        .withColumn("previous", previous_point)
        .withColumn("leg", when(col("previous").isNotNull(), segment_length))
        .groupBy(_SERIES_KEYS)
        .agg(
            expr("count(*) AS points"),
            expr("max(timestamp) - min(timestamp) AS duration_s"),
            expr("coalesce(sum(leg), 0) AS length_m"),
            expr("max(leg / (timestamp - previous.timestamp)) AS max_speed_mps"),
        )
    )


def diff_results(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two position tables by name, counting the rows in each and the timestamps removed, added and retained."""
    tagged_before = before.selectExpr("name", "timestamp", "1 AS old", "0 AS new")
    combined = tagged_before.union(
        after.selectExpr("name", "timestamp", "0 AS old", "1 AS new")
    )
    counts_per_second = combined.groupBy("name", "timestamp").agg(
        F.sum("old").alias("old"), F.sum("new").alias("new")
    )
    return counts_per_second.groupBy("name").agg(
        expr("sum(old) AS rows_before"),
        expr("sum(new) AS rows_after"),
        expr("count_if(new = 0) AS seconds_lost"),
        expr("count_if(old = 0) AS seconds_gained"),
        expr("count_if(old > 0 AND new > 0) AS seconds_kept"),
    )
