"""Alerts for stations whose precise positions show a sustained displacement from their reference position.

A *reading* is a station's minimum horizontal offset at a given second. Consecutive readings above the
threshold form a *streak*, identified by its `anchor`: the timestamp of the last preceding reading within
the threshold. A streak of at least `ALERT_READINGS` readings raises an alert.

A late fix can split any streak, so all readings are retained. Each batch recomputes the streaks for the
affected stations and days, then rebuilds those stations' alerts from the compact daily summaries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, pmod, xxhash64
from pyspark.sql.types import ArrayType

from orbitloom.analytics.offsets import offsets
from orbitloom.functions.solutions import is_precise
from orbitloom.functions.times import DAY, WEEK, to_period_index
from orbitloom.operators.skew import lookup_join
from orbitloom.schemas import BOOLEAN, DOUBLE, LONG, STRING, build_schema
from orbitloom.sources.folders import Folder
from orbitloom.sources.tables import BatchTable, VersionedTable
from orbitloom.streaming.job import StreamJob

ALERT_OFFSET_M = 0.15
ALERT_READINGS = 3
# The alerts table is hash-partitioned by station.
_ALERT_PARTITIONS = 16

_READINGS_SCHEMA = build_schema(
    station=STRING, week=LONG, day=LONG, timestamp=LONG, horizontal=DOUBLE
)
_STREAKS_SCHEMA = build_schema(
    station=STRING,
    week=LONG,
    day=LONG,
    anchor=LONG,
    opening=ArrayType(LONG),
    ended_at=LONG,
    readings=LONG,
    peak_m=DOUBLE,
    at_edge=BOOLEAN,
)
_ALERTS_SCHEMA = build_schema(
    station=STRING,
    started_at=LONG,
    raised_at=LONG,
    ended_at=LONG,
    readings=LONG,
    peak_m=DOUBLE,
)


def _find_daily_streaks(readings: DataFrame) -> DataFrame:
    """Find the streaks per station and day that qualify as alerts, or could once merged across midnight.

    A day's first streak has no anchor yet. Its last is retained even if empty, to carry its anchor forward.
    Both are flagged `at_edge`. `opening` holds the timestamps of a streak's first `ALERT_READINGS` readings.
    """
    station_day_keys = ["station", "week", "day"]
    day_window = Window.partitionBy(station_day_keys)
    last_normal_ts = expr(f"max(if(horizontal > {ALERT_OFFSET_M}, NULL, timestamp))")
    row_number = F.row_number().over(
        Window.partitionBy(*station_day_keys, "anchor").orderBy("timestamp")
    )
    first_ts_exprs = (
        f"min(if(place = {rank}, timestamp, NULL))"
        for rank in range(1, ALERT_READINGS + 1)
    )
    return (
        readings.groupBy(*station_day_keys, "timestamp")
        .agg(F.min("horizontal").alias("horizontal"))
        .withColumns(
            {
                "anchor": last_normal_ts.over(day_window.orderBy("timestamp")),
                "last_calm": last_normal_ts.over(day_window),
            }
        )
        # The anchor reading gets `place` 0, so readings above the threshold are numbered from 1.
        .withColumn("place", row_number - col("anchor").isNotNull().cast("int"))
        .groupBy(
            *station_day_keys,
            "anchor",
            expr("anchor IS NULL OR anchor = last_calm").alias("at_edge"),
        )
        .agg(
            expr(f"array_compact(array({', '.join(first_ts_exprs)})) AS opening"),
            expr("max(timestamp) FILTER (WHERE place > 0) AS ended_at"),
            expr("count_if(place > 0) AS readings"),
            expr("max(horizontal) FILTER (WHERE place > 0) AS peak_m"),
        )
        .filter(f"at_edge OR readings >= {ALERT_READINGS}")
    )


def _merge_streaks_into_alerts(streaks: DataFrame) -> DataFrame:
    """Merge streaks across midnight (at most two per station and day) and return all that qualify as alerts."""
    prior_days_window = (
        Window.partitionBy("station")
        .orderBy("day")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    merged_streaks = (
        streaks.filter("at_edge")
        .withColumn(
            "anchor", coalesce("anchor", F.max("anchor").over(prior_days_window))
        )
        .groupBy("station", "anchor")
        .agg(
            expr("sort_array(flatten(collect_list(opening))) AS opening"),
            expr("max(ended_at) AS ended_at"),
            expr("sum(readings) AS readings"),
            expr("max(peak_m) AS peak_m"),
        )
    )
    return (
        merged_streaks.union(
            streaks.filter("NOT at_edge").select(merged_streaks.columns)
        )
        .filter(f"readings >= {ALERT_READINGS}")
        .selectExpr(
            "*",
            "opening[0] AS started_at",
            f"opening[{ALERT_READINGS - 1}] AS raised_at",
        )
    )


class DisplacementAlerts(StreamJob):
    """Maintains a table of ongoing and ended alerts from a stream of positions."""

    streamed = ("stored_positions",)
    static = ("stations",)

    def __init__(self, folder: Folder, stations: DataFrame):
        super().__init__(folder)
        self.stations = stations
        self.readings = BatchTable(
            folder / "readings", _READINGS_SCHEMA, partition_by=["week"]
        )
        self.stretches = VersionedTable(
            folder / "stretches", _STREAKS_SCHEMA, col("week")
        )
        station_bucket = pmod(xxhash64("station"), lit(_ALERT_PARTITIONS))
        self.alerts = VersionedTable(folder / "alerts", _ALERTS_SCHEMA, station_bucket)

    def prepare(self, positions: DataFrame) -> DataFrame:
        period_cols = {
            "week": to_period_index("timestamp", WEEK),
            "day": to_period_index("timestamp", DAY),
        }
        return (
            offsets(positions.filter(is_precise()), self.stations)
            .withColumns(period_cols)
            .select(_READINGS_SCHEMA.names)
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        self.readings.append(batch_df, batch_id)
        readings = self.readings.read_with_batch()
        new_readings = readings.filter(f"batch = {batch_id}")
        weeks, days, buckets = new_readings.agg(
            *map(collect_set, ("week", "day", self.alerts.partition))
        ).first()
        if not days:
            return
        station_days = new_readings.select("station", "day").distinct()
        stations = new_readings.select("station").distinct()
        candidate_readings = readings.filter(
            col("week").isin(weeks) & col("day").isin(days)
        )
        recomputed_df = _find_daily_streaks(
            lookup_join(
                candidate_readings, station_days, station_days.columns, "left_semi"
            )
        )
        unchanged_df = self.stretches.read(weeks).join(
            station_days, station_days.columns, "left_anti"
        )
        self.stretches.write(unchanged_df.unionByName(recomputed_df), weeks, batch_id)

        recomputed_df = _merge_streaks_into_alerts(
            self.stretches.read().join(stations, "station", "left_semi")
        ).select(_ALERTS_SCHEMA.names)
        self.alerts.write(
            self.alerts.read(buckets)
            .join(stations, "station", "left_anti")
            .union(recomputed_df),
            buckets,
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()
