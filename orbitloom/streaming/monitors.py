"""Streaming aggregations over incoming positions and solver runs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, window

from orbitloom.analytics.offsets import get_valid_fixes, with_position_labels
from orbitloom.functions.solutions import is_fix, is_precise
from orbitloom.functions.times import HOUR, WEEK, to_period_index
from orbitloom.operators.intervals import merge_intervals
from orbitloom.schemas import BOOLEAN, DOUBLE, LONG, STRING, build_schema
from orbitloom.sources.folders import Folder
from orbitloom.sources.scratch import Steps
from orbitloom.sources.tables import VersionedTable
from orbitloom.streaming.job import StreamJob, SummaryJob

MAX_SESSION_GAP_S = 3 * HOUR

HEALTH_WINDOW = "1 hour"
HEALTH_SLIDE = "15 minutes"
# A worker is unhealthy in a window with at least MIN_HEALTH_ATTEMPTS attempts and a failure rate of at least
# 1 / UNHEALTHY_ATTEMPTS_PER_FAILURE.
MIN_HEALTH_ATTEMPTS = 10
UNHEALTHY_ATTEMPTS_PER_FAILURE = 5

_SERIES_KEYS = ["station", "profile"]


class HourlyQuality(SummaryJob):
    """Aggregates fixes, invalid rows, satellite counts and worst precision by network, profile and hour."""

    streamed = ("stored_positions",)
    static = ("stations",)

    def __init__(self, folder: Folder, stations: DataFrame):
        super().__init__(folder)
        self.networks = stations.select("station", "network")
        schema = build_schema(
            network=STRING,
            profile=STRING,
            hour_start=LONG,
            fixes=LONG,
            invalid_rows=LONG,
            precise_fixes=LONG,
            mean_satellites=DOUBLE,
            max_sdu_m=DOUBLE,
        )
        self.table = VersionedTable(
            folder / "hourly_quality", schema, to_period_index("hour_start", WEEK)
        )

    def prepare(self, positions: DataFrame) -> DataFrame:
        return (
            with_position_labels(positions)
            .join(self.networks, "station", "left")
            .withColumns({"is_fix": is_fix(), "is_precise": is_precise()})
            .selectExpr(
                "coalesce(network, 'unknown') AS network",
                "profile",
                f"timestamp - pmod(timestamp, {HOUR}) AS hour_start",
                "bigint(is_fix) AS fixes",
                "bigint(NOT is_fix) AS invalid_rows",
                "bigint(is_fix AND is_precise) AS precise_fixes",
                "if(is_fix, ns, NULL) AS mean_satellites",
                "if(is_fix, sdu_m, NULL) AS max_sdu_m",
            )
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        return summaries.groupBy("network", "profile", "hour_start").agg(
            *(
                F.sum(name).alias(name)
                for name in ("fixes", "invalid_rows", "precise_fixes")
            ),
            expr(
                "try_divide(sum(mean_satellites * fixes), sum(fixes)) AS mean_satellites"
            ),
            expr("max(max_sdu_m) AS max_sdu_m"),
        )


class SolverHealth(SummaryJob):
    """Aggregates attempts, failures and solver time per worker over a one-hour sliding window."""

    streamed = ("solver_runs",)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = build_schema(
            host=STRING,
            window_start=LONG,
            attempts=LONG,
            failures=LONG,
            solver_seconds=DOUBLE,
            unhealthy=BOOLEAN,
        )
        self.table = VersionedTable(
            folder / "solver_health", schema, to_period_index("window_start", WEEK)
        )

    def prepare(self, runs: DataFrame) -> DataFrame:
        return runs.withColumn(
            "window", window("started_at", HEALTH_WINDOW, HEALTH_SLIDE)
        ).selectExpr(
            "host",
            "unix_seconds(window.start) AS window_start",
            "1L AS attempts",
            "bigint(NOT exit_code <=> 0) AS failures",
            "if(exit_code = 0, coalesce(run_seconds, 0), 0) AS solver_seconds",
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in ("attempts", "failures", "solver_seconds")
        )
        is_unhealthy = expr(
            f"attempts >= {MIN_HEALTH_ATTEMPTS} AND failures * {UNHEALTHY_ATTEMPTS_PER_FAILURE} >= attempts"
        )
        return (
            summaries.groupBy("host", "window_start")
            .agg(*sums)
            .withColumn("unhealthy", is_unhealthy)
        )


class TrackingSessions(SummaryJob):
    """Sessionizes fixes by station and profile. A late fix can merge two sessions."""

    streamed = ("stored_positions",)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        schema = build_schema(
            station=STRING,
            profile=STRING,
            session_start=LONG,
            session_end=LONG,
            fixes=LONG,
            min_satellites=DOUBLE,
        )
        # Partition by the last week in which a fix could still extend the session.
        week = to_period_index(col("session_end") + MAX_SESSION_GAP_S, WEEK)
        self.table = VersionedTable(folder / "sessions", schema, week)

    def prepare(self, positions: DataFrame) -> DataFrame:
        return get_valid_fixes(positions).selectExpr(
            *_SERIES_KEYS,
            "timestamp AS session_start",
            "timestamp AS session_end",
            "1L AS fixes",
            "ns AS min_satellites",
        )

    def combine(self, summaries: DataFrame) -> DataFrame:
        aggregations = {"fixes": F.sum, "min_satellites": F.min}
        return merge_intervals(
            summaries,
            _SERIES_KEYS,
            "session_start",
            "session_end",
            MAX_SESSION_GAP_S,
            aggregations,
        )

    def affected(self, summary: DataFrame) -> list[int]:
        """Return all partitions from the batch's earliest week onward, as any may hold sessions to merge."""
        first_week = summary.agg(F.min(to_period_index("session_start", WEEK))).first()[
            0
        ]
        return (
            []
            if first_week is None
            else [week for week in self.table.partitions() if week >= first_week]
        )


class LatestPositions(StreamJob):
    """Tracks the latest fix and the fix count for each station and profile.

    This state does not grow over time, so it is kept in Spark's state store and only updated rows are emitted.
    """

    streamed = ("stored_positions",)
    output_mode = "update"

    def __init__(self, folder: Folder):
        super().__init__(folder)
        coordinate_fields = dict.fromkeys(
            ("latitude", "longitude", "height", "sdu_m"), DOUBLE
        )
        schema = build_schema(
            station=STRING,
            profile=STRING,
            name=STRING,
            timestamp=LONG,
            **coordinate_fields,
            fixes=LONG,
        )
        self.table = VersionedTable(folder / "latest_positions", schema)

    def prepare(self, positions: DataFrame) -> DataFrame:
        sort_key = "struct(-timestamp AS age, sdu_m, name, latitude, longitude, height, timestamp)"
        return (
            get_valid_fixes(positions)
            .groupBy(_SERIES_KEYS)
            .agg(expr(f"min({sort_key}) AS latest"), expr("count(*) AS fixes"))
            .select("*", "latest.*")
            .select(self.table.schema.names)
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with Steps(self.folder.spark) as steps:
            updates = steps.materialise(batch_df)
            self.table.write(
                self.table.read()
                .join(updates, _SERIES_KEYS, "left_anti")
                .unionByName(updates),
                batch=batch_id,
            )

    def result(self) -> DataFrame:
        return self.table.read()
