"""Streaming ingest, planning and parsing: each file, job and position is processed as soon as it is ready."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
    when,
)

from orbitloom.functions.solutions import is_data_line
from orbitloom.functions.times import DAY, WEEK, to_period_index, periods_between
from orbitloom.operators import matching, positions
from orbitloom.plans.ingest import ingest
from orbitloom.schemas import (
    CATALOG_SCHEMA,
    FILE_TYPES,
    INCOMING_FILES_SCHEMA,
    INT,
    LONG,
    POSITIONS_SCHEMA,
    REJECTED_LINES_SCHEMA,
    SOLVER_LINES_SCHEMA,
    STRING,
    build_schema,
)
from orbitloom.sources.datasets import empty_table
from orbitloom.sources.deliveries import Deliveries
from orbitloom.sources.folders import Folder
from orbitloom.sources.scratch import Steps
from orbitloom.sources.tables import BatchTable, VersionedTable
from orbitloom.sources.warehouse import Warehouse
from orbitloom.streaming.job import StreamJob

_RUN_OUTCOMES_SCHEMA = build_schema(
    run_id=LONG, name=STRING, config=STRING, exit_code=INT
)
_RUN_POSITIONS_SCHEMA = build_schema(
    build_schema(run_id=LONG, line_no=LONG), POSITIONS_SCHEMA
)

# A job's rover files end within the tolerance of each other and of their products' time span. The same
# holds for a file with the same name that previously produced the same job.
_MATCH_WINDOW_S = 3 * matching.END_TOLERANCE_S

# Runs and pending lines are grouped into ranges of 2 ** _RUN_BITS run IDs, assigned to buckets round-robin.
_RUN_BITS = 12
_NUM_RUN_BUCKETS = 1024


class IngestStream(StreamJob):
    """Ingests uncompressed deliveries as they arrive, deduplicating files against the catalog.

    To ingest files and archives from a folder, see `folders.FolderWatcher`.
    """

    streamed = ("incoming_files",)
    label = "stream"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse.folder / f"ingest_{self.label}")
        self.warehouse = warehouse

    def deliveries(self, batch_df: DataFrame) -> Deliveries:
        """Wrap a micro-batch as `Deliveries`."""
        return Deliveries(batch_df)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        ingest(
            self.warehouse, self.deliveries(batch_df), run=f"{self.label}-{batch_id}"
        )

    def result(self) -> DataFrame:
        return self.warehouse.catalog.read()


class ArchiveStream(IngestStream):
    """Ingests compressed deliveries as they arrive."""

    streamed = ("incoming_archives",)
    label = "archives"

    def deliveries(self, batch_df: DataFrame) -> Deliveries:
        return Deliveries(
            empty_table(batch_df.sparkSession, INCOMING_FILES_SCHEMA), batch_df
        )


class JobQueue(StreamJob):
    """Queues each job once, in the batch that registers its last input file.

    Registered rover files are partitioned by the `week` of their end time, and each batch reads only those with
    end times near its own. Products and observations with inverted time ranges are few, so they have a null
    `week` and are always read.
    """

    streamed = ("gnss_files",)

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.registered = BatchTable(
            folder / "registered",
            build_schema(CATALOG_SCHEMA, week=LONG),
            partition_by="week",
        )
        self.queue = BatchTable(folder / "queue", matching.JOB_INPUT_SCHEMA)

    def prepare(self, registrations: DataFrame) -> DataFrame:
        has_week = expr("type = 'rinex' OR type = 'obs' AND time_start <= time_end")
        is_usable = f"type IN {FILE_TYPES} AND time_start IS NOT NULL AND (time_end IS NOT NULL OR type IN ('clk', 'sp3'))"
        return registrations.filter(is_usable).withColumn(
            "week", when(has_week, to_period_index("time_end", WEEK))
        )

    def history_for(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the files from earlier batches that could belong to the same job as a file in this batch."""
        history_df = self.registered.read(before=batch_id)
        null_week_df = history_df.filter("week IS NULL").unionByName(
            batch_df.filter("week IS NULL")
        )
        set_spans = matching.candidate_set_spans(batch_df, null_week_df)
        inverted_obs = (
            null_week_df.filter("type = 'obs'")
            .select("time_start", "time_end")
            .toDF("obs_start", "obs_end")
        )
        rover_ends = batch_df.filter("type IN ('obs', 'rinex')").select("time_end")
        rover_ends = rover_ends.union(
            matching.join_covering_sets(inverted_obs, set_spans).select("obs_end")
        )
        spans = set_spans.union(rover_ends.select("time_end", "time_end"))
        start = least(*spans.columns).cast("long") - _MATCH_WINDOW_S
        end = greatest(*spans.columns).cast("long") + _MATCH_WINDOW_S
        days_df = spans.select(explode(periods_between(start, end, DAY)).alias("day"))
        days = days_df.agg(collect_set("day")).first()[0]
        in_window = col("week").isin(
            list({day * DAY // WEEK for day in days})
        ) & to_period_index("time_end", DAY).isin(days)
        return history_df.filter(col("week").isNull() | in_window)

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        with Steps(self.folder.spark) as steps:
            batch_df = steps.materialise(batch_df.distinct())
            history_df = self.history_for(batch_df, batch_id)
            self.registered.append(batch_df.subtract(history_df), batch_id)
            new_files = self.registered.read_with_batch().filter(f"batch = {batch_id}")
            self.queue.append(
                matching.new_job_inputs(new_files, history_df, steps), batch_id
            )

    def result(self) -> DataFrame:
        return self.queue.read()


def _run_bucket() -> Column:
    return pmod(shiftright("run_id", _RUN_BITS), lit(_NUM_RUN_BUCKETS))


class PositionStream(StreamJob):
    """Appends positions parsed from solver output lines once their run is known to have succeeded.

    Lines are buffered in a table until their run's outcome arrives. Because that delay is unbounded,
    a stream-stream join would have to keep every line in state indefinitely.
    Each batch reads and rewrites only the buckets that contain its runs.
    """

    streamed = ("solver_lines", "solver_runs")

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self.results = BatchTable(folder / "results", _RUN_POSITIONS_SCHEMA, "orc")
        self.rejected = BatchTable(folder / "rejected_lines", REJECTED_LINES_SCHEMA)
        self.runs = BatchTable(
            folder / "runs",
            build_schema(_RUN_OUTCOMES_SCHEMA, shelf=LONG),
            partition_by="shelf",
        )
        self.waiting = VersionedTable(
            folder / "waiting", SOLVER_LINES_SCHEMA, _run_bucket()
        )

    def prepare(self, lines: DataFrame, runs: DataFrame) -> DataFrame:
        data_lines = lines.filter(is_data_line("line"))
        return data_lines.unionByName(
            runs.select(_RUN_OUTCOMES_SCHEMA.names), allowMissingColumns=True
        )

    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = batch_df.filter("line_no IS NOT NULL").select(SOLVER_LINES_SCHEMA.names)
        self.runs.append(
            batch_df.filter("line_no IS NULL").withColumn("shelf", _run_bucket()),
            batch_id,
        )
        self.rejected.append(positions.rejected_lines(lines), batch_id)
        buckets = self.waiting.partitions_of(batch_df)
        runs = self.runs.read().filter(col("shelf").isin(buckets))
        pending_lines = self.waiting.read(buckets).union(lines)
        # Update the buffer last: a retried batch needs the previous pending lines until its results are committed.
        self.results.append(
            positions.extract_run_positions(pending_lines, runs), batch_id
        )
        self.waiting.write(
            pending_lines.join(runs, "run_id", "left_anti"), buckets, batch_id
        )

    def result(self) -> DataFrame:
        return self.results.read()
