"""Micro-batch tests for the streaming jobs: late data, restarts, and mid-batch failures."""

from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from orbitloom.schemas import STATIONS_SCHEMA, TABLE_SCHEMAS
from orbitloom.sources.datasets import read_table_stream
from orbitloom.sources.folders import Folder
from orbitloom.streaming.alerts import DisplacementAlerts
from orbitloom.streaming.intake import IngestStream, JobQueue, PositionStream
from orbitloom.streaming.job import StreamJob
from orbitloom.streaming.monitors import (
    HourlyQuality,
    LatestPositions,
    SolverHealth,
    TrackingSessions,
)
from tests import samples
from tests.samples import (
    DAY,
    HOUR,
    MIDNIGHT,
    daily_observation,
    position,
    solution_line,
    solver_run,
)
from tests.support import Stopped, assert_rows, create_df, local_path, write_rows

OBSERVATION = daily_observation("abcd.24o")
STATION = ("abcd", "net", None, 0.0, 0.0, 0.0)


@pytest.fixture(autouse=True)
def stop_after_every_write(monkeypatch):
    """Interrupt a job after each committed write in its second micro-batch, forcing Spark to replay that batch."""
    original_move_to = Folder.move_to
    interrupted_targets = []

    def move_and_interrupt(staging_folder: Folder, target: Folder) -> None:
        original_move_to(staging_folder, target)
        if target.location.endswith(("batch=1", "version=1", "run=stream-1")):
            interrupted_targets.append(target)
            raise Stopped

    monkeypatch.setattr(Folder, "move_to", move_and_interrupt)
    yield
    assert interrupted_targets


class MicroBatchFeeder:
    """Feeds a job one micro-batch per call, starting the query each time and retrying on simulated interruptions."""

    def __init__(self, job: StreamJob):
        self.job = job
        self._inbox = local_path(job.folder) / "inbox"
        self._numbers = count()
        for table_name in job.streamed:
            (self._inbox / f"{table_name}.parquet").mkdir(parents=True)

    def __call__(self, *rows_per_table):
        for table_name, rows in zip(self.job.streamed, rows_per_table, strict=True):
            write_rows(
                self._inbox
                / f"{table_name}.parquet"
                / f"{next(self._numbers)}.parquet",
                rows,
                TABLE_SCHEMAS[table_name],
            )
        while True:
            streams = (
                read_table_stream(self.job.folder.spark, str(self._inbox), table_name)
                for table_name in self.job.streamed
            )
            try:
                self.job.start(*streams, availableNow=True).awaitTermination()
                return self.job.result()
            except StreamingQueryException as error:
                if Stopped.__name__ not in str(error):
                    raise


def test_ingest_deduplicates_redelivered_files(warehouse):
    run_batch = MicroBatchFeeder(IngestStream(warehouse))
    valid_file = ("abcd.24o", samples.observations(*OBSERVATION[3:]))
    invalid_file = ("bad.24o", "")
    assert_rows(run_batch(samples.deliveries([valid_file])), [OBSERVATION])
    catalog_df = run_batch(
        samples.deliveries([valid_file, invalid_file, ("efgh.24o", valid_file[1])])
    )
    assert_rows(catalog_df, [OBSERVATION, daily_observation("efgh.24o")])
    assert warehouse.rejected_files().count() == 1


def test_job_is_enqueued_exactly_once_when_last_input_file_arrives(warehouse):
    run_batch = MicroBatchFeeder(JobQueue(warehouse.folder))
    *early_products, late_product = samples.products()
    assert run_batch([OBSERVATION, *early_products]).isEmpty()
    assert_rows(run_batch([late_product, late_product]).select("name"), [("abcd.24o",)])
    renamed_product = ("renamed", *late_product[1:])
    queue_df = run_batch([OBSERVATION, renamed_product, daily_observation("efgh.24o")])
    assert_rows(queue_df.select("name"), [("abcd.24o",), ("efgh.24o",)])


def test_job_queue_reads_only_history_near_batch_time_range(warehouse):
    job = JobQueue(warehouse.folder)
    old_timestamp = MIDNIGHT - 30 * DAY
    run_batch = MicroBatchFeeder(job)
    run_batch(
        [daily_observation("old.24o", old_timestamp), *samples.products(old_timestamp)]
    )
    run_batch([OBSERVATION, *samples.products()])
    batch_df = job.prepare(
        create_df(
            warehouse.spark,
            [daily_observation("efgh.24o")],
            TABLE_SCHEMAS["gnss_files"],
        )
    )
    history_df = (
        job.history_for(batch_df, 2).filter("type IN ('obs', 'rinex')").drop("week")
    )
    assert_rows(history_df, [OBSERVATION, samples.products()[0]])


def test_unaffected_pending_line_partitions_are_not_rewritten(warehouse):
    job = PositionStream(warehouse.folder)
    line = solution_line(MIDNIGHT)
    run_batch = MicroBatchFeeder(job)
    run_batch([(1, 1, line), (1_000_000, 1, line)], [])
    partitions_before = job.waiting.partitions()
    assert_rows(run_batch([], [solver_run(1, OBSERVATION)]).select("run_id"), [(1,)])
    assert job.waiting.partitions() == {
        partition: path for partition, path in partitions_before.items() if partition
    }
    assert_rows(job.waiting.read(), [(1_000_000, 1, line)])


def test_new_position_rewrites_only_affected_alert_partition(warehouse):
    stations = [(code, *STATION[1:]) for code in ("abcd", "efgh", "ijkl", "mnop")]
    job = DisplacementAlerts(
        warehouse.folder, create_df(warehouse.spark, stations, STATIONS_SCHEMA)
    )
    run_batch = MicroBatchFeeder(job)
    run_batch(
        [
            position(f"{code}_P", timestamp, latitude=1)
            for code, *_ in stations
            for timestamp in range(3)
        ]
    )
    paths_before = set(job.alerts.partitions().values())
    alerts_df = run_batch([position("abcd_P", 3, latitude=1)])
    assert_rows(
        alerts_df.select("station", "readings"),
        [("abcd", 4), ("efgh", 3), ("ijkl", 3), ("mnop", 3)],
    )
    assert (
        len(paths_before)
        > len(paths_before - set(job.alerts.partitions().values()))
        == 1
    )


def test_lines_are_buffered_until_solver_run_succeeds(warehouse):
    job = PositionStream(warehouse.folder)
    run_batch = MicroBatchFeeder(job)
    line = solution_line(MIDNIGHT)
    assert run_batch(
        [(1, 1, line), (2, 1, line), (3, 1, line), (1, 2, "cut")],
        [solver_run(4, OBSERVATION)],
    ).isEmpty()
    positions_df = run_batch(
        [(4, 1, line)],
        [solver_run(1, OBSERVATION), solver_run(2, OBSERVATION, exit_code=1)],
    )
    assert_rows(positions_df.select("run_id", "line_no"), [(1, 1), (4, 1)])
    assert_rows(job.waiting.read(), [(3, 1, line)])
    assert_rows(job.rejected.read(), [(1, 2, "cut", 1, "token_count")])


def test_late_rows_update_their_hourly_aggregate(warehouse):
    run_batch = MicroBatchFeeder(
        HourlyQuality(
            warehouse.folder, create_df(warehouse.spark, [STATION], STATIONS_SCHEMA)
        )
    )
    later_timestamp = MIDNIGHT + 400 * DAY
    run_batch(
        [
            position("abcd_P", MIDNIGHT, ns=4),
            position("else_P", later_timestamp, height=float("nan")),
        ]
    )
    expected = [
        ("net", "P", MIDNIGHT, 3, 0, 1, 8.0, 0.5),
        ("unknown", "P", later_timestamp, 0, 1, 0, None, None),
    ]
    assert_rows(
        run_batch([position("ABCD_P", MIDNIGHT + HOUR - 1, ns=10, q=5, sdu_m=0.5)] * 2),
        expected,
    )


def test_out_of_order_position_does_not_overwrite_latest(warehouse):
    run_batch = MicroBatchFeeder(LatestPositions(warehouse.folder))
    run_batch(
        [
            position("abcd_P", MIDNIGHT),
            position("efgh_P", MIDNIGHT),
            position("ijkl_P", MIDNIGHT),
        ]
    )
    latest_df = run_batch(
        [position("abcd_P", MIDNIGHT - 1), position("efgh_P", MIDNIGHT + 1)]
    )
    expected = [("abcd", MIDNIGHT, 2), ("efgh", MIDNIGHT + 1, 2), ("ijkl", MIDNIGHT, 1)]
    assert_rows(latest_df.select("station", "timestamp", "fixes"), expected)


def test_late_position_merges_sessions_across_weekly_partitions(warehouse):
    run_batch = MicroBatchFeeder(TrackingSessions(warehouse.folder))
    start_time = -4 * HOUR
    middle_time = -HOUR
    end_time = 2 * HOUR
    assert (
        run_batch(
            [position("abcd_P", start_time), position("abcd_P", end_time)]
        ).count()
        == 2
    )
    assert_rows(
        run_batch([position("abcd_P", middle_time, ns=5)]),
        [("abcd", "P", start_time, end_time, 3, 5.0)],
    )


def test_late_position_splits_or_retracts_alert(warehouse):
    run_batch = MicroBatchFeeder(
        DisplacementAlerts(
            warehouse.folder, create_df(warehouse.spark, [STATION], STATIONS_SCHEMA)
        )
    )
    timestamps = [0, 10, DAY, 2 * DAY, 30 * DAY, 30 * DAY + 10]
    displaced_positions = [
        position("abcd_P", timestamp, latitude=1 / 111_320) for timestamp in timestamps
    ]
    assert_rows(
        run_batch(displaced_positions), [("abcd", 0, DAY, timestamps[-1], 6, 1.0)]
    )
    split_alerts = [
        ("abcd", 0, DAY, DAY, 3, 1.0),
        ("abcd", 2 * DAY, timestamps[-1], timestamps[-1], 3, 1.0),
    ]
    assert_rows(run_batch([position("abcd_P", DAY + 1)]), split_alerts)
    assert_rows(run_batch([position("abcd_Q", 30 * DAY)]), split_alerts[:1])


def test_worker_is_flagged_unhealthy_on_tenth_attempt(warehouse):
    run_batch = MicroBatchFeeder(SolverHealth(warehouse.folder))
    runs = [
        solver_run(run_id, OBSERVATION, exit_code=code)
        for run_id, code in enumerate([1, None, *[0] * 8])
    ]
    window_starts = [MIDNIGHT - 900 * offset for offset in range(4)]
    assert_rows(
        run_batch(runs[:9]),
        [("worker-1", start, 9, 2, 70.0, False) for start in window_starts],
    )
    assert_rows(
        run_batch(runs[9:]),
        [("worker-1", start, 10, 2, 80.0, True) for start in window_starts],
    )
