"""Queries that replay a full dataset through each streaming job in several micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from orbitloom.sources.catalog import written_by
from orbitloom.sources.datasets import read_table, read_tables
from orbitloom.sources.scratch import scratch_folder
from orbitloom.sources.warehouse import Warehouse
from orbitloom.streaming.alerts import DisplacementAlerts
from orbitloom.streaming.intake import (
    ArchiveStream,
    IngestStream,
    JobQueue,
    PositionStream,
)
from orbitloom.streaming.job import StreamJob
from orbitloom.streaming.monitors import (
    HourlyQuality,
    LatestPositions,
    SolverHealth,
    TrackingSessions,
)
from orbitloom.streaming.replay import replay


def _replay_job(
    job_class: type[StreamJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = job_class(
        scratch_folder(spark, "stream"),
        *read_tables(spark, data_dir, *job_class.static)
    )
    return replay(job, data_dir)


def _replay_and_get_new_rows(
    job_class: type[IngestStream], spark: SparkSession, data_dir: str
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, read_table(spark, data_dir, "gnss_files"))
    existing_writes = warehouse.catalog.writes()
    return replay(job_class(warehouse), data_dir).filter(~written_by(existing_writes))


def stream_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uncompressed deliveries as they arrive and return the rows added to the catalog."""
    return _replay_and_get_new_rows(IngestStream, spark, data_dir)


def stream_ingest_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and ingest compressed deliveries as they arrive and return the rows added to the catalog."""
    return _replay_and_get_new_rows(ArchiveStream, spark, data_dir)


def stream_job_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enqueue each job once all five of its input files are registered and return the queue."""
    return _replay_job(JobQueue, spark, data_dir)


def stream_parse_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store positions as soon as their run is known to have succeeded and return the results table."""
    return _replay_job(PositionStream, spark, data_dir)


def stream_hourly_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly solution quality per network and profile and return the final table."""
    return _replay_job(HourlyQuality, spark, data_dir)


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest position per station and profile and return the final table."""
    return _replay_job(LatestPositions, spark, data_dir)


def stream_tracking_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group incoming positions into gap-based sessions and return the final table."""
    return _replay_job(TrackingSessions, spark, data_dir)


def stream_displacement_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on sustained displacement from a station's surveyed position and return the final table."""
    return _replay_job(DisplacementAlerts, spark, data_dir)


def stream_solver_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor failures and solver time per worker over a one-hour sliding window and return the final table."""
    return _replay_job(SolverHealth, spark, data_dir)
