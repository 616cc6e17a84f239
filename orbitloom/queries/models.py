"""Model queries that train on the earlier part of a dataset and score the later part."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from orbitloom.models import errors, runs
from orbitloom.sources.datasets import read_tables

RUNS_CUTOFF = datetime(2024, 3, 12, tzinfo=timezone.utc)
POSITIONS_CUTOFF = datetime(2024, 3, 5, tzinfo=timezone.utc)


def solver_runtime_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUNS_CUTOFF
) -> DataFrame:
    """Return actual and predicted runtimes for successful runs at or after the cutoff."""
    return runs.predict_runtimes(
        *read_tables(spark, data_dir, "solver_runs", "gnss_files"), cutoff
    )


def solver_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = RUNS_CUTOFF
) -> DataFrame:
    """Return the outcome and predicted failure risk for runs at or after the cutoff."""
    return runs.predict_failures(
        *read_tables(spark, data_dir, "solver_runs", "gnss_files", "stations"), cutoff
    )


def position_error_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = POSITIONS_CUTOFF
) -> DataFrame:
    """Return actual and predicted horizontal errors for fixes at or after the cutoff."""
    return errors.predict_position_errors(
        *read_tables(spark, data_dir, "stored_positions", "stations"), cutoff
    )


def station_noise_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into three quality classes by error magnitude."""
    return errors.station_noise_clusters(
        *read_tables(spark, data_dir, "stored_positions", "stations")
    )
