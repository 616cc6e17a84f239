"""Accuracy, quality and movement queries over the stored positions and the station registry."""

from pyspark.sql import DataFrame, SparkSession

from orbitloom.analytics import (
    accuracy,
    availability,
    baselines,
    clipping,
    common_mode,
    deformation,
    outliers,
    series,
)
from orbitloom.sources.datasets import read_table, read_tables
from orbitloom.sources.warehouse import Warehouse


def _read_positions_and_stations(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "stored_positions", "stations")


def daily_station_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted mean offset for each station, profile and day."""
    return accuracy.compute_daily_station_positions(
        *_read_positions_and_stations(spark, data_dir)
    )


def position_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy per station and profile against the station's surveyed position."""
    return accuracy.compute_position_accuracy(
        *_read_positions_and_stations(spark, data_dir)
    )


def profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cheaper profile with the precise (PPP) profile at matching timestamps."""
    return accuracy.compare_profiles(read_table(spark, data_dir, "stored_positions"))


def solution_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up satellite counts and reported precision by profile, day and solution type, with subtotals."""
    return accuracy.compute_quality_rollup(
        read_table(spark, data_dir, "stored_positions")
    )


def accuracy_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate position errors by profile, grid cell and UTC hour."""
    return accuracy.build_accuracy_map(*_read_positions_and_stations(spark, data_dir))


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate daily percentiles of horizontal error for each profile."""
    return accuracy.compute_error_percentiles(
        *_read_positions_and_stations(spark, data_dir)
    )


def precision_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of true errors within the solver's reported bounds, by profile and solution type."""
    return accuracy.compute_precision_calibration(
        *_read_positions_and_stations(spark, data_dir)
    )


def convergence_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each solution takes to converge to decimetre precision."""
    return series.compute_convergence_times(
        read_table(spark, data_dir, "stored_positions")
    )


def position_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find solutions whose height is an outlier relative to the daily median."""
    return outliers.find_position_outliers(
        read_table(spark, data_dir, "stored_positions")
    )


def best_epoch_solutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the best position for each station and timestamp to a table and return that table."""
    best_solutions = series.select_best_epoch_solutions(
        read_table(spark, data_dir, "stored_positions")
    )
    return Warehouse.scratch(spark).store(best_solutions, "best_epoch_solutions")


def solution_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of each observation file's time range is covered by stored positions."""
    return availability.compute_solution_availability(
        *read_tables(spark, data_dir, "gnss_files", "stored_positions")
    )


def track_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the duration, length and maximum speed of each moving receiver's daily track."""
    return series.summarise_tracks(*_read_positions_and_stations(spark, data_dir))


def smoothed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each station's offsets with a trailing six-hour moving average."""
    return deformation.smoothed_offsets(*_read_positions_and_stations(spark, data_dir))


def station_velocities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's velocity from its daily precise positions."""
    return deformation.station_velocities(
        *_read_positions_and_stations(spark, data_dir)
    )


def displacement_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect persistent step changes in station position, e.g. after an earthquake or antenna change."""
    return deformation.displacement_steps(
        *_read_positions_and_stations(spark, data_dir)
    )


def clipped_station_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean offset and repeatability per station and profile after iterative sigma clipping."""
    return clipping.compute_clipped_station_offsets(
        *_read_positions_and_stations(spark, data_dir)
    )


def network_common_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each network's daily common-mode error, excluding per-station offsets."""
    return common_mode.estimate_network_common_mode(
        *_read_positions_and_stations(spark, data_dir)
    )


def nearest_reference_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest other surveyed station within 20 km of each solved session."""
    return baselines.find_nearest_reference_station(
        *_read_positions_and_stations(spark, data_dir)
    )


def station_subnetworks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of stations linked by baselines of at most 20 km."""
    return baselines.find_station_subnetworks(read_table(spark, data_dir, "stations"))
