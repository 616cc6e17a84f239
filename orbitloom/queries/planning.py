"""Queries that match catalog files into jobs and analyse the plan before the solver runs."""

from pyspark.sql import DataFrame, SparkSession

from orbitloom.analytics import planning
from orbitloom.operators import jobs, matching, registration
from orbitloom.operators.profiles import localise, usable_profiles
from orbitloom.sources.datasets import read_table, read_tables
from orbitloom.sources.scratch import materialise, scratch_folder
from orbitloom.sources.side_files import ship


def product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join clock, orbit and ionosphere files on their start time."""
    return matching.product_sets(read_table(spark, data_dir, "gnss_files"))


def rover_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each observation file with every navigation file that starts no later and ends within an hour of it."""
    return matching.rover_pairs(read_table(spark, data_dir, "gnss_files"))


def rover_pairs_by_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair observation and navigation files using the stricter rule that their filename stems must match."""
    return matching.rover_pairs_by_stem(read_table(spark, data_dir, "gnss_files"))


def job_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every set of five catalog files with compatible time ranges for a solver run."""
    return matching.job_inputs(read_table(spark, data_dir, "gnss_files"))


def job_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result name and solver arguments for each job and profile."""
    catalog, profiles = read_tables(spark, data_dir, "gnss_files", "profiles")
    commands = jobs.with_commands(
        jobs.under_profiles(matching.job_inputs(catalog), usable_profiles(profiles))
    )
    return commands.select("name", "obs_path", "config", "result_name", "argv")


def localised_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distribute the profiles' antenna and bias files and return the profiles rewritten to use those copies.

    Use `side_files.with_side_files` on the result to resolve where tasks can find the copies.
    """
    profiles, side_files = read_tables(spark, data_dir, "profiles", "side_files")
    return ship(
        localise(profiles, side_files), side_files, scratch_folder(spark, "side-files")
    )


def job_profile_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's profile text, rewritten to reference that job's ionosphere file."""
    catalog, profiles, side_files = read_tables(
        spark, data_dir, "gnss_files", "profiles", "side_files"
    )
    return planning.get_profile_texts(
        catalog, materialise(localise(profiles, side_files))
    )


def job_input_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files to stage on workers, with job counts and a flag for local filename collisions."""
    return planning.plan_input_staging(
        *read_tables(spark, data_dir, "gnss_files", "profiles")
    )


def plan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count at each planning stage and the number of work units for a processing run."""
    return planning.plan_counts(*read_tables(spark, data_dir, "gnss_files", "profiles"))


def pending_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned jobs that have no successful solver run yet."""
    return planning.find_pending_jobs(
        *read_tables(spark, data_dir, "gnss_files", "profiles", "solver_runs")
    )


def best_job_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the input set with the longest time window for each observation file."""
    return planning.best_job_inputs(read_table(spark, data_dir, "gnss_files"))


def unplanned_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observation files that processing skips, with the reason for each."""
    return planning.find_unplanned_observations(
        read_table(spark, data_dir, "gnss_files")
    )


def jobs_unlocked_by_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the job inputs that ingesting the uncompressed deliveries would add, with the cause of each."""
    catalog, files = read_tables(spark, data_dir, "gnss_files", "incoming_files")
    matches = registration.match_deliveries_to_catalog(
        registration.validate_payloads(registration.combine_payloads(files)), catalog
    )
    return planning.find_new_job_inputs(
        registration.select_new_files(matches).drop("delivery"), catalog
    )


def result_name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find result names shared by multiple jobs, whose positions would be mixed in the output."""
    return planning.result_name_collisions(
        *read_tables(spark, data_dir, "gnss_files", "profiles")
    )
