"""Queries that process the catalog, store positions and report on solver runs."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from orbitloom.analytics import planning, runs, series
from orbitloom.operators import positions
from orbitloom.operators.solvers import RecordedSolver
from orbitloom.plans.merge import merge_outputs, merge_positions
from orbitloom.plans.nightly import ingest_and_process
from orbitloom.plans.processing import ProcessingRun, RunOptions, process
from orbitloom.schemas import REJECTED_LINES_SCHEMA
from orbitloom.sources.datasets import read_table, read_tables
from orbitloom.sources.deliveries import Deliveries
from orbitloom.sources.scratch import materialise, scratch_folder
from orbitloom.sources.tables import BatchTable
from orbitloom.sources.warehouse import Warehouse

# Use a single wave and large tasks: a replay takes only seconds, and each wave reads all recordings.
_REPLAY = RunOptions(waves=1, jobs_per_task=1_000_000)


def _create_scratch_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.scratch(spark, read_table(spark, data_dir, "gnss_files"))


def _load_recorded_solver(spark: SparkSession, data_dir: str) -> RecordedSolver:
    return RecordedSolver(*read_tables(spark, data_dir, "solver_runs", "solver_lines"))


def _read_deliveries(spark: SparkSession, data_dir: str) -> Deliveries:
    return Deliveries(
        *read_tables(spark, data_dir, "incoming_files", "incoming_archives")
    )


def _process_and_read_results(
    spark: SparkSession, data_dir: str, options: RunOptions
) -> DataFrame:
    warehouse = _create_scratch_warehouse(spark, data_dir)
    config_tables = read_tables(spark, data_dir, "profiles", "side_files")
    process(warehouse, _load_recorded_solver(spark, data_dir), *config_tables, options)
    return warehouse.results.read()


def process_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full catalog with the recorded solver runs and return the results table."""
    return _process_and_read_results(spark, data_dir, _REPLAY)


def process_best_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process each observation file once per profile, using only its best inputs, and return the results table."""
    return _process_and_read_results(
        spark, data_dir, replace(_REPLAY, inputs=planning.best_job_inputs)
    )


def process_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a processing run after half of its jobs, resume it and return the progress for each file."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    solver = _load_recorded_solver(spark, data_dir)
    profiles = read_table(spark, data_dir, "profiles")
    options = replace(_REPLAY, name="resumed", waves=2)
    interrupted_run = ProcessingRun(warehouse, options)
    interrupted_run.plan(profiles)
    interrupted_run.solve(solver, max_waves=1)
    process(warehouse, solver, profiles, options=options)
    return interrupted_run.journal.progress()


def job_journal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full catalog with progress logging and return each job's inputs, command line and outcome."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    solver = replace(_load_recorded_solver(spark, data_dir), log_progress=True)
    report = process(
        warehouse,
        solver,
        *read_tables(spark, data_dir, "profiles", "side_files"),
        _REPLAY,
    )
    return ProcessingRun(warehouse, RunOptions(report.run)).journal.entries()


def results_takeover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace a plain ORC table of stored positions with new processing results and return the diff per result name."""
    catalog, stored_positions = read_tables(
        spark, data_dir, "gnss_files", "stored_positions"
    )
    config_tables = read_tables(spark, data_dir, "profiles", "side_files")
    warehouse = Warehouse.scratch(spark, catalog, take_over=True)
    stored_positions.write.saveAsTable(warehouse.table_name("results"), "orc")
    previous_results = materialise(warehouse.results.read().select("name", "timestamp"))
    process(warehouse, _load_recorded_solver(spark, data_dir), *config_tables, _REPLAY)
    return series.diff_results(previous_results, warehouse.results.read())


def deliveries_to_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all pending files, process the updated catalog and return a summary per result name."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    solver = _load_recorded_solver(spark, data_dir)
    config_tables = read_tables(spark, data_dir, "profiles", "side_files")
    ingest_and_process(
        warehouse, _read_deliveries(spark, data_dir), solver, *config_tables, _REPLAY
    )
    return series.summarise_results(warehouse.results.read())


def stage_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and processing and return the recorded duration of each stage in seconds."""
    warehouse = _create_scratch_warehouse(spark, data_dir)
    profiles = read_table(spark, data_dir, "profiles")
    solver = _load_recorded_solver(spark, data_dir)
    ingest_and_process(
        warehouse, _read_deliveries(spark, data_dir), solver, profiles, options=_REPLAY
    )
    return warehouse.timings.read()


def merge_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest successful runs into a copy of the stored positions and return it with new rows flagged."""
    stored_positions, lines, solver_runs = read_tables(
        spark, data_dir, "stored_positions", "solver_lines", "solver_runs"
    )
    results = Warehouse.scratch(spark).results
    results.replace(stored_positions)
    return results.read_marked(
        merge_positions(
            results, positions.extract_latest_run_positions(lines, solver_runs)
        )
    )


def merge_output_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert solver output files into a copy of the stored positions and return it with new rows flagged."""
    stored_positions, outputs = read_tables(
        spark, data_dir, "stored_positions", "solver_outputs"
    )
    warehouse = Warehouse.scratch(spark)
    warehouse.results.replace(stored_positions)
    return warehouse.results.read_marked(merge_outputs(warehouse, outputs))


def parse_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the text output of all successful solver runs into typed positions."""
    return positions.extract_run_positions(
        *read_tables(spark, data_dir, "solver_lines", "solver_runs")
    )


def rejected_position_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine unparseable solver data lines and return them with the rejection reason."""
    quarantine = BatchTable(
        scratch_folder(spark, "rejected-lines"), REJECTED_LINES_SCHEMA
    )
    quarantine.append(
        positions.rejected_lines(read_table(spark, data_dir, "solver_lines"))
    )
    return quarantine.read()


def solver_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed solver attempts with their error messages and whether a later attempt succeeded."""
    return runs.find_solver_failures(read_table(spark, data_dir, "solver_runs"))


def run_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute run count, solver time, result row count and parallel speedup for each batch."""
    return runs.compute_run_metrics(
        *read_tables(spark, data_dir, "solver_runs", "solver_lines")
    )


def solver_stragglers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find solver runs that took more than three times the median runtime for their batch and profile."""
    return runs.find_solver_stragglers(read_table(spark, data_dir, "solver_runs"))


def wasted_solver_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the solver time spent on redundant and failed runs for each batch and profile."""
    return runs.compute_wasted_solver_time(read_table(spark, data_dir, "solver_runs"))
