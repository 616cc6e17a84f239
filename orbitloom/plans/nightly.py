"""Nightly pipeline that runs ingest and then processing, from incoming files to stored positions."""

from pyspark.sql import DataFrame

from orbitloom.operators.solvers import Solver
from orbitloom.plans.ingest import IngestReport, ingest
from orbitloom.plans.processing import ProcessingReport, RunOptions, process
from orbitloom.plans.timing import store_timings
from orbitloom.sources.deliveries import Deliveries
from orbitloom.sources.warehouse import Warehouse


def ingest_and_process(
    warehouse: Warehouse,
    deliveries: Deliveries,
    solver: Solver,
    profiles: DataFrame,
    side_files: DataFrame | None = None,
    options: RunOptions | None = None,
) -> tuple[IngestReport, ProcessingReport]:
    """Ingest the deliveries, process the updated catalog, and store each stage's duration in seconds."""
    ingest_report = ingest(warehouse, deliveries)
    processing_report = process(warehouse, solver, profiles, side_files, options)
    store_timings(
        warehouse, ingest=ingest_report.seconds, processing=processing_report.seconds
    )
    return ingest_report, processing_report
