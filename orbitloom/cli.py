"""Command-line interface. Jobs print a final report as one JSON line; listings print a table or write Parquet."""

import argparse
import json
import logging
import shlex
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orbitloom.analytics.catalog import audit, listing
from orbitloom.analytics.planning import best_job_inputs
from orbitloom.operators import matching, registration
from orbitloom.operators.solvers import ExternalSolver, RecordedSolver, Solver
from orbitloom.plans.ingest import ingest_paths
from orbitloom.plans.merge import merge_output_files
from orbitloom.plans.nightly import ingest_and_process
from orbitloom.plans.processing import ProcessingRun, RunOptions, process
from orbitloom.plans.timing import store_timings
from orbitloom.queries import all_queries
from orbitloom.session import build_session
from orbitloom.sources import catalog
from orbitloom.sources.datasets import (
    DEFAULT_BATCH_BYTES,
    read_tables,
    read_table_stream,
)
from orbitloom.sources.deliveries import Deliveries
from orbitloom.sources.folders import Folder
from orbitloom.sources.side_files import read_local_profiles
from orbitloom.sources.warehouse import Warehouse
from orbitloom.streaming import alerts, intake, monitors
from orbitloom.streaming.folders import FolderWatcher

Arguments = argparse.Namespace

_INPUT_CHOICES = {"all": matching.job_inputs, "best": best_job_inputs}
_STREAM_JOBS = {
    "job-queue": intake.JobQueue,
    "positions": intake.PositionStream,
    "hourly-quality": monitors.HourlyQuality,
    "latest-positions": monitors.LatestPositions,
    "tracking-sessions": monitors.TrackingSessions,
    "solver-health": monitors.SolverHealth,
    "displacement-alerts": alerts.DisplacementAlerts,
}


def _create_warehouse(spark: SparkSession, args: Arguments) -> Warehouse:
    return Warehouse(
        spark, args.warehouse, args.database, args.path_root, args.take_over
    )


def _create_solver(spark: SparkSession, args: Arguments) -> Solver:
    if args.recorded:
        return RecordedSolver(
            *read_tables(spark, args.recorded, "solver_runs", "solver_lines")
        )
    if args.ship_solver:
        return ExternalSolver.ship(spark, args.ship_solver, args.timeout)
    return ExternalSolver(shlex.split(args.solver), args.timeout)


def _build_run_options(args: Arguments) -> RunOptions:
    def select_inputs(files: DataFrame) -> DataFrame:
        return _INPUT_CHOICES[args.inputs](
            matching.filter_observed_since(files, args.since) if args.since else files
        )

    return RunOptions(
        args.run_name,
        args.waves,
        args.jobs_per_task,
        select_inputs,
        merge=args.since is not None,
    )


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show(args.rows, truncate=False)


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Detect, land and register files, and show the outcome for each."""
    warehouse = _create_warehouse(spark, args)
    report = ingest_paths(warehouse, args.files, args.force)
    store_timings(warehouse, ingest=report.seconds)
    _write_or_show(
        warehouse.receipts(report.run).select("source_path", "outcome", "path"), args
    )
    print(json.dumps(asdict(report)))


def _process(spark: SparkSession, args: Arguments) -> None:
    """Run the solver on the whole catalog with the given profiles and replace the results table."""
    warehouse = _create_warehouse(spark, args)
    settings = read_local_profiles(spark, args.profiles)
    report = process(
        warehouse, _create_solver(spark, args), *settings, _build_run_options(args)
    )
    store_timings(warehouse, processing=report.seconds)
    print(json.dumps(asdict(report)))


def _run(spark: SparkSession, args: Arguments) -> None:
    """Ingest files, then process the updated catalog."""
    deliveries = Deliveries.from_paths(spark, args.files)
    settings = read_local_profiles(spark, args.profiles)
    ingest_report, processing_report = ingest_and_process(
        _create_warehouse(spark, args),
        deliveries,
        _create_solver(spark, args),
        *settings,
        _build_run_options(args),
    )
    print(
        json.dumps(
            {"ingest": asdict(ingest_report), "processing": asdict(processing_report)}
        )
    )


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Merge a solver's .pos files into the results table."""
    print(
        json.dumps(
            {"revision": merge_output_files(_create_warehouse(spark, args), args.files)}
        )
    )


def _detect(spark: SparkSession, args: Arguments) -> None:
    """Show the type and time span of files, without storing anything."""
    deliveries = Deliveries.from_paths(spark, args.files)
    validated = registration.validate_payloads(
        registration.combine_payloads(deliveries.files, deliveries.unpacked())
    )
    _write_or_show(
        validated.select("source_path", "type", "time_start", "time_end", "reason"),
        args,
    )


def _list(spark: SparkSession, args: Arguments) -> None:
    """Show the catalog with readable times."""
    _write_or_show(listing(_create_warehouse(spark, args).catalog.read()), args)


def _audit(spark: SparkSession, args: Arguments) -> None:
    """Show the catalog's invalid rows."""
    warehouse = _create_warehouse(spark, args)
    _write_or_show(audit(warehouse.catalog.read(), warehouse.path_root), args)


def _results(spark: SparkSession, args: Arguments) -> None:
    """Show the stored positions."""
    _write_or_show(_create_warehouse(spark, args).results.read(), args)


def _journal(spark: SparkSession, args: Arguments) -> None:
    """Show the inputs, command line and outcome of each job of a run; with --progress, its log so far."""
    run = ProcessingRun(_create_warehouse(spark, args), RunOptions(args.run_name))
    _write_or_show(
        (
            run.progress().orderBy("time", ascending=False)
            if args.progress
            else run.journal.entries()
        ),
        args,
    )


def _import_catalog(spark: SparkSession, args: Arguments) -> None:
    """Append a folder of comma-delimited catalog text to the catalog."""
    _create_warehouse(spark, args).catalog.append(catalog.read_text(spark, args.folder))


def _export_catalog(spark: SparkSession, args: Arguments) -> None:
    """Export the catalog as comma-delimited text, writing rejected rows to FOLDER.rejected."""
    catalog.write_text(
        _create_warehouse(spark, args).catalog.read(),
        args.folder,
        f"{args.folder.rstrip('/')}.rejected",
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Write the deduplicated catalog as a new bucketed ORC table."""
    warehouse = _create_warehouse(spark, args)
    location = (warehouse.folder / args.table).uri
    catalog.compact_catalog(
        warehouse.catalog.read(),
        warehouse.table_name(args.table),
        location,
        args.buckets,
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Ingest files as they arrive in a folder, resuming from the last checkpoint."""
    watcher = FolderWatcher(
        _create_warehouse(spark, args), args.folder, args.batch_bytes
    )
    if args.once:
        watcher.catch_up()
    else:
        watcher.run(args.interval)


def _stream(spark: SparkSession, args: Arguments) -> None:
    """Update a table incrementally as Parquet files arrive in a dataset; with --once, show it at the end."""
    job_class = _STREAM_JOBS[args.job]
    job = job_class(
        Folder(spark, args.folder), *read_tables(spark, args.data, *job_class.static)
    )
    streams = (
        read_table_stream(spark, args.data, table, args.batch_bytes)
        for table in job.streamed
    )
    trigger = (
        {"availableNow": True}
        if args.once
        else {"processingTime": f"{args.interval} seconds"}
    )
    job.start(*streams, **trigger).awaitTermination()
    _write_or_show(job.result(), args)


def _query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a dataset folder."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _build_warehouse_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--warehouse", required=True, help="shared folder for landed files and tables"
    )
    parser.add_argument(
        "--database",
        default="default",
        help="SQL database of the catalog and results tables",
    )
    parser.add_argument(
        "--path-root", help="prefix of catalog paths that stands for the landing folder"
    )
    parser.add_argument(
        "--take-over",
        action="store_true",
        help="use a results table that another program made",
    )
    return parser


def _build_processing_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    solver_group = parser.add_mutually_exclusive_group(required=True)
    solver_group.add_argument(
        "--solver", metavar="COMMAND", help="solver that is installed on the workers"
    )
    solver_group.add_argument(
        "--ship-solver", metavar="PROGRAM", help="solver program to send to the workers"
    )
    solver_group.add_argument(
        "--recorded",
        metavar="DATASET",
        help="take the solver's answers from recorded runs",
    )
    parser.add_argument(
        "--timeout", type=float, help="seconds after which a solver call is given up"
    )
    parser.add_argument(
        "--run-name", help="name of the run; the name of a stopped run resumes it"
    )
    parser.add_argument(
        "--waves",
        type=int,
        default=RunOptions.waves,
        help="parts that are stored one by one",
    )
    parser.add_argument(
        "--jobs-per-task",
        type=int,
        default=RunOptions.jobs_per_task,
        help="most jobs in a task",
    )
    parser.add_argument(
        "--inputs",
        choices=_INPUT_CHOICES,
        default="all",
        help="sets of inputs for an observation",
    )
    parser.add_argument(
        "--since",
        type=date.fromisoformat,
        help="solve from this day on, and keep other results",
    )
    return parser


def _build_output_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument("--output", help="write all rows as Parquet to this new folder")
    parser.add_argument(
        "--rows", type=int, default=100, help="rows to print if there is no --output"
    )
    return parser


def _build_stream_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--once",
        action="store_true",
        help="stop when all that is there now has been handled",
    )
    parser.add_argument(
        "--interval", type=int, default=60, help="seconds between looks for new files"
    )
    parser.add_argument(
        "--batch-bytes",
        type=int,
        default=DEFAULT_BATCH_BYTES,
        help="input bytes for one batch",
    )
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. Each subcommand sets `action` to its handler function."""
    parser = argparse.ArgumentParser(
        prog="orbitloom", description="Batch processing of GNSS files on Spark."
    )
    parser.add_argument(
        "--hive",
        action="store_true",
        help="keep table definitions in the Hive metastore",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    warehouse_parser = _build_warehouse_parser()
    processing_parser = _build_processing_parser()
    output_parser = _build_output_parser()
    streaming_parser = _build_stream_parser()

    def add_command(
        name: str, action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        return subparser

    files_kwargs = {
        "nargs": "+",
        "metavar": "FILE",
        "help": "files, glob patterns or folders",
    }
    profiles_kwargs = {
        "nargs": "+",
        "metavar": "PROFILE",
        "help": "solver option files ending in .conf",
    }
    dataset_kwargs = {
        "required": True,
        "help": "folder with one <table>.parquet for each table",
    }

    ingest = add_command("ingest", _ingest, warehouse_parser, output_parser)
    ingest.add_argument("files", **files_kwargs)
    ingest.add_argument(
        "--force",
        action="store_true",
        help="register files even if the catalog has them",
    )
    add_command("process", _process, warehouse_parser, processing_parser).add_argument(
        "profiles", **profiles_kwargs
    )
    run = add_command("run", _run, warehouse_parser, processing_parser)
    run.add_argument("files", **files_kwargs)
    run.add_argument("--profiles", required=True, **profiles_kwargs)
    add_command("merge", _merge, warehouse_parser).add_argument("files", **files_kwargs)

    add_command("detect", _detect, output_parser).add_argument("files", **files_kwargs)
    add_command("list", _list, warehouse_parser, output_parser)
    add_command("audit", _audit, warehouse_parser, output_parser)
    add_command("results", _results, warehouse_parser, output_parser)
    journal = add_command("journal", _journal, warehouse_parser, output_parser)
    journal.add_argument("run_name", metavar="RUN")
    journal.add_argument(
        "--progress",
        action="store_true",
        help="show the latest starts and ends of jobs",
    )
    add_command("import-catalog", _import_catalog, warehouse_parser).add_argument(
        "folder"
    )
    add_command("export-catalog", _export_catalog, warehouse_parser).add_argument(
        "folder"
    )
    compact = add_command("compact", _compact, warehouse_parser)
    compact.add_argument("table", help="name of the new table")
    compact.add_argument("--buckets", type=int, default=catalog.DEFAULT_BUCKETS)

    add_command("watch", _watch, warehouse_parser, streaming_parser).add_argument(
        "folder", help="folder in which files arrive"
    )
    stream = add_command("stream", _stream, streaming_parser, output_parser)
    stream.add_argument("job", choices=_STREAM_JOBS)
    stream.add_argument(
        "folder", help="shared folder for the job's tables and saved progress"
    )
    stream.add_argument("--data", **dataset_kwargs)
    query = add_command("query", _query, output_parser)
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--data", **dataset_kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, creating a session if needed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("orbitloom").setLevel(logging.INFO)
    args.action(build_session(hive=args.hive), args)
