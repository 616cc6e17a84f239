"""Ingest queries and data quality checks on incoming files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, when

from orbitloom.analytics import deliveries, single_point, splicing
from orbitloom.functions.times import epoch_day_to_date
from orbitloom.operators import coverage, registration
from orbitloom.plans.ingest import ingest, land_deliveries
from orbitloom.sources.archives import unpack
from orbitloom.sources.catalog import written_by
from orbitloom.sources.datasets import read_table, read_tables
from orbitloom.sources.deliveries import Deliveries, split_by_arrival_day
from orbitloom.sources.warehouse import Warehouse


def _catalog_after_ingest(
    catalog: DataFrame, incoming: Deliveries, force: bool
) -> DataFrame:
    warehouse = Warehouse.scratch(catalog.sparkSession, catalog)
    existing_writes = warehouse.catalog.writes()
    ingest(warehouse, incoming, force)
    return warehouse.catalog.read().withColumn("is_new", ~written_by(existing_writes))


def ingest_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all incoming files and archives, and return the updated catalog with new rows flagged."""
    catalog, files, archives = read_tables(
        spark, data_dir, "gnss_files", "incoming_files", "incoming_archives"
    )
    return _catalog_after_ingest(catalog, Deliveries(files, archives), force=False)


def ingest_forced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all valid uncompressed deliveries, even known ones, and return the catalog with new rows flagged."""
    catalog, files = read_tables(spark, data_dir, "gnss_files", "incoming_files")
    return _catalog_after_ingest(catalog, Deliveries(files), force=True)


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest daily batches with a simulated failure between landing and registration, and return the added rows.

    The first run that lands any files is aborted at that point and retried.
    """
    catalog, files = read_tables(spark, data_dir, "gnss_files", "incoming_files")
    warehouse = Warehouse.scratch(spark, catalog)
    seen_writes = warehouse.catalog.writes()
    failure_simulated = False
    run_day = when(written_by(seen_writes), lit(None).cast("date"))
    for day, batch in split_by_arrival_day(files):
        failure_simulated = (
            failure_simulated
            or land_deliveries(warehouse, batch, run=f"day-{day}").counts.new > 0
        )
        ingest(warehouse, batch, run=f"day-{day}")
        new_writes = warehouse.catalog.writes() - seen_writes
        seen_writes = seen_writes | new_writes
        run_day = run_day.when(written_by(new_writes), epoch_day_to_date(lit(day)))
    return (
        warehouse.catalog.read()
        .withColumn("run_day", run_day)
        .filter("run_day IS NOT NULL")
    )


def ingest_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all incoming files and archives, and return the outcome and storage path of each."""
    catalog, files, archives = read_tables(
        spark, data_dir, "gnss_files", "incoming_files", "incoming_archives"
    )
    warehouse = Warehouse.scratch(spark, catalog)
    return warehouse.receipts(
        ingest(warehouse, Deliveries(files, archives), receipts=True).run
    )


def splice_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return all delivered observation ranges, deduplicated by station, second and satellite."""
    files, archives = read_tables(
        spark, data_dir, "incoming_files", "incoming_archives"
    )
    spliced = splicing.splice_observations(
        registration.combine_payloads(files, unpack(archives))
    )
    return Warehouse.scratch(spark).store(spliced, "ranges")


def detect_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each uncompressed delivery's file type and the timestamps of its first and last records."""
    return coverage.detect_coverage(read_table(spark, data_dir, "incoming_files"))


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingest and return each uncompressed delivery's path and whether it is new, known or rejected."""
    return registration.preview_receipts(
        *read_tables(spark, data_dir, "incoming_files", "gnss_files")
    )


def unpack_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpack and store all archives, quarantine corrupt ones, and return each archive's codec, size and hash."""
    warehouse = Warehouse.scratch(spark)
    stored = warehouse.store(
        unpack(read_table(spark, data_dir, "incoming_archives")), "unpacked_archives"
    )
    corrupt = registration.archive_payloads(stored.filter("NOT readable"))
    warehouse.quarantine(corrupt.withColumn("reason", lit("unreadable")), run="unpack")
    return stored.selectExpr(
        "archive_id",
        "name",
        "codec",
        "readable",
        "if(readable, bigint(length(data)), NULL) AS unpacked_bytes",
        "if(readable, sha2(data, 256), NULL) AS sha256",
    )


def navigation_section_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the span of each navigation file section, flagging the one that determines the file's span."""
    return deliveries.get_navigation_section_spans(
        read_table(spark, data_dir, "incoming_files")
    )


def conflicting_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files delivered more than once and count their distinct versions."""
    return deliveries.find_conflicting_deliveries(
        read_table(spark, data_dir, "incoming_files")
    )


def observation_file_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sampling interval, gaps, out-of-order records and visible satellites per delivered observation file."""
    return deliveries.compute_observation_file_quality(
        read_table(spark, data_dir, "incoming_files")
    )


def observation_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find observation files whose header is inconsistent with their name, their records or the stations table."""
    return deliveries.audit_headers(
        *read_tables(spark, data_dir, "incoming_files", "stations")
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the latency between a file's last record and its arrival, by file type and day."""
    return deliveries.compute_delivery_latency(
        read_table(spark, data_dir, "incoming_files")
    )


def satellite_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracking stations and delivered orbit and clock epochs, by day and satellite."""
    return deliveries.compute_satellite_coverage(
        read_table(spark, data_dir, "incoming_files")
    )


def single_point_fixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate positions directly from the delivered observations and orbits."""
    return single_point.single_point_fixes(
        read_table(spark, data_dir, "incoming_files")
    )


def single_point_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the offset of each delivery's approximate positions from the station in its file name."""
    return single_point.single_point_offsets(
        *read_tables(spark, data_dir, "incoming_files", "stations")
    )
