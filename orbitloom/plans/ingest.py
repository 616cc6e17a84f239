"""Ingest pipeline: unpack deliveries, detect type and span, skip known files, then land and register the rest.

Files are landed before they are registered, and landing skips existing files. The catalog therefore never
references an unwritten file, and a run interrupted at any point can safely be retried.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from orbitloom.functions.names import base_name
from orbitloom.operators import registration
from orbitloom.plans.timing import Stopwatch
from orbitloom.schemas import REJECTED_FILES_SCHEMA
from orbitloom.sources.deliveries import Deliveries
from orbitloom.sources.files import is_valid_file_name, write_files
from orbitloom.sources.scratch import Steps
from orbitloom.sources.warehouse import Warehouse, generate_run_name


@dataclass(frozen=True)
class IngestReport:
    """Summary of an ingest run. `skipped` deliveries were already in the catalog or duplicate a registered one."""

    run: str
    deliveries: int
    rejected: int
    skipped: int
    registered: int
    seconds: dict[str, float]


@dataclass(frozen=True)
class DeliveryCounts:
    """Counts of total, rejected and new deliveries. `unstorable` counts new ones with an invalid file name."""

    deliveries: int
    rejected: int
    new: int
    unstorable: int


@dataclass(frozen=True)
class LandingResult:
    """State of a run after landing: the new files are written, but their catalog `rows` are not yet appended."""

    warehouse: Warehouse
    run: str
    rows: DataFrame
    counts: DeliveryCounts
    watch: Stopwatch
    steps: Steps

    def register(self) -> IngestReport:
        """Append any new rows to the catalog in a single write and finish the run."""
        with self.watch.stage("insert"):
            if self.counts.new:
                self.warehouse.catalog.append(self.rows)
        self.steps.release()
        delivered = self.counts.deliveries
        rejected = self.counts.rejected
        new = self.counts.new
        return IngestReport(
            self.run,
            delivered,
            rejected,
            delivered - rejected - new,
            new,
            self.watch.seconds(),
        )


def _drop_valid_content(validated: DataFrame) -> DataFrame:
    """Null out the content of valid files so the catalog lookup doesn't shuffle it. Rejected files keep theirs."""
    return validated.withColumn("data", expr("if(reason IS NULL, NULL, data)"))


def _rows_to_register(
    warehouse: Warehouse, validated: DataFrame, catalog_matches: DataFrame, force: bool
) -> DataFrame:
    if force:
        rows = registration.accepted_files(validated, warehouse.path_root)
    else:
        rows = registration.select_new_files(catalog_matches, warehouse.path_root)
    return rows.withColumn("storable", is_valid_file_name(base_name("path")))


def _count_deliveries(validated: DataFrame, new_files: DataFrame) -> DeliveryCounts:
    combined = validated.select("origin", "reason").unionByName(
        new_files.select("storable"), allowMissingColumns=True
    )
    return DeliveryCounts(
        *combined.selectExpr(
            "count(origin)", "count(reason)", "count(storable)", "count_if(!storable)"
        ).first()
    )


def _files_to_land(payloads: DataFrame, new_files: DataFrame) -> DataFrame:
    """Return the payload of the first delivery for each new path."""
    first_deliveries = (
        new_files.filter("storable")
        .groupBy("path")
        .agg(F.min("delivery").alias("delivery"))
    )
    return payloads.join(
        first_deliveries.select("delivery.*", base_name("path").alias("file_name")),
        registration.DELIVERY_KEY,
    )


def _files_to_quarantine(
    payloads: DataFrame,
    validated: DataFrame,
    new_files: DataFrame,
    counts: DeliveryCounts,
) -> DataFrame:
    rejected = validated.filter("reason IS NOT NULL").select(
        REJECTED_FILES_SCHEMA.names
    )
    if not counts.unstorable:
        return rejected
    # Files whose names are invalid on the file system are still registered, but their content is quarantined.
    unstorable = new_files.filter("NOT storable").selectExpr(
        "delivery.*", "'unstorable_name' AS reason"
    )
    return rejected.union(
        payloads.join(unstorable, registration.DELIVERY_KEY).select(
            REJECTED_FILES_SCHEMA.names
        )
    )


def land_deliveries(
    warehouse: Warehouse,
    deliveries: Deliveries,
    force: bool = False,
    run: str | None = None,
    receipts: bool = False,
) -> LandingResult:
    """Run the first phase of `ingest`: write new files to the landing zone and quarantine invalid ones."""
    stopwatch = Stopwatch()
    steps = Steps(warehouse.spark)
    run = run or generate_run_name()
    with stopwatch.stage("unpack"):
        unpacked = (
            None
            if deliveries.archives is None
            else steps.materialise(deliveries.unpacked())
        )
        payloads = registration.combine_payloads(deliveries.files, unpacked)
    with stopwatch.stage("detect"):
        validated = steps.materialise(
            _drop_valid_content(registration.validate_payloads(payloads))
        )
    with stopwatch.stage("look_up"):
        catalog_matches = steps.materialise(
            registration.match_deliveries_to_catalog(
                validated, warehouse.catalog.read()
            )
        )
        new_files = _rows_to_register(warehouse, validated, catalog_matches, force)
        counts = _count_deliveries(validated, new_files)
    with stopwatch.stage("land"):
        if counts.new:
            write_files(_files_to_land(payloads, new_files), warehouse.landing)
    with stopwatch.stage("quarantine"):
        if counts.rejected or counts.unstorable:
            warehouse.quarantine(
                _files_to_quarantine(payloads, validated, new_files, counts), run
            )
    if receipts:
        with stopwatch.stage("receipts"):
            warehouse.keep_receipts(
                registration.receipts(
                    validated, catalog_matches, warehouse.path_root, force
                ),
                run,
            )
    return LandingResult(warehouse, run, new_files, counts, stopwatch, steps)


def ingest(
    warehouse: Warehouse,
    deliveries: Deliveries,
    force: bool = False,
    run: str | None = None,
    receipts: bool = False,
) -> IngestReport:
    """Ingest deliveries into a warehouse.

    With `force`, every valid delivery is registered even if it is already in the catalog. With `receipts`, each
    delivery's outcome is stored for `Warehouse.receipts`. Rerunning with the same `run` name preserves the
    rejected files and receipts that were first written for it.
    """
    return land_deliveries(warehouse, deliveries, force, run, receipts).register()


def ingest_paths(
    warehouse: Warehouse, paths: Sequence[str], force: bool = False
) -> IngestReport:
    """Ingest from file paths, glob patterns or directories, and store a receipt for every file."""
    return ingest(
        warehouse, Deliveries.from_paths(warehouse.spark, paths), force, receipts=True
    )
