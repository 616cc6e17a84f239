"""Continuous ingestion of plain or compressed files as they are moved into a folder tree."""

import math
import time

from pyspark.sql import functions as F
from pyspark.sql.functions import count

from orbitloom.plans.ingest import ingest
from orbitloom.sources.datasets import DEFAULT_BATCH_BYTES
from orbitloom.sources.deliveries import Deliveries
from orbitloom.sources.listing import LISTED_FILES_SCHEMA, list_files
from orbitloom.sources.scratch import Steps
from orbitloom.sources.tables import BatchTable
from orbitloom.sources.warehouse import Warehouse


class FolderWatcher:
    """Ingests each file in `inbox` once, regardless of name, size or age, and again if it is replaced.

    Spark's file source skips some file names and fails on others (see `listing`), so the watcher tracks its
    own progress: it logs each batch's files before ingesting them and marks the batch complete afterwards.
    """

    def __init__(
        self, warehouse: Warehouse, inbox: str, batch_bytes: int = DEFAULT_BATCH_BYTES
    ):
        self.warehouse = warehouse
        self.inbox = inbox
        self.batch_bytes = batch_bytes
        self._noted = BatchTable(
            warehouse.folder / "watch" / "files", LISTED_FILES_SCHEMA
        )
        self._done = warehouse.folder / "watch" / "done"

    def _ingest_noted(self) -> None:
        for batch_id in sorted(
            set(self._noted.batches()) - set(self._done.numbered("batch"))
        ):
            deliveries = Deliveries.from_listing(
                self._noted.read_with_batch().filter(f"batch = {batch_id}")
            )
            ingest(self.warehouse, deliveries, run=f"watch-{batch_id}", receipts=True)
            (self._done / f"batch={batch_id}").create()

    def catch_up(self) -> None:
        """Finish any interrupted batch, then ingest all new files in batches of about `batch_bytes`."""
        self._ingest_noted()
        with Steps(self.warehouse.spark) as steps:
            new_files = steps.materialise(
                list_files([self.inbox], steps).subtract(self._noted.read())
            )
            num_files, total_bytes = new_files.agg(count("*"), F.sum("length")).first()
            num_batches = min(
                num_files, math.ceil((total_bytes or 1) / self.batch_bytes)
            )
            for bucket in range(num_batches):
                self._noted.append(
                    new_files.filter(f"pmod(xxhash64(path), {num_batches}) = {bucket}")
                )
                self._ingest_noted()

    def run(self, interval_s: float) -> None:
        """Poll for and ingest new files indefinitely, sleeping `interval_s` seconds between polls."""
        while True:
            self.catch_up()
            time.sleep(interval_s)
