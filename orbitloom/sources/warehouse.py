"""Storage for all ingest and processing outputs, under one root folder on shared storage."""

import time
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, substr, when
from pyspark.sql.types import StructType

from orbitloom.functions.names import CATALOG_ROOT
from orbitloom.schemas import (
    RECEIPTS_SCHEMA,
    REJECTED_FILES_SCHEMA,
    REJECTED_OUTPUT_SCHEMA,
    STRING,
    TIMINGS_SCHEMA,
    build_schema,
)
from orbitloom.sources.catalog import Catalog
from orbitloom.sources.datasets import table_writer
from orbitloom.sources.folders import Folder
from orbitloom.sources.results import ResultsTable
from orbitloom.sources.scratch import scratch_folder
from orbitloom.sources.tables import BatchTable


def generate_run_name() -> str:
    """Generate a unique run name that sorts chronologically."""
    return f"{time.strftime('%Y%m%dT%H%M%S', time.gmtime())}-{uuid.uuid4().hex[:8]}"


class Warehouse:
    """Manages the landing folder, the `gnss_files` and `results` SQL tables, and the jobs' side outputs.

    New catalog paths are prefixed with `path_root`, an alias for the landing folder that defaults to its
    actual location. Set `take_over` to allow replacing a `results` table created by another application.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str = "default",
        path_root: str | None = None,
        take_over: bool = False,
    ):
        self.spark = spark
        self.database = database
        self.folder = Folder(spark, root)
        self.landing = self.folder / "landing"
        self.path_root = f"{(path_root or self.landing.uri).rstrip('/')}/"
        self.take_over = take_over
        self.rejected_lines = BatchTable(
            self.folder / "rejected_lines", REJECTED_OUTPUT_SCHEMA
        )
        self.timings = BatchTable(self.folder / "timings", TIMINGS_SCHEMA)

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        catalog: DataFrame | None = None,
        take_over: bool = False,
    ) -> "Warehouse":
        """Create a scratch warehouse in the checkpoint folder, for running a job on a copy of `catalog`."""
        root = scratch_folder(spark, "warehouse").location
        warehouse = cls(
            spark, root, f"orbitloom_{uuid.uuid4().hex}", CATALOG_ROOT, take_over
        )
        if catalog is not None:
            warehouse.catalog.append(catalog)
        return warehouse

    def table_name(self, table: str) -> str:
        """Return the qualified name of a warehouse table, creating the database if it does not exist."""
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
            {"name": self.database, "location": self.folder.uri},
        )
        return f"{self.database}.{table}"

    @cached_property
    def catalog(self) -> Catalog:
        """The `gnss_files` table."""
        return Catalog(self.table_name("gnss_files"), self.folder / "gnss_files")

    @cached_property
    def results(self) -> ResultsTable:
        """The `results` table."""
        # Avoid the `results` folder, which may belong to a managed table that is being replaced.
        return ResultsTable(
            self.table_name("results"), self.folder / "positions", self.take_over
        )

    def _keep_once(self, table: str, df: DataFrame, run: str) -> None:
        if not (self.folder / table / f"run={run}").exists():
            with (self.folder / table).publishing(f"run={run}") as staging:
                table_writer(df).parquet(staging.location)

    def _of_all_runs(self, table: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(build_schema(schema, run=STRING)).parquet(
            (self.folder / table).create().location
        )

    def quarantine(self, rejected_df: DataFrame, run: str) -> None:
        """Save a run's rejected files, unless they were already saved under that run name."""
        self._keep_once(
            "rejected_files", rejected_df.select(REJECTED_FILES_SCHEMA.names), run
        )

    def rejected_files(self) -> DataFrame:
        """Read the quarantined files, with the `run` that rejected each."""
        return self._of_all_runs("rejected_files", REJECTED_FILES_SCHEMA)

    def keep_receipts(self, receipts: DataFrame, run: str) -> None:
        """Save an ingest run's receipts, unless they were already saved under that run name."""
        self._keep_once("receipts", receipts.select(RECEIPTS_SCHEMA.names), run)

    def receipts(self, run: str) -> DataFrame:
        """Read the outcome and storage location of each delivery in an ingest run."""
        return (
            self._of_all_runs("receipts", RECEIPTS_SCHEMA)
            .filter(col("run") == run)
            .drop("run")
        )

    def store(self, df: DataFrame, table: str) -> DataFrame:
        """Save `df` as a new Parquet table in this warehouse and return that table."""
        qualified_name = self.table_name(table)
        table_writer(df).saveAsTable(
            qualified_name, format="parquet", path=(self.folder / table).uri
        )
        return self.spark.table(qualified_name)

    def locate(self, path_col: str) -> Column:
        """Resolve a column of catalog paths to full URIs from which workers can fetch the files."""
        relative_path = substr(path_col, lit(len(self.path_root) + 1))
        default_fs = Folder(self.spark, "/").uri.removesuffix("/")
        return (
            when(
                col(path_col).startswith(self.path_root),
                concat(lit(f"{self.landing.uri}/"), relative_path),
            )
            .when(col(path_col).startswith("/"), concat(lit(default_fs), path_col))
            .otherwise(col(path_col))
        )
