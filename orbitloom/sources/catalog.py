"""Read and write the file catalog as a Spark SQL table, delimited text or a compacted, bucketed table."""

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    exists,
    get,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    split,
    when,
)

from orbitloom.schemas import CATALOG_SCHEMA, FILE_KEY
from orbitloom.sources.folders import Folder

# Hive delimited text format: no header, quoting or escaping.
FIELD_SEPARATOR = ","
NULL_MARKER = r"\N"

DEFAULT_BUCKETS = 2

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
# `monotonically_increasing_id` stores the row number within a partition in this many low bits.
_ROW_NUMBER_BITS = 33
# Matches the UUID that Spark includes in the name of every file from the same write.
_WRITE_ID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"


class Catalog:
    """The file catalog table. Created in `folder` if missing; an existing table is used regardless of format."""

    def __init__(self, table: str, folder: Folder):
        self.spark = folder.spark
        self.table = table
        if not self.spark.catalog.tableExists(table):
            self.spark.catalog.createTable(
                table, folder.create().uri, "parquet", CATALOG_SCHEMA
            )

    def read(self) -> DataFrame:
        """Refresh and read the table, so that rows appended by other sessions are included."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table)

    def append(self, df: DataFrame) -> None:
        """Append rows in a single write, sorted so that scans filtered by type can skip most of each file."""
        df.select(CATALOG_SCHEMA.names).sortWithinPartitions(
            "type", "time_start"
        ).write.insertInto(self.table)

    def writes(self) -> set[str]:
        """Return the write IDs of Spark's appends to the table. Compare two results to detect new appends."""
        return {
            write_id
            for uri in self.read().inputFiles()
            for write_id in re.findall(_WRITE_ID, uri.rpartition("/")[2])
        }


def written_by(write_ids: Iterable[str]) -> Column:
    """Return a predicate matching the `Catalog.read` rows with the given write IDs (see `Catalog.writes`)."""
    return regexp_extract("_metadata.file_name", _WRITE_ID, 0).isin(sorted(write_ids))


def write_text(catalog: DataFrame, folder: str, quarantine_path: str) -> None:
    """Write a catalog as comma-delimited text. Rows the format can't represent are quarantined as Parquet."""

    def needs_escaping(value: Column) -> Column:
        return value.rlike(f"[{FIELD_SEPARATOR}\r\n]") | (value == NULL_MARKER)

    is_invalid = exists(array("name", "type", "path"), needs_escaping).eqNullSafe(True)
    fields = (
        coalesce(col(name).cast("string"), lit(NULL_MARKER))
        for name in CATALOG_SCHEMA.names
    )
    # Readers strip a file's leading byte order mark (BOM), so add an extra BOM if the first name starts with one.
    is_first_row = (
        monotonically_increasing_id().bitwiseAND((1 << _ROW_NUMBER_BITS) - 1) == 0
    )
    extra_bom = when(
        is_first_row & col("name").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    line = concat_ws("", extra_bom, concat_ws(FIELD_SEPARATOR, *fields))
    catalog.filter(~is_invalid).select(line).write.text(folder)
    catalog.filter(is_invalid).withColumn(
        "reason", lit("not_delimitable")
    ).write.parquet(quarantine_path)


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read delimited text with the catalog schema. As in Hive, missing fields and malformed times become null."""
    columns = (
        nullif(get("fields", index), lit(NULL_MARKER))
        .try_cast(field.dataType)
        .alias(field.name)
        for index, field in enumerate(CATALOG_SCHEMA)
    )
    return (
        spark.read.text(folder)
        .select(split("value", FIELD_SEPARATOR).alias("fields"))
        .select(*columns)
    )


def compact_catalog(
    catalog: DataFrame, table: str, location: str, buckets: int = DEFAULT_BUCKETS
) -> DataFrame:
    """Deduplicate the catalog by file key into a new bucketed ORC table, and return that table.

    Each file keeps its minimum path and its count of `copies`. The table is bucketed by `time_start`, the join
    key for product files. Each task writes its own part of every bucket, so few buckets don't limit parallelism.
    """
    copies = F.sum("copies") if "copies" in catalog.columns else count("*")
    deduped = catalog.groupBy(FILE_KEY).agg(
        F.min("path").alias("path"), copies.alias("copies")
    )
    writer = (
        deduped.select(*CATALOG_SCHEMA.names, "copies")
        .write.bucketBy(buckets, "time_start")
        .sortBy("time_start")
    )
    writer.saveAsTable(table, format="orc", compression="snappy", path=location)
    return catalog.sparkSession.table(table)
