"""Dataset readers and writers. A dataset is a folder with one `<table>.parquet` file or folder per archive table."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from orbitloom.schemas import BINARY, TABLE_SCHEMAS
from orbitloom.sources.folders import Folder

# Text tables compress so well that a few megabytes, which Spark reads in a single task, take seconds to parse.
_TEXT_TABLES = ("incoming_files", "incoming_archives", "solver_lines", "solver_outputs")
_MIN_REPARTITION_BYTES = 1 << 20
_MAX_REPARTITION_BYTES = 128 << 20

DEFAULT_BATCH_BYTES = 64 << 30

# By default, Parquet checks the row group size only every 100 rows or more. When rows contain whole files,
# that would produce multi-gigabyte row groups, which writers and readers buffer in memory.
_WHOLE_FILE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 4,
}


def table_location(data_dir: str, table: str) -> str:
    """Return the path of a dataset table."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table with its declared schema.

    Text tables too small for Spark to split across all cores are repartitioned. Larger tables
    are never shuffled here.
    """
    location = table_location(data_dir, table)
    cores = spark.sparkContext.defaultParallelism
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(location)
    if table not in _TEXT_TABLES:
        return df
    num_files, size = Folder(spark, location).contents()
    return (
        df.repartition(cores)
        if num_files < cores and _MIN_REPARTITION_BYTES < size < _MAX_REPARTITION_BYTES
        else df
    )


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple dataset tables, in the given order."""
    return [read_table(spark, data_dir, table) for table in tables]


def stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Return a recursive file stream reader that limits each micro-batch to roughly `batch_bytes`.

    Overrides `maxFileAge`: by default Spark ignores files last modified over a week ago, as copied files often are.
    """
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes, maxFileAge="365000d"
    )


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    table: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a dataset table as a stream of the files arriving in its folder."""
    return stream_reader(spark, batch_bytes).load(
        table_location(data_dir, table), "parquet", TABLE_SCHEMAS[table]
    )


def table_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for `df`, using small row groups if it has a binary column (whole-file content)."""
    has_binary_column = any(field.dataType == BINARY for field in df.schema)
    return df.write.options(**_WHOLE_FILE_OPTIONS) if has_binary_column else df.write


def local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from a small collection of rows on the driver, such as settings."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, to_arrow_schema(schema)))


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_columns)} LIMIT 0")
