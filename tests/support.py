"""Helpers for building datasets and comparing results."""

import math
import os
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from orbitloom.schemas import TABLE_SCHEMAS
from orbitloom.sources.datasets import local_table
from orbitloom.sources.folders import Folder


class Stopped(Exception):
    """Raised to simulate a failure partway through a job."""


def stop(*args: object, **kwargs: object) -> None:
    """Raise `Stopped`. Patch a step with this to abort the job before that step runs."""
    raise Stopped


def get_generated_dataset_dir(name: str) -> str:
    """Return the directory of the named generated dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds the datasets sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from tuples without starting Python workers."""
    return local_table(
        spark, rows, StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def write_rows(path: Path, rows: Iterable[Sequence], schema: StructType) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_dataset(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write a dataset with the given rows; unspecified tables are written empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, ()), schema)
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a dataset table as tuples without using Spark."""
    return table_to_rows(pq.read_table(f"{data_dir}/{table_name}.parquet"))


def local_path(folder: Folder) -> Path:
    return Path(folder.uri.removeprefix("file:"))


def read_files(folder: Folder) -> dict[str, bytes]:
    """Recursively read all files in a folder and return their contents keyed by relative path."""
    root = local_path(folder)
    return {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL on a dataset."""
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(connection.sql(sql))


def table_to_rows(table: DataFrame | pa.Table) -> list[tuple]:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*(column.to_pylist() for column in table.columns), strict=True))


def _sort_key(row: Sequence) -> tuple:
    """Sort by non-float values first so that floating-point error does not reorder rows."""
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    floats = [value for value in row if isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value) for value in floats
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=1e-12, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    actual: DataFrame | pa.Table, expected: Iterable[Sequence], tolerance: float = 1e-7
) -> None:
    """Assert that the rows match in any order, including duplicates."""
    actual_rows = sorted(table_to_rows(actual), key=_sort_key)
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=False):
        assert all(
            _values_match(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"surplus {actual_rows[len(expected_rows) :][:3]}, missing {expected_rows[len(actual_rows) :][:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result, and return the row count."""
    expected = run_sql(sql, data_dir)
    actual_schema = actual.schema.simpleString()
    expected_schema = from_arrow_schema(expected.schema).simpleString()
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"
    assert_rows(actual, table_to_rows(expected))
    return expected.num_rows


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, or the final adaptive (AQE) plan if the query has already run."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its physical plan."""
    df.collect()
    return get_physical_plan(df)


def get_shuffled_columns(df: DataFrame) -> list[set[str]]:
    """Return the input column names of each shuffle in the plan. The query must not have run yet."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    inputs = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", plan)
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]


def count_rows_per_task(df: DataFrame) -> list[int]:
    """Return the output row count of each task in the final stage, omitting empty partitions."""
    return [
        row["count"]
        for row in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    ]
