"""Tests for overwriting and merging into the results table."""

from itertools import count

import pytest
from pyspark.sql import SparkSession
from orbitloom.schemas import POSITIONS_SCHEMA
from orbitloom.sources.results import ResultsTable
from tests.samples import DAY, MIDNIGHT, position, solution_line
from tests.support import Stopped, assert_rows, create_df, table_to_rows, stop

COVERED_POSITIONS = [
    position("a", MIDNIGHT, height=1),
    position("a", MIDNIGHT, height=2),
]
UNCOVERED_POSITIONS = [
    position("A", MIDNIGHT),
    position("a", MIDNIGHT + 1),
    position("a", -1),
]
NEW_POSITIONS = [position("a", MIDNIGHT, height=3)] * 3 + [
    position("a", MIDNIGHT + DAY)
]


@pytest.fixture
def results(spark, warehouse) -> ResultsTable:
    warehouse.results.replace(
        create_df(spark, COVERED_POSITIONS + UNCOVERED_POSITIONS, POSITIONS_SCHEMA)
    )
    return warehouse.results


def test_replace_overwrites_orc_table_even_with_empty_input(spark, results):
    results.replace(create_df(spark, NEW_POSITIONS, POSITIONS_SCHEMA))
    assert_rows(spark.table(results.table), NEW_POSITIONS)
    assert all(file.endswith(".orc") for file in results.read().inputFiles())

    results.replace(create_df(spark, [], POSITIONS_SCHEMA))
    assert results.read().isEmpty()
    assert spark.table(results.table).schema == POSITIONS_SCHEMA


def test_table_owned_by_another_application_is_not_modified(spark, warehouse):
    table_name = warehouse.table_name("results")
    spark.range(3).write.saveAsTable(table_name)
    with pytest.raises(ValueError, match="belongs to something else"):
        ResultsTable(table_name, warehouse.folder / "results")
    assert spark.table(table_name).count() == 3


@pytest.mark.parametrize("maker", ["this library", "another program"])
def test_replace_is_atomic_when_interrupted(spark, warehouse, monkeypatch, maker):
    old_rows = [position("old", day * DAY) for day in range(4)]
    new_rows = [position("new", day * DAY) for day in range(1, 6)]
    table_name = warehouse.table_name("results")
    folder = warehouse.folder / "positions"
    original_sql = SparkSession.sql
    if maker == "this library":
        ResultsTable(table_name, folder).replace(
            create_df(spark, old_rows, POSITIONS_SCHEMA)
        )
    else:
        create_df(spark, old_rows, POSITIONS_SCHEMA).write.saveAsTable(
            table_name, "orc"
        )

    for max_sql_calls in count():
        sql_calls = iter([original_sql] * max_sql_calls)
        try:
            with monkeypatch.context() as patch:
                patch.setattr(
                    SparkSession,
                    "sql",
                    lambda *args, remaining=sql_calls: next(remaining, stop)(*args),
                )
                ResultsTable(table_name, folder, take_over=True).replace(
                    create_df(spark, new_rows, POSITIONS_SCHEMA)
                )
            break
        except Stopped:
            spark.catalog.refreshTable(table_name)
            assert sorted(table_to_rows(spark.table(table_name))) in (
                old_rows,
                new_rows,
            )
    assert_rows(spark.table(table_name), new_rows)
