"""Predefined queries. Each takes a SparkSession and a dataset directory, and returns a DataFrame.

Queries never modify the dataset. Any writes go to a new warehouse under the checkpoint directory.
Each module has a companion `<module>_sql.py` with equivalent DuckDB SQL, which the tests use as
a reference for the Spark results.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orbitloom.queries import ingest, models, planning, positions, processing, streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, planning, processing, positions, streams, models)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
