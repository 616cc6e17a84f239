"""Compute connected components by contracting the graph within each partition until no edges remain."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from orbitloom.operators.skew import lookup_join
from orbitloom.sources.scratch import IterationCheckpoint, materialise


def _find_local_components(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Map each source node in a partition to the smallest node in its partition-local component."""
    batches = list(batches)
    if not batches:
        return
    endpoints = np.stack(
        [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
    )
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    sources = np.unique(endpoints[0])
    yield pa.record_batch({"node": nodes[sources], "root": nodes[roots[sources]]})


def _relabel(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots.withColumnRenamed("node", column), [column], "left")
    return joined.withColumn(column, coalesce("root", column)).select(df.columns)


def with_components(df: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` ID shared by rows whose BIGINT nodes are connected through (source, target) edges.

    Edges are range-partitioned by node ID, so when neighbouring nodes have close IDs, a single iteration
    contracts paths of any length within a partition and leaves few edges for the next.
    """
    df = df.withColumn("component", col(node_col))
    edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    checkpoint = IterationCheckpoint()
    while True:
        edges = checkpoint.advance(
            edges.filter("source != target").select("source", "target").distinct()
        )
        if edges.isEmpty():
            return df
        roots = materialise(
            edges.repartitionByRange("source").mapInArrow(
                _find_local_components, "node BIGINT, root BIGINT"
            )
        )
        df = _relabel(df, "component", roots)
        edges = _relabel(_relabel(edges, "source", roots), "target", roots)
