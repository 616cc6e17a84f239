"""Local and distributed union-find. Each connected component is identified by its smallest node."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from orbitloom.operators.skew import lookup_join
from orbitloom.sources.scratch import Steps

LINK_SCHEMA = "node BIGINT, root BIGINT"


def union_find(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node connected to each node in `range(size)` by the (`left`, `right`) links."""
    roots = np.arange(size)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def build_spanning_links(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> pa.Table:
    """Reduce links between indices into `ids` to one link from each non-root id to its component's smallest id."""
    nodes, ranks = np.unique(ids, return_inverse=True)
    roots = nodes[union_find(len(nodes), ranks[left], ranks[right])]
    return pa.table({"node": nodes[roots != nodes], "root": roots[roots != nodes]})


def _contract_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        links = pa.Table.from_batches(batches)
        endpoints = np.concatenate([column.to_numpy() for column in links.columns])
        rows = np.arange(len(links))
        yield from build_spanning_links(endpoints, rows, rows + len(links)).to_batches()


def find_component_roots(links: DataFrame, steps: Steps) -> DataFrame:
    """Compute the connected components of (`node`, `root`) links.

    Returns (`node`, `root`) for every non-root node, where `root` is the smallest node in its component.

    Each iteration runs union-find within partitions and then applies pointer jumping, which halves path
    lengths. The number of links never grows. Links are partitioned by their larger endpoint, so the root
    of a very large component does not cause skew.
    """
    while True:
        links = steps.materialise(
            links.select("node", "root")
            .repartition("node")
            .mapInArrow(_contract_links, LINK_SCHEMA)
        )
        endpoints = links.selectExpr(
            "stack(2, node, 1, 0, root, 0, 1) AS (id, as_node, as_root)"
        )
        role_counts = endpoints.groupBy("id").agg(
            (F.sum("as_node") + F.max("as_root")).alias("roles")
        )
        if role_counts.filter("roles > 1").isEmpty():
            return links
        parents = (
            links.groupBy("node")
            .agg(F.min("root").alias("above"))
            .withColumnRenamed("node", "root")
        )
        links = lookup_join(links, parents, ["root"], "left").withColumn(
            "root", coalesce("above", "root")
        )
