"""Group near-duplicate embeddings using collision counting (see `projections`) and union-find.

Identical vectors are first deduplicated into one *node*. A region with too many nodes, or too many pairs in its
cells, is split into chunks (the `lot` column), and each task compares a chunk with itself or with one other chunk.
Tasks return link counts and a spanning forest instead of the pairs. Each pair is counted only in the first round
in which its nodes share a cell.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sqrt,
    when,
    xxhash64,
)

from orbitloom.llm.arrays import to_lists, to_matrix
from orbitloom.llm.grouping import find_component_roots, union_find
from orbitloom.llm.projections import CollisionSearch, Pairs
from orbitloom.operators.skew import lookup_join
from orbitloom.sources.scratch import Steps, materialise

_REGION_KEYS = ["dimension", "sweep", "region"]

# Per-vector memory overhead in a task, excluding the vector's components, measured in doubles.
_OVERHEAD_DOUBLES = 32


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def _to_scaled_doubles(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when squaring. Cosines are unaffected."""
    matrix = to_matrix(vectors).astype(np.float64)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _assign_cells(
    search: CollisionSearch, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add a `cells` column with each node's cell in the first round of every sweep."""
    for batch in batches:
        dimensions = pc.list_value_length(batch["embedding"])
        for dimension in dimensions.unique():
            nodes = batch.filter(pc.equal(dimensions, dimension))
            cells = search.cells(_to_scaled_doubles(nodes["embedding"]))[
                :, :: search.rounds_per_sweep
            ]
            yield nodes.append_column("cells", to_lists(cells))


def _replicate_to_chunk_pairs(
    nodes: DataFrame, region_bits: int, chunk_nodes: int, chunk_pairs: int, steps: Steps
) -> DataFrame:
    """Replicate each node once per sweep and chunk of its region. `low_lot` and `high_lot` identify the chunk pair."""
    exploded = nodes.select(
        "*",
        size("embedding").alias("dimension"),
        posexplode("cells").alias("sweep", "cell"),
    )
    exploded = exploded.withColumn("region", col("cell") % (1 << region_bits))
    load = greatest(
        F.sum("count") / chunk_nodes, sqrt(F.sum(F.pow("count", 2)) / chunk_pairs)
    )
    splits = (
        exploded.groupBy(*_REGION_KEYS, "cell")
        .count()
        .groupBy(*_REGION_KEYS)
        .agg(ceil(load).alias("lots"))
    )
    n_chunks = coalesce("lots", lit(1))
    replicated = lookup_join(
        exploded, steps.materialise(splits.filter("lots > 1")), _REGION_KEYS, "left"
    ).withColumns(
        {
            "lot": pmod(xxhash64("node"), n_chunks),
            "partner": explode(sequence(lit(0), n_chunks - 1)),
        }
    )
    pair_keys = least("lot", "partner").alias("low_lot"), greatest(
        "lot", "partner"
    ).alias("high_lot")
    return replicated.select(
        *_REGION_KEYS, *pair_keys, "lot", "node", "copies", "embedding"
    )


def _aggregate_links(
    links: Iterator[Pairs], copies: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's linked vector count and component root. Links are merged incrementally to limit memory."""
    link_counts, roots = np.zeros(len(copies), np.int64), np.arange(len(copies))
    pending_links, n_pending = [], 0

    def merge_pending() -> np.ndarray:
        return union_find(
            len(roots), *np.hstack([(np.arange(len(roots)), roots), *pending_links])
        )

    for left, right in links:
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        pending_links.append((left, right))
        n_pending += len(left)
        if n_pending > len(roots):
            roots, pending_links, n_pending = merge_pending(), [], 0
    return link_counts, merge_pending()


def _compare_chunk_pairs(replicated: DataFrame, search: CollisionSearch) -> DataFrame:
    """Return each linked `node` per chunk pair, with its count of newly `linked` vectors and its local `root`."""

    def compare(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        _, sweep, _, low_chunk, high_chunk = (part.as_py() for part in key)
        group = group.sort_by("node")
        nodes, copies, chunks = (
            group[name].to_numpy() for name in ("node", "copies", "lot")
        )
        low = np.flatnonzero(chunks == low_chunk)
        high = np.flatnonzero(chunks == high_chunk) if low_chunk < high_chunk else None
        link_counts, roots = _aggregate_links(
            search.links(_to_scaled_doubles(group["embedding"]), sweep, low, high),
            copies,
        )
        return pa.table(
            {"node": nodes, "root": nodes[roots], "linked": link_counts}
        ).filter(link_counts > 0)

    grouped = replicated.groupBy(*_REGION_KEYS, "low_lot", "high_lot")
    return grouped.applyInArrow(compare, "node BIGINT, root BIGINT, linked BIGINT")


def find_embedding_groups(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.995,
    cell_vectors: int = 512,
    projections: int = 48,
    seed: int = 0,
    region_bytes: int = 64 << 20,
) -> DataFrame:
    """Group near-duplicate embeddings into connected components.

    Returns one row per `vec_id` with `n_links` (the number of other directly linked vectors), `component_id`
    (the smallest id in its component) and `kept` (whether the vector has that id).

    Two `embedding`s are linked only if their double-precision cosine similarity is at least `threshold`, which must
    be positive. A pair exactly at the threshold is found with probability `recall`; identical vectors are always
    found. Cells hold up to about `cell_vectors` vectors, and regions about `region_bytes` of vector data. A task
    receives at most about four times that amount.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, nor are vectors of
    different dimensions. Rows with the same id are deduplicated to their maximum embedding, and rows with a null id
    collapse into one unlinked row. Other columns are ignored, and empty input produces empty output.
    """
    with Steps(vectors.sparkSession) as steps:
        cleaned = when(
            col("vec_id").isNotNull() & _is_finite_nonzero(col("embedding")),
            col("embedding"),
        )
        by_id = vectors.groupBy(col("vec_id").cast("long").alias("vec_id")).agg(
            F.max(cleaned).alias("embedding")
        )
        by_id = steps.materialise(by_id)
        valid = by_id.filter("embedding IS NOT NULL")
        distinct = valid.groupBy("embedding").agg(
            F.min("vec_id").alias("node"), count("*").alias("copies")
        )
        distinct = steps.materialise(distinct)

        n_nodes, dimension = distinct.agg(
            count("*"), coalesce(F.max(size("embedding")), lit(0))
        ).first()
        region_vectors = max(1, region_bytes // (8 * (dimension + _OVERHEAD_DOUBLES)))
        search = CollisionSearch.calibrate(
            n_nodes, threshold, recall, cell_vectors, projections, seed, region_vectors
        )
        schema = distinct.withColumn("cells", lit(None).cast("array<bigint>")).schema
        nodes = steps.materialise(
            distinct.mapInArrow(partial(_assign_cells, search), schema)
        )
        replicated = _replicate_to_chunk_pairs(
            nodes,
            search.region_bits,
            2 * region_vectors,
            2 * region_vectors * cell_vectors,
            steps,
        )
        matches = steps.materialise(_compare_chunk_pairs(replicated, search))

        roots = find_component_roots(matches.filter("root < node"), steps)
        degrees = (
            matches.groupBy("node")
            .agg(F.sum("linked").alias("linked"))
            .join(roots, "node", "left")
        )
        components = distinct.join(degrees, "node", "left").select(
            "embedding",
            (col("copies") - 1 + coalesce("linked", lit(0))).alias("n_links"),
            coalesce("root", "node").alias("component_id"),
        )
        invalid = by_id.filter("embedding IS NULL").selectExpr(
            "vec_id", "0L AS n_links", "vec_id AS component_id"
        )
        result = (
            lookup_join(valid, components, ["embedding"])
            .drop("embedding")
            .unionByName(invalid)
        )
        return materialise(
            result.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))
        )
