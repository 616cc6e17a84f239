"""Near-duplicate detection using SuperMinHash, LSH banding, verification on full shingle sets, and union-find.

Candidate pairs are never enumerated, because one duplicate group may cover much of the corpus. Identical shingle
sets are first deduplicated into one *node*. Nodes that share a *bucket* (a band key) are packed into *cells* of
bounded size. A task verifies one or two cells at a time and returns only a spanning forest of their links:

1. Each cell is verified together with its *anchor*, the smallest node in its members' buckets. This
   resolves small components and connects the cells of a large one.
2. Buckets that still span multiple components and cells are repacked. Nodes outside the bucket's largest
   component (flagged `stray`) are then compared with all of the bucket's cells, so no candidate is skipped.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from orbitloom.llm.arrays import from_binary, get_parent_indices, to_binary, to_lists
from orbitloom.llm.frames import filter_by_ids, select_texts
from orbitloom.llm.grouping import (
    LINK_SCHEMA,
    find_component_roots,
    build_spanning_links,
)
from orbitloom.llm.superminhash import compute_band_keys
from orbitloom.llm.text import Words, chunk_batches
from orbitloom.operators.skew import lookup_join
from orbitloom.sources.scratch import Steps, materialise

# Maximum number of node-by-shingle matrix entries that a task multiplies at once.
_STRIPE_ENTRIES = 4 << 20


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Texts are linked if the Jaccard similarity of their `shingle_words`-word shingle sets is at least
    `percent` / 100. A pair with similarity s is missed with probability about (1 - s ** band_size) ** bands:
    by default 6e-5 at 0.8, 3e-7 at 0.85 and 3e-11 at 0.9. A cell holds about `cell_nodes` nodes or
    `cell_shingles` shingles, whichever limit is reached first; these two limits bound a task's memory.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6
    cell_nodes: int = 1_000
    cell_shingles: int = 1_000_000

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened shingle sets of the ASCII-lowercased texts, and their offsets."""
        return Words.of(pc.ascii_lower(texts)).shingles(self.shingle_words)


def _sketch_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        shingles, offsets = similarity.shingles(batch["text"])
        digests = [
            xxhash.xxh3_128_digest(doc_shingles)
            for doc_shingles in np.split(shingles, offsets[1:-1])
        ]
        buckets = to_lists(
            compute_band_keys(shingles, offsets, similarity.bands, similarity.band_size)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": digests,
                "buckets": buckets,
            }
        )


def sketch_documents(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's `doc_id`, shingle set size `n_shingles`, 128-bit set `digest` and LSH `buckets`."""
    schema = "doc_id BIGINT, n_shingles BIGINT, digest BINARY, buckets ARRAY<BIGINT>"
    return select_texts(docs).mapInArrow(partial(_sketch_batches, similarity), schema)


def _shingle_batches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_batches(batches):
        yield pa.record_batch(
            {
                "node": batch["doc_id"],
                "shingles": to_binary(*similarity.shingles(batch["text"])),
            }
        )


def _compute_intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of each pair of different sets as a binary matrix product over shared shingles."""
    n_sets = len(offsets) - 1
    _, column, frequencies = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = frequencies[column] > 1
    row = get_parent_indices(offsets)[is_shared]
    column = (np.cumsum(frequencies > 1) - 1)[column[is_shared]]
    n_columns = np.count_nonzero(frequencies > 1)
    width = max(1, _STRIPE_ENTRIES // n_sets)
    intersection_sizes = np.zeros((n_sets, n_sets), np.int32)
    for start in range(0, n_columns, width):
        in_stripe = (column >= start) & (column < start + width)
        stripe = np.zeros((n_sets, min(width, n_columns - start)), np.float32)
        stripe[row[in_stripe], column[in_stripe] - start] = 1
        intersection_sizes += (stripe @ stripe.T).astype(np.int32)
    return intersection_sizes


def _verify_candidates(
    candidates: DataFrame, shingle_sets: DataFrame, percent: int
) -> DataFrame:
    """Check exact Jaccard similarity within each candidate group (`meeting`) and return a spanning forest of links."""

    def verify(members: pa.Table) -> pa.Table:
        shingles, offsets = from_binary(members["shingles"].combine_chunks(), np.uint64)
        # Solve 100 * intersection >= percent * (size_a + size_b - intersection) for the intersection size.
        scaled_sizes = percent * np.diff(offsets)
        min_intersection = (scaled_sizes[:, None] + (scaled_sizes + 99 + percent)) // (
            100 + percent
        )
        adjacency = np.triu(
            _compute_intersection_sizes(shingles, offsets) >= min_intersection, 1
        )
        return build_spanning_links(members["node"].to_numpy(), *np.nonzero(adjacency))

    return (
        lookup_join(candidates, shingle_sets, ["node"])
        .groupBy("meeting")
        .applyInArrow(verify, LINK_SCHEMA)
    )


def _assign_cells(
    nodes: DataFrame, keys: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Add a `cell` column. Nodes with equal `keys` share a cell; oversized groups are salted across several."""
    load = greatest(
        col("n_shingles") / similarity.cell_shingles, lit(1 / similarity.cell_nodes)
    )
    salt_counts = (
        nodes.groupBy(*keys).agg(ceil(F.sum(load)).alias("lots")).filter("lots > 1")
    )
    cell = xxhash64(*keys, pmod(xxhash64("node"), coalesce("lots", lit(1))))
    return (
        lookup_join(nodes, salt_counts, keys, "left")
        .withColumn("cell", cell)
        .drop("lots")
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return (`bucket`, `node`, `anchor`) for buckets with multiple nodes; `anchor` is the bucket's smallest node."""
    members = nodes.select("node", explode("buckets").alias("bucket"))
    node_ranges = members.groupBy("bucket").agg(
        F.min("node").alias("anchor"), F.max("node").alias("last")
    )
    return lookup_join(
        members, node_ranges.filter("anchor < last").drop("last"), ["bucket"]
    )


def _find_unresolved_members(
    members: DataFrame, cells: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return the members of buckets that span multiple components and cells.

    `anchor` is the smallest anchor among the bucket's members; `stray` flags nodes outside its largest component.
    """
    nodes = cells.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members = members.select("bucket", "node").join(nodes, "node")
    component_stats = members.groupBy("bucket", "root").agg(
        count("*").alias("size"),
        F.min("anchor").alias("anchor"),
        F.min("cell").alias("low"),
        F.max("cell").alias("high"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max(struct("size", "root"))["root"].alias("largest"),
        F.min("anchor").alias("anchor"),
        ((count("*") > 1) & (F.min("low") < F.max("high"))).alias("unsettled"),
    )
    unresolved = lookup_join(
        members.drop("anchor"), bucket_stats.filter("unsettled"), ["bucket"]
    )
    return unresolved.select(
        "bucket",
        "node",
        "n_shingles",
        "anchor",
        (col("root") != col("largest")).alias("stray"),
    )


def _build_cross_cell_candidates(
    members: DataFrame, similarity: SimilarityConfig, steps: Steps
) -> DataFrame:
    """Build (`meeting`, `node`) groups of up to two cells that pair each `stray` node with every node in its bucket."""
    nodes = members.groupBy("node").agg(
        F.min("anchor").alias("anchor"),
        F.max("stray").alias("stray"),
        F.max("n_shingles").alias("n_shingles"),
    )
    cells = steps.materialise(
        _assign_cells(nodes, ["anchor", "stray"], similarity).select("node", "cell")
    )
    bucket_cells = (
        members.join(cells, "node")
        .groupBy("bucket", "cell")
        .agg(F.max("stray").alias("stray"))
    )
    cell_pairs = lookup_join(
        bucket_cells,
        bucket_cells.filter("stray").select("bucket", col("cell").alias("other")),
        ["bucket"],
    )
    candidate_groups = cell_pairs.select(
        array_distinct(sort_array(array("cell", "other"))).alias("meeting")
    ).distinct()
    return lookup_join(
        candidate_groups.withColumn("cell", explode("meeting")), cells, ["cell"]
    ).select("meeting", "node")


def _link_nodes(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, steps: Steps
) -> DataFrame:
    """Return (`node`, `root`) for each node that verified links connect to a smaller one."""
    members = steps.materialise(_find_shared_buckets(nodes))
    sizes = nodes.groupBy("node").agg(F.sum("n_shingles").alias("n_shingles"))
    node_anchors = (
        members.groupBy("node").agg(F.min("anchor").alias("anchor")).join(sizes, "node")
    )
    cells = steps.materialise(_assign_cells(node_anchors, ["anchor"], similarity))
    candidates = filter_by_ids(
        select_texts(docs), cells.select(col("node").alias("doc_id")), "left_semi"
    ).distinct()
    shingle_sets = steps.materialise(
        candidates.mapInArrow(
            partial(_shingle_batches, similarity), "node BIGINT, shingles BINARY"
        )
    )

    with_anchors = cells.select(
        col("cell").alias("meeting"), explode(array("node", "anchor")).alias("node")
    )
    roots = find_component_roots(
        _verify_candidates(with_anchors.distinct(), shingle_sets, similarity.percent),
        steps,
    )
    unresolved = steps.materialise(_find_unresolved_members(members, cells, roots))
    if unresolved.isEmpty():
        return roots
    cross_cell_links = _verify_candidates(
        _build_cross_cell_candidates(unresolved, similarity, steps),
        shingle_sets,
        similarity.percent,
    )
    return find_component_roots(roots.unionByName(cross_cell_links), steps)


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the group's smallest id) and `kept` for each row of `docs`.

    Texts are compared in full, regardless of length. Null texts and texts without words are never linked. Nor
    are rows with a null id, which are kept with a null `component_id`. Rows with the same id are treated as one
    document, linked through any of its texts. Columns other than `doc_id` and `text` are ignored, and empty
    input gives an empty result.
    """
    with Steps(docs.sparkSession) as steps:
        sketches = steps.materialise(sketch_documents(docs, similarity))
        is_linkable = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        unique_sketches = (
            sketches.filter(is_linkable)
            .groupBy("digest")
            .agg(
                F.min("doc_id").alias("node"),
                *(first(name).alias(name) for name in ("n_shingles", "buckets")),
            )
        )
        nodes = steps.materialise(unique_sketches)
        roots = _link_nodes(docs, nodes, similarity, steps)
        doc_nodes = lookup_join(
            sketches.filter(is_linkable),
            nodes.select("digest", col("node").alias("root")),
            ["digest"],
        )
        exact_match_links = (
            doc_nodes.select(col("doc_id").alias("node"), "root")
            .filter("root < node")
            .distinct()
        )
        roots = find_component_roots(
            roots.unionByName(exact_match_links), steps
        ).withColumnRenamed("node", "doc_id")
        with_roots = lookup_join(
            sketches.select("doc_id", "n_shingles"), roots, ["doc_id"], "left"
        )
        component_id = coalesce("root", "doc_id").alias("component_id")
        return materialise(
            with_roots.select(
                "doc_id", "n_shingles", component_id, col("root").isNull().alias("kept")
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. See `find_near_duplicate_groups`.

    Rows with the same id and text are deduplicated. All rows with a null id are kept.
    """
    groups = find_near_duplicate_groups(docs, similarity).filter("doc_id IS NOT NULL")
    duplicate_ids = materialise(
        groups.groupBy("doc_id", "kept").count().filter("NOT kept OR count > 1")
    )
    unique_docs = filter_by_ids(docs, duplicate_ids, "left_anti")
    repeated_ids = duplicate_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, repeated_ids, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )
