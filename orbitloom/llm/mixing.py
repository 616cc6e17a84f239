"""Mix the sources of a corpus to target weights, in shards that are each a representative sample of the mix.

Each source's documents are randomly ordered and repeated for as many epochs as its target needs, and the
resulting word stream is split into blocks. A document belongs to the block in which it starts. A splitting tree
assigns the blocks to shards, and each shard shuffles its own documents. Planning uses only document sizes;
texts are not moved until the mix is assembled.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    map_from_arrays,
    md5,
    pmod,
    regexp_count,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from orbitloom.llm.frames import join_by_size, with_cumulative_offsets
from orbitloom.llm.splitting_tree import MAX_BLOCKS, SplittingTree
from orbitloom.llm.text import WORD_PATTERN
from orbitloom.operators.skew import lookup_join
from orbitloom.sources.scratch import Steps, materialise

# Maps a source's name and index to its weight. Sources are indexed from 0 in code point order, nulls last.
Weights = Callable[[Column, Column], Column]

# Target bucket size for ordering a source's documents. Buckets grow larger once there are `_MAX_BUCKETS` of them.
_DOCUMENTS_PER_BUCKET = 100
_MAX_BUCKETS = 1 << 20


def named_weights(weights: Mapping[str, float], default: float = 0) -> Weights:
    """Return a weight function that looks up each source by name."""
    names = lit(list(weights)).cast("array<string>")
    values = lit([float(value) for value in weights.values()])
    return lambda source, _: coalesce(
        map_from_arrays(names, values)[source], lit(default)
    )


def cycling_weights(weights: Sequence[float]) -> Weights:
    """Return a weight function that assigns `weights` to sources round-robin."""
    return lambda _, index: lit([float(value) for value in weights])[
        (index % len(weights)).cast("int")
    ]


@dataclass(frozen=True)
class MixConfig:
    """Mix settings. A budget of `volume` times the corpus word count is split across sources by `weights`.

    Each source is capped at `max_epochs` times its word count; the excess is redistributed to the others. Blocks
    have `block_words` words, or more if there would be nearly a billion blocks, and a shard has up to
    `shard_blocks` blocks.
    """

    weights: Weights
    volume: float = 1.0
    max_epochs: float = 1.0
    block_words: int = 2_048
    shard_blocks: int = 128
    seed: int = 0


def _document_digest() -> Column:
    """Return a digest of a row's id, source and text, used as the document key and to derive its random order."""
    hashes = (
        xxhash64(col(name).cast("string")).cast("string")
        for name in ("doc_id", "source", "text")
    )
    return unhex(md5(concat_ws(",", *hashes)))


def _compute_document_sizes(docs: DataFrame) -> DataFrame:
    source = col("source").cast("string")
    return docs.select(
        _document_digest().alias("identity"),
        col("doc_id").cast("long"),
        source,
        # Non-null join key that sorts in source index order.
        coalesce(concat(lit("0"), source), lit("1")).alias("source_key"),
        coalesce(regexp_count(col("text").cast("string"), lit(WORD_PATTERN)), lit(0))
        .cast("long")
        .alias("size"),
    ).distinct()


def _compute_source_weights(
    doc_sizes: DataFrame, weights: Weights, steps: Steps
) -> DataFrame:
    aggregates = F.sum("size").alias("source_size"), count("*").alias("documents")
    totals = doc_sizes.groupBy("source_key", "source").agg(*aggregates)
    partitioned = steps.materialise(
        totals.repartitionByRange("source_key").withColumn("lot", spark_partition_id())
    )
    indexed = (
        with_cumulative_offsets(partitioned, lit(1), ["source_key"])
        .withColumnRenamed("offset", "source_no")
        .drop("lot")
    )
    weight = weights(col("source"), col("source_no")).cast("double")
    return steps.materialise(indexed.withColumn("weight", greatest(weight, lit(0.0))))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    max_words = col("source_size") * float(config.max_epochs)
    weight = col("weight")
    level = 0.0
    while True:
        is_capped = weight * level > max_words
        remaining_words = F.sum("source_size") * config.volume - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_level = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn("target", least(max_words, weight * level))
        level = next_level


def _schedule_documents(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return one row per sampled document and `epoch`, with its `start` in the source's stream and the `words` used."""
    targets = sources.select(
        "source_key",
        "source_no",
        "source_size",
        F.round("target").cast("long").alias("wanted"),
        least(ceil(col("documents") / _DOCUMENTS_PER_BUCKET), lit(_MAX_BUCKETS)).alias(
            "lots"
        ),
    )
    docs = lookup_join(doc_sizes.filter("size > 0"), targets, ["source_key"]).drop(
        "source", "source_key"
    )
    docs = docs.withColumn("luck", xxhash64(lit(seed), "identity")).withColumn(
        "lot", pmod("luck", "lots")
    )
    with_offsets = with_cumulative_offsets(
        docs, col("size"), ["luck", "identity"], ["source_no"]
    ).filter("offset < wanted")
    epochs = expr("sequence(0, div(wanted - offset - 1, source_size))")
    draws = with_offsets.withColumn("epoch", explode(epochs)).withColumn(
        "start", expr("offset + epoch * source_size")
    )
    words = least("size", col("wanted") - col("start")).alias("words")
    return draws.select(
        "identity", "doc_id", "source_no", "epoch", "start", "size", words
    )


@dataclass(frozen=True)
class MixPlan:
    """The sampling and sharding plan for a mix.

    `sources` has each source's `weight`, `source_size` and `target`. `draws` has a row for each time a
    document is sampled: its `shard`, its `position` in that shard, and the number of `words` used. Every draw
    uses the whole document, except the one per source that reaches the target.
    """

    sized: DataFrame
    sources: DataFrame
    draws: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's `doc_id`, `size` and words `taken`, with its source's `source_size` and `target`."""
        sampled_words = self.draws.groupBy("identity").agg(
            F.sum("words").alias("taken")
        )
        docs = self.sized.join(sampled_words, "identity", "left").fillna({"taken": 0})
        with_targets = lookup_join(
            docs,
            self.sources.select("source_key", "source_size", "target"),
            ["source_key"],
        )
        return with_targets.select("doc_id", "size", "source_size", "target", "taken")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Assemble the mix: one row per draw, with all columns of `docs`, ordered by shard and position.

        Texts are never truncated. A source's last draw is included in full if at least half of it is within the target.
        """
        assignments = self.draws.filter("2 * words >= size").select(
            "identity", "shard", "position"
        )
        keyed_docs = docs.select(
            _document_digest().alias("identity"), struct("*").alias("document")
        )
        if docs.count() > self.sized.count():
            keyed_docs = keyed_docs.dropDuplicates(["identity"])
        sharded_docs = join_by_size(
            keyed_docs, assignments, "identity", "inner", row_bytes=48
        )
        return (
            sharded_docs.repartition("shard")
            .sortWithinPartitions("shard", "position")
            .select("document.*")
        )


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan a mix of documents with columns `doc_id`, `text` and `source`.

    Each source contributes its target, rounded to the nearest word. The plan depends only on the rows and
    `config`, not on row order or partitioning. A document's size is the word count of its full text; documents
    with no words or a null text are never sampled. A null source is treated like any other, and null ids are
    allowed. Rows are deduplicated on id, source and text. Other columns are ignored, and empty input gives an
    empty mix.
    """
    doc_sizes = materialise(_compute_document_sizes(docs))
    with Steps(docs.sparkSession) as steps:
        sources = materialise(
            _with_targets(
                _compute_source_weights(doc_sizes, config.weights, steps), config
            )
        )
    target_words = F.round("target").cast("long")
    total_words, n_sources = sources.agg(
        coalesce(F.sum(target_words), lit(0)), count("*")
    ).first()
    block_words = max(config.block_words, -(-total_words // (MAX_BLOCKS - n_sources)))
    quotas = sources.select(
        "source_no", ceil(target_words / block_words).alias("quota")
    )
    n_blocks = quotas.agg(F.sum("quota")).first()[0] or 0

    tree = SplittingTree(
        n_blocks, max(1, -(-n_blocks // config.shard_blocks)), config.seed
    )
    draws = _schedule_documents(doc_sizes, sources, config.seed).withColumn(
        "block", expr(f"div(start, {block_words})")
    )
    sharded_draws = draws.join(tree.place_blocks(quotas), ["source_no", "block"])
    sort_key = xxhash64(lit(config.seed), "identity", "epoch")
    position = (
        row_number().over(
            Window.partitionBy("shard").orderBy(sort_key, "identity", "epoch")
        )
        - 1
    )
    return MixPlan(
        doc_sizes,
        sources,
        materialise(sharded_draws.withColumn("position", position).drop("start")),
    )
