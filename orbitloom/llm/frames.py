"""DataFrame utilities shared by the corpus operators."""

import pickle
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, make_valid_utf8, struct

from orbitloom.operators.skew import lookup_join

MAX_BROADCAST_BYTES_KEY = "spark.orbitloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 << 20


class SharedModel:
    """A broadcast model of bounded size that each Python worker deserialises once and caches across tasks.

    Unlike a plain broadcast, this doesn't require the library to be installed on the workers.
    """

    def __init__(self, spark: SparkSession, model: object):
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(model)}
        )

    def get(self):
        """Return the model, deserialising it on first access. Call this from inside a task."""
        cache = self._broadcast.value
        if "model" not in cache:
            cache["model"] = pickle.loads(cache.pop("packed"))
        return cache["model"]


def sanitise_utf8(value: Column) -> Column:
    """Cast to string, substituting replacement characters for invalid UTF-8 so that tasks can decode it."""
    return make_valid_utf8(value.cast("string"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text`, to prune unused columns and avoid name collisions downstream."""
    return docs.select(
        col("doc_id").cast("long"), sanitise_utf8(col("text")).alias("text")
    )


def join_by_size(
    df: DataFrame, lookup: DataFrame, key: str, how: str, row_bytes: Column | int = 16
) -> DataFrame:
    """Join wide rows containing full texts to a narrow, materialised lookup table.

    If the lookup table's estimated size is at most `spark.orbitloom.maxBroadcastBytes`, it is broadcast to
    avoid shuffling the texts. Otherwise both sides are shuffled, and hot keys are split to mitigate skew.
    """
    max_bytes = int(
        df.sparkSession.conf.get(MAX_BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    if (lookup.agg(F.sum(lit(row_bytes))).first()[0] or 0) <= max_bytes:
        return df.join(broadcast(lookup), key, how)
    return lookup_join(df, lookup, [key], how)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep (`left_semi`) or drop (`left_anti`) documents listed in the materialised `ids`, preserving the schema."""
    wrapped = docs.select("doc_id", struct("*").alias("document"))
    return join_by_size(wrapped, ids.select("doc_id"), "doc_id", how).select(
        "document.*"
    )


def with_cumulative_offsets(
    df: DataFrame, amount: Column, order_by: Sequence[str], group_by: Sequence[str] = ()
) -> DataFrame:
    """Add an `offset` column with the exclusive running sum of `amount` within each `group_by` group.

    Rows are ordered by chunk (the `lot` column), then by `order_by`. Each chunk is summed separately, so a
    window partition holds either one chunk's rows or the per-chunk totals, never the entire dataset.
    """
    chunk_keys = [*group_by, "lot"]
    totals = df.groupBy(*chunk_keys).agg(F.sum(amount).alias("total"))
    chunk_offset = F.sum("total").over(
        Window.partitionBy(*group_by).orderBy("lot")
    ) - col("total")
    window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    joined = df.join(
        totals.select(*chunk_keys, chunk_offset.alias("offset")), chunk_keys
    )
    return joined.withColumn(
        "offset", col("offset") + F.sum(amount).over(window) - amount
    )
