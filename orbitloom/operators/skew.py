"""Helpers for handling data skew, so that a hot key does not overload a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
)

from orbitloom.sources.scratch import materialise

GROUP_LIMIT_SETTING = "spark.orbitloom.maxGroupRows"
DEFAULT_GROUP_LIMIT = 500_000

CHUNK_SIZE_SETTING = "spark.orbitloom.lotRows"
DEFAULT_CHUNK_SIZE = 1_000


def get_group_limit(spark: SparkSession) -> int:
    """Return the maximum number of rows per group that a task may hold in memory."""
    return int(spark.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT)))


def get_chunk_size(spark: SparkSession) -> int:
    """Return the target number of rows per chunk when splitting a key in a high fan-out join."""
    return int(spark.conf.get(CHUNK_SIZE_SETTING, str(DEFAULT_CHUNK_SIZE)))


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition across all cores, round-robin or by `keys`, before a high fan-out step.

    Adaptive query execution (AQE) sizes tasks by input bytes, so it would run such a step in too few tasks.
    """
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df`, which may have hot keys, to a lookup table with few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise AQE splits skewed partitions,
    but only when both sides come directly from a shuffle and no later step relies on their partitioning.
    An aggregation on the same keys before or after the join would prevent that. Adding a hash of the
    keys as an extra join key forces a dedicated shuffle without changing the result.
    """
    key_hash = F.hash(*keys).alias("key_hash")
    joined = df.select("*", key_hash).join(
        lookup_df.select("*", key_hash), [*keys, "key_hash"], how
    )
    return joined.drop("key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    deal_by: Sequence[str],
    materialise_hot_keys: bool = False,
) -> DataFrame:
    """Inner join two DataFrames, using salting to handle keys that may be skewed on both sides.

    A hot key's left rows are salted with a hash of the `deal_by` columns, and its right rows are replicated
    for each salt value. Other keys have a single salt value, so their rows are not replicated.

    Spark can't estimate the number of hot keys, so it shuffles both sides again to look them up. With
    `materialise_hot_keys` they are computed eagerly, so that Spark can broadcast them if there are few.
    This helps when `left` is cheap to read and `right` is large.
    """
    salt_count = ceil(count("*") / get_chunk_size(left.sparkSession)).alias("lots")
    hot_keys = left.groupBy(*keys).agg(salt_count).filter("lots > 1")
    if materialise_hot_keys:
        hot_keys = materialise(hot_keys)
    salts_per_key = coalesce("lots", lit(1))
    salt = pmod(F.hash(*deal_by), salts_per_key)
    all_salts = explode(sequence(lit(0), salts_per_key - 1))
    salted = (
        lookup_join(left, hot_keys, keys, "left").withColumn("lot", salt).drop("lots")
    )
    replicated = (
        lookup_join(right, hot_keys, keys, "left")
        .withColumn("lot", all_salts)
        .drop("lots")
    )
    join_keys = [*keys, "lot"]
    return (
        repartition_across_cores(salted, *join_keys)
        .join(repartition_across_cores(replicated, *join_keys), join_keys)
        .drop("lot")
    )


def split_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    limit: int | None = None,
    superset: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into groups that fit in one task and oversized groups (None if there are none).

    Callers process the first result group by group, and the second with distributed aggregations.
    Keys must not be null. If a `superset` of the rows is cheaper to read, pass it to compute the
    group sizes from it instead.
    """
    group_sizes = (df if superset is None else superset).groupBy(*keys).count()
    hot_keys = group_sizes.filter(
        col("count") > (limit or get_group_limit(df.sparkSession))
    ).drop("count")
    if hot_keys.isEmpty():
        return df, None
    hot_keys = materialise(hot_keys)
    return lookup_join(df, hot_keys, keys, "left_anti"), materialise(
        lookup_join(df, hot_keys, keys, "left_semi")
    )
