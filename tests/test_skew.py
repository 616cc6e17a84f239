"""Tests that skewed keys are distributed across tasks without changing the results."""

import math
import statistics
from random import Random

from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from orbitloom.analytics.availability import join_spans_to_hours
from orbitloom.operators.skew import lookup_join, salted_join, split_by_group_size
from orbitloom.schemas import POSITIONS_SCHEMA
from tests.samples import position
from tests.support import (
    assert_rows,
    get_executed_plan,
    create_df,
    count_rows_per_task,
    settings,
)


def test_lookup_join_splits_skewed_partition_between_aggregations_on_join_key(spark):
    skew_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS key", "sha2(string(id), 256) AS value"
    )
    lookup_df = spark.range(2_000).groupBy(expr("id % 500").alias("key")).count()
    with settings(spark, skew_conf):
        baseline_plan, lookup_plan = (
            get_executed_plan(
                joined_df.groupBy("key").agg(F.max("value"), F.sum("count"))
            )
            for joined_df in (
                skewed_df.join(lookup_df, "key"),
                lookup_join(skewed_df, lookup_df, ["key"]),
            )
        )
    assert "skew=true" not in baseline_plan
    assert "skew=true" in lookup_plan


def test_salted_join_returns_each_matching_pair_once(strained):
    left = [("hot", number % 7) for number in range(30)] + [
        ("rare", 1),
        ("lone", 2),
        (None, 3),
    ]
    right = [("hot", "a"), ("hot", "a"), ("hot", "b"), ("rare", "c"), (None, "d")]
    input_dfs = create_df(strained, left, "key STRING, number INT"), create_df(
        strained, right, "key STRING, letter STRING"
    )
    expected = [
        (key, number, letter)
        for key, number in left
        for right_key, letter in right
        if key and key == right_key
    ]
    assert_rows(salted_join(*input_dfs, ["key"], deal_by=["number"]), expected)


def test_split_by_group_size_treats_limit_as_inclusive(spark):
    df = create_df(spark, [("fits",)] * 3 + [("large",)] * 4, "key STRING")
    small_groups_df, large_groups_df = split_by_group_size(df, ["key"], limit=3)
    assert_rows(small_groups_df, [("fits",)] * 3)
    assert_rows(large_groups_df, [("large",)] * 4)
    assert split_by_group_size(df, ["key"], limit=4)[1] is None


def test_join_spans_to_hours_distributes_skewed_key_across_tasks(spark):
    spans_df = spark.range(60_000, numPartitions=1).selectExpr(
        "'rover' AS stem", "-id AS time_start", "50 AS time_end"
    )
    rows_per_task = count_rows_per_task(
        join_spans_to_hours(
            spans_df, create_df(spark, [position("rover_P", 7)], POSITIONS_SCHEMA)
        )
    )
    assert sum(rows_per_task) == 60_000
    assert max(rows_per_task) < 0.4 * sum(rows_per_task)
