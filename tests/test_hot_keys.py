"""Skew-aware join and ordering operators return the same results as their native Spark equivalents."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from peermatch.operators.joins import join_lookup
from peermatch.operators.ordering import (
    max_row_per_key,
    with_running_totals,
    with_global_rank,
)
from peermatch.session import BROADCAST_BYTES, settings
from tests.support import assert_rows, assert_same_rows, get_executed_plan


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(600).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 101) AS key", "nullif(id % 7, 0) AS value"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, tight_limits, how):
    df = skewed.withColumn("key", F.expr("nullif(key, 5)"))
    lookup_df = spark.range(50).selectExpr("id AS key", "-id AS fact")
    assert_same_rows(
        join_lookup(df, lookup_df, ["key"], ["id"], how), df.join(lookup_df, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, skewed, tight_limits):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        joined_df = join_lookup(skewed, spark.range(101).toDF("key"), ["key"], ["id"])
        partition_sizes = [
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 600 and max(partition_sizes) < 200


@pytest.mark.parametrize(
    "text_length, join", [(1, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_lookup_broadcast_uses_in_memory_size_not_file_size(
    spark, skewed, text_length, join
):
    lookup_df = spark.range(101).selectExpr(
        "id AS key", f"array(repeat('x', {text_length})) AS texts"
    )
    with settings(spark, {BROADCAST_BYTES.key: 50_000}):
        assert join in get_executed_plan(
            join_lookup(skewed, lookup_df, ["key"], ["id"])
        )


def test_range_partitioned_running_totals_match_single_window(skewed, tight_limits):
    window = Window.partitionBy("key").orderBy("value", "id")
    weight = F.col("id") % 3
    expected = skewed.withColumns(
        {
            "running": F.sum(weight).over(window),
            "total": F.sum(weight).over(Window.partitionBy("key")),
            "previous": F.lag("value").over(window),
        }
    )
    assert_same_rows(
        with_running_totals(
            skewed, ["key"], ["value", "id"], weight, carry=F.col("value")
        ),
        expected,
    )


def test_global_ranks_follow_sort_order(skewed):
    ranked_df, n_rows = with_global_rank(skewed, ["key", F.desc("id")])
    sorted_rows = sorted(skewed.collect(), key=lambda row: (row.key, -row.id))
    assert n_rows == 600
    assert_rows(ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows)])


def test_max_row_per_key_treats_null_as_smallest(spark):
    df = spark.createDataFrame(
        [(1, None, 9), (1, "", 1), (1, "", 2), (2, None, 3)],
        "key int, time string, id int",
    )
    assert_rows(
        max_row_per_key(df, ["key"], ["time", "id"]), [(1, "", 2), (2, None, 3)]
    )
