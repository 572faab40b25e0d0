"""Tests for skew handling when one hot key accounts for a third of all rows."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, lit, nullif, spark_partition_id, when

from pairgauge.operators.blocking import assign_deeds_to_blocks
from pairgauge.operators.evaluation import build_dense_confusion_matrix
from pairgauge.operators.ordered import with_lag_columns, with_running_total
from pairgauge.operators.skew import join_many_to_many, lookup_join
from tests.support import assert_rows, largest_partition_share, get_physical_plan


@pytest.fixture
def skewed(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(3000).select(
        "id", key.alias("key"), (col("id") % 7).alias("amount")
    )


@pytest.fixture
def names(spark):
    return spark.range(400).select(col("id").alias("key"), F.hex("id").alias("name"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, without_broadcast, how):
    input_df = skewed.withColumn("key", nullif("key", lit(7)))
    assert_rows(
        lookup_join(input_df, names, ["key"], how),
        input_df.join(names, "key", how).collect(),
    )


def test_salted_lookup_distributes_hot_key(
    skewed, names, without_broadcast, without_coalescing
):
    assert largest_partition_share(skewed.join(names, "key", "left")) > 1 / 3
    assert largest_partition_share(lookup_join(skewed, names, ["key"], "left")) < 0.2


def test_small_lookup_table_is_broadcast_without_salting(skewed, names):
    plan = get_physical_plan(lookup_join(skewed, names, ["key"]))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_running_total_matches_window_sum(skewed, without_coalescing):
    preceding_sum = F.sum("amount").over(Window.partitionBy("key").orderBy("id")) - col(
        "amount"
    )
    totals_df = with_running_total(skewed, ["key"], ["id"], "amount")
    assert_rows(totals_df, skewed.select("*", preceding_sum).collect())
    assert largest_partition_share(totals_df) < 0.2


def test_lag_columns_match_window_lag(skewed, without_coalescing):
    input_df = skewed.replace(3, None, ["amount", "key"])
    expected_df = input_df.select(
        "*", lag("amount").over(Window.partitionBy("key").orderBy("id"))
    )
    assert_rows(
        with_lag_columns(input_df, ["key"], ["id"], ["amount"]), expected_df.collect()
    )


def get_max_partition_fraction(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_many_to_many_join_matches_plain_join_and_distributes_hot_key(
    skewed, without_broadcast, without_coalescing
):
    right_df = skewed.filter("id < 900").select("key", col("id").alias("other"))
    joined_df = join_many_to_many(skewed, right_df, ["key"])
    checksum = count("*"), F.sum(col("id") * col("other"))
    assert (
        joined_df.agg(*checksum).first()
        == skewed.join(right_df, "key").agg(*checksum).first()
    )
    assert get_max_partition_fraction(joined_df) < 0.3


def test_block_assignment_distributes_hot_entity_across_partitions(
    skewed, names, without_broadcast, without_coalescing
):
    members_df = names.selectExpr(
        "name AS group_id", "key AS entity_id", "'street' AS group_type"
    )
    assigned_df = assign_deeds_to_blocks(
        members_df, skewed.selectExpr("id AS deed_id", "key AS entity_id")
    )
    assert (
        assigned_df.count() == skewed.filter("key < 400").count()
        and get_max_partition_fraction(assigned_df) < 0.3
    )


def test_large_confusion_matrix_is_distributed_across_partitions(spark):
    cells_df = spark.range(2000).selectExpr(
        "'m' AS model",
        "1d * id AS label",
        "7d * id % 2000 AS prediction",
        "1L AS row_count",
    )
    matrix_df = build_dense_confusion_matrix(cells_df, ["model"])
    assert tuple(matrix_df.agg(count("*"), F.sum("row_count")).first()) == (
        2000 * 2000,
        2000,
    )
    assert get_max_partition_fraction(matrix_df) < 0.3
