"""Tests for the skew-tolerant joins shared by all operators."""

from pyspark.sql.functions import col, count, lit, spark_partition_id, when

from receiptlens.llm.frames import with_group_sums
from receiptlens.session import session_settings
from tests.helpers import get_executed_plan


def make_aggregated_df(spark):
    skewed_key = when(col("id") % 10 > 0, -1).otherwise(col("id"))
    df = spark.range(5000).withColumn("key", skewed_key)
    df = with_group_sums(df, ["key"], {"n": lit(1)}, ["id"])
    assert sorted(df.groupBy("n").count().collect()) == [(1, 500), (4500, 4500)]
    return df


def test_small_aggregate_is_joined_without_shuffle(spark):
    assert "- Exchange" not in get_executed_plan(make_aggregated_df(spark))


def test_hot_key_is_salted_when_aggregate_is_too_large_to_broadcast(
    spark, no_broadcasts
):
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        df = make_aggregated_df(spark)
        partitions = (
            df.groupBy(spark_partition_id()).agg(count("n").alias("rows")).collect()
        )
    assert (
        "Broadcast" not in get_executed_plan(df)
        and max(partition.rows for partition in partitions) < 5000 / 4
    )
