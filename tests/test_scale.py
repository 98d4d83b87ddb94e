"""Scalability tests for column pruning, predicate pushdown, shuffles, broadcasts and key skew."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, spark_partition_id, when

from receiptlens import joins, scratch
from receiptlens.operators.examples import example_summary
from receiptlens.operators.pictures import reread_missed_totals
from receiptlens.queries import get_query_catalog
from receiptlens.queries.pictures import load_default_engine
from receiptlens.scratch import create_small_dataframe
from receiptlens.session import session_settings
from receiptlens.sources.images import repartition_to_cores
from receiptlens.sources.tables import load_table
from tests.helpers import get_executed_plan

QUERIES = get_query_catalog()


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


def keys(spark, *receipt_ids):
    return create_small_dataframe(
        spark, [("train", idx) for idx in receipt_ids], "split string, idx long"
    )


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("label_tokens", 0),
        ("receipt_numbers", 0),
        ("total_coverage", 0),
        ("missed_totals", 0),
        ("miss_reasons", 0),
        ("fragmented_totals", 0),
        ("capture_rate", 1),
        ("capture_by_confidence_cutoff", 1),
        ("corpus_report", 1),
        ("corpus_size", 1),
        ("token_flag_counts", 1),
        ("ocr_quality_by_store", 1),
        ("confidence_quantiles_by_store", 1),
        ("rescan_queue", 1),
    ],
)
def test_store_reports_scan_once_prune_boxes_and_avoid_python_udfs(
    spark, small_dir, name, expected
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert "box" not in read_schema
    assert "Python" not in plan
    assert count_shuffles(plan) == expected
    assert sum("from_json" in line for line in plan.splitlines()) <= 1


@pytest.mark.parametrize(
    ("name", "shuffled"),
    [
        ("group_examples", ["words"]),
        ("layout_features", ["words", "page sizes"]),
        ("encode_subwords", ["words", "page sizes"]),
        ("predicted_totals", ["records", "page sizes"]),
        ("tagger_metrics", ["words", "page sizes", "sums per split"]),
    ],
)
def test_reading_order_queries_shuffle_each_table_once(
    spark, small_dir, name, shuffled
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffles(
            get_executed_plan(QUERIES[name](spark, small_dir))
        ) == len(shuffled)


@pytest.mark.parametrize(
    "name",
    [
        "trainable_receipts",
        "scale_boxes",
        "total_position_grid",
        "split_train_test",
        "word_label_stats",
        "largest_amount_baseline",
    ],
)
def test_order_independent_queries_avoid_collect_aggregates_and_windows(
    spark, small_dir, name
):
    plan = get_executed_plan(QUERIES[name](spark, small_dir))
    assert "collect_" not in plan and "Window" not in plan
    assert re.search(r"Exchange hashpartitioning\([^)]*pos#", plan)


def test_reread_missed_totals_does_not_shuffle_images(spark, small_dir):
    images_df = load_table(spark, small_dir, "receipt_images")
    assert (
        count_shuffles(
            get_executed_plan(
                reread_missed_totals(images_df, load_default_engine(spark, small_dir))
            )
        )
        == 0
    )


def test_images_are_repartitioned_only_with_fewer_partitions_than_cores(
    spark, small_dir
):
    num_cores = spark.sparkContext.defaultParallelism
    images_df = load_table(spark, small_dir, "receipt_images")
    assert repartition_to_cores(images_df).rdd.getNumPartitions() == num_cores
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "64"}):
        many_partitions_df = load_table(spark, small_dir, "receipt_images")
        assert repartition_to_cores(many_partitions_df) is many_partitions_df


def test_pending_receipts_prunes_image_content(spark, small_dir):
    assert "content" not in get_executed_plan(
        QUERIES["pending_receipts"](spark, small_dir)
    )


def test_receipt_lookup_filter_is_pushed_down(spark, small_dir):
    assert "EqualTo(idx,10)" in get_executed_plan(
        QUERIES["receipt_tokens"](spark, small_dir)
    )


@pytest.mark.parametrize("name", ["rescan_queue", "reread_gain"])
def test_window_group_limit_is_applied_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_executed_plan(QUERIES[name](spark, small_dir)),
    )


def test_filter_by_receipts_pushes_down_key_range(spark, small_dir):
    page_sizes_df = joins.filter_by_receipts(
        load_table(spark, small_dir, "page_sizes"), keys(spark, 70, 130)
    )
    [pushed_filters] = re.findall(
        r"PushedFilters: \[.*?\]", get_executed_plan(page_sizes_df)
    )
    assert (
        "GreaterThanOrEqual(idx,64)" in pushed_filters
        and "LessThanOrEqual(idx,191)" in pushed_filters
    )


def test_hot_key_is_salted_when_lookup_table_is_large(spark, no_broadcasts):
    skewed_df = spark.range(4000).withColumn(
        "text", when(col("id") > 0, "1").otherwise("2")
    )
    weights_df = create_small_dataframe(
        spark, [("1", 0.5)], "feature string, weight double"
    )
    joined_df = joins.look_up(
        skewed_df, col("text"), weights_df, "weight", is_small=False, salt_by=["id"]
    )
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_stats = (
            joined_df.groupBy(spark_partition_id())
            .agg(F.count("*"), F.sum("weight"))
            .collect()
        )
    assert max(count for _, count, _ in partition_stats) < 4000 / 3
    assert [sum(column) for column in list(zip(*partition_stats))[1:]] == [
        4000,
        3999 * 0.5,
    ]


def test_example_summary_deduplicates_heavily_repeated_word(spark):
    duplicates_df = spark.range(1_000_000).select(
        lit("train").alias("split"),
        lit(0).alias("idx"),
        least("id", lit(1)).alias("pos"),
        lit("TOTAL").alias("label"),
    )
    assert example_summary(duplicates_df).select("n_words", "n_total").collect() == [
        (2, 2)
    ]


def test_scratch_path_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in scratch.new_scratch_path(
        spark, "test"
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
