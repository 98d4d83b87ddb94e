"""Test that medians, quantiles, sketches and confidence intervals meet their error bounds."""

from bisect import bisect_left, bisect_right

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit, struct

from receiptlens.operators import metrics
from receiptlens.operators.profile import (
    confidence_quantiles,
    confidence_stats,
    vocabulary_size,
)
from receiptlens.queries import profile, scoring
from receiptlens.queries import shared_sql as sql
from receiptlens.scratch import create_small_dataframe
from receiptlens.session import session_settings
from tests.helpers import (
    assert_same_rows,
    make_ocr_record,
    collect_rows,
    run_sql,
    table,
)


def get_sorted_confidences(data_dir, group_col):
    query = f"""
        WITH {sql.WORDS_CTE}
        SELECT {group_col} AS grp, list(conf ORDER BY conf) AS confs
        FROM words WHERE conf IS NOT NULL GROUP BY grp
    """
    return {row["grp"]: row["confs"] for row in run_sql(query, data_dir).to_pylist()}


def is_close_quantile(value, sorted_values, quantile):
    """Return whether the value occurs in the data within n/1000 + 1 of the target rank."""
    ranks = range(
        bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value) + 1
    )
    return any(
        abs(rank - quantile * len(sorted_values)) <= len(sorted_values) / 1000 + 1
        for rank in ranks
    )


@pytest.mark.parametrize(
    ("confs", "median"),
    [
        ([0.1, 0.2, 0.3, 0.4], 0.2),
        ([0.5005], 0.501),
        ([0.50049999], 0.5),
        ([None, 1.0], 1.0),
    ],
)
def test_median_is_lower_middle_value_rounded_half_up(spark, confs, median):
    ocr = [{"text": "a", "conf": conf} for conf in confs]
    records_df = table(spark, "ocr_records", [make_ocr_record(0, None, ocr=ocr)])
    assert confidence_stats(records_df).first()["median_conf"] == median


def test_confidence_quantiles_by_store(spark, data_dir):
    expected = get_sorted_confidences(data_dir, "store_id")
    rows = profile.confidence_quantiles_by_store(spark, data_dir).collect()
    assert len(rows) == len(expected)
    for store_id, word_count, min_conf, *quantile_values, max_conf in rows:
        confs = expected[store_id]
        assert (word_count, min_conf, max_conf) == (len(confs), confs[0], confs[-1])
        for value, quantile in zip(quantile_values, (0.1, 0.5, 0.9), strict=True):
            assert is_close_quantile(value, confs, quantile)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_vocabulary_size(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    estimates = {
        row["split"]: row
        for row in collect_rows(profile.vocabulary_size(spark, data_dir))
    }
    exact_counts = run_sql(profile.EXACT_VOCABULARY_SIZE_SQL, data_dir).to_pylist()
    assert estimates.keys() == {row["split"] for row in exact_counts}
    for row in exact_counts:
        assert estimates[row["split"]]["words"] == row["words"]
        for name in ("distinct_words", "distinct_numbers"):
            assert (
                abs(estimates[row["split"]][name] - row[name]) <= 0.05 * row[name] + 2
            )


def test_estimates_stay_accurate_across_many_partitions(spark):
    num_rows = 300_000
    conf = (col("id") * 7919 % num_rows / num_rows).alias("conf")
    records_df = spark.range(num_rows, numPartitions=24).select(
        lit("train").alias("split"),
        col("id").alias("idx"),
        array(struct(col("id").cast("string").alias("text"), conf)).alias("ocr"),
    )
    quantiles = (
        confidence_quantiles(records_df, by=()).select("p10", "p50", "p90").first()
    )
    assert list(quantiles) == pytest.approx([0.1, 0.5, 0.9], abs=1 / 1000)
    assert vocabulary_size(records_df).first()["distinct_numbers"] == pytest.approx(
        num_rows, rel=0.05
    )


def test_f1_confidence_interval_matches_reference_bootstrap(spark, sample_dir):
    query = f"""
        WITH {sql.LABELED_CTE}, {sql.scored("labeled")}, {sql.measured("scored")}
        SELECT split, {sql.confusion_count_aggs("score > 0")} FROM measured GROUP BY split, idx
    """
    receipts = run_sql(query, sample_dir).to_pandas()
    intervals = scoring.f1_confidence_interval(spark, sample_dir).collect()
    assert {row.split for row in intervals} == set(receipts["split"])

    def compute_f1(counts):
        tp, fp, fn = np.moveaxis(counts.sum(axis=-2), -1, 0)
        return 2 * tp / (2 * tp + fp + fn)

    for row in intervals:
        counts = receipts[receipts["split"] == row.split][["tp", "fp", "fn"]].to_numpy()
        sample_indices = np.random.default_rng(0).integers(
            len(counts), size=(20_000, len(counts))
        )
        low, high = np.quantile(compute_f1(counts[sample_indices]), [0.025, 0.975])
        assert (row.receipts, row.f1) == (len(counts), compute_f1(counts))
        assert [row.f1_low, row.f1_high] == pytest.approx(
            [low, high], abs=(high - low) / 20
        )

    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            scoring.f1_confidence_interval(spark, sample_dir).collect(), intervals
        )


def test_metrics_skip_null_labels_and_are_zero_without_positives(spark):
    labels = ["TOTAL", "TOTAL", "OTHER", "OTHER", "OTHER", None]
    predictions = ["TOTAL", "OTHER", "TOTAL", "TOTAL", "OTHER", "TOTAL"]
    rows = [("a", 0, *pair) for pair in zip(labels, predictions)] + [
        ("b", 0, "OTHER", "OTHER")
    ]
    scored_df = create_small_dataframe(
        spark, rows, "split string, idx long, label string, predicted string"
    )
    metrics_df = metrics.precision_recall_f1(
        metrics.confusion_counts(scored_df, by=["split"])
    )
    assert sorted(metrics_df.collect()) == [
        ("a", 1, 1, 2, 1, 0.333, 0.5, 0.4),
        ("b", 1, *[0] * 6),
    ]
    intervals_df = metrics.f1_confidence_interval(scored_df)
    assert sorted(intervals_df.collect()) == [
        ("a", 1, 0.4, 0.4, 0.4),
        ("b", 1, 0, 0, 0),
    ]
