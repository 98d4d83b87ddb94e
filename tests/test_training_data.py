"""Tests for train/test folds, subword encoding and training example validation."""

import logging

import pytest
from pyspark.sql.functions import col, when
from receiptlens.queries import examples as queries
from tests.brute_force import (
    tokenize_subwords,
    trainable_receipts,
    group_words_by_receipt,
)
from tests.helpers import (
    assert_same_rows,
    index_by_receipt,
    read_rows,
    collect_rows,
    run_sql,
    table,
    word,
)


def receipts(spark, num_receipts, num_partitions=3):
    split = when(col("id") % 4 == 0, "test").otherwise("train").alias("split")
    return spark.range(num_receipts, numPartitions=num_partitions).select(
        split, col("id").alias("idx")
    )


def get_fold_ids(keys_df, fold_assignment, fold):
    return {row.idx for row in keys_df.where(fold_assignment.column == fold).collect()}


def load_subword_vocab(data_dir):
    return {
        row["piece"]: row["piece_id"] for row in read_rows(data_dir, "subword_vocab")
    }


def test_every_trainable_receipt_is_in_one_fold(spark, data_dir):
    expected = {key: len(words) for key, words in trainable_receipts(data_dir).items()}
    rows = index_by_receipt(collect_rows(queries.split_train_test(spark, data_dir)))
    assert {key: row["n_words"] for key, row in rows.items()} == expected
    assert sum(row["fold"] == "test" for row in rows.values()) == len(expected) // 5


def build_expected_windows(data_dir, max_length=512):
    """Yield (key, tokens) per receipt window; each token is (id, mask, word id, bbox, label)."""
    bbox_rows = run_sql(queries.SCALE_BBOX_SQL, data_dir).to_pylist()
    scaled_bboxes = {
        (row["split"], row["idx"], row["pos"]): row["grid"] for row in bbox_rows
    }
    vocab = load_subword_vocab(data_dir)
    empty_bbox = [0, 0, 0, 0]
    max_subwords = max_length - 2
    for key, words in group_words_by_receipt(
        read_rows(data_dir, "labeled_words")
    ).items():
        subwords = [
            (
                subword_id,
                1,
                word_idx,
                scaled_bboxes[(*key, row["pos"])] or empty_bbox,
                (
                    -100
                    if subword_pos
                    else {"OTHER": 0, "TOTAL": 1}.get(row["label"], -100)
                ),
            )
            for word_idx, row in enumerate(words)
            for subword_pos, subword_id in enumerate(
                tokenize_subwords(row["text"], vocab)
            )
        ]
        for window_no, start in enumerate(range(0, len(subwords) or 1, max_subwords)):
            sequence = [
                (0, 1, -1, empty_bbox, -100),
                *subwords[start:][:max_subwords],
                (2, 1, -1, empty_bbox, -100),
            ]
            padding = [(1, 0, -1, empty_bbox, -100)] * (max_length - len(sequence))
            yield (*key, window_no), sequence + padding


def collect_sequences(encoded_df):
    columns = ("input_ids", "attention_mask", "word_ids", "bbox", "labels")
    return sorted(
        (
            (row["split"], row["idx"], row.get("window_no", 0)),
            list(zip(*(row[name] for name in columns), strict=True)),
        )
        for row in collect_rows(encoded_df)
    )


def test_encoding_matches_brute_force(spark, data_dir):
    windows = dict(build_expected_windows(data_dir))
    expected = [
        ((*key, 0), windows[(*key, 0)]) for key in sorted(trainable_receipts(data_dir))
    ]
    assert collect_sequences(queries.encode_subwords(spark, data_dir)) == expected


@pytest.mark.parametrize("max_length", [512, 9])
def test_every_subword_is_in_exactly_one_window(spark, data_dir, max_length):
    windows_df = queries.encode_windows(spark, data_dir, max_length)
    assert collect_sequences(windows_df) == sorted(
        build_expected_windows(data_dir, max_length)
    )


@pytest.mark.parametrize("max_length", [512, 12])
def test_truncation_loss_matches_brute_force(spark, data_dir, max_length):
    vocab = load_subword_vocab(data_dir)
    max_subwords = max_length - 2
    expected = []
    for key, words in group_words_by_receipt(
        read_rows(data_dir, "labeled_words")
    ).items():
        subword_counts = [len(tokenize_subwords(row["text"], vocab)) for row in words]
        dropped_words = [
            row
            for word_idx, row in enumerate(words)
            if sum(subword_counts[:word_idx]) >= max_subwords
        ]
        total_label_counts = [
            sum(row["label"] == "TOTAL" for row in group)
            for group in (words, dropped_words)
        ]
        if sum(subword_counts) > max_subwords:
            expected.append(
                (
                    *key,
                    len(words),
                    sum(subword_counts),
                    len(dropped_words),
                    *total_label_counts,
                )
            )
    assert expected
    assert_same_rows(
        queries.truncation_loss(spark, data_dir, max_length).collect(), expected
    )


def test_validate_examples_logs_invalid_labels_and_boxes(spark, awkward_dir, caplog):
    caplog.set_level(logging.INFO, "receiptlens")
    queries.validate_examples(spark, awkward_dir)
    assert "4 receipts have bad labels" in caplog.text
    assert "1 have off-grid boxes; no box is off the grid after clamping" in caplog.text


@pytest.mark.parametrize(
    "query",
    [queries.split_train_test, queries.encode_subwords, queries.truncation_loss],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
