"""Build training examples from labeled words: group by receipt, scale boxes and validate.

Stored words may be duplicated and unordered. Every operator here deduplicates rows and
orders words by ``pos``.

Duplicates are merged before any shuffle. A receipt's words are collected only where their order
matters; they come from one OCR record, so they fit in one row regardless of corpus size.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    greatest,
    sort_array,
    struct,
    when,
)

from receiptlens.functions.boxes import GRID, quad_to_bbox, scale_bbox
from receiptlens.functions.labels import TOTAL, label_ids
from receiptlens.joins import join_receipt_columns, filter_by_receipts
from receiptlens.schemas import RECEIPT_JOIN_KEYS, RECEIPT_KEY_COLUMNS, WORD_KEY_COLUMNS
from receiptlens.scratch import checkpoint_dataframe


def word_rect() -> Column:
    """Convert a word's ``box`` to the bounding box ``rect``, a third of the bytes to shuffle."""
    return quad_to_bbox(col("box")).alias("rect")


def distinct_words(labeled: DataFrame, *fields: str | Column) -> DataFrame:
    """Select the word key and ``fields``, dropping duplicate rows."""
    return labeled.select(*WORD_KEY_COLUMNS, *fields).distinct()


def aggregate_by_receipt(words: DataFrame, aggs: Mapping[str, Column]) -> DataFrame:
    """Group words by receipt and compute the named aggregates."""
    aliased_aggs = (agg.alias(name) for name, agg in aggs.items())
    return (
        words.groupBy(*RECEIPT_JOIN_KEYS)
        .agg(*aliased_aggs)
        .select(*RECEIPT_KEY_COLUMNS, *aggs)
    )


def collect_receipt_words(labeled: DataFrame, *fields: str | Column) -> DataFrame:
    """Collect each word's ``pos`` and ``fields`` into ``words`` per receipt, in reading order.

    The result is partitioned by receipt, so downstream joins, windows and aggregations by receipt
    need no further shuffle.
    """
    words = labeled.select(*RECEIPT_KEY_COLUMNS, struct("pos", *fields).alias("word"))
    return words.groupBy(*RECEIPT_JOIN_KEYS).agg(
        sort_array(collect_set("word")).alias("words")
    )


def is_trainable() -> Column:
    """Check whether a receipt's collected ``words`` include one labeled TOTAL."""
    return array_contains("words.label", TOTAL)


def get_trainable_keys(labeled: DataFrame) -> DataFrame:
    """Return the key of every receipt that has a word labeled TOTAL."""
    return labeled.where(col("label") == TOTAL).select(*RECEIPT_KEY_COLUMNS).distinct()


def trainable_receipts(labeled: DataFrame) -> DataFrame:
    """Return all words of the receipts that have a word labeled TOTAL."""
    words = distinct_words(labeled, "text", "conf", "box", "label")
    return words.join(
        get_trainable_keys(labeled), RECEIPT_JOIN_KEYS, "left_semi"
    ).select(*words.columns)


def attach_page_size(df: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add each receipt's ``width`` and ``height``, null for receipts missing from ``sizes``."""
    return join_receipt_columns(
        df, sizes.dropDuplicates(RECEIPT_JOIN_KEYS), "width", "height"
    )


def scale_boxes(labeled: DataFrame, sizes: DataFrame, *fields: str) -> DataFrame:
    """Scale each word's pixel ``rect`` to the page grid, as ``unclamped`` and clamped ``grid``."""
    geometry = col("rect"), col("width"), col("height")
    return attach_page_size(
        distinct_words(labeled, word_rect(), *fields), sizes
    ).select(
        *WORD_KEY_COLUMNS,
        *fields,
        "width",
        "height",
        "rect",
        scale_bbox(*geometry, clamp=False).alias("unclamped"),
        scale_bbox(*geometry).alias("grid"),
    )


def group_examples(labeled: DataFrame) -> DataFrame:
    """Build one example per receipt, with aligned arrays of words, bounding boxes and labels."""
    return collect_receipt_words(labeled, "text", word_rect(), "label").select(
        *RECEIPT_KEY_COLUMNS,
        col("words.text").alias("words"),
        col("words.rect").alias("boxes"),
        col("words.label").alias("labels"),
    )


def example_summary(labeled: DataFrame) -> DataFrame:
    """Summarise each receipt's word count, TOTAL count and positions, and distinct labels."""
    total_pos = when(col("label") == TOTAL, col("pos"))
    aggs = {
        "n_words": count("*").cast("int"),
        "n_total": count(total_pos).cast("int"),
        "total_positions": sort_array(collect_list(total_pos)),
        "labels_present": sort_array(collect_set("label")),
    }
    return aggregate_by_receipt(distinct_words(labeled, "label"), aggs)


def validate_examples(labeled: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the receipts with unknown labels, boxes outside the page grid or missing boxes."""

    def is_out_of_bounds(bbox_col: str) -> Column:
        return (array_min(bbox_col) < 0) | (array_max(bbox_col) > GRID)

    def count_where(condition: Column) -> Column:
        return count_if(condition).cast("int")

    is_invalid_label = label_ids(col("label")).isNull()
    aggs = {
        "bad_label_words": count_where(is_invalid_label),
        "bad_labels": sort_array(collect_set(when(is_invalid_label, col("label")))),
        "off_grid_words": count_where(is_out_of_bounds("unclamped")),
        "no_box_words": count_where(col("unclamped").isNull()),
        "min_coord": F.min(array_min("unclamped")),
        "max_coord": F.max(array_max("unclamped")),
        "off_grid_after_clamping": count_where(is_out_of_bounds("grid")),
    }
    receipt_stats = aggregate_by_receipt(scale_boxes(labeled, sizes, "label"), aggs)
    return receipt_stats.where(
        greatest("bad_label_words", "off_grid_words", "no_box_words") > 0
    )


def first_labeled_receipt(labeled: DataFrame, n: int = 1) -> DataFrame:
    """Return the words and labels of each split's first ``n`` trainable receipts by ``idx``."""
    row_number = F.row_number().over(Window.partitionBy("split").orderBy("idx"))
    first_keys = (
        get_trainable_keys(labeled)
        .withColumn("place", row_number)
        .where(col("place") <= n)
    )
    return collect_receipt_words(
        filter_by_receipts(labeled, checkpoint_dataframe(first_keys)), "text", "label"
    ).select(
        *RECEIPT_KEY_COLUMNS,
        col("words.text").alias("words"),
        col("words.label").alias("labels"),
    )
