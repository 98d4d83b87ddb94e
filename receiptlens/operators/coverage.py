"""Measure how often OCR captured the annotated total, an upper bound on tagger accuracy."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from receiptlens.functions.binding import with_column_once
from receiptlens.functions.detections import (
    has_digits,
    any_matches_total,
    digit_strings,
    any_contains_total,
    matches_total,
    word_confidences,
    zip_fields,
)
from receiptlens.functions.ratios import percent
from receiptlens.functions.text import text_shape
from receiptlens.operators.annotations import (
    filter_annotated_receipts,
    with_texts_and_totals,
)
from receiptlens.schemas import RECEIPT_JOIN_KEYS, RECEIPT_KEY_COLUMNS


def receipt_numbers(records: DataFrame) -> DataFrame:
    """Return each receipt's digit strings as a sorted distinct array and joined in reading order.

    Receipts without digits are dropped.
    """
    numbers = col("numbers")
    return (
        with_column_once(records, "numbers", digit_strings(col("ocr.text")))
        .where(array_size(numbers) > 0)
        .select(
            *RECEIPT_KEY_COLUMNS,
            sort_array(array_distinct(numbers)).alias("ocr_numbers"),
            array_join(numbers, " ").alias("ocr_blob"),
        )
    )


def total_match_exact(totals: DataFrame, numbers: DataFrame) -> DataFrame:
    """Join ``totals`` to the output of :func:`receipt_numbers` and flag exact matches."""
    is_match = array_contains("ocr_numbers", col("true_total"))
    return _match_totals(totals, numbers, is_match.alias("total_exact"))


def total_match_substring(totals: DataFrame, numbers: DataFrame) -> DataFrame:
    """Join ``totals`` to the output of :func:`receipt_numbers` and flag substring matches."""
    is_match = col("ocr_blob").contains(col("true_total"))
    return _match_totals(totals, numbers, is_match.alias("total_substr"))


def _match_totals(
    totals: DataFrame, numbers: DataFrame, match_flag: Column
) -> DataFrame:
    parsed = totals.where(col("true_total").isNotNull())
    return parsed.join(numbers, RECEIPT_JOIN_KEYS, "left").select(
        *RECEIPT_KEY_COLUMNS, "true_total", match_flag
    )


def total_coverage(records: DataFrame) -> DataFrame:
    """Flag exact and substring OCR matches for each receipt that has a total.

    Both flags are null if OCR read no digits. Equivalent to the two ``total_match`` functions, but
    computed per row without a join.
    """
    texts, total = col("texts"), col("true_total")
    has_ocr_digits = has_digits(texts)
    return filter_annotated_receipts(records).select(
        *RECEIPT_KEY_COLUMNS,
        total,
        when(has_ocr_digits, any_matches_total(texts, total)).alias("total_exact"),
        when(has_ocr_digits, any_contains_total(texts, total)).alias("total_substr"),
    )


def _hit_count_aggs() -> list[Column]:
    texts, total = col("texts"), col("true_total")
    return [
        count_if(any_matches_total(texts, total)).alias("exact_hits"),
        count_if(any_contains_total(texts, total)).alias("substring_hits"),
    ]


def capture_rate(records: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """Compute exact and substring OCR match rates per group, over receipts that have a total."""
    checked_count = col("checked")
    return (
        with_texts_and_totals(records)
        .groupBy(*by)
        .agg(count("true_total").alias("checked"), *_hit_count_aggs())
        .withColumns(
            {
                "exact_pct": percent(col("exact_hits"), checked_count),
                "substring_pct": percent(col("substring_hits"), checked_count),
            }
        )
    )


def capture_by_total_format(records: DataFrame) -> DataFrame:
    """Count matches by raw total format, to show which formats fail to match."""
    raw = col("true_total_raw")
    return (
        with_texts_and_totals(records)
        .where(raw.isNotNull())
        .groupBy(text_shape(raw).alias("shape"))
        .agg(
            count("*").alias("receipts"),
            count("true_total").alias("parsed"),
            *_hit_count_aggs(),
        )
    )


def capture_by_confidence_cutoff(
    records: DataFrame, cutoffs_pct: Sequence[int] = range(0, 100, 10)
) -> DataFrame:
    """Count the words and captured totals left after dropping words below each confidence cutoff.

    Words with a null confidence pass every cutoff. All cutoffs are evaluated in one pass.
    """
    texts = col("texts")
    confs = col("confs")
    total = col("true_total")

    def fill_null_confidence(conf: Column) -> Column:
        return coalesce(conf, lit(float("inf")))

    matches = F.filter(
        zip_fields(text=texts, conf=confs), lambda d: matches_total(d["text"], total)
    )
    receipts = with_texts_and_totals(records).select(
        total.isNotNull().alias("has_total"),
        array_max(transform(matches["conf"], fill_null_confidence)).alias("best_match"),
        transform(word_confidences(texts, confs), fill_null_confidence).alias(
            "strengths"
        ),
    )
    words = receipts.select(
        "has_total",
        "best_match",
        posexplode_outer("strengths").alias("nth", "strength"),
    )
    is_first_receipt_row = coalesce("nth", lit(0)) == 0
    checked_count = count_if(is_first_receipt_row & col("has_total")).alias("checked")

    def count_at_cutoff(cutoff_pct: int) -> Column:
        cutoff = cutoff_pct / 100
        return struct(
            lit(cutoff_pct).alias("cutoff_pct"),
            count_if(col("strength") >= cutoff).alias("words_kept"),
            checked_count,
            count_if(is_first_receipt_row & (col("best_match") >= cutoff)).alias(
                "captured"
            ),
        )

    curve = words.agg(array(*map(count_at_cutoff, cutoffs_pct)).alias("points"))
    return curve.select(inline("points"))
