"""Find receipts whose total OCR missed, classify the causes and evaluate a second OCR pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    levenshtein,
    lit,
    row_number,
    sort_array,
    transform,
    try_divide,
    when,
)

from receiptlens.functions.detections import (
    has_digits,
    any_matches_total,
    digit_strings,
    any_contains_total,
    find_fragment_runs,
    list_length,
    low_confidence_count,
    extract_words,
    word_confidences,
    word_count,
)
from receiptlens.functions.text import ocr_digits
from receiptlens.functions.totals import normalize_total
from receiptlens.operators.annotations import filter_annotated_receipts
from receiptlens.schemas import RECEIPT_JOIN_KEYS, RECEIPT_KEY_COLUMNS

MATCH_MODES = ("exact", "substring")


def filter_exact_misses(records: DataFrame) -> DataFrame:
    """Return annotated records where no detection's digits exactly match the total."""
    return filter_annotated_receipts(records).where(
        ~any_matches_total(col("texts"), col("true_total"))
    )


def filter_substring_misses(records: DataFrame) -> DataFrame:
    """Return annotated records where OCR read numbers but none contains the total."""
    texts = col("texts")
    return filter_annotated_receipts(records).where(
        has_digits(texts) & ~any_contains_total(texts, col("true_total"))
    )


def missed_totals(records: DataFrame, modes: Sequence[str] = MATCH_MODES) -> DataFrame:
    """Return one row per receipt and match mode that misses its total, with the OCR numbers.

    Receipts where OCR read no digits are excluded, since there is nothing to compare.
    """
    if unknown := set(modes) - set(MATCH_MODES):
        raise ValueError(
            f"unknown match modes {sorted(unknown)}; choose from {MATCH_MODES}"
        )
    texts = col("texts")
    total = col("true_total")
    numbers = col("ocr_numbers")
    has_substring_match = exists(numbers, lambda number: number.contains(total))
    missed_modes = when(has_substring_match, lit(["exact"])).otherwise(
        lit(list(MATCH_MODES))
    )
    return (
        filter_exact_misses(records)
        .where(has_digits(texts))
        .withColumn("ocr_numbers", sort_array(array_distinct(digit_strings(texts))))
        .select(
            *RECEIPT_KEY_COLUMNS, explode(missed_modes).alias("mode"), total, numbers
        )
        .where(col("mode").isin(list(modes)))
    )


def _get_uncaptured_words(records: DataFrame) -> DataFrame:
    """Return aligned ``words`` and ``digits`` arrays for each receipt whose total was missed."""
    return (
        filter_exact_misses(records)
        .select(
            *RECEIPT_KEY_COLUMNS,
            "true_total",
            extract_words(col("texts")).alias("words"),
        )
        .withColumn("digits", transform("words.text", ocr_digits))
    )


def miss_reasons(records: DataFrame) -> DataFrame:
    """Classify each missed total by the first matching reason, or ``absent`` if none matches."""
    texts = col("words.text")
    digits = col("digits")
    total = col("true_total")

    def is_one_edit_away(number: Column) -> Column:
        return (number != "") & (levenshtein(number, total, 1) == 1)

    reason = (
        when(list_length(texts) == 0, "no_text")
        .when(forall(digits, lambda number: number == ""), "no_digits")
        .when(exists(texts, lambda text: normalize_total(text) == total), "cents")
        .when(exists(digits, lambda number: number.contains(total)), "embedded")
        .when(array_size(find_fragment_runs(digits, total)) > 0, "fragmented")
        .when(exists(digits, is_one_edit_away), "one_digit")
        .otherwise("absent")
    )
    return _get_uncaptured_words(records).select(
        *RECEIPT_KEY_COLUMNS, total, reason.alias("reason")
    )


def fragmented_totals(records: DataFrame) -> DataFrame:
    """Return every run of consecutive words whose concatenated digits equal a missed total."""
    total = col("true_total")
    runs = transform(
        find_fragment_runs(col("digits"), total),
        lambda run: F.slice("words", run["start"] + 1, run["length"]),
    )
    return (
        _get_uncaptured_words(records)
        .select(*RECEIPT_KEY_COLUMNS, total, explode(runs).alias("run"))
        .select(
            *RECEIPT_KEY_COLUMNS,
            array_min("run.pos").alias("first_pos"),
            array_max("run.pos").alias("last_pos"),
            col("run.text").alias("pieces"),
            total,
        )
    )


def _count_low_confidence_words(texts: Column, confs: Column) -> Column:
    return low_confidence_count(word_confidences(texts, confs))


def rescan_queue(records: DataFrame, max_per_store: int = 5) -> DataFrame:
    """Return each store's missed receipts with the highest share of low-confidence words.

    Spark applies the rank limit inside every task before the shuffle, so each task shuffles at most
    ``max_per_store`` rows even for the largest store.
    """
    texts, confs = col("texts"), col("confs")
    low_conf_share = try_divide(
        _count_low_confidence_words(texts, confs), word_count(texts)
    )
    store_window = Window.partitionBy("store_id").orderBy(
        desc("low_share"), *RECEIPT_KEY_COLUMNS
    )
    return (
        filter_exact_misses(records)
        .withColumn("low_share", coalesce(low_conf_share, lit(1.0)))
        .withColumn("place", row_number().over(store_window))
        .where(col("place") <= max_per_store)
        .select("store_id", "place", *RECEIPT_KEY_COLUMNS, "true_total", "low_share")
    )


def reread_gain(records: DataFrame, rereads: DataFrame) -> DataFrame:
    """Compare total capture and low-confidence word counts before and after a second OCR pass.

    Both passes are evaluated against the stored annotation. The stored side is reduced to a few
    scalar columns before the join, so its detections aren't shuffled.
    """
    texts, total = col("texts"), col("true_total")
    stored = filter_annotated_receipts(records).select(
        *RECEIPT_KEY_COLUMNS,
        total,
        any_matches_total(texts, total).alias("before"),
        _count_low_confidence_words(texts, col("confs")).alias("low_conf_before"),
    )
    second_pass = rereads.select(
        *RECEIPT_KEY_COLUMNS,
        col("ocr.text").alias("texts"),
        _count_low_confidence_words(col("ocr.text"), col("ocr.conf")).alias(
            "low_conf_after"
        ),
    )
    captured_before = col("before")
    captured_after = col("after")
    outcome = (
        when(captured_before & captured_after, "both")
        .when(captured_after, "gained")
        .when(captured_before, "lost")
    )
    return (
        stored.join(second_pass, RECEIPT_JOIN_KEYS)
        .withColumn("after", any_matches_total(texts, total))
        .select(
            *RECEIPT_KEY_COLUMNS,
            total,
            outcome.otherwise("neither").alias("outcome"),
            "low_conf_before",
            "low_conf_after",
        )
    )
