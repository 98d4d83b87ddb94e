"""Extract fields and totals from receipt annotations, and diagnose parse failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    json_object_keys,
    when,
)

from receiptlens.functions.binding import let, with_column_once
from receiptlens.functions.strict_json import child_object, is_json
from receiptlens.functions.totals import (
    TOTAL_PATH,
    normalize_total,
    normalize_total_variants,
    raw_total,
)
from receiptlens.schemas import RECEIPT_KEY_COLUMNS

# Characters that flag a raw total for auditing: separators and letters.
AUDITED_CHARACTERS_PATTERN = "[.,A-Za-z]"


def with_totals(records: DataFrame, path: Sequence[str] = TOTAL_PATH) -> DataFrame:
    """Add ``true_total_raw``, the annotated total, and ``true_total``, its normalised digits."""
    annotated = with_column_once(
        records, "true_total_raw", raw_total(col("ground_truth"), path)
    )
    return with_column_once(
        annotated, "true_total", normalize_total(col("true_total_raw"))
    )


def with_texts_and_totals(records: DataFrame) -> DataFrame:
    """Replace ``ocr`` with the arrays ``texts`` and ``confs``, then apply :func:`with_totals`.

    The arrays must be extracted first for Spark to reliably prune the boxes from the scan.
    """
    with_arrays = records.withColumns(
        {"texts": col("ocr.text"), "confs": col("ocr.conf")}
    )
    return with_totals(with_arrays.drop("ocr"))


def filter_annotated_receipts(records: DataFrame) -> DataFrame:
    """Return the records that have a total, with the columns of :func:`with_texts_and_totals`."""
    return with_texts_and_totals(records).where(col("true_total").isNotNull())


def get_receipt_totals(
    records: DataFrame, path: Sequence[str] = TOTAL_PATH
) -> DataFrame:
    """Return the raw and normalised total of every receipt, null where missing."""
    return with_totals(records, path).select(
        *RECEIPT_KEY_COLUMNS, "true_total_raw", "true_total"
    )


def audit_total_formats(
    totals: DataFrame, pattern: str = AUDITED_CHARACTERS_PATTERN
) -> DataFrame:
    """Return totals whose raw value matches ``pattern``, flagging periods, commas and letters."""
    raw = col("true_total_raw")
    return totals.where(raw.rlike(pattern)).withColumns(
        {
            "has_period": raw.contains("."),
            "has_comma": raw.contains(","),
            "has_letter": raw.rlike("[A-Za-z]"),
        }
    )


def compare_total_rules(totals: DataFrame) -> DataFrame:
    """Compare the two simpler normalisation rules with the full rule for every raw total."""
    raw = col("true_total_raw")
    total = col("true_total")
    compared = totals.where(raw.isNotNull()).select(
        *RECEIPT_KEY_COLUMNS,
        raw,
        normalize_total_variants(raw, "separators").alias("separators"),
        normalize_total_variants(raw, "dot_cents").alias("dot_cents"),
        total,
    )
    rules_agree = total.eqNullSafe(col("separators")) & total.eqNullSafe(
        col("dot_cents")
    )
    return compared.withColumn("rules_agree", rules_agree)


def annotation_key_counts(
    records: DataFrame, section: str = TOTAL_PATH[0]
) -> DataFrame:
    """Count the receipts that have each top-level key of the annotation's ``section``."""
    keys = json_object_keys(child_object(col("ground_truth"), section))
    fields = records.select(explode(array_distinct(keys)).alias("field"))
    return fields.groupBy("field").agg(count("*").alias("receipts"))


def annotation_failures(records: DataFrame) -> DataFrame:
    """Count receipts per split by the first step where parsing the total fails, or ``parsed``."""
    annotation = col("ground_truth")
    section_key, total_key, _ = TOTAL_PATH
    missing_field_reason = let(
        child_object(annotation, section_key),
        lambda section: when(section.isNull(), "no_parse")
        .when(child_object(section, total_key).isNull(), "no_total")
        .otherwise("no_price"),
    )
    # Check for success first, so only the few failures are parsed again.
    outcome = (
        when(col("true_total").isNotNull(), "parsed")
        .when(col("true_total_raw").isNotNull(), "no_digits")
        .when(annotation.isNull(), "no_annotation")
        .when(~is_json(annotation), "malformed")
        .otherwise(missing_field_reason)
    )
    outcomes = with_totals(records).select("split", outcome.alias("outcome"))
    return outcomes.groupBy("split", "outcome").agg(count("*").alias("receipts"))
