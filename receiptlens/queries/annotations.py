"""Queries over the OCR store's annotations and ground-truth totals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from receiptlens.functions import totals
from receiptlens.operators import annotations
from receiptlens.queries import shared_sql as sql
from receiptlens.schemas import RECEIPT_KEY_COLUMNS
from receiptlens.sources.tables import load_table


def annotation_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the receipts that contain each top-level annotation field."""
    return annotations.annotation_key_counts(load_table(spark, data_dir, "ocr_records"))


ANNOTATION_KEY_COUNTS_SQL = f"""
WITH {sql.TOTALS_CTE}
SELECT field, count(*) AS receipts
FROM (SELECT unnest(list_distinct(json_keys(gt_parse))) AS field FROM totals)
GROUP BY field
"""


def annotation_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts by split and total-parsing outcome: ``parsed`` or the failure reason."""
    return annotations.annotation_failures(load_table(spark, data_dir, "ocr_records"))


ANNOTATION_FAILURES_SQL = f"""
WITH {sql.TOTALS_CTE}
SELECT split,
  CASE
    WHEN ground_truth IS NULL THEN 'no_annotation'
    WHEN NOT json_valid(ground_truth) THEN 'malformed'
    WHEN json_type(gt_parse) IS DISTINCT FROM 'OBJECT' THEN 'no_parse'
    WHEN json_type(total) IS DISTINCT FROM 'OBJECT' THEN 'no_total'
    WHEN true_total_raw IS NULL THEN 'no_price'
    WHEN true_total IS NULL THEN 'no_digits'
    ELSE 'parsed'
  END AS outcome,
  count(*) AS receipts
FROM totals GROUP BY ALL
"""


def receipt_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's grand total, both raw and normalized to whole currency units."""
    return annotations.get_receipt_totals(load_table(spark, data_dir, "ocr_records"))


RECEIPT_TOTALS_SQL = (
    f"WITH {sql.TOTALS_CTE} SELECT split, idx, true_total_raw, true_total FROM totals"
)


def raw_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's grand total exactly as annotated."""
    raw_total_col = totals.raw_total(col("ground_truth")).alias("true_total_raw")
    return load_table(spark, data_dir, "ocr_records").select(
        *RECEIPT_KEY_COLUMNS, raw_total_col
    )


RAW_TOTAL_SQL = f"WITH {sql.TOTALS_CTE} SELECT split, idx, true_total_raw FROM totals"


def _count_raw_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    annotated_totals = receipt_totals(spark, data_dir).where(
        col("true_total_raw").isNotNull()
    )
    return annotated_totals.groupBy("true_total_raw").agg(count("*").alias("receipts"))


def normalize_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct raw total with its receipt count and normalized value."""
    normalized_col = totals.normalize_total(col("true_total_raw"))
    return _count_raw_totals(spark, data_dir).withColumn("true_total", normalized_col)


NORMALIZE_TOTAL_SQL = f"""
WITH {sql.TOTALS_CTE}
SELECT true_total_raw, count(*) AS receipts, true_total
FROM totals WHERE true_total_raw IS NOT NULL GROUP BY ALL
"""


def audit_total_formats(
    spark: SparkSession,
    data_dir: str,
    pattern: str = annotations.AUDITED_CHARACTERS_PATTERN,
) -> DataFrame:
    """Return raw totals that contain separators or letters, with their normalized values."""
    return annotations.audit_total_formats(receipt_totals(spark, data_dir), pattern)


AUDIT_TOTAL_FORMATS_SQL = f"""
WITH {sql.TOTALS_CTE}
SELECT split, idx, true_total_raw, true_total,
  contains(true_total_raw, '.') AS has_period,
  contains(true_total_raw, ',') AS has_comma,
  regexp_matches(true_total_raw, '[A-Za-z]') AS has_letter
FROM totals WHERE has_period OR has_comma OR has_letter
"""


def compare_total_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the two simpler normalization rules match the full rule for each receipt."""
    return annotations.compare_total_rules(receipt_totals(spark, data_dir))


COMPARE_TOTAL_RULES_SQL = rf"""
WITH {sql.TOTALS_CTE},
stripped AS (
  SELECT *, regexp_replace(true_total_raw, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare
  FROM totals WHERE true_total_raw IS NOT NULL
)
SELECT split, idx, true_total_raw,
  translate(true_total_raw, '.,', '') AS separators,
  translate(
    CASE WHEN regexp_full_match(bare, '[0-9.,]+\.[0-9][0-9]') THEN bare[:-4] ELSE bare END, '.,', ''
  ) AS dot_cents,
  true_total,
  coalesce(separators = true_total AND dot_cents = true_total, false) AS rules_agree
FROM stripped
"""


def normalize_total_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the two simpler normalization rules to each distinct raw total."""
    raw_total_col = col("true_total_raw")
    variant_cols = {
        mode: totals.normalize_total_variants(raw_total_col, mode)
        for mode in totals.SIMPLE_RULES
    }
    return _count_raw_totals(spark, data_dir).withColumns(variant_cols)


NORMALIZE_TOTAL_VARIANTS_SQL = f"""
SELECT true_total_raw, count(*) AS receipts, separators, dot_cents
FROM ({COMPARE_TOTAL_RULES_SQL}) GROUP BY ALL
"""
