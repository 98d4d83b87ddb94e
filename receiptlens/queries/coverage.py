"""Queries for OCR capture rates of annotated totals and error analysis of missed totals."""

from pyspark.sql import DataFrame, SparkSession

from receiptlens.operators import annotations, coverage, misses, writes
from receiptlens.plans.analysis import report_capture_rate
from receiptlens.queries import shared_sql as sql
from receiptlens.sources.tables import load_table, table_path


def capture_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OCR capture rate of annotated totals per split, an upper bound on accuracy."""
    return report_capture_rate(spark, table_path(data_dir, "ocr_records"))


CAPTURE_RATE_SQL = f"""
WITH {sql.RECEIPTS_CTE}
SELECT split, count(true_total) AS checked,
  count(*) FILTER (is_exact) AS exact_hits, count(*) FILTER (is_embedded) AS substring_hits,
  {sql.percentage("exact_hits", "checked")} AS exact_pct,
  {sql.percentage("substring_hits", "checked")} AS substring_pct
FROM receipts GROUP BY split
"""


def receipt_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all numbers detected by OCR on each receipt."""
    return coverage.receipt_numbers(load_table(spark, data_dir, "ocr_records"))


RECEIPT_NUMBERS_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT split, idx, list_sort(list(DISTINCT digits)) AS ocr_numbers,
  string_agg(digits, ' ' ORDER BY pos) AS ocr_blob
FROM words WHERE digits <> '' GROUP BY ALL
"""


def total_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each annotated total matches an OCR number exactly or as a substring."""
    return coverage.total_coverage(load_table(spark, data_dir, "ocr_records"))


TOTAL_COVERAGE_SQL = f"""
WITH {sql.RECEIPTS_CTE}
SELECT split, idx, true_total,
  CASE WHEN len(ocr_numbers) > 0 THEN is_exact END AS total_exact,
  CASE WHEN len(ocr_numbers) > 0 THEN is_embedded END AS total_substr
FROM receipts WHERE true_total IS NOT NULL
"""


def _load_totals_and_numbers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    records = load_table(spark, data_dir, "ocr_records")
    return annotations.get_receipt_totals(records), coverage.receipt_numbers(records)


def total_match_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each total to its receipt's OCR numbers and flag exact matches."""
    return coverage.total_match_exact(*_load_totals_and_numbers(spark, data_dir))


TOTAL_MATCH_EXACT_SQL = f"SELECT * EXCLUDE (total_substr) FROM ({TOTAL_COVERAGE_SQL})"


def total_match_substring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each total to its receipt's OCR numbers and flag substring matches."""
    return coverage.total_match_substring(*_load_totals_and_numbers(spark, data_dir))


TOTAL_MATCH_SUBSTRING_SQL = (
    f"SELECT * EXCLUDE (total_exact) FROM ({TOTAL_COVERAGE_SQL})"
)


def missed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return receipts whose total fails exact or substring matching, with their OCR numbers."""
    return misses.missed_totals(load_table(spark, data_dir, "ocr_records"))


MISSED_TOTALS_SQL = f"""
WITH {sql.RECEIPTS_CTE}
SELECT split, idx, 'exact' AS mode, true_total, ocr_numbers FROM receipts
WHERE true_total IS NOT NULL AND len(ocr_numbers) > 0 AND NOT is_exact
UNION ALL
SELECT split, idx, 'substring', true_total, ocr_numbers FROM receipts
WHERE true_total IS NOT NULL AND len(ocr_numbers) > 0 AND NOT is_embedded
"""


def fragmented_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missed totals that OCR split across adjacent words, with the fragment positions."""
    return misses.fragmented_totals(load_table(spark, data_dir, "ocr_records"))


_FRAGMENT_RUNS_CTE = f"""{sql.RECEIPTS_CTE},
numbered AS (
  SELECT split, idx, pos, text, digits, true_total,
    row_number() OVER (PARTITION BY split, idx ORDER BY pos) AS nth
  FROM words QUALIFY NOT bool_or(digits = true_total) OVER (PARTITION BY split, idx)
),
stretches AS (
  SELECT a.split, a.idx, a.pos AS first_pos, b.pos AS last_pos,
    list(b.text) OVER so_far AS pieces, a.true_total,
    string_agg(if(b.digits = '', 'x', b.digits), '') OVER so_far AS spelled
  FROM numbered a JOIN numbered b ON a.split = b.split AND a.idx = b.idx
    AND b.nth BETWEEN a.nth AND a.nth + length(a.true_total)
  WINDOW so_far AS (PARTITION BY a.split, a.idx, a.pos ORDER BY b.pos)
),
runs AS (SELECT * EXCLUDE (spelled) FROM stretches WHERE spelled = true_total)"""

FRAGMENTED_TOTALS_SQL = f"WITH {_FRAGMENT_RUNS_CTE} SELECT * FROM runs"


def miss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify missed totals by cause, such as no text, cents, fragments or a one-digit error."""
    return misses.miss_reasons(load_table(spark, data_dir, "ocr_records"))


MISS_REASONS_SQL = f"""
WITH {_FRAGMENT_RUNS_CTE}
SELECT r.split, r.idx, r.true_total,
  CASE
    WHEN count(w.pos) = 0 THEN 'no_text'
    WHEN bool_and(w.digits = '') THEN 'no_digits'
    WHEN bool_or({sql.whole_units_expr("w.text")} = r.true_total) THEN 'cents'
    WHEN bool_or(r.is_embedded) THEN 'embedded'
    WHEN EXISTS (FROM runs WHERE runs.split = r.split AND runs.idx = r.idx) THEN 'fragmented'
    WHEN bool_or(w.digits <> '' AND levenshtein(w.digits, r.true_total) = 1) THEN 'one_digit'
    ELSE 'absent'
  END AS reason
FROM receipts r LEFT JOIN words w USING (split, idx)
WHERE r.true_total IS NOT NULL AND NOT r.is_exact
GROUP BY r.split, r.idx, r.true_total
"""


def capture_by_confidence_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words and totals retained at each cutoff if low-confidence words were dropped."""
    return coverage.capture_by_confidence_cutoff(
        load_table(spark, data_dir, "ocr_records")
    )


CAPTURE_BY_CONFIDENCE_CUTOFF_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT cutoff::INT AS cutoff_pct, count(pos) AS words_kept,
  (SELECT count(true_total) FROM totals) AS checked,
  count(DISTINCT (split, idx)) FILTER (digits = true_total) AS captured
FROM range(0, 100, 10) cutoffs(cutoff) LEFT JOIN words ON coalesce(conf, 1) >= cutoff / 100
GROUP BY cutoff
"""


def capture_by_total_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured totals by raw format to show which formats the matching rule misses."""
    return coverage.capture_by_total_format(load_table(spark, data_dir, "ocr_records"))


CAPTURE_BY_TOTAL_FORMAT_SQL = f"""
WITH {sql.RECEIPTS_CTE}
SELECT
  regexp_replace(regexp_replace(true_total_raw, '[0-9]', '9', 'g'), '[A-Za-z]', 'A', 'g') AS shape,
  count(*) AS receipts, count(true_total) AS parsed,
  count(*) FILTER (is_exact) AS exact_hits, count(*) FILTER (is_embedded) AS substring_hits
FROM receipts WHERE true_total_raw IS NOT NULL GROUP BY shape
"""


def reread_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a second OCR pass recovered or lost each reprocessed receipt's total."""
    reocr_records = writes.current_records(
        writes.parse_writes(load_table(spark, data_dir, "ocr_files"))
    )
    return misses.reread_gain(load_table(spark, data_dir, "ocr_records"), reocr_records)


REREAD_GAIN_SQL = f"""
WITH {sql.RECEIPTS_CTE}, {sql.WRITES_CTE},
compared AS (
  SELECT r.*, c.ocr, coalesce(
    list_contains(list_transform(c.ocr, lambda d: {sql.digits_expr("d.text")}), r.true_total), false
  ) AS is_exact_now
  FROM receipts r JOIN current_records c USING (split, idx) WHERE r.true_total IS NOT NULL
)
SELECT split, idx, true_total,
  CASE WHEN is_exact AND is_exact_now THEN 'both' WHEN is_exact_now THEN 'gained'
    WHEN is_exact THEN 'lost' ELSE 'neither' END AS outcome,
  n_low::INT AS low_conf_before,
  len(list_filter(ocr, lambda d: trim(d.text, ' ') <> '' AND d.conf < 0.5))::INT AS low_conf_after
FROM compared
"""


def rescan_queue(spark: SparkSession, data_dir: str, per_store: int = 5) -> DataFrame:
    """Return each shop's lowest-confidence receipts with a missed total, for rescan or review."""
    return misses.rescan_queue(load_table(spark, data_dir, "ocr_records"), per_store)


RESCAN_QUEUE_SQL = f"""
WITH {sql.RECEIPTS_CTE},
candidates AS (
  SELECT *, if(n_words = 0, 1, n_low / n_words) AS low_share
  FROM receipts WHERE true_total IS NOT NULL AND NOT is_exact
)
SELECT store_id,
  (row_number() OVER (PARTITION BY store_id ORDER BY low_share DESC, split, idx))::INT AS place,
  split, idx, true_total, low_share
FROM candidates QUALIFY place <= 5
"""
