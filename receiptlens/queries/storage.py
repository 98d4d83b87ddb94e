"""Queries that run the write and upsert jobs on a data directory and read back the output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from receiptlens.operators import tokens, word_stats, writes
from receiptlens.plans import labeling
from receiptlens.queries import shared_sql as sql
from receiptlens.schemas import (
    LABELED_WORDS_SCHEMA,
    RECEIPT_KEY_COLUMNS,
    WORD_KEY_COLUMNS,
)
from receiptlens.scratch import new_scratch_path
from receiptlens.sources import ocr_json, stores
from receiptlens.sources.tables import load_table, table_path


def import_ocr_files(spark: SparkSession, data_dir: str) -> str:
    """Import the OCR write log from ``data_dir`` into a new OCR folder and return its path."""
    ocr_folder = ocr_json.OcrFolder(spark, new_scratch_path(spark, "ocr"))
    ocr_folder.add_writes(load_table(spark, data_dir, "ocr_files"))
    return ocr_folder.path


def write_ocr_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the OCR store as JSON partitioned by split, and read it back unchanged."""
    export_dir = new_scratch_path(spark, "export")
    ocr_json.write_ocr_json(load_table(spark, data_dir, "ocr_records"), export_dir)
    return ocr_json.scan_ocr_json(spark, export_dir)


WRITE_OCR_JSON_SQL = "SELECT split, idx, ground_truth, ocr FROM ocr_records"


def scan_ocr_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each raw OCR write is valid and whether it is its receipt's current record."""
    inspected = labeling.inspect_writes(
        spark, import_ocr_files(spark, data_dir), new_scratch_path(spark, "quarantine")
    )
    return inspected.select(
        "write_id", *RECEIPT_KEY_COLUMNS, "valid", "is_current", "ground_truth", "texts"
    )


SCAN_OCR_JSON_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT write_id, split, idx, valid,
  write_id IN (SELECT write_id FROM current_records) AS is_current,
  ground_truth, list_transform(ocr, lambda d: d.text) AS texts
FROM writes
"""


def pending_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the receipts that still need OCR, with the number of invalid writes for each."""
    parsed = writes.parse_writes(load_table(spark, data_dir, "ocr_files"))
    return writes.pending_receipts(
        load_table(spark, data_dir, "receipt_images"), parsed
    )


PENDING_RECEIPTS_SQL = f"""
WITH {sql.WRITES_CTE}
SELECT split, idx, count(write_id) AS broken_writes, max(written_at) AS last_written_at
FROM receipt_images LEFT JOIN writes USING (split, idx)
GROUP BY split, idx HAVING count(*) FILTER (valid) = 0
"""


def build_labeled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a labeled Parquet dataset from the raw OCR files and return its words."""
    words = labeling.build_labeled_words(
        spark,
        import_ocr_files(spark, data_dir),
        new_scratch_path(spark, "labeled"),
        new_scratch_path(spark, "quarantine"),
    )
    return words.select(*LABELED_WORDS_SCHEMA.names)


BUILD_LABELED_WORDS_SQL = f"""
WITH {sql.WRITES_CTE}, {sql.build_totals_cte("current_records")}, {sql.build_words_cte("totals")}
SELECT split, idx, pos, text, conf, box, {sql.WEAK_LABEL_EXPR} AS label FROM words
"""


def write_labeled_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the words in the OCR store, write them to Parquet and read them back."""
    words = tokens.label_tokens(load_table(spark, data_dir, "ocr_records"))
    stored_words = stores.write_labeled_parquet(
        words, new_scratch_path(spark, "labeled")
    )
    return stored_words.select(*LABELED_WORDS_SCHEMA.names)


WRITE_LABELED_PARQUET_SQL = f"""
WITH {sql.WORDS_CTE} SELECT split, idx, pos, text, conf, box, {sql.WEAK_LABEL_EXPR} AS label FROM words
"""


def scan_labeled_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all rows of ``labeled_words`` the same way the training job does."""
    stored_words = stores.scan_labeled_parquet(
        spark, table_path(data_dir, "labeled_words")
    )
    return stored_words.select(*LABELED_WORDS_SCHEMA.names)


SCAN_LABELED_PARQUET_SQL = (
    "SELECT split, idx, pos, text, conf, box, label FROM labeled_words"
)


def labeled_store_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labeled words to Parquet, read them back and report the class balance."""
    labeled_words = load_table(spark, data_dir, "labeled_words")
    stored_words = stores.write_labeled_parquet(
        labeled_words, new_scratch_path(spark, "labeled")
    )
    return word_stats.label_balance(stored_words)


LABELED_STORE_CHECK_SQL = """
SELECT label, count(*) AS n_rows, count(DISTINCT (split, idx, pos)) AS n_words,
  count(DISTINCT (split, idx)) AS receipts, n_words / sum(n_words) OVER () AS word_share
FROM labeled_words GROUP BY label
"""


def upsert_ocr_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw OCR files into a copy of the OCR store, keeping one record per receipt."""
    store_dir = new_scratch_path(spark, "store")
    stores.write_ocr_store(load_table(spark, data_dir, "ocr_records"), store_dir)
    merged = labeling.merge_ocr_records(
        spark,
        import_ocr_files(spark, data_dir),
        store_dir,
        new_scratch_path(spark, "quarantine"),
    )
    texts = col("ocr.text").alias("texts")
    return merged.select(
        *RECEIPT_KEY_COLUMNS, "action", "write_id", "store_id", "ground_truth", texts
    )


_MERGED_CTE = f"""{sql.WRITES_CTE},
merged AS (
  SELECT split, idx, c.write_id, r.store_id,
    CASE WHEN c.idx IS NULL THEN 'kept' WHEN r.idx IS NULL THEN 'inserted' ELSE 'updated' END
      AS action,
    if(c.idx IS NULL, r.ground_truth, c.ground_truth) AS ground_truth,
    if(c.idx IS NULL, r.ocr, c.ocr) AS ocr
  FROM ocr_records r FULL JOIN current_records c USING (split, idx)
)"""

UPSERT_OCR_RECORDS_SQL = f"""
WITH {_MERGED_CTE}
SELECT split, idx, action, write_id, store_id, ground_truth,
  list_transform(ocr, lambda d: d.text) AS texts
FROM merged
"""


def refresh_labeled_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label the OCR store, then relabel only the receipts that the raw OCR files change or add."""
    labeled_dir = new_scratch_path(spark, "labeled")
    records = load_table(spark, data_dir, "ocr_records")
    stores.write_labeled_parquet(tokens.label_tokens(records), labeled_dir)
    words = labeling.refresh_labeled_words(
        spark,
        import_ocr_files(spark, data_dir),
        labeled_dir,
        new_scratch_path(spark, "quarantine"),
    )
    is_refreshed = col("write_id").isNotNull().alias("refreshed")
    return words.select(*WORD_KEY_COLUMNS, "text", "conf", "label", is_refreshed)


REFRESH_LABELED_WORDS_SQL = f"""
WITH {_MERGED_CTE}, {sql.build_totals_cte("merged")}, {sql.build_words_cte("totals")}
SELECT split, idx, pos, text, conf, {sql.WEAK_LABEL_EXPR} AS label, action <> 'kept' AS refreshed
FROM words
"""
