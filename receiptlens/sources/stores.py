"""Parquet stores for OCR records and labeled words, and the quarantine for invalid writes."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count
from pyspark.sql.types import StringType

from receiptlens.schemas import (
    RECEIPT_JOIN_KEYS,
    LABELED_WORDS_SCHEMA,
    OCR_STORE_SCHEMA,
    OCR_WRITES_SCHEMA,
    WRITE_VERSION_COLUMNS,
    WRITE_VERSION_SCHEMA,
    build_schema,
)
from receiptlens.sources import files
from receiptlens.sources.keyed_table import KeyedTable

log = logging.getLogger(__name__)


def open_ocr_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the OCR store. Merged records also include their write version and ``action``."""
    schema = build_schema(OCR_STORE_SCHEMA, WRITE_VERSION_SCHEMA, action=StringType())
    return KeyedTable(spark, path, schema, RECEIPT_JOIN_KEYS, WRITE_VERSION_COLUMNS)


def write_ocr_store(records: DataFrame, path: str) -> None:
    """Initialize an OCR store from one record per receipt. Fails if ``path`` exists."""
    records.to(OCR_STORE_SCHEMA).write.parquet(path)


def scan_ocr_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the current OCR record for each receipt, with all merges applied."""
    return open_ocr_store(spark, path).read().select(*OCR_STORE_SCHEMA.names)


def open_labeled_store(spark: SparkSession, path: str) -> KeyedTable:
    """Open the labeled words store. A null ``pos`` is a tombstone for a receipt with no words."""
    return KeyedTable(
        spark,
        path,
        build_schema(LABELED_WORDS_SCHEMA, WRITE_VERSION_SCHEMA),
        RECEIPT_JOIN_KEYS,
        WRITE_VERSION_COLUMNS,
    )


def scan_labeled_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read the labeled words and their write versions, with all upserts applied."""
    return open_labeled_store(spark, path).read().where(col("pos").isNotNull())


def write_labeled_parquet(labeled: DataFrame, path: str) -> DataFrame:
    """Overwrite the labeled words store, log its class balance and return the stored words.

    The words are written as a new snapshot, which is committed atomically after a row count check.
    Readers see the old data until the commit marks it as superseded. A folder containing anything
    other than Spark output is rejected, to guard against a mistyped path.
    """
    spark = labeled.sparkSession
    observation = Observation()
    names = files.list_child_names(spark, path)
    if unexpected := [
        name for name in names if not name.startswith(("part-", "_", "."))
    ]:
        raise FileExistsError(
            f"{path} is not a labeled folder: it holds {unexpected[0]}"
        )
    columns = [
        *LABELED_WORDS_SCHEMA.names,
        *(name for name in WRITE_VERSION_COLUMNS if name in labeled.columns),
    ]
    with open_labeled_store(spark, path).replacing() as snapshot_path:
        labeled.select(*columns).observe(
            observation, count("*").alias("rows")
        ).write.parquet(snapshot_path)
        label_counts = dict(
            scan_labeled_parquet(spark, snapshot_path)
            .groupBy("label")
            .count()
            .collect()
        )
        rows_written = observation.get["rows"]
        rows_read = sum(label_counts.values())
        if rows_written != rows_read:
            raise RuntimeError(
                f"wrote {rows_written} labeled words to {snapshot_path} but read back {rows_read}"
            )
    log.info("words per label in %s: %s", path, label_counts)
    return scan_labeled_parquet(spark, path)


def add_to_quarantine(invalid_df: DataFrame, path: str) -> None:
    """Append invalid writes, including their raw text, to the quarantine."""
    invalid_df.select(*OCR_WRITES_SCHEMA.names).write.mode("append").parquet(path)


def scan_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined writes, deduplicated across runs."""
    return spark.read.schema(OCR_WRITES_SCHEMA).parquet(path).distinct()
