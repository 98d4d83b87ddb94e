"""Pipelines that build labeled words from raw OCR output and incrementally update the stores."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from receiptlens.operators.profile import corpus_size
from receiptlens.operators.tokens import label_tokens, build_word_upserts
from receiptlens.operators.writes import (
    invalid_writes,
    mark_current,
    newer_records,
    parse_writes,
    record_changes,
)
from receiptlens.plans.ocr import choose_records
from receiptlens.schemas import WRITE_VERSION_COLUMNS
from receiptlens.scratch import cached, checkpoint_dataframe
from receiptlens.sources import files, stores
from receiptlens.sources.ocr_json import OcrFolder


@contextmanager
def _load_current_records(folder: OcrFolder, quarantine: str) -> Iterator[DataFrame]:
    """Parse the folder once, quarantine invalid writes and yield each receipt's current record."""
    with cached(parse_writes(folder.writes())) as parsed:
        stores.add_to_quarantine(invalid_writes(parsed), quarantine)
        yield choose_records(folder, parsed)


def inspect_writes(spark: SparkSession, ocr_folder: str, quarantine: str) -> DataFrame:
    """Return each distinct write with its validity, annotation, texts and current-record flag.

    Invalid writes are also quarantined with their raw text.
    """
    parsed = parse_writes(OcrFolder(spark, ocr_folder).writes())
    parsed = checkpoint_dataframe(
        parsed.withColumn("texts", col("ocr.text")).drop("ocr")
    )
    stores.add_to_quarantine(invalid_writes(parsed), quarantine)
    return mark_current(parsed.drop("body"))


def build_labeled_words(
    spark: SparkSession,
    ocr_folder: str,
    labeled_folder: str,
    quarantine: str,
    splits: Sequence[str] | None = None,
) -> DataFrame:
    """Label the words in each receipt's current record, overwriting all of ``labeled_folder``.

    Returns the words read back from storage, after validating the row count and logging the class
    balance. Raises ``FileNotFoundError`` if a requested split has no OCR output.
    """
    folder = OcrFolder(spark, ocr_folder, splits)
    if missing := folder.missing_splits():
        raise FileNotFoundError(
            f"{ocr_folder} has no OCR output for the splits {missing}"
        )
    with _load_current_records(folder, quarantine) as records:
        return stores.write_labeled_parquet(
            label_tokens(records, keep=WRITE_VERSION_COLUMNS), labeled_folder
        )


def label_and_count(folder: OcrFolder, labeled_folder: str, quarantine: str) -> Row:
    """Like :func:`build_labeled_words`, but return ``corpus_size``, reusing the cached input."""
    with _load_current_records(folder, quarantine) as records:
        stores.write_labeled_parquet(
            label_tokens(records, keep=WRITE_VERSION_COLUMNS), labeled_folder
        )
        return corpus_size(records, by=()).first()


def refresh_labeled_words(
    spark: SparkSession, ocr_folder: str, labeled_folder: str, quarantine: str
) -> DataFrame:
    """Incrementally label new or reprocessed receipts and return all stored words.

    A receipt's words are replaced as a unit, even if its new record has no words. Writes that were
    already applied are skipped, so reruns are idempotent, including after an interruption.
    """
    table = stores.open_labeled_store(spark, labeled_folder)
    versioned_rows = table.read().where(col("write_id").isNotNull())
    with _load_current_records(OcrFolder(spark, ocr_folder), quarantine) as records:
        table.upsert(build_word_upserts(newer_records(records, versioned_rows)))
    return stores.scan_labeled_parquet(spark, labeled_folder)


def merge_ocr_records(
    spark: SparkSession, ocr_folder: str, store_folder: str, quarantine: str
) -> DataFrame:
    """Upsert each receipt's current record into the OCR store and return the merged store.

    ``action`` is ``inserted`` or ``updated`` for receipts written by this or an earlier merge, and
    ``kept`` otherwise. An empty store is created if none exists.
    """
    files.make_folder(spark, store_folder)
    table = stores.open_ocr_store(spark, store_folder)
    with _load_current_records(OcrFolder(spark, ocr_folder), quarantine) as records:
        table.upsert(record_changes(records, table.read()))
    return table.read().fillna({"action": "kept"})
