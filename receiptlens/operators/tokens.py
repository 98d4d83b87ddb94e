"""Explode OCR records to one row per detection or word, and assign weak labels to the words."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline_outer, posexplode, trim

from receiptlens.functions.detections import matches_total, extract_words, zip_fields
from receiptlens.functions.labels import tag
from receiptlens.functions.text import LOW_CONFIDENCE, is_word, ocr_digits, price_tokens
from receiptlens.joins import join_receipt_columns
from receiptlens.operators.annotations import with_totals
from receiptlens.schemas import (
    RECEIPT_KEY_COLUMNS,
    WORD_KEY_COLUMNS,
    WRITE_VERSION_COLUMNS,
)

DETECTION_FIELDS = ("text", "conf", "box")


def explode_tokens(
    records: DataFrame,
    fields: Sequence[str] = DETECTION_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per raw detection, with its index in the receipt's array as ``pos``.

    Only the given detection ``fields`` are read. ``keep`` lists additional receipt columns to
    repeat on each row.
    """
    return _explode_detections(_select_detection_fields(records, fields), keep)


def _select_detection_fields(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    return records.withColumn(
        "ocr", zip_fields(**{name: col("ocr")[name] for name in fields})
    )


def _explode_detections(records: DataFrame, keep: Sequence[str]) -> DataFrame:
    detections = posexplode("ocr").alias("pos", "detection")
    return records.select(*RECEIPT_KEY_COLUMNS, *keep, detections).select(
        *WORD_KEY_COLUMNS, "detection.*", *keep
    )


def clean_tokens(tokens: DataFrame) -> DataFrame:
    """Keep only the detections that are words, and trim spaces from their text."""
    return tokens.where(is_word(col("text"))).withColumn("text", trim("text"))


def flag_low_confidence(
    tokens: DataFrame, threshold: float = LOW_CONFIDENCE
) -> DataFrame:
    """Add a ``low_conf`` flag. Flagged words are kept, as dropping them would hide OCR failures."""
    return tokens.withColumn("low_conf", col("conf") < threshold)


def annotate_words(records: DataFrame, threshold: float = LOW_CONFIDENCE) -> DataFrame:
    """Return each word with its low-confidence flag, its digits and its value if it is a price."""
    words = flag_low_confidence(
        clean_tokens(explode_tokens(records, ("text", "conf"))), threshold
    )
    text = col("text")
    return words.withColumns({"ocr_digits": ocr_digits(text), **price_tokens(text)})


def receipt_tokens(records: DataFrame, ids: Iterable[int]) -> DataFrame:
    """Return the words of receipts with ``idx`` in ``ids``, across all splits, in reading order."""
    selected_records = records.where(col("idx").isin(list(ids)))
    return clean_tokens(explode_tokens(selected_records, ("text", "conf"))).orderBy(
        *WORD_KEY_COLUMNS
    )


def preview_tokens(records: DataFrame, n: int = 10) -> DataFrame:
    """Return the first ``n`` raw detections per receipt, with confidence rounded to 2 decimals."""
    tokens = explode_tokens(records, ("text", "conf"))
    return tokens.where(col("pos") < n).withColumn("conf", F.round("conf", 2))


def attach_totals(tokens: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join ``true_total`` onto the tokens from a table with one row per receipt.

    Use this when annotations are corrected separately from the OCR records. If the records include
    their annotations, :func:`label_tokens` avoids the join.
    """
    return join_receipt_columns(tokens, totals, "true_total")


def label_words(words: DataFrame) -> DataFrame:
    """Add ``label``: TOTAL where the word's digits equal ``true_total``, else OTHER.

    This is a weak label. A subtotal or cash line with the same amount is also labeled TOTAL, and a
    total printed with cents is not, because cents are stripped only from the annotation.
    """
    return words.withColumn("label", tag(matches_total(col("text"), col("true_total"))))


def label_tokens(
    records: DataFrame,
    fields: Sequence[str] = DETECTION_FIELDS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each word with its receipt's ``true_total`` and its ``label``, without a shuffle."""
    tokens = _explode_detections(
        with_totals(_select_detection_fields(records, fields)), (*keep, "true_total")
    )
    return label_words(clean_tokens(tokens))


def build_word_upserts(records: DataFrame) -> DataFrame:
    """Build the labeled rows that replace a receipt's stored words, each with its write version.

    A record without words yields one row with a null ``pos``, so its old words are still replaced.
    """
    ocr = col("ocr")
    words = inline_outer(extract_words(ocr["text"], conf=ocr["conf"], box=ocr["box"]))
    return label_words(
        with_totals(records).select(
            *RECEIPT_KEY_COLUMNS, *WRITE_VERSION_COLUMNS, "true_total", words
        )
    )
