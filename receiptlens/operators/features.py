"""Word-level tagger features: text, position, neighbours and amount rank.

Stored training words and new OCR output both go through :func:`compute_layout_features`, so a model
gets the same columns in training and inference. Features never depend on labels.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_size,
    arrays_zip,
    col,
    inline_outer,
    lit,
    octet_length,
    when,
)

from receiptlens.functions.boxes import EDGES, grid_edges
from receiptlens.functions.detections import extract_words_with_boxes
from receiptlens.functions.text import amount_sort_key, is_price_like, ocr_digits
from receiptlens.operators.examples import (
    attach_page_size,
    collect_receipt_words,
    is_trainable,
    word_rect,
)
from receiptlens.schemas import RECEIPT_JOIN_KEYS, RECEIPT_KEY_COLUMNS, WORD_KEY_COLUMNS

LAYOUT_COLUMNS = (
    "text",
    *EDGES,
    "n_digits",
    "is_price_like",
    "prev_text",
    "next_text",
    "amount_rank",
)


def explode_words_with_neighbours(receipts: DataFrame) -> DataFrame:
    """Explode each receipt's ordered ``words``, adding ``prev_text`` and ``next_text``.

    A receipt without words keeps one row, with a null ``pos``.
    """
    texts = col("words.text")
    length = array_size("words")
    words_with_neighbours = arrays_zip(
        col("words").alias("word"),
        F.slice(array_prepend(texts, lit(None).cast("string")), 1, length).alias(
            "prev_text"
        ),
        F.slice(texts, 2, length).alias("next_text"),
    )
    other_cols = [name for name in receipts.columns if name != "words"]
    exploded = receipts.select(*other_cols, inline_outer(words_with_neighbours))
    return exploded.select(*other_cols, "word.*", "prev_text", "next_text")


def compute_layout_features(
    words: DataFrame, keep: Sequence[str | Column] = ()
) -> DataFrame:
    """Compute ``LAYOUT_COLUMNS`` from words with neighbour, ``rect`` and page size columns."""
    text = col("text")
    digits = col("digits")
    amount = col("amount")
    features = words.withColumn("digits", ocr_digits(text)).withColumns(
        {
            **grid_edges(col("rect"), col("width"), col("height")),
            "n_digits": octet_length(digits),
            "is_price_like": is_price_like(text),
            "amount": amount_sort_key(digits),
        }
    )
    rank = F.rank().over(Window.partitionBy(*RECEIPT_JOIN_KEYS).orderBy(amount.desc()))
    ranked = features.withColumn("amount_rank", when(amount.isNotNull(), rank))
    return ranked.select(*WORD_KEY_COLUMNS, *LAYOUT_COLUMNS, *keep)


def layout_features(labeled: DataFrame, sizes: DataFrame) -> DataFrame:
    """Compute layout features for every stored word."""
    receipts = collect_receipt_words(labeled, "text", word_rect())
    return compute_layout_features(
        explode_words_with_neighbours(attach_page_size(receipts, sizes))
    )


def build_trainable_features(labeled: DataFrame, sizes: DataFrame) -> DataFrame:
    """Return the layout features and ``label`` of every word in a trainable receipt."""
    receipts = collect_receipt_words(labeled, "text", word_rect(), "label").where(
        is_trainable()
    )
    return compute_layout_features(
        explode_words_with_neighbours(attach_page_size(receipts, sizes)), ["label"]
    )


def build_record_features(
    records: DataFrame, sizes: DataFrame | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute layout features for every word in the OCR records.

    A record without words keeps one row, with a null ``pos``. If ``sizes`` is omitted, the records
    must have ``width`` and ``height``. ``keep`` lists extra receipt columns to copy to each row.
    """
    size_cols = ("width", "height") if sizes is None else ()
    receipts = records.select(
        *RECEIPT_KEY_COLUMNS,
        *size_cols,
        *keep,
        extract_words_with_boxes(col("ocr")).alias("words")
    )
    if sizes is not None:
        receipts = attach_page_size(receipts, sizes)
    return compute_layout_features(explode_words_with_neighbours(receipts), keep)
