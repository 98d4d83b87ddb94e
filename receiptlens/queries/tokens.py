"""Queries over the detections and words in the OCR store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from receiptlens.functions import text
from receiptlens.operators import annotations, tokens
from receiptlens.queries import shared_sql as sql
from receiptlens.schemas import WORD_KEY_COLUMNS
from receiptlens.sources.tables import load_table


def _words(spark: SparkSession, data_dir: str, *extra_fields: str) -> DataFrame:
    records = load_table(spark, data_dir, "ocr_records")
    return tokens.clean_tokens(tokens.explode_tokens(records, ("text", *extra_fields)))


def explode_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the OCR records into one row per raw detection."""
    return tokens.explode_tokens(load_table(spark, data_dir, "ocr_records"))


EXPLODE_TOKENS_SQL = (
    f"WITH {sql.WORDS_CTE} SELECT split, idx, pos, text, conf, box FROM detections"
)


def clean_tokens(
    spark: SparkSession, data_dir: str, threshold: float = text.LOW_CONFIDENCE
) -> DataFrame:
    """Trim each word and add its low-confidence flag, digit string and normalized price."""
    return tokens.annotate_words(load_table(spark, data_dir, "ocr_records"), threshold)


CLEAN_TOKENS_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT split, idx, pos, text, conf, conf < 0.5 AS low_conf, digits AS ocr_digits,
  {sql.price_like("text")} AS is_price_like, CASE WHEN is_price_like THEN digits END AS price_num
FROM words
"""


def flag_low_confidence(
    spark: SparkSession, data_dir: str, threshold: float = text.LOW_CONFIDENCE
) -> DataFrame:
    """Return all words, flagging those with OCR confidence below ``threshold``."""
    return tokens.flag_low_confidence(_words(spark, data_dir, "conf"), threshold)


FLAG_LOW_CONFIDENCE_SQL = (
    f"SELECT split, idx, pos, text, conf, low_conf FROM ({CLEAN_TOKENS_SQL})"
)


def ocr_digits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word with the digit string used to match it against a total."""
    return _words(spark, data_dir).withColumn(
        "ocr_digits", text.ocr_digits(col("text"))
    )


OCR_DIGITS_SQL = f"SELECT split, idx, pos, text, ocr_digits FROM ({CLEAN_TOKENS_SQL})"


def price_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all words, flagging price-like ones and adding their price without separators."""
    return _words(spark, data_dir).withColumns(text.price_tokens(col("text")))


PRICE_TOKENS_SQL = f"""
SELECT split, idx, pos, text, is_price_like, price_num FROM ({CLEAN_TOKENS_SQL})
"""


def receipt_tokens(
    spark: SparkSession, data_dir: str, ids: tuple[int, ...] = (10,)
) -> DataFrame:
    """Look up receipts by ``idx`` and return their words in reading order."""
    return tokens.receipt_tokens(load_table(spark, data_dir, "ocr_records"), ids)


RECEIPT_TOKENS_SQL = f"""
WITH {sql.WORDS_CTE} SELECT split, idx, pos, text, conf FROM words WHERE idx = 10
"""


def preview_tokens(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Return the first ``n`` raw detections of each receipt, for spot checks."""
    return tokens.preview_tokens(load_table(spark, data_dir, "ocr_records"), n)


PREVIEW_TOKENS_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT split, idx, pos, text, {sql.round_half_up("conf", 2)} AS conf FROM detections WHERE pos < 10
"""


def label_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each word TOTAL if its digits match its receipt's ground-truth total, else OTHER."""
    words = tokens.label_tokens(load_table(spark, data_dir, "ocr_records"), ("text",))
    digits = text.ocr_digits(col("text")).alias("ocr_digits")
    return words.select(*WORD_KEY_COLUMNS, "text", digits, "true_total", "label")


LABEL_TOKENS_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT split, idx, pos, text, digits AS ocr_digits, true_total, {sql.WEAK_LABEL_EXPR} AS label FROM words
"""


def attach_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each word to its receipt's ground-truth total."""
    totals = annotations.get_receipt_totals(load_table(spark, data_dir, "ocr_records"))
    return tokens.attach_totals(_words(spark, data_dir), totals)


ATTACH_TOTALS_SQL = (
    f"WITH {sql.WORDS_CTE} SELECT split, idx, pos, text, true_total FROM words"
)
