"""Size and quality metrics for the OCR store."""

from pyspark.sql import DataFrame, SparkSession

from receiptlens.functions.text import LOW_CONFIDENCE
from receiptlens.operators import profile
from receiptlens.plans.analysis import report_corpus
from receiptlens.queries import shared_sql as sql
from receiptlens.sources.tables import load_table, table_path

_CONFIDENCE_AGGS = f"""
  {sql.round_half_up("avg(conf)", 3)} AS mean_conf,
  {sql.round_half_up("quantile_disc(conf, 0.5)", 3)} AS median_conf,
  {sql.round_half_up("min(conf)", 3)} AS min_conf,
  {sql.round_half_up("max(conf)", 3)} AS max_conf"""


def corpus_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize corpus size, OCR confidence, receipt lengths and total amounts per split."""
    return report_corpus(spark, table_path(data_dir, "ocr_records"))


CORPUS_REPORT_SQL = f"""
WITH {sql.RECEIPTS_CTE},
confidences AS (SELECT split, {_CONFIDENCE_AGGS} FROM words GROUP BY split)
SELECT split, count(*) FILTER (n_words > 0) AS receipts, sum(n_words)::BIGINT AS words,
  mean_conf, median_conf, min_conf, max_conf, sum(n_low)::BIGINT AS low_conf_words,
  {sql.percentage("sum(n_low)", "sum(n_words)")} AS low_conf_pct,
  {sql.round_half_up("avg(nullif(n_words, 0))", 1)} AS avg_words,
  min(nullif(n_words, 0)) AS min_words, max(nullif(n_words, 0)) AS max_words,
  round(avg(true_total::DOUBLE)) AS avg_total,
  min(true_total::DOUBLE) AS min_total, max(true_total::DOUBLE) AS max_total
FROM receipts LEFT JOIN confidences USING (split) GROUP BY ALL
"""


def corpus_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count receipts, detections, words and parsed totals per split to show what cleaning drops."""
    return profile.corpus_size(load_table(spark, data_dir, "ocr_records"))


CORPUS_SIZE_SQL = f"""
WITH {sql.RECEIPTS_CTE}
SELECT split, count(*) AS receipts, coalesce(sum(len(ocr)), 0)::BIGINT AS detections,
  sum(n_words)::BIGINT AS words, count(*) FILTER (n_words > 0) AS receipts_with_words,
  count(true_total) AS parsed_totals
FROM receipts JOIN ocr_records USING (split, idx) GROUP BY split
"""


def token_flag_counts(
    spark: SparkSession, data_dir: str, threshold: float = LOW_CONFIDENCE
) -> DataFrame:
    """Count the words in each split that are low-confidence, price-like or both."""
    records = load_table(spark, data_dir, "ocr_records")
    return profile.token_flag_counts(records, threshold=threshold)


TOKEN_FLAG_COUNTS_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT split, count(pos) AS words, count(*) FILTER (conf < 0.5) AS low_conf_words,
  count(*) FILTER ({sql.price_like("text")}) AS price_like_words,
  count(*) FILTER (conf < 0.5 AND {sql.price_like("text")}) AS low_conf_prices,
  {sql.percentage("low_conf_words", "count(pos)")} AS low_conf_pct
FROM (SELECT DISTINCT split FROM ocr_records) LEFT JOIN words USING (split) GROUP BY split
"""


def confidence_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, min and max OCR confidence across all words."""
    return profile.confidence_stats(load_table(spark, data_dir, "ocr_records"))


CONFIDENCE_STATS_SQL = f"WITH {sql.WORDS_CTE} SELECT {_CONFIDENCE_AGGS} FROM words"


def low_confidence_rate(
    spark: SparkSession, data_dir: str, threshold: float = LOW_CONFIDENCE
) -> DataFrame:
    """Compute the percentage of words with OCR confidence below ``threshold``."""
    records = load_table(spark, data_dir, "ocr_records")
    return profile.low_confidence_rate(records, threshold=threshold)


LOW_CONFIDENCE_RATE_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT count(*) AS words, count(*) FILTER (conf < 0.5) AS low_conf_words,
  {sql.percentage("low_conf_words", "count(*)")} AS low_conf_pct
FROM words
"""


def words_per_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max word count per receipt, excluding receipts with no words."""
    return profile.words_per_receipt(load_table(spark, data_dir, "ocr_records"))


WORDS_PER_RECEIPT_SQL = f"""
WITH {sql.RECEIPTS_CTE}
SELECT {sql.round_half_up("avg(n_words)", 1)} AS avg_words,
  min(n_words) AS min_words, max(n_words) AS max_words
FROM receipts WHERE n_words > 0
"""


def confidence_quantiles_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper word confidence quantiles per ``store_id``."""
    return profile.confidence_quantiles(load_table(spark, data_dir, "ocr_records"))


def ocr_quality_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and total capture metrics per ``store_id`` to locate poor OCR quality."""
    return profile.ocr_quality(load_table(spark, data_dir, "ocr_records"))


OCR_QUALITY_BY_STORE_SQL = f"""
WITH {sql.RECEIPTS_CTE}
SELECT store_id, count(*) AS receipts, sum(n_words)::BIGINT AS words,
  sum(n_low)::BIGINT AS low_conf_words, sum(conf_sum) / sum(n_rated) AS mean_conf,
  count(true_total) AS checked, count(*) FILTER (is_exact) AS captured
FROM receipts GROUP BY store_id
"""


def total_value_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, min and max ground-truth total per ``store_id`` to spot outliers."""
    return profile.total_value_stats(load_table(spark, data_dir, "ocr_records"))


TOTAL_VALUE_STATS_SQL = f"""
WITH {sql.TOTALS_CTE}
SELECT store_id, count(*) AS receipts, round(avg(true_total::DOUBLE)) AS avg_total,
  min(true_total::DOUBLE) AS min_total, max(true_total::DOUBLE) AS max_total
FROM totals WHERE true_total IS NOT NULL GROUP BY store_id
"""


def vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of words and numbers, per split and overall."""
    return profile.vocabulary_size(load_table(spark, data_dir, "ocr_records"))


# The exact counts that vocabulary_size approximates.
EXACT_VOCABULARY_SIZE_SQL = f"""
WITH {sql.WORDS_CTE}
SELECT split, count(*) AS words, count(DISTINCT text) AS distinct_words,
  count(DISTINCT nullif(digits, '')) AS distinct_numbers
FROM words GROUP BY ROLLUP (split)
"""
