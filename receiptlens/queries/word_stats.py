"""Summary statistics for the labeled words."""

from pyspark.sql import DataFrame, SparkSession

from receiptlens.operators import word_stats
from receiptlens.operators.examples import distinct_words
from receiptlens.queries import shared_sql as sql
from receiptlens.sources.tables import load_table, load_tables


def label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the deduplicated words per label."""
    words = distinct_words(load_table(spark, data_dir, "labeled_words"), "label")
    return word_stats.label_counts(words)


LABEL_COUNTS_SQL = (
    f"WITH {sql.LABELED_CTE} SELECT label, count(*) AS n FROM labeled GROUP BY label"
)


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of word-level OCR confidence for each label."""
    return word_stats.confidence_histogram(load_table(spark, data_dir, "labeled_words"))


CONFIDENCE_HISTOGRAM_SQL = f"""
WITH {sql.LABELED_CTE}
SELECT label, if(conf IS NULL, -1, greatest(0, least(9, floor(conf * 10))))::INT AS bin,
  count(*) AS words, count(*) / sum(count(*)) OVER (PARTITION BY label) AS label_share
FROM labeled GROUP BY label, bin
"""


def word_label_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count occurrences, receipts and TOTAL labels for each word in the training vocabulary."""
    return word_stats.word_label_stats(load_table(spark, data_dir, "labeled_words"))


WORD_LABEL_STATS_SQL = f"""
WITH {sql.LABELED_CTE}
SELECT text, count(*) AS words, count(DISTINCT (split, idx)) AS receipts,
  count(*) FILTER (label = 'TOTAL') AS total_words, avg(conf) AS mean_conf
FROM labeled GROUP BY text
"""


def total_position_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of TOTAL words in each cell of the page grid."""
    tables = load_tables(spark, data_dir, "labeled_words", "page_sizes")
    return word_stats.total_position_grid(*tables)


TOTAL_POSITION_GRID_SQL = f"""
WITH {sql.LABELED_CTE}, {sql.placed("labeled")}
SELECT least(9, (grid[1] + grid[3]) // 200) AS cell_x,
  least(9, (grid[2] + grid[4]) // 200) AS cell_y,
  count(*) AS words, count(*) FILTER (label = 'TOTAL') AS total_words,
  total_words / words AS total_share
FROM placed WHERE grid IS NOT NULL GROUP BY cell_x, cell_y
"""


def ambiguous_total_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each TOTAL word and its preceding word for receipts with multiple TOTAL labels."""
    return word_stats.find_ambiguous_total_labels(
        load_table(spark, data_dir, "labeled_words")
    )


AMBIGUOUS_TOTAL_LABELS_SQL = f"""
WITH {sql.LABELED_CTE}, {sql.placed("labeled")}
SELECT split, idx, pos, text, prev_text,
  (row_number() OVER (PARTITION BY split, idx ORDER BY pos))::INT AS nth,
  (count(*) OVER (PARTITION BY split, idx))::INT AS n_total
FROM placed WHERE label = 'TOTAL' QUALIFY n_total >= 2
"""
