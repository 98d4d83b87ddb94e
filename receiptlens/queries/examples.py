"""Queries that prepare labeled words for training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from receiptlens.functions import labels
from receiptlens.operators import examples, features, folds, subwords
from receiptlens.plans.analysis import check_examples
from receiptlens.queries import shared_sql as sql
from receiptlens.schemas import WORD_KEY_COLUMNS
from receiptlens.sources.tables import load_table, load_tables

_PLACED_CTE = f"{sql.LABELED_CTE}, {sql.placed('labeled')}"


def trainable_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all words from receipts that have at least one ``TOTAL`` label."""
    return examples.trainable_receipts(load_table(spark, data_dir, "labeled_words"))


TRAINABLE_RECEIPTS_SQL = f"""
WITH {sql.LABELED_CTE}
SELECT split, idx, pos, text, conf, box, label FROM labeled
QUALIFY bool_or(label = 'TOTAL') OVER (PARTITION BY split, idx)
"""


def label_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each word's label as a class ID, or null if the label is unknown."""
    words = examples.distinct_words(
        load_table(spark, data_dir, "labeled_words"), "label"
    )
    return words.withColumn("class_id", labels.label_ids(col("label")))


LABEL_IDS_SQL = f"""
WITH {sql.LABELED_CTE}
SELECT split, idx, pos, label, CASE label WHEN 'OTHER' THEN 0 WHEN 'TOTAL' THEN 1 END AS class_id
FROM labeled
"""


def quad_to_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each word's four corners to a bounding box in pixels."""
    labeled_words = load_table(spark, data_dir, "labeled_words")
    return examples.distinct_words(labeled_words, examples.word_rect())


QUAD_TO_BBOX_SQL = f"WITH {_PLACED_CTE} SELECT split, idx, pos, rect FROM placed"


def attach_page_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each word to its page's width and height."""
    labeled_words, page_sizes = load_tables(
        spark, data_dir, "labeled_words", "page_sizes"
    )
    return examples.attach_page_size(
        examples.distinct_words(labeled_words, "text"), page_sizes
    )


ATTACH_PAGE_SIZE_SQL = (
    f"WITH {_PLACED_CTE} SELECT split, idx, pos, text, width, height FROM placed"
)


def scale_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's bounding box in pixels and on the page grid, before and after clamping."""
    return examples.scale_boxes(
        *load_tables(spark, data_dir, "labeled_words", "page_sizes")
    )


SCALE_BOXES_SQL = f"""
WITH {_PLACED_CTE} SELECT split, idx, pos, width, height, rect, unclamped, grid FROM placed
"""


def scale_bbox(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's bounding box scaled and clamped to the page grid for a layout model."""
    return scale_boxes(spark, data_dir).select(*WORD_KEY_COLUMNS, "grid")


SCALE_BBOX_SQL = f"WITH {_PLACED_CTE} SELECT split, idx, pos, grid FROM placed"


def group_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one example per receipt, with aligned arrays of words, bounding boxes and labels."""
    return examples.group_examples(load_table(spark, data_dir, "labeled_words"))


GROUP_EXAMPLES_SQL = f"""
WITH {_PLACED_CTE}
SELECT split, idx, list(text ORDER BY pos) AS words, list(rect ORDER BY pos) AS boxes,
  list(label ORDER BY pos) AS labels
FROM placed GROUP BY split, idx
"""


def example_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each example's length, ``TOTAL`` word count and positions, and distinct labels."""
    return examples.example_summary(load_table(spark, data_dir, "labeled_words"))


EXAMPLE_SUMMARY_SQL = f"""
WITH {sql.LABELED_CTE}
SELECT split, idx, count(*)::INT AS n_words, (count(*) FILTER (label = 'TOTAL'))::INT AS n_total,
  coalesce(list(pos ORDER BY pos) FILTER (label = 'TOTAL'), []) AS total_positions,
  list_sort(list_distinct(list(label))) AS labels_present
FROM labeled GROUP BY split, idx
"""


def validate_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find examples that would break training: unknown labels, out-of-bounds or missing boxes."""
    return check_examples(*load_tables(spark, data_dir, "labeled_words", "page_sizes"))


VALIDATE_EXAMPLES_SQL = f"""
WITH {_PLACED_CTE}
SELECT split, idx,
  (count(*) FILTER (label IS NULL OR label NOT IN ('TOTAL', 'OTHER')))::INT AS bad_label_words,
  list_sort(list_distinct(list(if(label IN ('TOTAL', 'OTHER'), NULL, label)))) AS bad_labels,
  (count(*) FILTER (list_min(unclamped) < 0 OR list_max(unclamped) > 1000))::INT AS off_grid_words,
  (count(*) FILTER (unclamped IS NULL))::INT AS no_box_words,
  min(list_min(unclamped)) AS min_coord, max(list_max(unclamped)) AS max_coord
FROM placed GROUP BY split, idx HAVING bad_label_words + off_grid_words + no_box_words > 0
"""


def split_train_test(
    spark: SparkSession,
    data_dir: str,
    test_fraction: float = folds.HELD_OUT_FRACTION,
    seed: int = folds.SEED,
) -> DataFrame:
    """Return a seeded random train/test split of trainable receipts (20% test by default)."""
    return folds.split_train_test(
        load_table(spark, data_dir, "labeled_words"), test_fraction, seed
    )


def first_labeled_receipt(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    """Return the first ``n`` trainable receipts per split, for smoke-testing a model."""
    return examples.first_labeled_receipt(
        load_table(spark, data_dir, "labeled_words"), n
    )


FIRST_LABELED_RECEIPT_SQL = f"""
SELECT split, idx, words, labels FROM ({GROUP_EXAMPLES_SQL})
WHERE list_contains(labels, 'TOTAL') QUALIFY idx = min(idx) OVER (PARTITION BY split)
"""


def layout_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build tagger features for each word: text, position, adjacent words and amount rank."""
    return features.layout_features(
        *load_tables(spark, data_dir, "labeled_words", "page_sizes")
    )


LAYOUT_FEATURES_SQL = f"""
WITH {_PLACED_CTE}, numbers AS (SELECT *, {sql.digits_expr("text")} AS digits FROM placed)
SELECT split, idx, pos, text, grid[1] AS x0, grid[2] AS y0, grid[3] AS x1, grid[4] AS y1,
  length(digits)::INT AS n_digits, {sql.price_like("text")} AS is_price_like, prev_text, next_text,
  CASE WHEN digits <> '' THEN rank() OVER (
    PARTITION BY split, idx ORDER BY nullif(digits, '')::BIGNUM DESC NULLS LAST
  ) END::INT AS amount_rank
FROM numbers
"""


def _tokenizer(spark: SparkSession, data_dir: str) -> subwords.Tokenizer:
    return subwords.LongestMatchTokenizer.from_table(
        load_table(spark, data_dir, "subword_vocab")
    )


def encode_subwords(
    spark: SparkSession, data_dir: str, max_length: int = subwords.MAX_LENGTH
) -> DataFrame:
    """Encode each trainable receipt as fixed-length subword sequences for a layout model."""
    labeled_words, page_sizes = load_tables(
        spark, data_dir, "labeled_words", "page_sizes"
    )
    return subwords.encode_subwords(
        labeled_words, page_sizes, _tokenizer(spark, data_dir), max_length
    )


def encode_windows(
    spark: SparkSession, data_dir: str, max_length: int = subwords.MAX_LENGTH
) -> DataFrame:
    """Encode each receipt as one or more subword windows so no words are lost to truncation."""
    labeled_words, page_sizes = load_tables(
        spark, data_dir, "labeled_words", "page_sizes"
    )
    return subwords.encode_windows(
        labeled_words, page_sizes, _tokenizer(spark, data_dir), max_length
    )


def truncation_loss(
    spark: SparkSession, data_dir: str, max_length: int = subwords.MAX_LENGTH
) -> DataFrame:
    """Report receipts that exceed ``max_length`` and the words and totals lost to truncation."""
    labeled_words = load_table(spark, data_dir, "labeled_words")
    return subwords.truncation_loss(
        labeled_words, _tokenizer(spark, data_dir), max_length
    )
