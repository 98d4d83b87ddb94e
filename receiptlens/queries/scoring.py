"""Scoring and evaluation of a user-supplied tagger, by default the one in ``tagger_weights``."""

from pyspark.sql import DataFrame, SparkSession

from receiptlens.operators import features, metrics, scoring
from receiptlens.operators.folds import SEED
from receiptlens.queries import shared_sql as sql
from receiptlens.schemas import RECEIPT_KEY_COLUMNS, WORD_KEY_COLUMNS
from receiptlens.sources.tables import load_table, load_tables

_MEASURED_CTE = f"{sql.LABELED_CTE}, {sql.scored('labeled')}, {sql.measured('scored')}"


def load_default_tagger(spark: SparkSession, data_dir: str) -> scoring.Tagger:
    """Build a linear tagger from the ``tagger_weights`` table in ``data_dir``."""
    return scoring.build_linear_tagger(load_table(spark, data_dir, "tagger_weights"))


def _score_trainable_words(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = load_tables(spark, data_dir, "labeled_words", "page_sizes")
    words = features.build_trainable_features(*tables)
    return scoring.score_tokens(words, load_default_tagger(spark, data_dir))


def score_tokens(
    spark: SparkSession, data_dir: str, tagger: scoring.Tagger | None = None
) -> DataFrame:
    """Return the tagger's score and predicted class for each labeled word."""
    words = features.layout_features(
        *load_tables(spark, data_dir, "labeled_words", "page_sizes")
    )
    scored = scoring.score_tokens(words, tagger or load_default_tagger(spark, data_dir))
    return scored.select(*WORD_KEY_COLUMNS, "score", "class_id", "predicted")


SCORE_TOKENS_SQL = f"""
WITH {sql.LABELED_CTE}, {sql.scored("labeled")}
SELECT split, idx, pos, score, (score > 0)::INT AS class_id,
  if(score > 0, 'TOTAL', 'OTHER') AS predicted
FROM scored
"""


def predicted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each receipt's predicted TOTAL words and a status: found, none_found or no_text."""
    words = features.build_record_features(
        *load_tables(spark, data_dir, "ocr_records", "page_sizes")
    )
    totals = scoring.predicted_totals(
        scoring.score_tokens(words, load_default_tagger(spark, data_dir))
    )
    return totals.select(
        *RECEIPT_KEY_COLUMNS, "total_tokens", "total_positions", "status"
    )


PREDICTED_TOTALS_SQL = f"""
WITH {sql.PREDICTIONS_CTE} SELECT split, idx, total_tokens, total_positions, status FROM predictions
"""


def tagger_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for the TOTAL class per split."""
    counts = metrics.confusion_counts(
        _score_trainable_words(spark, data_dir), by=["split"]
    )
    return metrics.precision_recall_f1(counts)


TAGGER_METRICS_SQL = f"""
WITH {_MEASURED_CTE}
SELECT split, count(DISTINCT idx) AS receipts, {sql.confusion_count_aggs("score > 0")}, {sql.METRIC_EXPRS}
FROM measured GROUP BY split
"""


def confusion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives and false negatives across all splits."""
    return metrics.confusion_counts(_score_trainable_words(spark, data_dir))


CONFUSION_COUNTS_SQL = f"""
WITH {_MEASURED_CTE}
SELECT count(DISTINCT (split, idx)) AS receipts, {sql.confusion_count_aggs("score > 0")} FROM measured
"""


def precision_recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the tagger's precision, recall and F1, pooled across all splits."""
    return metrics.precision_recall_f1(confusion_counts(spark, data_dir))


PRECISION_RECALL_F1_SQL = f"SELECT *, {sql.METRIC_EXPRS} FROM ({CONFUSION_COUNTS_SQL})"


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the precision-recall curve for decision thresholds from -6 to 6."""
    return metrics.threshold_curve(_score_trainable_words(spark, data_dir))


THRESHOLD_CURVE_SQL = f"""
WITH {_MEASURED_CTE}
SELECT cut::INT AS threshold, {sql.confusion_count_aggs("score > cut")}, {sql.METRIC_EXPRS}
FROM range(-6, 7) cuts(cut) LEFT JOIN measured ON true GROUP BY cut
"""


def false_positive_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group false positives by the preceding word, such as subtotal, tax or cash."""
    return metrics.false_positive_contexts(_score_trainable_words(spark, data_dir))


FALSE_POSITIVE_CONTEXTS_SQL = f"""
WITH {_MEASURED_CTE},
captions AS (
  SELECT translate(
      coalesce(prev_text, ''), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'
    ) AS caption,
    count(*) FILTER (label = 'OTHER') AS fp,
    count(DISTINCT (split, idx)) FILTER (label = 'OTHER') AS receipts,
    count(*) FILTER (label = 'TOTAL') AS tp
  FROM measured WHERE score > 0 GROUP BY caption
)
SELECT *, fp / sum(fp) OVER () AS fp_share FROM captions WHERE fp > 0
"""


def chained_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-to-end accuracy of OCR plus the tagger over all annotated receipts."""
    records, page_sizes = load_tables(spark, data_dir, "ocr_records", "page_sizes")
    return metrics.chained_accuracy(
        records, page_sizes, load_default_tagger(spark, data_dir)
    )


CHAINED_ACCURACY_SQL = f"""
WITH {sql.PREDICTIONS_CTE}
SELECT split, count(true_total) AS checked, count(*) FILTER (is_captured) AS captured,
  count(*) FILTER (is_found) AS found,
  count(*) FILTER ({sql.digits_expr("best_text")} = true_total) AS top_right,
  {sql.percentage("captured", "checked")} AS capture_pct,
  {sql.percentage("found", "checked")} AS found_pct
FROM predictions GROUP BY split
"""


def largest_amount_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-split metrics for a baseline that predicts the largest amount as the total."""
    tagged = metrics.tag_largest_amount(load_table(spark, data_dir, "labeled_words"))
    return metrics.precision_recall_f1(metrics.confusion_counts(tagged, by=["split"]))


LARGEST_AMOUNT_BASELINE_SQL = f"""
WITH {sql.LABELED_CTE},
amounts AS (
  SELECT *, if({sql.price_like("text")}, {sql.digits_expr("text")}, NULL)::BIGNUM AS amount
  FROM labeled
),
tagged AS (
  SELECT *, coalesce(amount = max(amount) OVER (PARTITION BY split, idx), false) AS is_largest
  FROM amounts
),
{sql.measured("tagged")}
SELECT split, count(DISTINCT idx) AS receipts, {sql.confusion_count_aggs("is_largest")}, {sql.METRIC_EXPRS}
FROM measured GROUP BY split
"""


def f1_confidence_interval(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute F1 per split, with a confidence interval that reflects the receipt sample size."""
    return metrics.f1_confidence_interval(
        _score_trainable_words(spark, data_dir), seed=seed
    )
