"""Evaluation metrics for word tagging. Only words labeled exactly TOTAL or OTHER are evaluated.

Scores on trainable receipts are conditional on OCR having read the total;
:func:`chained_accuracy` measures both stages end to end.
"""

import zlib
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
    zeroifnull,
)

from receiptlens.functions.detections import (
    any_matches_total,
    matches_total,
    zip_fields,
)
from receiptlens.functions.labels import OTHER, TOTAL, tag
from receiptlens.functions.ratios import f1_score, percent, ratio_or_zero
from receiptlens.functions.text import (
    amount_sort_key,
    ascii_upper,
    is_price_like,
    remove_separators,
)
from receiptlens.operators.annotations import with_totals
from receiptlens.operators.examples import distinct_words, aggregate_by_receipt
from receiptlens.operators.features import build_record_features
from receiptlens.operators.folds import SEED
from receiptlens.operators.scoring import Tagger, predicted_totals, score_tokens
from receiptlens.operators.word_stats import with_share
from receiptlens.schemas import RECEIPT_JOIN_KEYS, RECEIPT_KEY_COLUMNS, WORD_KEY_COLUMNS

CONFUSION_COLUMNS = ("tp", "fp", "fn")


def confusion_count_aggs(is_tagged: Column | None = None) -> list[Column]:
    """Return ``tp``, ``fp`` and ``fn`` aggregates for TOTAL, using ``predicted`` by default."""
    if is_tagged is None:
        is_tagged = col("predicted") == TOTAL
    label = col("label")
    return [
        count_if((label == TOTAL) & is_tagged).alias("tp"),
        count_if((label == OTHER) & is_tagged).alias("fp"),
        count_if((label == TOTAL) & ~is_tagged).alias("fn"),
    ]


def confusion_counts(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count word-level ``tp``, ``fp`` and ``fn`` and the number of ``receipts`` per group."""
    per_receipt = scored.groupBy(*dict.fromkeys([*by, *RECEIPT_KEY_COLUMNS])).agg(
        *confusion_count_aggs()
    )
    sums = [zeroifnull(F.sum(name)).alias(name) for name in CONFUSION_COLUMNS]
    return per_receipt.groupBy(*by).agg(count("*").alias("receipts"), *sums)


def precision_recall_f1(counts: DataFrame) -> DataFrame:
    """Add precision, recall and F1, rounded to 3 decimals; each is 0.0 if its denominator is 0."""
    tp, fp, fn = map(col, CONFUSION_COLUMNS)
    scores = {
        "precision": ratio_or_zero(tp, tp + fp),
        "recall": ratio_or_zero(tp, tp + fn),
        "f1": f1_score(tp, fp, fn),
    }
    return counts.withColumns(
        {name: F.round(score, 3) for name, score in scores.items()}
    )


def threshold_curve(
    scored: DataFrame, thresholds: Sequence[float] = range(-6, 7)
) -> DataFrame:
    """Compute precision, recall and F1 for tagging words above each threshold, in one pass."""
    points = (
        struct(
            lit(threshold).alias("threshold"),
            *confusion_count_aggs(col("score") > threshold),
        )
        for threshold in thresholds
    )
    curve = scored.agg(array(*points).alias("points"))
    return precision_recall_f1(curve.select(inline("points")))


def false_positive_contexts(scored: DataFrame) -> DataFrame:
    """Count false positives by preceding word (``caption``), with each caption's share of them."""
    caption = ascii_upper(coalesce("prev_text", lit(""))).alias("caption")
    caption_counts = (
        scored.where(col("predicted") == TOTAL)
        .groupBy(caption, *RECEIPT_KEY_COLUMNS)
        .agg(*confusion_count_aggs())
        .groupBy("caption")
        .agg(
            F.sum("fp").alias("fp"),
            count_if(col("fp") > 0).alias("receipts"),
            F.sum("tp").alias("tp"),
        )
    )
    return with_share(caption_counts.where(col("fp") > 0), "fp", "fp_share")


def tag_largest_amount(labeled: DataFrame) -> DataFrame:
    """Return the words of trainable receipts, predicting each receipt's largest price as TOTAL."""
    text = col("text")
    amount = when(is_price_like(text), amount_sort_key(remove_separators(text)))
    aggs = {"largest": F.max(amount), "trainable": bool_or(col("label") == TOTAL)}
    receipts = aggregate_by_receipt(labeled, aggs).where("trainable")
    words = distinct_words(labeled, "text", "label").join(receipts, RECEIPT_JOIN_KEYS)
    return words.select(
        *WORD_KEY_COLUMNS, "label", tag(amount == col("largest")).alias("predicted")
    )


def chained_accuracy(
    records: DataFrame, sizes: DataFrame, tagger: Tagger, by: Sequence[str] = ("split",)
) -> DataFrame:
    """Measure how often OCR captured the annotated total, and how often the tagger then found it.

    ``top_right`` counts receipts whose highest-scoring word is the total and is tagged.
    """
    total = col("true_total")
    texts, boxes = col("ocr.text"), col("ocr.box")
    annotated = with_totals(
        records.withColumn("ocr", zip_fields(text=texts, box=boxes))
    )
    annotated = annotated.withColumn("is_captured", any_matches_total(texts, total))
    keep_cols = [
        name
        for name in (*by, "true_total", "is_captured")
        if name not in RECEIPT_KEY_COLUMNS
    ]
    receipts = predicted_totals(
        score_tokens(build_record_features(annotated, sizes, keep_cols), tagger),
        keep_cols,
    )
    counts = receipts.groupBy(*by).agg(
        count(total).alias("checked"),
        count_if("is_captured").alias("captured"),
        count_if(any_matches_total(col("total_tokens"), total)).alias("found"),
        count_if(matches_total(col("best_text"), total)).alias("top_right"),
    )
    return counts.withColumns(
        {
            "capture_pct": percent(col("captured"), col("checked")),
            "found_pct": percent(col("found"), col("checked")),
        }
    )


def f1_confidence_interval(
    scored: DataFrame,
    confidence_level: float = 0.95,
    n_resamples: int = 10_000,
    seed: int = SEED,
) -> DataFrame:
    """Compute F1 per split, with a receipt-level bootstrap confidence interval.

    F1 depends only on each receipt's true positive and error counts. Spark therefore reduces a
    split to the few distinct pairs of those counts, and sampling receipts with replacement becomes
    one multinomial draw over the pairs, whose cost doesn't depend on the number of receipts.
    """

    def bootstrap(pairs: pd.DataFrame) -> pd.DataFrame:
        pairs = pairs.sort_values(["tp", "errors"])
        split = pairs["split"].iloc[0]
        tp, errors, counts = (
            pairs[name].to_numpy() for name in ("tp", "errors", "count")
        )

        def compute_f1(receipts_per_pair: np.ndarray) -> float:
            twice_tp = 2 * (receipts_per_pair @ tp)
            return twice_tp / max(twice_tp + receipts_per_pair @ errors, 1)

        rng = np.random.default_rng([seed, zlib.crc32(split.encode())])
        n_receipts = counts.sum()
        probabilities = counts / counts.sum()
        f1_samples = [
            compute_f1(rng.multinomial(n_receipts, probabilities))
            for _ in range(n_resamples)
        ]
        low, high = np.quantile(
            f1_samples, [(1 - confidence_level) / 2, (1 + confidence_level) / 2]
        )
        return pd.DataFrame([(split, n_receipts, compute_f1(counts), low, high)])

    return (
        scored.groupBy(*RECEIPT_JOIN_KEYS)
        .agg(*confusion_count_aggs())
        .groupBy("split", "tp", (col("fp") + col("fn")).alias("errors"))
        .count()
        .groupBy("split")
        .applyInPandas(
            bootstrap,
            "split string, receipts bigint, f1 double, f1_low double, f1_high double",
        )
    )
