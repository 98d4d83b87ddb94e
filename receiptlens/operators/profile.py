"""Size and quality metrics for a corpus of OCR records.

Each report is a single scan and aggregation with fixed-size state per group, so skewed groups cost
no more than any other. ``by`` lists the grouping columns; pass an empty sequence for a global
aggregate.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    avg,
    col,
    count,
    count_if,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    inline_outer,
    lit,
    nullif,
    nullifzero,
    percentile_approx,
    posexplode_outer,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from receiptlens.functions.detections import (
    any_matches_total,
    list_length,
    low_confidence_count,
    word_confidences,
    word_count,
    zip_fields,
)
from receiptlens.functions.ratios import percent
from receiptlens.functions.text import (
    LOW_CONFIDENCE,
    is_price_like,
    is_word,
    ocr_digits,
)
from receiptlens.operators.annotations import (
    filter_annotated_receipts,
    with_texts_and_totals,
)
from receiptlens.operators.tokens import clean_tokens, explode_tokens

# An approximate quantile is an observed value with a rank error of at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# A HyperLogLog sketch has 2 ** SKETCH_BITS registers, for a standard error of about 0.6%.
SKETCH_BITS = 15


def corpus_size(records: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """Count receipts, detections, words and parsed totals to show how much cleaning removes."""
    receipts = with_texts_and_totals(records).withColumn(
        "n_words", word_count(col("texts"))
    )
    return receipts.groupBy(*by).agg(
        count("*").alias("receipts"),
        zeroifnull(F.sum(list_length(col("texts")))).alias("detections"),
        zeroifnull(F.sum("n_words")).alias("words"),
        count_if(col("n_words") > 0).alias("receipts_with_words"),
        count("true_total").alias("parsed_totals"),
    )


def token_flag_counts(
    records: DataFrame,
    by: Sequence[str] = ("split",),
    threshold: float = LOW_CONFIDENCE,
) -> DataFrame:
    """Count the words that are low-confidence, price-like or both."""
    pairs = zip_fields(text=col("ocr.text"), conf=col("ocr.conf"))
    detections = records.select(*by, inline_outer(pairs))
    is_valid_word = is_word(col("text"))
    flagged = detections.select(
        *by,
        is_valid_word.alias("word"),
        (is_valid_word & (col("conf") < threshold)).alias("low"),
        is_price_like(trim("text")).alias("price"),
    )
    counts = flagged.groupBy(*by).agg(
        count_if("word").alias("words"),
        count_if("low").alias("low_conf_words"),
        count_if("price").alias("price_like_words"),
        count_if(col("low") & col("price")).alias("low_conf_prices"),
    )
    return counts.withColumn(
        "low_conf_pct", percent(col("low_conf_words"), col("words"))
    )


def _confidence_aggs() -> list[Column]:
    """Build summary aggregates of ``conf`` to 3 decimals, using the lower median for even counts.

    Rounding preserves order, so the median can be computed on integer thousandths. This keeps it
    exact with at most 1,001 counters per group, regardless of group size.
    """
    thousandths = (
        "floor(conf * 1000) + int(conf >= (floor(conf * 1000) * 2 + 1) / 2000)"
    )
    median = expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {thousandths})") / 1000
    return [
        F.round(avg("conf"), 3).alias("mean_conf"),
        median.alias("median_conf"),
        F.round(F.min("conf"), 3).alias("min_conf"),
        F.round(F.max("conf"), 3).alias("max_conf"),
    ]


def _low_confidence_aggs(
    conf: Column, n_words: Column, threshold: float
) -> list[Column]:
    n_low_conf = count_if(conf < threshold)
    return [
        n_low_conf.alias("low_conf_words"),
        percent(n_low_conf, n_words).alias("low_conf_pct"),
    ]


def _word_count_aggs(n_words: Column) -> list[Column]:
    return [
        F.round(avg(n_words), 1).alias("avg_words"),
        F.min(n_words).cast("bigint").alias("min_words"),
        F.max(n_words).cast("bigint").alias("max_words"),
    ]


def _total_amount_aggs(amount: Column) -> list[Column]:
    return [
        F.round(avg(amount)).alias("avg_total"),
        F.min(amount).alias("min_total"),
        F.max(amount).alias("max_total"),
    ]


def _words(records: DataFrame, by: Sequence[str]) -> DataFrame:
    """Explode records to one row per word, with the grouping columns, ``text`` and ``conf``."""
    pairs = zip_fields(text=col("ocr.text"), conf=col("ocr.conf"))
    return records.select(*by, inline(pairs)).where(is_word(col("text")))


def confidence_stats(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean, median, min and max word confidence, to 3 decimals."""
    return _words(records, by).groupBy(*by).agg(*_confidence_aggs())


def low_confidence_rate(
    records: DataFrame, by: Sequence[str] = (), threshold: float = LOW_CONFIDENCE
) -> DataFrame:
    """Return the word count, and the count and percentage with confidence below ``threshold``."""
    n_words = count("*")
    aggs = _low_confidence_aggs(col("conf"), n_words, threshold)
    return _words(records, by).groupBy(*by).agg(n_words.alias("words"), *aggs)


def words_per_receipt(records: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the mean, min and max word count per receipt, excluding receipts without words."""
    word_counts = records.select(*by, word_count(col("ocr.text")).alias("n_words"))
    return word_counts.groupBy(*by).agg(*_word_count_aggs(nullifzero("n_words")))


def total_value_stats(
    records: DataFrame, by: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Compute the mean, min and max annotated total to help spot implausible amounts."""
    aggs = _total_amount_aggs(col("true_total").cast("double"))
    return (
        filter_annotated_receipts(records)
        .groupBy(*by)
        .agg(count("*").alias("receipts"), *aggs)
    )


def corpus_report(
    records: DataFrame,
    by: Sequence[str] = ("split",),
    threshold: float = LOW_CONFIDENCE,
) -> DataFrame:
    """Compute corpus size, confidence, word count and total amount statistics in a single pass."""
    receipts = with_texts_and_totals(records).select(
        *by,
        col("true_total").cast("double").alias("amount"),
        word_confidences(col("texts"), col("confs")).alias("confs"),
    )
    words = receipts.withColumn("n_words", list_length(col("confs"))).select(
        *by, "amount", "n_words", posexplode_outer("confs").alias("nth", "conf")
    )
    # Take receipt-level values from the first word's row, or from the only row if there are no words.
    word_index, conf = col("nth"), col("conf")
    return words.groupBy(*by).agg(
        count_if(word_index == 0).alias("receipts"),
        count(word_index).alias("words"),
        *_confidence_aggs(),
        *_low_confidence_aggs(conf, count(word_index), threshold),
        *_word_count_aggs(when(word_index == 0, col("n_words"))),
        *_total_amount_aggs(
            when(word_index.isNull() | (word_index == 0), col("amount"))
        ),
    )


def confidence_quantiles(
    records: DataFrame, by: Sequence[str] = ("store_id",)
) -> DataFrame:
    """Compute the exact min and max and the approximate p10, p50 and p90 of word confidence."""
    words_with_conf = _words(records, by).where(col("conf").isNotNull())
    quantiles = percentile_approx("conf", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return words_with_conf.groupBy(*by).agg(
        count("*").alias("words"),
        F.min("conf").alias("min_conf"),
        quantiles[0].alias("p10"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p90"),
        F.max("conf").alias("max_conf"),
    )


def ocr_quality(
    records: DataFrame,
    by: Sequence[str] = ("store_id",),
    threshold: float = LOW_CONFIDENCE,
) -> DataFrame:
    """Compute word confidence and total capture metrics. Supports streaming input."""
    texts = col("texts")
    confs = col("confs")
    total = col("true_total")
    receipts = with_texts_and_totals(records).select(
        *by,
        total,
        word_confidences(texts, confs).alias("confs"),
        any_matches_total(texts, total).alias("is_captured"),
    )
    non_null_confs = array_compact(confs)
    conf_sum = aggregate(non_null_confs, lit(0.0), lambda acc, conf: acc + conf)
    return receipts.groupBy(*by).agg(
        count("*").alias("receipts"),
        F.sum(list_length(confs)).alias("words"),
        F.sum(low_confidence_count(confs, threshold)).alias("low_conf_words"),
        try_divide(F.sum(conf_sum), F.sum(list_length(non_null_confs))).alias(
            "mean_conf"
        ),
        count(total).alias("checked"),
        count_if("is_captured").alias("captured"),
    )


def vocabulary_size(records: DataFrame) -> DataFrame:
    """Estimate the number of distinct words and digit strings per split.

    The row with a null split covers all splits; it merges their sketches to avoid a second scan.
    """
    text = col("text")
    digits = nullif(ocr_digits(text), lit(""))
    per_split = (
        clean_tokens(explode_tokens(records, ("text",)))
        .groupBy("split")
        .agg(
            count("*").alias("words"),
            hll_sketch_agg(text, SKETCH_BITS).alias("texts"),
            hll_sketch_agg(digits, SKETCH_BITS).alias("numbers"),
        )
    )
    overall = per_split.agg(
        zeroifnull(F.sum("words")).alias("words"),
        hll_union_agg("texts").alias("texts"),
        hll_union_agg("numbers").alias("numbers"),
    )
    return per_split.unionByName(overall, allowMissingColumns=True).select(
        "split",
        "words",
        hll_sketch_estimate("texts").alias("distinct_words"),
        hll_sketch_estimate("numbers").alias("distinct_numbers"),
    )
