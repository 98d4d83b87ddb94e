"""Score word features with a tagger and extract each receipt's total from the predictions.

A *tagger* is a function that adds a ``score`` to a DataFrame of word features; a score above 0
means TOTAL. This module provides two for custom models, and ``operators.tagger`` trains a third.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from receiptlens.functions.labels import TOTAL, label_names
from receiptlens.functions.totals import normalize_total
from receiptlens.joins import get_broadcast_limit, look_up, total_bytes
from receiptlens.schemas import RECEIPT_JOIN_KEYS, RECEIPT_KEY_COLUMNS, WORD_KEY_COLUMNS

Tagger = Callable[[DataFrame], DataFrame]

_SCALAR_FEATURES = ("bias", "x1", "y0", "price_like")


def build_linear_tagger(weights: DataFrame) -> Tagger:
    """Build a linear tagger from a table with ``feature`` and ``weight`` columns.

    The features are ``bias``, ``x1`` and ``y0`` (multiplied by the box's right and top edge),
    ``price_like``, ``digits=N``, ``word=TEXT`` and ``prev=TEXT``. Missing weights default to 0.
    """
    weights = weights.select("feature", "weight")
    size_bytes, bias, x1_weight, y0_weight, price_weight = weights.agg(
        total_bytes(weights),
        *(
            coalesce(F.max(when(col("feature") == name, col("weight"))), lit(0.0))
            for name in _SCALAR_FEATURES
        ),
    ).first()
    can_broadcast = size_bytes <= get_broadcast_limit(weights.sparkSession)

    def add_score(words: DataFrame) -> DataFrame:
        score = (
            bias
            + x1_weight * zeroifnull("x1")
            + y0_weight * zeroifnull("y0")
            + when(col("is_price_like"), price_weight).otherwise(0.0)
        )
        weighted = words
        for prefix, column in (
            ("digits", "n_digits"),
            ("word", "text"),
            ("prev", "prev_text"),
        ):
            feature = concat(lit(f"{prefix}="), col(column).cast("string"))
            weight_col = f"{prefix}_weight"
            weighted = look_up(
                weighted,
                feature,
                weights,
                weight_col,
                is_small=can_broadcast,
                salt_by=WORD_KEY_COLUMNS,
            )
            score += zeroifnull(weight_col)
        return weighted.select(*words.columns, score.alias("score"))

    return add_score


def build_batch_tagger(
    make_predict_fn: Callable[[], Callable],
    columns: Sequence[str],
    batch_size: int = 4096,
) -> Tagger:
    """Build a tagger that runs batch inference with a Python model, such as an ONNX session.

    ``make_predict_fn`` loads the model once per worker and returns a function that takes one NumPy
    array per name in ``columns`` and returns the scores.
    """
    predict = predict_batch_udf(
        make_predict_fn, return_type=DoubleType(), batch_size=batch_size
    )
    return lambda words: words.withColumn("score", predict(*columns))


def score_tokens(words: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``score``, ``class_id`` and the ``predicted`` class to a DataFrame of word features.

    All three are null on the placeholder row of a receipt without words.
    """
    scored = tagger(words).withColumn(
        "score", when(col("pos").isNotNull(), col("score"))
    )
    class_id = (col("score") > 0).cast("int")
    return scored.withColumns(
        {"class_id": class_id, "predicted": label_names(class_id)}
    )


def collect_tagged_words() -> Column:
    """Return an aggregate that collects a receipt's words tagged TOTAL, in reading order."""
    word = when(col("predicted") == TOTAL, struct("pos", "text", "score"))
    return sort_array(collect_list(word))


def top_scoring_word(tagged: Column) -> Column:
    """Return the top-scoring word from :func:`collect_tagged_words` (first on ties, null if empty)."""
    scores = tagged["score"]
    return get(tagged, (array_position(scores, array_max(scores)) - 1).cast("int"))


def predicted_totals(scored: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return one row per receipt with its TOTAL words and the top-scoring one as ``amount``.

    ``status`` is ``no_text`` if the receipt has no words, ``none_found`` if none was tagged, and
    ``found`` otherwise. ``keep`` lists additional receipt columns to pass through.
    """
    tagged = col("tagged")
    top_word = top_scoring_word(tagged)
    status = (
        when(col("n_words") == 0, "no_text")
        .when(array_size(tagged) == 0, "none_found")
        .otherwise("found")
    )
    return (
        scored.groupBy(*RECEIPT_JOIN_KEYS, *keep)
        .agg(
            count("pos").cast("int").alias("n_words"),
            collect_tagged_words().alias("tagged"),
        )
        .select(
            *RECEIPT_KEY_COLUMNS,
            *keep,
            "n_words",
            tagged["text"].alias("total_tokens"),
            tagged["pos"].alias("total_positions"),
            status.alias("status"),
            top_word["text"].alias("best_text"),
            top_word["score"].alias("best_score"),
            normalize_total(top_word["text"]).alias("amount"),
        )
    )
