"""Detect and redact PII by scoring candidate spans with boosted trees and applying thresholds.

Every step over the corpus is a DataFrame operation; no Python runs on the executors.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_sort,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    floor,
    least,
    length,
    lit,
    log1p,
    pmod,
    size,
    struct,
    substring,
    transform,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from receiptlens.functions.binding import let
from receiptlens.llm.boosting import fit_boosted_trees
from receiptlens.llm.frames import select_document_texts
from receiptlens.llm.pii_candidates import (
    DOCUMENT_KEY,
    FEATURES,
    KINDS,
    generate_candidate_spans,
)
from receiptlens.llm.pii_seed import build_synthetic_table
from receiptlens.scratch import materialize_as_parquet

_SCORE_BINS = 50
_FOLDS = 4
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training the span model.

    ``max_examples`` caps the number of labelled feature vectors used to fit the ``trees``.
    ``miss_cost`` is the cost of a false negative relative to a false positive in threshold tuning.
    ``planted`` is the number of synthetic sentences used to train the default model.
    """

    max_examples: int = 50_000
    planted: int = 4000
    trees: int = 8
    depth: int = 4
    miss_cost: float = 2.0
    seed: int = 42


@dataclass(frozen=True)
class SpanModel:
    """Classifier that selects a candidate if its ``score`` meets the threshold for its kind."""

    score: Column
    thresholds: Mapping[str, float]


def find_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Detect PII spans in ``docs`` (``doc_id``, ``text``).

    Valid matches from the base generators (email and IPv4 addresses, card numbers, international
    phone numbers) are always reported. Other candidates are reported if ``model`` selects them and
    they extend past all preceding spans. If no model from :func:`fit_span_model` is given,
    :func:`fit_default_model` is used, so a document's spans never depend on other documents.

    Returns one row per input row: ``doc_id`` and ``spans``, ordered by kind and start, each with
    ``kind``, ``start``, ``end`` (code points, end exclusive), ``is_base`` and ``score``. For spans
    with identical offsets, a base match takes precedence, then the highest score. Null or empty
    texts have no spans, and long texts are not truncated. Duplicate rows get the same result. Extra
    columns and rows with a null id are ignored. Empty input returns an empty DataFrame.
    """
    return _with_spans(docs, model).select("doc_id", "spans")


def redact_personal_data(docs: DataFrame, model: SpanModel | None = None) -> DataFrame:
    """Like :func:`find_personal_data`, plus ``text`` with each span replaced by ``[KIND]``.

    Overlapping spans are merged and take the kind of the earliest span (the longest on ties).
    Runtime scales with text length, regardless of the number of spans.
    """

    def redact_text(utf32_text: Column) -> Column:
        def redact_segment(redaction: Column) -> Column:
            prefix = _slice_utf32(utf32_text, redaction.covered, redaction.start)
            return concat(prefix, lit("["), upper(redaction.kind), lit("]"))

        suffix = _slice_utf32(utf32_text, array_max("spans.end"), length("text"))
        return concat(array_join(transform("cuts", redact_segment), ""), suffix)

    redacted = when(size("spans") > 0, let(encode("text", "UTF-32"), redact_text))
    text = coalesce(redacted, "text").alias("text")
    return _with_spans(docs, model).select("doc_id", text, "spans")


def fit_span_model(
    docs: DataFrame,
    ground_truth: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
) -> SpanModel:
    """Fit on ``docs`` using the PII spans in ``ground_truth`` (``doc_id``, ``start``, ``end``).

    Ground truth rows are deduplicated, and those with a null or no matching candidate are ignored.
    Raises ``ValueError`` unless the training data has both positive and negative candidates.
    """
    join_keys = ["doc_id", "start", "end"]
    positives = (
        ground_truth.select(*join_keys).distinct().withColumn("label", lit(True))
    )
    labelled = (
        generate_candidate_spans(_with_version(docs))
        .join(positives, join_keys, "left")
        .fillna({"label": False})
    )
    return _fit(labelled, settings)


def fit_default_model(
    spark: SparkSession, settings: TrainingSettings = TrainingSettings()
) -> SpanModel:
    """Run :func:`fit_span_model` on synthetic sentences containing PII and hard negatives."""
    sentences = materialize_as_parquet(
        build_synthetic_table(spark, settings.planted, settings.seed), "planted"
    )
    return fit_span_model(sentences, sentences.where("is_personal"), settings)


def _slice_utf32(utf32_text: Column, start: Column, end: Column) -> Column:
    """Extract a substring from UTF-32 bytes, whose fixed width allows constant-time indexing.

    Decoding strips one leading byte order mark, so one is prepended to preserve any in the text.
    """
    slice_bytes = substring(utf32_text, 4 * start + 1, 4 * (end - start))
    return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), "UTF-32")


def _with_version(docs: DataFrame) -> DataFrame:
    """Add a ``version`` hash to distinguish different texts with the same id."""
    return select_document_texts(docs, F.hash("text").alias("version"))


def _with_spans(docs: DataFrame, model: SpanModel | None) -> DataFrame:
    texts = _with_version(docs)
    candidates = materialize_as_parquet(generate_candidate_spans(texts), "candidates")
    model = model or fit_default_model(docs.sparkSession)
    kind_rank = array_position(lit(list(KINDS)), col("kind")).cast("int")
    threshold = lit([model.thresholds[kind] for kind in KINDS])[kind_rank - 1]
    scored = candidates.withColumns({"score": model.score, "rank": kind_rank})
    selected = scored.where(col("is_base") | (col("score") >= threshold))

    sort_keys = ("start", desc("end"), desc("is_base"), desc("score"), "generator")
    doc_window = Window.partitionBy(*DOCUMENT_KEY).orderBy(*sort_keys)
    preceding_window = doc_window.rowsBetween(Window.unboundedPreceding, -1)
    with_covered = selected.withColumn(
        "covered", zeroifnull(F.max("end").over(preceding_window))
    )
    reported = with_covered.where(col("is_base") | (col("end") > col("covered")))

    span = struct(
        "rank", "kind", "start", "end", "is_base", F.round("score", 4).alias("score")
    )
    sorted_spans = transform(
        array_sort(collect_list(span)), lambda x: x.dropFields("rank")
    )
    redaction = when(col("start") >= col("covered"), struct("start", "covered", "kind"))
    redactions = array_sort(collect_list(redaction))
    spans = reported.groupBy(*DOCUMENT_KEY).agg(
        sorted_spans.alias("spans"), redactions.alias("cuts")
    )
    return texts.join(spans, DOCUMENT_KEY, "left").withColumn(
        "spans", coalesce("spans", array())
    )


def _fit(labelled: DataFrame, settings: TrainingSettings) -> SpanModel:
    """Fit trees on three quarters of the documents and tune thresholds on the held-out quarter."""
    is_held_out = pmod(xxhash64("version", lit(settings.seed)), _FOLDS) == 0
    group_cols = "kind", "is_base", "label", *FEATURES
    patterns = labelled.groupBy(is_held_out.alias("is_held_out"), *group_cols)
    patterns = materialize_as_parquet(
        patterns.agg(count("*").alias("weight")), "patterns"
    )
    sample = patterns.where(~col("is_held_out")).orderBy(xxhash64(*group_cols))
    examples = materialize_as_parquet(sample.limit(settings.max_examples), "examples")

    if not examples.agg(bool_or("label") & ~bool_and("label")).first()[0]:
        raise ValueError(
            "the documents must hold both personal data and other candidates"
        )
    # Log-scale the weights so frequent formats do not dominate rare ones.
    examples = examples.withColumn("weight", log1p("weight"))
    score = fit_boosted_trees(
        examples, FEATURES, settings.trees, settings.depth, settings.seed
    )

    score_bin = least(floor(score * _SCORE_BINS), lit(_SCORE_BINS - 1)).alias("bin")
    held_out = patterns.where("is_held_out").groupBy("kind", "label", score_bin)
    counts = held_out.agg(F.sum("weight").alias("spans")).collect()
    thresholds = {
        kind: _select_min_cost_threshold(
            [row for row in counts if row.kind == kind], settings.miss_cost
        )
        for kind in KINDS
    }
    return SpanModel(score, thresholds)


def _select_min_cost_threshold(counts: list[Row], miss_cost: float) -> float:
    """Return the threshold with the lowest held-out error cost, breaking ties toward 0.5."""

    def error_cost(cutoff: int) -> float:
        false_negatives = sum(
            row.spans for row in counts if row.label and row.bin < cutoff
        )
        false_positives = sum(
            row.spans for row in counts if not row.label and row.bin >= cutoff
        )
        return miss_cost * false_negatives + false_positives

    cutoffs = sorted(
        range(1, _SCORE_BINS), key=lambda cutoff: abs(2 * cutoff - _SCORE_BINS)
    )
    return min(cutoffs, key=error_cost) / _SCORE_BINS
