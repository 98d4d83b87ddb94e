"""Pipeline stages that turn raw documents into packed training sequences.

Each stage takes ``(spark, docs, data_dir)``. All but the last return the retained rows in the
``documents`` schema, with missing columns set to null and extra columns dropped. Rows with a null
id are dropped. Filtering is per id: rows that share an id are kept if any of them passes, and the
two deduplication stages then keep only the first, ordered by text. Empty input gives empty output.
"""

import logging
from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, count, lit, size

from receiptlens.joins import fits_broadcast
from receiptlens.llm.decontamination import find_contamination
from receiptlens.llm.exact_dedup import find_exact_duplicates
from receiptlens.llm.frames import column_or_null
from receiptlens.llm.id_sets import exclude_ids
from receiptlens.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from receiptlens.llm.queries import build_packing_plan, read_table
from receiptlens.llm.simhash import find_near_duplicates
from receiptlens.scratch import materialize_as_parquet
from receiptlens.session import session_settings

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

DOCUMENT_COLUMNS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}


def _with_arrow_batch_limit(stage: Stage) -> Stage:
    """Limit Arrow batches to 4 MiB, as the JVM and Python both buffer several batches off-heap."""

    @wraps(stage)
    def wrapper(
        spark: SparkSession, docs: DataFrame, data_dir: str, **options
    ) -> DataFrame:
        with session_settings(
            spark, {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}
        ):
            return stage(spark, docs, data_dir, **options)

    return wrapper


@_with_arrow_batch_limit
def keep_identified_languages(
    spark: SparkSession,
    docs: DataFrame,
    data_dir: str,
    model: LanguageModel | None = None,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents identified as one of ``languages`` (by default, any known language).

    Texts that are null, empty or have no letters match no language. ``source`` is used as the host.
    If ``model`` is given, ``lang`` is the declared language. Otherwise it is used only as the
    training label for a new model, not as a feature.

    With no model and no labels, logs a warning and keeps all documents. Raises ``ValueError`` if a
    requested language is unknown to the model.
    """
    docs = _select_documents(docs)
    features = docs.withColumnRenamed("source", "host")
    if model is None:
        model = fit_language_model(docs)
    else:
        features = features.withColumnRenamed("lang", "declared")
    if unknown := [
        language for language in languages or () if language not in model.languages
    ]:
        raise ValueError(f"no labelled text or model tells what {unknown} looks like")
    if not model.is_taught:
        log.warning(
            "no document has a language label and no model was given, so all are kept"
        )
        return docs
    is_requested = lit(True) if languages is None else col("language").isin(*languages)
    should_keep = (col("accepted") & is_requested).alias("stays")
    return _apply_decisions(
        docs, identify_languages(features, model).select("doc_id", should_keep)
    )


@_with_arrow_batch_limit
def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id."""
    docs = _select_documents(docs)
    groups = find_exact_duplicates(docs, keep="largest")
    return _apply_decisions(
        docs, groups.select("doc_id", col("kept").alias("stays")), once=True
    )


@_with_arrow_batch_limit
def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each SimHash near-duplicate group."""
    docs = _select_documents(docs)
    groups = find_near_duplicates(docs, shingle_words=4, max_distance=4)
    should_keep = col("doc_id") == col("component_id")
    return _apply_decisions(
        docs, groups.select("doc_id", should_keep.alias("stays")), once=True
    )


@_with_arrow_batch_limit
def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain an item from the data directory's ``benchmark`` table."""
    docs = _select_documents(docs)
    scanned = find_contamination(docs, read_table(spark, data_dir, "benchmark"))
    return _apply_decisions(
        docs, scanned.select("doc_id", (size("matches") == 0).alias("stays"))
    )


@_with_arrow_batch_limit
def pack_into_sequences(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Tokenize the documents and return each chunk's position in a 2,048-token sequence."""
    return build_packing_plan(docs)


def _select_documents(docs: DataFrame) -> DataFrame:
    columns = (
        column_or_null(docs, name, data_type)
        for name, data_type in DOCUMENT_COLUMNS.items()
    )
    return docs.select(*columns).where(col("doc_id").isNotNull())


def _apply_decisions(
    docs: DataFrame, decisions: DataFrame, once: bool = False
) -> DataFrame:
    """Filter ``docs`` to ids where ``stays`` is true. If ``once`` is set, keep one row per id.

    Only ids to drop or deduplicate are joined, by broadcast if possible, to avoid shuffling texts.
    """
    decisions_by_id = decisions.groupBy("doc_id").agg(
        bool_or("stays").alias("stays"), count("*").alias("n")
    )
    is_flagged = ~col("stays") | (lit(once) & (col("n") > 1))
    flagged_ids = materialize_as_parquet(
        decisions_by_id.where(is_flagged).drop("n"), "exceptions"
    )
    retained_docs = exclude_ids(docs, flagged_ids)
    duplicate_ids = flagged_ids.where("stays")
    if duplicate_ids.isEmpty():
        return retained_docs
    if fits_broadcast(duplicate_ids):
        duplicate_ids = broadcast(duplicate_ids)
    duplicate_docs = docs.join(duplicate_ids, "doc_id", "left_semi")
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(*docs.columns)
    )
    return retained_docs.unionByName(
        duplicate_docs.withColumn("place", row_number).where("place = 1").drop("place")
    )
