"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from receiptlens.joins import fits_broadcast
from receiptlens.scratch import materialize_as_parquet


def select_document_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and any ``extra_columns``."""
    return _select_with_doc_id(docs, sanitize_text("text"), *extra_columns)


def select_document_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` as UTF-8 bytes, replacing null text with empty bytes."""
    return _select_with_doc_id(docs, coalesce(col("text").cast("binary"), lit(b"")))


def _select_with_doc_id(
    docs: DataFrame, text: Column, *extra_columns: Column | str
) -> DataFrame:
    df = docs.select(col("doc_id").cast("bigint"), text.alias("text"), *extra_columns)
    return df.where(col("doc_id").isNotNull())


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(name).cast("string")), lit(""))


def split_on_whitespace(text: Column) -> Column:
    """Split ``text`` into tokens on ASCII whitespace, without normalising them."""
    return regexp_extract_all(text, lit(r"\S+"), 0)


def column_or_null(df: DataFrame, name: str, data_type: str = "string") -> Column:
    """Return column ``name`` cast to ``data_type``, or nulls if ``df`` has no such column."""
    return (col(name) if name in df.columns else lit(None)).cast(data_type).alias(name)


def union(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames with the same columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def salt(df: DataFrame, *columns: str) -> Column:
    """Hash ``columns`` to a deterministic salt, with one bucket per shuffle partition."""
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return pmod(xxhash64(*columns), lit(num_buckets)).cast("int")


def salted_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``df``, whose join keys may be skewed, to a ``lookup`` table with unique keys.

    The salt is computed from the ``spread_by`` columns. A lookup row is replicated only for the
    salts that occur with its key, so rare keys add no overhead. ``df`` is read twice.
    """
    salted = df.withColumn("spread_salt", salt(df, *spread_by))
    replicated = salted.select(*keys, "spread_salt").distinct().join(lookup, list(keys))
    return salted.join(replicated, [*keys, "spread_salt"], "left").drop("spread_salt")


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join ``df`` to a ``summary`` that has unique keys and is usually much smaller.

    The summary is materialized and, if it fits the broadcast limit, broadcast to avoid shuffling
    ``df``. Otherwise this falls back to :func:`salted_join`.
    """
    summary = materialize_as_parquet(summary, "summary")
    if fits_broadcast(summary):
        return df.join(broadcast(summary), list(keys), "left")
    return salted_join(df, summary, keys, spread_by)


def with_group_sums(
    df: DataFrame,
    keys: Sequence[str],
    sums: Mapping[str, Column | str],
    spread_by: Sequence[str],
) -> DataFrame:
    """Add the named ``sums`` per ``keys`` group, without shuffling a whole group to one task."""
    totals = df.groupBy(*keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    return join_summary(df, totals, keys, spread_by)
