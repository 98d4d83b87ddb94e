"""Join helpers that avoid shuffling large or skewed tables.

A DataFrame is broadcast only after its size has been measured. Above the broadcast limit, each
join falls back to another strategy that gives the same result.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    explode,
    getbit,
    lit,
    octet_length,
    percentile_approx,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from receiptlens.schemas import RECEIPT_JOIN_KEYS
from receiptlens.scratch import checkpoint_dataframe

BROADCAST_LIMIT_SETTING = "spark.receiptlens.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

# A lookup table too large to broadcast is replicated once per salt to reduce skew from hot keys.
NUM_SALTS = 32

_RECEIPTS_PER_BLOCK = 64


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum size in bytes that this library will broadcast."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression that estimates the size of ``df`` in Spark's row format.

    Supports numeric, numeric array, string and binary columns.
    """
    row_bytes = lit(8 * (1 + len(df.columns)))
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            row_bytes += 8 + zeroifnull(octet_length(field.name))
        elif isinstance(field.dataType, ArrayType):
            row_bytes += 16 + 8 * zeroifnull(array_size(field.name))
    return zeroifnull(F.sum(row_bytes))


def fits_broadcast(df: DataFrame) -> bool:
    """Measure ``df`` and return whether its size is within :func:`get_broadcast_limit`."""
    return df.agg(total_bytes(df)).first()[0] <= get_broadcast_limit(df.sparkSession)


def split_for_broadcast(df: DataFrame, key: str) -> list[DataFrame]:
    """Split ``df`` into broadcastable chunks by hashing ``key``, which must be unique.

    ``df`` is scanned once to measure its size, then once per chunk.
    """
    size_bytes, num_rows = df.agg(total_bytes(df), count("*")).first()
    limit = max(get_broadcast_limit(df.sparkSession), 1)
    num_chunks = (
        1 if size_bytes <= limit else min(num_rows, -(-2 * size_bytes // limit))
    )
    return [df.where(pmod(xxhash64(key), num_chunks) == i) for i in range(num_chunks)]


def join_receipt_columns(
    df: DataFrame, receipts: DataFrame, *columns: str
) -> DataFrame:
    """Left join ``columns`` from a table with one row per receipt; unmatched rows get nulls.

    The table grows with the corpus, so the join has no broadcast hint.
    """
    joined = df.join(
        receipts.select(*RECEIPT_JOIN_KEYS, *columns), RECEIPT_JOIN_KEYS, "left"
    )
    return joined.select(*df.columns, *columns)


def filter_by_receipts(df: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose receipt is in ``receipts``, which is scanned twice.

    The receipts' ``split`` and ``idx`` ranges are also applied as a filter to enable file skipping.
    """
    bitmap = _build_bitmap(receipts)
    size_bytes, _, range_filter = _get_bitmap_stats(bitmap)
    if size_bytes <= get_broadcast_limit(df.sparkSession):
        bitmap = broadcast(bitmap)
    return df.where(range_filter).join(bitmap, _is_in_bitmap(), "left_semi")


def filter_by_receipts_in_chunks(
    df: DataFrame, receipts: DataFrame
) -> Iterator[DataFrame]:
    """Yield :func:`filter_by_receipts` in chunks, for data too large to shuffle, such as images.

    Each chunk is an ``idx`` range whose bitmap is at most about half the broadcast limit. Yields
    one chunk if the whole bitmap is within the limit, and none if ``receipts`` is empty.
    """
    bitmap = checkpoint_dataframe(_build_bitmap(receipts))
    limit = get_broadcast_limit(df.sparkSession)
    size_bytes, num_blocks, range_filter = _get_bitmap_stats(bitmap)
    if not num_blocks:
        return
    boundaries = []
    if size_bytes > limit:
        num_chunks = min(num_blocks, -(-2 * size_bytes // max(limit, 1)))
        quantiles = [(i + 0.5) / num_chunks for i in range(num_chunks)]
        boundaries = bitmap.agg(
            percentile_approx("set_block", quantiles, 100 * num_chunks)
        ).first()[0][1:]
    for start, end in pairwise([-(2**63), *sorted(set(boundaries)), 2**63]):
        chunk_bitmap = broadcast(bitmap.where(col("set_block").between(start, end - 1)))
        chunk = df.where(range_filter & col("idx").between(start, end - 1))
        yield chunk.join(chunk_bitmap, _is_in_bitmap(), "left_semi")


def _build_bitmap(receipts: DataFrame) -> DataFrame:
    """Encode receipt keys as a bitmap. Indices are consecutive, so 64 receipts fit in one row."""
    bit = call_function("shiftleft", lit(1).cast("bigint"), _bit_offset())
    return receipts.groupBy(
        col("split").alias("set_split"), _block_start().alias("set_block")
    ).agg(bit_or(bit).alias("set_bits"))


def _get_bitmap_stats(bitmap: DataFrame) -> tuple[int, int, Column]:
    """Return a bitmap's size in bytes, its row count and a range filter covering its receipts."""
    min_max_aggs = (
        agg_fn(name) for name in ("set_split", "set_block") for agg_fn in (F.min, F.max)
    )
    stats = bitmap.agg(total_bytes(bitmap), count("*"), *min_max_aggs)
    size_bytes, num_blocks, *split_bounds, min_block, max_block = stats.first()
    if max_block is None:
        return size_bytes, 0, lit(False)
    idx_in_range = col("idx").between(min_block, max_block + _RECEIPTS_PER_BLOCK - 1)
    return size_bytes, num_blocks, col("split").between(*split_bounds) & idx_in_range


def _is_in_bitmap() -> Column:
    return (
        (col("split") == col("set_split"))
        & (_block_start() == col("set_block"))
        & (getbit("set_bits", _bit_offset()) == 1)
    )


def _bit_offset() -> Column:
    return pmod("idx", _RECEIPTS_PER_BLOCK).cast("int")


def _block_start() -> Column:
    return col("idx") - _bit_offset()


def look_up(
    df: DataFrame,
    key: Column,
    lookup_table: DataFrame,
    output_col: str,
    *,
    is_small: bool,
    salt_by: Sequence[str],
) -> DataFrame:
    """Add ``output_col`` by looking up ``key`` in a key-value table with unique keys.

    The caller sets ``is_small`` to broadcast a table that is within :func:`get_broadcast_limit`.
    Otherwise the join is salted: ``salt_by`` columns spread each key over ``NUM_SALTS`` buckets.
    """
    entries = lookup_table.toDF("entry_key", output_col)
    join_condition = key == col("entry_key")
    if is_small:
        entries = broadcast(entries)
    else:
        entries = entries.withColumn("entry_salt", explode(lit(list(range(NUM_SALTS)))))
        join_condition &= pmod(F.hash(*salt_by), NUM_SALTS) == col("entry_salt")
    return df.join(entries, join_condition, "left").drop("entry_key", "entry_salt")
