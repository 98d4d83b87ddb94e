"""Remove documents by id, avoiding a shuffle of their texts where possible."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    getbit,
    lit,
    percentile_approx,
    pmod,
    size,
    spark_partition_id,
    try_divide,
)

from receiptlens.joins import get_broadcast_limit, fits_broadcast, total_bytes
from receiptlens.llm.frames import union
from receiptlens.scratch import materialize_as_parquet

# Reading the texts more often than this costs more than shuffling them once.
MAX_READS = 3

_IDS_PER_BLOCK = 64


def exclude_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the ``docs`` whose ``doc_id`` is not in ``ids``. Neither side may have a null id.

    The ids are packed into a bitmap, which is broadcast whole if it fits the broadcast limit. By
    default that covers 179 million consecutive ids, regardless of how many are excluded. A larger
    bitmap is broadcast one id range at a time, each in a separate job that skips files outside the
    range. If there are many ranges and the files overlap them, a shuffle join is used instead.
    """
    bit = call_function("shiftleft", lit(1).cast("bigint"), _place())
    bitmap = materialize_as_parquet(
        ids.groupBy(_block_start().alias("block")).agg(bit_or(bit).alias("bits")), "ids"
    )
    size_bytes, num_blocks = bitmap.agg(total_bytes(bitmap), count("*")).first()
    broadcast_limit = get_broadcast_limit(docs.sparkSession)
    if size_bytes <= broadcast_limit:
        return _anti_join_bitmap(docs, broadcast(bitmap))
    num_ranges = -(-2 * size_bytes // max(broadcast_limit, 1))
    if not 0 < num_ranges <= num_blocks:
        return _anti_join_bitmap(docs, bitmap)
    split_points = _find_split_points(bitmap, num_ranges)
    if _estimate_read_amplification(docs, split_points) > MAX_READS:
        return _anti_join_bitmap(docs, bitmap)
    ranges = pairwise(sorted({-(2**63), *split_points, 2**63}))
    return union(
        _anti_join_range(docs, bitmap, start, end - 1) for start, end in ranges
    )


def _find_split_points(bitmap: DataFrame, num_ranges: int) -> list[int]:
    """Return the block-aligned ids that split the bitmap into ranges of roughly equal size."""
    percentages = [(i + 0.5) / num_ranges for i in range(num_ranges)]
    percentiles = bitmap.agg(
        percentile_approx("block", percentages, 100 * num_ranges)
    ).first()[0]
    # Percentiles are computed as doubles, so rounding can move a very large id off a block boundary.
    return sorted({point - point % _IDS_PER_BLOCK for point in percentiles[1:]})


def _anti_join_range(
    docs: DataFrame, bitmap: DataFrame, min_id: int, max_id: int
) -> DataFrame:
    """Anti-join one id range and materialize it, so only one bitmap slice is needed at a time."""
    bitmap_slice = bitmap.where(col("block").between(min_id, max_id))
    if fits_broadcast(bitmap_slice):
        bitmap_slice = broadcast(bitmap_slice)
    return materialize_as_parquet(
        _anti_join_bitmap(
            docs.where(col("doc_id").between(min_id, max_id)), bitmap_slice
        ),
        "kept",
    )


def _estimate_read_amplification(docs: DataFrame, split_points: list[int]) -> float:
    """Estimate the average reads per row if each range scans the partitions that overlap it."""
    stats = docs.groupBy(spark_partition_id()).agg(
        F.min("doc_id").alias("low"),
        F.max("doc_id").alias("high"),
        count("*").alias("rows"),
    )
    extra_reads = size(
        F.filter(
            lit(split_points), lambda point: (stats.low < point) & (point <= stats.high)
        )
    )
    return (
        stats.agg(
            try_divide(F.sum(stats.rows * (1 + extra_reads)), F.sum("rows"))
        ).first()[0]
        or 0
    )


def _anti_join_bitmap(docs: DataFrame, bitmap: DataFrame) -> DataFrame:
    is_set = (_block_start() == bitmap["block"]) & (
        getbit(bitmap["bits"], _place()) == 1
    )
    return docs.join(bitmap, is_set, "left_anti")


def _place() -> Column:
    return pmod("doc_id", _IDS_PER_BLOCK).cast("int")


def _block_start() -> Column:
    return col("doc_id") - _place()
