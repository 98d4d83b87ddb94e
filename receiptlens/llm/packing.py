"""Bin-pack document chunks into as few training sequences as possible."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    call_function,
    col,
    collect_set,
    concat,
    lit,
    row_number,
    struct,
)

from receiptlens.llm.bin_patterns import BinPattern, plan_bins
from receiptlens.llm.frames import salt
from receiptlens.scratch import create_small_dataframe, materialize_as_parquet

_SLOT_COLUMNS = (
    "slot_length bigint, first_rank bigint, end_rank bigint, "
    "per_sequence bigint, first_sequence bigint, first_offset bigint"
)


def pack_chunks(chunks: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign a sequence and offset to each row of ``chunks`` (``doc_id``, ``piece``, ``length``).

    Chunks of equal length are interchangeable, so packing is planned on a length histogram with at
    most ``capacity`` entries, regardless of corpus size. Dominance reduction fixes the provably
    optimal bins and best fit packs the rest. Each chunk is then assigned by its rank among chunks
    of the same length. The plan is global rather than per partition.

    Returns the rows with ``sequence_id`` (from 0) and ``offset`` (contiguous from 0). Existing
    columns with these names are replaced, and all others are kept. Tied and duplicate rows each get
    their own position. Rows with a null or zero length are dropped, and a length above
    ``capacity`` raises an error. Empty input returns an empty DataFrame.
    """
    non_empty = chunks.drop("sequence_id", "offset").where(col("length") != 0)
    salted = non_empty.select(
        struct("*").alias("row"),
        col("length").cast("bigint"),
        salt(chunks, "doc_id", "piece").alias("lot"),
    )
    salted = materialize_as_parquet(salted, "pieces")
    bucket_counts = materialize_as_parquet(
        salted.groupBy("length", "lot").count(), "lengths"
    )
    histogram = dict(bucket_counts.groupBy("length").agg(F.sum("count")).collect())
    slots = create_small_dataframe(
        chunks.sparkSession, _slots(plan_bins(histogram, capacity)), _SLOT_COLUMNS
    )

    # Full-length chunks may dominate, so rank within salt buckets of each length to avoid skew.
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_starts = bucket_counts.select(
        "length", "lot", (running_count - col("count")).alias("lot_start")
    )
    bucket_window = Window.partitionBy("length", "lot").orderBy(
        "row.doc_id", "row.piece"
    )
    ranked = salted.join(bucket_starts, ["length", "lot"]).withColumn(
        "rank", col("lot_start") + row_number().over(bucket_window) - 1
    )

    join_condition = (col("length") == col("slot_length")) & col("rank").between(
        col("first_rank"), col("end_rank") - 1
    )
    rank_in_slot = col("rank") - col("first_rank")
    per_sequence = col("per_sequence")
    sequence_id = col("first_sequence") + call_function(
        "div", rank_in_slot, per_sequence
    )
    offset = col("first_offset") + rank_in_slot % per_sequence * col("length")
    # Safe to broadcast: a plan has a few patterns per length, so its size depends only on capacity.
    return ranked.join(broadcast(slots), join_condition).select(
        "row.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed chunks into rows of ``sequence_id``, ``ids`` and chunk ``offsets``.

    Rows are deduplicated, and distinct chunks at the same offset are sorted by their bytes. A chunk
    with null ``ids`` makes its sequence's ``ids`` null, since later chunks would be misaligned.
    Extra columns and rows with a null sequence id or offset are ignored. Empty input returns an
    empty DataFrame.
    """
    packed = packed.select("sequence_id", "offset", "ids").dropna(
        subset=["sequence_id", "offset"]
    )
    parts = array_sort(collect_set(struct("offset", "ids")))
    sequences = packed.groupBy("sequence_id").agg(parts.alias("parts"))
    ids = aggregate(
        "parts.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
    )
    return sequences.select(
        "sequence_id", ids.alias("ids"), col("parts.offset").alias("offsets")
    )


def _slots(patterns: list[BinPattern]) -> list[tuple[int, ...]]:
    """Build one slot per pattern and length, mapping a rank range to sequences and offsets."""
    slots = []
    next_rank = Counter()
    first_sequence = 0
    for length_counts, num_bins in patterns:
        offset = 0
        for length, per_sequence in sorted(length_counts.items(), reverse=True):
            first_rank = next_rank[length]
            next_rank[length] += per_sequence * num_bins
            slots.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += per_sequence * length
        first_sequence += num_bins
    return slots
