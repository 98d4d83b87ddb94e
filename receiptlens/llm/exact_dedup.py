"""Exact deduplication by sorting on the full document text."""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import Literal

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, desc, posexplode, sha2, substring

from receiptlens.llm.batches import split_batches
from receiptlens.llm.frames import select_document_bytes, join_summary
from receiptlens.scratch import checkpoint_dataframe

# Range partition on a prefix of this many bytes plus the digest to keep the boundary sample small.
_SPLITTER_BYTES = 48
_OUTPUT_BATCH_ROWS = 10_000
_RUN_COLUMNS = "text_sha256 string, run_id bigint, doc_ids array<bigint>, run_size bigint, open_text binary"
_RUN_SCHEMA = pa.schema(
    {
        "text_sha256": pa.string(),
        "run_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "run_size": pa.int64(),
        "open_text": pa.binary(),
    }
)


def find_exact_duplicates(
    docs: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    max_ids: int = 10_000,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) whose texts are identical after ASCII lowercasing.

    The normalised texts are range partitioned and sorted within partitions, spilling to disk as
    needed, and each text is compared in full with the previous one. The partition key ends with
    ``doc_id``, so a large duplicate group is spread over many partitions; texts at partition
    boundaries are compared again to merge such groups. A task processes a group in chunks of
    ``max_ids`` ids, which bounds memory usage without affecting the result.

    Returns one row per input row: ``doc_id``, ``keep_id`` (the group's id selected by ``keep``),
    ``group_size``, ``kept`` and ``text_sha256`` of the normalised text. Null and empty texts form
    one group. Every duplicate row counts toward ``group_size``, and exactly one row per group is
    ``kept``. Texts are never truncated. Rows with a null id and extra columns are ignored; empty
    input produces empty output.
    """
    sort_order, keep_agg = {"smallest": (asc, F.min), "largest": (desc, F.max)}[keep]
    texts = select_document_bytes(docs)
    sorted_texts = (
        texts.mapInArrow(_lower_ascii, texts.schema)
        .withColumn("text_sha256", sha2("text", 256))
        .repartitionByRange(
            substring("text", 1, _SPLITTER_BYTES), "text_sha256", "doc_id"
        )
        .sortWithinPartitions("text", sort_order("doc_id"))
    )
    runs = sorted_texts.mapInArrow(
        lambda batches: _to_record_batches(_find_duplicate_runs(batches, max_ids)),
        _RUN_COLUMNS,
    )
    runs = checkpoint_dataframe(runs)

    # Each window stays small: a text has at most one row per range partition.
    text_window = Window.partitionBy("open_text")
    merged_runs = runs.where(col("open_text").isNotNull()).select(
        "text_sha256",
        "run_id",
        keep_agg("run_id").over(text_window).alias("joined_id"),
        F.sum("run_size").over(text_window).alias("joined_size"),
    )
    runs = join_summary(
        runs.drop("open_text"), merged_runs, ["text_sha256", "run_id"], ["doc_ids"]
    )
    members = runs.select(
        posexplode("doc_ids").alias("place", "doc_id"),
        col("run_size").isNotNull().alias("starts_run"),
        coalesce("joined_id", "run_id").alias("keep_id"),
        coalesce("joined_size", "run_size").alias("group_size"),
        "text_sha256",
    )
    is_kept = (
        (col("doc_id") == col("keep_id")) & col("starts_run") & (col("place") == 0)
    )
    return members.select(
        "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "text_sha256"
    )


def _lower_ascii(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Lowercase only the ASCII letters in ``text``.

    Spark's ``lower`` also changes non-ASCII letters, and ``translate`` is many times slower.
    """
    for batch in split_batches(batches, 4 * 1024 * 1024):
        lowercased = pc.ascii_lower(batch["text"].cast(pa.binary()).view(pa.string()))
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "text": lowercased.view(pa.binary())}
        )


def _find_duplicate_runs(
    batches: Iterator[pa.RecordBatch], max_ids: int
) -> Iterator[dict]:
    """Yield runs of identical texts in a sorted partition, as rows of at most ``max_ids`` ids.

    Only the row with a run's first chunk has ``run_size``. It also has ``open_text`` if the run
    needs merging: it spans multiple rows, or is closest to one of the two partition boundaries and
    so may continue in another partition.
    """
    rows = (
        row
        for batch in split_batches(batches)
        for row in zip(
            *(batch[name].to_pylist() for name in ("text", "text_sha256", "doc_id"))
        )
    )
    boundary_runs = []
    for (text, digest), group in groupby(rows, itemgetter(0, 1)):
        id_chunks = batched(map(itemgetter(2), group), max_ids)
        first_chunk = next(id_chunks)
        run = {"text_sha256": digest, "run_id": first_chunk[0]}
        run_size = len(first_chunk)
        for chunk in id_chunks:
            run_size += len(chunk)
            yield run | {"doc_ids": chunk}
        boundary_runs.append(
            run | {"doc_ids": first_chunk, "run_size": run_size, "open_text": text}
        )
        if len(boundary_runs) > 2:
            boundary_runs.sort(
                key=lambda r: (r["open_text"][:_SPLITTER_BYTES], r["text_sha256"])
            )
            inner_run = boundary_runs.pop(1)
            yield (
                inner_run
                if inner_run["run_size"] > max_ids
                else inner_run | {"open_text": None}
            )
    yield from boundary_runs


def _to_record_batches(runs: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    buffer, num_ids = [], 0
    for run in runs:
        buffer.append(run)
        num_ids += len(run["doc_ids"])
        if num_ids >= _OUTPUT_BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(buffer, _RUN_SCHEMA)
            buffer, num_ids = [], 0
    yield pa.RecordBatch.from_pylist(buffer, _RUN_SCHEMA)
