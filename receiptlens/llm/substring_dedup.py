"""Substring deduplication using suffix sorting over a prefix-free parse.

Each corpus suffix is sorted by two keys: the suffix of the dictionary phrase it starts in, then the
suffix of the parse that follows. See ``prefix_free`` for the terminology.

1. Filter out text whose triggers are unique. It cannot repeat, so the result is unaffected.
2. Build a ranked dictionary and a parse from the remaining candidate passages.
3. Sort the parse suffixes by rank. Runs that tie and start in the same phrase also tie in corpus
   order, so a duplicate costs one row per phrase rather than one per byte.
4. For one run per tie group, rank the suffixes of its phrase and combine them with the parse order.
   Equal suffixes share their first trigger, so each trigger's bucket is processed independently.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from receiptlens.llm.batches import (
    changes,
    columns,
    flatten,
    has_equal_neighbour,
    split_batches,
    rebatch_by_key,
)
from receiptlens.llm.frames import select_document_bytes, salted_join, union
from receiptlens.llm.prefix_free import (
    HASHED_BYTES,
    PASSAGE_KEY,
    PASSAGE_COLUMNS,
    RUN_FIELDS,
    RUN_COLUMNS,
    RESOLVED,
    build_dictionary,
    parse_suffixes,
    trigger_bytes,
    build_trigger_runs,
)
from receiptlens.scratch import materialize_as_parquet

_RESULT_COLUMNS = (
    "doc_id bigint, kept binary, removed array<struct<start: bigint, end: bigint>>"
)
_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))

# Band widths for splitting oversized buckets by each suffix's distance from the trigger.
_BANDS = (12, 1, 1)

# Maximum number of hot triggers, and the fraction of texts sampled to detect them. The sample only
# mitigates shuffle skew and does not affect the result.
_FREQUENT_TRIGGERS = 1 << 16
_SAMPLED_SHARE = 0.01


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, max_bucket: int = 20_000
) -> DataFrame:
    """Remove all duplicate substrings of length ``min_bytes`` from ``docs`` (``doc_id``, ``text``).

    Texts are compared as UTF-8 bytes. Every occurrence is removed, within or across documents,
    including overlapping ones. Matches never cross a document boundary. Buckets with more than
    ``max_bucket`` distinct contexts are split to bound task memory, without affecting the result.

    Returns one row per input row: ``doc_id``, ``kept`` (the remaining bytes, which may be cut
    mid-character) and ``removed`` (the maximal spans, as end-exclusive byte offsets). Null text is
    treated as empty, and text shorter than ``min_bytes`` is unchanged. Duplicate rows match each
    other like any other documents. A long text needs about 30 times its size in memory. Rows with a
    null id and extra columns are ignored. Empty input produces empty output.
    """
    if min_bytes < 2 * HASHED_BYTES:
        raise ValueError(f"min_bytes must be at least {2 * HASHED_BYTES}")
    texts = select_document_bytes(docs).withColumns(
        {"version": F.hash("text"), "origin": lit(0)}
    )
    passages = materialize_as_parquet(
        _find_candidate_passages(texts, min_bytes), "passages"
    )
    runs = union(
        df.select(*RUN_FIELDS)
        for df in _find_repeated_suffixes(passages, min_bytes, max_bucket)
    )
    doc_runs = runs.withColumns(
        {"first": runs["origin"] + runs["first"], "origin": lit(0)}
    )
    texts_with_runs = texts.join(
        _group_runs_by_passage(doc_runs, "first", "count"), PASSAGE_KEY, "left"
    )
    return texts_with_runs.mapInArrow(
        partial(_remove_spans, min_bytes=min_bytes), _RESULT_COLUMNS
    )


def _group_runs_by_passage(df: DataFrame, *fields: str) -> DataFrame:
    """Collect the distinct ``runs`` of each passage for joining to its text.

    Every duplicate row joins to the full list, so the list must not grow with the duplicate count.
    """
    runs = collect_set(struct(*fields)).alias("runs")
    return df.groupBy(*PASSAGE_KEY).agg(runs).hint("shuffle_hash")


def _find_candidate_passages(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return disjoint passages covering every substring whose first trigger is not unique."""

    def extract_passages(batches):
        for batch in split_batches(batches):
            passages = [
                (row_index, start, text[start:end])
                for row_index, (text, runs) in enumerate(
                    zip(batch["text"].to_pylist(), batch["runs"])
                )
                for start, end in zip(*_merge_covered_spans(runs.values, min_bytes))
            ]
            row_indices, origins, passage_texts = map(list, zip(*passages))
            doc_keys = batch.select(["doc_id", "version"]).take(row_indices)
            passage_keys = doc_keys.append_column(
                "origin", pa.array(origins, pa.int32())
            )
            yield passage_keys.append_column("text", pa.array(passage_texts))

    runs = build_trigger_runs(texts, min_bytes, _find_hot_buckets(texts, min_bytes))
    # Resolved runs need not be co-located with the rest of their bucket, so salt them by doc_id.
    partitioned_runs = runs.repartition(
        "bucket", when(col("lead") == RESOLVED, col("doc_id"))
    )
    candidate_runs = _find_ties(
        partitioned_runs.sortWithinPartitions("bucket"), ["bucket"]
    )
    texts_with_runs = texts.join(
        _group_runs_by_passage(candidate_runs, "first", "count"), PASSAGE_KEY
    )
    return texts_with_runs.mapInArrow(
        extract_passages, f"{PASSAGE_COLUMNS}, text binary"
    )


def _find_hot_buckets(texts: DataFrame, min_bytes: int) -> list[int]:
    """Return the most frequent buckets that occur at least twice in a sample of ``texts``."""
    runs = build_trigger_runs(texts.sample(_SAMPLED_SHARE, seed=0), min_bytes)
    bucket_counts = runs.groupBy("bucket").agg(
        (F.count("*") + count_if("repeated")).alias("times")
    )
    hot_buckets = (
        bucket_counts.where("times > 1")
        .orderBy(desc("times"), "bucket")
        .limit(_FREQUENT_TRIGGERS)
    )
    return [row.bucket for row in hot_buckets.collect()]


def _find_repeated_suffixes(
    passages: DataFrame, min_bytes: int, max_bucket: int
) -> Iterator[DataFrame]:
    """Yield runs of positions whose next ``min_bytes`` bytes also occur elsewhere."""

    def compare_within_buckets(contexts: DataFrame) -> DataFrame:
        sorted_contexts = contexts.repartition("bucket").sortWithinPartitions(
            "bucket", "following"
        )
        return sorted_contexts.mapInArrow(
            partial(_compare_suffixes, min_bytes=min_bytes), RUN_COLUMNS
        )

    ranks = materialize_as_parquet(
        build_dictionary(passages, min_bytes).drop("phrase"), "dictionary"
    )
    parse_ties = _sort_and_find_ties(
        parse_suffixes(passages, ranks, min_bytes), ["following", "phrase"]
    )
    yield parse_ties.where("repeated")
    contexts = materialize_as_parquet(
        _with_context_bytes(parse_ties.where("undecided"), passages, min_bytes),
        "contexts",
    )
    for band_width in _BANDS:
        bucket_sizes = contexts.groupBy("bucket").agg(F.count("*").alias("size"))
        oversized_buckets = materialize_as_parquet(
            bucket_sizes.where(col("size") > max_bucket), "crowded"
        )
        if oversized_buckets.isEmpty():
            break
        flagged_contexts = materialize_as_parquet(
            salted_join(contexts, oversized_buckets, ["bucket"], RUN_FIELDS), "contexts"
        )
        yield compare_within_buckets(flagged_contexts.where(col("size").isNull()))
        bands = _split_into_bands(
            flagged_contexts.where(col("size").isNotNull()), band_width, min_bytes
        )
        band_ties = _sort_and_find_ties(bands, ["bucket", "lead", "bytes"])
        yield band_ties.where("repeated")
        contexts = band_ties.where("undecided").select(*contexts.columns)
    yield compare_within_buckets(contexts)


def _sort_and_find_ties(runs: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Sort ``runs`` globally by ``sort_keys`` and apply :func:`_find_ties`.

    Range partition boundaries may fall inside a bucket, so a passage that appears in most documents
    is spread across many tasks.
    """
    partitioned_runs = runs.repartitionByRange(*sort_keys, "doc_id")
    return _find_ties(
        partitioned_runs.sortWithinPartitions(*sort_keys, desc("lead")), sort_keys
    )


def _find_ties(runs: DataFrame, sort_keys: Sequence[str]) -> DataFrame:
    """Flag and return the runs that are ``repeated`` or ``undecided``.

    ``runs`` must be sorted by ``sort_keys``, which must keep each bucket contiguous. A run is
    repeated if an adjacent run has the same keys. One run per distinct key is undecided if its
    bucket may contain a different key.
    """

    def flag_ties(batches):
        for batch in filter(len, batches):
            bucket, lead, already_repeated = columns(
                batch, "bucket", "lead", "repeated"
            )
            is_new_key = changes(*columns(batch, *sort_keys))
            repeated = already_repeated | has_equal_neighbour(is_new_key)
            bucket_index = np.cumsum(changes(bucket)) - 1
            needs_comparison = (np.bincount(bucket_index, is_new_key) > 1) & (
                np.bincount(bucket_index, ~repeated) > 0
            )
            # The first and last buckets may continue in another batch.
            needs_comparison[[0, -1]] = True
            undecided = needs_comparison[bucket_index] & is_new_key & (lead != RESOLVED)
            batch = batch.drop_columns("repeated").append_column(
                "repeated", pa.array(repeated)
            )
            yield batch.append_column("undecided", pa.array(undecided)).filter(
                repeated | undecided
            )

    flag_cols = {
        "repeated": lit(None).cast("boolean"),
        "undecided": lit(None).cast("boolean"),
    }
    flagged_runs = runs.mapInArrow(
        flag_ties, runs.drop("repeated").withColumns(flag_cols).schema
    )
    detail_cols = flagged_runs.drop(*RUN_FIELDS, *flag_cols).columns
    masked_cols = {name: when(col("undecided"), col(name)) for name in detail_cols}
    return materialize_as_parquet(flagged_runs.withColumns(masked_cols), "ties")


def _with_context_bytes(
    runs: DataFrame, passages: DataFrame, min_bytes: int
) -> DataFrame:
    """Add a ``bytes`` column with the context needed to compare each run's suffixes."""

    def extract_contexts(batches):
        for batch in split_batches(batches):
            passage_indices = batch["runs"].value_parent_indices().to_numpy()
            run_batch = pa.RecordBatch.from_struct_array(batch["runs"].flatten())
            data, offsets = flatten(batch["text"])
            first, count = columns(run_batch, "first", "count")
            raw_bytes, starts = data.tobytes(), offsets[passage_indices] + first
            spans = zip(starts.tolist(), (starts + count - 1 + min_bytes).tolist())
            run_batch = run_batch.append_column(
                "bytes", pa.array([raw_bytes[start:end] for start, end in spans])
            )
            for name in PASSAGE_KEY:
                run_batch = run_batch.append_column(
                    name, batch[name].take(passage_indices)
                )
            yield run_batch

    runs_by_passage = _group_runs_by_passage(
        runs, "first", "count", "lead", "bucket", "following"
    )
    context_schema = (
        "first int, count int, lead int, bucket bigint, following binary, bytes binary"
    )
    return passages.join(runs_by_passage, PASSAGE_KEY).mapInArrow(
        extract_contexts, f"{context_schema}, {PASSAGE_COLUMNS}"
    )


def _split_into_bands(
    contexts: DataFrame, band_width: int, min_bytes: int
) -> DataFrame:
    """Split rows into bands of suffixes and re-bucket each band by the bytes its suffixes share.

    Bands inside a frequent passage then have identical contexts, while bands that extend past it
    hash to different buckets. Only the band at the passage boundary remains oversized.
    """
    lead, band_index = col("lead"), col("band")
    min_distance = lead - col("count") + 1
    band_indices = sequence(
        (min_distance / band_width).cast("int"), (lead / band_width).cast("int")
    )
    band_lead = least(lead, (band_index + 1) * band_width - 1)
    count = band_lead - greatest(min_distance, band_index * band_width) + 1

    def slice_context(distance: Column, length: Column) -> Column:
        return substring("bytes", lead - distance + 1, length)

    shared_bytes = slice_context(
        band_index * band_width, lit(min_bytes - band_width + 1)
    )
    band_bytes = slice_context(band_lead, count - 1 + min_bytes)
    return contexts.withColumn("band", explode(band_indices)).select(
        *PASSAGE_KEY,
        (col("first") + lead - band_lead).alias("first"),
        count.alias("count"),
        band_lead.alias("lead"),
        xxhash64(band_index, shared_bytes).alias("bucket"),
        "following",
        band_bytes.alias("bytes"),
        lit(False).alias("repeated"),
    )


def _compare_suffixes(batches: Iterator[pa.RecordBatch], min_bytes: int):
    """Sort the suffixes of complete buckets and yield runs of those matching an adjacent suffix."""
    for batch in rebatch_by_key(batches, ["bucket"]):
        first, count, lead = columns(batch, "first", "count", "lead")
        data, offsets = flatten(batch["bytes"])
        repeat_mask = _find_repeats_by_distance(
            data, offsets[:-1] + lead, lead - count + 1, lead, min_bytes
        )
        row_indices, edges = np.nonzero(
            np.diff(repeat_mask, axis=1, prepend=False, append=False)
        )
        row_indices, start_distance, end_distance = (
            row_indices[::2],
            edges[::2],
            edges[1::2],
        )
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_indices) for name in PASSAGE_KEY},
                "first": (
                    first[row_indices] + lead[row_indices] - end_distance + 1
                ).astype(np.int32),
                "count": (end_distance - start_distance).astype(np.int32),
            }
        )


def _find_repeats_by_distance(
    data: np.ndarray,
    trigger_offsets: np.ndarray,
    min_distance: np.ndarray,
    lead: np.ndarray,
    min_bytes: int,
) -> np.ndarray:
    """Return a mask of repeated suffixes, indexed by row and by distance before the trigger.

    Rows must be in parse order. Phrase suffixes are ranked leftward from the trigger, with one
    stable sort per additional byte. Ties therefore stay in parse order, which gives corpus order.
    Adjacent suffixes match if their phrase suffixes have the same rank and their parse suffixes
    agree on the remaining bytes.
    """
    trigger_windows = sliding_window_view(np.pad(data, (0, min_bytes)), min_bytes)[
        trigger_offsets
    ]
    mismatches = trigger_windows[1:] != trigger_windows[:-1]
    lcp_lengths = np.append(
        0, np.where(mismatches.any(axis=1), mismatches.argmax(axis=1), min_bytes)
    )

    repeat_mask = np.zeros((len(trigger_offsets), lead.max() + 1), bool)
    parse_rank = np.arange(len(trigger_offsets))
    phrase_rank = np.cumsum(lcp_lengths < trigger_bytes(min_bytes))
    for distance in range(lead.max() + 1):
        is_in_run = min_distance[parse_rank] <= distance
        suffix_rows = parse_rank[is_in_run]
        continuation_rank = np.cumsum(lcp_lengths < min_bytes - distance)[suffix_rows]
        is_repeated = has_equal_neighbour(
            changes(phrase_rank[is_in_run], continuation_rank)
        )
        repeat_mask[suffix_rows[is_repeated], distance] = True

        active_indices = np.flatnonzero(lead[parse_rank] > distance)
        prev_byte = data[trigger_offsets[parse_rank[active_indices]] - distance - 1]
        sort_order = np.argsort(prev_byte, kind="stable")
        parse_rank = parse_rank[active_indices[sort_order]]
        phrase_rank = np.cumsum(
            changes(prev_byte[sort_order], phrase_rank[active_indices[sort_order]])
        )
    return repeat_mask


def _remove_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        deduped_texts, removed_spans = [], []
        for text, runs in zip(batch["text"].to_pylist(), batch["runs"]):
            starts, ends = (
                _merge_covered_spans(runs.values, min_bytes)
                if runs.is_valid
                else ([], [])
            )
            deduped_texts.append(
                b"".join(
                    text[start:end]
                    for start, end in zip([0, *ends], [*starts, len(text)])
                )
            )
            removed_spans.append(list(zip(starts, ends)))
        result = [
            batch["doc_id"],
            pa.array(deduped_texts, pa.binary()),
            pa.array(removed_spans, _SPANS),
        ]
        yield pa.record_batch(result, ["doc_id", "kept", "removed"])


def _merge_covered_spans(
    runs: pa.StructArray, min_bytes: int
) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent spans covered by ``runs`` and return their starts and ends."""
    first, count = (field.to_numpy() for field in runs.flatten())
    sort_order = np.argsort(first)
    starts = first[sort_order]
    ends = np.maximum.accumulate(starts + count[sort_order] - 1 + min_bytes)
    has_gap = starts[1:] > ends[:-1]
    return (
        starts[np.append(True, has_gap)].tolist(),
        ends[np.append(has_gap, True)].tolist(),
    )
