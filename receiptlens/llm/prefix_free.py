"""Prefix-free parsing (Boucher et al., 2019): encode texts as sequences of dictionary ranks.

A rolling hash selects some substrings as *triggers*. A *phrase* extends from the start of one
trigger to the end of the next, or from or to a text boundary. No phrase suffix longer than a
trigger is a proper prefix of another such suffix, except at the end of a text. The *dictionary*
contains the distinct phrases, ranked in byte order, and the *parse* of a text lists the ranks of
its phrases. Suffixes of the parse therefore sort in the same order as the text they encode.

Only the first ``min_bytes`` of a suffix are compared, and triggers are chosen so that these bytes
always contain one. A *run* is a row for all suffixes that share their first trigger occurrence:

``doc_id``, ``version``, ``origin``
    The document id, a checksum that distinguishes texts with the same id, and the offset of the
    parsed passage within the document.
``first``, ``count``
    The suffixes start at ``count`` consecutive passage offsets, beginning with ``first``.
``lead``
    The byte offset of the trigger relative to ``first``.
``bucket``
    A 64-bit hash of the trigger.
``repeated``
    Whether the run is already known to have a duplicate.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    collect_set,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from receiptlens.llm.batches import (
    changes,
    flatten,
    has_equal_neighbour,
    hash_spans,
    sliding_uint64,
    mix_hash64,
    split_batches,
)
from receiptlens.llm.frames import salted_join
from receiptlens.scratch import materialize_as_parquet

PASSAGE_KEY = ["doc_id", "version", "origin"]
PASSAGE_COLUMNS = "doc_id bigint, version int, origin int"
RUN_FIELDS = [*PASSAGE_KEY, "first", "count"]
RUN_COLUMNS = f"{PASSAGE_COLUMNS}, first int, count int"

HASHED_BYTES = 8

# Sentinel ``lead`` for adjacent runs that were merged because each is a known duplicate.
RESOLVED = -1

_TRIGGER_COLUMNS = f"{RUN_COLUMNS}, lead int, bucket bigint, repeated boolean"


def trigger_bytes(min_bytes: int) -> int:
    """Return the largest trigger size for which any ``min_bytes`` window has a full trigger."""
    return (min_bytes + HASHED_BYTES + 1) // 2


def find_triggers(data: np.ndarray, window_size: int) -> np.ndarray:
    """Return the offsets of the rolling-hash windows whose minimum is their first or last hash.

    As with the usual ``hash % n == 0`` rule, selection depends only on the substring. Unlike that
    rule, it guarantees a trigger in any ``window_size - 1`` consecutive positions (Edgar, 2021).
    """
    hashes = (mix_hash64(sliding_uint64(data)) >> 32).astype(np.uint32)
    minima, covered = hashes, 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return np.flatnonzero(
        (minima == hashes[: len(minima)]) | (minima == hashes[window_size - 1 :])
    )


def build_trigger_runs(
    passages: DataFrame, min_bytes: int, shared_buckets: Sequence[int] = ()
) -> DataFrame:
    """Build the runs of all ``passages``, treating runs with the same ``bucket`` as equal.

    ``shared_buckets`` lists buckets known to occur at least twice. All their runs are resolved.
    """
    shared_buckets = np.sort(np.array(shared_buckets, np.int64))

    def generate_runs(batches):
        for batch in split_batches(batches):
            triggers = _BatchTriggers(batch, min_bytes)
            known = shared_buckets.searchsorted(
                triggers.buckets
            ) < shared_buckets.searchsorted(triggers.buckets, "right")
            yield from (
                runs for runs, _ in triggers.runs(triggers.buckets, known=known)
            )

    return passages.mapInArrow(generate_runs, _TRIGGER_COLUMNS)


def build_dictionary(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each distinct ``phrase`` with its 128-bit hash (``name``) and byte-order ``rank``."""
    phrases = _extract_phrases(passages, min_bytes).select("phrase", "name").distinct()
    return phrases.orderBy("phrase").withColumn("rank", monotonically_increasing_id())


def parse_suffixes(
    passages: DataFrame, dictionary: DataFrame, min_bytes: int
) -> DataFrame:
    """Return the runs of all ``passages``, encoded as ``dictionary`` ranks.

    ``phrase`` is the rank of the phrase in which a run's suffixes start. ``following`` contains
    enough subsequent ranks to cover ``min_bytes``, each as eight big-endian bytes. If two runs
    match on both columns, their corresponding suffixes are equal.
    """
    passage_phrases = materialize_as_parquet(
        _extract_phrases(passages, min_bytes).drop("phrase"), "phrases"
    )
    ranked = salted_join(
        passage_phrases, dictionary.select("name", "rank"), ["name"], PASSAGE_KEY
    )
    entries = sort_array(collect_set(struct("place", "rank")))
    ranks = ranked.groupBy(*PASSAGE_KEY).agg(entries["rank"].alias("ranks"))
    return passages.join(ranks.hint("shuffle_hash"), PASSAGE_KEY).mapInArrow(
        partial(_build_suffix_runs, min_bytes=min_bytes),
        f"{_TRIGGER_COLUMNS}, phrase bigint, following binary",
    )


class _BatchTriggers:
    """Trigger positions for a batch of texts, as offsets into the concatenated texts."""

    def __init__(self, batch: pa.RecordBatch, min_bytes: int):
        self.batch = batch
        self.min_bytes = min_bytes
        self.size = trigger_bytes(min_bytes)
        self.data, self.bounds = flatten(batch["text"])
        offsets = find_triggers(self.data, self.size - HASHED_BYTES + 1)
        text_idx = np.searchsorted(self.bounds, offsets, "right") - 1
        in_bounds = offsets + self.size <= self.bounds[text_idx + 1]
        self.trigger = offsets[in_bounds]
        self.text = text_idx[in_bounds]

    @cached_property
    def buckets(self) -> np.ndarray:
        return hash_spans(self.data, self.trigger, self.trigger + self.size).view(
            np.int64
        )

    def phrases(self) -> tuple[list[tuple[int, bytes]], list[int]]:
        """Return each text's distinct phrases in first-seen order, and each occurrence's index."""
        text_idx = np.arange(len(self.batch))
        before, after = (
            np.searchsorted(self.text, text_idx, side) for side in ("left", "right")
        )
        phrase_text_idx = np.insert(self.text, before, text_idx).tolist()
        starts = np.insert(self.trigger, before, self.bounds[:-1]).tolist()
        ends = np.insert(self.trigger + self.size, after, self.bounds[1:]).tolist()
        raw, seen = self.data.tobytes(), {}
        spans = zip(phrase_text_idx, starts, ends)
        phrase_idx = [
            seen.setdefault((i, raw[start:end]), len(seen)) for i, start, end in spans
        ]
        return list(seen), phrase_idx

    def runs(
        self, *keys: np.ndarray, known: np.ndarray | None = None
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Yield a batch of runs with their trigger indices, or nothing if there are no runs.

        ``keys`` are per-trigger arrays that define run equality. Adjacent runs that each duplicate
        an earlier run, or are ``known`` to repeat, are merged, so periodic text yields few rows.
        """
        first = np.maximum(np.append(0, self.trigger + 1)[:-1], self.bounds[self.text])
        last = np.minimum(self.trigger, self.bounds[self.text + 1] - self.min_bytes)
        valid_idx = np.flatnonzero(first <= last)
        if not len(valid_idx):
            return
        order = np.lexsort([key[valid_idx] for key in keys])
        is_new, is_repeated = np.empty((2, len(valid_idx)), bool)
        is_new[order] = changes(*(key[valid_idx[order]] for key in keys))
        is_repeated[order] = has_equal_neighbour(is_new[order])
        if known is not None:
            is_new = is_new & ~known[valid_idx]
            is_repeated = is_repeated | known[valid_idx]
        run_starts = np.flatnonzero(is_new | changes(is_new, self.text[valid_idx]))
        trigger_idx = valid_idx[run_starts]
        text_idx = self.text[trigger_idx]
        lead = (self.trigger - first)[trigger_idx]
        runs = {name: self.batch[name].take(text_idx) for name in PASSAGE_KEY} | {
            "first": (first[trigger_idx] - self.bounds[text_idx]).astype(np.int32),
            "count": np.add.reduceat((last - first + 1)[valid_idx], run_starts).astype(
                np.int32
            ),
            "lead": np.where(is_new[run_starts], lead, RESOLVED).astype(np.int32),
            "bucket": self.buckets[trigger_idx],
            "repeated": is_repeated[run_starts],
        }
        yield pa.record_batch(runs), trigger_idx


def _extract_phrases(passages: DataFrame, min_bytes: int) -> DataFrame:
    """Extract each passage's distinct phrases, indexed by ``place`` in first-seen order."""

    def generate_phrases(batches):
        for batch in split_batches(batches):
            text_idx, phrases = zip(*_BatchTriggers(batch, min_bytes).phrases()[0])
            text_idx = np.array(text_idx)
            columns = {name: batch[name].take(text_idx) for name in PASSAGE_KEY} | {
                "place": (
                    np.arange(len(text_idx)) - np.searchsorted(text_idx, text_idx)
                ).astype(np.int32),
                "name": pa.array(map(xxhash.xxh3_128_digest, phrases), pa.binary()),
                "phrase": pa.array(phrases, pa.binary()),
            }
            yield pa.record_batch(columns)

    return passages.mapInArrow(
        generate_phrases, f"{PASSAGE_COLUMNS}, place int, name binary, phrase binary"
    )


def _build_suffix_runs(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        triggers = _BatchTriggers(batch, min_bytes)
        parse = batch["ranks"].flatten().to_numpy()[triggers.phrases()[1]]
        # Each text has one more phrase than it has triggers, so offset by the text index.
        starts = np.arange(len(triggers.trigger)) + triggers.text
        ends = (
            np.searchsorted(
                triggers.trigger, triggers.trigger + min_bytes - triggers.size
            )
            + triggers.text
            + 1
        )
        raw = parse.astype(">i8").tobytes()
        for runs, trigger_idx in triggers.runs(
            *_compute_slice_keys(parse, starts, ends)
        ):
            spans = zip((starts[trigger_idx] + 1).tolist(), ends[trigger_idx].tolist())
            following = pa.array([raw[8 * start : 8 * end] for start, end in spans])
            runs = runs.append_column("phrase", pa.array(parse[starts[trigger_idx]]))
            yield runs.append_column("following", following)


def _compute_slice_keys(
    parse: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a collision-free three-integer key for each parse slice using prefix doubling."""
    keys, size = np.tile(ends - starts, (3, 1)), 1
    ranks = np.unique(parse, return_inverse=True)[1]
    while (is_long := keys[0] >= size).any():
        keys[1:, is_long] = ranks[starts[is_long]], ranks[ends[is_long] - size]
        ranks = np.unique(
            ranks[:-size] * len(parse) + ranks[size:], return_inverse=True
        )[1]
        size *= 2
    return keys
