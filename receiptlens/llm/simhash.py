"""Near-duplicate detection using SimHash fingerprints and a self-join of their binary trie."""

from collections.abc import Iterator
from functools import partial
from itertools import batched, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_and,
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    count,
    explode,
    lit,
    shiftleft,
)

from receiptlens.llm.batches import changes, columns, split_batches, rebatch_by_key
from receiptlens.llm.components import connected_components
from receiptlens.llm.frames import select_document_bytes, salted_join, union
from receiptlens.scratch import materialize_as_parquet

SEED = 42

# A subtrie contains the fingerprints for which ``fingerprint & mask == prefix``.
_SUBTRIE_KEY = ["mask", "prefix"]
_PAIRS_PER_BATCH = 50_000
_SHINGLES_PER_BATCH = 65_535


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    max_leaves: int = 2048,
) -> DataFrame:
    """Group ``docs`` (``doc_id``, ``text``) by Hamming distance between SimHash fingerprints.

    Text is ASCII-lowercased and split on ASCII whitespace, and each shingle of ``shingle_words``
    words is hashed with XXH64. A shorter text forms a single shingle. A fingerprint bit is set if
    it is set in more than half of the hashes, so ties give 0. See :func:`group_fingerprints` for
    the search algorithm and the other arguments.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (a signed 64-bit integer) and
    ``component_id``. Null or blank text gets fingerprint 0, which is matched like any other. Long
    texts are not truncated. Duplicate rows get the same result, and rows that share an id are
    linked if it is the smallest id for both fingerprints. Rows with a null id and extra columns
    are ignored. Empty input produces empty output.
    """

    def compute_fingerprints(batches):
        for batch in split_batches(batches):
            values = [
                _compute_simhash(text, shingle_words)
                for text in batch["text"].to_pylist()
            ]
            yield pa.record_batch({"doc_id": batch["doc_id"], "fingerprint": values})

    fingerprints = select_document_bytes(docs).mapInArrow(
        compute_fingerprints, "doc_id bigint, fingerprint bigint"
    )
    return group_fingerprints(
        materialize_as_parquet(fingerprints, "fingerprints"), max_distance, max_leaves
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_leaves: int
) -> DataFrame:
    """Add ``component_id``, the smallest ``doc_id`` in each row's connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Identical
    fingerprints share a leaf. The trie is partitioned into overlapping subtries of at most
    ``max_leaves`` leaves, which bounds task memory without affecting the result. Tasks self-join
    each subtrie and return a spanning forest rather than all matching pairs.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63")
    leaves = materialize_as_parquet(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "leaves"
    )
    edges = (
        union(_partition_into_subtries(leaves, max_distance, max_leaves))
        .repartition(*_SUBTRIE_KEY)
        .sortWithinPartitions(*_SUBTRIE_KEY, "fingerprint")
        .mapInArrow(
            partial(_find_spanning_edges, max_distance=max_distance),
            "high bigint, low bigint",
        )
    )
    components = leaves.join(connected_components(edges), "node", "left").select(
        "fingerprint", coalesce("component_id", "node").alias("component_id")
    )
    grouped = salted_join(fingerprints, components, ["fingerprint"], ["doc_id"])
    return grouped.select("doc_id", "fingerprint", "component_id")


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    digests = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    for digest_batch in batched(digests, _SHINGLES_PER_BATCH):
        bits = np.unpackbits(np.frombuffer(b"".join(digest_batch), np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        n_shingles += len(digest_batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _partition_into_subtries(
    leaves: DataFrame, max_distance: int, max_leaves: int
) -> Iterator[DataFrame]:
    """Yield subtries covering all leaf pairs within ``max_distance``, splitting oversized ones."""
    members = _divide(
        leaves.withColumn("varying", lit(-1).cast("bigint")), max_distance
    )
    varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    while True:
        sizes = members.groupBy(*_SUBTRIE_KEY).agg(
            count("*").alias("size"), varying_bits.alias("varying")
        )
        should_split = (col("size") > max_leaves) & (
            bit_count("varying") > max_distance
        )
        oversized = materialize_as_parquet(
            sizes.where(should_split).drop("size"), "crowded"
        )
        if oversized.isEmpty():
            yield members
            return
        flagged = materialize_as_parquet(
            salted_join(members, oversized, _SUBTRIE_KEY, ["fingerprint"]), "subtries"
        )
        yield flagged.where(col("varying").isNull()).drop("varying")
        members = _divide(
            flagged.where(col("varying").isNotNull()), max_distance
        ).distinct()


def _divide(members: DataFrame, max_distance: int) -> DataFrame:
    """Split the ``varying`` bits round-robin into ``max_distance + 1`` blocks and branch on each.

    Two leaves within the distance must match on at least one block, so they still share a subtrie.
    """
    n_blocks = max_distance + 1
    single_bits = array(
        *(shiftleft(lit(1).cast("bigint"), position) for position in range(64))
    )
    varying_bits = F.filter(
        single_bits, lambda bit: bit.bitwiseAND(col("varying")) != 0
    )

    def build_mask(block: int) -> Column:
        block_bits = F.filter("bits", lambda _, i: i % n_blocks == block)
        return aggregate(
            block_bits, bitwise_not("varying"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    masked = members.withColumn("bits", varying_bits).select(
        "fingerprint",
        "node",
        explode(array(*map(build_mask, range(n_blocks)))).alias("mask"),
    )
    return masked.withColumn("prefix", col("fingerprint").bitwiseAND(col("mask")))


def _find_spanning_edges(batches: Iterator[pa.RecordBatch], max_distance: int):
    for batch in rebatch_by_key(batches, _SUBTRIE_KEY):
        masks, prefixes, fingerprints, nodes = columns(
            batch, *_SUBTRIE_KEY, "fingerprint", "node"
        )
        node_ids, node_idx = np.unique(nodes, return_inverse=True)
        roots = np.arange(len(node_ids))
        starts = np.flatnonzero(changes(masks, prefixes))
        for left, right in _find_close_leaf_pairs(
            fingerprints.view(np.uint64), starts, max_distance
        ):
            roots = _union_sets(roots, node_idx[left], node_idx[right])
        is_non_root = node_ids[roots] != node_ids
        yield pa.record_batch(
            {"high": node_ids[is_non_root], "low": node_ids[roots[is_non_root]]}
        )


def _find_close_leaf_pairs(
    fingerprints: np.ndarray, starts: np.ndarray, max_distance: int
):
    """Traverse pairs of trie nodes and yield the indices of leaf pairs within ``max_distance``.

    Traversal starts at every sibling pair. A pair is pruned as soon as the bits that are fixed in
    both nodes differ in more than ``max_distance`` positions.
    """
    first_leaf, free_bits, first_child = _build_tries(fingerprints, starts)
    path = fingerprints[first_leaf]
    left_siblings = first_child[free_bits != 0]
    stack = [(left_siblings, left_siblings + 1)]
    while stack:
        left, right = stack.pop()
        if len(left) > _PAIRS_PER_BATCH:
            stack += zip(np.array_split(left, 2), np.array_split(right, 2))
            continue
        left_free = free_bits[left]
        right_free = free_bits[right]
        free_mask = left_free | right_free
        within_distance = (
            np.bitwise_count((path[left] ^ path[right]) & ~free_mask) <= max_distance
        )
        is_match = within_distance & (free_mask == 0)
        if is_match.any():
            yield first_leaf[left[is_match]], first_leaf[right[is_match]]
        active_idx = np.flatnonzero(within_distance & ~is_match)
        if len(active_idx):
            expand_left = left_free >= right_free
            children = first_child[np.where(expand_left, left, right)[active_idx]]
            other_nodes = np.where(expand_left, right, left)[active_idx]
            stack.append(
                (np.concatenate([children, children + 1]), np.tile(other_nodes, 2))
            )


def _build_tries(fingerprints: np.ndarray, starts: np.ndarray) -> list[np.ndarray]:
    """Build path-compressed tries over the sorted runs of ``fingerprints`` beginning at ``starts``.

    Returns three per-node arrays: the first leaf's index, a mask of the branching bit and all lower
    bits (0 for a leaf), and the first child's index. The second child is at the next index.
    """
    first = starts
    last = np.append(starts[1:], len(fingerprints)) - 1
    levels, n_nodes = [], 0
    while len(first):
        free_bits = fingerprints[first] ^ fingerprints[last]
        for shift in (1, 2, 4, 8, 16, 32):
            free_bits |= free_bits >> shift
        is_internal = free_bits != 0
        n_nodes += len(first)
        levels.append((first, free_bits, n_nodes + 2 * (np.cumsum(is_internal) - 1)))

        first = first[is_internal]
        last = last[is_internal]
        suffix_mask = free_bits[is_internal] >> 1
        left_end, right_start = first, last
        while (right_start - left_end > 1).any():
            middle = (left_end + right_start) // 2
            is_left = (fingerprints[middle] ^ fingerprints[first]) <= suffix_mask
            left_end = np.where(is_left, middle, left_end)
            right_start = np.where(is_left, right_start, middle)
        first = np.column_stack([first, right_start]).ravel()
        last = np.column_stack([left_end, last]).ravel()
    return [np.concatenate(column) for column in zip(*levels)]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge each pair's union-find sets. ``roots`` maps elements to their set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
