"""Build a trie of conversation prefixes and measure the tokens saved by prefix sharing.

Each node is a distinct prefix of turns, and its members are the conversations with that prefix.
Texts are reduced to a digest and a word count on read, so they are never shuffled. Two prefixes
are considered equal if their 128-bit hashes match.
"""

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lead,
    lit,
    lpad,
    row_number,
    sha2,
    shiftright,
    size,
    sort_array,
    spark_partition_id,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from receiptlens.llm.frames import join_summary, split_on_whitespace
from receiptlens.llm.tree_contraction import compute_subtree_sums
from receiptlens.scratch import materialize_as_parquet

_TURN_ORDER = ("turn", "role", "digest")
_HASH_HALVES = ("high", "low")

# The members that end at a node are serialized in runs of at most 2 ** _RUN_BITS ids.
_RUN_BITS = 12
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie with nodes keyed by ``conv_id`` (the smallest member) and ``depth`` (0 at the root).

    ``nodes`` also has ``parent_conv_id`` (null for the root), ``n_convs`` (member count),
    ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``. The latter counts the
    words that need not be stored or processed again because several members share them.

    ``endings`` maps each conversation (``member``) to its terminal node.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the trie of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) by tree contraction.

    ``conversations`` (``conv_id``) can add conversations with no turns, which end at the root.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and then text digest.
    Duplicate rows count as separate turns. A null role or text is treated as empty, and texts are
    not truncated. Rows with a null ``conv_id`` and extra columns are ignored. With no conversations
    the trie has no root. Long conversations and hot prefixes are never collected in a single task.
    """
    visits = materialize_as_parquet(_build_node_visits(turns), "visits")
    if conversations is not None:
        empty_conv_visits = materialize_as_parquet(
            _build_empty_conversation_visits(conversations, visits), "turnless"
        )
        visits = visits.unionByName(empty_conv_visits, allowMissingColumns=True)
    nodes = materialize_as_parquet(_aggregate_nodes(visits), "nodes")

    node_metrics = nodes.withColumns(
        {
            "n_leaves": col("is_leaf").cast("int"),
            "saved_tokens": (col("n_convs") - 1) * col("words"),
        }
    )
    subtree_totals = compute_subtree_sums(node_metrics, ["n_leaves", "saved_tokens"])
    child_counts = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    # Only shared parents need a lookup: a single-member parent has the same conv_id as its child.
    shared_parents = nodes.where((col("n_convs") > 1) & ~col("is_leaf")).select(
        col("node").alias("parent"), col("conv_id").alias("parent_conv_id")
    )
    enriched_nodes = (
        join_summary(nodes, shared_parents, ["parent"], spread_by=["node"])
        .join(child_counts, "node", "left")
        .join(subtree_totals, "node")
        .select(
            "conv_id",
            "depth",
            when(col("depth") > 0, coalesce("parent_conv_id", "conv_id")).alias(
                "parent_conv_id"
            ),
            "n_convs",
            zeroifnull("n_children").alias("n_children"),
            "n_leaves",
            "saved_tokens",
        )
    )
    return PrefixTrie(enriched_nodes, _find_terminal_nodes(visits, nodes))


def with_terminal_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the members that end at each node.

    The digest covers their comma-separated decimal ids in ascending order. Runs of ids are
    serialized in parallel and streamed into the hash, so no full member list is held in memory.
    """
    node_key = ("conv_id", "depth")
    runs = trie.endings.groupBy(
        *node_key, shiftright("member", _RUN_BITS).alias("run")
    ).agg(
        array_join(sort_array(collect_list("member")).cast("array<string>"), ",").alias(
            "ids"
        )
    )
    digests = (
        runs.repartition(*node_key)
        .sortWithinPartitions(*node_key, "run")
        .mapInArrow(_digest_runs, "conv_id bigint, depth bigint, ends_sha256 string")
    )
    joined = trie.nodes.join(digests, list(node_key), "left")
    return joined.fillna({"ends_sha256": hashlib.sha256().hexdigest()})


def _range_partition_turns(turns: DataFrame) -> DataFrame:
    """Replace texts with digests and word counts, then range-partition the turns about evenly."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    digests = turns.where(col("conv_id").isNotNull()).select(
        col("conv_id").cast("bigint"),
        "turn",
        role.alias("role"),
        unhex(sha2(text, 256)).alias("digest"),
        size(split_on_whitespace(text)).alias("words"),
    )
    partitioned = materialize_as_parquet(digests, "turns").repartitionByRange(
        "conv_id", *_TURN_ORDER
    )
    return materialize_as_parquet(
        partitioned.withColumn("range", spark_partition_id()), "ranges"
    )


def _build_node_visits(turns: DataFrame) -> DataFrame:
    """Return one row per turn with its trie ``node``, the ``parent`` node and an ``is_last`` flag.

    A prefix's hash is the XOR of its turn hashes, each of which includes the depth. Depth and hash
    are thus running aggregates, which each partition computes from the earlier partitions' totals.
    """
    partitioned = _range_partition_turns(turns)
    segment_key = ["conv_id", "range"]
    segment_window = Window.partitionBy(*segment_key).orderBy(*_TURN_ORDER)
    conv_window = Window.partitionBy("conv_id").orderBy("range")
    preceding_window = conv_window.rowsBetween(Window.unboundedPreceding, -1)

    # Only a partition's first and last conversations can span partitions, so broadcasts stay small.
    bounds = partitioned.groupBy("range").agg(
        array(F.min("conv_id"), F.max("conv_id")).alias("ends")
    )
    boundary_convs = bounds.select("range", explode("ends").alias("conv_id"))
    segment_sizes = (
        partitioned.join(broadcast(boundary_convs), segment_key, "left_semi")
        .groupBy(*segment_key)
        .count()
    )
    offsets = segment_sizes.select(
        *segment_key,
        zeroifnull(F.sum("count").over(preceding_window)).alias("offset"),
        lead("range").over(conv_window).alias("next_range"),
    )
    offsets = broadcast(materialize_as_parquet(offsets, "offsets"))

    def hash_turns(join_type: str) -> DataFrame:
        depth = zeroifnull("offset") + row_number().over(segment_window)
        hashes = {
            half: xxhash64(lit(half), "depth", "role", "digest")
            for half in _HASH_HALVES
        }
        return (
            partitioned.join(offsets, segment_key, join_type)
            .withColumn("depth", depth)
            .withColumns(hashes)
        )

    segment_hashes = (
        hash_turns("inner")
        .groupBy(*segment_key)
        .agg(*(bit_xor(half).alias(half) for half in _HASH_HALVES))
    )
    preceding_hashes = segment_hashes.select(
        *segment_key,
        *(
            bit_xor(half).over(preceding_window).alias(f"{half}_in")
            for half in _HASH_HALVES
        ),
    )
    depth_window = Window.partitionBy(*segment_key).orderBy("depth")
    running_window = depth_window.rowsBetween(Window.unboundedPreceding, 0)
    prefixes = (
        hash_turns("left")
        .join(broadcast(preceding_hashes), segment_key, "left")
        .withColumns(
            {
                f"{half}_out": bit_xor(half)
                .over(running_window)
                .bitwiseXOR(zeroifnull(f"{half}_in"))
                for half in _HASH_HALVES
            }
            | {
                "is_last": lead("depth").over(depth_window).isNull()
                & col("next_range").isNull()
            }
        )
    )
    return prefixes.select(
        "conv_id",
        "depth",
        _build_node_key(*(col(f"{half}_out") for half in _HASH_HALVES)).alias("node"),
        _build_node_key(
            *(col(f"{half}_out").bitwiseXOR(col(half)) for half in _HASH_HALVES)
        ).alias("parent"),
        "words",
        "is_last",
    )


def _build_node_key(*halves: Column) -> Column:
    return unhex(concat(*(lpad(F.hex(half), 16, "0") for half in halves)))


def _build_root_visits(conversations: DataFrame, is_last: bool) -> DataFrame:
    return conversations.select(
        "conv_id",
        lit(0).cast("bigint").alias("depth"),
        lit(bytes(16)).alias("node"),
        lit(is_last).alias("is_last"),
    )


def _build_empty_conversation_visits(
    conversations: DataFrame, visits: DataFrame
) -> DataFrame:
    conv_ids = conversations.select(col("conv_id").cast("bigint")).dropna().distinct()
    return _build_root_visits(
        conv_ids.join(visits.where("is_last"), "conv_id", "left_anti"), is_last=True
    )


def _aggregate_nodes(visits: DataFrame) -> DataFrame:
    root_visits = _build_root_visits(visits.where(col("depth") == 1), is_last=False)
    return (
        visits.unionByName(root_visits, allowMissingColumns=True)
        .groupBy("node", "parent", "depth", "words")
        .agg(
            F.min("conv_id").alias("conv_id"),
            count("*").alias("n_convs"),
            bool_and("is_last").alias("is_leaf"),
            bool_or("is_last").alias("is_end"),
        )
    )


def _find_terminal_nodes(visits: DataFrame, nodes: DataFrame) -> DataFrame:
    last_visits = visits.where("is_last").select(
        col("conv_id").alias("member"), "node", "depth"
    )
    shared_terminals = nodes.where((col("n_convs") > 1) & col("is_end")).select(
        "node", "conv_id"
    )
    joined = join_summary(last_visits, shared_terminals, ["node"], spread_by=["member"])
    return joined.select(
        "member", coalesce("conv_id", "member").alias("conv_id"), "depth"
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def generate_digests() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (conv_id, depth), runs in groupby(
            rows, lambda row: (row["conv_id"], row["depth"])
        ):
            digest = hashlib.sha256(next(runs)["ids"].encode())
            for run in runs:
                digest.update(f",{run['ids']}".encode())
            yield {
                "conv_id": conv_id,
                "depth": depth,
                "ends_sha256": digest.hexdigest(),
            }

    for rows in batched(generate_digests(), _DIGESTS_PER_BATCH):
        yield pa.RecordBatch.from_pylist(list(rows))
