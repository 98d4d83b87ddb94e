"""Tests for the conversation prefix trie and tree contraction. All chat turns are synthetic."""

import math
import random

from pyspark.sql.functions import lit

from receiptlens.llm.prefix_trie import build_prefix_trie, with_terminal_digests
from receiptlens.llm.tree_contraction import contract_tree, compute_subtree_sums
from tests.helpers import assert_same_rows
from tests.llm.corpus import documents, generate_text
from tests.llm.trie_by_hand import build_trie_rows

TURNS_SCHEMA = "conv_id bigint, turn int, role string, text string"
NODES_SCHEMA = (
    "node bigint, parent bigint, depth int, is_leaf boolean, weight bigint, one int"
)


def test_subtree_sums_match_brute_force_on_random_forest(spark):
    rng = random.Random(0)
    parents = [None] * 3
    depths = [0] * 3
    for node in range(3, 1500):
        parents.append(node - 1 if rng.random() < 0.85 else rng.randrange(1, node))
        depths.append(depths[parents[-1]] + 1)
    weights = [rng.choice([None, *range(-5, 50)]) for _ in parents]
    expected = [[node, 0, 0] for node in range(len(parents))]
    for node, weight in enumerate(weights):
        while node is not None:
            expected[node][1:] = (
                expected[node][1] + (weight or 0),
                expected[node][2] + 1,
            )
            node = parents[node]
    rows = [
        (n, parents[n], depths[n], n not in parents, weight, 1)
        for n, weight in enumerate(weights)
    ]
    sums_df = compute_subtree_sums(
        documents(spark, rows, NODES_SCHEMA), ["weight", "one"]
    )
    assert_same_rows(sums_df.collect(), expected)


def test_each_contraction_round_halves_chain_length(spark):
    length = 200
    rows = [(n, n - 1 if n else None, n, n == length - 1, 0, 1) for n in range(length)]
    sizes = [
        round_df.count()
        for round_df in contract_tree(documents(spark, rows, NODES_SCHEMA), ["one"])
    ]
    assert sizes[0] == length and len(sizes) <= math.log2(length) + 1
    assert all(after <= before / 2 + 1 for before, after in zip(sizes, sizes[1:]))


def test_trie_matches_reference_on_random_conversations(spark):
    rng = random.Random(1)
    sample_turns = [
        ("user", "hi there"),
        ("bot", "hi there"),
        ("user", "a\tb\x0bc d"),
        ("bot", ""),
    ]
    conversations = {
        rng.randrange(-20_000, 20_000): rng.choices(sample_turns, k=rng.randrange(7))
        for _ in range(400)
    }
    # These two conversations are long enough for their turns to span multiple ranges.
    conversations[50_000] = rng.choices(sample_turns, k=1500)
    conversations[50_001] = conversations[50_000][:1400]
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id in conversations
        for n, turn in enumerate(conversations[conv_id])
    ]
    rng.shuffle(rows)
    ids_df = documents(
        spark, [(conv_id,) for conv_id in conversations], "conv_id bigint"
    )
    trie = build_prefix_trie(documents(spark, rows, TURNS_SCHEMA), ids_df)
    assert_same_rows(
        with_terminal_digests(trie).collect(), build_trie_rows(conversations)
    )
    assert (50_001, 50_000, 1400) in trie.endings.collect()


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, 5, "user", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "user", long_text),
        (3, 0, "user", "again"),
        (3, 0, "user", "again"),
        (4, 0, "user", "second"),
        (4, 0, "bot", "first"),
        (5, 0, "bo", "tfirst"),
        (None, 0, "user", "nobody's"),
    ]
    turns_df = documents(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["depth", "digest", "range", "words", "parent"], lit("other"))
    )
    expected = {
        1: [("", ""), ("user", long_text)],
        2: [("", ""), ("user", long_text)],
        3: [("user", "again")] * 2,
        4: [("bot", "first"), ("user", "second")],
        5: [("bo", "tfirst")],
    }
    assert_same_rows(
        with_terminal_digests(build_prefix_trie(turns_df)).collect(),
        build_trie_rows(expected),
    )


def test_handles_heavily_duplicated_conversation(spark):
    duplicates_df = spark.range(30_000).selectExpr(
        "id AS conv_id", "0 AS turn", "'' role", "'a b' text"
    )
    expected = build_trie_rows(dict.fromkeys(range(30_000), [("", "a b")]))
    assert_same_rows(
        with_terminal_digests(build_prefix_trie(duplicates_df)).collect(), expected
    )


def test_empty_turns_produce_root_only_if_conversations_exist(spark):
    turns_df = documents(spark, [], TURNS_SCHEMA)
    ids_df = documents(spark, [(4,), (4,), (None,)], "conv_id int")
    assert with_terminal_digests(build_prefix_trie(turns_df)).collect() == []
    assert with_terminal_digests(
        build_prefix_trie(turns_df, ids_df)
    ).collect() == build_trie_rows({4: []})
