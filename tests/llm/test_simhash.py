"""Tests for SimHash deduplication and connected components against an all-pairs reference."""

import random
import re

import numpy as np
import pytest
import xxhash

from receiptlens.llm import queries
from receiptlens.llm.components import connected_components
from receiptlens.llm.simhash import (
    _find_close_leaf_pairs,
    find_near_duplicates,
    group_fingerprints,
)
from receiptlens.scratch import create_small_dataframe
from tests.llm.corpus import collect_by_id, documents, generate_text


def fingerprint(text, shingle_size=4):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[n : n + shingle_size]).encode(), 42)
        for n in starts
    ]
    hashes = np.array(hashes, np.uint64)
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def find_connected_components(fingerprints, max_distance=4):
    labels = {}
    for root in sorted(fingerprints):
        stack = [] if root in labels else [root]
        labels.setdefault(root, root)
        while stack:
            value = fingerprints[stack.pop()]
            neighbors = [
                n
                for n in fingerprints.keys() - labels
                if (fingerprints[n] ^ value).bit_count() <= max_distance
            ]
            labels |= dict.fromkeys(neighbors, root)
            stack += neighbors
    return labels


def generate_fingerprint_cluster(rng, size, n_variable_bits, n_flips):
    center = rng.getrandbits(64)
    bits = rng.sample(range(64), n_variable_bits)
    return [
        center ^ sum(1 << bit for bit in rng.sample(bits, n_flips)) for _ in range(size)
    ]


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    fingerprints = {row["doc_id"]: fingerprint(row["text"]) for row in sample_documents}
    expected = [
        (n, f"{fingerprints[n]:016x}", label)
        for n, label in find_connected_components(fingerprints).items()
    ]
    assert len({label for *_, label in expected}) < len(set(fingerprints.values()))
    assert sorted(queries.near_duplicates(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 70_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "a\x0bB  c",
        "a b c",
        "É a b c d",
        long_text,
        long_text + " x",
    ]
    rows = [*enumerate(texts), (3, "One"), (None, "one")]
    result_df = find_near_duplicates(documents(spark, rows), shingle_words=3)
    actual = collect_by_id(result_df)
    fingerprints = {n: fingerprint(text, 3) for n, text in enumerate(texts)}
    assert result_df.count() == len(rows) - 1
    assert {n: row.fingerprint % 2**64 for n, row in actual.items()} == fingerprints
    assert [actual[n].component_id for n in fingerprints] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
    ]


def test_splitting_oversized_subtries_preserves_components(spark):
    rng = random.Random(1)
    values = (
        generate_fingerprint_cluster(rng, 400, 26, 4)
        + [rng.getrandbits(64) for _ in range(100)]
        + [7] * 200
    )
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    fingerprints_df = create_small_dataframe(
        spark, list(enumerate(signed_values)), "doc_id bigint, fingerprint bigint"
    )
    actual = collect_by_id(
        group_fingerprints(fingerprints_df, max_distance=2, max_leaves=50)
    )
    expected = find_connected_components(dict(enumerate(values)), 2)
    assert {n: row.component_id for n, row in actual.items()} == expected


@pytest.mark.parametrize("distance", [0, 1, 4, 6])
def test_trie_traversal_finds_exactly_the_pairs_within_hamming_distance(distance):
    rng = random.Random(distance)
    groups = [
        sorted(set(generate_fingerprint_cluster(rng, size, 20, 3) + [0, 1]))
        for size in (0, 5, 700)
    ]
    values = [value for group in groups for value in group]
    offsets = np.cumsum([0, *map(len, groups)])
    pair_batches = _find_close_leaf_pairs(
        np.array(values, np.uint64), offsets[:-1], distance
    )
    actual = sorted(
        tuple(sorted(pair)) for left, right in pair_batches for pair in zip(left, right)
    )
    assert actual == [
        (a, b)
        for start, end in zip(offsets, offsets[1:])
        for a in range(start, end)
        for b in range(a + 1, end)
        if (values[a] ^ values[b]).bit_count() <= distance
    ]


def test_finds_connected_components_of_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(20), 20)
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(500, leaf) for leaf in range(100, 400)]
    actual = dict(
        connected_components(
            create_small_dataframe(spark, edges, "high long, low long")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 20), 0) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
