"""Tests for tokenization, bin packing and sequence assembly."""

import os
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from receiptlens.llm import queries
from receiptlens.llm.bin_patterns import (
    best_fit_decreasing,
    plan_bins,
    reduce_by_dominance,
)
from receiptlens.llm.packing import assemble_sequences, pack_chunks
from receiptlens.llm.token_ids import tokenize_and_chunk
from tests.llm.corpus import documents, generate_text


def get_tokenizer_path(filename="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def encode_texts(texts, tokenizer_path):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        texts, add_special_tokens=False
    )
    return [[*encoding.ids, 0] for encoding in encodings]


def unpack_token_ids(token_bytes):
    return np.frombuffer(token_bytes, "<u4").tolist()


def build_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sum(chunk.length for chunk in sequences[row.sequence_id])
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


def compute_min_bins(items, capacity):
    @cache
    def search(item_index, loads):
        if item_index == len(items):
            return len(loads)
        candidates = (
            tuple(sorted([*loads[:n], load + items[item_index], *loads[n + 1 :]]))
            for n, load in enumerate([*loads, 0])
            if load + items[item_index] <= capacity
        )
        return min(search(item_index + 1, candidate) for candidate in candidates)

    return search(0, ())


def count_item_lengths(patterns):
    return Counter(
        length
        for pattern in patterns
        for length in [*pattern.contents.elements()] * pattern.bins
    )


def test_query_packs_all_tokens_with_minimal_padding(
    spark, sample_dir, sample_documents
):
    packed_rows = queries.packed_documents(spark, sample_dir).collect()
    expected = []
    texts = [row["text"] for row in sample_documents]
    for row, token_ids in zip(
        sample_documents, encode_texts(texts, get_tokenizer_path())
    ):
        for chunk_index, end in enumerate(sorted(range(len(token_ids), 0, -2048))):
            start = max(end - 2048, 0)
            checksum = zlib.crc32(np.array(token_ids[start:end], "<u4").tobytes())
            expected.append((row["doc_id"], chunk_index, start, end - start, checksum))
    assert sorted(row[:5] for row in packed_rows) == sorted(expected)
    assert (
        len(build_sequences(packed_rows, 2048))
        <= 1.005 * sum(row.length for row in packed_rows) / 2048 + 1
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(0)
    parts = [" ", " ", "  ", "\n", "\t", " ", " ", "\x1c", "\x85", "a", "it", "'s", "'"]
    parts += ["é", "ж", "12", "日本", "😀", ".", "<", "<|endoftext|>", "\0", "é", "×"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(1500)]
    texts += [
        "a" * 5000,
        " " * 300,
        " ".join(f"a{chr(n)}1 {chr(n)}" for n in range(0x600)),
    ]
    chunks_df = tokenize_and_chunk(
        documents(spark, texts), 10**6, tokenizer_file=get_tokenizer_path(name)
    )
    actual = [unpack_token_ids(row.ids) for row in sorted(chunks_df.collect())]
    assert actual == encode_texts(texts, get_tokenizer_path(name))


def test_round_trips_edge_case_rows(spark):
    texts = [None, "", " a" * 7, " a" * 8, " a" * 15, generate_text(0, 3000)]
    rows = [*enumerate(texts), (6, "twice"), (6, "twice"), (None, "no id")]
    packed_df = pack_chunks(
        tokenize_and_chunk(documents(spark, rows), capacity=8), capacity=8
    )
    chunks = sorted(packed_df.collect())
    lengths = [
        [row.length for row in chunks if row.doc_id == n]
        for n in (0, 1, 2, 3, 4, 6, None)
    ]
    assert lengths == [[1], [1], [8], [1, 8], [8, 8], [3, 3], []]

    sequences = {
        row.sequence_id: unpack_token_ids(row.ids)
        for row in assemble_sequences(packed_df).collect()
    }
    assert sequences.keys() == build_sequences(chunks, 8).keys()
    chunk_tokens = [
        sequences[row.sequence_id][row.offset :][: row.length]
        for row in chunks
        if row.doc_id == 5
    ]
    assert [sum(chunk_tokens, [])] == encode_texts([texts[5]], get_tokenizer_path())


def test_preserves_extra_columns_and_drops_empty_chunks(spark):
    rows = [(1, 0, 3), (2, 0, None), (3, 0, 0), (None, None, 2)]
    packed_rows = pack_chunks(
        documents(spark, rows, "doc_id long, piece int, length int"), 5
    ).collect()
    assert {
        (row.doc_id, row.sequence_id, row.offset, row.kept) for row in packed_rows
    } == {
        (1, 0, 0, "other"),
        (None, 0, 3, "other"),
    }


def test_assemble_sequences_handles_edge_case_rows(spark):
    schema = "sequence_id long, offset long, ids binary"
    rows = [
        (1, 1, b"bbbb"),
        (1, 0, b"aaaa"),
        (2, 0, None),
        (2, 1, b"cccc"),
        (3, 0, b""),
    ]
    rows += [(4, 0, b"eeee"), (4, 0, b"dddd"), (None, 0, b"ffff"), (1, None, b"gggg")]
    sequences_df = assemble_sequences(documents(spark, rows * 5, schema).repartition(3))
    assert {row.sequence_id: row[1:] for row in sequences_df.collect()} == {
        1: (b"aaaabbbb", [0, 1]),
        2: (None, [0, 1]),
        3: (b"", [0]),
        4: (b"ddddeeee", [0, 0]),
    }
    assert assemble_sequences(documents(spark, [], schema)).collect() == []


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(3, 24), max_size=10))
def test_dominance_reduction_preserves_optimal_bin_count(items):
    fixed_patterns, remaining = reduce_by_dominance(Counter(items), 30)
    assert count_item_lengths(fixed_patterns) + remaining == Counter(items)
    fixed_bins = sum(pattern.bins for pattern in fixed_patterns)
    assert fixed_bins + compute_min_bins(
        [*remaining.elements()], 30
    ) == compute_min_bins(items, 30)


@given(st.lists(st.integers(1, 30), max_size=80))
def test_best_fit_on_counts_matches_best_fit_on_items(items):
    loads = []
    for item in sorted(items, reverse=True):
        best_load = max((load for load in loads if load + item <= 30), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + item)
    patterns = best_fit_decreasing(Counter(items), 30)
    assert count_item_lengths(patterns) == Counter(items)
    planned_loads = [
        sum(pattern.contents.elements())
        for pattern in patterns
        for _ in range(pattern.bins)
    ]
    assert sorted(planned_loads) == sorted(loads)


def test_dominance_reduction_fixes_single_items_pairs_and_triples():
    fixed_patterns, remaining = reduce_by_dominance(
        {100: 10**9, 70: 2, 30: 2, 50: 1, 26: 1, 22: 1}, 100
    )
    assert not remaining
    assert [
        (sorted(pattern.contents.elements()), pattern.bins)
        for pattern in fixed_patterns
    ] == [
        ([100], 10**9),
        ([30, 70], 2),
        ([22, 26, 50], 1),
    ]


def test_rejects_chunk_exceeding_capacity():
    with pytest.raises(ValueError, match="between 1 and 8"):
        plan_bins({9: 1}, 8)


def test_handles_empty_input(spark):
    assert queries.build_packing_plan(documents(spark, [])).collect() == []
