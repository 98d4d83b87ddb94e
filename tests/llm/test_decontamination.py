"""Tests for benchmark decontamination."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from receiptlens.llm import latent, queries
from receiptlens.llm.decontamination import (
    SearchSettings,
    longest_common_subsequence,
    find_contamination,
)
from receiptlens.llm.words import Words
from tests.helpers import read_rows
from tests.llm.corpus import collect_by_id, documents, generate_text

ITEMS_SCHEMA = "item_id bigint, text string"


def normalize_text(text):
    return f" {' '.join(re.findall(r'[^\W_]+', text.lower()))} "


def test_query_is_consistent_with_brute_force(spark, sample_dir, sample_documents):
    items = [
        normalize_text(item["text"]) for item in read_rows(sample_dir, "benchmark")
    ]
    ngrams = {
        " ".join(tokens[i : i + 6])
        for tokens in map(str.split, items)
        for i in range(len(tokens) - 5)
    }
    results = collect_by_id(queries.benchmark_contamination(spark, sample_dir))
    assert len(results) == len(sample_documents) and any(
        row.contaminated for row in results.values()
    )
    for doc in sample_documents:
        text, row = normalize_text(doc["text"]), results[doc["doc_id"]]
        assert row.n_items >= sum(item in text for item in items)
        assert not row.contaminated or any(ngram in text for ngram in ngrams)


def test_detects_paraphrased_items_with_high_recall(
    spark, sample_dir, sample_documents
):
    rng = random.Random(0)
    texts = [
        doc["text"].split()
        for doc in sample_documents
        if len(set(doc["text"].split())) > 150
    ]
    items = [rng.sample(rng.choice(texts), rng.randint(15, 60)) for _ in range(300)]
    rows = []
    for item in items:
        doc_tokens = rng.choice(texts)
        paraphrase = list(item)
        for i in rng.sample(range(len(item)), len(item) // 6):
            paraphrase[i] = " ".join(rng.sample(doc_tokens, rng.randrange(3)))
        insert_at = rng.randrange(100)
        rows.append(
            " ".join(doc_tokens[:insert_at] + paraphrase + doc_tokens[insert_at:150])
        )
    benchmark_df = documents(spark, [" ".join(item) for item in items], ITEMS_SCHEMA)
    results = collect_by_id(find_contamination(documents(spark, rows), benchmark_df))
    pairs = [
        (doc_id, match.item_id)
        for doc_id, row in results.items()
        for match in row.matches
    ]
    assert all(doc_id == item_id for doc_id, item_id in pairs)
    assert len(pairs) >= 0.95 * len(items)


def test_edge_cases_and_match_types_across_multiple_blocks(spark):
    item = generate_text(1, 48)
    question = generate_text(2, 20).split()
    answer = generate_text(3, 2)
    paraphrase = " ".join(
        word if i % 5 < 3 else "other" for i, word in enumerate(question)
    )
    items = [(1, item, None), (2, " ".join(question), answer), (3, None, None)]
    items += [(4, "too short", ""), (1, item, None), (None, item, None)]
    long_text = generate_text(4, 60_000)
    texts = [
        None,
        "",
        "too short",
        f"é😀 {item.upper()}! {item}",
        f"{long_text} {item}",
    ]
    texts += [f"{paraphrase} {answer}", paraphrase, " ".join(item.split()[10:30])]
    docs_df = documents(spark, [*enumerate(texts), (3, texts[3]), (None, item)])
    benchmark_df = documents(spark, items, f"{ITEMS_SCHEMA}, answer string")
    result_df = find_contamination(
        docs_df, benchmark_df, SearchSettings(block_bytes=400)
    )
    matches_by_id = {
        doc_id: row.matches for doc_id, row in collect_by_id(result_df).items()
    }
    assert result_df.count() == len(texts) + 1
    assert {
        doc_id: [match[:2] for match in matches]
        for doc_id, matches in matches_by_id.items()
        if matches
    } == {
        2: [(4, "exact")],
        3: [(1, "copy")],
        4: [(1, "copy")],
        5: [(2, "paraphrase")],
        7: [(1, "excerpt")],
    }
    assert collect_by_id(find_contamination(docs_df, benchmark_df)) == collect_by_id(
        result_df
    )
    assert matches_by_id[3][0][-2:] == (3, 3 + len(item))
    assert matches_by_id[4][0][-2:] == (len(long_text) + 1, len(texts[4]))


def test_indexed_search_has_high_recall_against_exhaustive_search(
    spark, sample_documents
):
    rng = random.Random(1)
    texts = [
        doc["text"].split()
        for doc in sample_documents
        if len(set(doc["text"].split())) > 150
    ]
    items = [text[start : start + 40] for text in texts[:200] for start in (0, 50, 100)]
    rows = []
    for i, item in enumerate(items[:300]):
        paraphrase = [
            rng.choice(texts[-1]) if rng.random() < 0.35 else token for token in item
        ]
        injected = (item, paraphrase, item[i % 20 : i % 20 + 14])[i % 3]
        doc_tokens = rng.choice(texts[200:])
        insert_at = rng.randrange(40)
        rows.append(
            " ".join(doc_tokens[:insert_at] + injected + doc_tokens[insert_at:60])
        )
    inputs = documents(spark, rows), documents(
        spark, [" ".join(item) for item in items], ITEMS_SCHEMA
    )
    indexed, exhaustive = (
        {
            (row.doc_id, *match[:2])
            for row in result_df.collect()
            for match in row.matches
        }
        for result_df in (
            find_contamination(*inputs, SearchSettings(use_index=use_index))
            for use_index in (1, 0)
        )
    )
    for match_type in ("copy", "paraphrase", "excerpt"):
        expected = {match for match in exhaustive if match[2] == match_type}
        assert len(expected & indexed) >= 0.95 * len(expected) > 20


def test_detects_short_items_and_cjk_text(spark):
    question = "中国的首都是哪一座城市请回答"
    items = ["Two words", "a b c d e", question, "北京", "?!"]
    texts = [
        "say TWO, words: two words",
        "x a b c d",
        "e a b c d e",
        f"问题：{question}吧",
        "在北京x",
    ]
    result_df = find_contamination(
        documents(spark, texts), documents(spark, items, ITEMS_SCHEMA)
    )
    assert [
        [(*match[:2], *match[-2:]) for match in row.matches]
        for row in sorted(result_df.collect())
    ] == [
        [(0, "exact", 4, 14)],
        [],
        [(1, "exact", 2, 11)],
        [(2, "copy", 3, 3 + len(question))],
        [(3, "exact", 1, 3)],
    ]
    short_only_df = find_contamination(
        documents(spark, texts), documents(spark, items[:1], ITEMS_SCHEMA)
    )
    assert short_only_df.where("size(matches) > 0").count() == 1


def test_randomized_svd_approximates_exact_svd(spark):
    rng = np.random.default_rng(0)
    idf = np.ones(latent.PADDING + 1, np.float32)
    topics = rng.integers(0, 5, (600, 1))
    terms = (20 * topics + rng.integers(0, 20, (600, latent.PASSAGE_WORDS))).astype(
        np.int32
    )
    passages_df = spark.createDataFrame(
        pa.Table.from_batches([latent.to_record_batch(terms)])
    )
    weighted_df = passages_df.withColumn("weight", lit(1.0))
    space = latent.fit_latent_space(
        weighted_df, 9000, np.arange(100), idf, rank=5, seed=0
    )
    matrix = np.stack([np.bincount(row, minlength=100) for row in terms]).astype(float)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    singular_values = np.linalg.svd(matrix, compute_uv=False)[:5]
    assert np.allclose(
        np.linalg.norm(matrix @ space.vectors[1:], axis=0), singular_values, rtol=0.05
    )


words = st.lists(st.integers(0, 4), max_size=70)


@given(words, words)
def test_longest_common_subsequence_matches_dynamic_programming(left, right):
    dp = np.zeros((len(left) + 1, len(right) + 1), int)
    for i, j in np.ndindex(len(left), len(right)):
        diagonal = dp[i, j] + (left[i] == right[j])
        dp[i + 1, j + 1] = max(diagonal, dp[i, j + 1], dp[i + 1, j])
    left_indices, right_indices = longest_common_subsequence(left, right)
    assert len(left_indices) == dp[-1, -1]
    assert [left[n] for n in sorted(set(left_indices))] == [
        right[n] for n in sorted(set(right_indices))
    ]


def test_handles_empty_benchmark_and_empty_corpus(spark):
    texts = [generate_text(0, 30)]
    empty_benchmark_df = documents(spark, [], ITEMS_SCHEMA)
    assert find_contamination(
        documents(spark, texts), empty_benchmark_df
    ).collect() == [(0, [])]
    assert (
        find_contamination(
            documents(spark, []), documents(spark, texts, ITEMS_SCHEMA)
        ).collect()
        == []
    )


@pytest.mark.parametrize("paired_terms", [0, 20, 2048])
def test_latent_space_is_fit_on_all_passages(spark, monkeypatch, paired_terms):
    rng = random.Random(2)
    items = [generate_text(seed, 16) for seed in range(3)]
    item_vocab = sorted(set(" ".join(items).split()))
    vocab = [*item_vocab, *sorted(set(generate_text(9, 30).split()) - set(item_vocab))]
    weights = [1 / rank for rank in range(1, len(vocab) + 1)]
    texts = [" ".join(rng.choices(vocab, weights, k=6)) for _ in range(25_000)]
    original_fit, spaces = latent.fit_latent_space, []

    def fit_and_record(*args):
        spaces.append(original_fit(*args))
        return spaces[-1]

    monkeypatch.setattr(latent, "fit_latent_space", fit_and_record)
    monkeypatch.setattr(latent, "_PAIRED_TERMS", paired_terms, raising=False)
    find_contamination(documents(spark, texts), documents(spark, items, ITEMS_SCHEMA))
    [space] = spaces

    terms = latent.hashes_to_terms(Words.of(pa.array([" ".join(vocab)])).hashes)
    matrix = (
        np.array([np.isin(vocab, text.split()) for text in texts + items])
        * space.idf[terms]
    )
    matrix = (matrix / np.linalg.norm(matrix, axis=1, keepdims=True))[
        :, : len(item_vocab)
    ].astype(float)
    matrix[: len(texts)] *= np.sqrt(len(items) / len(texts))
    vectors = space.vectors[space.row_of[terms[: len(item_vocab)]], : len(item_vocab)]
    singular_values = np.linalg.svd(matrix, compute_uv=False)
    assert np.allclose(
        (matrix @ vectors).T @ (matrix @ vectors),
        np.diag(singular_values**2),
        atol=1e-5,
    )
