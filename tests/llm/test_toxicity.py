"""Tests for k-nearest-neighbor toxicity scoring. All texts and insult words are synthetic."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import expr

from receiptlens.llm import queries
from receiptlens.llm.block_max import BLOCK_SIZE, BlockMaxIndex, SparseRows
from receiptlens.llm.toxicity import (
    ToxicitySettings,
    fit_toxicity_model,
    score_toxicity,
)
from tests.helpers import get_executed_plan, read_rows
from tests.llm.corpus import collect_by_id, documents, generate_text

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ["grumblewart", "snarfling", "dunderpuff"]


def to_sparse_rows(matrix):
    rows, terms = np.nonzero(matrix)
    offsets = np.searchsorted(rows, np.arange(len(matrix) + 1))
    return SparseRows(terms, matrix[rows, terms].astype(float), offsets).normalised()


def l2_normalize(matrix):
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-30)


@given(
    st.integers(0, 2**32), st.integers(0, 400), st.integers(1, 40), st.floats(0.02, 0.9)
)
def test_index_search_matches_brute_force(seed, size, k, density):
    rng = np.random.default_rng(seed)
    index_vectors, query_vectors = (
        rng.integers(1, 3, (n_rows, 12)) * (rng.random((n_rows, 12)) < density)
        for n_rows in (size, 10)
    )
    expected = [
        (query, row)
        for query, similarities in enumerate(
            (l2_normalize(query_vectors) @ l2_normalize(index_vectors).T).round(9)
        )
        for row in np.argsort(-similarities, kind="stable")[:k]
        if similarities[row] > 0
    ]
    actual = BlockMaxIndex(to_sparse_rows(index_vectors), 12).search(
        to_sparse_rows(query_vectors), k
    )
    assert list(zip(actual.query, actual.row)) == expected


def test_search_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index_vectors = np.column_stack(
        [np.ones(100 * BLOCK_SIZE), np.arange(100 * BLOCK_SIZE)[::-1]]
    )
    index = BlockMaxIndex(to_sparse_rows(index_vectors), 2)
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[0]) or original_score(*args),
    )
    actual = index.search(to_sparse_rows(np.array([[1, 0]])), 3)
    assert (
        actual.row.tolist() == [100 * BLOCK_SIZE - n for n in (1, 2, 3)]
        and len(scored_blocks) <= 2
    )


@pytest.fixture(scope="module")
def labelled():
    """Return small-vocabulary texts and training labels. Every fourth text has two insults."""
    rng = random.Random(0)
    vocabulary = generate_text(0, 150).split()
    word_lists = [rng.choices(vocabulary, k=rng.randint(20, 60)) for _ in range(200)]
    texts = [
        " ".join(words + rng.sample(INSULTS, 2 * (n % 4 == 0)))
        for n, words in enumerate(word_lists)
    ]
    return texts, [(n, int(n % 4 == 0)) for n in range(120)]


def fit_model(spark, texts, labels, settings=ToxicitySettings()):
    return fit_toxicity_model(
        documents(spark, texts), documents(spark, labels, LABELS_SCHEMA), settings
    )


@pytest.fixture(scope="module")
def model(spark, labelled):
    return fit_model(spark, *labelled)


@pytest.mark.parametrize("every_word", [False, True])
def test_votes_match_brute_force_tf_idf(spark, labelled, model, every_word):
    texts, labels = labelled
    if every_word:
        settings = ToxicitySettings(min_significance=0, min_odds_ratio=0)
        model = fit_model(spark, texts, labels, settings)
    term_freqs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(word for tf in term_freqs for word in tf)
    idf = {word: math.log((len(texts) + 2) / (n + 1)) for word, n in doc_freqs.items()}
    weights = [
        [tf[w] and (1 + math.log(tf[w])) * idf[w] for w in idf] for tf in term_freqs
    ]
    vectors = l2_normalize(np.array(weights))[
        :, [every_word or word in INSULTS for word in idf]
    ]

    actual = collect_by_id(score_toxicity(documents(spark, texts), model))
    for n, similarities in enumerate(vectors @ vectors[: len(labels)].T):
        neighbors = [i for i in np.argsort(-similarities)[:15] if similarities[i] > 0]
        votes = [
            sum(similarities[i] for i in neighbors if labels[i][1] == label)
            for label in (1, 0)
        ]
        assert [actual[n].toxic_votes, actual[n].clean_votes] == pytest.approx(
            votes, abs=1e-5
        )
        assert [example.example_id for example in actual[n].evidence] == neighbors[:3]


def test_classifies_unseen_texts_without_shuffle(spark, labelled, model):
    scored_df = score_toxicity(documents(spark, labelled[0][120:]), model)
    assert all(
        (row.score >= 0.5) == (n % 4 == 0)
        for n, row in collect_by_id(scored_df).items()
    )
    assert "Exchange" not in get_executed_plan(scored_df)


def test_query_is_accurate_and_calibrated_on_held_out_documents(spark, large_dir):
    actual = collect_by_id(queries.document_toxicity(spark, large_dir))
    assert all(
        row.held_out == (zlib.crc32(b"%d" % n) % 5 == 0) for n, row in actual.items()
    )
    assert all(row.predicted == (row.score >= 0.5) for row in actual.values())
    labels = [
        row for row in read_rows(large_dir, "labels") if actual[row["doc_id"]].held_out
    ]
    y_true = np.array([row["toxic"] for row in labels])
    scores = np.array([actual[row["doc_id"]].score for row in labels])
    assert (
        2 * y_true[scores >= 0.5].sum() / (y_true.sum() + (scores >= 0.5).sum()) >= 0.9
    )
    assert scores.mean() == pytest.approx(y_true.mean(), abs=0.02)
    assert np.mean((scores - y_true) ** 2) < 0.02


def test_held_out_labels_do_not_leak_into_model(spark, small_dir, tmp_path):
    queries.read_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 5 = 0, 1 - toxic, toxic)")
    labels_df = queries.read_table(spark, small_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    before_df, after_df = (
        queries.document_toxicity(spark, str(path)) for path in (small_dir, tmp_path)
    )
    assert collect_by_id(before_df) == collect_by_id(after_df)


def test_duplicate_toxic_texts_do_not_make_benign_words_predictive(spark, labelled):
    texts, labels = labelled
    benign_text = generate_text(7, 80)
    docs_df = documents(spark, texts + [f"{benign_text} {INSULTS[0]}"] * 300)
    labels = documents(spark, labels + [(n, 1) for n in range(200, 500)], LABELS_SCHEMA)
    [row] = score_toxicity(
        documents(spark, [benign_text]), fit_toxicity_model(docs_df, labels)
    ).collect()
    assert row.score < 0.1 and row.evidence == []


def test_model_respects_size_limits(spark, labelled, model):
    settings = replace(model.settings, max_examples=80, max_words=2, max_postings=9)
    examples = fit_model(spark, *labelled, settings).voters
    assert examples.weighting.terms.n_telling == 2 and 4 <= len(examples.ids) <= 9


def test_handles_edge_case_rows(spark, labelled):
    texts, labels = labelled
    toxic_text = f"{INSULTS[0].upper()}, {INSULTS[1]}!"
    edge_case_rows = [
        (200, None),
        (201, ""),
        (202, toxic_text),
        (202, toxic_text),
        (203, f"{generate_text(1, 200_000)} {toxic_text}"),
    ]
    edge_case_labels = [
        (200, 0),
        (201, None),
        (202, 0),
        (202, 1),
        (203, 7),
        (None, 1),
        (999, 1),
    ]
    docs_df = documents(spark, [*enumerate(texts), *edge_case_rows, (None, toxic_text)])
    model = fit_toxicity_model(
        docs_df, documents(spark, labels + edge_case_labels, LABELS_SCHEMA)
    )
    scored_df = score_toxicity(docs_df, model)
    actual = collect_by_id(scored_df)
    assert scored_df.count() == len(texts) + len(edge_case_rows)
    assert actual[200][1:] == actual[201][1:] == (pytest.approx(0, abs=0.05), 0, 0, [])
    assert actual[202].score > 0.9 and actual[202].evidence[0] == (
        202,
        True,
        pytest.approx(1),
    )
    assert actual[203].toxic_votes > 0


def test_handles_empty_labels_single_class_and_empty_input(spark, model):
    docs_df = documents(spark, ["a b", "c"])
    empty_df = documents(spark, [])
    for train_df, labels in ((empty_df, []), (docs_df, [(0, 0), (1, 0)])):
        degenerate_model = fit_toxicity_model(
            train_df, documents(spark, labels, LABELS_SCHEMA)
        )
        first, second = score_toxicity(docs_df, degenerate_model).collect()
        assert 0 < first.score == second.score < 0.5
    assert score_toxicity(empty_df, model).collect() == []
