"""Tests for substring deduplication against a brute-force sliding-window count."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from receiptlens.llm import queries, substring_dedup
from receiptlens.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import documents, generate_text


def deduplicate_brute_force(rows, window_size):
    texts = [
        (doc_id, (text or "").encode()) for doc_id, text in rows if doc_id is not None
    ]

    def hash_windows(text):
        return (
            hash(text[start : start + window_size])
            for start in range(len(text) - window_size + 1)
        )

    counts = Counter(
        window_hash for _, text in texts for window_hash in hash_windows(text)
    )
    for doc_id, text in texts:
        duplicate_mask = np.zeros(len(text), bool)
        for start, window_hash in enumerate(hash_windows(text)):
            if counts[window_hash] > 1:
                duplicate_mask[start : start + window_size] = True
        boundaries = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).tolist()
        deduped_text = np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes()
        yield doc_id, deduped_text, list(zip(boundaries[::2], boundaries[1::2]))


def check(spark, rows, window_size, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), window_size, **options
    ).collect()
    actual = sorted(
        (row.doc_id, bytes(row.kept), list(map(tuple, row.removed))) for row in actual
    )
    assert actual == sorted(deduplicate_brute_force(rows, window_size))
    return {doc_id: removed_spans for doc_id, _, removed_spans in actual}


def test_query_matches_brute_force(spark, sample_dir, sample_documents):
    rows = [(row["doc_id"], row["text"]) for row in sample_documents]
    expected = []
    for doc_id, deduped_text, spans in deduplicate_brute_force(rows, 200):
        n_removed = sum(end - start for start, end in spans)
        digest = hashlib.sha256(deduped_text).hexdigest()
        expected.append(
            (doc_id, len(deduped_text) + n_removed, n_removed, len(spans), digest)
        )
    assert sorted(queries.repeated_passages(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_handles_edge_case_rows(spark):
    passage = generate_text(1, 60)[:200]
    short_text = generate_text(2, 60)[:199]
    split_text = generate_text(3, 80)[:300]
    texts = [
        None,
        "",
        f"<{passage}>",
        passage,
        f"<{short_text}>",
        f"[{short_text}]",
        "a" * 200,
        "b" * 201,
    ]
    texts += [
        split_text[:150],
        split_text[150:],
        split_text,
        "xyz" * 5000,
        "é" * 150 + "!",
    ]
    texts += [generate_text(4, 60_000) + passage]
    rows = [
        *enumerate(texts),
        (20, generate_text(5, 70)),
        (20, generate_text(5, 70)),
        (None, split_text),
    ]
    rows += [(21, generate_text(6, 70)), (21, generate_text(7, 70) + passage)]
    removed_spans = check(spark, rows, 200)
    assert [removed_spans[n] for n in (0, 1, 4, 5, 6)] == [[]] * 5
    assert [removed_spans[n] for n in (2, 3, 7)] == [[(1, 201)], [(0, 200)], [(0, 201)]]
    assert removed_spans[10] == [] and removed_spans[20] == [
        (0, len(generate_text(5, 70)))
    ]


def test_heavily_duplicated_row_avoids_quadratic_runtime(spark):
    text = generate_text(8, 60)[:260]
    duplicates_df = spark.range(60_000).select(
        lit(0).alias("doc_id"), lit(text).alias("text")
    )
    excerpt_df = documents(spark, [(1, f"<{text[20:230]}>")]).select(
        *duplicates_df.columns
    )
    deduped_df = remove_repeated_passages(duplicates_df.union(excerpt_df))
    assert sorted(deduped_df.groupBy(*deduped_df.columns).count().collect()) == [
        (0, b"", [(0, 260)], 60_000),
        (1, b"<>", [(1, 211)], 1),
    ]


@pytest.mark.parametrize(
    ("size", "max_bucket", "sampled"),
    [(17, 1000, 0.01), (200, 1000, 0.01), (200, 3, 0.01), (200, 1000, 0.5)],
)
def test_matches_brute_force_on_random_shared_fragments(
    spark, monkeypatch, size, max_bucket, sampled
):
    monkeypatch.setattr(substring_dedup, "_SAMPLED_SHARE", sampled)
    rng = random.Random(size)
    source = generate_text(0, size, "ab")

    def generate_fragment():
        start = rng.randrange(len(source))
        filler = rng.choice(
            ["", "ab" * rng.randrange(size), generate_text(rng.random(), 9)]
        )
        return source[start : start + rng.randrange(2 * size)] + filler

    texts = [
        "".join(generate_fragment() for _ in range(rng.randrange(5)))
        for _ in range(150)
    ]
    check(spark, list(enumerate(texts)), size, max_bucket=max_bucket)


def test_handles_long_periodic_text_and_nested_prefixes(spark):
    text = generate_text(9, 120)
    texts = [
        "ab" * 200_000,
        "ba" * 100,
        *(text[:length] for length in range(190, 420, 7)),
    ]
    check(spark, list(enumerate(texts)), 200)


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
