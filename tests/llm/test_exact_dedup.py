"""Tests for exact deduplication."""

import hashlib

import duckdb
import pytest

from receiptlens.llm import queries
from receiptlens.llm.exact_dedup import find_exact_duplicates
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.corpus import documents, generate_text


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = (
            connection.sql(queries.EXACT_DUPLICATES_SQL).to_arrow_table().to_pylist()
        )
    assert any(row["group_size"] > 1 for row in expected)
    assert_same_rows(
        collect_rows(queries.exact_duplicates(spark, sample_dir)), expected
    )


def test_handles_edge_case_rows(spark):
    long_text = generate_text(0, 200_000)
    rows = [
        (1, "Äb C"),
        (2, "ÄB c"),
        (3, "äb c"),
        (4, None),
        (5, ""),
        (6, " "),
        (None, "Äb C"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (8, long_text + "a"),
        (9, long_text + "b"),
        (10, long_text.upper() + "A"),
    ]
    results = find_exact_duplicates(documents(spark, rows)).collect()
    assert sorted(row[:4] for row in results) == [
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 1, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
        (7, 7, 2, False),
        (7, 7, 2, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 8, 2, False),
    ]
    digests = {row.doc_id: row.text_sha256 for row in results}
    assert digests[2] == hashlib.sha256("Äb c".encode()).hexdigest()
    assert digests[4] == hashlib.sha256(b"").hexdigest()


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_merges_groups_across_range_partitions(spark, keep, choose):
    texts = [
        "a long shared beginning " * 5 + str(i % 40 if i % 5 == 0 else "")
        for i in range(900)
    ]
    results = find_exact_duplicates(documents(spark, texts), keep).collect()
    assert len(results) == len(texts)
    for row in results:
        duplicate_ids = [
            doc_id for doc_id, text in enumerate(texts) if text == texts[row.doc_id]
        ]
        assert row[1:4] == (
            choose(duplicate_ids),
            len(duplicate_ids),
            row.doc_id == choose(duplicate_ids),
        )


def assert_long_runs_not_split(spark):
    rows = [(i, f"text {i % 12 if i % 3 else 0}") for i in range(200)] + [
        (200, "again")
    ] * 9
    results = find_exact_duplicates(documents(spark, rows), max_ids=4).collect()
    expected = []
    for text in {text for _, text in rows}:
        ids = [doc_id for doc_id, doc_text in rows if doc_text == text]
        expected += [(doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)]
    assert sorted(row[:4] for row in results) == sorted(expected)


def test_handles_groups_larger_than_max_ids(spark):
    assert_long_runs_not_split(spark)


def test_handles_large_groups_without_broadcast_join(spark, no_broadcasts):
    assert_long_runs_not_split(spark)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
