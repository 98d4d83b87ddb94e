"""Tests for the streaming audit of filter interactions."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from receiptlens.llm import queries
from receiptlens.llm.filter_audit import FilterAudit, audit_filters, text_filters
from receiptlens.streaming.inbox import read_inbox
from receiptlens.streaming.running import await_queries
from tests.helpers import assert_same_rows, simulate_crash_before_commit
from tests.llm.corpus import documents, generate_text

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "mask": "string",
        "part": "string",
    }
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CLEAN_TEXT = generate_text(0, 200)


def deliver(input_dir, *rows):
    """Write a new Parquet file of documents, with two extra columns whose names the audit also uses."""
    input_dir.mkdir(exist_ok=True)
    records = [
        dict(zip(DOCUMENTS_SCHEMA.names, (*row, "other", "other"))) for row in rows
    ]
    path = input_dir / f"{len(list(input_dir.iterdir()))}.parquet"
    pq.write_table(pa.Table.from_pylist(records, DOCUMENTS_SCHEMA), path)


def run_reference_sql(documents_path, labels):
    with duckdb.connect() as connection:
        connection.read_parquet(str(documents_path)).create_view("documents")
        connection.register("labels", labels)
        return connection.sql(queries.FILTER_INTERACTIONS_SQL).fetchall()


def test_query_matches_reference_sql(spark, sample_dir):
    labels = pq.read_table(f"{sample_dir}/labels.parquet")
    expected = run_reference_sql(f"{sample_dir}/documents.parquet", labels)
    assert len(expected) == 4 * 120 * 5
    assert_same_rows(queries.filter_interactions(spark, sample_dir).collect(), expected)


def test_edge_cases_across_batches_match_reference_sql(spark, tmp_path):
    input_dir = tmp_path / "docs"
    long_text = generate_text(1, 200_000)
    boundary_texts = [
        generate_text(2, 199),
        f"{generate_text(3, 100)}\x0b{generate_text(3, 100)}",
        "a a b",
        "a a a a a a",
        "ABC" + "😀" * 97,
        "ABC" + "😀" * 96,
        f"{CLEAN_TEXT} 5%",
    ]
    deliver(
        input_dir,
        (9, CLEAN_TEXT, "en"),
        (8, None, None),
        (7, long_text, "de"),
        (None, CLEAN_TEXT, "xx"),
    )
    deliver(
        input_dir,
        (5, CLEAN_TEXT, "fr"),
        (5, CLEAN_TEXT, "fr"),
        (6, "", ""),
        (12, CLEAN_TEXT.upper(), "en"),
    )
    deliver(
        input_dir, (5, CLEAN_TEXT, "de"), (10, long_text, "de"), (11, CLEAN_TEXT, None)
    )
    deliver(input_dir, *((20 + i, text, "en") for i, text in enumerate(boundary_texts)))
    label_rows = [
        (9, 1, 0),
        (9, 1, 1),
        (8, None, None),
        (10, 0, 1),
        (None, 1, 1),
        (99, 1, 1),
    ]
    labels_df = documents(spark, label_rows, LABELS_SCHEMA)
    report_df = audit_filters(spark, str(input_dir), labels_df)
    assert_same_rows(
        report_df.collect(),
        run_reference_sql(input_dir / "*.parquet", labels_df.toArrow()),
    )


def test_smaller_id_retracts_canonical_doc_exactly_once_on_batch_replay(
    spark, tmp_path, no_broadcasts
):
    input_dir = tmp_path / "docs"
    audit_dir = tmp_path / "audit"
    labels_df = documents(spark, [(9, 1, 0)], LABELS_SCHEMA)
    deliver(input_dir, (9, CLEAN_TEXT, "en"))
    audit_filters(spark, str(input_dir), labels_df, folder=str(audit_dir))
    deliver(input_dir, (3, CLEAN_TEXT, "fr"))
    audit_filters(spark, str(input_dir), labels_df, folder=str(audit_dir))
    simulate_crash_before_commit(audit_dir)
    audit_filters(spark, str(input_dir), labels_df, folder=str(audit_dir))

    audit = FilterAudit(spark, str(audit_dir), text_filters())
    assert sorted(audit.changes().collect()) == [
        (0, "en", 0, 1, 1, 0),
        (1, "en", 0, -1, -1, 0),
        (1, "en", 1, 1, 1, 0),
        (1, "fr", 0, 1, 0, 0),
    ]
    assert sorted(audit.counters().collect()) == [
        ("en", 1, 1, 1, 0),
        ("fr", 0, 1, 0, 0),
    ]


def test_heavily_duplicated_text_uses_one_state_entry_with_custom_filters(
    spark, tmp_path
):
    input_dir = tmp_path / "docs"
    deliver(input_dir, *((doc_id, "same", "en") for doc_id in reversed(range(5000))))
    audit = FilterAudit(
        spark, f"{tmp_path}/audit", {"O": col("doc_id") % 2 == 1}, "C", "part"
    )
    docs_df = read_inbox(
        spark, str(input_dir), spark.read.parquet(str(input_dir)).schema
    )
    await_queries(
        audit.follow(
            docs_df, documents(spark, [], LABELS_SCHEMA), expected_texts=10_000
        )
    )

    [state] = (
        spark.read.format("statestore").load(f"{audit.folder}/checkpoint").collect()
    )
    assert state.value.groupState.doc_id == [0]
    assert sorted(audit.report().drop("part", "good_lost", "toxic_lost").collect()) == [
        ("CO", 1, 1, 4999, 0, 2499, 7498),
        ("CO", 2, 1, 0, 2500, 0, 2500),
        ("OC", 1, 2500, 2500, 0, 0, 2500),
        ("OC", 2, 1, 2499, 2500, 2499, 7498),
    ]


def test_empty_input_returns_empty_report(spark, tmp_path):
    deliver(tmp_path / "docs")
    assert audit_filters(
        spark, str(tmp_path / "docs"), documents(spark, [], LABELS_SCHEMA)
    ).isEmpty()


@pytest.mark.parametrize("letters", [["E"], ["AB"], list("ABCDFGH")])
def test_rejects_invalid_filters(spark, letters):
    with pytest.raises(ValueError, match="filter"):
        FilterAudit(spark, "unused", dict.fromkeys(letters, lit(True)))
