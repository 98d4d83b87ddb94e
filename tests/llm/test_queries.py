"""Tests for queries on single-row tables where every column except the ID is null."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from receiptlens.llm import queries

EMPTY_SHA256 = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
TABLES = {
    "documents": ("doc_id", "text", "lang", "source"),
    "pages": ("page_id", "url", "html"),
    "benchmark": ("item_id", "text"),
}


@pytest.fixture(scope="module")
def null_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("nulls")
    for table_name, (id_column, *null_columns) in TABLES.items():
        columns = {id_column: [7]} | dict.fromkeys(
            null_columns, pa.nulls(1, pa.string())
        )
        pq.write_table(pa.table(columns), data_dir / f"{table_name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.url_verdicts, ("", "", None, "allow", "/", pytest.approx(0.1))),
        (queries.document_licenses, (0, None, None, "")),
        (queries.exact_duplicates, (7, 1, True, EMPTY_SHA256)),
        (queries.near_duplicates, ("0" * 16, 7)),
        (queries.repeated_passages, (0, 0, 0, EMPTY_SHA256)),
        (queries.document_secrets, (0, 0, 0, EMPTY_SHA256, "", 0, 0)),
        (queries.page_languages, ("und", 0.0, "und", False)),
        (queries.benchmark_contamination, (False, 0, None, None, None, None, "")),
        (queries.personal_data, (0, 0, 0, 0, EMPTY_SHA256, "")),
        (queries.packed_documents, (0, 0, 1, 0x2144DF1C, 0, 0)),
    ],
)
def test_query_returns_result_for_row_with_null_columns(
    spark, null_dir, query, expected
):
    assert query(spark, null_dir).collect() == [(7, *expected)]
