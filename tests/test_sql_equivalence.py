"""Test that every query with a reference SQL statement returns the same result as that SQL."""

import inspect

import pytest

from receiptlens.queries import get_query_catalog
from tests.helpers import assert_same_rows, collect_rows, run_sql

QUERIES = get_query_catalog()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


def check(spark, query_name, data_dir):
    result_df = QUERIES[query_name](spark, data_dir)
    expected = run_sql(STATEMENTS[query_name], data_dir)
    assert result_df.columns == expected.column_names
    assert_same_rows(collect_rows(result_df), expected.to_pylist())
    return expected.num_rows


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, name, data_dir):
    assert check(spark, name, data_dir) > 0


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql_on_empty_input(spark, name, empty_dir):
    check(spark, name, empty_dir)


@pytest.mark.parametrize(
    "name",
    [
        "score_tokens",
        "chained_accuracy",
        "first_labeled_receipt",
        "upsert_ocr_records",
        "refresh_labeled_words",
    ],
)
def test_query_matches_reference_sql_without_broadcast_joins(
    spark, name, awkward_dir, no_broadcasts
):
    check(spark, name, awkward_dir)
