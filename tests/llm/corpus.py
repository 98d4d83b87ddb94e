"""Builders for small synthetic corpora."""

import random
import string

from pyspark.sql.functions import lit

from receiptlens.scratch import create_small_dataframe

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "version",
    "kept",
    "spans",
    "matches",
    "count",
    "first",
    "fingerprint",
    "component_id",
    "node",
    "spread_salt",
    "path",
    "rule",
    "template",
    "owner",
    "language",
    "length",
    "offset",
    "stays",
)


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("other") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark, rows, schema="doc_id bigint, text string"):
    """Create a DataFrame from tuples or texts (numbered from 0), plus conflicting columns operators must tolerate."""
    rows = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return with_conflicting_columns(create_small_dataframe(spark, rows, schema))


def generate_text(seed, num_words, alphabet=string.ascii_lowercase):
    """Generate a text of random words, deterministic for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def collect_by_id(df, id_col="doc_id"):
    """Collect rows into a dict keyed by ID, asserting that rows with the same ID are equal."""
    rows = df.collect()
    rows_by_id = {row[id_col]: row for row in rows}
    assert all(rows_by_id[row[id_col]] == row for row in rows)
    return rows_by_id
