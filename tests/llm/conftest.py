"""Fixtures for the corpus operators."""

import pytest

from receiptlens.session import session_settings
from tests.helpers import read_rows


@pytest.fixture(scope="package", autouse=True)
def few_partitions_and_small_batches(spark):
    """Configure Spark so that groups cross batch and partition boundaries even in small tables."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(scope="package")
def sample_documents(sample_dir):
    return read_rows(sample_dir, "documents")
