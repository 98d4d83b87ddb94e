"""Shared fixtures for the Spark session and test data directories."""

import contextlib
import os

import pytest

from receiptlens.joins import BROADCAST_LIMIT_SETTING
from receiptlens.session import build_session, session_settings
from tests import awkward_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    # Start outside the repo so workers can't import the package, as on a cluster where it isn't installed.
    with contextlib.chdir(tmp_path_factory.mktemp("workers")):
        session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return a data directory with about 1,000 generated receipts, enough for training."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory in which every table except ``glyph_shapes`` is empty."""
    tables = {"glyph_shapes": awkward_tables.TABLES["glyph_shapes"]}
    return write_tables(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def no_broadcasts(spark):
    """Disable size-based broadcast joins to simulate a large corpus."""
    thresholds = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with session_settings(spark, thresholds):
        yield
