"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from ebbwatch.session import (
    BROADCAST_ROWS,
    POINTS_PER_CELL,
    ROWS_PER_RANGE,
    build_session,
)
from tests.awkward import make_edge_case_tables
from tests.support import settings, write_tables


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root):
    """Return the path to the sample dataset with 4,000 subscribers."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward():
    return make_edge_case_tables()


@pytest.fixture(scope="session")
def awkward_dir(awkward, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward)


@pytest.fixture
def as_if_large(spark):
    """Force the large-input code paths on small data: many ranges and cells, and no broadcasts."""
    with settings(spark, {ROWS_PER_RANGE: 20, BROADCAST_ROWS: 0, POINTS_PER_CELL: 16}):
        yield
