"""Shared fixtures for the Spark session and test data directories."""

import os
from pathlib import Path

import pytest

from foldwise.runtime import (
    BROADCAST_BYTES_SETTING,
    ROWS_PER_TASK_SETTING,
    build_session,
)
from tests import odd_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir():
    """Return the directory of the smallest dataset in TEST_DATA_DIR."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Write small edge-case tables to a temporary directory."""
    return odd_tables.write_all_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def as_if_huge(spark):
    """Force the large-table code paths on small tables: skew handling and no broadcast joins."""
    overrides = {
        ROWS_PER_TASK_SETTING: 4,
        BROADCAST_BYTES_SETTING: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        yield
