"""Shared fixtures: one local Spark session for the whole run, the folder of
test tables (from TEST_DATA_DIR) and a DuckDB comparison helper."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tributary.config import configure


def _data_dir() -> str:
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.exit("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1", 2)
    return path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tributary-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tributary-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    configure(session)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return _data_dir()


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sf01(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="tributary-case-")
