"""Shared fixtures: a local Spark session and DuckDB views over the test sheets.

The folder holding the ``sf0.001``, ``sf0.01`` and ``sf0.1`` sheet exports
comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from compare import data_dir, duck_for


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="skumargin-test-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("skumargin-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", scratch + "/checkpoints")
        session.sparkContext.setCheckpointDir(scratch + "/checkpoints")
    yield session


@pytest.fixture(scope="session")
def sf001() -> Path:
    return data_dir() / "sf0.01"


@pytest.fixture(scope="session")
def duck_sf001(sf001):
    return duck_for(sf001)


