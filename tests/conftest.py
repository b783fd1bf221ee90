"""Shared fixtures: one local Spark session and the test export folders.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` exports
is taken from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfwise.sources.schemas import RAW_SCHEMAS


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_dir: str) -> str:
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_dir: str) -> str:
    """The small export with nulls, repeated rows and repeated keys."""
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-test-"))
    yield session
    session.stop()


@pytest.fixture()
def raw(spark: SparkSession) -> Callable[..., DataFrame]:
    """A raw table from the given rows; columns that a row leaves out are null."""

    def build(name: str, *rows: dict) -> DataFrame:
        schema = RAW_SCHEMAS[name]
        return spark.createDataFrame([tuple(row.get(f.name) for f in schema.fields) for row in rows], schema)

    return build
