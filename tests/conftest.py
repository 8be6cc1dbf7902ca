"""Shared fixtures: one local Spark session and the stored test tables.

The folder holding the ``sf0.001``, ``sf0.01``, ``sf0.1`` and ``odd`` table
sets comes from the ``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile
import time

import pytest

os.environ["TZ"] = "UTC"
time.tzset()


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    builder = (SparkSession.builder.master("local[4]").appName("mediatag-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    try:
        has_dir = bool(session.sparkContext.getCheckpointDir())
    except Exception:
        has_dir = False
    if not has_dir:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="mediatag-test-ckpt-"))
    yield session


@pytest.fixture(scope="session")
def tables_small() -> str:
    return os.path.join(data_dir(), "sf0.01")


@pytest.fixture(scope="session")
def tables_odd() -> str:
    return os.path.join(data_dir(), "odd")


@pytest.fixture(scope="session")
def tables_tiny() -> str:
    return os.path.join(data_dir(), "sf0.001")
