"""Shared fixtures: one local Spark session and the test-data folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and ``odd``, a small copy with NULLs and repeated rows and keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("strata-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="strata-ckpt-"))
    yield session


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)
