"""Shared fixtures: one local Spark session and the stored test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession


def scale_dir(scale: str) -> str:
    """Folder of the tables at one scale; the parent folder comes from TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], f"sf{scale}")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoints = str(tmp_path_factory.mktemp("checkpoints"))
    session = (
        SparkSession.builder.master("local[8]")
        .appName("trisketch-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", checkpoints)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir() -> str:
    return scale_dir("0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return scale_dir("0.001")
