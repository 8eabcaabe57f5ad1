"""Shared fixtures for Spark sessions and input directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeline.session import build_session

pytest.register_assert_rewrite("tests.properties")


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with DST, to expose any dependence on the session time zone."""
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.ui.retainedExecutions": "10",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def strained_spark(spark: SparkSession) -> SparkSession:
    """Create a session that forces the large-data code paths: no broadcasts, and series and files are split."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.gaugeline.broadcastSeries", "0")
    session.conf.set("spark.gaugeline.rowsPerBlock", "300")
    session.conf.set("spark.gaugeline.bytesPerSlice", "3000")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory containing the sample tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")
