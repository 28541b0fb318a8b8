"""Shared Spark session and case store fixtures. ``TEST_DATA_DIR`` points to the folder containing the sample stores."""

import os
from pathlib import Path

import pytest

from caseloom.session import build_session
from tests.awkward_store import write_edge_case_store

JVM_OPTIONS = "-XX:ReservedCodeCacheSize=600m -XX:+UseParallelGC"


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": JVM_OPTIONS,
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def many_tasks(spark):
    """Disable AQE partition coalescing so that shuffles run as multiple tasks, as they would on large data."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def small_store() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def medium_store() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def awkward_store(small_store, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_store(Path(small_store), folder)
    return str(folder)
