"""Shared fixtures for the Spark session and the input data directories."""

import os
from pathlib import Path

import pytest

from mergelens.session import build_session
from tests import made_up
from tests.comparison import LARGE_DATA_CONF

# The tests run thousands of tiny Spark jobs. These settings reduce the per-job overhead.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)
_SMALL_DATA_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.shuffle.sort.bypassMergeThreshold": "0",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    """Create a session in a time zone with daylight saving; results must not depend on the time zone."""
    os.environ.setdefault("SPARK_SUBMIT_OPTS", _JVM_OPTIONS)
    session = build_session(
        "mergelens-tests",
        master="local[*]",
        settings={
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            **_SMALL_DATA_CONF,
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Override the session config for the duration of one test."""
    original_conf = {}

    def set_conf(settings):
        for key, value in settings.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def many_partitions(configure):
    """Disable partition coalescing and automatic broadcast joins so small data is planned like large data."""
    configure(LARGE_DATA_CONF)


@pytest.fixture
def few_tasks(configure):
    """Reduce parallelism for tests that run many queries on small inputs."""
    configure(
        {
            "spark.sql.shuffle.partitions": "2",
            "spark.sql.leafNodeDefaultParallelism": "2",
        }
    )


@pytest.fixture(scope="session")
def sample_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name the folder of the sample tables.")
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("awkward"), **made_up.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return made_up.write_tables(tmp_path_factory.mktemp("empty"))
