"""Shared fixtures for Spark sessions and marketplace datasets."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables

# Disable partition coalescing and broadcast joins so small tables are planned like large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local session in a time zone with DST to catch time-zone-dependent results."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "FATAL",
    }
    return SparkSession.builder.master("local[*]").config(map=settings).getOrCreate()


@pytest.fixture
def configure(spark):
    """Override session settings for one test and restore them afterwards."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            original_settings.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_settings
    for key, value in original_settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_on_a_cluster(configure):
    configure(CLUSTER_LIKE_CONF)


@pytest.fixture(scope="session")
def typical_market() -> str:
    """Path to a dataset of about 6,000 orders with a typical rate of data quality issues."""
    return _sample_path("sf0.01")


@pytest.fixture(scope="session")
def large_market() -> str:
    """Path to a dataset of about 60,000 orders, large enough to evaluate a forecast."""
    return _sample_path("sf0.1")


@pytest.fixture(scope="session")
def awkward_market(tmp_path_factory) -> str:
    """Path to an edge-case dataset with many ties, nulls, hot keys and borderline formats."""
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_market(tmp_path_factory) -> str:
    """Path to a dataset in which every table is empty."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["typical_market", "awkward_market"])
def market(request) -> str:
    """Parametrize a test over the typical and edge-case datasets."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def market_session(spark, market, awkward_market):
    """Create a session for ``market``, with cluster-like settings for the edge-case dataset."""
    session = spark.newSession()
    for key, value in (CLUSTER_LIKE_CONF if market == awkward_market else {}).items():
        session.conf.set(key, value)
    return session


def _sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds the sample tables in {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
