"""Shared fixtures for the Spark session and the test datasets."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from shelfstream.operators.skew import BROADCAST_BYTES_SETTING, SLICE_ROWS_SETTING
from tests import odd_tables
from tests.support import DataFolder, settings

# Force small datasets through the code paths used for hot keys and large joins on a cluster.
LARGE_DATA_CONF = {
    SLICE_ROWS_SETTING: "4",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

DATA_FOLDERS = ["shop", "odd", "odd, as if large", "empty"]

_SHORT_QUERY_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        # The optimizing JIT and concurrent GC aren't worth the cost for thousands of tiny queries.
        .config("spark.driver.extraJavaOptions", _SHORT_QUERY_JVM_OPTIONS)
        .config("spark.sql.shuffle.partitions", "8")
        # The March 2024 DST transition exposes any dependence on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Lets the many short streaming queries share their compiled code.
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the data folders.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def shop(data_root) -> DataFolder:
    return DataFolder(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> DataFolder:
    seed = int(os.environ.get("ODD_TABLES_SEED", "1"))
    return DataFolder.of(tmp_path_factory.mktemp("odd"), odd_tables.build(seed))


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> DataFolder:
    tables = {name: table.slice(0, 0) for name, table in odd_tables.build(0).items()}
    return DataFolder.of(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=DATA_FOLDERS)
def data(request) -> DataFolder:
    """Parametrize a test over all datasets."""
    fixture_name, _, large_suffix = request.param.partition(",")
    if large_suffix:
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(fixture_name)
