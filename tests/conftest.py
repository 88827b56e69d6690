"""Shared fixtures."""

import os
from pathlib import Path

import pytest

from pricewalk.session import build_session
from pricewalk.sources.warehouse import Warehouse
from tests.building import settings
from tests.odd_rows import write_snapshot_with_edge_cases

# Tests run many tiny query plans once each, so full JIT optimisation is not worth its cost.
_FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        local_cores=4,
        settings={
            "spark.log.level": "OFF",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _FAST_STARTUP_JVM_OPTIONS,
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """The folder that holds the snapshots sf0.001, sf0.01 and sf0.1."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(data_root, tmp_path_factory):
    """The smallest snapshot with edge-case rows added to every table."""
    return write_snapshot_with_edge_cases(
        data_root / "sf0.001", tmp_path_factory.mktemp("odd")
    )


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_large(spark):
    """Disable automatic broadcast joins to exercise the code paths used for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
