"""Shared fixtures for the Spark session and test data folders."""

import os
from pathlib import Path

import pytest

from mailsieve.operators.lookup import BROADCAST_LIMIT_SETTING
from mailsieve.session import build_session
from tests import odd_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    overrides = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.shuffle.partitions": "8",
        # Fail any test in which the optimizer reduces a join to a cross join.
        "spark.sql.crossJoin.enabled": "false",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", overrides)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("odd_tables"))
    odd_tables.build(folder)
    return folder


@pytest.fixture(params=["odd_dir", "tiny_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the hand-built edge-case tables and the smallest supplied dataset."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def nothing_fits(spark):
    """Disable broadcasting by treating every table as too large."""
    with settings(
        spark,
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing, so that small inputs still span many range partitions."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def tiny_file_splits(spark):
    """Limit file splits to a few kilobytes, so that a small file is read by many tasks."""
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        yield


@pytest.fixture
def tiny_arrow_batches(spark):
    """Limit Arrow batches to seven rows, so that groups and mini-batches cross batch boundaries."""
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield
