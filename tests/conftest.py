"""Shared fixtures for the Spark session and the captured test data directories."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from sensorlake.cluster import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    get_session,
    session_settings,
)

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    session = get_session(
        "sensorlake-tests",
        extra={
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def as_if_huge(spark) -> Iterator[None]:
    """Force the large-input code paths on small inputs: keys are split as hot keys and broadcasts are disabled."""
    settings = {
        HOT_KEY_ROWS: 4,
        BROADCAST_ROWS: 0,
        "spark.sql.shuffle.partitions": 24,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture(params=["small", "huge"])
def at_any_size(request) -> None:
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
