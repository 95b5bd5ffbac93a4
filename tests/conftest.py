import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from signalmill.operators import joins, partitioning
from signalmill.session import build_session
from tests.support import TableFolder


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a half-hour UTC offset to expose results that depend on the session time zone.
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*, 2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory of the sample tables for all scale factors."""
    error_message = (
        "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
    )
    return os.environ.get("TEST_DATA_DIR") or pytest.fail(error_message, pytrace=False)


@pytest.fixture(scope="session")
def sample_dir(data_root: str) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture
def tables(spark: SparkSession, tmp_path) -> TableFolder:
    return TableFolder(tmp_path / "tables")


@pytest.fixture
def out_dir(tmp_path) -> str:
    return str(tmp_path / "out")


@pytest.fixture
def many_partitions(spark: SparkSession, monkeypatch) -> Iterator[None]:
    """Simulate large tables by disabling partition coalescing, broadcast joins and small-input optimizations."""
    monkeypatch.setattr(partitioning, "MAX_SMALL_INPUT_BYTES", -1)
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
