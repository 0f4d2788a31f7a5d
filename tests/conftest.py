"""Shared fixtures for Spark sessions and test data paths."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetlake.operators.ordered import SLICE_ROWS_SETTING
from fleetlake.session import build_session, local_settings

pytest.register_assert_rewrite("tests.sql_comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        **local_settings(cores=2, memory="4g"),
        "spark.default.parallelism": "2",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    # Tests run many plans on few rows, so the optimising JIT compiler is not worth its overhead.
    settings["spark.driver.extraJavaOptions"] += " -XX:TieredStopAtLevel=1"
    # Mimic a cluster: failed tasks are retried, and executors cannot import this package.
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.chdir(tmp_path_factory.mktemp("executor"))
        session = build_session("tests", "local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def crowded_spark(spark: SparkSession) -> SparkSession:
    """Return a session that simulates large inputs: no auto-broadcast and tiny window slices.

    It also uses a time zone with DST transitions, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.session.timeZone", "Europe/London")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(SLICE_ROWS_SETTING, "2")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the ``sf0.001``, ``sf0.01`` and ``sf0.1`` datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds the sample tables",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])
