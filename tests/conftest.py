"""Shared fixtures, including the local Spark session used by all tests."""

import pytest
from pyspark.sql import SparkSession

from tremorlake.operators import skew
from tremorlake.session import build_session
from tremorlake.store import Store

# Thousands of tiny jobs run faster without the optimizing JIT compiler and the concurrent garbage collector.
JAVA_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JAVA_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
            # Use a large UTC offset to verify that results do not depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store.at(spark, tmp_path / "store")


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing and automatic broadcast joins so small tables shuffle like large ones."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture
def as_if_vast(many_partitions, monkeypatch):
    """Lower the size thresholds to force the code paths for large inputs."""
    monkeypatch.setattr(skew, "ONE_TASK_BYTES", 0)
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
