"""Helpers for materializing intermediate results in the shared checkpoint directory, so they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

MAX_CONCURRENT_ACTIONS = 20
RUNAWAY_ESTIMATE = 2**256
# For iterative jobs that manage their own partitioning: avoids replanning and recompiling many similar stages.
FIXED_PLANS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.codegen.useIdInClassName": "false",
}

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    with _folder_lock:
        if sc.getCheckpointDir() is None:
            checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
            if checkpoint_dir is None and not sc.master.startswith("local"):
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that every executor can reach."
                )
            sc.setCheckpointDir(
                checkpoint_dir or tempfile.mkdtemp(prefix="tremorlake-")
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and fully qualified ``Path`` for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hadoop_path)


def get_folder_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, qualified_path = resolve_hadoop_path(spark, path)
    return fs.getContentSummary(qualified_path).getLength()


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. It is based on file sizes and does not trigger a Spark job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and truncate its lineage.

    A checkpoint inherits its plan's size estimate, and joins multiply estimates, so in a loop they would grow without
    bound. If the estimate exceeds ``RUNAWAY_ESTIMATE``, ``df`` is instead written to Parquet and read back, which
    resets the estimate to the actual file size.
    """
    spark = df.sparkSession
    get_shared_folder(spark)
    if estimate_size_bytes(df) <= RUNAWAY_ESTIMATE:
        return df.checkpoint()
    df.write.parquet(path := new_scratch_path(spark, "rows"))
    return spark.read.schema(df.schema).parquet(path)


def materialize_measured(
    df: DataFrame, **aggregates: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate the named SQL aggregates in the same pass."""
    observation = Observation()
    metric_exprs = [
        expr(f"{aggregate} AS {name}") for name, aggregate in aggregates.items()
    ]
    return materialize(df.observe(observation, *metric_exprs)), observation.get


def materialize_and_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass."""
    materialized_df, metrics = materialize_measured(df, n_rows="count(*)")
    return materialized_df, metrics["n_rows"]


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override the session configuration within a ``with`` block, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    changed_keys = [key for key in settings if settings[key] != original_settings[key]]
    for key in changed_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in changed_keys:
            spark.conf.set(key, original_settings[key])


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
