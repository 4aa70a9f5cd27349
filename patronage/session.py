"""Spark session setup and concurrent execution of independent actions."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These options do not affect results: the library also runs in any caller-provided session.
SESSION_DEFAULTS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ONE_FILE_PER_TASK = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "32m",
}


def start_session(
    app_name: str = "patronage", options: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session; master, memory and shuffle partitions come from ``options`` or ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_DEFAULTS, **(options or {})})
        .getOrCreate()
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def with_one_file_per_task(spark: SparkSession) -> SparkSession:
    """Clone the session so that each scan task reads a split of a single file, small enough to sort in memory."""
    return _clone_session(spark, _ONE_FILE_PER_TASK)


def with_deterministic_splits(spark: SparkSession) -> SparkSession:
    """Clone the session so that every scan of the same files uses the same splits, even if executors scale."""
    key = "spark.sql.files.minPartitionNum"
    parallelism = (
        spark.conf.get("spark.sql.leafNodeDefaultParallelism", None)
        or spark.sparkContext.defaultParallelism
    )
    return _clone_session(spark, {key: spark.conf.get(key, None) or str(parallelism)})


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so that low-parallelism stages do not leave executors idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


def _clone_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **options}.items():
        # Keys without the "spark." prefix configure the storage client.
        if session.conf.isModifiable(key) or not key.startswith("spark."):
            session.conf.set(key, value)
    return session
