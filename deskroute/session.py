"""Utilities for creating a Spark session, serializing modules for executors and running actions concurrently."""

import sys
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Each Spark task holds several off-heap copies of its Arrow batch, and large rows quickly reach the 64 MB default.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session for the CLI and tests. The jobs themselves run on any session."""
    builder = SparkSession.builder.appName("deskroute").config(map=_SESSION_DEFAULTS)
    if master:
        builder = builder.master(master)
    return builder.config(map=settings or {}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions, which is also the useful upper limit for salting a hot key."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Reduce the size of the Arrow batches sent to Python workers, unless it is already configured."""
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def pickle_module_by_value(module_name: str) -> None:
    """Register a module for pickling by value, so it does not need to be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], max_workers: int = 8
) -> list[Result]:
    """Submit independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
