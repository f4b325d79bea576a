"""SparkSession setup for the CLI and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

_DEFAULT_CONFIG = {
    "spark.app.name": "flightmart",
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Micro-batches and iterative jobs repeat the same plans, so keep their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def get_session(overrides: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and partition counts are left to spark-submit."""
    return SparkSession.builder.config(
        map={**_DEFAULT_CONFIG, **(overrides or {})}
    ).getOrCreate()


def bind_to_session(spark: SparkSession, action: Callable[..., T]) -> Callable[..., T]:
    """Wrap ``action`` to inherit the caller's job group, pool and tags in another thread."""
    return inheritable_thread_target(spark)(action)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't idle the cluster."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(bind_to_session(spark, action)) for action in actions]
    return [future.result() for future in futures]
