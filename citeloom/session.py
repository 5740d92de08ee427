"""SparkSession configuration and a helper for running independent actions concurrently."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# Static settings that take effect only at application startup.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Loops and micro-batches reuse plans, but the default codegen cache is too small for one plan.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Disable per-session class loaders so generated code is compiled once for all sessions.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression costs seconds on wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Records compress so well that the 1 MB default would coalesce a small batch to one partition.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for the jobs, which also run on any other session."""
    builder = SparkSession.builder.appName("citeloom")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(config or {})}).getOrCreate()
    for name, value in DEFAULT_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks do not leave the cluster idle.

    Results are returned in input order. A failure is raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
