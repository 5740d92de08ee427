"""Shuffle file cleanup that limits a multi-step job's disk usage to that of its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in the block as soon as it completes.

    Intended for steps that end by writing a table, from which a lost executor's work can be
    recomputed. Without this, shuffle files remain until garbage collection triggers their cleanup.
    An existing session setting is left unchanged.
    """
    if spark.conf.get(CLEANUP_SETTING, None) is not None:
        yield
        return
    spark.conf.set(CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.unset(CLEANUP_SETTING)
