"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Writing a table there cuts its lineage and survives the loss of any executor. Unlike a cache it
also tells the optimizer the table's real size, so Spark broadcasts it only if it is small.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from citeloom.sources.paths import SharedPath

BROADCAST_BYTES_SETTING = "spark.citeloom.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 8 * 2**20

# A local property of the Spark context, so threads started for a job inherit the job's scope.
_SCOPE_PROPERTY = "citeloom.scratchScope"

_application_folders: dict[tuple[str, str], str] = {}
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors.

    It is deleted when the enclosing ``scratch_scope`` exits or, without one, at application exit.
    """
    parent = spark.sparkContext.getLocalProperty(
        _SCOPE_PROPERTY
    ) or _application_folder(spark)
    return f"{parent}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch files on exit, so long-running streams do not accumulate them."""
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_PROPERTY)
    folder = scratch_folder(spark, "scope")
    sc.setLocalProperty(_SCOPE_PROPERTY, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_scope)
        SharedPath(spark, folder).remove()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly write ``rows`` to a scratch folder and return a DataFrame that reads them back."""
    spark = rows.sparkSession
    folder = scratch_folder(spark, "table")
    rows.write.parquet(folder)
    materialized_df = spark.read.schema(rows.schema).parquet(folder)
    _materialized_paths[materialized_df] = folder
    return materialized_df


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether ``df`` is materialized and its files are within the broadcast threshold."""
    return df in _materialized_paths and fits_broadcast(
        df.sparkSession, _materialized_paths[df]
    )


def fits_broadcast(spark: SparkSession, folder: str) -> bool:
    """Return whether a folder's total size is within the broadcast threshold."""
    threshold = int(
        spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return SharedPath(spark, folder).size() <= threshold


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if it is within the threshold.

    Use when the other side is expensive to shuffle. Above the threshold, Spark plans as usual.
    """
    materialized_df = materialize(rows)
    return (
        materialized_df.hint("broadcast")
        if is_broadcastable(materialized_df)
        else materialized_df
    )


def union_materialized(dfs: Sequence[DataFrame]) -> DataFrame:
    """Read same-schema materialized tables in one scan, which plans faster than a long union."""
    reader = dfs[0].sparkSession.read.schema(dfs[0].schema)
    return reader.parquet(*(_materialized_paths[df] for df in dfs))


def delete_materialized(*dfs: DataFrame | None) -> None:
    """Delete the files of DataFrames returned by ``materialize``. Other arguments are ignored."""
    for df in dfs:
        if df is not None and (folder := _materialized_paths.pop(df, None)):
            SharedPath(df.sparkSession, folder).remove()


def _application_folder(spark: SparkSession) -> str:
    root = _shared_root(spark)
    cache_key = (root, spark.sparkContext.applicationId)
    if cache_key not in _application_folders:
        folder = SharedPath(spark, root) / f"citeloom-{uuid4().hex}"
        folder.create_temporary_folder()
        _application_folders[cache_key] = str(folder)
    return _application_folders[cache_key]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
