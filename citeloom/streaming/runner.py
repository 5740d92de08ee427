"""Apply each micro-batch of a stream exactly once to a set of versioned tables."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citeloom.sources.paths import SharedPath
from citeloom.sources.scratch import scratch_scope
from citeloom.sources.versioned import Draft, VersionedTables


def start_versioned_stream(
    tables: VersionedTables,
    stream: DataFrame,
    query_name: str,
    apply_batch: Callable[[Draft, DataFrame], object],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that writes each micro-batch to a draft via ``apply_batch`` and publishes it.

    The batch ID is committed with the data, so a batch replayed after a restart is skipped. With a
    ``trigger_interval`` such as "1 minute", the query keeps running; otherwise it stops after
    processing the available data. The checkpoint is stored under ``query_name`` alongside the
    tables. The stream itself must be stateless: a job must keep all of its state in its tables.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # A new checkpoint gets a new query ID, so a stream started from scratch skips no batches.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with scratch_scope(spark), tables.draft() as draft:
            if batch_id <= draft.progress.get(query_id, -1):
                return
            apply_batch(draft, batch)
            draft.progress[query_id] = batch_id
            draft.publish()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", _checkpoint_path(tables, query_name))
        .trigger(**trigger)
        .start()
    )


def list_batch_files(tables: VersionedTables, query_name: str) -> DataFrame:
    """Return the ``path`` of each file in the current micro-batch, even if it produced no rows.

    Paths are read from the file source's log in the checkpoint to avoid another directory listing.
    """
    spark = tables.spark
    checkpoint = SharedPath(tables.spark, _checkpoint_path(tables, query_name))

    def read_log_offset(batch_id: int) -> int:
        offsets = (checkpoint / f"offsets/{batch_id}").read_text()
        return json.loads(offsets.splitlines()[-1])["logOffset"]

    current_batch_id = int(spark.sparkContext.getLocalProperty("streaming.sql.batchId"))
    start_offset = read_log_offset(current_batch_id - 1) + 1 if current_batch_id else 0
    log_offsets = range(start_offset, read_log_offset(current_batch_id) + 1)
    entries = spark.read.schema("path string, batchId bigint").json(
        [
            f"{checkpoint}/sources/0/{{{offset},{offset}.compact}}"
            for offset in log_offsets
        ]
    )
    return entries.filter(entries.batchId >= start_offset).select("path")


def _checkpoint_path(tables: VersionedTables, query_name: str) -> str:
    return f"{tables.location}/streams/{query_name}"
