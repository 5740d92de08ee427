"""Streaming ingestion of landed files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from citeloom.plans.importing import merge_files
from citeloom.settings import ImportSettings
from citeloom.sources import work_files
from citeloom.sources.store import Store
from citeloom.sources.versioned import Draft
from citeloom.streaming.runner import list_batch_files, start_versioned_stream

_QUERY_NAME = "ingest"


def start_ingest(
    files: DataFrame,
    store: Store,
    settings: ImportSettings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest a stream of files, which must arrive in the order in which they landed.

    Each file is treated as a separate batch, so the result does not depend on micro-batch size.
    A micro-batch reads and rewrites only the affected partitions.
    """
    return start_versioned_stream(
        store,
        files,
        _QUERY_NAME,
        lambda draft, batch: merge_files(draft, batch, settings),
        trigger_interval,
    )


def watch_folder(
    path: str,
    store: Store,
    settings: ImportSettings,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Ingest files of any size as they land in a folder, reporting empty files as unusable."""

    def apply_batch(draft: Draft, batch: DataFrame) -> None:
        files = work_files.add_skipped_files(
            batch, list_batch_files(store, _QUERY_NAME)
        )
        merge_files(draft, files, settings)

    return start_versioned_stream(
        store,
        work_files.stream_folder(store.spark, path),
        _QUERY_NAME,
        apply_batch,
        trigger_interval,
    )
