"""Tests that streams match the batch queries under incremental input, restarts and crashes."""

import json
import os
import time
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from citeloom.plans.importing import import_files
from citeloom.queries import streams, streams_sql
from citeloom.schemas import (
    CITATION_UPDATES,
    PAPER_AUTHORS,
    PAPERS,
    RAW_WORKS,
    STORED_TABLES,
    WORK_FILES,
)
from citeloom.settings import ImportSettings
from citeloom.sources import work_files
from citeloom.sources.store import REJECTED_RECORDS, UNUSABLE_FILES, Store
from citeloom.sources.tables import read_table, read_version, stream_table
from citeloom.sources.versioned import Draft, VersionedTables
from citeloom.streaming.citations import AuthorCitations
from citeloom.streaming.counts import COUNTED_WORKS
from citeloom.streaming.ingest import watch_folder
from citeloom.streaming.runner import list_batch_files, start_versioned_stream
from tests.support import (
    authorship,
    bag,
    configured,
    collect_as_dict,
    fetch_duckdb_rows,
    work,
)

# Source table and arrival order per stream. Two must be order-independent, so they use hash order.
STREAMS = {
    "stream_ingest": (WORK_FILES, ["landed_at", "file_name"]),
    "stream_retraction_alerts": (RAW_WORKS, ["fetched_at", "ord"]),
    "stream_relevant_counts": (RAW_WORKS, ["hash(ord)"]),
    "stream_author_citations": (CITATION_UPDATES, ["hash(update_id)"]),
}


def age(files, days):
    timestamp = int(time.time()) - days * 86_400
    for file in files:
        os.utime(file, (timestamp, timestamp))


def make_failing_publish(publishing):
    """Return a ``Draft.publish`` stub that crashes the stream just before or after publishing."""
    original_publish = Draft.publish

    def failing_publish(draft):
        if publishing:
            original_publish(draft)
        raise InterruptedError("a crash made up for the test")

    return failing_publish


@pytest.mark.parametrize("name", STREAMS)
def test_incremental_stream_matches_batch_despite_crashes_and_backdated_files(
    spark, odd_dir, tmp_path, monkeypatch, name
):
    table, arrival_order = STREAMS[name]
    for stored in STORED_TABLES:
        (tmp_path / f"{stored.name}.parquet").symlink_to(
            Path(odd_dir) / f"{stored.name}.parquet"
        )
    batch_col = F.ntile(3).over(Window.orderBy(*map(F.expr, arrival_order)))
    source_df = read_table(spark, odd_dir, table).withColumn("instalment", batch_col)

    def run_stream():
        return getattr(streams, name)(spark, str(tmp_path), str(tmp_path / "output"))

    source_dir = tmp_path / f"{table.name}.parquet"
    for batch_number in (1, 2, 3):
        existing_files = set(source_dir.glob("part-*"))
        batch_df = source_df.filter(F.col("instalment") == batch_number).drop(
            "instalment"
        )
        batch_df.write.mode("append").parquet(str(source_dir))
        age(
            set(source_dir.glob("part-*")) - existing_files,
            days=30 * (batch_number - 1),
        )
        if batch_number < 3:
            with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
                patch.setattr(
                    Draft, "publish", make_failing_publish(publishing=batch_number == 2)
                )
                run_stream()
        run_stream()
    assert bag(run_stream()) == bag(
        fetch_duckdb_rows(odd_dir, getattr(streams_sql, name.upper()))
    )


def test_streaming_counts_store_one_row_per_work_without_state_store(
    spark, odd_dir, tmp_path
):
    counts_df = streams.stream_relevant_counts(spark, odd_dir, str(tmp_path))
    stored_works = bag(VersionedTables(spark, tmp_path).read(COUNTED_WORKS.name))
    assert (
        len(stored_works)
        == stored_works.total()
        == sum(row.works for row in counts_df.collect())
    )
    assert not list(tmp_path.glob("streams/*/state"))


def test_author_citations_rebase_onto_newer_store_version(spark, odd_dir, tmp_path):
    version = read_version(spark, odd_dir, PAPERS, PAPER_AUTHORS)
    overrides = {
        PAPER_AUTHORS.name: version.read(PAPER_AUTHORS.name).filter("is_corresponding")
    }
    updates_stream = stream_table(spark, odd_dir, CITATION_UPDATES, files_per_batch=1)
    old_citations = AuthorCitations(
        replace(version, initial=version.initial | overrides), tmp_path
    )
    old_citations.start(updates_stream).awaitTermination()
    new_citations = AuthorCitations(version, tmp_path)
    new_citations.rebase()
    assert bag(new_citations.read()) == bag(
        fetch_duckdb_rows(odd_dir, streams_sql.STREAM_AUTHOR_CITATIONS)
    )


def test_watch_folder_matches_single_batch_import(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    stream_store = Store(spark, tmp_path / "streamed")
    batch_store = Store(spark, tmp_path / "imported")

    def write_and_ingest(contents, days_ago):
        for name, content in contents.items():
            (landing_dir / name).write_text(
                "" if content is None else json.dumps(content)
            )
        age((landing_dir / name for name in contents), days_ago)
        watch_folder(
            str(landing_dir), stream_store, ImportSettings()
        ).awaitTermination()

    tied_files = {
        f"{name}.json": [work("W1", cited_by_count=n)]
        for n, name in enumerate("abcdef")
    }
    tied_files["a.json"] = [
        work("W1", doi="10.1/a", type="review"),
        work("W2", doi="10.1/a"),
    ]
    write_and_ingest(tied_files | {"object.json": {"error": "busy"}}, days_ago=0)
    write_and_ingest({"empty.json": None}, days_ago=0)
    with configured(spark, {work_files.WHOLE_FILE_BYTES_SETTING: "100"}):
        write_and_ingest(
            {"late.json": [work("W3", authorships=[authorship("A2")]), work(None)]},
            days_ago=30,
        )
    import_files(
        work_files.read_folder(spark, str(landing_dir)), batch_store, ImportSettings()
    )

    assert stream_store.current().number == 3
    for name in (
        *(table.name for table in STORED_TABLES),
        REJECTED_RECORDS,
        UNUSABLE_FILES,
    ):
        assert bag(stream_store.read(name)) == bag(batch_store.read(name))
    papers = collect_as_dict(
        stream_store.corpus().papers, "paper_id", "cited_by_count", "paper_type"
    )
    assert papers == {"W1": (5, "review"), "W3": (0, None)}
    unusable_files = collect_as_dict(
        stream_store.read(UNUSABLE_FILES), "file_name", "status"
    )
    assert unusable_files == {"object.json": "not_array", "empty.json": "invalid_json"}


def test_micro_batch_lists_only_its_own_files(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    tables = VersionedTables(spark, tmp_path / "tables")
    batches = []
    landing_dir.mkdir()

    def record_batch(draft, batch_df):
        (landing_dir / f"during {len(batches)}.json").write_text("[]")
        files_df = work_files.add_skipped_files(
            batch_df, list_batch_files(tables, "noting")
        )
        batches.append(collect_as_dict(files_df, "file_name", "content"))

    with configured(spark, {"spark.sql.streaming.fileSource.log.compactInterval": "2"}):
        for batch_number in range(3):
            (landing_dir / f"empty {batch_number}.json").touch()
            stream = work_files.stream_folder(spark, str(landing_dir))
            start_versioned_stream(
                tables, stream, "noting", record_batch
            ).awaitTermination()
    assert batches == [
        {"empty 0.json": None},
        {"empty 1.json": None, "during 0.json": "[]"},
        {"empty 2.json": None, "during 1.json": "[]"},
    ]
