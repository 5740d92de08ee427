"""Tests for versioned tables and the shared scratch directory."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from citeloom.session import run_concurrently
from citeloom.sources import scratch
from citeloom.sources.store import Store
from citeloom.sources.tables import create_literal_df
from citeloom.sources.versioned import VersionedTables


@pytest.fixture
def tables(spark, tmp_path):
    return VersionedTables(spark, tmp_path)


def rows(spark, **values):
    return create_literal_df(
        spark, [{"k": k, "v": v} for k, v in values.items()], "k string, v int"
    )


def list_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_draft_is_visible_to_readers_only_after_publish(spark, tables):
    first_version = tables.publish({"t": rows(spark, a=1)})
    with tables.draft() as draft:
        draft.replace("t", rows(spark, a=2))
        assert (draft.read("t").first().v, tables.read("t").first().v) == (2, 1)
        draft.publish()
    assert (first_version.read("t").first().v, tables.read("t").first().v) == (1, 2)


def test_failed_job_cleans_up_only_its_own_files(spark, tables, tmp_path):
    (tmp_path / "notes.txt").write_text("someone else's")
    tables.publish({"t": rows(spark, a=1)})
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(InterruptedError), tables.draft() as draft:
        draft.upsert("t", rows(spark, a=2), ["k"])
        raise InterruptedError
    assert set(tmp_path.rglob("*")) == paths_before


def test_second_concurrent_publish_is_rejected(spark, tables):
    with tables.draft() as stale_draft:
        stale_draft.replace("t", rows(spark, slow=1))
        tables.publish({"t": rows(spark, quick=1)})
        with pytest.raises(FileExistsError):
            stale_draft.publish()
    assert tables.read("t").first().k == "quick"


def test_missing_table_or_store_raises(spark, tables):
    with pytest.raises(LookupError):
        tables.read("nothing")
    with pytest.raises(FileNotFoundError):
        Store.open(spark, tables.location)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    (file,) = list_input_files(scratch.materialize(rows(spark, a=1)))
    assert file.is_relative_to(urlparse(checkpoint_dir).path)


def test_cluster_without_checkpoint_dir_raises():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty=lambda name: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(
            SimpleNamespace(sparkContext=spark_context, conf={}), "table"
        )


def test_only_materialized_tables_are_deleted(spark, tables):
    published_df = tables.publish({"t": rows(spark, a=1)}).read("t")
    materialized_df = scratch.materialize(published_df)
    scratch.delete_materialized(published_df, materialized_df)
    assert [
        list_input_files(df)[0].exists() for df in (published_df, materialized_df)
    ] == [True, False]


def test_scratch_scope_cleans_up_files_written_by_its_threads(spark):
    unscoped_df = scratch.materialize(rows(spark, a=1))
    with scratch.scratch_scope(spark):
        (scoped_df,) = run_concurrently(spark, lambda: scratch.materialize(unscoped_df))
    assert [list_input_files(df)[0].exists() for df in (unscoped_df, scoped_df)] == [
        True,
        False,
    ]
