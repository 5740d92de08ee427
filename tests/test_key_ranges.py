"""Tests for key-range partitioned tables: partition pruning and incremental rewrites."""

import json
import random
from contextlib import contextmanager

import pyarrow.parquet as pq
import pytest

from citeloom.operators.edits import TableEdit
from citeloom.operators.metrics import recompute_author_metrics
from citeloom.plans import mending
from citeloom.plans.audit import check_papers
from citeloom.plans.daily import run_daily
from citeloom.plans.deploy import deploy_store
from citeloom.plans.importing import import_records
from citeloom.plans.upkeep import apply_edits, cascade_delete, refresh_citations
from citeloom.queries import SETTINGS, streams
from citeloom.schemas import (
    AUTHOR_PAPERS,
    CITATION_UPDATES,
    CONCEPTS,
    PAPER_AUTHORS,
    PAPERS,
    RAW_WORKS,
    REMOVALS,
    STORED_TABLES,
)
from citeloom.settings import ImportSettings
from citeloom.sources.key_ranges import PARTITION_ROWS_SETTING
from citeloom.sources.store import Store, append_to_log
from citeloom.sources.tables import create_literal_df, read_corpus
from citeloom.sources.versioned import VersionedTables
from citeloom.streaming.citations import TOTALS
from citeloom.streaming.counts import COUNTED_WORKS, COUNTS
from tests.support import (
    RUN_TIMESTAMP,
    authorship,
    bag,
    configured,
    corpus,
    get_prunable_files,
    get_input_files,
    create_df,
    collect_as_dict,
    unreadable,
    work,
    works,
)

KEY_COLUMNS = ["a", "b"]
PAPER_COUNT = 120
REPAIR_JOBS = {
    "papers": lambda store: mending.merge_duplicate_papers(store, SETTINGS.imports),
    "authors": mending.merge_split_authors,
    "repair": lambda store: mending.repair_store(store, SETTINGS)[0],
}


@pytest.fixture(autouse=True)
def small_partitions(spark):
    with configured(spark, {PARTITION_ROWS_SETTING: "10"}):
        yield


@pytest.fixture
def store(spark, tmp_path):
    """Create a store in which paper n has n citations and is linked to authors n and n + 1.

    The last paper's second author is missing from the authors table. Papers 150 and 151 share
    a DOI, and authors 150 and 151 share an ORCID.
    """
    numbers = range(100, 100 + PAPER_COUNT)
    shared_ids = dict.fromkeys((150, 151), "shared")
    common_fields = {"title": "Stored", "author_count": 2, "referenced_works_count": 0}
    initial_corpus = corpus(
        spark,
        [
            common_fields
            | {"paper_id": f"W{n}", "doi": shared_ids.get(n), "cited_by_count": n}
            for n in numbers
        ],
        [
            {"author_id": f"A{n}", "display_name": "Stored", "orcid": shared_ids.get(n)}
            for n in numbers
        ],
        [
            {"paper_id": f"W{n}", "author_id": f"A{n + offset}"}
            for n in numbers
            for offset in (0, 1)
        ],
    )
    store = Store(spark, tmp_path / "store")
    deploy_store(initial_corpus, store)
    return store


def pairs(spark, values_by_key):
    rows = [{"a": a, "b": b, "v": v} for (a, b), v in values_by_key.items()]
    return create_literal_df(spark, rows, "a string, b int, v int")


@contextmanager
def rewriting_only(store, papers, authors):
    """Assert that only the partitions for the given papers and authors are rewritten.

    Yields the other files, which must make up at least 60% of each table's files.
    """
    prunable_files = {}
    for table in (*STORED_TABLES, AUTHOR_PAPERS):
        column, df = table.key[0], store.read(table.name)
        prunable_files[table.name] = get_prunable_files(
            df, column, *(papers if column == "paper_id" else authors)
        )
        assert len(prunable_files[table.name]) >= 0.6 * len(get_input_files(df))
    yield set().union(*prunable_files.values())
    assert all(
        files <= get_input_files(store.read(name))
        for name, files in prunable_files.items()
    )


@contextmanager
def touching_only(store, papers, authors):
    """Assert that only the partitions for the given papers and authors are read or rewritten."""
    with rewriting_only(store, papers, authors) as prunable_files, unreadable(
        prunable_files
    ):
        yield


def assert_tables_in_sync(store):
    current = store.corpus()
    assert bag(current.authors) == bag(recompute_author_metrics(current))
    assert bag(store.read(AUTHOR_PAPERS.name)) == bag(
        current.paper_authors[[*AUTHOR_PAPERS.key]]
    )


def test_upserts_match_dict_updates_and_full_write_partitioning(spark, tmp_path):
    rng, expected = random.Random(1), {}
    leading_keys = [
        "",
        "\x00",
        "a",
        "a\x00b",
        "a\x01",
        "ab",
        "é",
        "\uffff",
        "\U0001d400",
        "z" * 300,
    ]
    tables = VersionedTables(spark, tmp_path, {"t": pairs(spark, {})})
    for batch_id, batch_size in enumerate((0, 1, 200, 3, 0, 40)):
        updates = {
            (rng.choice(leading_keys), rng.randrange(40)): batch_id
            for _ in range(batch_size)
        }
        with tables.draft() as draft:
            draft.upsert("t", pairs(spark, updates), KEY_COLUMNS)
            draft.publish()
        expected |= updates
        assert bag(tables.read("t")) == bag((*key, v) for key, v in expected.items())
    with tables.draft() as draft:
        draft.replace_by_key("whole", pairs(spark, expected), KEY_COLUMNS)
        assert draft.tables["whole"].folders.keys() == draft.tables["t"].folders.keys()
    for leading_key in leading_keys:
        keys_df = pairs(spark, {(leading_key, 0): 0}).select("a")
        pruned_df = tables.current().read("t", keys_df)
        assert {key for key in expected if key[0] == leading_key} <= {
            row[:2] for row in pruned_df.collect()
        }
        assert (
            len(get_input_files(pruned_df)) < len(get_input_files(tables.read("t"))) / 2
        )


def test_skewed_leading_key_spans_partitions_and_empty_partitions_are_dropped(
    spark, tmp_path
):
    df = pairs(spark, {("hot", n): 0 for n in range(300)} | {(None, None): 1})
    with VersionedTables(spark, tmp_path).draft() as draft:
        draft.replace_by_key("t", df, KEY_COLUMNS)
        assert (
            max(
                pq.read_metadata(file).num_rows
                for file in get_input_files(draft.read("t"))
            )
            < 100
        )
        draft.rewrite(
            "t",
            df.filter("v = 0").select("a"),
            lambda existing_df: existing_df.filter("v = 1"),
        )
        assert draft.read("t", df.select(KEY_COLUMNS)).collect() == [(None, None, 1)]
        assert len(draft.tables["t"].folders) == 1
        with pytest.raises(ValueError, match="leading"):
            draft.rewrite("t", df.select("b"), lambda existing_df: existing_df)


def test_append_to_log_deduplicates_keys_including_nulls(spark, tmp_path):
    first = {("a", n): 1 for n in (None, *range(50))}
    second = {("a", None): 2, (None, 7): 2}
    with VersionedTables(spark, tmp_path).draft() as draft:
        for batch in ({}, first, second, second):
            append_to_log(draft, "log", pairs(spark, batch), KEY_COLUMNS)
        assert bag(draft.read("log")) == bag(
            (*key, v) for key, v in (second | first).items()
        )


def test_small_import_reads_and_rewrites_only_affected_partitions(spark, store):
    """W150 loses its citations, so its two authors' metrics are recomputed from W149 to W151."""
    authorships = [authorship("A150"), authorship("A999")]
    batch_df = works(
        spark,
        work("W150", authorships=authorships),
        work("W999", authorships=authorships),
    )
    with touching_only(
        store, ("W149", "W150", "W151", "W999"), ("A150", "A151", "A999")
    ):
        assert import_records(batch_df, store, ImportSettings()).succeeded
    after = store.corpus()
    assert [df.count() for df in after] == [PAPER_COUNT + 1] * 2 + [2 * PAPER_COUNT + 3]
    assert bag(after.authors) == bag(recompute_author_metrics(after))


def test_batch_checks_ignore_unrelated_violations_but_detect_duplicate_doi(
    spark, store, tmp_path
):
    """No stored paper has a year, so a full check would fail. Prunable link files are corrupted."""
    concept = {"id": "C", "display_name": "Artificial intelligence"}
    authorships = [authorship("A999", position="first")]
    batch_df = works(
        spark, work("W999", authorships=authorships, concepts=[concept | {"score": 1}])
    )
    concepts_df = create_df(spark, CONCEPTS, [concept])
    reports = VersionedTables(spark, tmp_path / "own")
    with unreadable(
        get_prunable_files(
            store.read(PAPER_AUTHORS.name), "paper_id", "W149", "W150", "W999"
        )
    ):
        assert run_daily(
            batch_df, concepts_df, store, tmp_path, SETTINGS, check_batch=True
        ).succeeded
        paper_ids_df = create_df(spark, PAPERS, [{"paper_id": "W150"}]).select(
            "paper_id"
        )
        report = check_papers(store.current(), paper_ids_df, reports, SETTINGS.quality)
    assert store.read(PAPERS.name).count() == PAPER_COUNT + 1
    assert collect_as_dict(report.samples, "check_id", "offender") == {
        "1.2": "W150",
        "4.1": "shared",
    }
    duplicates = json.loads(
        collect_as_dict(report.samples, "check_id", "details")["4.1"]
    )["papers"]
    assert [paper["paper_id"] for paper in duplicates] == ["W150", "W151"]


def test_delete_reads_and_rewrites_only_affected_partitions(spark, store):
    removals = [
        {"entity": "paper", "entity_id": "W150"},
        {"entity": "author", "entity_id": "A151"},
    ]
    with touching_only(store, ("W149", "W150", "W151"), ("A150", "A151")):
        cascade_delete(create_df(spark, REMOVALS, removals), store)
    after = store.corpus()
    assert [df.count() for df in after] == [PAPER_COUNT - 1] * 2 + [2 * PAPER_COUNT - 3]
    assert bag(after.authors) == bag(recompute_author_metrics(after))


def test_paper_and_link_edits_read_and_rewrite_only_affected_partitions(spark, store):
    """W150 gets a new publication date, loses its citations and is reassigned from A151 to A149."""
    paper = {"paper_id": "W150", "publication_date": "2001-02-03"}
    deleted, inserted = (
        [{"paper_id": "W150", "author_id": author}] for author in ("A151", "A149")
    )
    link_edit = TableEdit(
        PAPER_AUTHORS,
        *(create_df(spark, PAPER_AUTHORS, rows) for rows in (deleted, inserted)),
    )
    affected_ids = ([f"{prefix}{n}" for n in range(148, 152)] for prefix in "WA")
    with touching_only(store, *affected_ids), store.draft() as draft:
        apply_edits(
            draft,
            link_edit,
            TableEdit(PAPERS, written=create_df(spark, PAPERS, [paper])),
        )
        draft.publish()
    totals = collect_as_dict(
        store.corpus().authors, "author_id", "total_papers", "total_citations"
    )
    assert [totals[f"A{n}"] for n in (149, 150, 151)] == [
        (3, 148 + 149),
        (2, 149),
        (1, 151),
    ]
    assert_tables_in_sync(store)


@pytest.mark.parametrize(
    ("job", "numbers", "lost"),
    [
        ("papers", (150, 151, 152), (1, 0, 1)),
        ("authors", (149, 150, 151), (0, 1, 1)),
        ("repair", (219, 220), (0, 0, 1)),
    ],
)
def test_repair_jobs_rewrite_only_affected_partitions(store, job, numbers, lost):
    counts_before = [df.count() for df in store.corpus()]
    with rewriting_only(store, *([f"{prefix}{n}" for n in numbers] for prefix in "WA")):
        REPAIR_JOBS[job](store)
    assert (
        tuple(count - df.count() for count, df in zip(counts_before, store.corpus()))
        == lost
    )
    assert_tables_in_sync(store)


def test_incremental_repair_matches_full_rewrite(spark, odd_dir, tmp_path, at_scale):
    incremental_store = Store(spark, tmp_path / "deployed")
    deploy_store(read_corpus(spark, odd_dir), incremental_store)
    for name, job in REPAIR_JOBS.items():
        before = incremental_store.corpus()
        full_rewrite_store = Store(spark, tmp_path / name, before)
        assert bag(job(incremental_store)) == bag(job(full_rewrite_store))
        actual = list(map(bag, incremental_store.corpus()))
        assert actual == list(map(bag, full_rewrite_store.corpus())) and actual != list(
            map(bag, before)
        )
    assert_tables_in_sync(incremental_store)


def test_citation_updates_read_only_affected_partitions(spark, store, tmp_path):
    data_dir = store.location
    output_dir = str(tmp_path / "totals")

    def append_update(update_id):
        fields = {
            "paper_id": "W150",
            "cited_by_count": 1000 * update_id,
            "update_id": update_id,
        }
        df = create_df(
            spark,
            CITATION_UPDATES,
            [fields | {"received_at": RUN_TIMESTAMP, "updated_date": RUN_TIMESTAMP}],
        )
        df.write.mode("append").parquet(f"{data_dir}/{CITATION_UPDATES.name}.parquet")
        return df

    append_update(1)
    totals_df = streams.stream_author_citations(spark, data_dir, output_dir)
    papers_df, authors_df, links_df = store.corpus()
    prunable_files = get_prunable_files(
        papers_df, "paper_id", "W150"
    ) | get_prunable_files(links_df, "paper_id", "W150")
    for df in (authors_df, totals_df):
        prunable_files |= get_prunable_files(df, "author_id", "A150", "A151")
    with unreadable(prunable_files):
        latest_update_df = append_update(2)
        streams.stream_author_citations(spark, data_dir, output_dir)
        refresh_citations(latest_update_df, store)
    for df in (store.corpus().authors, VersionedTables(spark, output_dir).read(TOTALS)):
        assert collect_as_dict(df, "author_id", "total_citations")["A150"] == 149 + 2000


def test_streaming_counts_read_only_affected_date_partitions(spark, tmp_path):
    def ingest_works(*years):
        relevance_fields = {"keywords": [{"display_name": "ai", "score": 1}]}
        records = (
            work(f"W{y}", publication_date=f"{y}-01-01", **relevance_fields)
            for y in years
        )
        works(spark, *records).write.mode("append").parquet(
            f"{tmp_path}/{RAW_WORKS.name}.parquet"
        )
        return streams.stream_relevant_counts(spark, str(tmp_path), tables.location)

    tables = VersionedTables(spark, tmp_path / "counts")
    day = sorted(ingest_works(*range(1900, 2000)).collect())[50].publication_day
    prunable_files = [
        get_prunable_files(tables.read(t.name), "publication_day", day)
        for t in (COUNTS, COUNTED_WORKS)
    ]
    assert all(prunable_files)
    with unreadable(set().union(*prunable_files)):
        counts_df = ingest_works(day.year)
    actual = collect_as_dict(counts_df, "publication_day", "deliveries", "works")
    assert actual.pop(day) == (2, 1) and list(actual.values()) == [(1, 1)] * 99


def test_large_partition_is_split_into_files_for_parallel_reads(spark, tmp_path):
    tables = VersionedTables(spark, tmp_path)
    df = spark.range(0, 120_000, 1, 1).toDF("a")
    with configured(
        spark, {PARTITION_ROWS_SETTING: str(10**9)}
    ), tables.draft() as draft:
        draft.replace_by_key("numbers", df, ["a"])
        draft.publish()
    row_counts = (
        pq.read_metadata(file).num_rows
        for file in get_input_files(tables.read("numbers"))
    )
    assert sorted(row_counts) == [20_000, 50_000, 50_000]
