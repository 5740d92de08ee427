"""End-to-end tests of the batch jobs on small inputs: outputs, rejections and idempotency."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from citeloom.operators.metrics import recompute_author_metrics
from citeloom.operators.views import run_sql
from citeloom.plans import dashboard, importing, upkeep
from citeloom.plans.daily import run_daily
from citeloom.plans.deploy import deploy_store
from citeloom.plans.fetch import fetch_works
from citeloom.schemas import (
    CITATION_UPDATES,
    CONCEPTS,
    RAW_WORKS,
    REMOVALS,
    STORED_TABLES,
    WORK_FILES,
)
from citeloom.settings import FetchSettings, ImportSettings, QualitySettings, Settings
from citeloom.sources.staging import read_staged
from citeloom.sources.store import (
    REJECTED_RECORDS,
    REJECTED_UPDATES,
    UNUSABLE_FILES,
    Store,
)
from citeloom.sources.tables import read_corpus, read_table
from citeloom.sources.versioned import VersionedTables
from tests.support import (
    NEXT_RUN_TIMESTAMP,
    RUN_TIMESTAMP,
    authorship,
    bag,
    corpus,
    create_df,
    make_work_file_row,
    collect_as_dict,
    work,
    works,
)

TODAY = date(2025, 6, 30)
SETTINGS = Settings(quality=QualitySettings(today=TODAY))
AI = {"id": "C", "display_name": "Artificial intelligence"}


@pytest.fixture
def existing(spark):
    common_fields = {
        "title": "Stored",
        "publication_year": 2020,
        "updated_date": RUN_TIMESTAMP,
    }
    return corpus(
        spark,
        [
            {"paper_id": "W1", "cited_by_count": 10, "journal_name": "J", "fwci": 2}
            | common_fields,
            {"paper_id": "W2", "cited_by_count": 5} | common_fields,
        ],
        [
            {"author_id": a, "display_name": "Stored", "orcid": "1-2"}
            for a in ("A1", "A2", "A3")
        ],
        [
            {"paper_id": paper, "author_id": author}
            for paper, author in (
                ("W1", "A1"),
                ("W1", "A2"),
                ("W2", "A2"),
                ("W2", "A3"),
            )
        ],
    )


@pytest.fixture
def store(spark, tmp_path, existing):
    store = Store(spark, tmp_path / "store")
    deploy_store(existing, store)
    return store


@pytest.fixture
def concepts(spark):
    return create_df(spark, CONCEPTS, [AI])


def make_ai_work(work_id, score=0.9, **fields):
    return work(work_id, concepts=[AI | {"score": score}], **fields)


def contents(store):
    return {name: bag(store.read(name)) for name in store.current().tables}


def get_citations_by_author(store):
    return collect_as_dict(store.corpus().authors, "author_id", "total_citations")


def test_staged_works_round_trip(spark, sample_dir, tmp_path):
    works_df, concepts_df = (
        read_table(spark, sample_dir, table) for table in (RAW_WORKS, CONCEPTS)
    )
    result = fetch_works(works_df, concepts_df, tmp_path, FetchSettings())
    staged = collect_as_dict(read_staged(spark, result.folder), *works_df.columns)
    originals = collect_as_dict(works_df, *works_df.columns)
    assert len(staged) == result.kept == result.retrieved - result.dropped
    assert staged == {key: originals[key] for key in staged}


def test_staging_is_partitioned_by_run_timestamp(spark, concepts, tmp_path):
    works_df = works(
        spark,
        make_ai_work("W1", title="Вибраж"),
        make_ai_work("W2", 0.1, fetched_at=NEXT_RUN_TIMESTAMP),
    )
    result = fetch_works(works_df, concepts, tmp_path, FetchSettings())
    json_by_run = {
        f.parent.name: f.read_text("utf-8")
        for f in Path(result.folder).glob("*/*.json")
    }
    assert (result.retrieved, result.kept, result.dropped) == (2, 1, 1)
    assert json_by_run["run=2025-06-21_06-00-00"] == ""
    annotations = {"_run_rank": 1, "_ai_relevance_score": 1.0, "_has_ai_field": False}
    assert (
        json.loads(json_by_run["run=2025-06-20_06-00-00"]).items()
        >= annotations.items()
    )
    assert "Вибраж" in json_by_run["run=2025-06-20_06-00-00"]


def test_import_merges_per_column_and_is_idempotent(spark, store):
    latest_work = work(
        "W1", cited_by_count=3, authorships=[authorship("A1", None), authorship("A9")]
    )
    files_df = create_df(
        spark,
        WORK_FILES,
        [
            make_work_file_row(
                "a.json", [latest_work, work(None)], at=NEXT_RUN_TIMESTAMP
            ),
            make_work_file_row(
                "b.json",
                [
                    work(
                        "W1",
                        cited_by_count=70,
                        type="review",
                        updated_date=NEXT_RUN_TIMESTAMP,
                    )
                ],
            ),
            make_work_file_row("c.json", "{}"),
        ],
    )
    result = importing.import_files(files_df, store, ImportSettings())
    papers_df, authors_df, links_df = merged = store.corpus()
    columns = ("cited_by_count", "updated_date", "journal_name", "paper_type", "fwci")
    assert collect_as_dict(papers_df, "paper_id", *columns)["W1"] == (
        3,
        None,
        "J",
        "review",
        2,
    )
    assert collect_as_dict(
        authors_df, "author_id", "display_name", "orcid", "total_citations"
    ) == {
        "A1": ("Unknown Author", "1-2", 3),
        "A2": ("Stored", "1-2", 8),
        "A3": ("Stored", "1-2", 5),
        "A9": ("Some Name", None, 3),
    }
    assert bag(authors_df) == bag(recompute_author_metrics(merged))
    assert links_df.count() == 5
    assert [df.dtypes for df in merged] == [
        list(table.types.items()) for table in STORED_TABLES
    ]
    assert not result.succeeded
    assert (
        result.totals.items() >= {"authors_inserted": 1, "authors_updated": 2}.items()
    )
    assert store.read(UNUSABLE_FILES).collect() == [("c.json", "not_array")]
    assert collect_as_dict(store.read(REJECTED_RECORDS), "file_name", "outcome") == {
        "a.json": "missing_id"
    }

    before = contents(store)
    importing.import_files(files_df, store, ImportSettings())
    assert contents(store) == before


@pytest.mark.parametrize(
    ("options", "succeeds", "stores", "checks"),
    [
        ({}, False, False, True),
        ({"force_store": True}, True, True, True),
        ({"skip_checks": True}, True, True, False),
        ({"dry_run": True}, True, False, False),
    ],
    ids=["gated", "forced", "unchecked", "dry run"],
)
def test_failed_checks_block_writes(
    spark, concepts, tmp_path, options, succeeds, stores, checks
):
    conflicting_oa = {"is_oa": True, "oa_status": "closed"}
    works_df = works(
        spark, make_ai_work("W9", open_access=conflicting_oa), make_ai_work(None)
    )
    store = Store(spark, tmp_path / "store")
    result = run_daily(works_df, concepts, store, tmp_path, SETTINGS, **options)
    assert (result.succeeded, result.report is not None) == (succeeds, checks)
    assert store.corpus().papers.count() == stores
    assert any((tmp_path / "store").rglob("*.parquet")) == stores
    log_tables = store if stores else VersionedTables(spark, tmp_path / "reports")
    assert [row.outcome for row in log_tables.read(REJECTED_RECORDS).collect()] == [
        "missing_id"
    ]


def test_doi_deduplication_keeps_highest_scoring_record(spark, concepts, tmp_path):
    works_df = works(
        spark,
        make_ai_work("W1", 0.4, doi="10.1/a"),
        make_ai_work("W2", 0.5, doi="10.1/A"),
    )
    result = run_daily(
        works_df, concepts, Store(spark, tmp_path / "store"), tmp_path, SETTINGS
    )
    assert result.succeeded and result.report.passed
    assert spark.sql("SELECT paper_id FROM first_authors").collect() == [("W2",)]


def test_deploy_overwrites_store_and_fills_defaults(spark, store, existing):
    minimal_corpus = existing._replace(
        papers=existing.papers.select("paper_id", "title")
    )
    summary = bag(deploy_store(minimal_corpus, store))
    papers_df = store.corpus().papers
    assert collect_as_dict(papers_df, "paper_id", "cited_by_count", "is_retracted")[
        "W1"
    ] == (0, False)
    before = contents(store)
    assert bag(deploy_store(minimal_corpus, store)) == summary
    assert contents(store) == before


def test_deploy_dry_run_returns_summary_without_writing(spark, existing, tmp_path):
    summary_df = deploy_store(existing, Store(spark, tmp_path), dry_run=True)
    assert collect_as_dict(summary_df, "object_name", "column_count", "row_count")[
        "authors"
    ] == (12, 3)
    assert not any(tmp_path.iterdir())


def test_citation_refresh_updates_author_metrics(spark, store):
    updates = [
        {"paper_id": "W1", "cited_by_count": 20, "title": "Ignored"},
        {"paper_id": "W1", "cited_by_count": -1},
        {"paper_id": "W8", "title": "New"},
        {"paper_id": "W9", "cited_by_count": 1},
        {"cited_by_count": 1},
    ]
    rows = [
        {"update_id": n, "received_at": NEXT_RUN_TIMESTAMP} | update
        for n, update in enumerate(updates)
    ]
    papers_df = upkeep.refresh_citations(
        create_df(spark, CITATION_UPDATES, rows), store
    )
    assert collect_as_dict(
        papers_df, "paper_id", "title", "cited_by_count", "is_retracted", "ingested_at"
    ) == {
        "W1": ("Stored", 20, None, datetime.fromisoformat(NEXT_RUN_TIMESTAMP)),
        "W2": ("Stored", 5, None, None),
        "W8": ("New", 0, False, datetime.fromisoformat(NEXT_RUN_TIMESTAMP)),
    }
    assert get_citations_by_author(store) == {"A1": 20, "A2": 25, "A3": 5}
    reasons = collect_as_dict(store.read(REJECTED_UPDATES), "update_id", "reason")
    assert reasons == {1: "negative_count", 3: "missing_title", 4: "missing_id"}

    before = contents(store)
    upkeep.refresh_citations(create_df(spark, CITATION_UPDATES, rows), store)
    assert contents(store) == before


def test_delete_cascades_and_is_idempotent(spark, store):
    removals = [
        {"entity": "paper", "entity_id": "x/W1"},
        {"entity": "author", "entity_id": "A3"},
    ]
    for _ in range(2):
        upkeep.cascade_delete(create_df(spark, REMOVALS, removals), store)
        assert collect_as_dict(
            store.corpus().paper_authors, "paper_id", "author_id"
        ) == {"W2": "A2"}
        assert get_citations_by_author(store) == {"A1": 0, "A2": 5}


def test_enforce_constraints_splits_input_into_valid_and_rejected_rows(
    spark, odd_dir, tmp_path
):
    input_corpus = read_corpus(spark, odd_dir)
    invalid_df = corpus(
        spark, [{"paper_id": "W1", "title": "Twice"}, {"title": "No key"}]
    ).papers
    input_corpus = input_corpus._replace(papers=input_corpus.papers.union(invalid_df))
    output = Store(spark, tmp_path / "once")
    violations_df = upkeep.enforce_constraints(input_corpus, output)
    key_violations_df = violations_df.filter("rule = 'primary_key'").select("row_key")
    assert bag(key_violations_df) == bag([("W1",), ("W1",), ("",)])
    for name, input_df in input_corpus.by_name().items():
        rejected_df = output.read(f"rejected_{name}").drop("broken_rules")
        assert bag(output.read(name)) + bag(rejected_df) == bag(input_df)
    assert upkeep.enforce_constraints(
        output.corpus(), Store(spark, tmp_path / "twice")
    ).isEmpty()


def test_dashboard_refresh_overwrites_every_dataset(spark, existing, tmp_path):
    output = VersionedTables(spark, tmp_path)
    assert (
        dashboard.refresh_dashboard(existing, output, TODAY).read("top_authors").count()
        == 3
    )
    dashboard.refresh_dashboard(corpus(spark), output, TODAY)
    assert len(output.current().tables) == 10
    assert output.read("top_authors").isEmpty()


def test_sql_parameters_are_bound_as_literals(existing):
    query = "SELECT author_id FROM author_productivity WHERE display_name = ? AND h_index = ?"
    assert run_sql(existing, query, ["Stored", 2]).collect() == [("A2",)]
    # Simulate a SQL injection attempt.
    assert run_sql(existing, query, ["' OR true --", 2]).isEmpty()
