"""Test deduplication and repair jobs for idempotency and against hand-computed outputs."""

from datetime import date

from citeloom.plans import mending
from citeloom.plans.deploy import deploy_store
from citeloom.schemas import STORED_TABLES
from citeloom.settings import ImportSettings, QualitySettings, Settings
from citeloom.sources.store import MERGED_IDS, REMOVED_LINKS, Store
from tests.support import bag, corpus, collect_as_dict

PAPER_AUTHOR_COLUMNS = ("paper_id", "author_id", "author_sequence", "author_position")


def create_store(spark, store_dir, papers, orcids, links):
    authors = [
        {"author_id": author_id, "orcid": orcid} for author_id, orcid in orcids.items()
    ]
    paper_rows = [
        {"paper_id": paper_id} | fields for paper_id, fields in papers.items()
    ]
    return Store(
        spark,
        store_dir,
        corpus(
            spark,
            paper_rows,
            authors,
            [dict(zip(PAPER_AUTHOR_COLUMNS, x)) for x in links],
        ),
    )


def assert_complete_and_idempotent(store, job):
    def snapshot_tables():
        return {name: bag(store.read(name)) for name in store.current().tables}

    before = snapshot_tables()
    for table in STORED_TABLES:
        assert table.name in before and store.read(table.name).dtypes == list(
            table.types.items()
        )
    job()
    assert snapshot_tables() == before


def test_paper_deduplication_reassigns_links_to_most_cited_paper(spark, tmp_path):
    papers = {
        "W1": {"doi": "10.1/a", "cited_by_count": 3},
        "W2": {"doi": "10.1/A"},
        "W3": {"doi": "doi:10.1/a", "cited_by_count": 7},
        "W4": {"cited_by_count": 2},
    }
    links = [
        ("W1", "A", 1),
        ("W3", "A", None),
        ("W2", "B", 1),
        ("W1", "B", 2),
        ("W2", "C", 3),
    ]
    links += [("W4", "A", 1), ("gone", "A", 4)]
    store = create_store(spark, tmp_path, papers, {"A": None, "B": None}, links)
    merged_df = mending.merge_duplicate_papers(store, ImportSettings())
    columns = (
        *PAPER_AUTHOR_COLUMNS[:3],
        "from_paper_id",
        "links_merged",
        "total_papers",
        "total_citations",
    )
    assert sorted(merged_df.select(*columns, "h_index").collect()) == [
        ("W3", "A", None, "W3", 2, 3, 9, 2),
        ("W3", "B", 2, "W1", 2, 1, 7, 1),
        ("W3", "C", 3, "W2", 1, None, None, None),
        ("W4", "A", 1, "W4", 1, 3, 9, 2),
        ("gone", "A", 4, "gone", 1, 3, 9, 2),
    ]
    assert collect_as_dict(store.corpus().papers, "paper_id", "cited_by_count") == {
        "W3": 7,
        "W4": 2,
    }
    assert collect_as_dict(store.read(MERGED_IDS), "former_id", "kept_id") == {
        "W1": "W3",
        "W2": "W3",
    }
    assert_complete_and_idempotent(
        store, lambda: mending.merge_duplicate_papers(store, ImportSettings())
    )


def test_orcid_deduplication_reassigns_links_to_author_with_most_papers(
    spark, tmp_path
):
    papers = {f"W{n}": {"cited_by_count": n} for n in (1, 2, 3)}
    orcids = {
        "A": "1-x",
        "B": "1-x",
        "C": "1-x",
        "D": "1-X",
        "E": " ",
        "F": " ",
        "G": None,
    }
    links = [
        ("W1", "B", None),
        ("W1", "C", 5),
        ("W2", "B", 2),
        ("W2", "A", 2),
        ("W3", "C", 1),
    ]
    store = create_store(spark, tmp_path, papers, orcids, [*links, ("W1", "D", 1)])
    merged_df = mending.merge_split_authors(store)
    columns = (
        *PAPER_AUTHOR_COLUMNS[:3],
        "from_author_id",
        "links_merged",
        "total_citations",
        "h_index",
    )
    assert sorted(merged_df.select(*columns).collect()) == [
        ("W1", "B", 5, "C", 2, 6, 2),
        ("W1", "D", 1, "D", 1, 1, 1),
        ("W2", "B", 2, "A", 2, 6, 2),
        ("W3", "B", 1, "C", 1, 6, 2),
    ]
    assert sorted(row.author_id for row in store.corpus().authors.collect()) == list(
        "BDEFG"
    )
    assert_complete_and_idempotent(store, lambda: mending.merge_split_authors(store))


def test_repair_fixes_rows_and_reports_remaining_failures(spark, tmp_path):
    valid_paper = {
        "title": "T",
        "publication_year": 2020,
        "author_count": 1,
        "first_author_name": "N",
    }
    valid_paper |= {"cited_by_count": 50, "referenced_works_count": 10_000}
    papers = {
        "sound": valid_paper,
        "dated": valid_paper
        | {"publication_date": "2021-12-31", "cited_by_count": None},
        "huge": valid_paper | {"cited_by_count": 51, "referenced_works_count": 10_001},
        "negative": valid_paper | {"cited_by_count": -1, "first_author_name": ""},
        "leaderless": valid_paper | {"author_count": None},
    }
    links = [
        ("sound", "A", 1, "first"),
        ("negative", "A", 1),
        ("gone", "A", 1),
        ("gone", "X", 2),
    ]
    links += [
        ("leaderless", *x)
        for x in (("X", 1, "first"), ("A",), ("C", 2, "First"), ("B", 2))
    ]
    store = create_store(spark, tmp_path, papers, dict.fromkeys("ABC"), links)
    settings = Settings(
        imports=ImportSettings(max_citations=50),
        quality=QualitySettings(date(2025, 6, 30)),
    )
    outcomes_df, report = mending.repair_store(store, settings)
    assert sorted(outcomes_df.collect()) == [
        ("dated", 2021, 0, 10_000, 1, 0, None, True),
        ("huge", 2020, 50, 10_000, 1, 0, None, True),
        ("leaderless", 2020, 50, 10_000, 3, 3, "B", True),
        ("negative", 2020, -1, 10_000, 1, 1, None, False),
        ("sound", 2020, 50, 10_000, 1, 1, None, False),
    ]
    papers, authors, links = store.corpus()
    assert bag(papers.select(outcomes_df.columns[:5])) == bag(
        outcomes_df.select(outcomes_df.columns[:5])
    )
    first_authors = collect_as_dict(
        links.filter("author_position = 'first'"), "paper_id", "author_id"
    )
    assert first_authors == {"sound": "A", "leaderless": "B"}
    assert collect_as_dict(authors, "author_id", "total_citations") == {
        "A": 99,
        "B": 50,
        "C": 50,
    }
    assert sorted(
        store.read(REMOVED_LINKS).select(*PAPER_AUTHOR_COLUMNS[:2], "reason").collect()
    ) == [
        ("gone", "A", "missing_paper"),
        ("gone", "X", "missing_paper, missing_author"),
        ("leaderless", "X", "missing_author"),
    ]
    failure_counts = collect_as_dict(
        report.results.filter("NOT passed"), "check_id", "failure_count"
    )
    assert failure_counts == {"1.3": 2, "2.2": 1, "5.2": 3}
    assert_complete_and_idempotent(store, lambda: mending.repair_store(store, settings))


def test_journal_merge_uses_most_frequent_spelling_and_preserves_other_columns(
    spark, tmp_path, at_scale
):
    names = ["Acta X ", "Acta X ", "ACTA\u00a0\tx", "b", "B", " ", "", None, "Alone"]
    papers = {
        f"W{n}": {"journal_name": name, "title": f"T{n}"}
        for n, name in enumerate(names)
    }
    store = create_store(spark, tmp_path, papers, {}, [])
    deploy_store(store.corpus(), store)
    before_df = store.corpus().papers
    assert [
        row[1:] for row in sorted(mending.merge_journal_spellings(store).collect())
    ] == [
        *[("Acta X ", "Acta X ", False, 3, 2)] * 2,
        ("Acta X ", names[2], True, 3, 2),
        ("B", "b", True, 2, 2),
        ("B", "B", False, 2, 2),
        *((name, name, False, None, None) for name in (" ", "", None)),
        ("Alone", "Alone", False, 1, 1),
    ]
    after_df = store.corpus().papers
    assert bag(after_df.drop("journal_name")) == bag(before_df.drop("journal_name"))
    assert_complete_and_idempotent(
        store, lambda: mending.merge_journal_spellings(store)
    )
    assert store.corpus().papers.inputFiles() == after_df.inputFiles()
