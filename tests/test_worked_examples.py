"""Test queries against hand-computed results, covering nulls, ties and boundary values."""

from datetime import date, datetime
from functools import partial

import pytest

from citeloom.queries import authors, ingest, network, quality, reports, store
from tests.support import (
    INPUT_TABLES,
    NEXT_RUN_TIMESTAMP,
    RUN_TIMESTAMP,
    authorship,
    bag,
    create_df,
    work,
)

TABLES = {table.name: table for table in INPUT_TABLES}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that writes input tables and returns a query's rows as a multiset."""

    def run_query(query, **tables):
        for name, table_rows in tables.items():
            create_df(spark, TABLES[name], table_rows).write.parquet(
                f"{tmp_path}/{name}.parquet"
            )
        return bag(query(spark, str(tmp_path)))

    return run_query


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def papers(columns, *values):
    """Build paper rows with sequential IDs starting at W1."""
    return [
        {"paper_id": f"W{n}"} | row
        for n, row in enumerate(rows(columns, *values), start=1)
    ]


def links(columns, *values):
    return rows(f"paper_id author_id {columns}", *values)


def make_author_rows(ids):
    return [
        {"author_id": author_id, "display_name": author_id.lower()} for author_id in ids
    ]


def deliveries(*records):
    return [
        {"ord": n, "fetched_at": RUN_TIMESTAMP} | record
        for n, record in enumerate(records, start=1)
    ]


def test_stale_links(run):
    def make_authorships(*ids):
        return [authorship(author_id) for author_id in ids]

    actual = run(
        ingest.stale_links,
        raw_works=deliveries(
            work(
                "x/W1",
                authorships=make_authorships("x/A", "A", "C"),
                fetched_at=NEXT_RUN_TIMESTAMP,
                title=None,
            ),
            work("W1", authorships=make_authorships("B")),
            work(
                "W1",
                authorships=make_authorships(None, "x/"),
                fetched_at=NEXT_RUN_TIMESTAMP,
            ),
            work("W2", authorships=None),
        ),
        paper_authors=links(
            "author_position",
            ("W1", "A"),
            ("W1", "B", "last"),
            ("W1", "a"),
            ("W2", "B"),
        ),
    )
    assert actual == bag([("W1", "B", "last", 1, 2), ("W1", "a", None, 1, 2)])


def test_look_back_coverage(run):
    actual = run(
        ingest.look_back_coverage,
        raw_works=deliveries(
            work("W1", publication_date="2025-06-17"),
            work("x/W1", publication_date="2025-06-17", fetched_at=NEXT_RUN_TIMESTAMP),
            work("W2", publication_date="2025-06-16"),
            work("W3", publication_date="2025-06-20"),
            work("W4", publication_date="2025-06-21"),
            work("W5", publication_date="soon"),
            work(None),
        ),
    )
    assert {row[0]: row[1:] for row in actual}.items() >= {
        3: (2, 1, 66.7),
        7: (3, 0, 100),
    }.items()


def test_normalize_ids(run):
    valid_authorship = {
        "author": {"id": "x/A", "orcid": "https://orcid.example/0-1"},
        "institutions": [{"id": "x/I"}, {"id": "x/"}, None, {"id": "I"}],
    }
    actual = run(
        ingest.normalize_ids,
        raw_works=deliveries(
            work(
                "x/W1",
                doi="https://doi.example/10.1/A",
                authorships=[valid_authorship, None, {}],
            ),
            work("x/", doi="", authorships=[]),
        ),
    )
    assert actual == bag(
        [(1, "W1", "10.1/A", ["A"], ["0-1"], ["I", "I"]), (2, *[None] * 5)]
    )


def test_rejection_reasons(run):
    actual = run(
        ingest.rejection_reasons,
        raw_works=deliveries(
            work("W1", doi="10.1/a", title=None),
            work("W2", doi="10.1/A"),
            work("W3", cited_by_count=-1, publication_date="soon"),
            work("W4", cited_by_count=-2),
            work("W5", doi="10.1/a", fetched_at=NEXT_RUN_TIMESTAMP),
            work(None, title=None, fetched_at=NEXT_RUN_TIMESTAMP),
        ),
    )
    first_ts, second_ts = map(
        datetime.fromisoformat, (RUN_TIMESTAMP, NEXT_RUN_TIMESTAMP)
    )
    assert actual == bag(
        [
            (first_ts, "missing_title", 1, 1),
            (first_ts, "duplicate_doi", 1, 2),
            (first_ts, "valid_citation_count", 2, 3),
            (first_ts, "readable_date", 1, 3),
            (second_ts, "missing_id", 1, 6),
        ]
    )


def test_topic_growth(run):
    days = (
        "2021-07-31",
        "2021-08-01",
        "2022-07-31",
        "2022-08-01",
        "2025-06-30",
        "2025-07-01",
    )
    data = [
        *(("T", day) for day in days),
        ("undated", None),
        ("", days[4]),
        (None, days[4]),
    ]
    actual = run(
        reports.topic_growth, papers=papers("primary_topic publication_date", *data)
    )
    assert len(actual) == 48
    assert actual.keys() >= {
        ("T", date(2023, 7, 1), 0, 1, 2, -0.5),
        ("T", date(2023, 8, 1), 0, 0, 2, -1),
        ("T", date(2025, 6, 1), 1, 1, 0, None),
        ("undated", date(2024, 1, 1), 0, 0, 0, None),
    }


def test_topic_highlights(run):
    data = [
        ("half", 1, True),
        ("half", 0, None),
        ("unrated", None, True),
        ("unrated", None, True),
    ]
    data += [("eighth", int(n == 0), n < 5) for n in range(8)]
    data += [
        ("Tied", 1, False),
        ("Tied", 0, False),
        ("alone", 99, True),
        ("", 9),
        ("", 9),
    ]
    actual = run(
        reports.topic_highlights,
        papers=papers("primary_topic cited_by_count has_ai_field", *data),
    )
    assert actual == bag(
        [
            ("ai_focused_topics", "eighth", 1, 8, 0.13, 62.5),
            ("ai_focused_topics", "unrated", 2, 2, None, 100),
            ("high_impact_topics", "Tied", 1, 2, 0.5, 0),
            ("high_impact_topics", "half", 2, 2, 0.5, 50),
            ("high_impact_topics", "eighth", 3, 8, 0.13, 62.5),
            ("high_impact_topics", "unrated", 4, 2, None, 100),
        ]
    )


def test_topic_concepts(run):
    data = [
        ("T", "a", "b", "a"),
        ("T", None, "a", ""),
        ("", "a"),
        (None, "a"),
        ("bare",),
    ]
    columns = "primary_topic top_concept_1 top_concept_2 top_concept_3"
    actual = run(reports.topic_concepts, papers=papers(columns, *data))
    assert actual == bag([("T", "a", 2, 1), ("T", "b", 1, 0)])


def test_citation_trends(run):
    data = [
        (2020, 0),
        (2020, 1),
        (2020, 1),
        (2020, -5),
        (2020, None),
        (None, 3),
        (2021, None),
    ]
    actual = run(
        reports.citation_trends, papers=papers("publication_year cited_by_count", *data)
    )
    assert actual == bag([(2020, 3, 2, 0.67, 33.3)])


def test_citation_gains(run):
    later_ts = "2025-06-29T23:59:59"
    updates = [
        (3, "W1", 14, RUN_TIMESTAMP),
        (3, "W1", 14, RUN_TIMESTAMP),
        (2, "W1", 20, RUN_TIMESTAMP),
        (1, "W1", 11, later_ts),
    ]
    updates += [
        (4, "W1", -1, NEXT_RUN_TIMESTAMP),
        (5, "W1", 9, None),
        (6, "W2", 0, RUN_TIMESTAMP),
        (7, "new", 5, RUN_TIMESTAMP),
    ]
    actual = run(
        reports.citation_gains,
        papers=papers("cited_by_count", (10,), (None,)),
        citation_updates=rows(
            "update_id paper_id cited_by_count updated_date", *updates
        ),
    )
    day = date(2025, 6, 20)
    assert actual == bag(
        [
            ("W1", day, 2, 14, 4),
            ("W1", date(2025, 6, 29), 1, 11, -3),
            ("W2", day, 1, 0, None),
            ("new", day, 1, 5, None),
        ]
    )


def test_citation_impact(run):
    data = [
        *(("T", 2020, n) for n in (0, 2, 2, 4, -1, None)),
        ("t", 2020, 0),
        ("T", None, 1),
    ]
    columns = "primary_topic publication_year cited_by_count"
    actual = run(reports.citation_impact, papers=papers(columns, *data))
    cohort = [("W1", 4, 0, 0), ("W2", 4, 1, 25), ("W3", 4, 1, 25), ("W4", 4, 2, 75)]
    assert actual == bag([*cohort, ("W7", 1, None, 0)])


def test_rising_stars(run):
    data = [
        ("2023-07-01", 5),
        ("2025-06-30", -3),
        ("2023-06-30", 9),
        ("2025-07-01", 9),
        (None, 9),
    ]
    by_author = {
        "A": "1245",
        "B": "12",
        "veteran": "123",
        "single": "145",
        "unstored": "12",
    }
    actual = run(
        authors.rising_stars,
        papers=papers("publication_date cited_by_count", *data),
        authors=make_author_rows(["B", "A", "veteran", "single"]),
        paper_authors=links(
            "", *((f"W{n}", author) for author, ids in by_author.items() for n in ids)
        ),
    )
    start = date(2023, 7, 1)
    assert actual == bag([("A", 1, "a", start, 2, 5), ("B", 2, "b", start, 2, 5)])


def test_author_modal_affiliation(run):
    actual = run(
        authors.author_modal_affiliation,
        papers=[],
        authors=make_author_rows("AB"),
        paper_authors=links(
            "institution_names countries",
            ("W1", "A", ["b", "b", "b", ""], ["XB", "xa", None]),
            ("W2", "A", ["Z", "", None], ["XB", "XA"]),
            ("W1", "B", None, [""]),
            ("W1", "unstored", ["b"], ["XB"]),
        ),
    )
    assert actual == bag([("A", "Z", 1, "XB", 2), ("B", None, 0, None, 0)])


def test_authorship_roles(run):
    data = [
        ("W1", "A", "first", True),
        ("W2", "A", "first", False),
        ("W2", "B", "Last", True),
    ]
    data += [("W3", "A", None), ("W3", "B", "middle"), ("W3", "C", "last")]
    actual = run(
        authors.authorship_roles,
        paper_authors=links("author_position is_corresponding", *data),
    )
    assert actual == bag(
        [
            ("A", 3, 1, 1, 0, 0, 1, 1, 2.0),
            ("B", 2, 0, 0, 1, 0, 1, 1, 2.5),
            ("C", 1, 0, 0, 0, 1, 0, 0, 3.0),
        ]
    )


def test_author_expertise(run):
    topics = ["z", "z", "a", "B", "c", "", None]
    actual = run(
        authors.author_expertise,
        papers=papers("primary_topic", *zip(topics)),
        authors=[],
        paper_authors=links("", *((f"W{n}", "A") for n in range(1, 9)), ("W6", "B")),
    )
    assert actual == bag(
        [("A", "z", 1, 2, 0.4), ("A", "B", 2, 1, 0.2), ("A", "a", 3, 1, 0.2)]
    )


def test_international_authors(run):
    data = [
        ("W1", "B", ["XA", "xa"]),
        ("W1", "A", ["XA"]),
        ("W2", "A", [""]),
        ("W3", "A", None),
    ]
    data += [("W1", "C", ["XA", None, "XA"]), ("W1", "unstored", ["XA", "XB", "XC"])]
    actual = run(
        authors.international_authors,
        papers=[],
        authors=make_author_rows("ABC"),
        paper_authors=links("countries", *data),
    )
    assert actual == bag([("A", 1, "a", 3, 2), ("B", 2, "b", 1, 2)])


def test_authors_by_country(run):
    actual = run(
        authors.authors_by_country,
        papers=papers("cited_by_count", (2,), (2,)),
        authors=rows(
            "author_id primary_country", *zip("ABCDE", ["XA", "XA", "", None, "XB"])
        ),
        paper_authors=links(
            "", ("W1", "A"), ("W2", "A"), ("W1", "B"), ("W1", "C"), ("W9", "D")
        ),
    )
    assert actual == bag([("XA", 2, 3, 2), ("Unknown", 2, 2, 1)])


def test_country_collaboration(run):
    data = [
        ("W1", "A", ["xb", "XA", ""]),
        ("W1", "B", ["XB", None]),
        ("W2", "A", ["XA", "XB"]),
    ]
    data += [("W3", "A", ["XA"]), ("W3", "B", ["XA "]), ("W9", "A", ["XA", "XC"])]
    actual = run(
        network.country_collaboration,
        papers=papers(
            "publication_year cited_by_count", (2020, 4), (2020, -9), (None, None)
        ),
        authors=[],
        paper_authors=links("countries", *data),
    )
    assert actual == bag([(2020, "XA", "XB", 2, 4), (None, "XA", "XA ", 1, 0)])


PAPERS_WITH_DOIS = rows(
    "paper_id doi title",
    *(("W9", "d", "Same"), ("W10", "d", ""), ("w1", "d", "Same"), ("W2", "d", None)),
    *(("W3", "", None), ("W4", "", None), ("W5", "D", "x"), ("W6", None), ("W7", None)),
)


def test_duplicate_dois(run):
    actual = run(quality.duplicate_dois, papers=PAPERS_WITH_DOIS)
    assert actual == bag(
        [("d", 4, "W10, W2, W9, w1", " | Same | Same"), ("", 2, "W3, W4", None)]
    )


def test_shared_doi_papers(run):
    actual = run(quality.shared_doi_papers, papers=PAPERS_WITH_DOIS)
    counts = [4, 4, 4, 4, 2, 2]
    assert actual == bag(
        (*paper.values(), count) for paper, count in zip(PAPERS_WITH_DOIS, counts)
    )


def test_split_authors(run):
    orcids = ["1-x", " 1-X\t", "1-X", "2", " ", " ", None, None]
    actual = run(
        quality.split_authors,
        authors=rows("author_id orcid", *zip("ABCDEFGH", orcids)),
        paper_authors=links("", ("W1", "C"), ("W1", "B")),
    )
    assert actual == bag(
        ("1-X", key, None, n, 3, "B") for key, n in (("A", 0), ("B", 1), ("C", 1))
    )


def test_journal_spellings(run):
    names = [
        "Ice  Age",
        "ice age",
        "ice age",
        " Ice Age",
        " Ice Age",
        "IceAge",
        "",
        " ",
        None,
    ]
    actual = run(quality.journal_spellings, papers=papers("journal_name", *zip(names)))
    variant_counts = (("Ice  Age", 1), ("ice age", 2), (" Ice Age", 2))
    assert actual == bag((name, count, 3, " Ice Age") for name, count in variant_counts)


def test_normalize_institutions(run):
    actual = run(
        store.normalize_institutions,
        paper_authors=links(
            "institution_ids institution_names countries",
            ("W1", "A", ["I", "I", "J", ""], ["b", "b", "", "x"], ["xb", "XB", ""]),
            ("W1", "B", ["I", None, "K"], ["Z", "y", "Z"], ["XC", None]),
            ("W2", "A", ["I", "J"], ["b"], ["XA", "XC"]),
            ("W2", "B", ["L"], None, None),
            ("W3", "A", None, ["b"], ["XA"]),
        ),
    )
    named_rows = [("I", "Z", "XB", 1, 3), ("K", "Z", "XC", 1, 1)]
    assert actual == bag(
        [*named_rows, ("J", None, "XB", 0, 2), ("L", None, None, 0, 1)]
    )


def test_top_journals(run):
    data = [("big", int(n < 2), n == 0) for n in range(16)]
    data += [(name, None, None) for name in ("a", "Z", "", None) for _ in range(3)]
    columns = "journal_name cited_by_count is_open_access"
    actual = run(
        reports.top_journals, papers=papers(columns, *data, ("pair",), ("pair",))
    )
    tied_rows = [("Z", 2, 3, None, 0, 0), ("a", 3, 3, None, 0, 0)]
    assert actual == bag([("big", 1, 16, 0.13, 1, 6.3), *tied_rows])


def test_journal_counts(run):
    data = [(None, 1), (None, 2), ("J", 4), ("J", None), ("", None)]
    actual = run(
        reports.journal_counts, papers=papers("journal_name cited_by_count", *data)
    )
    assert actual == bag([(1, "J", 2, 4), (2, None, 2, 1.5), (3, "", 1, None)])


def test_top_cited_per_year(run):
    data = [*[(2020, 5)] * 10, (2020, None), (9999, 0), (None, 99)]
    columns = "publication_year cited_by_count"
    actual = run(reports.top_cited_per_year, papers=papers(columns, *data))
    ranked_ids = ["W11", "W1", "W10", *(f"W{n}" for n in range(2, 9))]
    expected = [
        (paper_id, 2020, rank) for rank, paper_id in enumerate(ranked_ids, start=1)
    ]
    assert bag(row[:3] for row in actual) == bag([*expected, ("W12", 9999, 1)])


def test_high_fwci_papers(run):
    actual = run(
        reports.high_fwci_papers,
        papers=papers("fwci", *zip([1.5, 1.4999, None, 2, 1.5])),
    )
    assert bag(row[:2] for row in actual) == bag([("W4", 1), ("W1", 2), ("W5", 3)])


def test_recent_papers(run):
    data = [
        ("2020-01-01", 9, ""),
        ("2020-01-01", None),
        ("2999-01-01", 0, "J"),
        (None, 99),
    ]
    columns = "publication_date cited_by_count journal_name"
    actual = run(reports.recent_papers, papers=papers(columns, *data))
    assert {row[0]: (row[1], row[3], row[7]) for row in actual} == {
        "W3": (1, "J", "Unknown"),
        "W2": (2, "Unknown Journal", "Unknown"),
        "W1": (3, "", "Unknown"),
    }


def test_top_corresponding_authors(run):
    data = [("W1", "B", True), ("W1", "A", True), ("W2", "A", None), ("W1", "C", False)]
    actual = run(
        authors.top_corresponding_authors,
        papers=[],
        authors=make_author_rows("ABC"),
        paper_authors=links("is_corresponding", *data, ("W1", "unstored", True)),
    )
    assert actual == bag([("A", 1, "a", 1, 2), ("B", 2, "b", 1, 1)])


def test_coauthors(run):
    author_rows = rows(
        "author_id display_name", ("A", "Ann"), ("B", "Bo"), ("C", "Bo"), ("D", "Ann")
    )
    by_paper = {"W1": "ABCX", "W2": "AD", "W3": "BD", "W4": "AE"}
    actual = run(
        partial(network.coauthors, author="A"),
        authors=author_rows + make_author_rows("E"),
        paper_authors=links(
            "", *((paper, a) for paper, ids in by_paper.items() for a in ids)
        ),
    )
    assert actual == bag([("Bo", 1, 2), ("Ann", 2, 1), ("e", 3, 1)])


def test_first_author_papers(run):
    first_author_links = [
        ("W1", "B"),
        ("W1", "A"),
        ("W2", "A"),
        ("W3", "X"),
        ("gone", "A"),
    ]
    data = [*((*link, "first") for link in first_author_links), ("W3", "A", "First")]
    actual = run(
        reports.first_author_papers,
        papers=papers(
            "cited_by_count title publication_year", (5, "T", 2020), (None,), (9,)
        ),
        authors=make_author_rows("AB"),
        paper_authors=links("author_position", *data),
    )
    co_first_rows = [
        ("W1", a, n, "T", a.lower(), None, 2020, 5) for n, a in ((2, "A"), (3, "B"))
    ]
    assert actual == bag([("W2", "A", 1, None, "a", None, None, None), *co_first_rows])


def test_corresponding_authors(run):
    data = [("W1", "A", True, ["XB", None]), ("W1", "B", True), ("W1", "X", True)]
    actual = run(
        authors.corresponding_authors,
        authors=make_author_rows("AB"),
        paper_authors=links(
            "is_corresponding countries", *data, ("W2", "A"), ("W2", "B", False)
        ),
    )
    row_with_countries = ("W1", "A", "a", None, None, ["XB", None])
    assert actual == bag([row_with_countries, ("W1", "B", "b", None, None, None)])


def test_top_institutions(run):
    """The 26 unaffiliated authors count toward the top-30 limit, so only four others qualify."""
    institutions = {"A": "U", "B": "U", "C": "", "D": "Unknown", "E": "too late"}
    institutions |= {f"Z{n}": None for n in range(26)}
    data = [("W1" if author[0] == "Z" else "W2", author) for author in institutions]
    actual = run(
        authors.top_institutions,
        papers=papers("cited_by_count", (9,), (4,)),
        authors=rows("author_id primary_institution", *institutions.items()),
        paper_authors=links("", *data, ("gone", "A")),
    )
    assert actual == bag([("U", 1, 3, 8), ("", 2, 1, 4)])


def test_author_leaderboards(run):
    actual = run(
        authors.author_leaderboards,
        papers=papers("cited_by_count", (-1,), (None,), (3,)),
        authors=make_author_rows("ABC"),
        paper_authors=links(
            "", ("W3", "B"), *((f"W{n}", "A") for n in (1, 2, *range(4, 10)))
        ),
    )
    metrics = {"A": ("a", 8, -1, -0.13), "B": ("b", 1, 3, 3.0), "C": ("c", 0, 0, None)}
    assert actual == bag(
        (leaderboard, author, rank, *metrics[author], None)
        for leaderboard, ranked_ids in (("papers", "ABC"), ("citations", "BCA"))
        for rank, author in enumerate(ranked_ids, start=1)
    )


def test_open_access_by_year(run):
    groups = [(2020, "gold"), (2020, "Gold"), (None, "null"), (None, None), (-5, None)]
    data = [(*group, "2021-01-01") for group in (*groups, groups[3])]
    paper_rows = papers("publication_year oa_status publication_date", *data)
    expected = [(*group, 1 + (group == (None, None))) for group in groups]
    assert run(reports.open_access_by_year, papers=paper_rows) == bag(expected)


PAPERS_WITH_TOPICS = papers(
    "primary_topic cited_by_count has_ai_field",
    *(("b", 1, True), ("b", 2, None), ("b", None, False), ("alone", 9, True)),
    *[("a", None, True), ("C", 4, False), ("", 1, True), (None, 1, True)] * 2,
)


def test_research_topics(run):
    assert run(reports.research_topics, papers=PAPERS_WITH_TOPICS) == bag(
        [
            ("b", 1, 3, 1.5, 1, 33.3, 2, 2, 3),
            ("C", 2, 2, 4.0, 0, 0.0, 1, 3, 1),
            ("a", 3, 2, None, 2, 100.0, 3, 1, 2),
        ]
    )


def test_ai_focus_share(run):
    """Adding six topics with two papers each excludes topic "a" from the top eight."""
    extra_papers = [
        {"paper_id": f"M{n}", "primary_topic": f"D{n % 6}"} for n in range(12)
    ]
    assert run(reports.ai_focus_share, papers=PAPERS_WITH_TOPICS + extra_papers) == bag(
        [(17, 1, 100 / 17)]
    )


@pytest.mark.parametrize(
    "query", [authors.affiliation_lookup, authors.affiliation_lookup_indexed]
)
def test_affiliation_lookup(run, query):
    institution_id = "I70000000001"
    link_rows = links(
        "countries institution_ids author_position",
        ("W1", "A", ["XC", "XD", "XC"], None, "last"),
        ("W1", "B", [None, "xc"], [None, institution_id]),
        ("W2", "A", ["XD"], [institution_id]),
        ("W2", "B", [None, "XCX"], [f"x/{institution_id}"]),
    )
    expected = [("W1", "A", "last", True, False), ("W1", "B", None, False, True)]
    assert run(query, paper_authors=link_rows) == bag(
        [*expected, ("W2", "A", None, True, True)]
    )


def test_relevance_stats(run):
    ai_concept = {"id": "C", "display_name": "Artificial intelligence"}
    pain_topic = {"field": {"display_name": "Pain"}}
    actual = run(
        ingest.relevance_stats,
        concepts=[ai_concept],
        raw_works=deliveries(
            work(concepts=[ai_concept | {"score": 0.35}]),
            work(concepts=[ai_concept | {"score": 0.1}], primary_topic=pain_topic),
            *[work(concepts=[ai_concept | {"score": 0.3}])] * 2,
            work(concepts=[ai_concept | {"score": 1}], publication_date="2025-06-16"),
            work(fetched_at=NEXT_RUN_TIMESTAMP),
        ),
    )
    first_ts, second_ts = map(
        datetime.fromisoformat, (RUN_TIMESTAMP, NEXT_RUN_TIMESTAMP)
    )
    empty_stats = (second_ts, 0, 0, 0, None, None, None, None, 0, 0)
    assert actual == bag([(first_ts, 4, 2, 2, 50.0, 0.2, 0.7, 0.45, 1, 1), empty_stats])


def test_import_stats(run):
    authorships = [authorship("A"), authorship("N"), authorship("N")]
    actual = run(
        ingest.import_stats,
        papers=papers("title", ("Stored",)),
        authors=make_author_rows("A"),
        paper_authors=links("", ("W1", "A")),
        raw_works=deliveries(
            work(
                "W2",
                authorships=authorships,
                fetched_at=NEXT_RUN_TIMESTAMP,
                cited_by_count=10**6,
            ),
            work("W1", authorships=[*authorships, authorship(None)], doi="10.1/a"),
            work("W2", authorships=authorships[1:], publication_year=1999),
            work("W3", doi="10.1/A"),
            work(None),
        ),
    )
    first_ts, second_ts = map(
        datetime.fromisoformat, (RUN_TIMESTAMP, NEXT_RUN_TIMESTAMP)
    )
    second_run_stats = (second_ts, 1, 1, 0, 0, 0, 1, 0, 2, 1, 1, 0, 1, 0)
    assert actual == bag(
        [(first_ts, 4, 2, 1, 1, 1, 1, 1, 2, 2, 1, 1, 0, 1), second_run_stats]
    )


def test_repeated_dois(run):
    raw_works = deliveries(
        work(None, doi="10.1/a"),
        work("W2", doi="https://doi.example/10.1/A", title=None),
        work("W3", doi=" doi:10.1/a "),
        work("W4", doi="10.1/a", fetched_at=NEXT_RUN_TIMESTAMP),
        *[work("W5", doi=None)] * 2,
    )
    actual = run(ingest.repeated_dois, raw_works=raw_works)
    assert actual == bag([(datetime.fromisoformat(RUN_TIMESTAMP), 3, 2)])


def test_orphan_links(run):
    link_rows = links("author_sequence", ("W1", "X", 1), ("w1", "A", 2), ("W2", "A"))
    actual = run(
        quality.orphan_links, papers=papers("title", ("T",)), paper_authors=link_rows
    )
    assert actual == bag(
        [("w1", "A", None, 2, None, None), ("W2", "A", None, None, None, None)]
    )


def test_authorship_gaps(run):
    data = [
        ("W1", "A", "first"),
        ("W2", "X", "First"),
        ("W3", "A"),
        ("W5", "A"),
        ("gone", "A"),
    ]
    actual = run(
        quality.authorship_gaps,
        papers=papers(
            "author_count first_author_name", (1, "a"), (1, ""), (2,), (0,), ()
        ),
        paper_authors=links("author_position", *data),
    )
    mismatches = [
        ("W2", 1, "", 1, False, True, False),
        ("W3", 2, None, 1, False, False, True),
    ]
    assert actual == bag([*mismatches, ("W4", 0, None, 0, True, False, False)])
