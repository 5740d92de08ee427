"""Tests for report edge cases, using hand-computed expected values."""

from datetime import date

import pytest

from citeloom.operators import leaderboards, metrics, papers, profiles
from tests.support import bag, corpus, collect_as_dict

TODAY = date(2025, 6, 30)


def cited(*counts, **fields):
    return [
        {"paper_id": f"W{n}", "cited_by_count": c} | fields
        for n, c in enumerate(counts)
    ]


def test_overview_average_includes_only_cited_papers(spark):
    row = papers.overview(corpus(spark, cited(0, 0, 10, None, -1)), TODAY).first()
    assert (row.total_citations, row.avg_citations) == (9, 10.0)


def test_tables_round_half_up_and_charts_round_half_even(spark):
    rows = cited(*[0] * 16, journal_name="J", publication_date="2025-01-01")
    rows[0]["is_open_access"] = True
    papers_df = corpus(spark, rows).papers
    assert papers.top_journals(papers_df).first().oa_percentage == 6.3
    assert papers.publication_trends(papers_df, TODAY).first().oa_percentage == 6.2


def test_average_rounds_half_up_without_floating_point_error(spark):
    papers_df = corpus(spark, cited(2, *[1] * 199, journal_name="J")).papers
    assert papers.top_journals(papers_df).first().avg_citations == 1.01


def test_paper_counts_once_per_first_author(spark):
    first_authors = [
        {"paper_id": "W0", "author_id": a, "author_position": "first"} for a in "AB"
    ]
    tables = corpus(spark, cited(6, 0, first_country="XA"), paper_authors=first_authors)
    assert papers.geographic_distribution(tables).collect() == [
        ("XA", 1, 3, 2, 4.0, 0, 0.0)
    ]


def test_medians_skip_nulls_and_average_the_middle_two(spark):
    rows = (
        cited(1, 4, 4, None, journal_name="J")
        + cited(0, journal_name="K")
        + cited(None)
    )
    result_df = papers.publisher_rollup(corpus(spark, rows).papers).filter(
        "grain != 'publisher'"
    )
    assert bag(result_df.select("grain", "journal_name", "median_citations")) == bag(
        [
            ("journal", "J", 4.0),
            ("journal", "K", 0.0),
            ("journal", None, None),
            ("all", None, 2.5),
        ]
    )


def test_h_index(spark):
    author_papers = {"A": range(5), "B": (5, 6), "C": (0, 99), "D": ()}
    links = [
        {"paper_id": f"W{n}", "author_id": a}
        for a, ids in author_papers.items()
        for n in ids
    ]
    authors = [{"author_id": author} for author in author_papers]
    result_df = metrics.author_h_index(
        corpus(spark, cited(10, 8, 5, 4, 3, 0, -2), authors, links)
    )
    assert bag(result_df) == bag([("A", 5, 4), ("B", 2, 0), ("C", 1, 1), ("D", 0, 0)])


def test_tied_institutions_share_rank_and_count_distinct_papers(spark):
    rows = [("W0", "A", ["I", "J"]), ("W0", "B", ["I", "I"]), ("W1", "A", ["K"])]
    links = [
        dict(zip(("paper_id", "author_id", "institution_ids"), row)) for row in rows
    ]
    result_df = leaderboards.institution_rankings(
        corpus(spark, cited(7, 1), paper_authors=links)
    )
    actual = collect_as_dict(
        result_df, "institution_id", "place", "citations", "author_count"
    )
    assert actual == {"I": (1, 7, 2), "J": (1, 7, 1), "K": (3, 1, 1)}


@pytest.mark.usefixtures("at_scale")
def test_affiliation_period_spans_slices_and_rejoining_starts_new_period(spark):
    institution_ids = "I" * 70 + "J" + "I" * 29
    years = range(1901, 2001)
    rows = [
        {"paper_id": str(year), "publication_date": f"{year}-01-01"} for year in years
    ]
    links = [
        {"paper_id": str(year), "author_id": "A", "institution_ids": ["", institution]}
        for year, institution in zip(years, institution_ids, strict=True)
    ]
    assert bag(
        profiles.affiliation_history(corpus(spark, rows, paper_authors=links))
    ) == bag(
        [
            ("A", 1, "I", date(1901, 1, 1), date(1971, 1, 1), 70),
            ("A", 2, "J", date(1971, 1, 1), date(1972, 1, 1), 1),
            ("A", 3, "I", date(1972, 1, 1), None, 29),
        ]
    )
