"""Test record scoring, flattening and routing against hand-computed expected values."""

import json
from datetime import datetime

import pytest

from citeloom.functions.dates import parse_timestamp
from citeloom.operators import authorships, flatten, relevance, routing
from citeloom.schemas import CONCEPTS
from citeloom.settings import FetchSettings, ImportSettings
from citeloom.sources.tables import create_literal_df
from tests.support import (
    NEXT_RUN_TIMESTAMP,
    authorship,
    bag,
    create_df,
    collect_as_dict,
    work,
    works,
)

SETTINGS = ImportSettings()


def label(name, score):
    return {"display_name": name, "score": score}


def collect_ordered_values(df, *columns):
    return [value for _, value in sorted(collect_as_dict(df, "ord", *columns).items())]


def test_parse_timestamp_handles_valid_and_invalid_strings(spark):
    valid_cases = {
        "2024-02-29": datetime(2024, 2, 29),
        "2024-01-05 01:02:03": datetime(2024, 1, 5, 1, 2, 3),
        "2024-01-05T23:02:03.5-08:00": datetime(2024, 1, 5, 23, 2, 3, 500000),
    }
    invalid_inputs = (
        *("", "2024", "2024-01", "2024-1-5", "2023-02-29", "0000-01-01", " 2024-01-05"),
        *("2024-01-05\n", "2024-01-05Z", "2024-01-05T01:02", "2024-01-05T24:00:00"),
        *("2024-01-05T01:02:03.1234567", None),
    )
    expected = valid_cases | dict.fromkeys(invalid_inputs)
    input_df = create_literal_df(
        spark, [{"text": text} for text in expected], "text string"
    )
    assert collect_as_dict(input_df, "text", parse_timestamp("text")) == expected


def test_relevance_scores_and_flags(spark):
    cs_topic = {"field": {"display_name": "Computer Science"}}
    cases = [
        ({"keywords": [label("AI", 0.35)]}, (0.7, False, True)),
        ({"keywords": [label("Explainable AI", 0.9)]}, (0.0, False, False)),
        ({"keywords": [label("Computer vision", 0.5)]}, (0.75, False, True)),
        (
            {"concepts": [label("Computer vision", 0.5), label("AI", 1)]},
            (0.0, False, False),
        ),
        ({"concepts": [label("Artificial intelligence", 0.8)]}, (1.0, False, True)),
        (
            {"concepts": [label("Deep learning", float("nan")), None]},
            (0.0, False, False),
        ),
        (
            {"topics": [{"subfield": {"display_name": "Pain Medicine"}}]},
            (0.0, True, True),
        ),
        ({"topics": [cs_topic | {"score": 0.5}]}, (0.2, False, False)),
        (
            {"topics": [cs_topic | {"score": 0.5}], "primary_topic": cs_topic},
            (0.5, False, False),
        ),
        ({}, (0.0, False, False)),
    ]
    scored_df = relevance.with_relevance_scores(
        works(spark, *(record for record, _ in cases))
    )
    assert collect_ordered_values(
        scored_df, "relevance_score", "has_ai_topic", "kept"
    ) == [e for _, e in cases]


def test_resolve_concept_returns_most_cited_match(spark):
    concept_rows = [
        ("A", "Soil", None),
        ("C", "Topsoil", 1),
        ("B", "SOIL", 1),
        ("D", "Rock", 9),
    ]
    concepts_df = create_df(
        spark, CONCEPTS, [dict(zip(CONCEPTS.columns, row)) for row in concept_rows]
    )
    assert relevance.resolve_concept(concepts_df, "Soil") == "B"
    assert relevance.resolve_concept(concepts_df, "Water") is None


def test_select_works_matches_concept_within_inclusive_date_range(spark):
    pub_dates = (
        "2025-06-16",
        "2025-06-17",
        "2025-06-20T23:00:00",
        "2025-06-21",
        "2025-06",
    )
    records = [
        work(publication_date=pub_date, concepts=[{"id": "C"}])
        for pub_date in pub_dates
    ] + [work()]
    selection_df = relevance.select_works(works(spark, *records), "C", FetchSettings())
    assert collect_ordered_values(selection_df, "retrieved") == [
        False,
        True,
        True,
        False,
        False,
        False,
    ]


def test_year_is_derived_from_date_and_counts_are_capped(spark):
    works_df = works(
        spark,
        work(
            publication_year=2023, cited_by_count=100_001, referenced_works_count=10_001
        ),
        work(publication_year=0, cited_by_count=100_000, referenced_works_count=-1),
        work(publication_year=2023, publication_date="2024-02-30"),
    )
    flattened_df = works_df.select("ord", *flatten.paper_columns(SETTINGS))
    counts = collect_ordered_values(
        flattened_df, "cited_by_count", "referenced_works_count", "values_capped"
    )
    assert counts == [(100_000, 10_000, 2), (100_000, -1, 0), (0, 0, 0)]
    years = collect_ordered_values(flattened_df, "publication_year", "year_fixed")
    assert years == [(2025, True), (2025, False), (2023, False)]


def test_concept_sort_is_stable_and_ai_flag_matches_substrings(spark):
    concepts = [label("w", 0.5), label("x", 0.9), label(None, 0.5), label("b", 0.5)]
    works_df = works(
        spark, work(title="Parsing HTML", concepts=concepts), work(title="Soil")
    )
    subjects_df = works_df.select("ord", *flatten.subject_columns())
    actual = collect_ordered_values(
        subjects_df, "top_concept_1", "top_concept_2", "top_concept_3", "has_ai_field"
    )
    assert actual == [("x", "w", None, True), (None, None, None, False)]


def test_first_author_is_replaced_when_invalid_but_not_when_absent(spark):
    coauthors = [authorship("a/Y", "Y"), authorship("a/Z", "Z", "last")]
    works_df = works(
        spark,
        work(authorships=[authorship(None, "X", "first"), *coauthors]),
        work(authorships=coauthors),
    )
    summary_df = authorships.summarize_authors(works_df)
    assert collect_ordered_values(summary_df, "author_count", "first_author_name") == [
        (2, "Y"),
        (2, None),
    ]
    links_df = authorships.extract_links(works_df).select(
        "ord", "author_sequence", "author_position"
    )
    assert bag(links_df) == bag(
        [(1, 1, "first"), (1, 2, "last"), (2, 1, "middle"), (2, 2, "last")]
    )


def test_author_deduplication_keeps_last_profile_and_first_link(spark):
    author_list = [
        authorship("A", institutions=[{"display_name": "U"}]),
        *map(authorship, "AB"),
    ]
    works_df = works(spark, work(authorships=author_list))
    authors_df = authorships.extract_authors(works_df, SETTINGS)
    assert collect_as_dict(authors_df, "author_id", "primary_institution") == {
        "A": None,
        "B": None,
    }
    links_df = authorships.extract_links(works_df)
    actual = collect_as_dict(
        links_df, "author_id", "author_sequence", "institution_names"
    )
    assert actual == {"A": (1, ["U"]), "B": (3, None)}


def test_large_author_list_is_deduplicated_without_truncation(spark):
    author_list = [authorship(f"A{n % 20_000}") for n in range(30_000)]
    routed_df = routing.route_records(
        works(spark, work(authorships=author_list)), SETTINGS
    )
    sizes_df = routed_df.selectExpr(
        "outcome", "author_count", "size(authors)", "size(links)"
    )
    assert sizes_df.collect() == [("accepted", 30_000, 20_000, 20_000)]


@pytest.fixture(scope="module")
def routed(spark):
    works_df = works(
        spark,
        work("x/", doi="10.1/a"),
        work(doi="https://doi.org/10.1/A", authorships=[]),
        work(doi=" DOI:10.1/a ", title=None),
        work(doi="10.1/a", fetched_at=NEXT_RUN_TIMESTAMP),
        work(title=None),
        work(title="", display_name=" "),
        work(updated_date=""),
        work(authorships=[authorship("A", countries=["Too long"])]),
        work(authorships=[authorship("A", countries=["XA", "Too long"])]),
    )
    return routing.route_records(works_df, SETTINGS)


def test_routing_assigns_first_matching_outcome(routed):
    assert collect_ordered_values(routed, "outcome", "duplicate_of") == [
        ("missing_id", None),
        ("no_valid_authors", None),
        ("duplicate_doi", 2),
        ("accepted", None),
        ("missing_title", None),
        ("accepted", None),
        ("constraint_violation", None),
        ("constraint_violation", None),
        ("accepted", None),
    ]


def test_rejected_records_include_raw_json_and_violated_rules(routed):
    rejected = collect_as_dict(
        routing.get_rejected_records(routed), "ord", "broken_rules", "record"
    )
    assert rejected.keys() == {1, 2, 3, 5, 7, 8}
    assert rejected[7][0] == ["readable_date"]
    # Both rules fail: the overlong value is the first country of both the paper and the author.
    assert rejected[8][0] == ["too_long", "valid_authors"]
    assert json.loads(rejected[7][1]) == work(updated_date="")
