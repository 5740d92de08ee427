"""Tests that incremental index refreshes match a full rebuild and read only changed partitions."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from citeloom.functions.stemming import INFLECTIONS
from citeloom.operators import indexes, institutions
from citeloom.operators.search import search_titles
from citeloom.operators.skew import ROWS_PER_SLICE_SETTING
from citeloom.plans import indexing
from citeloom.queries import refreshes
from citeloom.schemas import PAPER_AUTHORS, PAPERS, SEARCH_REQUESTS
from citeloom.sources.key_ranges import PARTITION_ROWS_SETTING
from citeloom.sources.tables import read_table
from citeloom.sources.versioned import VersionedTables
from tests.support import (
    bag,
    configured,
    get_input_files,
    create_df,
    collect_as_dict,
    unreadable,
)

NUMBERS = range(100, 180)


@pytest.fixture
def store(spark, tmp_path):
    """Create a store with one author link per paper, at I1 or I2. Only W100 also lists I3."""
    papers = [
        {"paper_id": f"W{n}", "title": f"Rivers {n}" if n % 7 else None}
        for n in NUMBERS
    ]
    links = [link(100, {"I1": "Old", "I3": "Lone"})]
    links += [link(n, {f"I{1 + n % 2}": "Old"}) for n in NUMBERS[1:]]
    tables = VersionedTables(spark, tmp_path / "store")
    with configured(spark, {PARTITION_ROWS_SETTING: "8"}), tables.draft() as draft:
        for table, rows in ((PAPERS, papers), (PAPER_AUTHORS, links)):
            draft.replace_by_key(table.name, create_df(spark, table, rows), table.key)
        draft.publish()
    return tables


def link(paper_number, names_by_id):
    affiliations = {
        "institution_ids": [*names_by_id],
        "institution_names": [*names_by_id.values()],
    }
    return {
        "paper_id": f"W{paper_number}",
        "author_id": "A",
        "countries": ["xa"],
    } | affiliations


def upsert(store, table, rows):
    """Upsert rows, assert that most data files are unchanged, and return those files."""
    files_before = get_input_files(store.read(table.name))
    with store.draft() as draft:
        draft.upsert(table.name, create_df(store.spark, table, rows), table.key)
        draft.publish()
    unchanged_files = files_before & get_input_files(store.read(table.name))
    assert len(unchanged_files) > len(files_before) / 2
    return unchanged_files


def assert_index_matches_titles(index, papers_df):
    ngrams_df = indexes.ngram_index(papers_df, "title")
    assert bag(index.terms) == bag(indexes.term_index(papers_df, "title", INFLECTIONS))
    assert bag(index.pieces) == bag(ngrams_df)
    assert bag(index.piece_counts) == bag(ngrams_df.groupBy("piece").count())


def test_title_refresh_reindexes_only_changed_partitions(spark, store, tmp_path):
    output = VersionedTables(spark, tmp_path / "index")
    initial = indexing.refresh_title_index(store.current(), output)
    updates = [
        {"paper_id": "W150", "title": "Lakes"},
        {"paper_id": "W999", "title": "Seas"},
    ]
    with unreadable(upsert(store, PAPERS, updates)):
        refreshed = indexing.refresh_title_index(store.current(), output)
    assert_index_matches_titles(refreshed, store.read(PAPERS.name))
    assert (
        len(get_input_files(initial.terms) & get_input_files(refreshed.terms))
        > len(get_input_files(initial.terms)) / 2
    )
    for file in get_input_files(refreshed.terms):
        terms = pq.read_table(file)["term"].to_pylist()
        assert terms == sorted(terms)
    rerun = indexing.refresh_title_index(store.current(), output)
    assert get_input_files(rerun.pieces) == get_input_files(refreshed.pieces)
    assert bag(rerun.piece_counts) == bag(refreshed.piece_counts)


def test_title_refresh_replaces_unrelated_index_and_handles_empty_table(
    spark, store, tmp_path
):
    output = VersionedTables(spark, tmp_path / "index")
    indexing.build_title_index(
        create_df(spark, PAPERS, [{"paper_id": "X", "title": "Rivets"}]), output
    )
    papers_df = store.read(PAPERS.name)
    for df in (papers_df, papers_df.filter(F.lit(False))):
        unpartitioned = store.publish({PAPERS.name: df})
        assert_index_matches_titles(
            indexing.refresh_title_index(unpartitioned, output), df
        )


def test_institution_refresh_retracts_old_counts_of_updated_links(
    spark, store, tmp_path
):
    output = VersionedTables(spark, tmp_path / "institutions")
    indexing.refresh_institutions(store.current(), output)
    updates = [link(100, {"I2": "New"}), link(999, {"I4": "Late"})]
    with unreadable(upsert(store, PAPER_AUTHORS, updates)):
        tables = indexing.refresh_institutions(store.current(), output)
    result_df = tables.read(indexing.INSTITUTIONS_TABLE)
    assert collect_as_dict(result_df, *result_df.columns) == {
        "I1": ("Old", "XA", 39, 39),
        "I2": ("Old", "XA", 40, 41),
        "I4": ("Late", "XA", 1, 1),
    }
    links_df = store.read(PAPER_AUTHORS.name)
    assert bag(tables.read(indexing.AFFILIATIONS_TABLE)) == bag(
        institutions.affiliations(links_df)
    )
    assert bag(tables.read(indexing.LINK_COUNTRIES_TABLE)) == bag(
        institutions.link_countries(links_df)
    )


def test_indexed_search_after_import_matches_unindexed_search(
    spark, odd_dir, tmp_path, at_scale
):
    result_df = refreshes.refresh_title_index(spark, odd_dir, str(tmp_path))
    papers_df = read_table(spark, f"{tmp_path}/store", PAPERS)
    requests_df = read_table(spark, odd_dir, SEARCH_REQUESTS).filter("kind = 'title'")
    assert bag(result_df) == bag(search_titles(papers_df, requests_df)) != bag([])


def test_single_partition_is_indexed_by_multiple_tasks(spark, tmp_path):
    papers_df = create_df(
        spark, PAPERS, [{"paper_id": f"W{n}", "title": f"Rivers {n}"} for n in NUMBERS]
    )
    version = VersionedTables(spark, tmp_path / "store").publish(
        {PAPERS.name: papers_df}
    )
    with configured(spark, {ROWS_PER_SLICE_SETTING: "10"}):
        index = indexing.refresh_title_index(
            version, VersionedTables(spark, tmp_path / "index")
        )
    assert_index_matches_titles(index, papers_df)
    for arrow_table in map(pq.read_table, get_input_files(index.pieces)):
        assert len(arrow_table["paper_id"].unique()) <= 10
        assert arrow_table["piece"].to_pylist() == sorted(
            arrow_table["piece"].to_pylist()
        )


def test_institution_refresh_computes_votes_only_for_changed_mentions(
    store, tmp_path, monkeypatch
):
    output = VersionedTables(store.spark, tmp_path / "institutions")
    original_ballots = institutions.ballots
    mention_counts = []

    def ballots_spy(mentions_df, *args):
        mention_counts.append(mentions_df.count())
        return original_ballots(mentions_df, *args)

    monkeypatch.setattr(institutions, "ballots", ballots_spy)
    indexing.refresh_institutions(store.current(), output)
    upsert(store, PAPER_AUTHORS, [link(150, {"I1": "New"})])
    indexing.refresh_institutions(store.current(), output)
    assert mention_counts == [3, 2]
