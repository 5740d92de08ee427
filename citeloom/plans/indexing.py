"""Indexing jobs: precompute the tables that serve searches and lookups.

Each index file is sorted by its lookup column, so scans skip most pages, and has a Bloom filter on
that column, so scans skip row groups that contain none of the requested values.

A store's index mirrors the store's partitioning. A refresh reads only the partitions written by any
job since the previous refresh, and updates the global counts incrementally.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.functions.stemming import ENGLISH, INFLECTIONS, Analyzer
from citeloom.operators import indexes, institutions, routing
from citeloom.operators.abstracts import get_latest_abstracts
from citeloom.operators.index_search import AbstractIndex, TitleIndex
from citeloom.operators.skew import rows_per_slice
from citeloom.schemas import PAPER_AUTHORS, PAPERS
from citeloom.session import run_concurrently
from citeloom.settings import ImportSettings
from citeloom.sources.versioned import Draft, Version, VersionedTables

TITLE_NGRAMS_TABLE = "title_pieces"
NGRAM_COUNTS_TABLE = "title_piece_counts"
ABSTRACTS_TABLE = "abstracts"
ABSTRACT_TERMS_TABLE = "abstract_terms"
ABSTRACT_TOTALS_TABLE = "abstract_totals"
INSTITUTIONS_TABLE = "institutions"
AFFILIATIONS_TABLE = "affiliations"
LINK_COUNTRIES_TABLE = "link_countries"
MENTIONS_TABLE = "institution_mentions"
VOTES_TABLE = "institution_votes"


def build_term_index(
    papers: DataFrame, output: VersionedTables, analyzer: Analyzer = INFLECTIONS
) -> DataFrame:
    """Publish the term index of all titles and return the written table."""
    with output.draft() as draft:
        _write_title_terms(draft, papers, analyzer)
        draft.publish()
    return draft.read(_terms_table_name(analyzer))


def build_title_index(
    papers: DataFrame, output: VersionedTables, analyzer: Analyzer = INFLECTIONS
) -> TitleIndex:
    """Publish the title search tables: a term index, and an n-gram index for substring search."""

    def write_ngrams() -> None:
        _write_index(
            draft, TITLE_NGRAMS_TABLE, indexes.ngram_index(papers, "title"), "piece"
        )
        counts = (
            draft.read(TITLE_NGRAMS_TABLE)
            .groupBy("piece")
            .agg(F.count("*").alias("holders"))
        )
        draft.replace(NGRAM_COUNTS_TABLE, counts)

    with output.draft() as draft:
        run_concurrently(
            draft.spark,
            write_ngrams,
            lambda: _write_title_terms(draft, papers, analyzer),
        )
        draft.publish()
    return read_title_index(draft, analyzer)


def refresh_title_index(
    stored: Version, output: VersionedTables, analyzer: Analyzer = INFLECTIONS
) -> TitleIndex:
    """Create or incrementally refresh the ``build_title_index`` tables from a store version."""

    def derive_index(
        name: str, build_index: Callable, looked_up: str
    ) -> tuple[DataFrame, DataFrame]:
        index_titles = partial(build_index, text="title")
        return draft.derive(
            name, stored, PAPERS, index_titles, **_index_layout(looked_up)
        )

    def write_terms() -> None:
        derive_index(
            _terms_table_name(analyzer),
            partial(indexes.term_index, analyzer=analyzer),
            "term",
        )

    def write_ngrams() -> None:
        removed, added = derive_index(
            TITLE_NGRAMS_TABLE, _partitioned_ngram_index, "piece"
        )
        _apply_count_deltas(
            draft,
            NGRAM_COUNTS_TABLE,
            _compute_count_deltas(removed, added, ["piece"], "holders"),
        )

    with output.draft() as draft:
        run_concurrently(draft.spark, write_terms, write_ngrams)
        draft.publish()
    return read_title_index(draft, analyzer)


def read_title_index(version: Version, analyzer: Analyzer = INFLECTIONS) -> TitleIndex:
    """Read the title index most recently built with this analyzer."""
    table_names = (_terms_table_name(analyzer), TITLE_NGRAMS_TABLE, NGRAM_COUNTS_TABLE)
    return TitleIndex(analyzer, *map(version.read, table_names))


def import_abstracts(
    works: DataFrame, output: VersionedTables, settings: ImportSettings
) -> AbstractIndex:
    """Publish the abstracts of all papers accepted for import, along with their term index.

    The tables atomically replace those of the previous run.
    """
    accepted = routing.accepted(routing.route_records(works, settings, payload=()))
    with output.draft() as draft:
        draft.replace(
            ABSTRACTS_TABLE,
            get_latest_abstracts(works, accepted).sortWithinPartitions("paper_id"),
        )
        abstracts = draft.read(ABSTRACTS_TABLE)
        index = indexes.term_frequency_index(abstracts, "abstract", ENGLISH)
        _write_index(draft, ABSTRACT_TERMS_TABLE, index, "term")
        doc_count = F.lit(abstracts.count()).cast("bigint")
        totals = (
            doc_count.alias("size"),
            F.try_divide(F.sum("occurrences"), doc_count).alias("mean_length"),
        )
        draft.replace(
            ABSTRACT_TOTALS_TABLE, draft.read(ABSTRACT_TERMS_TABLE).agg(*totals)
        )
        draft.publish()
    return read_abstract_index(draft)


def read_abstract_index(version: Version) -> AbstractIndex:
    """Read the most recently imported abstracts and their index."""
    tables = map(version.read, (ABSTRACTS_TABLE, ABSTRACT_TERMS_TABLE))
    return AbstractIndex(ENGLISH, *tables, *version.read(ABSTRACT_TOTALS_TABLE).first())


def normalize_institutions(links: DataFrame, output: VersionedTables) -> Version:
    """Publish the institutions table and the links indexed by institution and by country."""
    by_institution = institutions.affiliations(links)
    by_country = institutions.link_countries(links)
    with output.draft() as draft:
        run_concurrently(
            draft.spark,
            partial(
                draft.replace, INSTITUTIONS_TABLE, institutions.institutions(links)
            ),
            partial(
                _write_index,
                draft,
                AFFILIATIONS_TABLE,
                by_institution,
                "institution_id",
            ),
            partial(_write_index, draft, LINK_COUNTRIES_TABLE, by_country, "country"),
        )
        draft.publish()
    return draft


def refresh_institutions(stored: Version, output: VersionedTables) -> Version:
    """Create or incrementally refresh the ``normalize_institutions`` tables from a store version.

    Vote counts for names and countries are persisted so a removed link's votes can be subtracted.
    """

    def derive_table(
        name: str, transform: Callable, **layout
    ) -> tuple[DataFrame, DataFrame]:
        return draft.derive(name, stored, PAPER_AUTHORS, transform, **layout)

    def write_institutions() -> None:
        removed, added = derive_table(MENTIONS_TABLE, institutions.mentions)
        deltas = _compute_count_deltas(removed, added, institutions.MENTION, "votes")
        _apply_count_deltas(draft, VOTES_TABLE, institutions.ballots(deltas, "votes"))
        draft.replace(
            INSTITUTIONS_TABLE,
            institutions.resolve_institutions_by_vote(draft.read(VOTES_TABLE)),
        )

    with output.draft() as draft:
        run_concurrently(
            draft.spark,
            write_institutions,
            partial(
                derive_table,
                AFFILIATIONS_TABLE,
                institutions.affiliations,
                **_index_layout("institution_id"),
            ),
            partial(
                derive_table,
                LINK_COUNTRIES_TABLE,
                institutions.link_countries,
                **_index_layout("country"),
            ),
        )
        draft.publish()
    return draft


def _partitioned_ngram_index(papers: DataFrame, text: str) -> DataFrame:
    """Build ``ngram_index`` after range-partitioning the papers by key.

    Each text explodes into one row per character, far more than its scan task could sort in memory.
    """
    num_partitions = 1 + papers.count() // rows_per_slice(papers.sparkSession)
    texts = papers.select(*PAPERS.key, text).repartitionByRange(
        num_partitions, *PAPERS.key
    )
    return indexes.ngram_index(texts, text)


def _compute_count_deltas(
    removed: DataFrame, added: DataFrame, keys: Sequence[str], count_col: str
) -> DataFrame:
    """Return the net change in row count per key as ``count_col``, omitting unchanged keys."""
    deltas = removed.withColumn(count_col, F.lit(-1)).union(
        added.withColumn(count_col, F.lit(1))
    )
    return (
        deltas.groupBy(*keys)
        .agg(F.sum(count_col).alias(count_col))
        .filter(F.col(count_col) != 0)
    )


def _apply_count_deltas(draft: Draft, name: str, changes: DataFrame) -> None:
    """Add the deltas in the last column to a table of counts, dropping keys that reach zero."""
    *keys, count_col = changes.columns
    combined = (
        changes.unionByName(draft.read(name)) if name in draft.tables else changes
    )
    totals = combined.groupBy(*keys).agg(F.sum(count_col).alias(count_col))
    draft.replace(name, totals.filter(F.col(count_col) > 0))


def _write_title_terms(draft: Draft, papers: DataFrame, analyzer: Analyzer) -> None:
    index = indexes.term_index(papers, "title", analyzer)
    _write_index(draft, _terms_table_name(analyzer), index, "term")


def _write_index(draft: Draft, name: str, rows: DataFrame, looked_up: str) -> None:
    draft.replace(
        name, rows.sortWithinPartitions(looked_up), _bloom_filter_options(looked_up)
    )


def _index_layout(looked_up: str) -> dict:
    return {"order": [looked_up], "options": _bloom_filter_options(looked_up)}


def _bloom_filter_options(column: str) -> dict[str, str]:
    # Parquet omits the Bloom filter for dictionary-encoded columns.
    return {
        f"parquet.bloom.filter.enabled#{column}": "true",
        f"parquet.enable.dictionary#{column}": "false",
        "parquet.bloom.filter.adaptive.enabled": "true",
    }


def _terms_table_name(analyzer: Analyzer) -> str:
    return f"title_terms_{analyzer.name}"
