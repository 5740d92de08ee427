"""Author and institution queries: metrics, rankings and profiles."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import institutions, leaderboards, metrics, profiles, views
from citeloom.plans import indexing
from citeloom.queries import AUTHOR, TODAY, resolve_output_folder
from citeloom.schemas import AUTHORS, PAPER_AUTHORS, PAPERS
from citeloom.sources.tables import read_corpus, read_table
from citeloom.sources.versioned import VersionedTables

COUNTRIES = ("XC", "XD")
INSTITUTION_IDS = ("I70000000001",)


def author_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's paper count, citation count and first and last publication dates."""
    return metrics.author_totals(read_corpus(spark, data_dir))


def author_h_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's h-index."""
    return metrics.author_h_index(read_corpus(spark, data_dir))


def author_productivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals, citations per paper and active years per published author, most cited first."""
    return views.author_productivity(read_corpus(spark, data_dir))


def first_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all first authorships with author details."""
    return views.first_authors(read_corpus(spark, data_dir, AUTHORS, PAPER_AUTHORS))


def corresponding_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all corresponding authorships with author details."""
    return views.corresponding_authors(
        read_corpus(spark, data_dir, AUTHORS, PAPER_AUTHORS)
    )


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30 most-cited authors."""
    return leaderboards.top_authors(read_corpus(spark, data_dir))


def top_institutions(
    spark: SparkSession, data_dir: str, authors: int = 30
) -> DataFrame:
    """Return the top ten institutions of the most-cited authors."""
    ranked_authors = leaderboards.top_authors(read_corpus(spark, data_dir), authors)
    return leaderboards.top_author_institutions(ranked_authors)


def author_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 authors by paper count and the top 20 by citation count."""
    return leaderboards.author_leaderboards(read_corpus(spark, data_dir))


def international_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 authors whose own affiliations span the most countries."""
    return leaderboards.international_authors(
        read_corpus(spark, data_dir, AUTHORS, PAPER_AUTHORS)
    )


def top_corresponding_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 authors with the most corresponding authorships."""
    corpus = read_corpus(spark, data_dir, AUTHORS, PAPER_AUTHORS)
    return leaderboards.top_corresponding_authors(corpus)


def rising_stars(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return the 20 most-cited authors who first published within the last two years."""
    return leaderboards.rising_stars(read_corpus(spark, data_dir), today)


def authors_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate published authors by country for display on a map."""
    return leaderboards.authors_by_country(read_corpus(spark, data_dir))


def institution_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all institutions by the total citations of their papers."""
    return leaderboards.institution_rankings(
        read_corpus(spark, data_dir, PAPERS, PAPER_AUTHORS)
    )


def papers_by_author(
    spark: SparkSession, data_dir: str, author: str = AUTHOR
) -> DataFrame:
    """Return all papers by the given author, newest first."""
    return profiles.papers_by_author(
        read_corpus(spark, data_dir, PAPERS, PAPER_AUTHORS), author
    )


def author_modal_affiliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's most frequent institution and country."""
    return profiles.modal_affiliation(
        read_corpus(spark, data_dir, AUTHORS, PAPER_AUTHORS)
    )


def affiliation_lookup(
    spark: SparkSession,
    data_dir: str,
    countries: Sequence[str] = COUNTRIES,
    institution_ids: Sequence[str] = INSTITUTION_IDS,
) -> DataFrame:
    """Return the paper-author links that match any of the given countries or institutions."""
    links = read_table(spark, data_dir, PAPER_AUTHORS)
    return profiles.affiliation_lookup(links, countries, institution_ids)


def affiliation_lookup_indexed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    countries: Sequence[str] = COUNTRIES,
    institution_ids: Sequence[str] = INSTITUTION_IDS,
) -> DataFrame:
    """Index the links by institution and country, and serve ``affiliation_lookup`` from the indexes."""
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    written = indexing.normalize_institutions(
        read_table(spark, data_dir, PAPER_AUTHORS), tables
    )
    indexes = map(
        written.read, (indexing.AFFILIATIONS_TABLE, indexing.LINK_COUNTRIES_TABLE)
    )
    return institutions.look_up_links(*indexes, countries, institution_ids)


def affiliation_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's affiliation history, one row per continuous period at an institution."""
    return profiles.affiliation_history(
        read_corpus(spark, data_dir, PAPERS, PAPER_AUTHORS)
    )


def authorship_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each author's papers as sole, first, middle, last and corresponding author."""
    return profiles.authorship_roles(read_table(spark, data_dir, PAPER_AUTHORS))


def author_expertise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's top three topics."""
    return profiles.author_expertise(
        read_corpus(spark, data_dir, PAPERS, PAPER_AUTHORS)
    )
