"""Queries on collaboration between authors and between countries."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import collaboration, groups, influence, network
from citeloom.queries import AUTHOR
from citeloom.schemas import AUTHORS, PAPER_AUTHORS, PAPERS
from citeloom.sources.tables import read_corpus, read_table


def coauthors(spark: SparkSession, data_dir: str, author: str = AUTHOR) -> DataFrame:
    """Return an author's 20 most frequent co-authors, grouped by name."""
    return collaboration.coauthors(
        read_corpus(spark, data_dir, AUTHORS, PAPER_AUTHORS), author
    )


def coauthor_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each co-author pair with its shared paper count and edge weight."""
    return collaboration.coauthor_network(read_table(spark, data_dir, PAPER_AUTHORS))


def country_collaboration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-authored papers per country pair and year."""
    return collaboration.country_collaboration(
        read_corpus(spark, data_dir, PAPERS, PAPER_AUTHORS)
    )


def coauthor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's connected component in the co-author network."""
    return network.coauthor_components(read_table(spark, data_dir, PAPER_AUTHORS))


def collaboration_distance(
    spark: SparkSession, data_dir: str, start: str = AUTHOR
) -> DataFrame:
    """Return each author's shortest-path distance from ``start`` in the co-author network."""
    return network.collaboration_distance(
        read_table(spark, data_dir, PAPER_AUTHORS), start
    )


def author_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's PageRank in the co-author network."""
    return influence.author_influence(read_table(spark, data_dir, PAPER_AUTHORS))


def research_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each author's research group, with its size, paper count and citation count."""
    return groups.research_groups(read_corpus(spark, data_dir, PAPERS, PAPER_AUTHORS))
