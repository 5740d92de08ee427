"""Queries that train models on papers or paper-author links and apply them to unseen records."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citeloom.learning import citations, relevance, themes, topics
from citeloom.plans import crediting
from citeloom.queries import TODAY, resolve_output_folder
from citeloom.schemas import PAPER_AUTHORS, PAPERS
from citeloom.sources.tables import read_table
from citeloom.sources.versioned import VersionedTables

TRAIN_BEFORE = date(2025, 1, 1)


def learn_ai_relevance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each new or unflagged paper is about AI."""
    return relevance.learn_ai_relevance(
        read_table(spark, data_dir, PAPERS), TRAIN_BEFORE
    )


def learn_primary_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the primary topic of each new or unlabelled paper."""
    return topics.learn_primary_topic(read_table(spark, data_dir, PAPERS), TRAIN_BEFORE)


def learn_expected_citations(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Predict the log citation count of each held-out paper."""
    return citations.learn_expected_citations(
        read_table(spark, data_dir, PAPERS), today
    )


def discover_research_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's theme, with the theme's size and top terms."""
    return themes.discover_themes(read_table(spark, data_dir, PAPERS))


def resolve_affiliations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return institution matches for new or unassigned links' affiliation strings."""
    links_df = read_table(spark, data_dir, PAPER_AUTHORS)
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    return crediting.publish_affiliation_matches(links_df, tables, TRAIN_BEFORE).read(
        crediting.RESOLVED_LINKS_TABLE
    )
