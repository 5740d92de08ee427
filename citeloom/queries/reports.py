"""Paper, journal, topic, country and citation reports, plus the dashboard refresh job."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import citations, papers, sketches, topics
from citeloom.plans import dashboard
from citeloom.queries import TODAY, resolve_output_folder
from citeloom.schemas import AUTHORS, CITATION_UPDATES, PAPER_AUTHORS, PAPERS
from citeloom.sources.tables import read_corpus, read_table
from citeloom.sources.versioned import VersionedTables


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None, today: date = TODAY
) -> DataFrame:
    """Write all dashboard datasets and return one summary row per written row."""
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    datasets = dashboard.refresh_dashboard(read_corpus(spark, data_dir), tables, today)
    return dashboard.digest(datasets)


def overview_metrics(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return summary metrics for the entire store."""
    return papers.overview(read_corpus(spark, data_dir, PAPERS, AUTHORS), today)


def publication_trends(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return paper count, mean citations and open access for the latest 24 months with papers."""
    return papers.publication_trends(_papers(spark, data_dir), today)


def citation_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return citations and the percentage of uncited papers per publication year."""
    return papers.citation_trends(_papers(spark, data_dir))


def top_journals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 journals by paper count."""
    return papers.top_journals(_papers(spark, data_dir))


def journal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent journal names, counting null as its own group."""
    return papers.journal_counts(_papers(spark, data_dir))


def publisher_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return totals and median citations per journal, per publisher and overall."""
    return papers.publisher_rollup(_papers(spark, data_dir))


def geographic_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 countries by paper count."""
    return papers.geographic_distribution(
        read_corpus(spark, data_dir, PAPERS, PAPER_AUTHORS)
    )


def recent_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 most recently published papers."""
    return papers.recent_papers(_papers(spark, data_dir))


def open_access_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers by publication year and open-access status."""
    return papers.open_access_by_year(_papers(spark, data_dir))


def top_cited_per_year(
    spark: SparkSession, data_dir: str, year: int | None = None
) -> DataFrame:
    """Return the ten most-cited papers per year, optionally filtered to ``year``."""
    return papers.top_cited_per_year(_papers(spark, data_dir), year=year)


def high_fwci_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 papers by field-weighted citation impact (FWCI)."""
    return papers.high_fwci_papers(_papers(spark, data_dir))


def first_author_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-cited papers with their first authors."""
    return papers.first_author_papers(read_corpus(spark, data_dir))


def research_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 topics by paper count, with their rank in each sort order."""
    return topics.with_sort_orders(topics.largest_topics(_papers(spark, data_dir)))


def topic_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the AI-focused topics and the most-cited topics among the 25 largest."""
    return topics.highlights(topics.largest_topics(_papers(spark, data_dir)))


def ai_focus_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of AI papers across the eight largest topics."""
    return topics.ai_focus_share(topics.largest_topics(_papers(spark, data_dir)))


def topic_growth(spark: SparkSession, data_dir: str, today: date = TODAY) -> DataFrame:
    """Return monthly paper counts and year-over-year growth per topic for the last 24 months."""
    return topics.topic_growth(_papers(spark, data_dir), today)


def topic_concepts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count papers by topic and top concept, for use in a treemap."""
    return topics.topic_concepts(_papers(spark, data_dir))


def citation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper's citation impact relative to its topic and year cohort."""
    return citations.cohort_impact(_papers(spark, data_dir))


def citation_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in each paper's citation count for each day with an update."""
    updates = read_table(spark, data_dir, CITATION_UPDATES)
    return citations.daily_citation_gains(updates, _papers(spark, data_dir))


def approx_active_authors(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return approximate distinct author counts per country and lookback window."""
    return sketches.active_authors(
        read_corpus(spark, data_dir, PAPERS, PAPER_AUTHORS), today
    )


def approx_citation_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate 50th, 90th and 99th citation percentiles, per topic and overall."""
    return sketches.citation_quantiles(_papers(spark, data_dir))


def approx_frequent_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent keywords with approximate paper counts."""
    return sketches.frequent_keywords(_papers(spark, data_dir))


def _papers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, PAPERS)
