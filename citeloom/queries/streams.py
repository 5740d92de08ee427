"""Streaming jobs that process all available data in their source table and then stop.

When rerun with the same ``output``, a job resumes and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.metrics import authors_with_metrics
from citeloom.queries import SETTINGS, resolve_output_folder
from citeloom.schemas import (
    CITATION_UPDATES,
    PAPER_AUTHORS,
    PAPERS,
    RAW_WORKS,
    WORK_FILES,
)
from citeloom.sources.store import Store
from citeloom.sources.tables import read_corpus, read_version, stream_table
from citeloom.streaming.citations import AuthorCitations
from citeloom.streaming.counts import RelevantCounts
from citeloom.streaming.ingest import start_ingest
from citeloom.streaming.retractions import RetractionAlerts


def stream_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the landed files into the store and return its authors with their metrics."""
    store = Store(
        spark, resolve_output_folder(spark, output), read_corpus(spark, data_dir)
    )
    files = stream_table(spark, data_dir, WORK_FILES)
    start_ingest(files, store, SETTINGS.imports).awaitTermination()
    return authors_with_metrics(store.corpus()).select(
        "author_id",
        "display_name",
        "orcid",
        "primary_institution",
        "primary_country",
        "total_papers",
        "total_citations",
        "last_seen_date",
    )


def stream_relevant_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count relevant works per publication day and topic from the stream of raw works."""
    counts = RelevantCounts(spark, resolve_output_folder(spark, output))
    counts.start(stream_table(spark, data_dir, RAW_WORKS)).awaitTermination()
    return counts.read()


def stream_author_citations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Process the citation update stream and return each author's total citations."""
    snapshot = read_version(spark, data_dir, PAPERS, PAPER_AUTHORS)
    totals = AuthorCitations(snapshot, resolve_output_folder(spark, output))
    totals.start(stream_table(spark, data_dir, CITATION_UPDATES)).awaitTermination()
    return totals.read()


def stream_retraction_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return one alert per newly retracted paper in the stream of raw works."""
    alerts = RetractionAlerts(
        read_version(spark, data_dir, PAPERS), resolve_output_folder(spark, output)
    )
    alerts.start(stream_table(spark, data_dir, RAW_WORKS)).awaitTermination()
    return alerts.read()
