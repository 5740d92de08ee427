"""Process the citation count feed and compute cohort-relative citation metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.merge import UPDATED, MergePolicy, collapse_updates
from citeloom.operators.skew import salted_join
from citeloom.schemas import PAPERS
from citeloom.sources.scratch import broadcast_if_small, materialize

REFRESH_POLICY = MergePolicy(
    PAPERS,
    overwrite=["cited_by_count", "updated_date", "ingested_at"],
    on_insert=["title"],
)


def compute_citation_changes(papers: DataFrame, updates: DataFrame) -> DataFrame:
    """Compute paper upserts from a citation feed; the last update received takes precedence.

    For existing papers, only the citation count and timestamps are updated. New papers are
    inserted only if they have a title.
    """
    valid_updates = updates.filter(_rejection_reason().isNull()).select(
        "paper_id",
        "title",
        "updated_date",
        F.zeroifnull("cited_by_count").alias("cited_by_count"),
        F.col("received_at").alias("ingested_at"),
        F.struct("received_at", "update_id").alias("position"),
    )
    changes = collapse_updates(papers, valid_updates, REFRESH_POLICY)
    return changes.filter((F.col("action") == UPDATED) | F.isnotnull("new_title"))


def rejected_updates(updates: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the updates rejected by ``compute_citation_changes``, each with a ``reason``."""
    flagged_updates = updates.withColumn("reason", _rejection_reason())
    valid_updates = flagged_updates.filter("reason IS NULL")
    unmatched_ids = (
        valid_updates.select("paper_id")
        .distinct()
        .join(changes, "paper_id", "left_anti")
    )
    missing_title = valid_updates.join(
        broadcast_if_small(unmatched_ids), "paper_id", "left_semi"
    )
    return flagged_updates.filter("reason IS NOT NULL").unionByName(
        missing_title.withColumn("reason", F.lit("missing_title"))
    )


def timestamped_updates(updates: DataFrame) -> DataFrame:
    """Return updates that have a paper id, an event time and a non-negative citation count.

    The ``report`` struct sorts by event time, so its maximum holds the latest count regardless of
    arrival order.
    """
    return updates.filter(
        "paper_id IS NOT NULL AND updated_date IS NOT NULL AND cited_by_count >= 0"
    ).select(
        "paper_id",
        F.struct("updated_date", "update_id", "cited_by_count").alias("report"),
    )


def daily_citation_gains(updates: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the latest citation count per paper and day, and its gain over the previous count.

    Updates are aggregated by day first, so each window partition has at most one row per day.
    """
    daily_counts = (
        timestamped_updates(updates)
        .groupBy(
            "paper_id", F.col("report.updated_date").cast("date").alias("report_day")
        )
        .agg(
            F.count_distinct("report.update_id").alias("reports"),
            F.max("report")["cited_by_count"].alias("citations"),
        )
    )
    previous_count = F.lag("citations").over(
        Window.partitionBy("paper_id").orderBy("report_day")
    )
    gain = F.col("citations").cast("bigint") - F.coalesce(
        previous_count, "cited_by_count"
    )
    return daily_counts.join(
        papers.select("paper_id", "cited_by_count"), "paper_id", "left"
    ).select(*daily_counts.columns, gain.alias("gain"))


def cohort_impact(papers: DataFrame) -> DataFrame:
    """Compute each paper's citation impact relative to papers with the same topic and year.

    Metrics are computed on a per-cohort histogram of citation counts, which stays small even for
    large cohorts, and then joined back to the papers.
    """
    cohort_keys = ["primary_topic", "publication_year"]
    histogram_keys = [*cohort_keys, "cited_by_count"]
    eligible_papers = papers.filter(
        "primary_topic != '' AND publication_year IS NOT NULL AND cited_by_count >= 0"
    ).select("paper_id", *histogram_keys)
    cohort_window = Window.partitionBy(*cohort_keys)
    citations = F.col("cited_by_count")
    frequency = F.col("tied")
    cohort_size = F.sum(frequency).over(cohort_window)
    mean_citations = F.sum(frequency * citations).over(cohort_window) / cohort_size
    count_below = F.sum(frequency).over(cohort_window.orderBy(citations)) - frequency
    histogram = (
        eligible_papers.groupBy(*histogram_keys)
        .agg(F.count("*").alias("tied"))
        .withColumns(
            {
                "cohort_size": cohort_size,
                "relative_impact": F.try_divide(citations, mean_citations),
                "cohort_percentile": count_below * 100 / cohort_size,
            }
        )
    )
    return salted_join(
        eligible_papers,
        materialize(histogram),
        histogram_keys,
        ["paper_id"],
        size="tied",
    ).select("paper_id", "cohort_size", "relative_impact", "cohort_percentile")


def _rejection_reason() -> Column:
    is_negative = F.col("cited_by_count") < 0
    return F.when(F.isnull("paper_id"), "missing_id").when(
        is_negative, "negative_count"
    )
