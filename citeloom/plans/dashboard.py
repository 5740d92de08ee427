"""Analytics job: build all dashboard datasets from a single snapshot of the store."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.operators import leaderboards, papers, topics
from citeloom.session import run_concurrently
from citeloom.sources.scratch import materialize
from citeloom.sources.versioned import Version, VersionedTables

# SQL expressions for the digest's place, label and amount columns, keyed by dataset.
_DIGEST = {
    "overview_metrics": ("1", "'all'", "total_papers"),
    "publication_trends": ("place", "string(month)", "paper_count"),
    "top_journals": ("place", "journal", "paper_count"),
    "research_topics": ("place", "topic", "paper_count"),
    "topic_highlights": ("place", "topic", "paper_count"),
    "ai_focus_share": ("1", "'all'", "ai_papers"),
    "geographic_distribution": ("place", "country", "paper_count"),
    "top_authors": ("place", "author_id", "citations"),
    "top_institutions": ("place", "institution", "citations"),
    "recent_papers": ("place", "paper_id", "citations"),
}


def refresh_dashboard(
    corpus: Corpus, output: VersionedTables, today: date, days_back: int = 730
) -> Version:
    """Write the ten datasets and publish them atomically, replacing the previous ones.

    Six datasets share a single scan of the papers, and two share a single author ranking.
    """
    totals, top_authors = run_concurrently(
        output.spark,
        lambda: materialize(_compute_shared_totals(corpus.papers, today, days_back)),
        lambda: materialize(leaderboards.top_authors(corpus)),
    )
    top_topics = topics.rank_topics(totals)
    # The global aggregation gives the overview one row even when there are no papers or totals.
    overall = totals.filter("is_overall").agg(F.first("headline").alias("headline"))
    return output.publish(
        {
            "overview_metrics": papers.overview_from_totals(overall, corpus.authors),
            "publication_trends": papers.trends_from_monthly_totals(
                totals.filter("month IS NOT NULL")
            ),
            "top_journals": papers.rank_journals(totals),
            "research_topics": topics.with_sort_orders(top_topics),
            "topic_highlights": topics.highlights(top_topics),
            "ai_focus_share": topics.ai_focus_share(top_topics),
            "geographic_distribution": papers.geographic_distribution(corpus),
            "top_authors": top_authors,
            "top_institutions": leaderboards.top_author_institutions(top_authors),
            "recent_papers": papers.recent_papers(corpus.papers),
        }
    )


def digest(datasets: Version) -> DataFrame:
    """Summarize each published row as its panel, rank, label and primary metric."""
    summaries = (
        datasets.read(name).selectExpr(
            f"{'list_name' if name == 'topic_highlights' else repr(name)} AS panel",
            f"{rank_expr} AS place",
            f"{label_expr} AS label",
            f"bigint({metric_expr}) AS amount",
        )
        for name, (rank_expr, label_expr, metric_expr) in _DIGEST.items()
    )
    return reduce(DataFrame.union, summaries)


def _compute_shared_totals(
    papers_df: DataFrame, today: date, days_back: int
) -> DataFrame:
    """Aggregate by recent month, journal, topic and overall. Unused grouping keys are null."""
    grouping_keys = {
        "month": F.when(
            papers.is_recent(today, days_back), F.trunc("publication_date", "month")
        ),
        "journal": F.col("journal_name"),
        "topic": F.col("primary_topic"),
        "is_overall": F.lit(True),
    }
    return (
        papers_df.withColumns(grouping_keys)
        .groupingSets([[key] for key in grouping_keys], *grouping_keys)
        .agg(
            *papers.paper_aggregates(),
            topics.ai_paper_count(),
            papers.overview_aggregates(today),
        )
    )
