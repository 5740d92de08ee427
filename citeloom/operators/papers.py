"""Reports on papers, journals, publishers and countries."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.numbers import (
    percentage_half_even,
    exact_mean,
    exact_percentage,
    sum_or_zero,
)
from citeloom.operators.authorships import FIRST
from citeloom.operators.ranking import top, top_per_group

# Placeholders for missing names in reports.
UNKNOWN = "Unknown"
UNKNOWN_JOURNAL = "Unknown Journal"


def overview(corpus: Corpus, today: date, recent_days: int = 30) -> DataFrame:
    """Return one row of non-null summary metrics. The citation mean covers cited papers only."""
    return overview_from_totals(
        corpus.papers.agg(overview_aggregates(today, recent_days)), corpus.authors
    )


def overview_aggregates(today: date, recent_days: int = 30) -> Column:
    """Build the ``headline`` struct of paper aggregates used by the overview."""
    citations = F.col("cited_by_count")
    return F.struct(
        F.count("*").alias("total_papers"),
        F.sum(citations).alias("total_citations"),
        exact_mean(F.when(citations > 0, citations)).alias("avg_citations"),
        exact_percentage(_open_access_count(), F.count("*")).alias("open_access_ratio"),
        F.count_if(is_recent(today, recent_days)).alias("recent_papers"),
    ).alias("headline")


def overview_from_totals(totals: DataFrame, authors: DataFrame) -> DataFrame:
    """Build ``overview`` from a single row of precomputed ``overview_aggregates``."""
    metrics = totals.select("headline.*").fillna(0)
    total_authors = authors.select(F.count("*")).scalar().alias("total_authors")
    return metrics.select("total_papers", total_authors, *metrics.columns[1:])


def is_recent(today: date, days_back: int) -> Column:
    """Return whether a paper was published on or after ``today`` minus ``days_back`` days."""
    return F.col("publication_date") >= today - timedelta(days=days_back)


def publication_trends(
    papers: DataFrame, today: date, days_back: int = 730, months: int = 24
) -> DataFrame:
    """Return paper, citation and open-access metrics for the latest non-empty months, oldest first."""
    month = F.trunc("publication_date", "month").alias("month")
    return trends_from_monthly_totals(
        _paper_totals(papers.filter(is_recent(today, days_back)), month), months
    )


def trends_from_monthly_totals(
    monthly_totals: DataFrame, months: int = 24
) -> DataFrame:
    """Build ``publication_trends`` from ``paper_aggregates`` grouped by ``month``."""
    latest_months = monthly_totals.orderBy(F.desc("month")).limit(months)
    oa_percentage = percentage_half_even(F.col("oa_papers"), F.col("paper_count"))
    return top(latest_months, ["month"], months).select(
        "month",
        "place",
        "paper_count",
        "avg_citations",
        "oa_papers",
        oa_percentage.alias("oa_percentage"),
    )


def citation_trends(papers: DataFrame) -> DataFrame:
    """Aggregate citations and the percentage of uncited papers by publication year."""
    uncited_count = F.count_if(F.col("cited_by_count") == 0)
    return (
        papers.filter("publication_year IS NOT NULL AND cited_by_count >= 0")
        .groupBy("publication_year")
        .agg(
            F.count("*").alias("paper_count"),
            F.sum("cited_by_count").alias("citations"),
            exact_mean("cited_by_count").alias("avg_citations"),
            exact_percentage(uncited_count, F.count("*")).alias("uncited_percentage"),
        )
    )


def top_journals(papers: DataFrame, limit: int = 20, min_papers: int = 3) -> DataFrame:
    """Return the top named journals by paper count, with mean citations and open-access share."""
    journal_totals = _paper_totals(papers, F.col("journal_name").alias("journal"))
    return rank_journals(journal_totals, limit, min_papers)


def rank_journals(
    journal_totals: DataFrame, limit: int = 20, min_papers: int = 3
) -> DataFrame:
    """Build ``top_journals`` from ``paper_aggregates`` grouped by ``journal``."""
    journals = journal_totals.filter("journal != ''").filter(
        F.col("paper_count") >= min_papers
    )
    oa_percentage = exact_percentage(F.col("oa_papers"), F.col("paper_count")).alias(
        "oa_percentage"
    )
    return top(journals, [F.desc("paper_count"), "journal"], limit).select(
        "journal", "place", "paper_count", "avg_citations", "oa_papers", oa_percentage
    )


def journal_counts(papers: DataFrame, limit: int = 20) -> DataFrame:
    """Return the most frequent journal names, including null, with unrounded mean citations."""
    journals = papers.groupBy("journal_name").agg(
        F.count("*").alias("papers"), F.avg("cited_by_count").alias("avg_citations")
    )
    order_by = [F.desc("papers"), F.asc_nulls_last("journal_name")]
    return top(journals, order_by, limit).select("place", *journals.columns)


def geographic_distribution(
    corpus: Corpus, limit: int = 25, min_papers: int = 3, oa_top_n: int = 15
) -> DataFrame:
    """Return the top countries by paper count, with an open-access rate for the first ``oa_top_n``.

    A paper counts once for each of its first authors, and once if it has none. That left join is
    written as an inner join plus an anti join, so Spark can split skewed partitions on either side.
    """
    papers = corpus.papers.filter(
        "first_country != '' AND paper_id IS NOT NULL"
    ).select(
        "paper_id",
        F.col("first_country").alias("country"),
        "cited_by_count",
        "is_open_access",
    )
    first_authors = corpus.paper_authors.filter(F.col("author_position") == FIRST)
    matched = papers.join(first_authors.select("paper_id", "author_id"), "paper_id")
    unmatched = papers.join(
        first_authors.select("paper_id").distinct(), "paper_id", "left_anti"
    )
    countries = _paper_totals(
        matched.unionByName(unmatched, allowMissingColumns=True),
        F.col("country"),
        F.count_distinct("author_id").alias("unique_authors"),
    ).filter(F.col("paper_count") >= min_papers)
    oa_percentage = percentage_half_even(F.col("oa_papers"), F.col("paper_count"))
    return top(countries, [F.desc("paper_count"), "country"], limit).select(
        "country",
        "place",
        "paper_count",
        "unique_authors",
        "avg_citations",
        "oa_papers",
        F.when(F.col("place") <= oa_top_n, oa_percentage).alias("oa_percentage"),
    )


def recent_papers(papers: DataFrame, limit: int = 15) -> DataFrame:
    """Return the most recently published papers."""
    order_by = [
        F.desc("publication_date"),
        F.desc_nulls_first("cited_by_count"),
        "paper_id",
    ]
    return top(papers.filter("publication_date IS NOT NULL"), order_by, limit).select(
        "paper_id",
        "place",
        *listing_columns(),
        F.coalesce("first_country", F.lit(UNKNOWN)).alias("country"),
    )


def listing_columns() -> list[Column]:
    """Return the display columns for paper listings."""
    return [
        F.col("title"),
        F.coalesce("journal_name", F.lit(UNKNOWN_JOURNAL)).alias("journal"),
        F.col("publication_date"),
        F.col("cited_by_count").alias("citations"),
        F.col("is_open_access").alias("open_access"),
    ]


def open_access_by_year(papers: DataFrame) -> DataFrame:
    """Count papers by publication year and open-access status."""
    return papers.groupBy("publication_year", "oa_status").agg(
        F.count("*").alias("paper_count")
    )


def top_cited_per_year(
    papers: DataFrame, limit: int = 10, year: int | None = None
) -> DataFrame:
    """Return the most-cited papers per year, or for ``year`` only. Null counts sort first."""
    year_col = F.col("publication_year")
    dated_papers = papers.filter(
        year_col.isNotNull() if year is None else year_col == year
    )
    order_by = [F.desc_nulls_first("cited_by_count"), "paper_id"]
    return top_per_group(dated_papers, ["publication_year"], order_by, limit).select(
        "paper_id", year_col, "place", "title", "journal_name", "cited_by_count"
    )


def high_fwci_papers(
    papers: DataFrame, limit: int = 50, min_fwci: float = 1.5
) -> DataFrame:
    """Return the papers with the highest field-weighted citation impact (FWCI)."""
    # A decimal literal allows predicate pushdown; a double would cast the column instead.
    candidates = papers.filter(
        F.col("fwci") >= F.lit(min_fwci).cast(papers.schema["fwci"].dataType)
    )
    return top(candidates, [F.desc("fwci"), "paper_id"], limit).select(
        "paper_id", "place", "title", "journal_name", "fwci", "cited_by_count"
    )


def first_author_papers(corpus: Corpus, limit: int = 20) -> DataFrame:
    """Return the most-cited papers with their first author's stored name. Null counts sort first."""
    candidates = (
        corpus.paper_authors.filter(F.col("author_position") == FIRST)
        .join(corpus.authors, "author_id")
        .join(corpus.papers, "paper_id")
    )
    order_by = [F.desc_nulls_first("cited_by_count"), "paper_id", "author_id"]
    return top(candidates, order_by, limit).select(
        "paper_id",
        "author_id",
        "place",
        "title",
        F.col("display_name").alias("first_author"),
        "journal_name",
        "publication_year",
        "cited_by_count",
    )


def publisher_rollup(papers: DataFrame) -> DataFrame:
    """Compute totals and exact median citations per journal, per publisher and overall.

    Papers are first aggregated into a histogram of citation counts. Medians are derived from its
    cumulative sums, so no task has to hold all the papers in a group.
    """
    sum_cols = ("paper_count", "oa_papers", "retracted_papers")
    group_cols = ("grain", "publisher", "journal_name")
    citations = F.col("cited_by_count")
    grains_expr = """inline(array(
        struct('journal' AS grain, publisher, journal_name),
        struct('publisher' AS grain, publisher, NULL AS journal_name),
        struct('all' AS grain, NULL AS publisher, NULL AS journal_name)))"""
    # Ensure the grand total row exists even when the input is empty.
    placeholder_row = papers.sparkSession.range(1, numPartitions=1).select(
        F.lit("all").alias("grain")
    )
    histogram = (
        papers.groupBy("publisher", "journal_name", citations)
        .agg(
            F.count("*").alias("paper_count"),
            _open_access_count().alias("oa_papers"),
            F.count_if("is_retracted").alias("retracted_papers"),
        )
        .select(F.expr(grains_expr), citations, *sum_cols)
        .unionByName(placeholder_row, allowMissingColumns=True)
        .groupBy(*group_cols, citations)
        .agg(*(sum_or_zero(name).alias(name) for name in sum_cols))
    )
    frequency = F.when(citations.isNotNull(), F.col("paper_count"))
    window = Window.partitionBy(*group_cols)
    midpoint_offset = 2 * F.sum(frequency).over(window.orderBy(citations)) - F.sum(
        frequency
    ).over(window)
    lower_median = F.min(F.when(F.col("past_half") >= 0, citations)).cast("double")
    upper_median = F.min(F.when(F.col("past_half") > 0, citations))
    return (
        histogram.withColumn("past_half", midpoint_offset)
        .groupBy(*group_cols)
        .agg(
            F.sum("paper_count").alias("paper_count"),
            sum_or_zero(citations * F.col("paper_count")).alias("citations"),
            F.sum("oa_papers").alias("oa_papers"),
            F.sum("retracted_papers").alias("retracted_papers"),
            ((lower_median + upper_median) / 2).alias("median_citations"),
        )
    )


def paper_aggregates() -> list[Column]:
    """Return the per-group paper aggregates shared by the reports. Spark prunes unused ones."""
    return [
        F.count("*").alias("paper_count"),
        exact_mean("cited_by_count").alias("avg_citations"),
        _open_access_count().alias("oa_papers"),
    ]


def _paper_totals(
    papers: DataFrame, group_col: Column, *extra_aggregates: Column
) -> DataFrame:
    return papers.groupBy(group_col).agg(*paper_aggregates(), *extra_aggregates)


def _open_access_count() -> Column:
    return F.count_if("is_open_access")
