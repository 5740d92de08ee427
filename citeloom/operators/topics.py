"""Reports on research topics."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.functions.arrays import filter_non_empty
from citeloom.functions.numbers import exact_percentage
from citeloom.operators.papers import paper_aggregates
from citeloom.operators.ranking import top


def largest_topics(
    papers: DataFrame, limit: int = 25, min_papers: int = 2
) -> DataFrame:
    """Return the top topics by paper count, with mean citations and percentage of AI papers."""
    topic_totals = (
        _papers_with_topic(papers)
        .groupBy("topic")
        .agg(*paper_aggregates(), ai_paper_count())
    )
    return rank_topics(topic_totals, limit, min_papers)


def ai_paper_count() -> Column:
    """Return an aggregate expression that counts AI papers, aliased as ``ai_papers``."""
    return F.count_if("has_ai_field").alias("ai_papers")


def rank_topics(
    topic_totals: DataFrame, limit: int = 25, min_papers: int = 2
) -> DataFrame:
    """Build ``largest_topics`` from ``paper_aggregates`` and ``ai_paper_count`` per ``topic``."""
    topics = topic_totals.filter("topic != ''").filter(
        F.col("paper_count") >= min_papers
    )
    ai_percentage = exact_percentage(F.col("ai_papers"), F.col("paper_count")).alias(
        "ai_percentage"
    )
    return top(topics, [F.desc("paper_count"), "topic"], limit).select(
        "topic", "place", "paper_count", "avg_citations", "ai_papers", ai_percentage
    )


def with_sort_orders(top_topics: DataFrame) -> DataFrame:
    """Add a rank column for each selectable sort order to the small ``largest_topics`` result."""
    sort_orders = {
        "place_by_citations": F.desc_nulls_last("avg_citations"),
        "place_by_ai": F.desc("ai_percentage"),
        "place_by_name": F.asc("topic"),
    }
    return top_topics.withColumns(
        {
            name: F.row_number().over(Window.orderBy(key, "place"))
            for name, key in sort_orders.items()
        }
    )


def highlights(
    top_topics: DataFrame, limit: int = 10, ai_threshold: float = 50
) -> DataFrame:
    """Return two ranked lists from ``largest_topics``: AI-focused topics and most cited topics."""
    ranked = top_topics.withColumnRenamed("place", "size_rank")
    rankings = {
        "ai_focused_topics": top(
            ranked.filter(F.col("ai_percentage") > ai_threshold), ["size_rank"], limit
        ),
        "high_impact_topics": top(
            ranked, [F.desc_nulls_last("avg_citations"), "size_rank"], limit
        ),
    }
    output_columns = ("topic", "place", "paper_count", "avg_citations", "ai_percentage")
    ai_focused, high_impact = (
        df.select(F.lit(name).alias("list_name"), *output_columns)
        for name, df in rankings.items()
    )
    return ai_focused.union(high_impact)


def ai_focus_share(top_topics: DataFrame, limit: int = 8) -> DataFrame:
    """Return the AI paper percentage across the top rows of ``largest_topics``, or 0 if empty."""
    total_papers = F.sum("paper_count")
    ai_papers = F.sum("ai_papers")
    return (
        top_topics.filter(F.col("place") <= limit)
        .agg(
            total_papers.alias("topic_papers"),
            ai_papers.alias("ai_papers"),
            F.try_divide(ai_papers * 100, total_papers).alias("ai_percentage"),
        )
        .fillna(0)
    )


def topic_growth(papers: DataFrame, today: date, months: int = 24) -> DataFrame:
    """Return monthly paper counts and year-over-year growth per topic for the last ``months``.

    Months without papers are zero-filled. Each window partition holds only the required months.
    """
    lookback_months = months + 23
    published = F.col("publication_date")
    age_months = (
        today.year * 12 + today.month - (F.year(published) * 12 + F.month(published))
    )
    # Group papers outside the lookback period under age -1 so their topics stay in the report.
    monthly_counts = (
        _papers_with_topic(papers)
        .groupBy(
            "topic",
            F.when(age_months.between(0, lookback_months - 1), age_months)
            .otherwise(-1)
            .alias("age"),
        )
        .count()
        .groupBy("topic")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("age", "count"))).alias("by_age")
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(lookback_months - 1))))
        .withColumn("paper_count", F.zeroifnull(F.try_element_at("by_age", "age")))
    )
    topic_window = Window.partitionBy("topic").orderBy("age")
    last_12_months = F.sum("paper_count").over(topic_window.rowsBetween(0, 11))
    previous_12_months = F.sum("paper_count").over(topic_window.rowsBetween(12, 23))
    growth_metrics = {
        "last_12_months": last_12_months,
        "previous_12_months": previous_12_months,
        "growth": F.try_divide(last_12_months - previous_12_months, previous_12_months),
    }
    month = F.add_months(F.lit(today.replace(day=1)), -F.col("age")).alias("month")
    return (
        monthly_counts.withColumns(growth_metrics)
        .filter(F.col("age") < months)
        .select("topic", month, "paper_count", *growth_metrics)
    )


def topic_concepts(papers: DataFrame) -> DataFrame:
    """Count papers by topic and top concept, for a two-level treemap."""
    concepts = filter_non_empty(
        F.array("top_concept_1", "top_concept_2", "top_concept_3")
    )
    return (
        _papers_with_topic(papers)
        .select(
            "topic",
            "top_concept_1",
            F.explode(F.array_distinct(concepts)).alias("concept"),
        )
        .groupBy("topic", "concept")
        .agg(
            F.count("*").alias("paper_count"),
            F.count_if(F.col("concept") == F.col("top_concept_1")).alias(
                "leading_papers"
            ),
        )
    )


def _papers_with_topic(papers: DataFrame) -> DataFrame:
    return papers.filter("primary_topic != ''").withColumnRenamed(
        "primary_topic", "topic"
    )
