"""Single-pass estimates from mergeable sketches. Shuffle size does not grow with the row count."""

import math
from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.arrays import filter_non_empty

# The look-back periods, in days, that the dashboard offers.
PERIODS = (30, 90, 180, 365, 730, 3650)


def active_authors(
    corpus: Corpus, today: date, periods: Sequence[int] = PERIODS, precision: int = 14
) -> DataFrame:
    """Estimate distinct authors per look-back period and country. A null country is the total.

    Each link is added only to the HyperLogLog sketch of its shortest period, which is then merged
    into the longer ones. The standard error is 1.04 / sqrt(2 ** precision), 0.8% by default.
    """
    published = F.col("publication_date")
    cutoffs = {days: today - timedelta(days=days) for days in sorted(periods)}
    shortest = F.coalesce(
        *(F.when(published >= cutoff, days) for days, cutoff in cutoffs.items())
    )
    recent = corpus.papers.filter(published >= min(cutoffs.values()))
    return (
        corpus.paper_authors.join(
            recent.select("paper_id", shortest.alias("shortest")), "paper_id"
        )
        .withColumn("country", _explode_with_total(F.col("countries")))
        .groupBy("shortest", "country")
        .agg(F.hll_sketch_agg(F.xxhash64("author_id"), precision).alias("sketch"))
        .withColumn("days_back", F.explode(F.lit(list(cutoffs))))
        .filter("days_back >= shortest")
        .groupBy("days_back", "country")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_authors"))
    )


def citation_quantiles(papers: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate the p50, p90 and p99 citation counts per topic. A null topic covers all papers.

    The rank error is at most the group size divided by ``accuracy``.
    """
    percents = (50, 90, 99)
    quantiles = F.percentile_approx(
        "cited_by_count", [p / 100 for p in percents], accuracy
    )
    return (
        papers.filter("cited_by_count >= 0")
        .withColumn("topic", _explode_with_total(F.array("primary_topic")))
        .groupBy("topic")
        .agg(
            F.count("*").alias("paper_count"),
            *(
                quantiles[index].alias(f"p{percent}")
                for index, percent in enumerate(percents)
            ),
        )
    )


def frequent_keywords(papers: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return frequent keywords and their estimated paper counts, using a frequent-items sketch.

    Every keyword with at least ``min_share`` of all mentions is returned, and none with under half
    of that. The error is at most 3.5 / capacity of all mentions, under a quarter of ``min_share``.
    """
    top_k = math.ceil(2 / min_share)
    capacity = math.ceil(20 / min_share)
    normalized = filter_non_empty(
        F.transform("keywords", lambda keyword: F.lower(F.trim(keyword)))
    )
    return (
        papers.select(F.explode(F.array_distinct(normalized)).alias("keyword"))
        .selectExpr(
            f"approx_top_k(keyword, {top_k}, {capacity}) AS top", "count(*) AS mentions"
        )
        .select("mentions", F.inline("top").alias("keyword", "paper_count"))
        .filter(F.col("paper_count") >= 0.75 * min_share * F.col("mentions"))
        .drop("mentions")
    )


def _explode_with_total(values: Column) -> Column:
    """Explode the non-empty values, adding a null row for the grand total."""
    return F.explode(
        F.array_append(F.coalesce(filter_non_empty(values), F.array()), F.lit(None))
    )
