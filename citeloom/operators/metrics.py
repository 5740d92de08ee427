"""Compute author metrics from papers and paper-author links."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.numbers import clamp_non_negative
from citeloom.schemas import AUTHOR_METRICS, AUTHOR_PROFILES, AUTHORS


def with_h_candidate(histogram: DataFrame, group_key: str) -> DataFrame:
    """Add ``h_candidate``, whose maximum per ``group_key`` is the h-index (Hirsch, 2005).

    ``histogram`` counts each group's ``papers`` per citation count (``level``). It has at most
    2h + 1 rows per group, so the window partition stays small regardless of the paper count.
    """
    cumulative_papers = F.sum("papers").over(
        Window.partitionBy(group_key).orderBy(F.desc("level"))
    )
    return histogram.withColumn(
        "h_candidate", F.least("level", cumulative_papers).cast("int")
    )


def author_totals(corpus: Corpus) -> DataFrame:
    """Return each author's paper count, citation count, and first and last publication dates.

    A link to a missing paper counts as a paper without citations or date.
    """
    totals = _linked_papers(corpus).groupBy("author_id").agg(*_totals())
    return _fill_missing_authors(corpus.authors.select("author_id"), totals)


def author_h_index(corpus: Corpus) -> DataFrame:
    """Return each author's stored paper count and h-index."""
    histogram = (
        corpus.paper_authors.join(corpus.papers, "paper_id")
        .groupBy("author_id", _citation_level())
        .agg(F.count("*").alias("papers"))
    )
    h_indexes = (
        with_h_candidate(histogram, "author_id")
        .groupBy("author_id")
        .agg(
            F.sum("papers").alias("paper_count"), F.max("h_candidate").alias("h_index")
        )
    )
    return _fill_missing_authors(corpus.authors.select("author_id"), h_indexes)


def recompute_author_metrics(corpus: Corpus) -> DataFrame:
    """Return the authors table with all metrics recomputed in one pass over the links."""
    histogram = (
        _linked_papers(corpus)
        .groupBy("author_id", _citation_level())
        .agg(*_totals())
        .withColumnRenamed("total_papers", "papers")
    )
    metrics = (
        with_h_candidate(histogram, "author_id")
        .groupBy("author_id")
        .agg(
            F.sum("papers").alias("total_papers"),
            F.sum("total_citations").alias("total_citations"),
            F.max("h_candidate").alias("h_index"),
            F.min("first_seen_date").alias("first_seen_date"),
            F.max("last_seen_date").alias("last_seen_date"),
        )
    )
    profiles = corpus.authors.select(*AUTHOR_PROFILES.columns)
    return _fill_missing_authors(profiles, metrics).select(*AUTHORS.columns)


def has_metrics(authors: DataFrame) -> bool:
    """Check whether ``authors`` has all metric columns, as it does when read from a store."""
    return set(AUTHOR_METRICS) <= set(authors.columns)


def authors_with_metrics(corpus: Corpus) -> DataFrame:
    """Return the authors with their stored metrics, computing them if the columns are missing."""
    return (
        corpus.authors
        if has_metrics(corpus.authors)
        else recompute_author_metrics(corpus)
    )


def _linked_papers(corpus: Corpus) -> DataFrame:
    return corpus.paper_authors.join(corpus.papers, "paper_id", "left")


def _citation_level() -> Column:
    return clamp_non_negative("cited_by_count").alias("level")


def _totals() -> list[Column]:
    return [
        F.count("*").alias("total_papers"),
        F.sum("cited_by_count").alias("total_citations"),
        F.min("publication_date").alias("first_seen_date"),
        F.max("publication_date").alias("last_seen_date"),
    ]


def _fill_missing_authors(authors: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left-join metrics to authors. Those without papers get zero counts and null dates."""
    return authors.join(metrics, "author_id", "left").fillna(0, metrics.columns)
