"""Collaboration metrics: top co-authors, the weighted co-author network and country pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.arrays import filter_non_empty
from citeloom.functions.numbers import clamp_non_negative
from citeloom.operators.profiles import is_author
from citeloom.operators.ranking import top
from citeloom.operators.teams import multi_author_links


def coauthors(corpus: Corpus, author: str, limit: int = 20) -> DataFrame:
    """Return an author's most frequent co-authors, combining those with the same display name."""
    links = corpus.paper_authors
    author_paper_ids = links.filter(is_author(author)).select("paper_id")
    counts_by_name = (
        links.filter(~is_author(author))
        .join(author_paper_ids, "paper_id", "left_semi")
        .groupBy("author_id")
        .count()
        .join(corpus.authors, "author_id")
        .groupBy("display_name")
        .agg(F.sum("count").alias("collaboration_count"))
    )
    ranked = top(counts_by_name, [F.desc("collaboration_count"), "display_name"], limit)
    return ranked.select("display_name", "place", "collaboration_count")


def coauthor_network(links: DataFrame, block_size: int = 64) -> DataFrame:
    """Return each co-author pair with its shared paper count and Newman's (2001) ``strength``.

    The output contains every pair, so the cost per paper is quadratic in its author count. Large
    author lists are split into blocks and each block pair is processed independently, so no task
    needs the full list. The component, influence, distance and group computations use the links
    directly and do not need these pairs.
    """
    num_blocks = F.ceil(F.col("team_size") / block_size)
    block = F.col("block")
    other_block = F.col("other_block")
    block_pairs = (
        multi_author_links(links)
        .withColumn("block", F.pmod(F.xxhash64("author_id"), num_blocks))
        .withColumn("other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
        .withColumns(
            {"low": F.least(block, other_block), "high": F.greatest(block, other_block)}
        )
        # Without this, Spark may reuse the partitioning by paper and run all its blocks in one task.
        .repartition("paper_id", "low", "high")
        .groupBy("paper_id", "team_size", "low", "high")
        .agg(
            F.collect_list(F.when(block <= other_block, F.col("author_id"))).alias(
                "ones"
            ),
            F.collect_list(F.when(block >= other_block, F.col("author_id"))).alias(
                "others"
            ),
        )
    )
    return (
        block_pairs.withColumn("one", F.explode("ones"))
        .withColumn("other", F.explode("others"))
        .filter("low < high OR one < other")
        .groupBy(
            F.least("one", "other").alias("author_a"),
            F.greatest("one", "other").alias("author_b"),
        )
        .agg(
            F.count("*").alias("shared_papers"),
            F.sum(1 / (F.col("team_size") - 1)).alias("strength"),
        )
    )


def country_collaboration(corpus: Corpus) -> DataFrame:
    """Count co-authored papers and their citations per country pair and year.

    A paper's country set is bounded by the number of countries, regardless of its author count.
    Papers are pre-aggregated by country set and year before each set is exploded into pairs.
    """
    country_sets = (
        corpus.paper_authors.select(
            "paper_id", F.explode(filter_non_empty("countries")).alias("country")
        )
        .groupBy("paper_id")
        .agg(F.sort_array(F.collect_set(F.upper("country"))).alias("countries"))
        .filter(F.size("countries") > 1)
    )
    return (
        country_sets.join(corpus.papers, "paper_id")
        .groupBy("publication_year", "countries")
        .agg(
            F.count("*").alias("paper_count"),
            F.sum(clamp_non_negative("cited_by_count")).alias("citations"),
        )
        .withColumn("country_a", F.explode("countries"))
        .withColumn("country_b", F.explode("countries"))
        .filter("country_a < country_b")
        .groupBy("publication_year", "country_a", "country_b")
        .agg(
            F.sum("paper_count").alias("paper_count"),
            F.sum("citations").alias("citations"),
        )
    )
