"""Author and institution rankings. Links are always aggregated before names are joined in."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.arrays import filter_non_empty
from citeloom.functions.numbers import clamp_non_negative
from citeloom.functions.text import null_if_empty_string
from citeloom.operators.metrics import authors_with_metrics, with_h_candidate
from citeloom.operators.papers import UNKNOWN
from citeloom.operators.ranking import with_row_number, top, top_per_group
from citeloom.operators.skew import with_group_totals
from citeloom.operators.views import citations_per_paper


def top_authors(corpus: Corpus, limit: int = 30) -> DataFrame:
    """Return the most-cited authors, with h-index and affiliation."""
    published_authors = authors_with_metrics(corpus).filter("total_papers > 0")
    order = [F.desc("total_citations"), F.desc("total_papers"), "author_id"]
    return top(published_authors, order, limit).select(
        "author_id",
        "place",
        F.col("display_name").alias("author"),
        F.col("total_papers").alias("papers"),
        F.col("total_citations").alias("citations"),
        "h_index",
        F.coalesce("primary_institution", F.lit(UNKNOWN)).alias("institution"),
        F.coalesce("primary_country", F.lit(UNKNOWN)).alias("country"),
        "orcid",
    )


def top_author_institutions(ranked_authors: DataFrame, limit: int = 10) -> DataFrame:
    """Rank the institutions of ``top_authors``. A co-authored paper counts once per author."""
    institutions = (
        ranked_authors.filter(F.col("institution") != UNKNOWN)
        .groupBy("institution")
        .agg(F.sum("papers").alias("papers"), F.sum("citations").alias("citations"))
    )
    ranked = top(institutions, [F.desc("citations"), "institution"], limit)
    return ranked.select("institution", "place", "papers", "citations")


def author_leaderboards(corpus: Corpus, limit: int = 20) -> DataFrame:
    """Build the paper count and citation count leaderboards in a single pass."""
    boards = F.expr("stack(2, 'papers', total_papers, 'citations', total_citations)")
    entries = authors_with_metrics(corpus).select("*", boards.alias("board", "amount"))
    return top_per_group(
        entries, ["board"], [F.desc("amount"), "author_id"], limit
    ).select(
        "board",
        "author_id",
        "place",
        "display_name",
        "total_papers",
        "total_citations",
        citations_per_paper().alias("avg_citations"),
        "primary_institution",
    )


def international_authors(corpus: Corpus, limit: int = 20) -> DataFrame:
    """Return the authors whose own affiliations span the most countries (at least two)."""
    author_countries = corpus.paper_authors.select(
        "author_id", F.posexplode_outer("countries").alias("index", "country")
    )
    counts = author_countries.groupBy("author_id").agg(
        F.count_if(F.zeroifnull("index") == 0).alias("total_papers"),
        F.count_distinct("country").alias("distinct_countries"),
    )
    return _top_authors_with_names(
        corpus, counts.filter("distinct_countries > 1"), "distinct_countries", limit
    )


def top_corresponding_authors(corpus: Corpus, limit: int = 20) -> DataFrame:
    """Return the authors with the most papers as corresponding author."""
    counts = corpus.paper_authors.groupBy("author_id").agg(
        F.count_if("is_corresponding").alias("corresponding_papers"),
        F.count("*").alias("total_papers"),
    )
    corresponding = counts.filter("corresponding_papers > 0")
    return _top_authors_with_names(corpus, corresponding, "corresponding_papers", limit)


def rising_stars(
    corpus: Corpus,
    today: date,
    days_back: int = 730,
    min_papers: int = 2,
    limit: int = 20,
) -> DataFrame:
    """Return the most-cited authors whose first paper is recent, ignoring future-dated papers."""
    published = corpus.papers.filter(F.col("publication_date") <= today)
    new_author_metrics = (
        corpus.paper_authors.join(published, "paper_id")
        .groupBy("author_id")
        .agg(
            F.min("publication_date").alias("first_date"),
            F.count("*").alias("paper_count"),
            F.sum(clamp_non_negative("cited_by_count")).alias("citations"),
        )
        .filter(F.col("first_date") >= today - timedelta(days=days_back))
        .filter(F.col("paper_count") >= min_papers)
    )
    return _top_authors_with_names(corpus, new_author_metrics, "citations", limit)


def authors_by_country(corpus: Corpus) -> DataFrame:
    """Return the published author count, authorship count and maximum h-index per country."""
    country = F.coalesce(null_if_empty_string("primary_country"), F.lit(UNKNOWN)).alias(
        "country"
    )
    return (
        authors_with_metrics(corpus)
        .filter("total_papers > 0")
        .groupBy(country)
        .agg(
            F.count("*").alias("author_count"),
            F.sum("total_papers").alias("authorships"),
            F.max("h_index").alias("best_h_index"),
        )
    )


def institution_rankings(corpus: Corpus) -> DataFrame:
    """Rank all institutions by total citations, counting each paper once per institution."""
    institutions = F.explode(filter_non_empty("institution_ids")).alias(
        "institution_id"
    )
    links = corpus.paper_authors
    histogram = (
        links.select("paper_id", institutions)
        .distinct()
        .join(corpus.papers, "paper_id")
        .groupBy("institution_id", clamp_non_negative("cited_by_count").alias("level"))
        .agg(
            F.count("*").alias("papers"),
            F.count_if("is_open_access").alias("oa_papers"),
        )
    )
    metrics = (
        with_h_candidate(histogram, "institution_id")
        .groupBy("institution_id")
        .agg(
            F.sum("papers").alias("paper_count"),
            F.sum(F.col("level") * F.col("papers")).alias("citations"),
            F.max("h_candidate").alias("h_index"),
            F.sum("oa_papers").alias("oa_papers"),
        )
    )
    author_counts = (
        links.join(corpus.papers, "paper_id", "left_semi")
        .select("author_id", institutions)
        .groupBy("institution_id")
        .agg(F.count_distinct("author_id").alias("author_count"))
    )
    order = [F.desc("citations"), "institution_id"]
    numbered = with_row_number(
        metrics.join(author_counts, "institution_id"), "row", order
    )
    rank_with_ties = F.min("row").alias("place")
    return with_group_totals(
        numbered, ["citations"], "tied", rank_with_ties, spread_by=["institution_id"]
    ).select(
        "institution_id",
        "place",
        "paper_count",
        "author_count",
        "citations",
        "h_index",
        "oa_papers",
    )


def _top_authors_with_names(
    corpus: Corpus, metrics: DataFrame, order_by: str, limit: int
) -> DataFrame:
    with_names = metrics.join(
        corpus.authors.select("author_id", "display_name"), "author_id"
    )
    ranked = top(with_names, [F.desc(order_by), "author_id"], limit)
    return ranked.select("author_id", "place", "display_name", *metrics.columns[1:])
