"""Search over persisted inverted indexes, which avoids re-tokenizing stored text.

Each query starts from the postings of its rarest term or n-gram, so its cost scales with the number
of candidate matches rather than the document frequency of its most common term.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.stemming import Analyzer
from citeloom.functions.text import pieces
from citeloom.operators import search
from citeloom.operators.indexes import PIECE_LENGTH
from citeloom.operators.ranking import top_per_group
from citeloom.sources.scratch import broadcast_if_small, materialize

MAX_PUSHDOWN_VALUES = 1000
# Number of a query's rarest n-grams a title must contain before its full text is checked.
MAX_PROBE_NGRAMS = 3
# Standard BM25 parameters (Robertson and Zaragoza, 2009).
BM25_K1 = 1.2
BM25_B = 0.75


@dataclass(frozen=True)
class TitleIndex:
    """Term and n-gram (``pieces``) indexes of all titles, with n-gram document frequencies."""

    analyzer: Analyzer
    terms: DataFrame
    pieces: DataFrame
    piece_counts: DataFrame


@dataclass(frozen=True)
class AbstractIndex:
    """Abstracts with their term frequency index, document count and mean document length."""

    analyzer: Analyzer
    abstracts: DataFrame
    terms: DataFrame
    size: int
    mean_length: float | None


def search_titles(
    index: TitleIndex,
    read_papers: Callable[[DataFrame], DataFrame],
    requests: DataFrame,
    limit: int = 20,
) -> DataFrame:
    """Return the same rows as ``search.search_titles``, for the papers as of indexing time.

    ``read_papers`` returns the papers for the given ids. It may return a superset, as a pruned
    store read does.
    """
    queries = materialize(search.distinct_queries(requests, index.analyzer))
    term_matches = _match_all_terms(index.terms, queries).withColumn(
        "is_certain", F.lit(True)
    )
    ngram_matches = _match_rarest_ngrams(index, queries).withColumn(
        "is_certain", F.lit(False)
    )
    candidates = broadcast_if_small(
        term_matches.union(ngram_matches)
        .groupBy("query", "paper_id")
        .agg(F.bool_or("is_certain").alias("is_certain"))
        .join(queries.select("query", "regex"), "query")
    )
    titles = search.searchable_titles(read_papers(candidates.select("paper_id")))
    candidate_titles = titles.join(candidates, "paper_id")
    matches = candidate_titles.filter(F.col("is_certain") | search.contains_query())
    top_matches = broadcast_if_small(search.top_cited_matches(matches, requests, limit))
    return search.with_listing_columns(
        read_papers(top_matches.select("paper_id")), top_matches
    )


def search_abstracts(
    index: AbstractIndex, requests: DataFrame, limit: int = 20
) -> DataFrame:
    """Return the top abstracts by BM25 ``score`` that contain all terms of each request.

    Scores are compared to six decimals, with ties broken by ``paper_id``. A query without terms
    matches nothing, and wildcards are not supported.
    """
    doc_freq = F.col("holders")
    term_freq = F.col("occurrences")
    idf = F.log(1 + (index.size - doc_freq + 0.5) / (doc_freq + 0.5))
    relative_length = F.try_divide("length", F.lit(index.mean_length).cast("double"))
    length_norm = BM25_K1 * (1 - BM25_B + BM25_B * relative_length)
    score = F.sum(idf * (BM25_K1 + 1) * term_freq / (term_freq + length_norm)).alias(
        "score"
    )
    queries = materialize(search.distinct_queries(requests, index.analyzer))
    matches = _match_all_terms(index.terms, queries, score)
    ranked = top_per_group(
        matches, ["query"], [F.round("score", 6).desc(), "paper_id"], limit
    )
    top_matches = broadcast_if_small(search.join_to_requests(ranked, requests))
    results = index.abstracts.join(top_matches, "paper_id")
    return results.select("search_id", "paper_id", "place", "score", "abstract")


def look_up_postings(index: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the index rows for single-column ``keys``, pushing small sets down to skip pages."""
    (column,), distinct_keys = keys.columns, keys.distinct()
    values = [value for (value,) in distinct_keys.take(MAX_PUSHDOWN_VALUES + 1)]
    if len(values) <= MAX_PUSHDOWN_VALUES:
        return index.filter(F.col(column).isin(sorted(values)))
    return index.join(distinct_keys, column, "left_semi")


def _match_all_terms(
    index: DataFrame, queries: DataFrame, *aggregates: Column
) -> DataFrame:
    """Match each ``query`` to every ``paper_id`` with all its terms, aggregating over those terms.

    ``aggregates`` may reference the index columns and each term's document frequency, ``holders``.
    """
    query_terms = queries.selectExpr(
        "query", "size(terms) AS needed", "explode(terms) AS term"
    )
    postings = look_up_postings(index, query_terms.select("term"))
    doc_freqs = postings.groupBy("term").agg(F.count("*").alias("holders"))
    probes = broadcast_if_small(
        query_terms.join(doc_freqs, "term")
        .groupBy("query", "needed")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "term"))).alias(
                "rarest_first"
            )
        )
        .filter("size(rarest_first) = needed")
        .withColumn("term", F.expr("rarest_first[0].term"))
    )
    return (
        postings.join(probes, "term")
        .select("query", "needed", "paper_id", F.inline("rarest_first"))
        .join(postings, ["paper_id", "term"])
        .groupBy("query", "needed", "paper_id")
        .agg(F.count("*").alias("found"), *aggregates)
        .filter("found = needed")
        .drop("found", "needed")
    )


def _match_rarest_ngrams(index: TitleIndex, queries: DataFrame) -> DataFrame:
    """Match each ``query`` to every ``paper_id`` whose title has its rarest literal substrings.

    A substring shorter than an n-gram is matched as an n-gram prefix. A wildcard-only query yields
    the empty substring, which is the last n-gram of every title.
    """

    def extract_substrings(segment: Column) -> Column:
        is_short = F.length(segment) < PIECE_LENGTH
        return F.when(is_short, F.array(segment)).otherwise(
            pieces(segment, PIECE_LENGTH)
        )

    substrings = F.flatten(F.transform(F.split("query", "[%_]+"), extract_substrings))
    max_length = F.array_max(
        F.transform("stretches", lambda substring: F.length(substring))
    )
    query_substrings = (
        queries.select("query", F.array_distinct(substrings).alias("stretches"))
        .select(
            "query",
            max_length.alias("longest"),
            F.explode("stretches").alias("stretch"),
        )
        .filter("length(stretch) = longest")
    )
    prefixes_sql = "transform(sequence(least(length(piece), 1), length(piece)), n -> left(piece, n))"
    prefixes = index.piece_counts.withColumn("stretch", F.explode(F.expr(prefixes_sql)))
    costs = prefixes.groupBy("stretch").agg(F.sum("holders").alias("cost"))
    rarest = (
        query_substrings.join(costs, "stretch", "left")
        .groupBy("query")
        .agg(
            F.sort_array(F.collect_list(F.struct("cost", "stretch"))).stretch.alias(
                "stretches"
            )
        )
        .withColumn("stretches", F.slice("stretches", 1, MAX_PROBE_NGRAMS))
        .selectExpr(
            "query",
            "size(stretches) AS needed",
            "posexplode(stretches) AS (bit, stretch)",
        )
    )
    probes = broadcast_if_small(
        rarest.join(prefixes, "stretch").drop("stretch", "holders")
    )
    return (
        look_up_postings(index.pieces, probes.select("piece"))
        .join(probes, "piece")
        .groupBy("query", "needed", "paper_id")
        .agg(F.expr("bit_count(bit_or(shiftleft(1, bit))) AS found"))
        .filter("found = needed")
        .select("query", "paper_id")
    )
