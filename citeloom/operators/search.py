"""Batch search over paper titles and author names.

Requests are joined on a blocking key that every match must have (a term, an n-gram or a trigram),
and only those candidates are verified. Duplicate queries are evaluated once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.stemming import INFLECTIONS, Analyzer
from citeloom.functions.text import pieces, word_trigrams
from citeloom.operators.papers import UNKNOWN, listing_columns
from citeloom.operators.ranking import top_per_group
from citeloom.sources.scratch import broadcast_if_small, is_broadcastable, materialize

ANCHOR_LENGTH = 4
# Number of salt buckets for single-character and empty anchors.
SHORT_ANCHOR_SALTS = 64
_RANKING_COLUMNS = ("cited_by_count", "publication_date")
# Tolerance that keeps bounds conservative despite floating-point rounding.
_EPSILON = 1e-9


def search_titles(
    papers: DataFrame,
    requests: DataFrame,
    analyzer: Analyzer = INFLECTIONS,
    limit: int = 20,
) -> DataFrame:
    """Return the most-cited papers matching each request's ``search_text``, with display columns.

    A title matches if it has all the query terms or contains the text, ignoring case, where ``%``
    matches any sequence of characters and ``_`` exactly one. This scans every title once;
    ``index_search`` returns the same rows from persisted indexes.
    """
    return with_listing_columns(
        papers, broadcast_if_small(best_matches(papers, requests, analyzer, limit))
    )


def best_matches(
    papers: DataFrame,
    requests: DataFrame,
    analyzer: Analyzer = INFLECTIONS,
    limit: int = 20,
) -> DataFrame:
    """Return the ``search_id``, ``paper_id`` and rank (``place``) of each ``search_titles`` result.

    Queries are joined to titles on an n-gram of their text or on a form of their rarest term.
    """
    queries = materialize(
        distinct_queries(requests, analyzer).select("*", _anchor_ngram())
    )
    titles = searchable_titles(papers).withColumn(
        "words", analyzer.content_words("text")
    )
    tokens = papers.select(F.explode(analyzer.content_words("title")).alias("word"))
    probes = materialize(_query_join_keys(queries, _build_vocabulary(tokens, analyzer)))
    (anchor_lengths,) = queries.agg(F.collect_set(F.length("anchor"))).first()
    join_key = F.explode(_title_keys(anchor_lengths)).alias("key")
    candidates = (
        titles.select("*", join_key).join(F.broadcast(probes), "key")
        if is_broadcastable(probes)
        else titles.select("paper_id", join_key)
        .join(probes, "key")
        .join(titles, "paper_id")
    )
    return top_cited_matches(candidates.filter(_is_match()), requests, limit)


def distinct_queries(requests: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each distinct lowercased search text as ``query``, with ``regex`` and ``terms``."""
    queries = _normalize_requests(requests).select("query").distinct()
    return queries.select(
        "query", _wildcard_regex(), analyzer.terms("query").alias("terms")
    )


def searchable_titles(papers: DataFrame) -> DataFrame:
    """Return each non-null title as lowercased ``text``, with the ranking columns."""
    titled = papers.filter("title IS NOT NULL")
    return titled.select("paper_id", *_RANKING_COLUMNS, F.lower("title").alias("text"))


def contains_query() -> Column:
    """Check whether ``text`` contains ``query``, honoring wildcards."""
    text, regex = F.col("text"), F.col("regex")
    return F.when(regex.isNull(), text.contains(F.col("query"))).otherwise(
        F.rlike(text, regex)
    )


def top_cited_matches(matches: DataFrame, requests: DataFrame, limit: int) -> DataFrame:
    """Return the ``paper_id`` and rank (``place``) of each request's top ``limit`` matches."""
    order = [*map(F.desc_nulls_first, _RANKING_COLUMNS), "paper_id"]
    top_matches = top_per_group(
        matches.select("query", "paper_id", *_RANKING_COLUMNS), ["query"], order, limit
    )
    return join_to_requests(top_matches, requests).select(
        "search_id", "paper_id", "place"
    )


def join_to_requests(results: DataFrame, requests: DataFrame) -> DataFrame:
    """Join the results of each ``query`` back to every ``search_id`` that requested it."""
    return _normalize_requests(requests).join(results, "query").drop("query")


def with_listing_columns(papers: DataFrame, matches: DataFrame) -> DataFrame:
    """Add the paper columns displayed in search results."""
    topic = F.coalesce("primary_topic", F.lit(UNKNOWN)).alias("topic")
    return papers.join(matches, "paper_id").select(
        *matches.columns, *listing_columns(), topic
    )


def search_authors(
    authors: DataFrame,
    requests: DataFrame,
    min_similarity: float = 0.3,
    limit: int = 10,
) -> DataFrame:
    """Return the top authors for each ``search_text`` by trigram Jaccard similarity of the name.

    A match shares at least ``min_similarity`` of the query's trigrams, so just under that fraction
    can be left out of the join without losing matches (prefix filtering; Chaudhuri et al., 2006).
    Word-boundary trigrams are left out first, because most names have them.
    """
    queries = _normalize_requests(requests)
    query_grams = F.col("wanted")
    name_grams = F.col("own")
    sorted_grams = F.array_sort(
        word_trigrams("query"), lambda a, b: _padding_length(a) - _padding_length(b)
    )
    prefix_length = (
        F.floor(F.size(query_grams) * (1 - min_similarity) + _EPSILON).cast("int") + 1
    )
    probes = broadcast_if_small(
        queries.select("query")
        .distinct()
        .withColumn("wanted", sorted_grams)
        .withColumn("trigram", F.explode(F.slice(query_grams, 1, prefix_length)))
    )
    overlap = F.array_intersect(query_grams, name_grams)
    total_size = F.size(query_grams) + F.size(name_grams)
    similarity = F.size(overlap) / (total_size - F.size(overlap))
    # A join condition recomputes the intersection per reference, so prune most pairs with just one.
    is_candidate = (
        F.size(overlap) * (1 + min_similarity) + _EPSILON >= min_similarity * total_size
    )
    # Keep each pair only on its first shared trigram, which deduplicates without a shuffle.
    is_first_shared = F.col("trigram") == F.get(overlap, 0)
    matches = (
        authors.select(
            "author_id", "display_name", word_trigrams("display_name").alias("own")
        )
        .withColumn("trigram", F.explode_outer(name_grams))
        .join(probes, "trigram")
        .filter(F.when(is_candidate, is_first_shared & (similarity >= min_similarity)))
        .select("query", "author_id", "display_name", similarity.alias("similarity"))
    )
    top_matches = top_per_group(
        matches, ["query"], [F.desc("similarity"), "author_id"], limit
    )
    return queries.join(top_matches, "query").select(
        "search_id", "author_id", "place", "display_name", "similarity"
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    valid_requests = requests.filter("search_text IS NOT NULL")
    return valid_requests.select("search_id", F.lower("search_text").alias("query"))


def _build_vocabulary(tokens: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Return each distinct ``word`` with its frequency (``uses``) and stem (``term``)."""
    word_counts = tokens.groupBy("word").agg(F.count("*").alias("uses"))
    # Wrap the stem in a generator so filters on it are not pushed down below the aggregation.
    return word_counts.withColumn(
        "term", F.explode(F.array(analyzer.stem(F.col("word"))))
    )


def _query_join_keys(queries: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return one row per query and join ``key``, for finding candidate titles.

    Rows keyed by word also hold the ``forms`` that each query term takes in the titles, rarest
    term first. A query gets no word keys if one of its terms appears in no title.
    """
    query_terms = queries.select(
        "query", "regex", "terms", F.explode("terms").alias("term")
    )
    word_keys = (
        query_terms.join(vocabulary, "term")
        .repartition("query")
        .groupBy("query", "regex", F.size("terms").alias("needed"), "term")
        .agg(
            F.struct(F.sum("uses"), F.collect_list("word").alias("words")).alias(
                "forms"
            )
        )
        .groupBy("query", "regex", "needed")
        .agg(F.sort_array(F.collect_list("forms"))["words"].alias("forms"))
        .filter("size(forms) = needed")
        .select("query", "regex", "forms", F.explode(F.get("forms", 0)).alias("word"))
        .withColumn("key", _word_key(F.col("word")))
    )
    num_salts = F.when(F.length("anchor") == ANCHOR_LENGTH, 1).otherwise(
        SHORT_ANCHOR_SALTS
    )
    keys = F.transform(
        F.sequence(F.lit(0), num_salts - 1), lambda salt: F.xxhash64("anchor", salt)
    )
    ngram_keys = queries.select("query", "regex", F.explode(keys).alias("key"))
    return word_keys.unionByName(ngram_keys, allowMissingColumns=True)


def _title_keys(anchor_lengths: Sequence[int]) -> Column:
    """Return the join keys for a title's words and for its n-grams of the given lengths."""

    def build_ngram_keys(length: int) -> Column:
        num_salts = 1 if length == ANCHOR_LENGTH else SHORT_ANCHOR_SALTS
        salt = (
            F.pmod(F.hash("paper_id"), F.lit(num_salts)) if num_salts > 1 else F.lit(0)
        )
        ngrams = pieces("text", length) if length else F.array(F.lit(""))
        return F.transform(ngrams, lambda ngram: F.xxhash64(ngram, salt))

    word_keys = F.transform(F.coalesce("words", F.array()), _word_key)
    return F.concat(word_keys, *map(build_ngram_keys, sorted(anchor_lengths)))


def _word_key(word: Column) -> Column:
    return F.xxhash64(word, F.lit(-1))


def _is_match() -> Column:
    """Check whether a candidate row matches, accepting only one row per query and title."""
    has_all_terms = F.forall("forms", lambda forms: F.arrays_overlap(forms, "words"))
    is_first_form = F.col("word") == F.array_min(
        F.array_intersect(F.get("forms", 0), "words")
    )
    contains = contains_query()
    return F.when(F.isnull("word"), contains).otherwise(
        has_all_terms & is_first_form & ~contains
    )


def _anchor_ngram() -> Column:
    """Extract a wildcard-free n-gram from the query, else one character, else an empty string."""
    full_ngram, single_char = (
        F.regexp_substr("query", F.lit(f"[^%_]{{{length}}}"))
        for length in (ANCHOR_LENGTH, 1)
    )
    return F.coalesce(full_ngram, single_char, F.lit("")).alias("anchor")


def _wildcard_regex() -> Column:
    """Convert a wildcard query to a regex, or return null if it has no wildcards.

    Atomic groups pin each literal part to its first match, so many ``%`` cannot cause backtracking.
    """
    escaped = F.regexp_replace("query", r"[\\.^$|?*+()\[\]{}]", r"\\$0")
    parts = F.replace(F.translate(escaped, "_", "."), F.lit("%"), F.lit(")(?>.*?"))
    pattern = F.format_string(r"(?s)\A(?>.*?%s)", parts)
    return F.when(F.col("query").rlike("[%_]"), pattern).alias("regex")


def _padding_length(trigram: Column) -> Column:
    return 3 - F.length(F.trim(trigram))
