"""Build inverted indexes. Each document is indexed map-side, without a shuffle."""

import json
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.stemming import Analyzer
from citeloom.sources.tables import create_literal_df

PIECE_LENGTH = 3

# Stem cache limits. They affect how often the stemming rules run, never the results.
KNOWN_WORDS = 10_000
_LOOKED_AT_TEXTS = 4_000
_LOOKED_AT_CHARS = 1_000
_SLOTS = 2_048


def term_index(papers: DataFrame, text: str, analyzer: Analyzer) -> DataFrame:
    """Return one row per paper and distinct ``term`` in the ``text`` column."""
    terms = F.transform(
        analyzer.content_words(text), _make_cached_stemmer(papers, text, analyzer)
    )
    return papers.select("paper_id", F.explode(F.array_distinct(terms)).alias("term"))


def term_frequency_index(papers: DataFrame, text: str, analyzer: Analyzer) -> DataFrame:
    """Build a ``term_index`` with term frequency (``occurrences``) and document ``length``."""
    terms = F.transform(
        analyzer.running_words(text), _make_cached_stemmer(papers, text, analyzer)
    )
    run_ends = "array_compact(transform(terms, (term, n) -> if(term <=> get(terms, n + 1), NULL, n)))"
    run_lengths = """transform(ends, (last, n) ->
        struct(terms[last] AS term, last - coalesce(get(ends, n - 1), -1) AS occurrences))"""
    return (
        papers.select("paper_id", F.sort_array(terms).alias("terms"))
        .withColumns({"ends": F.expr(run_ends), "length": F.size("terms")})
        .selectExpr("paper_id", f"inline({run_lengths})", "length")
    )


def ngram_index(papers: DataFrame, text: str) -> DataFrame:
    """Return one row per paper and distinct character n-gram (``piece``) of its lowercased text.

    Trailing n-grams are truncated, down to the empty string, so any shorter substring is a prefix
    of some n-gram.
    """
    ngram_pattern = rf"(?s)(?=(.{{0,{PIECE_LENGTH}}}))(?:.|\z)"
    ngrams = F.regexp_extract_all(F.lower(text), F.lit(ngram_pattern), 1)
    return papers.select("paper_id", F.explode(F.array_distinct(ngrams)).alias("piece"))


def _make_cached_stemmer(
    df: DataFrame, text: str, analyzer: Analyzer
) -> Callable[[Column], Column]:
    """Wrap ``analyzer.stem`` with a small hash table of precomputed stems for frequent words."""

    def hash_to_bucket(word: Column) -> Column:
        return F.pmod(F.hash(word), F.lit(_SLOTS))

    tokenized = df.select(analyzer.content_words(F.left(text, F.lit(_LOOKED_AT_CHARS))))
    counts = Counter(
        word for (words,) in tokenized.take(_LOOKED_AT_TEXTS) for word in words or ()
    )
    top_words = [{"word": word} for word, _ in counts.most_common(KNOWN_WORDS)]
    vocab = create_literal_df(df.sparkSession, top_words, "word string")
    word = F.col("word")
    buckets = [{} for _ in range(_SLOTS)]
    for bucket_id, token, stem in vocab.select(
        hash_to_bucket(word), word, analyzer.stem(word)
    ).collect():
        buckets[bucket_id][token] = stem
    cache = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, string>>")
    return lambda word: F.coalesce(
        F.try_element_at(cache[hash_to_bucket(word)], word), analyzer.stem(word)
    )
