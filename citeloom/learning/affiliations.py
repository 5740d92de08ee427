"""Match raw affiliation strings to known institutions.

Three things are learned from paper-author links labelled with an institution id:

- *phrases*: the institution's names and unambiguous aliases, such as acronyms;
- abbreviations of words in names, such as "univ"; any prefix of a word also matches if it is
  followed by a period;
- *cues*: context words, such as the city, that disambiguate institutions with the same name.

Candidate phrases are joined on a blocking key built from prefixes of their first three words, then
compared token by token. The longest overlapping match wins; naive Bayes resolves ambiguous names.
"""

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import filter_non_empty
from citeloom.operators.skew import salted_join, with_group_totals
from citeloom.session import run_concurrently
from citeloom.sources.scratch import broadcast_if_small, materialize

# Words that are inconsistently included in institution names.
STOP_WORDS = "of the for and at in de du des la le di del der für und".split()
# Minimum link count and share of links that must agree on the institution to accept an alias.
MIN_EXAMPLES = 2
MIN_AGREEMENT = 0.9
# Pseudo-count, in links, for smoothing an institution's word frequencies towards the global ones.
SMOOTHING = 2

_KEY_WORDS = 3
_KEY_LETTERS = 3
_LINK_KEYS = ["paper_id", "author_id"]
_ID = "institution_id"


@dataclass(frozen=True)
class Gazetteer:
    """Institution names and aliases (``phrases``) and weighted context words (``cues``)."""

    phrases: DataFrame
    cues: DataFrame


def resolve_affiliations(links: DataFrame, train_before: date) -> DataFrame:
    """Return ``stored_ids`` and ``matched_ids`` for non-training links with affiliation strings.

    Training links have an institution id and were created before ``train_before``. Both arrays are
    sorted and may be empty. Matching is case-insensitive and uses only the affiliation strings.
    """
    normalized_links = links.withColumns(
        {
            "stored_ids": _sorted_distinct("institution_ids"),
            "texts": _sorted_distinct("raw_affiliation_strings"),
        }
    )
    is_training = F.expr(
        f"size(stored_ids) > 0 AND created_at < TIMESTAMP_NTZ '{train_before}'"
    )
    gazetteer = learn_gazetteer(normalized_links.filter(is_training))
    mentions = (
        normalized_links.filter(~is_training.eqNullSafe(True))
        .select(*_LINK_KEYS, "stored_ids", F.explode("texts").alias("text"))
        .withColumn("text", _casefold(F.col("text")))
    )
    matches = materialize(match_texts(mentions.select("text").distinct(), gazetteer))
    matched_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("ids"))))
    return (
        salted_join(mentions, matches, ["text"], _LINK_KEYS, how="left")
        .groupBy(*_LINK_KEYS, "stored_ids")
        .agg(matched_ids.alias("matched_ids"))
    )


def learn_gazetteer(links: DataFrame) -> Gazetteer:
    """Build a gazetteer from links labelled with institution ids.

    Names are used when the name and id arrays have the same length. Affiliation strings are used
    when the link has exactly one distinct id.
    """
    ids = _sorted_distinct("institution_ids")
    examples = materialize(
        links.filter(F.size(ids) == 1)
        .select(
            ids[0].alias(_ID),
            _sorted_distinct("institution_names").alias("names"),
            F.explode(_sorted_distinct("raw_affiliation_strings")).alias("text"),
        )
        .groupBy(_ID, "names", _casefold(F.col("text")).alias("text"))
        .agg(F.count("*").alias("links"))
        .withColumns(
            {
                "words": _extract_words(F.col("text")),
                "names": F.transform("names", _extract_words),
            }
        )
    )
    tasks = (
        partial(_build_phrases, links, examples),
        partial(_compute_cue_weights, examples),
    )
    return Gazetteer(*run_concurrently(links.sparkSession, *tasks))


def match_texts(texts: DataFrame, gazetteer: Gazetteer) -> DataFrame:
    """Return each distinct ``text`` that matches known institutions, with their ``ids``."""

    def blocking_keys_at(tokens: Column, start: Column) -> Column:
        keys = (
            _blocking_key(F.slice(tokens, start + 1, size))
            for size in range(1, _KEY_WORDS + 1)
        )
        return F.transform(
            F.array_distinct(F.array(*keys)),
            lambda key: F.struct(key.alias("key"), start.alias("start")),
        )

    def token_matches(token: Column, forms: Column) -> Column:
        is_abbreviation = token.endswith(".") & forms[0].startswith(
            _strip_periods(token)
        )
        return F.coalesce(
            F.array_contains(forms, _strip_periods(token)) | is_abbreviation,
            F.lit(False),
        )

    tokens = F.col("tokens")
    exploded_keys = F.inline(
        F.flatten(F.transform(tokens, lambda _, start: blocking_keys_at(tokens, start)))
    )
    span_tokens = F.slice(tokens, F.col("start") + 1, F.size("forms"))
    has_better_overlap = """exists(spans, other -> other.start < span.end AND span.start < other.end
        AND (span.end - span.start, -span.start) < (other.end - other.start, -other.start))"""
    spans = materialize(
        texts.withColumn("tokens", _tokenize(F.col("text")))
        .select("*", exploded_keys)
        .join(gazetteer.phrases, "key")
        .filter(F.array_min(F.zip_with(span_tokens, "forms", token_matches)))
        .repartition("text")
        .groupBy("text", "start", F.expr("start + size(forms) AS end"))
        .agg(F.collect_set(F.struct(_ID, "links")).alias("rivals"))
        .groupBy("text")
        .agg(F.collect_list(F.struct("start", "end", "rivals")).alias("spans"))
        .selectExpr("text", f"inline(filter(spans, span -> NOT {has_better_overlap}))")
    )
    unambiguous = spans.filter("size(rivals) = 1").select(
        "text", F.col("rivals")[0][_ID].alias(_ID)
    )
    resolved = unambiguous.union(
        _disambiguate_spans(spans.filter("size(rivals) > 1"), gazetteer.cues)
    )
    return resolved.groupBy("text").agg(F.collect_set(_ID).alias("ids"))


def _build_phrases(links: DataFrame, examples: DataFrame) -> DataFrame:
    """Build each phrase's blocking ``key``, word ``forms`` and institution ``links`` count."""
    ids = F.col("institution_ids")
    names = F.col("institution_names")
    name_phrases = (
        links.filter(F.size(ids) == F.size(names))
        .select(F.inline(F.arrays_zip(ids, names)).alias(_ID, "name"))
        .distinct()
        .select(_ID, _extract_words(F.col("name")).alias("phrase"))
    )
    phrases = name_phrases.union(_learn_aliases(examples)).distinct()
    words = phrases.select("*", F.posexplode("phrase").alias("place", "word"))
    forms = F.concat(F.array("word"), F.coalesce("short_forms", F.array())).alias(
        "forms"
    )
    link_counts = (
        links.select(F.explode(_sorted_distinct(ids)).alias(_ID)).groupBy(_ID).count()
    )
    return broadcast_if_small(
        words.join(broadcast_if_small(_learn_abbreviations(examples)), "word", "left")
        .groupBy(_ID, "phrase")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", forms))).forms.alias("forms")
        )
        .join(link_counts.toDF(_ID, "links"), _ID)
        .select(
            _blocking_key(F.slice("phrase", 1, _KEY_WORDS)).alias("key"),
            "forms",
            _ID,
            "links",
        )
    )


def _learn_aliases(examples: DataFrame) -> DataFrame:
    """Find text segments that identify one institution and also occur without any of its names."""
    has_name = """exists(names, name -> size(name) > 0
        AND forall(name, full -> exists(words, word -> startswith(full, word))))"""
    segments = F.array_distinct(
        F.transform(F.split("text", r"[,;/()\n]"), _extract_words)
    )
    phrase_counts = (
        examples.select(_ID, "links", F.expr(has_name).alias("has_name"), "text")
        .withColumn("phrase", F.explode(segments))
        .groupBy("phrase", _ID)
        .agg(
            F.sum("links").alias("links"),
            F.expr("sum(if(has_name, 0, links)) AS unnamed"),
        )
    )
    return (
        phrase_counts.groupBy("phrase")
        .agg(
            F.max(F.struct("links", "unnamed", _ID)).alias("best"),
            F.sum("links").alias("links"),
        )
        .filter(
            f"best.unnamed >= {MIN_EXAMPLES} AND best.links >= {MIN_AGREEMENT} * links"
        )
        .select(f"best.{_ID}", "phrase")
    )


def _learn_abbreviations(examples: DataFrame) -> DataFrame:
    """Collect the prefixes used to abbreviate each ``word`` in an institution name."""
    name_words = F.flatten("names")
    return (
        examples.withColumn("word", F.explode(F.array_except(name_words, "words")))
        .withColumn("short", F.explode(F.array_except("words", name_words)))
        .filter(f"startswith(word, short) AND length(short) >= {_KEY_LETTERS}")
        .groupBy("word", "short")
        .agg(F.sum("links").alias("links"))
        .filter(F.col("links") >= MIN_EXAMPLES)
        .groupBy("word")
        .agg(F.collect_list("short").alias("short_forms"))
    )


def _compute_cue_weights(examples: DataFrame) -> DataFrame:
    """Compute a log ``weight`` per institution and ``word``, relative to its global frequency."""
    word_counts = materialize(
        examples.select(
            _ID, "links", F.explode(F.array_distinct("words")).alias("word")
        )
        .filter(_is_cue())
        .groupBy(_ID, "word")
        .agg(F.sum("links").alias("links"))
    )
    (total_links,) = examples.agg(F.zeroifnull(F.sum("links"))).first()
    word_total = F.sum("links").alias("overall")
    counts_with_totals = with_group_totals(
        word_counts, ["word"], "holders", word_total, spread_by=[_ID]
    )
    weight = F.log1p(F.col("links") / F.col("overall") * (total_links / SMOOTHING))
    return counts_with_totals.select(_ID, "word", weight.alias("weight"))


def _disambiguate_spans(spans: DataFrame, cues: DataFrame) -> DataFrame:
    """Select the candidate in ``rivals`` with the highest naive Bayes score for each span."""
    log_normalizer = F.count_if(_is_cue()) * F.log(F.col("links") + SMOOTHING)
    score = F.log("links") + F.zeroifnull(F.sum("weight")) - log_normalizer
    return (
        spans.select("text", "start", F.inline("rivals"))
        .withColumn("word", F.explode(F.array_distinct(_extract_words(F.col("text")))))
        .join(cues, [_ID, "word"], "left")
        .groupBy("text", "start", _ID, "links")
        .agg(F.round(score, 9).alias("score"))
        .groupBy("text", "start")
        .agg(F.min_by(_ID, F.struct(-F.col("score"), _ID)).alias(_ID))
        .drop("start")
    )


def _is_cue() -> Column:
    """Return whether ``word`` has no digits; room and PO box numbers carry little signal."""
    return ~F.col("word").rlike(r"\d")


def _sorted_distinct(strings: Column | str) -> Column:
    return F.sort_array(
        F.array_distinct(F.coalesce(filter_non_empty(strings), F.array()))
    )


def _casefold(text: Column) -> Column:
    """Case-fold and trim the text. Uppercasing first also equates ß and SS."""
    # Keep trim between upper and lower, or the optimizer eliminates the upper call.
    return F.lower(F.trim(F.upper(text)))


def _tokenize(text: Column) -> Column:
    """Tokenize the text, removing stop words and keeping each token's trailing period."""
    tokens = F.regexp_extract_all(_casefold(text), F.lit(r"[\p{L}\p{M}\p{Nd}]+\.?"), 0)
    return F.filter(tokens, lambda token: ~token.isin(STOP_WORDS))


def _strip_periods(token: Column) -> Column:
    return F.btrim(token, F.lit("."))


def _extract_words(text: Column) -> Column:
    return F.transform(_tokenize(text), _strip_periods)


def _blocking_key(tokens: Column) -> Column:
    return F.xxhash64(
        F.transform(
            tokens, lambda token: F.left(_strip_periods(token), F.lit(_KEY_LETTERS))
        )
    )
