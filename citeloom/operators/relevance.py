"""Choosing the raw works that are about artificial intelligence."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.dates import parse_date
from citeloom.functions.identifiers import bare_id
from citeloom.functions.numbers import exact_percentage, score_or_zero
from citeloom.functions.text import contains_any
from citeloom.operators.ranking import with_row_number
from citeloom.settings import FetchSettings

# Lowercase terms that indicate AI. Keywords are matched against more terms than concepts are.
SUBJECT = "artificial intelligence"
ABBREVIATION = "ai"
PARENT_FIELD = "computer science"
RELATED_CONCEPTS = ("machine learning", "deep learning", "neural network")
RELATED_KEYWORDS = (
    *RELATED_CONCEPTS,
    "computer vision",
    "natural language",
    "reinforcement learning",
)

# Match weights: (direct match on the subject, indirect match on a related term or parent field).
LABEL_WEIGHTS = (2.0, 1.5)
PRIMARY_TOPIC_WEIGHTS = (0.9, 0.5)
TOPIC_WEIGHTS = (0.8, 0.4)

HIGH_SCORE = 0.7
LOOK_BACK_CHOICES = (0, 1, 2, 3, 7, 14, 30, 90, 365)


def resolve_concept(concepts: DataFrame, name: str) -> str | None:
    """Return the id of the most-cited concept whose name contains ``name`` (case-insensitive)."""
    best_match = (
        concepts.filter(F.lower("display_name").contains(name.lower()))
        .orderBy(F.coalesce("cited_by_count", F.lit(0)).desc(), "id")
        .first()
    )
    return best_match["id"] if best_match else None


def is_retrieved(concept_id: str | None, days_back: int) -> Column:
    """Return whether a work has the concept and was published within its run's look-back period."""
    run_date = F.col("fetched_at").cast("date")
    is_recent = parse_date("publication_date").between(
        F.date_sub(run_date, days_back), run_date
    )
    has_concept = F.array_contains("concepts.id", F.lit(concept_id).cast("string"))
    return F.coalesce(has_concept & is_recent, F.lit(False))


def relevance_score() -> Column:
    """Return the highest weighted keyword, concept or topic match score, clamped to [0, 1]."""
    scores = (
        _max_weighted_score(
            "keywords",
            lambda label: _label_weight(label, RELATED_KEYWORDS, ABBREVIATION),
        ),
        _max_weighted_score(
            "concepts", lambda label: _label_weight(label, RELATED_CONCEPTS)
        ),
        _max_weighted_score(
            "topics", lambda topic: _topic_weight(topic, TOPIC_WEIGHTS)
        ),
        _topic_weight(F.col("primary_topic"), PRIMARY_TOPIC_WEIGHTS),
    )
    return F.least(F.greatest(F.lit(0.0), *scores), F.lit(1.0))


def has_ai_topic() -> Column:
    """Return whether any field or subfield mentions AI. "ai" matches as a substring, as in "Pain"."""

    def mentions_ai(topic: Column) -> Column:
        return contains_any(_field_and_subfield(topic), (SUBJECT, ABBREVIATION))

    any_topic_matches = F.coalesce(F.exists("topics", mentions_ai), F.lit(False))
    return mentions_ai(F.col("primary_topic")) | any_topic_matches


def with_relevance_scores(
    works: DataFrame, min_score: float = FetchSettings.min_score
) -> DataFrame:
    """Add ``relevance_score``, ``has_ai_topic`` and ``kept`` (score >= ``min_score`` or AI topic)."""
    scored = works.withColumns(
        {"relevance_score": relevance_score(), "has_ai_topic": has_ai_topic()}
    )
    return scored.withColumn("kept", _is_relevant(min_score))


def select_works(
    works: DataFrame, concept_id: str | None, settings: FetchSettings
) -> DataFrame:
    """Return one narrow row per record with its scores and ``retrieved`` and ``kept`` flags.

    Only retrieved records are scored; the others have null scores.
    """
    retrieved = F.col("retrieved")
    return (
        works.withColumn("retrieved", is_retrieved(concept_id, settings.days_back))
        .select(
            "ord",
            "fetched_at",
            retrieved,
            F.when(retrieved, relevance_score()).alias("relevance_score"),
            F.when(retrieved, has_ai_topic()).alias("has_ai_topic"),
        )
        .withColumn("kept", retrieved & _is_relevant(settings.min_score))
    )


def rank_relevant_works(scored_works: DataFrame) -> DataFrame:
    """Return the ``kept`` rows of ``select_works`` with a per-run ``run_rank`` by descending score."""
    relevant = scored_works.filter("kept").drop("retrieved", "kept")
    return with_row_number(
        relevant, "run_rank", [F.desc("relevance_score"), "ord"], group=["fetched_at"]
    )


def run_statistics(scored_works: DataFrame) -> DataFrame:
    """Summarize ``select_works`` per run: record counts and score statistics for ``kept`` rows."""
    is_kept = F.col("kept")
    score = F.when(is_kept, F.col("relevance_score"))
    retrieved_count = F.count_if("retrieved")
    kept_count = F.count_if(is_kept)
    return scored_works.groupBy("fetched_at").agg(
        retrieved_count.alias("retrieved"),
        kept_count.alias("kept"),
        (retrieved_count - kept_count).alias("dropped"),
        F.try_divide(kept_count * 100, retrieved_count).alias("kept_percentage"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
        F.avg(score).alias("avg_score"),
        F.count_if(is_kept & F.col("has_ai_topic")).alias("flagged"),
        F.count_if(score >= HIGH_SCORE).alias("high_score"),
    )


def look_back_coverage(
    works: DataFrame, periods: Sequence[int] = LOOK_BACK_CHOICES
) -> DataFrame:
    """Count the distinct works each look-back period would cover, to help tune ``days_back``.

    A late-arriving work that first appears after the period has passed is never fetched. Records
    fetched before their publication date are ignored.
    """
    delay = F.datediff(F.col("fetched_at").cast("date"), parse_date("publication_date"))
    works_by_delay = (
        works.select(bare_id("id").alias("paper_id"), delay.alias("delay"))
        .filter("paper_id IS NOT NULL AND delay >= 0")
        .groupBy("paper_id")
        .agg(F.min("delay").alias("delay"))
        .groupBy("delay")
        .count()
    )
    covered_count = F.sum(F.expr("if(delay <= days_back, count, 0)"))
    total_count = F.sum("count")
    return (
        works_by_delay.withColumn("days_back", F.explode(F.lit(sorted(set(periods)))))
        .groupBy("days_back")
        .agg(
            covered_count.alias("caught"),
            (total_count - covered_count).alias("missed"),
            exact_percentage(covered_count, total_count).alias("caught_percentage"),
        )
    )


def _is_relevant(min_score: float) -> Column:
    return (F.col("relevance_score") >= min_score) | F.col("has_ai_topic")


def _max_weighted_score(
    array_col: str, weight_fn: Callable[[Column], Column]
) -> Column:
    return F.array_max(
        F.transform(array_col, lambda e: weight_fn(e) * score_or_zero(e["score"]))
    )


def _label_weight(
    label: Column, related_terms: Sequence[str], *exact_names: str
) -> Column:
    name = F.lower(label["display_name"])
    direct_weight, indirect_weight = LABEL_WEIGHTS
    is_subject = name.contains(SUBJECT) | name.isin(*exact_names)
    return F.when(is_subject, direct_weight).when(
        contains_any(name, related_terms), indirect_weight
    )


def _topic_weight(topic: Column, weights: tuple[float, float]) -> Column:
    direct_weight, indirect_weight = weights
    in_parent_field = F.lower(topic["field"]["display_name"]).contains(PARENT_FIELD)
    is_subject = _field_and_subfield(topic).contains(SUBJECT)
    return F.when(is_subject, direct_weight).when(in_parent_field, indirect_weight)


def _field_and_subfield(topic: Column) -> Column:
    names = (topic[level]["display_name"] for level in ("field", "subfield"))
    return F.lower(F.concat_ws("|", *names))
