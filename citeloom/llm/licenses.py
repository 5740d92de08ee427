"""Detect licence notices in documents with a paragraph classifier.

A multinomial logistic regression over unigrams and bigrams predicts a licence family or
``unknown`` for each paragraph. Its temperature and ``unknown`` bias are calibrated on held-out
templates and licences. Each predicted notice is then matched against every family's templates:
its standard sentences, and its licence names preceded by a grant phrase. This avoids confirming
a licence that is only mentioned or is negated. The scan runs entirely in the JVM.
"""

import re
from dataclasses import dataclass
from itertools import pairwise, product

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import text_or_empty
from citeloom.llm.license_notices import (
    GRANT_PHRASES,
    LICENSE_NAMES,
    NOTICE_TEMPLATES,
    UNKNOWN,
    examples,
    build_name_pattern,
)
from citeloom.sources.scratch import delete_materialized, materialize

FAMILIES = (UNKNOWN, *LICENSE_NAMES)

# A line break ends a paragraph, unless the previous line appears to wrap mid-sentence.
PARAGRAPH_BREAK = r"(?md)\n(?<!^[^\n]{39,99}[\p{L}\p{N},;]\r?\n)"
# Sampled paragraphs with these keywords may be notices, so they are not used as negative examples.
LEGAL_KEYWORD_PATTERN = r"(?i)licen[sc]|copyright|rights|permi(ssion|tted)|public domain|proprietary|prohibit"
# Matches a negated grant through to the end of its clause.
NEGATION_PATTERN = (
    r"(?s)(?:\bnot|n't|\bnever|\bno\s+longer|\bnor|\bneither)\s+(?:\w+\s+)?"
    r"(?:(?:licensed|released|distributed|published|available)\s+under|subject\s+to|governed\s+by"
    r"|(?:in|to)\s+the\s+public).*?(?:[.;](?!\d)|\bbut\b|$)"
)
# A grant phrase followed by a licence name counts as this many matching template bigrams.
GRANT_EVIDENCE = 6
_COMPARISON_SCHEMA = "struct<passes boolean, evidence int, similarity double, template string, label int>"
_FILLER_WORD_PATTERN = (
    r"the|a|an|either|both|terms(?:\W+(?:of\W+)?version\W+[\d.]+)?|conditions|and|of"
)
HOLD_OUT_EVERY = 5
TRAINING_TASKS = 2


@dataclass(frozen=True)
class LicenseClassifier:
    """A fitted model with its calibration parameters and holdout accuracy."""

    model: PipelineModel
    temperature: float
    unknown_bias: float
    held_out_accuracy: float


def train_classifier(
    docs: DataFrame, sample_size: int = 3_000, per_family: int = 250, seed: int = 0
) -> LicenseClassifier:
    """Train the classifier on ``per_family`` augmented examples of each licence family.

    Up to ``sample_size`` paragraphs are sampled from ``docs`` as negative examples. If ``docs`` is
    empty, training uses only the templates and hard negatives.
    """
    spark = docs.sparkSession
    background = _sample_background_paragraphs(docs, sample_size, seed)

    def build_labelled_df(*args) -> DataFrame:
        rows = [(FAMILIES.index(family), text) for family, text in examples(*args)]
        paragraphs = spark.createDataFrame(rows, "label int, paragraph string")
        return _with_terms(paragraphs.coalesce(TRAINING_TASKS))

    holdout_size = len(background) // HOLD_OUT_EVERY
    training = materialize(
        build_labelled_df(background[holdout_size:], per_family, seed)
    )
    stages = [
        CountVectorizer(inputCol="terms", outputCol="features", minDF=5, binary=True),
        LogisticRegression(
            family="multinomial", regParam=1e-3, standardization=False, maxIter=40
        ),
    ]
    model = Pipeline(stages=stages).fit(training)
    delete_materialized(training)
    holdout = build_labelled_df(
        background[:holdout_size], per_family // HOLD_OUT_EVERY + 1, seed, True
    )
    scored = model.transform(holdout).select("label", vector_to_array("rawPrediction"))
    labels, margins = zip(*scored.collect())
    return LicenseClassifier(
        model, *_fit_calibration(np.array(margins), np.array(labels))
    )


def find_notices(
    docs: DataFrame,
    classifier: LicenseClassifier,
    min_probability: float = 0.5,
    min_similarity: float = 0.8,
) -> DataFrame:
    """Return licence families for paragraphs whose notice probability reaches ``min_probability``.

    Each row has ``doc_id``, a zero-based ``paragraph_no``, the ``paragraph``, a ``family`` and its
    ``probability``, that family's best-matching ``template``, its ``similarity``, and ``evidence``
    (the number of shared bigrams). The most likely family is always returned; others only if they
    are ``confirmed`` by reaching ``min_similarity``. Null and empty texts produce no rows, and
    duplicate input rows produce duplicate output. No shuffle is required.
    """
    paragraphs = docs.select(
        "doc_id", F.posexplode(_split_paragraphs()).alias("paragraph_no", "paragraph")
    )
    calibrated_scores = F.transform(
        vector_to_array("rawPrediction"),
        lambda margin, label: margin / classifier.temperature
        + F.when(label == 0, classifier.unknown_bias).otherwise(0.0),
    )
    scored = classifier.model.transform(_with_terms(paragraphs)).withColumn(
        "scores", calibrated_scores
    )
    max_score = F.array_max("scores")
    odds = F.transform(
        F.array(max_score),
        lambda shift: F.transform("scores", lambda x: F.exp(x - shift)),
    )
    total_odds = F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x)
    # Use explode: a filter would be pushed down and run the model once per reference to the scores.
    total_if_notice = F.when(
        1 - F.get("odds", 0) / total_odds >= min_probability, F.array(total_odds)
    )
    notices = scored.withColumn("odds", odds[0]).select(
        *paragraphs.columns, "odds", F.explode(total_if_notice).alias("total")
    )
    without_negations = notices.withColumn(
        "stated",
        F.regexp_replace(_normalize_spelling("paragraph"), NEGATION_PATTERN, "."),
    )
    family_odds = F.get("odds", "label")
    is_confirmed = F.col("similarity") >= min_similarity
    return (
        _with_terms(without_negations, "stated")
        .select(*notices.columns, F.inline(_match_templates(min_similarity)))
        .filter(
            is_confirmed
            | (family_odds == F.array_max(F.slice("odds", 2, len(LICENSE_NAMES))))
        )
        .select(
            *paragraphs.columns,
            F.get(F.lit(list(FAMILIES)), "label").alias("family"),
            F.round(family_odds / F.col("total"), 4).alias("probability"),
            "template",
            "similarity",
            "evidence",
            is_confirmed.alias("confirmed"),
        )
    )


def summarize_document_licenses(docs: DataFrame, notices: DataFrame) -> DataFrame:
    """Aggregate ``find_notices`` results by ``doc_id``, returning one row per row of ``docs``.

    ``licenses`` lists the confirmed families. ``license`` is the one with the most evidence, or
    ``unknown``, with its ``probability``; any other family takes precedence over ``proprietary``.
    ``unconfirmed`` lists predicted families that no template confirmed, for manual review. Rows
    with the same id, including null, get the same results.
    """
    is_confirmed = F.col("confirmed")
    family = F.col("family")
    rank_key = F.struct(family != "proprietary", "evidence", "probability", "family")
    summaries = notices.groupBy(F.struct("doc_id").alias("key")).agg(
        F.max(F.when(is_confirmed, rank_key)).alias("main"),
        F.sort_array(F.collect_set(F.when(is_confirmed, family))).alias("licenses"),
        F.sort_array(F.collect_set(family)).alias("seen"),
    )
    joined = docs.select(F.struct("doc_id").alias("key")).join(summaries, "key", "left")
    return joined.select(
        "key.doc_id",
        F.coalesce("main.family", F.lit(UNKNOWN)).alias("license"),
        "main.probability",
        F.coalesce("licenses", F.array()).alias("licenses"),
        F.coalesce(F.array_except("seen", "licenses"), F.array()).alias("unconfirmed"),
    )


def _split_paragraphs() -> Column:
    return F.split(text_or_empty(), PARAGRAPH_BREAK)


def _with_terms(paragraphs: DataFrame, text: str = "paragraph") -> DataFrame:
    """Add the lower-cased ``pairs`` (bigrams) and ``terms`` (unigrams and bigrams) of each text."""
    words = F.regexp_extract_all(_normalize_spelling(text), F.lit(r"[\p{L}\p{N}]+"), 0)
    next_words = F.slice("words", 2, F.size("words"))
    bigrams = F.transform(
        next_words, lambda word, i: F.concat(F.get("words", i), F.lit(" "), word)
    )
    return (
        paragraphs.withColumn("words", words)
        .withColumn("pairs", bigrams)
        .withColumn("terms", F.concat("words", "pairs"))
        .drop("words")
    )


def _normalize_spelling(text: str) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def _match_templates(min_similarity: float) -> Column:
    """Return each family's ``label`` and best template match for ``stated`` and its ``pairs``."""
    # The name may follow directly or appear in a list: "under either the MIT or the Apache License".
    grant_pattern = "|".join(phrase.replace(" ", r"\W+") for phrase in GRANT_PHRASES)
    prefix_pattern = rf"\b(?:{grant_pattern})(?:(?:\W+\w+){{1,8}}?\W+(?:or|and))?(?:\W+(?:{_FILLER_WORD_PATTERN}))*\W+"

    def score_template(template: str) -> tuple[Column, ...]:
        bigrams = sorted(
            set(map(" ".join, pairwise(re.findall(r"\w+", template.lower()))))
        )
        n_matches = F.size(
            F.array_intersect(F.split(F.lit(",".join(bigrams)), ","), "pairs")
        )
        return n_matches, n_matches / len(bigrams), F.lit(template)

    def find_best_match(label: int, family: str) -> Column:
        candidates = list(map(score_template, NOTICE_TEMPLATES.get(family, ())))
        if LICENSE_NAMES[family]:
            grant = F.regexp_substr(
                "stated", F.lit(prefix_pattern + build_name_pattern(family))
            )
            has_grant = grant.isNotNull().cast("int")
            candidates.append((has_grant * GRANT_EVIDENCE, has_grant, grant))
        comparisons = (
            F.struct(candidate[1] >= min_similarity, *candidate, F.lit(label))
            for candidate in candidates
        )
        return F.array_max(
            F.array(
                *(comparison.cast(_COMPARISON_SCHEMA) for comparison in comparisons)
            )
        )

    return F.array(
        *(
            find_best_match(label, family)
            for label, family in enumerate(LICENSE_NAMES, start=1)
        )
    )


def _sample_background_paragraphs(
    docs: DataFrame, sample_size: int, seed: int
) -> list[str]:
    """Sample at most one paragraph per document, independently of the partitioning."""
    stride = max(docs.count() // max(sample_size, 1), 1)
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    sampled = docs.filter(F.pmod(sample_hash, F.lit(stride)) == 0).select(
        F.xxhash64(sample_hash).alias("lot"), _split_paragraphs().alias("paragraphs")
    )
    paragraph = F.get("paragraphs", F.pmod("lot", F.size("paragraphs")).cast("int"))
    candidates = sampled.select("lot", paragraph.alias("paragraph"))
    negatives = candidates.filter(~F.col("paragraph").rlike(LEGAL_KEYWORD_PATTERN))
    return [row.paragraph for row in negatives.orderBy("lot").take(sample_size)]


def _fit_calibration(
    margins: np.ndarray, labels: np.ndarray
) -> tuple[float, float, float]:
    """Grid-search for the lowest log loss and return the temperature, bias and accuracy."""
    is_unknown = np.arange(margins.shape[1]) == 0

    def calibrate(params: tuple[float, float]) -> np.ndarray:
        return margins / params[0] + is_unknown * params[1]

    def log_loss(params: tuple[float, float]) -> float:
        logits = calibrate(params)
        return (
            np.logaddexp.reduce(logits, axis=1) - logits[np.arange(len(labels)), labels]
        ).mean()

    best_params = min(
        product(np.geomspace(0.25, 4, 17), np.linspace(-3, 3, 13)), key=log_loss
    )
    return (
        float(best_params[0]),
        float(best_params[1]),
        float((calibrate(best_params).argmax(axis=1) == labels).mean()),
    )
