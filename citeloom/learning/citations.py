"""Predict a paper's expected citations from its age, venue, topic and team size."""

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.numbers import clamp_non_negative
from citeloom.sources.scratch import broadcast_if_small, materialize

CATEGORICAL_COLUMNS = ("paper_type", "publisher", "primary_topic", "journal_name")
COUNT_COLUMNS = ("author_count", "institution_count", "country_count")
BOOLEAN_COLUMNS = ("is_core_journal", "is_open_access")
# Spline knots: paper ages, in days, at which the citation growth rate may change.
AGE_KNOTS = (0, 30, 120, 365, 1095)


def learn_expected_citations(
    papers: DataFrame, today: date, last_training_day: int = 21, shrinkage: float = 20.0
) -> DataFrame:
    """Predict ln(1 + citations) for papers published late in a month, training on the rest.

    Fits a linear regression on age, team size and access features. Type, publisher, topic and
    journal then each add their mean residual, shrunk towards zero as if every category had
    ``shrinkage`` extra papers with zero residual. These effects are held in lookup tables, so they
    scale to any number of journals. Unseen categories have no effect.
    """
    features = _numeric_features(today)
    examples = papers.filter(
        (F.col("publication_date") <= today) & (F.col("cited_by_count") >= 0)
    ).select(
        "paper_id",
        "cited_by_count",
        F.log1p("cited_by_count").alias("label"),
        (F.dayofmonth("publication_date") <= last_training_day).alias("is_training"),
        *(F.coalesce(name, F.lit("")).alias(name) for name in CATEGORICAL_COLUMNS),
        *(value.alias(name) for name, value in features.items()),
    )
    fitted = materialize(
        _with_linear_prediction(examples, list(features)).drop(*features)
    )
    prediction = F.col("prediction")
    effect = F.sum(F.col("label") - prediction) / (F.count("*") + shrinkage)
    for category in CATEGORICAL_COLUMNS:
        effects = (
            fitted.filter("is_training").groupBy(category).agg(effect.alias("effect"))
        )
        fitted = (
            fitted.join(broadcast_if_small(effects), category, "left")
            .withColumn("prediction", prediction + F.zeroifnull("effect"))
            .drop("effect")
        )
    expected = F.greatest(prediction, F.lit(0.0)).alias("expected_log_citations")
    return fitted.filter("NOT is_training").select(
        "paper_id", "cited_by_count", expected
    )


def _numeric_features(today: date) -> dict[str, Column]:
    log_age = F.log1p(F.datediff(F.lit(today), "publication_date"))
    return {
        **{
            f"age_{knot}": clamp_non_negative(log_age - F.log1p(F.lit(knot)))
            for knot in AGE_KNOTS
        },
        **{name: F.log1p(clamp_non_negative(name)) for name in COUNT_COLUMNS},
        **{
            name: F.col(name).eqNullSafe(True).cast("double")
            for name in BOOLEAN_COLUMNS
        },
    }


def _with_linear_prediction(examples: DataFrame, feature_cols: list[str]) -> DataFrame:
    if examples.filter("is_training AND label > 0").isEmpty():
        return examples.withColumn("prediction", F.lit(0.0))
    vectors = VectorAssembler(inputCols=feature_cols, outputCol="features").transform(
        examples
    )
    model = LinearRegression(solver="normal", regParam=1e-4).fit(
        vectors.filter("is_training")
    )
    terms = (
        float(weight) * F.col(name)
        for weight, name in zip(model.coefficients, feature_cols)
    )
    return examples.withColumn("prediction", sum(terms, F.lit(model.intercept)))
