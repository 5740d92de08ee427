"""Predict an AI relevance score from paper titles and keywords."""

from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.learning.features import is_training, paper_words
from citeloom.sources.scratch import scratch_folder, scratch_scope


def learn_ai_relevance(
    papers: DataFrame, train_before: date, num_features: int = 2**16
) -> DataFrame:
    """Train on older labeled papers and predict ``ai_probability`` for the remaining papers.

    The model is a logistic regression on hashed word features, so its size does not grow with the
    vocabulary. The labels are noisy; the L1 penalty drops spuriously correlated words.
    """
    label = F.col("has_ai_field")
    train_filter = is_training(label.isNotNull(), train_before)
    output_cols = ("paper_id", "has_ai_field")
    (base_rate,) = papers.filter(train_filter).agg(F.avg(label.cast("int"))).first()
    if base_rate in (None, 0, 1):
        fallback = F.lit(0.5 if base_rate is None else base_rate)
        return papers.filter(~train_filter).select(
            *output_cols, fallback.alias("ai_probability")
        )

    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    train_df = papers.filter(train_filter).select(
        label.cast("double").alias("label"), paper_words()
    )
    estimator = LogisticRegression(
        regParam=0.002, elasticNetParam=0.5, standardization=False, maxIter=30, tol=1e-4
    )
    model = _strip_training_summary(
        papers.sparkSession, estimator.fit(hashing_tf.transform(train_df))
    )
    inference_df = papers.filter(~train_filter).select(*output_cols, paper_words())
    probability = vector_to_array(F.col("probability"))[1].alias("ai_probability")
    return model.transform(hashing_tf.transform(inference_df)).select(
        *output_cols, probability
    )


def _strip_training_summary(
    spark: SparkSession, model: LogisticRegressionModel
) -> LogisticRegressionModel:
    """Save and reload the model to drop its training summary.

    The summary references the SparkSession, which cannot be serialized for tasks once it has
    observed metrics.
    """
    with scratch_scope(spark):
        model_path = scratch_folder(spark, "model")
        model.save(model_path)
        return LogisticRegressionModel.load(model_path)
