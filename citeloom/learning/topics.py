"""Predict a paper's topic from its title and keywords.

There can be thousands of topics and millions of words, so the model is a sparse, distributed
table: training is an aggregation and prediction is a join.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from citeloom.learning.features import is_training, paper_words
from citeloom.sources.scratch import broadcast_if_small

SMOOTHING = 0.5


def learn_primary_topic(
    papers: DataFrame, train_before: date, min_share: float = 0.05
) -> DataFrame:
    """Train on older labeled papers and return a ``predicted_topic`` for the remaining papers.

    The prediction is the topic with the highest total score over the paper's words. Papers with no
    scored words fall back to the most common topic.
    """
    train_filter = is_training(F.col("primary_topic") != "", train_before)
    train_df = papers.filter(train_filter).select(
        F.col("primary_topic").alias("topic"), paper_words()
    )
    topic_sizes = broadcast_if_small(
        train_df.groupBy("topic").agg(F.count("*").alias("size"))
    )
    scores = broadcast_if_small(
        _compute_word_topic_scores(train_df, topic_sizes, min_share)
    )
    inference_df = papers.filter(~train_filter)
    predictions = (
        inference_df.select("paper_id", F.explode(paper_words()).alias("word"))
        .join(scores, "word")
        .groupBy("paper_id", "topic")
        .agg(F.sum("evidence").alias("evidence"))
        .groupBy("paper_id")
        .agg(F.max(F.struct("evidence", "topic"))["topic"].alias("topic"))
    )
    most_common_topic = topic_sizes.select(
        F.max(F.struct("size", "topic"))["topic"]
    ).scalar()
    return inference_df.join(predictions, "paper_id", "left").select(
        "paper_id",
        "primary_topic",
        F.coalesce("topic", most_common_topic).alias("predicted_topic"),
    )


def _compute_word_topic_scores(
    train_df: DataFrame, topic_sizes: DataFrame, min_share: float
) -> DataFrame:
    """Score word-topic pairs by smoothed log lift, keeping only positive scores.

    A word is scored only for topics that account for at least ``min_share`` of its papers. Scores
    are decimals so that sums are order-independent and identical papers get the same topic.
    """
    pair_count = F.col("count")
    word_count = F.col("uses")
    expected_count = (
        word_count * F.col("size") / topic_sizes.select(F.sum("size")).scalar()
    )
    log_lift = F.log((pair_count + SMOOTHING) / (expected_count + SMOOTHING))
    return (
        train_df.select("topic", F.explode("words").alias("word"))
        .groupBy("word", "topic")
        .count()
        .withColumn(
            "uses", F.sum(pair_count).over(Window.partitionBy("word")).cast("double")
        )
        .filter(pair_count >= min_share * word_count)
        .join(topic_sizes, "topic")
        .select("word", "topic", log_lift.cast("decimal(8,4)").alias("evidence"))
        .filter("evidence > 0")
    )
