"""Test model accuracy on held-out papers and model behavior with minimal training data."""

import math
from collections import Counter, defaultdict
from statistics import fmean

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from citeloom.learning.citations import learn_expected_citations
from citeloom.learning.relevance import learn_ai_relevance
from citeloom.learning.themes import discover_themes
from citeloom.learning.topics import learn_primary_topic
from citeloom.queries import TODAY, models
from citeloom.queries.models import TRAIN_BEFORE
from citeloom.schemas import PAPERS
from citeloom.sources.tables import read_table
from tests.support import create_df, collect_as_dict, fetch_duckdb_rows

OLD, NEW = "2020-01-02", "2025-02-25"


def papers(spark, *rows):
    return create_df(
        spark, PAPERS, [{"paper_id": f"W{n}"} | row for n, row in enumerate(rows)]
    )


def test_relevance_model_meets_auc_threshold(spark, sample_dir):
    rows = models.learn_ai_relevance(spark, sample_dir).collect()
    positives = [row.ai_probability for row in rows if row.has_ai_field]
    negatives = [row.ai_probability for row in rows if row.has_ai_field is False]
    auc = fmean((a > b) + (a == b) / 2 for a in positives for b in negatives)
    assert len(positives) + len(negatives) >= 300
    assert auc >= 0.8
    assert all(0 <= row.ai_probability <= 1 for row in rows)


def test_relevance_model_runs_in_session_with_observed_metrics(spark):
    spark.range(3).observe(Observation(), F.count("*")).collect()
    labels = {"Neural networks": True, "Glacier ice": False}
    train_rows = [
        {"publication_date": OLD, "title": t, "has_ai_field": flag}
        for t, flag in labels.items()
    ]
    papers_df = papers(
        spark,
        *train_rows,
        *({"publication_date": NEW, "title": title} for title in labels),
    )
    scores = collect_as_dict(
        learn_ai_relevance(papers_df, TRAIN_BEFORE), "paper_id", "ai_probability"
    )
    assert scores.keys() == {"W2", "W3"} and scores["W2"] > 0.5 > scores["W3"]


def test_topic_model_meets_accuracy_threshold(spark, sample_dir):
    rows = models.learn_primary_topic(spark, sample_dir).collect()
    matches = [
        row.primary_topic == row.predicted_topic for row in rows if row.primary_topic
    ]
    assert len(matches) >= 300
    assert fmean(matches) >= 0.7
    assert all(row.predicted_topic for row in rows)


def test_citation_model_outperforms_mean_baseline(spark, sample_dir):
    rows = models.learn_expected_citations(spark, sample_dir).collect()
    [(mean,)] = fetch_duckdb_rows(
        sample_dir,
        f"""SELECT avg(ln(1 + cited_by_count)) FROM papers WHERE cited_by_count >= 0
            AND publication_date <= DATE '{TODAY}' AND day(publication_date) <= 21""",
    )
    actual = [math.log1p(row.cited_by_count) for row in rows]
    error = math.dist(actual, [row.expected_log_citations for row in rows])
    assert error <= 0.8 * math.dist(actual, [mean] * len(rows))


def test_theme_clusters_meet_topic_purity_threshold(spark, sample_dir):
    rows = models.discover_research_themes(spark, sample_dir).collect()
    topic_by_paper = dict(
        fetch_duckdb_rows(sample_dir, "SELECT paper_id, primary_topic FROM papers")
    )
    assert sorted(row.paper_id for row in rows) == sorted(topic_by_paper)
    topic_counts = defaultdict(Counter)
    for row in rows:
        topic_counts[row.theme_id][topic_by_paper[row.paper_id]] += 1
    purity = sum(max(counts.values()) for counts in topic_counts.values()) / len(rows)
    assert purity >= 0.4
    assert all(
        row.theme_size == topic_counts[row.theme_id].total()
        for row in rows
        if row.theme_words
    )


def test_themes_are_labeled_with_cluster_terms(spark):
    titles = ["Glacier ice"] * 4 + ["The protein folding"] * 3 + [None, "Unique"]
    themes_df = discover_themes(papers(spark, *({"title": title} for title in titles)))
    themes = Counter(
        (row.theme_size, *sorted(row.theme_words or ())) for row in themes_df.collect()
    )
    assert themes == {
        (4, "glacier", "ice"): 4,
        (3, "folding", "protein"): 3,
        (None,): 2,
    }


def test_every_paper_is_assigned_a_theme_with_large_vocabulary(spark):
    papers_df = spark.range(140_000).selectExpr(
        "id AS paper_id", "concat('word', id DIV 2) AS title", "array('') AS keywords"
    )
    assert discover_themes(papers_df, themes=2).agg(F.count("theme_id")).first() == (
        140_000,
    )


@pytest.mark.parametrize(
    ("learn", "label", "forged"),
    [
        (lambda df: learn_ai_relevance(df, TRAIN_BEFORE), "has_ai_field", True),
        (lambda df: learn_primary_topic(df, TRAIN_BEFORE), "primary_topic", "Forged"),
        (lambda df: learn_expected_citations(df, TODAY), "cited_by_count", 999),
    ],
    ids=["relevance", "topic", "citations"],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, odd_dir, learn, label, forged
):
    papers_df = read_table(spark, odd_dir, PAPERS)
    holdout_df = papers_df.withColumns(
        {
            "paper_id": F.concat("paper_id", F.lit("-new")),
            "publication_date": F.to_date(F.lit(NEW)),
        }
    )
    baseline_df = learn(papers_df.union(holdout_df))
    relabeled_df = learn(papers_df.union(holdout_df.withColumn(label, F.lit(forged))))
    before, after = (
        collect_as_dict(df, "paper_id", df.columns[-1])
        for df in (baseline_df, relabeled_df)
    )
    assert None not in before.values()
    assert {key: after[key] for key in before} == pytest.approx(before, abs=1e-6)


def test_models_fit_single_training_paper(spark):
    labels = {"has_ai_field": True, "primary_topic": "T", "cited_by_count": 3}
    papers_df = papers(
        spark,
        {"publication_date": OLD} | labels,
        {"publication_date": NEW, "cited_by_count": 0},
    )
    assert learn_ai_relevance(papers_df, TRAIN_BEFORE).collect() == [("W1", None, 1.0)]
    assert learn_primary_topic(papers_df, TRAIN_BEFORE).collect() == [("W1", None, "T")]
    assert learn_expected_citations(papers_df, TODAY).first()[2] == pytest.approx(
        math.log(4)
    )


def test_models_return_defaults_without_training_data(spark):
    papers_df = papers(
        spark, {"publication_date": NEW, "title": "Anything", "cited_by_count": 5}
    )
    assert learn_ai_relevance(papers_df, TRAIN_BEFORE).collect() == [("W0", None, 0.5)]
    assert learn_primary_topic(papers_df, TRAIN_BEFORE).collect() == [
        ("W0", None, None)
    ]
    assert learn_expected_citations(papers_df, TODAY).collect() == [("W0", 5, 0.0)]
