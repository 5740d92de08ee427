"""Test the data quality job: thresholds, custom checks and error handling."""

import json
from datetime import date

import pytest
from pyspark.sql import Observation

from citeloom.operators import quality
from citeloom.operators.checks import AUTHOR_COUNT_MISMATCH, Check, standard_checks
from citeloom.plans.audit import run_checks
from citeloom.queries.quality import check_offenders
from citeloom.settings import QualitySettings
from citeloom.sources.tables import read_corpus
from citeloom.sources.versioned import VersionedTables
from tests.support import configured, corpus, collect_as_dict

SETTINGS = QualitySettings(today=date(2025, 6, 30))


@pytest.fixture
def clean(spark):
    papers = [
        {
            "paper_id": f"W{n}",
            "title": "\t",
            "publication_date": "2025-06-30",
            "cited_by_count": n,
        }
        | {
            "author_count": n,
            "is_retracted": True,
            "updated_date": "2025-05-31T00:00:00",
        }
        for n in range(4)
    ]
    links = [{"paper_id": paper["paper_id"], "author_id": "A"} for paper in papers]
    return corpus(spark, papers, paper_authors=links)


@pytest.fixture
def output(spark, tmp_path):
    return VersionedTables(spark, tmp_path)


def get_failure_counts(report):
    return collect_as_dict(
        report.results.filter("NOT passed"), "check_id", "failure_count"
    )


def test_boundary_values_pass_checks(clean, output):
    report = run_checks(clean, output, SETTINGS)
    assert report.passed
    assert report.samples.isEmpty()
    assert report.as_text().endswith("Overall: PASS, 15 of 15 checks passed, 0 issues")


def test_settings_control_thresholds_and_sample_size(clean, output):
    strict_settings = QualitySettings(
        date(2025, 6, 29), 0, retraction_days=31, sample_size=2
    )
    report = run_checks(clean, output, strict_settings)
    assert get_failure_counts(report) == {"4.2": 3, "4.3": 4, "6.1": 4}
    most_cited_df = report.samples.filter("check_id = '4.2'")
    assert collect_as_dict(most_cited_df, "place", "offender") == {1: "W3", 2: "W2"}
    assert '"days_in_future":1' in report.as_text()
    assert not quality.passes_quality_gate(report.summary)
    assert quality.passes_quality_gate(
        report.summary, force=True
    ) and quality.passes_quality_gate(None)


def test_custom_checks_run_and_errors_are_isolated(clean, output):
    custom_checks = [
        AUTHOR_COUNT_MISMATCH,
        Check("7.1", "Uncited", "cited_by_count = 0"),
        Check.from_sql(
            "7.2", "Unknown", "FROM paper_authors ANTI JOIN authors USING (author_id)"
        ),
        Check("7.3", "Cannot be planned", "no_such_column > 0"),
        Check("7.4", "Cannot be run", "1 / cited_by_count > 1"),
    ]
    report = run_checks(clean, output, SETTINGS, custom_checks)
    assert get_failure_counts(report) == {
        "3.3": 3,
        "7.1": 1,
        "7.2": 4,
        "7.3": None,
        "7.4": None,
    }
    assert (
        "no_such_column" in collect_as_dict(report.results, "check_id", "error")["7.3"]
    )
    totals = collect_as_dict(
        report.summary, "category", "checks_run", "checks_failed", "issues"
    )
    assert (totals["Custom"], totals["Overall"]) == ((4, 4, 5), (20, 5, 8))


def test_failure_counts_match_failing_rows_for_every_check(spark, odd_dir):
    tables = read_corpus(spark, odd_dir)
    checks = standard_checks(SETTINGS)
    results_df = quality.check_results(quality.find_violations(tables, checks), checks)
    row_counts = {
        c.check_id: len(quality.get_failing_rows(tables, c).collect()) for c in checks
    }
    assert collect_as_dict(results_df, "check_id", "failure_count") == row_counts


def test_samples_list_papers_with_duplicate_doi(spark, output):
    papers = [
        {"paper_id": f"W{n}", "doi": doi, "title": f"T{n}"}
        for n, doi in enumerate("aAa")
    ]
    samples_df = run_checks(corpus(spark, papers), output, SETTINGS).samples
    (sample,) = samples_df.filter("check_id = '4.1'").collect()
    duplicates = [{"paper_id": "W0", "title": "T0"}, {"paper_id": "W2", "title": "T2"}]
    assert json.loads(sample.details) == {"paper_count": 2, "papers": duplicates}


def test_lists_author_count_mismatches_and_rejects_unknown_check_id(
    spark, clean, output
):
    output.publish(clean.by_name())
    failing_df = check_offenders(spark, output.location, "3.3")
    assert collect_as_dict(failing_df, "offender", "author_count") == {
        "W0": 0,
        "W2": 2,
        "W3": 3,
    }
    with pytest.raises(ValueError, match="choose from 1.1"):
        check_offenders(spark, output.location, "9.9")


def test_rejects_duplicate_check_ids(clean, output):
    with pytest.raises(ValueError, match="id"):
        run_checks(clean, output, SETTINGS, [Check("1.1", "Again", "false")])


def test_timestamp_gaps_ignore_session_time_zone(spark):
    """The two timestamps span a daylight saving time transition."""
    timestamps = {
        "ingested_at": "2025-03-09T01:00:00.75",
        "created_date": "2025-03-09T04:00:01.5",
    }
    papers_df = corpus(spark, [{"paper_id": "W"} | timestamps]).papers
    with configured(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        violations_df = quality.paper_violations(papers_df, standard_checks(SETTINGS))
        assert collect_as_dict(violations_df, "check_id", "gap")["6.2"] == 3 * 3600


def test_details_are_evaluated_only_for_sampled_rows(spark, clean):
    """The details expression raises an error for all but the three most cited papers."""
    papers_df = spark.range(5_000, numPartitions=4).selectExpr(
        "id AS paper_id", "id AS cited"
    )
    check = Check("7.1", "All", "true", "assert_true(cited >= 4997), cited", ["cited"])
    (result,) = quality.evaluate_checks(
        clean._replace(papers=papers_df), [check], sample_size=3
    )
    assert (result.count, result.error) == (5_000, None)
    assert [json.loads(row.details)["cited"] for row in result.samples] == [
        4999,
        4998,
        4997,
    ]
    (unsampled,) = quality.evaluate_checks(
        clean._replace(papers=papers_df), [check], sample_size=0
    )
    assert (unsampled.count, unsampled.samples) == (5_000, [])


def test_failures_are_recounted_when_task_is_observed_twice(clean, monkeypatch):
    original_get = Observation.get.fget

    def get_doubled_metrics(observation):
        metrics = original_get(observation)
        assert metrics["task_runs"] == metrics["tasks"]
        return {
            name: value * (1 if name == "tasks" else 2)
            for name, value in metrics.items()
        }

    monkeypatch.setattr(Observation, "get", property(get_doubled_metrics))
    assert [
        result.count
        for result in quality.evaluate_checks(clean, [AUTHOR_COUNT_MISMATCH], 1)
    ] == [3]
