"""Tests that the single-pass dashboard datasets match the standalone reports."""

from citeloom.queries import reports
from citeloom.sources.versioned import VersionedTables
from tests.support import bag

SINGLE_PASS_REPORTS = (
    reports.overview_metrics,
    reports.publication_trends,
    reports.top_journals,
    reports.research_topics,
    reports.topic_highlights,
    reports.ai_focus_share,
)


def test_dashboard_datasets_match_standalone_reports(spark, folder, tmp_path):
    reports.dashboard_refresh(spark, folder, output=str(tmp_path))
    tables = VersionedTables(spark, tmp_path)
    for report in SINGLE_PASS_REPORTS:
        actual_df = tables.read(report.__name__)
        expected_df = report(spark, folder)
        assert actual_df.dtypes == expected_df.dtypes
        assert bag(actual_df) == bag(expected_df)
