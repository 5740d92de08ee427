"""Audit jobs: data quality checks, quality reports and column profiling for a store."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import DataFrame

from citeloom.corpus import Corpus
from citeloom.operators import quality
from citeloom.operators.checks import SHARED_DOI, Check, doi_counts, standard_checks
from citeloom.operators.statistics import column_profiles
from citeloom.schemas import AUTHORS, PAPER_AUTHORS, PAPERS, Table
from citeloom.session import run_concurrently
from citeloom.settings import QualitySettings
from citeloom.sources.scratch import broadcast_if_small, materialize
from citeloom.sources.versioned import Version, VersionedTables

COLUMN_PROFILES_TABLE = "column_profiles"


@dataclass(frozen=True)
class QualityReport:
    """Published report tables, each bounded by the number of checks times the sample size."""

    results: DataFrame
    samples: DataFrame
    summary: DataFrame

    @property
    def passed(self) -> bool:
        return quality.passes_quality_gate(self.summary)

    def as_text(self) -> str:
        """Format the report as human-readable text."""
        samples = self.samples.orderBy("check_id", "place").collect()
        samples_by_check = {
            key: list(rows) for key, rows in groupby(samples, lambda row: row.check_id)
        }
        lines = []
        for check in self.results.orderBy("check_id").collect():
            status = (
                "ok" if check.passed else check.error or f"{check.failure_count} found"
            )
            lines.append(f"{check.check_id} {check.name}: {status}")
            lines += [
                f"    {row.offender} {row.details}"
                for row in samples_by_check.get(check.check_id, ())
            ]
        for total in sorted(
            self.summary.collect(), key=lambda r: (r[0] == quality.OVERALL, r[0])
        ):
            lines.append(
                f"{total.category}: {total.status}, {total.checks_passed} of {total.checks_run}"
                f" checks passed, {total.issues} issues"
            )
        return "\n".join(lines)


def run_checks(
    corpus: Corpus,
    output: VersionedTables,
    settings: QualitySettings,
    extra_checks: Sequence[Check] = (),
) -> QualityReport:
    """Run the standard checks and ``extra_checks``. An error in a check fails only that check."""
    checks = [*standard_checks(settings), *extra_checks]
    return _publish_report(corpus, corpus.papers, checks, output, settings)


def check_papers(
    stored: Version,
    paper_ids: DataFrame,
    output: VersionedTables,
    settings: QualitySettings,
    extra_checks: Sequence[Check] = (),
) -> QualityReport:
    """Run the checks on a subset of papers, such as a batch, and all their links and authors.

    Violations outside the subset are ignored, but DOIs are checked against all stored papers.
    Other partitions are read only for their DOIs and to identify papers sharing a sampled DOI.
    """

    def read_by_ids(table: Table, ids: DataFrame) -> DataFrame:
        return stored.read(table.name, ids).join(ids, ids.columns, "left_semi")

    papers, links = run_concurrently(
        stored.spark,
        lambda: materialize(read_by_ids(PAPERS, paper_ids)),
        lambda: materialize(read_by_ids(PAPER_AUTHORS, paper_ids)),
    )
    subset = Corpus(
        papers, read_by_ids(AUTHORS, links.select("author_id").distinct()), links
    )
    all_papers = stored.read(PAPERS.name)
    dois = broadcast_if_small(papers.select("doi").distinct())
    doi_matches = subset._replace(papers=all_papers.join(dois, "doi", "left_semi"))
    doi_check = replace(SHARED_DOI, subject=lambda _: doi_counts(doi_matches))
    checks = [
        doi_check if check is SHARED_DOI else check
        for check in standard_checks(settings)
    ]
    return _publish_report(
        subset, all_papers, [*checks, *extra_checks], output, settings
    )


def profile_store(corpus: Corpus, output: VersionedTables) -> DataFrame:
    """Publish and return statistics for every stored column, replacing the previous ones."""
    version = output.publish({COLUMN_PROFILES_TABLE: column_profiles(corpus.by_name())})
    return version.read(COLUMN_PROFILES_TABLE)


def _publish_report(
    corpus: Corpus,
    all_papers: DataFrame,
    checks: Sequence[Check],
    output: VersionedTables,
    settings: QualitySettings,
) -> QualityReport:
    if len({check.check_id for check in checks}) < len(checks):
        raise ValueError("every check needs an id of its own")
    check_results = quality.evaluate_checks(corpus, checks, settings.sample_size)
    results, samples = quality.results_to_dataframes(output.spark, check_results)
    tables = {
        "results": results,
        "samples": quality.with_duplicate_doi_details(samples, all_papers),
        "summary": quality.summarize(results),
    }
    return QualityReport(*map(output.publish(tables).read, tables))
