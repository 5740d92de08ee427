"""Daily job: fetch, stage, merge, run checks, and publish only if the quality gate passes."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.operators import routing
from citeloom.operators.checks import Check
from citeloom.operators.quality import passes_quality_gate
from citeloom.operators.views import register_views
from citeloom.plans.audit import QualityReport, check_papers, run_checks
from citeloom.plans.fetch import FetchResult, fetch_works
from citeloom.plans.importing import merge_records
from citeloom.settings import Settings
from citeloom.sources.staging import read_in_rank_order
from citeloom.sources.store import REJECTED_RECORDS, Store, load_corpus
from citeloom.sources.versioned import VersionedTables

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DailyResult:
    """Result of a run. ``corpus`` is the store afterwards; ``report`` is None if no checks ran."""

    succeeded: bool
    fetched: FetchResult
    routed: DataFrame
    corpus: Corpus
    report: QualityReport | None

    def metrics(self) -> DataFrame:
        """Return the run's metrics as rows of ``metric`` and ``amount``."""
        row_count = F.count("*")
        outcome_counts = {
            name: F.count_if(F.col("outcome") == name) for name in routing.OUTCOMES
        }
        metric_dfs = [
            _aggregate_metrics(self.routed, selected=row_count, **outcome_counts),
            _aggregate_metrics(
                self.corpus.papers, papers=row_count, citations=F.sum("cited_by_count")
            ),
            _aggregate_metrics(
                self.corpus.authors,
                authors=row_count,
                author_citations=F.sum("total_citations"),
            ),
            _aggregate_metrics(self.corpus.paper_authors, paper_authors=row_count),
        ]
        if self.report:
            results = self.report.results
            metric_dfs.append(
                results.selectExpr("'check_' || check_id", "failure_count")
            )
            metric_dfs.append(
                _aggregate_metrics(results, checks_failed=F.count_if(~F.col("passed")))
            )
        return reduce(DataFrame.union, metric_dfs)


def run_daily(
    works: DataFrame,
    concepts: DataFrame,
    store: Store,
    output: str,
    settings: Settings,
    *,
    dry_run: bool = False,
    skip_checks: bool = False,
    check_batch: bool = False,
    force_store: bool = False,
    extra_checks: Sequence[Check] = (),
) -> DailyResult:
    """Ingest relevant works into the store, writing staged files and reports under ``output``.

    Checks run on the merged tables before they are published. If any fails, the store is unchanged
    unless ``force_store`` is set. A dry run only stages and validates the records.

    With ``check_batch``, checks cover only the papers this run wrote, plus their links and authors.
    Existing violations elsewhere then do not block publishing, and only DOIs are needed from there.
    """
    fetched = fetch_works(works, concepts, output, settings.fetch)
    staged = read_in_rank_order(store.spark, fetched.folder)
    routed = routing.route_records(staged, settings.imports)
    reports = VersionedTables(store.spark, f"{output}/reports")
    report, published = None, False
    if not dry_run:
        with store.draft() as draft:
            upserted_ids = merge_records(draft, routed).changes.papers.select(
                "paper_id"
            )
            if check_batch and not skip_checks:
                report = check_papers(
                    draft, upserted_ids, reports, settings.quality, extra_checks
                )
            elif not skip_checks:
                report = run_checks(
                    load_corpus(draft), reports, settings.quality, extra_checks
                )
            if published := passes_quality_gate(
                report.summary if report else None, force_store
            ):
                draft.publish()
            else:
                log.error(
                    "checks failed and nothing was stored; see %s", reports.location
                )
    if not published:
        reports.publish({REJECTED_RECORDS: routing.get_rejected_records(routed)})
    relations = register_views(store.corpus())
    corpus = Corpus(*(relations[name] for name in Corpus._fields))
    return DailyResult(published or dry_run, fetched, routed, corpus, report)


def _aggregate_metrics(df: DataFrame, **aggregates: Column) -> DataFrame:
    totals = df.agg(
        *(F.zeroifnull(value).alias(name) for name, value in aggregates.items())
    )
    return totals.unpivot([], None, "metric", "amount")
