"""Maintain per-author citation totals from reports that may be late or duplicated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.operators.citations import timestamped_updates
from citeloom.schemas import CITATION_UPDATES, PAPER_AUTHORS, PAPERS
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import empty_table
from citeloom.sources.versioned import Draft, Version, VersionedTables
from citeloom.streaming.runner import start_versioned_stream

TOTALS = "author_citations"
# The latest report applied to each paper.
APPLIED = "applied_reports"


class AuthorCitations:
    """Citation totals stored at ``location``, based on one snapshot of papers and author links."""

    def __init__(self, snapshot: Version, location: str):
        spark, self._stored = snapshot.spark, snapshot
        empty_reports = timestamped_updates(empty_table(spark, CITATION_UPDATES))
        initial_tables = {TOTALS: self._totals(empty_reports), APPLIED: empty_reports}
        self._tables = VersionedTables(spark, location, initial_tables)

    def start(
        self, updates: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Apply a stream of reports, ignoring any older than the paper's last applied report."""
        return start_versioned_stream(
            self._tables,
            timestamped_updates(updates),
            "citations",
            self._apply,
            trigger_interval,
        )

    def rebase(self) -> None:
        """Recompute the totals. Required before resuming with different papers or author links."""
        self._tables.publish({TOTALS: self._totals(self._tables.read(APPLIED))})

    def read(self) -> DataFrame:
        """Return ``total_citations`` and ``papers_refreshed`` per author with a stored paper."""
        return self._tables.read(TOTALS)

    def _papers(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        return self._stored.read(PAPERS.name, lookup_keys).select(
            "paper_id", "cited_by_count"
        )

    def _links(self, lookup_keys: DataFrame | None = None) -> DataFrame:
        return self._stored.read(PAPER_AUTHORS.name, lookup_keys).select(
            *PAPER_AUTHORS.key
        )

    def _totals(self, applied_reports: DataFrame) -> DataFrame:
        papers = self._papers().join(applied_reports, "paper_id", "left")
        counts = papers.selectExpr(
            "paper_id",
            "coalesce(report.cited_by_count, cited_by_count, 0) AS total_citations",
            "int(report IS NOT NULL) AS papers_refreshed",
        )
        return _sum_by_author(self._links().join(counts, "paper_id"))

    def _apply(self, draft: Draft, reports: DataFrame) -> None:
        """Add per-paper deltas to the totals, which avoids rereading each author's papers."""
        paper_deltas = materialize(self._moves(draft, reports))
        links = self._links(paper_deltas.select("paper_id"))
        author_deltas = materialize(
            _sum_by_author(links.join(paper_deltas, "paper_id"))
        )
        draft.rewrite(
            TOTALS,
            author_deltas.select("author_id"),
            lambda totals: _sum_by_author(totals.union(author_deltas)),
        )
        draft.upsert(APPLIED, paper_deltas.select("paper_id", "report"), ["paper_id"])

    def _moves(self, draft: Draft, reports: DataFrame) -> DataFrame:
        latest_reports = materialize(
            reports.groupBy("paper_id").agg(F.max("report").alias("report"))
        )
        paper_ids = latest_reports.select("paper_id")
        applied_reports = draft.read(APPLIED, paper_ids).join(
            paper_ids, "paper_id", "left_semi"
        )
        previous_reports = applied_reports.toDF("paper_id", "before")
        return (
            self._papers(paper_ids)
            .join(latest_reports, "paper_id")
            .join(previous_reports, "paper_id", "left")
            .filter("before IS NULL OR report > before")
            .selectExpr(
                "paper_id",
                "report",
                "report.cited_by_count - coalesce(before.cited_by_count, cited_by_count, 0L)"
                " AS total_citations",
                "bigint(before IS NULL) AS papers_refreshed",
            )
        )


def _sum_by_author(counts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("total_citations", "papers_refreshed"))
    return counts.groupBy("author_id").agg(*sums)
