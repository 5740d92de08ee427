"""Raise one alert per paper when incoming records first report it as retracted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.functions.identifiers import bare_id
from citeloom.schemas import PAPERS, Table
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import empty_table
from citeloom.sources.versioned import Draft, Version, VersionedTables
from citeloom.streaming.runner import start_versioned_stream

ALERTS = Table(
    "retraction_alerts",
    ("paper_id",),
    {
        "paper_id": "string",
        "ord": "bigint",
        "fetched_at": "timestamp_ntz",
        "in_store": "boolean",
        "stored_citations": "int",
    },
)


class RetractionAlerts:
    """Retraction alerts stored at ``location``. The table also serves as deduplication state."""

    def __init__(self, snapshot: Version, location: str):
        spark, self._stored = snapshot.spark, snapshot
        self._tables = VersionedTables(
            spark, location, {ALERTS.name: empty_table(spark, ALERTS)}
        )

    def start(
        self, works: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Monitor a stream of raw works. Papers already stored as retracted raise no alert."""
        reports = (
            works.filter("is_retracted")
            .select(
                bare_id("id").alias("paper_id"),
                F.struct("fetched_at", "ord").alias("report"),
            )
            .filter("paper_id IS NOT NULL")
        )
        return start_versioned_stream(
            self._tables, reports, "retractions", self._raise_alerts, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return each alert with its triggering record and the paper's stored citation count."""
        return self._tables.read(ALERTS.name)

    def _raise_alerts(self, draft: Draft, reports: DataFrame) -> None:
        earliest_reports = materialize(
            reports.groupBy("paper_id").agg(F.min("report").alias("report"))
        )
        paper_ids = earliest_reports.select("paper_id")
        stored_papers = self._stored.read(PAPERS.name, paper_ids).join(
            paper_ids, "paper_id", "left_semi"
        )
        alerts = materialize(
            earliest_reports.join(
                draft.read(ALERTS.name, paper_ids), "paper_id", "left_anti"
            )
            .join(stored_papers.withColumn("found", F.lit(True)), "paper_id", "left")
            .filter("is_retracted IS NOT TRUE")
            .selectExpr(
                "paper_id",
                "report.ord",
                "report.fetched_at",
                "found IS TRUE AS in_store",
                "cited_by_count AS stored_citations",
            )
        )
        draft.rewrite(ALERTS.name, alerts.select(*ALERTS.key), alerts.union)
