"""Streaming counts of relevant works per publication day and topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from citeloom.functions.dates import parse_date
from citeloom.functions.identifiers import bare_id
from citeloom.operators.flatten import first_topic
from citeloom.operators.papers import UNKNOWN
from citeloom.operators.relevance import with_relevance_scores
from citeloom.schemas import Table
from citeloom.session import run_concurrently
from citeloom.settings import FetchSettings
from citeloom.sources.scratch import materialize
from citeloom.sources.tables import empty_table
from citeloom.sources.versioned import Draft, VersionedTables
from citeloom.streaming.runner import start_versioned_stream

COUNTS = Table(
    "relevant_counts",
    ("publication_day", "topic"),
    {
        "publication_day": "date",
        "topic": "string",
        "deliveries": "bigint",
        "works": "bigint",
        "last_fetched_at": "timestamp_ntz",
    },
)

# Deduplication state: one row per counted work, day and topic.
COUNTED_WORKS = Table(
    "counted_works",
    (*COUNTS.key, "paper_id"),
    {"publication_day": "date", "topic": "string", "paper_id": "string"},
)


class RelevantCounts:
    """Counts of relevant works, stored at ``location``.

    Works can arrive years late, so there is no watermark and state can never be evicted.
    Deduplication state is therefore stored in a table, and the executors hold no state between
    micro-batches.
    """

    def __init__(self, spark: SparkSession, location: str):
        initial_tables = {
            table.name: empty_table(spark, table) for table in (COUNTS, COUNTED_WORKS)
        }
        self._tables = VersionedTables(spark, location, initial_tables)

    def start(
        self,
        works: DataFrame,
        min_score: float = FetchSettings.min_score,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Count a stream of raw works. A micro-batch touches only the partitions for its days."""
        deliveries = _select_relevant_deliveries(works, min_score)
        return start_versioned_stream(
            self._tables, deliveries, "counts", _increment_counts, trigger_interval
        )

    def read(self) -> DataFrame:
        """Return delivery count, distinct work count and latest fetch time per day and topic."""
        return self._tables.read(COUNTS.name)


def _select_relevant_deliveries(works: DataFrame, min_score: float) -> DataFrame:
    return (
        with_relevance_scores(works, min_score)
        .filter("kept")
        .select(
            parse_date("publication_date").alias("publication_day"),
            F.coalesce(first_topic(), F.lit(UNKNOWN)).alias("topic"),
            bare_id("id").alias("paper_id"),
            "fetched_at",
        )
        .dropna(subset=["publication_day", "paper_id"])
    )


def _increment_counts(draft: Draft, deliveries: DataFrame) -> None:
    group_key = list(COUNTS.key)
    work_key = list(COUNTED_WORKS.key)
    batch_counts = materialize(
        deliveries.groupBy(work_key).agg(
            F.count("*").alias("deliveries"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
    )
    batch_works = batch_counts.select(work_key)
    counted_works = draft.read(COUNTED_WORKS.name, batch_works).join(
        batch_works, work_key, "left_semi"
    )
    new_works = materialize(batch_works.join(counted_works, work_key, "left_anti"))

    def merge_counts(counts: DataFrame) -> DataFrame:
        return (
            counts.unionByName(batch_counts, allowMissingColumns=True)
            .unionByName(
                new_works.withColumn("works", F.lit(1)), allowMissingColumns=True
            )
            .groupBy(group_key)
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.sum("works").alias("works"),
                F.max("last_fetched_at").alias("last_fetched_at"),
            )
        )

    run_concurrently(
        draft.spark,
        lambda: draft.rewrite(
            COUNTS.name, batch_counts.select(group_key), merge_counts
        ),
        lambda: draft.rewrite(COUNTED_WORKS.name, new_works, new_works.union),
    )
