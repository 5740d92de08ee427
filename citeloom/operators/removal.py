"""Cascading deletes of papers and authors, and detection of stale links left by upserts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.arrays import filter_non_empty
from citeloom.functions.identifiers import bare_id, last_segment
from citeloom.schemas import AUTHOR_PAPERS, PAPER_AUTHORS
from citeloom.session import run_concurrently
from citeloom.sources.scratch import materialize
from citeloom.sources.store import load_corpus
from citeloom.sources.versioned import Version

_LINK_KEY = list(PAPER_AUTHORS.key)


class Deletion:
    """The result of applying delete requests to a store version. Unknown ids are ignored.

    Deleting a paper or author cascades to its links; already orphaned links are not cleaned up.
    """

    def __init__(self, version: Version, requests: DataFrame):
        self._stored = version
        self._corpus = load_corpus(version)
        self.paper_ids, self.author_ids = run_concurrently(
            version.spark,
            lambda: _requested_ids(requests, "paper", version),
            lambda: _requested_ids(requests, "author", version),
        )

    def lost_links(self) -> DataFrame:
        """Return the keys of the links to delete, reading only the affected partitions."""
        paper_links, author_links = (
            self._stored.read(table.name, ids)
            .join(ids, ids.columns, "left_semi")
            .select(_LINK_KEY)
            for table, ids in (
                (PAPER_AUTHORS, self.paper_ids),
                (AUTHOR_PAPERS, self.author_ids),
            )
        )
        return paper_links.union(_exclude_ids(author_links, self.paper_ids))

    def remaining(self) -> Corpus:
        """Return the corpus after the deletes. Author metrics are not refreshed here."""
        papers, authors, links = self._corpus
        return Corpus(
            _exclude_ids(papers, self.paper_ids),
            _exclude_ids(authors, self.author_ids),
            _exclude_ids(_exclude_ids(links, self.paper_ids), self.author_ids),
        )

    def link_balance(self) -> DataFrame:
        """Count the retained and deleted links of each remaining paper and author."""
        papers, authors, _ = self.remaining()
        paper_link_counts = self._balance("paper", papers, lost_to=self.author_ids)
        return paper_link_counts.union(
            self._balance("author", authors, lost_to=self.paper_ids)
        )

    def _balance(
        self, entity: str, remaining: DataFrame, lost_to: DataFrame
    ) -> DataFrame:
        key_col = f"{entity}_id"
        link_counts = (
            self._corpus.paper_authors.join(
                lost_to.withColumn("is_lost", F.lit(True)), lost_to.columns, "left"
            )
            .groupBy(key_col)
            .agg(F.count("*").alias("links"), F.count("is_lost").alias("lost"))
        )
        return remaining.join(link_counts, key_col, "left").select(
            F.lit(entity).alias("entity"),
            F.col(key_col).alias("entity_id"),
            F.zeroifnull(F.col("links") - F.col("lost")).alias("links_left"),
            F.zeroifnull("lost").alias("links_removed"),
        )


def find_stale_links(links: DataFrame, works: DataFrame) -> DataFrame:
    """Return stored links whose author is missing from the paper's latest non-empty author list."""
    author_ids = F.array_distinct(
        filter_non_empty(F.transform("authorships.author.id", last_segment))
    )
    records = works.select(
        bare_id("id").alias("paper_id"),
        F.struct("fetched_at", "ord", author_ids.alias("author_ids")).alias("delivery"),
    ).filter("paper_id IS NOT NULL AND size(delivery.author_ids) > 0")
    latest = materialize(
        records.groupBy("paper_id")
        .agg(F.max("delivery").alias("delivery"))
        .select("paper_id", "delivery.ord", "delivery.author_ids")
    )
    author_counts = latest.select(
        "paper_id", "ord", F.size("author_ids").alias("listed_authors")
    )
    current_authors = latest.select("ord", F.explode("author_ids").alias("author_id"))
    return (
        links.join(author_counts, "paper_id")
        .join(current_authors, ["ord", "author_id"], "left_anti")
        .select("paper_id", "author_id", "author_position", "ord", "listed_authors")
    )


def _requested_ids(requests: DataFrame, entity: str, version: Version) -> DataFrame:
    key_col = f"{entity}_id"
    ids = requests.filter(F.col("entity") == entity).select(
        bare_id("entity_id").alias(key_col)
    )
    existing_ids = version.read(f"{entity}s", ids).select(key_col)
    return materialize(
        existing_ids.join(ids.distinct(), key_col, "left_semi").distinct()
    )


def _exclude_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    return df.join(ids, ids.columns, "left_anti").select(*df.columns)
