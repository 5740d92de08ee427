"""Versioned store of papers, authors and links, published together with their audit logs."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.schemas import STORED_TABLES, Table
from citeloom.session import run_concurrently
from citeloom.sources.tables import empty_table
from citeloom.sources.versioned import Draft, Version, VersionedTables

# Audit log tables for rejected input, import counts, removals and merges.
REJECTED_RECORDS = "rejected_records"
UNUSABLE_FILES = "unusable_files"
IMPORT_COUNTERS = "import_counters"
REJECTED_UPDATES = "rejected_citation_updates"
REMOVED_LINKS = "removed_links"
MERGED_IDS = "merged_ids"


class Store(VersionedTables):
    """The versioned corpus store at a given location.

    Tables that have not been written yet fall back to ``initial_corpus``, or are empty. The first
    job therefore creates the store and can migrate existing data without a separate copy step.
    """

    def __init__(
        self, spark: SparkSession, location: str, initial_corpus: Corpus | None = None
    ):
        super().__init__(
            spark, location, (initial_corpus or empty_corpus(spark)).by_name()
        )

    @classmethod
    def open(cls, spark: SparkSession, location: str) -> "Store":
        """Open an existing store or raise, so a mistyped location is not read as an empty store."""
        store = cls(spark, location)
        if not store.current().number:
            raise FileNotFoundError(f"there is no store in {location}")
        return store

    def corpus(self) -> Corpus:
        """Return the corpus from the latest published version."""
        return load_corpus(self.current())


def load_corpus(version: Version) -> Corpus:
    """Load the corpus tables from a store version or draft."""
    return Corpus(*(version.read(table.name) for table in STORED_TABLES))


def overwrite_tables(draft: Draft, *tables: tuple[Table, DataFrame]) -> None:
    """Overwrite the given tables concurrently, range-partitioning each by its key."""
    writes = (
        partial(draft.replace_by_key, table.name, df, table.key) for table, df in tables
    )
    run_concurrently(draft.spark, *writes)


def append_to_log(
    draft: Draft, name: str, df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Append rows whose key is not already in the log, so that reruns are idempotent."""

    def append_new_rows(log_df: DataFrame) -> DataFrame:
        existing_keys = log_df.select(F.struct(*key_columns).alias("known"))
        return log_df.unionByName(
            df.join(
                existing_keys, F.struct(*key_columns) == existing_keys[0], "left_anti"
            )
        )

    if name in draft.tables:
        draft.rewrite(name, df.select(*key_columns), append_new_rows)
    else:
        draft.replace_by_key(name, df, key_columns)


def empty_corpus(spark: SparkSession) -> Corpus:
    """Return a corpus of empty tables."""
    return Corpus(*(empty_table(spark, table) for table in STORED_TABLES))
