"""Import job: clean records and upsert them into the store."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from citeloom.corpus import Corpus
from citeloom.functions.numbers import sum_or_zero
from citeloom.operators import routing, upserts
from citeloom.operators.merge import MergePolicy, merged_table
from citeloom.plans.upkeep import write_authors, write_changes
from citeloom.schemas import STORED_TABLES
from citeloom.session import run_concurrently
from citeloom.settings import ImportSettings
from citeloom.sources import work_files
from citeloom.sources.scratch import delete_materialized, materialize
from citeloom.sources.store import (
    IMPORT_COUNTERS,
    REJECTED_RECORDS,
    UNUSABLE_FILES,
    Store,
    append_to_log,
)
from citeloom.sources.versioned import Draft, VersionedTables

log = logging.getLogger(__name__)

_REJECTION_COLUMNS = (*routing.RECORD_KEY, "paper_id", "outcome")


@dataclass(frozen=True)
class ImportResult:
    """The changes to each table, with their ``action``, and the import's counters."""

    changes: Corpus
    totals: dict[str, int]

    @property
    def succeeded(self) -> bool:
        """Whether all files and records were imported. Skipped duplicates are not failures."""
        return not (self.totals["failed"] or self.totals.get("unusable_files"))


def import_files(
    files: DataFrame, store: Store, settings: ImportSettings
) -> ImportResult:
    """Import landed files in arrival order, treating each file as one batch.

    All files are merged in one pass and published atomically. The import is idempotent for both
    the tables and the logs.
    """
    with store.draft() as draft:
        result = merge_files(draft, files, settings)
        draft.publish()
    return result


def import_records(
    records: DataFrame, store: Store, settings: ImportSettings
) -> ImportResult:
    """Import typed records with ``fetched_at`` and ``ord`` columns, such as staged records."""
    with store.draft() as draft:
        result = merge_records(draft, routing.route_records(records, settings))
        draft.publish()
    return result


def merge_files(
    draft: Draft, files: DataFrame, settings: ImportSettings
) -> ImportResult:
    """Merge files into a draft of the store and log any unusable files."""
    prepared = materialize(
        routing.prepare_records(work_files.parse_files(files), settings)
    )
    unusable = work_files.unusable_files(prepared)
    result, unusable_count, _ = run_concurrently(
        draft.spark,
        lambda: merge_records(
            draft, routing.assign_outcomes(work_files.records(prepared), settings)
        ),
        unusable.count,
        lambda: append_to_log(draft, UNUSABLE_FILES, unusable, unusable.columns),
    )
    delete_materialized(prepared)
    if unusable_count:
        log.warning(
            "%d files are unusable; see the table %s", unusable_count, UNUSABLE_FILES
        )
    return ImportResult(
        result.changes, {**result.totals, "unusable_files": unusable_count}
    )


def merge_records(draft: Draft, routed: DataFrame) -> ImportResult:
    """Merge routed records into a store draft, refresh metrics, and log rejections and counters.

    Only the affected partitions of the stored tables are read and rewritten.
    """
    existing = _read_affected_partitions(draft, routing.accepted(routed))
    pending = upserts.compute_all_changes(existing, routed)
    changes = Corpus(
        *run_concurrently(draft.spark, *(partial(materialize, df) for df in pending))
    )

    def write_tables() -> None:
        run_concurrently(
            draft.spark,
            lambda: write_changes(draft, changes.papers, upserts.PAPER_POLICY),
            lambda: write_changes(draft, changes.paper_authors, upserts.LINK_POLICY),
        )
        write_authors(draft, existing.papers, changes)

    totals, *_ = run_concurrently(
        draft.spark,
        lambda: _log_counters(draft, upserts.import_counters(routed, changes)),
        lambda: append_to_log(
            draft,
            REJECTED_RECORDS,
            routing.get_rejected_records(routed),
            _REJECTION_COLUMNS,
        ),
        write_tables,
    )
    return ImportResult(changes, totals)


def upsert_table(
    target: DataFrame, changes: DataFrame, policy: MergePolicy, output: VersionedTables
) -> DataFrame:
    """Merge changes into one table and publish it outside any store, with each row's ``action``."""
    name = policy.table.name
    return output.publish(
        {name: merged_table(target, materialize(changes), policy)}
    ).read(name)


def _read_affected_partitions(draft: Draft, accepted: DataFrame) -> Corpus:
    """Read the partitions of each table that cover the keys of the accepted records."""
    links = accepted.selectExpr("paper_id", "explode(links.author_id) AS author_id")
    reads = (
        partial(draft.read, table.name, links.select(*table.key))
        for table in STORED_TABLES
    )
    return Corpus(*run_concurrently(draft.spark, *reads))


def _log_counters(draft: Draft, counters: DataFrame) -> dict[str, int]:
    counters = materialize(counters)
    append_to_log(
        draft, IMPORT_COUNTERS, counters, [*routing.BATCH_KEY, "records", "accepted"]
    )
    count_columns = (name for name in counters.columns if name not in routing.BATCH_KEY)
    totals = (
        counters.agg(*(sum_or_zero(name).alias(name) for name in count_columns))
        .first()
        .asDict()
    )
    log.info("import counters: %s", totals)
    return totals
