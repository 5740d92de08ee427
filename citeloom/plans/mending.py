"""Store cleanup jobs: deduplicate papers and authors, normalize journal names and repair rows.

Each job publishes its tables atomically, so an interrupted run changes nothing and is safe to retry.
Finding the affected rows scans a few columns of entire tables; in a deployed store, only the
partitions that contain those rows are then rewritten.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.operators import duplicates, repairs
from citeloom.operators.edits import TableEdit
from citeloom.plans.audit import QualityReport, run_checks
from citeloom.plans.upkeep import apply_edits
from citeloom.schemas import AUTHOR_PAPERS, AUTHORS, PAPER_AUTHORS, PAPERS, Table
from citeloom.settings import ImportSettings, Settings
from citeloom.sources.scratch import broadcast_if_small, materialize
from citeloom.sources.store import (
    MERGED_IDS,
    REMOVED_LINKS,
    Store,
    append_to_log,
    load_corpus,
)
from citeloom.sources.versioned import Draft, VersionedTables

log = logging.getLogger(__name__)


def merge_duplicate_papers(store: Store, settings: ImportSettings) -> DataFrame:
    """Merge each duplicate group and its links into the most-cited paper, and return the links.

    If an author is linked to several papers in a group, the link to the surviving paper takes
    precedence, followed by the link with the lowest paper id.
    """
    with store.draft() as draft:
        groups = duplicates.find_duplicate_groups(
            draft.read(PAPERS.name), settings.doi_prefix
        )
        link_order = [F.expr("paper_id != kept_id"), F.col("paper_id")]
        return _merge_duplicate_groups(
            draft, PAPERS, groups.select("paper_id", "kept_id"), link_order
        )


def merge_split_authors(store: Store) -> DataFrame:
    """Merge each ORCID's profiles and links into its most prolific profile, and return the links.

    If several of an author's profiles are on one paper, the first link in author order is kept.
    """
    with store.draft() as draft:
        profiles = duplicates.find_duplicate_authors(load_corpus(draft), exact=True)
        id_mapping = profiles.selectExpr("author_id", "main_id AS kept_id")
        return _merge_duplicate_groups(
            draft, AUTHORS, id_mapping, repairs.author_sequence_order()
        )


def merge_journal_spellings(store: VersionedTables) -> DataFrame:
    """Apply each journal's canonical name, and return every paper's new and previous journal name.

    Only partitions that contain an updated paper are rewritten, and no other column changes.
    """
    with store.draft() as draft:
        outcomes = materialize(
            duplicates.canonical_journal_names(draft.read(PAPERS.name))
        )
        renamed = outcomes.filter("renamed").selectExpr(
            "paper_id", "journal_name AS usual_name"
        )

        def apply_canonical_names(papers: DataFrame) -> DataFrame:
            joined = papers.join(broadcast_if_small(renamed), "paper_id", "left")
            name = F.coalesce("usual_name", "journal_name")
            return joined.withColumn("journal_name", name).select(papers.columns)

        draft.rewrite(PAPERS.name, renamed.select(*PAPERS.key), apply_canonical_names)
        draft.publish()
    written = draft.read(PAPERS.name).select("paper_id", "journal_name")
    return written.join(outcomes.drop("journal_name"), "paper_id")


def repair_store(store: Store, settings: Settings) -> tuple[DataFrame, QualityReport]:
    """Repair the store, rerun the quality checks, and return per-paper outcomes and the report.

    Orphaned links move to the removed links table. The report is published in a store subfolder.
    """
    with store.draft() as draft:
        result = repairs.repair(load_corpus(draft), settings.imports)
        apply_edits(draft, result.links, result.papers)
        append_to_log(
            draft,
            REMOVED_LINKS,
            result.links.removed,
            [*PAPER_AUTHORS.key, "created_at"],
        )
        draft.publish()
    reports = VersionedTables(store.spark, f"{store.location}/repair_reports")
    report = run_checks(load_corpus(draft), reports, settings.quality)
    if not report.passed:
        log.warning("some checks still fail after the repair; see %s", reports.location)
    return result.outcomes, report


def _merge_duplicate_groups(
    draft: Draft, table: Table, id_mapping: DataFrame, link_order: Sequence[Column]
) -> DataFrame:
    """Merge each group of duplicate papers or authors into its ``kept_id`` and publish the draft.

    Returns every written link with its original id and its author's metrics.
    """
    (key,), link_key, id_mapping = (
        table.key,
        list(PAPER_AUTHORS.key),
        materialize(id_mapping),
    )
    links = _read_link_partitions(draft, id_mapping.select(key))
    dropped = id_mapping.filter(f"{key} != kept_id")
    merged = materialize(repairs.merged_links(links, id_mapping, key, link_order))
    removed_keys = materialize(links.join(dropped, key, "left_semi").select(link_key))
    remapped_links = merged.filter(f"from_id != {key}")
    apply_edits(
        draft,
        TableEdit(PAPER_AUTHORS, removed_keys, remapped_links),
        TableEdit(table, removed=dropped),
    )
    merge_log = dropped.selectExpr(
        f"'{table.name}' AS table_name", f"{key} AS former_id", "kept_id"
    )
    append_to_log(draft, MERGED_IDS, merge_log, merge_log.columns)
    draft.publish()

    updated_corpus = load_corpus(draft)
    metrics = updated_corpus.authors.select(
        "author_id", "total_papers", "total_citations", "h_index"
    )
    return (
        updated_corpus.paper_authors.join(
            merged.select(*link_key, "from_id", "links_merged"), link_key, "left"
        )
        .withColumn(f"from_{key}", F.coalesce("from_id", key))
        .fillna(1, ["links_merged"])
        .drop("from_id")
        .join(metrics, "author_id", "left")
    )


def _read_link_partitions(draft: Draft, ids: DataFrame) -> DataFrame:
    """Read the partitions that contain the links for the given paper or author ids."""
    if ids.columns == list(PAPERS.key):
        return draft.read(PAPER_AUTHORS.name, ids)
    if AUTHOR_PAPERS.name not in draft.tables:
        return draft.read(PAPER_AUTHORS.name)
    author_papers = draft.read(AUTHOR_PAPERS.name, ids).join(
        ids, "author_id", "left_semi"
    )
    return draft.read(PAPER_AUTHORS.name, author_papers.select("paper_id"))
