"""Store maintenance jobs: citation refresh, deletions, constraints and author metrics."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.operators import constraints
from citeloom.operators.citations import (
    REFRESH_POLICY,
    compute_citation_changes,
    rejected_updates,
)
from citeloom.operators.edits import TableEdit
from citeloom.operators.merge import INSERTED, MergePolicy, merged_table, with_action
from citeloom.operators.metric_updates import (
    apply_metric_deltas,
    link_deltas_between,
    compute_link_deltas,
    finalize_author_metrics,
)
from citeloom.operators.metrics import has_metrics, recompute_author_metrics
from citeloom.operators.removal import Deletion
from citeloom.operators.upserts import AUTHOR_POLICY
from citeloom.schemas import (
    AUTHOR_PAPERS,
    AUTHORS,
    PAPER_AUTHORS,
    PAPERS,
    STORED_TABLES,
    Table,
)
from citeloom.session import run_concurrently
from citeloom.sources.scratch import materialize
from citeloom.sources.store import (
    REJECTED_UPDATES,
    Store,
    append_to_log,
    load_corpus,
    overwrite_tables,
)
from citeloom.sources.tables import empty_table
from citeloom.sources.versioned import Draft, VersionedTables

log = logging.getLogger(__name__)


def write_changes(draft: Draft, changes: DataFrame, policy: MergePolicy) -> None:
    """Merge changes into the affected partitions, leaving all other partitions untouched."""
    draft.rewrite(
        policy.table.name,
        changes.select(*policy.table.key),
        lambda existing: merged_table(existing, changes, policy).drop("action"),
    )


def write_authors(draft: Draft, papers_before: DataFrame, changes: Corpus) -> None:
    """Write the authors with up-to-date metrics. The draft's papers and links must be final."""
    if not _has_author_metrics(draft):
        _recompute_author_metrics(
            draft,
            merged_table(draft.read(AUTHORS.name), changes.authors, AUTHOR_POLICY),
        )
        return
    new_links = changes.paper_authors.filter(F.col("action") == INSERTED)
    policy = replace(AUTHOR_POLICY, table=AUTHORS)
    update_profiles = partial(merged_table, changes=changes.authors, policy=policy)
    _update_metrics_incrementally(
        draft, papers_before, changes.papers, new_links, update_profiles
    )


def overwrite_corpus(draft: Draft, corpus: Corpus) -> None:
    """Overwrite the tables and recompute author metrics. If papers is None, keep the stored ones."""
    tables = [(PAPER_AUTHORS, corpus.paper_authors)]
    if corpus.papers is not None or PAPERS.name not in draft.tables:
        tables.append(
            (
                PAPERS,
                draft.read(PAPERS.name) if corpus.papers is None else corpus.papers,
            )
        )
    overwrite_tables(draft, *tables)
    _recompute_author_metrics(draft, corpus.authors)


def apply_edits(draft: Draft, link_edit: TableEdit, *other_edits: TableEdit) -> None:
    """Apply a link edit and any paper or author edits, keeping the author metrics exact.

    In a deployed store, only the partitions of the edited keys and of authors whose metrics may
    change are rewritten. Any other store is rewritten in full and becomes a deployed store.
    """
    if AUTHOR_PAPERS.name in draft.tables:
        _apply_edits_incrementally(draft, link_edit, *other_edits)
    else:
        edited = {
            e.table.name: e.applied(draft.read(e.table.name))
            for e in (link_edit, *other_edits)
        }
        overwrite_corpus(
            draft, load_corpus(draft)._replace(**{PAPERS.name: None, **edited})
        )


def refresh_citations(updates: DataFrame, store: VersionedTables) -> DataFrame:
    """Apply a feed of citation counts and return the written papers with each row's merge action.

    Updates that cannot be applied are logged as rejected. Any stored author metrics are refreshed.
    """
    with store.draft() as draft:
        papers_before = draft.read(PAPERS.name, updates.select(*PAPERS.key))
        changes = materialize(compute_citation_changes(papers_before, updates))
        rejected = rejected_updates(updates, changes)
        run_concurrently(
            store.spark,
            lambda: write_changes(draft, changes, REFRESH_POLICY),
            lambda: append_to_log(
                draft, REJECTED_UPDATES, rejected, ["update_id", "reason"]
            ),
        )
        if _has_author_metrics(draft):
            _update_metrics_incrementally(
                draft, papers_before, changes, empty_table(store.spark, PAPER_AUTHORS)
            )
        draft.publish()
    log.info(
        "citations refreshed; rejected reports are in the table %s", REJECTED_UPDATES
    )
    return with_action(draft.read(PAPERS.name), changes, PAPERS)


def cascade_delete(requests: DataFrame, store: Store) -> DataFrame:
    """Delete papers, authors and their links; return kept and removed link counts for the rest.

    In a deployed store, only partitions with deleted rows or changed author metrics are rewritten.
    """
    with store.draft() as draft:
        deletion = Deletion(draft, requests)
        if AUTHOR_PAPERS.name in draft.tables:
            _apply_edits_incrementally(
                draft,
                TableEdit(PAPER_AUTHORS, removed=materialize(deletion.lost_links())),
                TableEdit(PAPERS, removed=deletion.paper_ids),
                TableEdit(AUTHORS, removed=deletion.author_ids),
            )
        else:
            overwrite_corpus(draft, deletion.remaining())
        draft.publish()
    return deletion.link_balance()


def enforce_constraints(corpus: Corpus, output: VersionedTables) -> DataFrame:
    """Write valid rows, quarantine invalid rows in ``rejected_<table>``, and return the violations.

    Author metrics are recomputed if present, since rejected papers and links no longer count.
    """
    checked = constraints.check_constraints(corpus)
    valid = Corpus(*map(constraints.valid_rows, checked))
    if has_metrics(valid.authors):
        valid = valid._replace(authors=recompute_author_metrics(valid))
    rejected = {
        f"rejected_{name}": constraints.rejected_rows(df)
        for name, df in checked.by_name().items()
    }
    with output.draft() as draft:
        draft.replace_all({**valid.by_name(), **rejected})
        draft.tables.pop(AUTHOR_PAPERS.name, None)
        draft.publish()
    violations = (
        constraints.list_violations(draft.read(f"rejected_{table.name}"), table)
        for table in STORED_TABLES
    )
    return reduce(DataFrame.union, violations)


def _has_author_metrics(draft: Draft) -> bool:
    return AUTHORS.name in draft.tables and has_metrics(draft.read(AUTHORS.name))


def _recompute_author_metrics(draft: Draft, profiles: DataFrame) -> None:
    """Overwrite all authors with recomputed metrics and rebuild the author-to-papers index."""
    corpus = load_corpus(draft)._replace(authors=profiles)
    index = corpus.paper_authors.select(*AUTHOR_PAPERS.key)
    overwrite_tables(
        draft, (AUTHORS, recompute_author_metrics(corpus)), (AUTHOR_PAPERS, index)
    )


def _update_author_papers_index(draft: Draft, new_links: DataFrame) -> None:
    if AUTHOR_PAPERS.name in draft.tables:
        keys = new_links.select(*AUTHOR_PAPERS.key)
        draft.rewrite(AUTHOR_PAPERS.name, keys, keys.union)
    else:
        links = draft.read(PAPER_AUTHORS.name)
        overwrite_tables(draft, (AUTHOR_PAPERS, links.select(*AUTHOR_PAPERS.key)))


def _update_metrics_incrementally(
    draft: Draft,
    papers_before: DataFrame,
    changed_papers: DataFrame,
    new_links: DataFrame,
    update_profiles: Callable[[DataFrame], DataFrame] = lambda profiles: profiles,
) -> None:
    """Update the authors of the changed papers, reading only the required partitions of each table."""
    changed_keys = changed_papers.select(*PAPERS.key)

    def compute_deltas() -> DataFrame:
        papers, links = (
            draft.read(table.name, changed_keys) for table in (PAPERS, PAPER_AUTHORS)
        )
        return compute_link_deltas(
            Corpus(papers, None, links), papers_before, changed_keys, new_links
        )

    deltas, _ = run_concurrently(
        draft.spark,
        compute_deltas,
        partial(_update_author_papers_index, draft, new_links),
    )
    _apply_metric_deltas(
        draft,
        update_profiles(draft.read(AUTHORS.name, deltas.select("author_id"))),
        deltas,
    )


def _apply_edits_incrementally(
    draft: Draft, link_edit: TableEdit, *other_edits: TableEdit
) -> None:
    paper_keyed_edits = (
        edit for edit in (link_edit, *other_edits) if "paper_id" in edit.table.key
    )
    edited_ids = reduce(
        DataFrame.union, (edit.keys().select("paper_id") for edit in paper_keyed_edits)
    )
    paper_ids = materialize(edited_ids.distinct())

    def read_affected_partitions() -> Corpus:
        papers, links = (
            draft.read(table.name, paper_ids) for table in (PAPERS, PAPER_AUTHORS)
        )
        return Corpus(papers, None, links)

    before = read_affected_partitions()
    edits = (link_edit, replace(link_edit, table=AUTHOR_PAPERS), *other_edits)
    rewrites = (
        partial(draft.rewrite, e.table.name, e.keys(), e.applied) for e in edits
    )
    run_concurrently(draft.spark, *rewrites)
    deltas = link_deltas_between(before, read_affected_partitions(), paper_ids)
    _apply_metric_deltas(
        draft, draft.read(AUTHORS.name, deltas.select("author_id")), deltas
    )


def _apply_metric_deltas(draft: Draft, authors: DataFrame, deltas: DataFrame) -> None:
    provisional = apply_metric_deltas(authors, deltas)
    recompute_ids = provisional.filter("in_doubt").select("author_id")
    links = materialize(
        draft.read(AUTHOR_PAPERS.name, recompute_ids).join(
            recompute_ids, "author_id", "left_semi"
        )
    )
    finalized = finalize_author_metrics(
        provisional, links, draft.read(PAPERS.name, links.select("paper_id"))
    )
    draft.upsert(AUTHORS.name, materialize(finalized), AUTHORS.key)
