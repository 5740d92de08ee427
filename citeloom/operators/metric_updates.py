"""Incrementally update stored author metrics after a small batch of changes.

Prolific authors appear in nearly every batch, so reading all papers of every affected author would
scan much of the store each time. Totals can be updated from the changed papers alone. So can the
h-index and the dates, unless a changed paper determined their values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.numbers import clamp_non_negative, sum_or_zero
from citeloom.operators.metrics import recompute_author_metrics
from citeloom.operators.skew import salted_join
from citeloom.schemas import AUTHOR_METRICS, AUTHORS, PAPER_AUTHORS
from citeloom.sources.scratch import materialize

_LINK_KEY = list(PAPER_AUTHORS.key)


def compute_link_deltas(
    after: Corpus,
    papers_before: DataFrame,
    changed_papers: DataFrame,
    new_links: DataFrame,
) -> DataFrame:
    """Return each link of a changed paper with the paper's ``old`` and ``new`` metrics.

    The input papers and links only need to cover the changed papers. Every row of ``new_links``
    must belong to a changed paper, and has ``gained`` set to 1.
    """
    new = _select_paper_metrics(after.papers, changed_papers, "new")
    papers = new.join(
        _select_paper_metrics(papers_before, changed_papers, "old"), "paper_id", "left"
    )
    return materialize(
        after.paper_authors.select(_LINK_KEY)
        .join(materialize(papers), "paper_id")
        .join(
            new_links.select(*_LINK_KEY, F.lit(True).alias("is_new")), _LINK_KEY, "left"
        )
        .selectExpr(
            *_LINK_KEY,
            "if(is_new, NULL, old) AS old",
            "new",
            "if(is_new, 1, 0) AS gained"
        )
    )


def link_deltas_between(
    before: Corpus, after: Corpus, paper_ids: DataFrame
) -> DataFrame:
    """Compute link deltas for the given papers by diffing two snapshots.

    Deleted links have ``gained`` set to -1. Links present in both snapshots are omitted if the
    paper's citation count and date are unchanged.
    """
    old = _select_paper_metrics(before.papers, paper_ids, "old")
    new = _select_paper_metrics(after.papers, paper_ids, "new")
    papers = materialize(
        paper_ids.join(old, "paper_id", "left").join(new, "paper_id", "left")
    )
    metric_exprs = (
        "if(gained > 0, NULL, old) AS old",
        "if(gained < 0, NULL, new) AS new",
    )
    return materialize(
        before.paper_authors.select(*_LINK_KEY, F.lit(-1).alias("gained"))
        .union(after.paper_authors.select(*_LINK_KEY, F.lit(1)))
        .join(paper_ids, "paper_id", "left_semi")
        .groupBy(_LINK_KEY)
        .agg(F.sum("gained").alias("gained"))
        .join(papers, "paper_id")
        .filter("gained != 0 OR NOT (old <=> new)")
        .selectExpr(*_LINK_KEY, *metric_exprs, "gained")
    )


def apply_metric_deltas(authors: DataFrame, deltas: DataFrame) -> DataFrame:
    """Return the affected authors with deltas applied; ``in_doubt`` flags those to recompute."""
    affected = materialize(
        authors.join(deltas.select("author_id").distinct(), "author_id", "left_semi")
    )
    # A new author has no metrics to adjust, and may have had links before being stored.
    is_new_author = F.isnull("h_index")
    citation_delta = sum_or_zero("new.cited_by_count") - sum_or_zero(
        "old.cited_by_count"
    )
    updated_metrics = (
        salted_join(deltas, affected, ["author_id"], ["paper_id"])
        .groupBy("author_id")
        .agg(
            (F.max("total_papers") + F.sum("gained")).alias("total_papers"),
            (F.max("total_citations") + citation_delta).alias("total_citations"),
            F.max("h_index").alias("h_index"),
            F.min(F.least("first_seen_date", "new.publication_date")).alias(
                "first_seen_date"
            ),
            F.max(F.greatest("last_seen_date", "new.publication_date")).alias(
                "last_seen_date"
            ),
            (F.count_if(is_new_author | _needs_recompute()) > 0).alias("in_doubt"),
        )
    )
    return materialize(
        affected.drop(*AUTHOR_METRICS).join(updated_metrics, "author_id")
    )


def finalize_author_metrics(
    updated_authors: DataFrame, links: DataFrame, papers: DataFrame
) -> DataFrame:
    """Return the updated authors with exact metrics, recomputing those flagged ``in_doubt``.

    ``links`` and ``papers`` must include all rows for the flagged authors.
    """
    linked_papers = papers.join(
        links.select("paper_id").distinct(), "paper_id", "left_semi"
    )
    recomputed = recompute_author_metrics(
        Corpus(linked_papers, updated_authors.filter("in_doubt"), links)
    )
    return (
        updated_authors.filter("NOT in_doubt")
        .select(*AUTHORS.columns)
        .union(recomputed)
    )


def _select_paper_metrics(
    papers: DataFrame, paper_ids: DataFrame, alias: str
) -> DataFrame:
    metrics = F.struct("cited_by_count", "publication_date").alias(alias)
    return papers.join(paper_ids, "paper_id", "left_semi").select("paper_id", metrics)


def _needs_recompute() -> Column:
    """Check if a paper's citations crossed the h-index, or a first or last paper's date changed."""
    h_index = F.col("h_index")
    old_date = F.col("old.publication_date")
    old = clamp_non_negative("old.cited_by_count")
    new = clamp_non_negative("new.cited_by_count")
    rises_above = (old <= h_index) & (h_index < new)
    falls_below = (new < h_index) & (h_index <= old)
    was_boundary_date = old_date.isin(F.col("first_seen_date"), F.col("last_seen_date"))
    date_changed = ~old_date.eqNullSafe(F.col("new.publication_date"))
    return rises_above | falls_below | (was_boundary_date & date_changed)
