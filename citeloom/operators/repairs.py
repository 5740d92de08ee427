"""Repair stored rows by merging duplicates and backfilling the import's cleaning rules."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.operators.authorships import FIRST
from citeloom.operators.edits import TableEdit
from citeloom.schemas import PAPER_AUTHORS, PAPERS
from citeloom.settings import ImportSettings
from citeloom.sources.scratch import materialize

_LINK_KEY = list(PAPER_AUTHORS.key)


def author_sequence_order() -> list[Column]:
    """Return the sort keys for a paper's links: ascending sequence (nulls last), then author id."""
    return [F.isnull("author_sequence"), F.col("author_sequence"), F.col("author_id")]


def merged_links(
    links: DataFrame, id_mapping: DataFrame, key: str, order_by: Sequence[Column]
) -> DataFrame:
    """Remap the links that match ``id_mapping`` from ``key`` to ``kept_id`` and deduplicate them.

    Among duplicates, the entire first row by ``order_by`` is kept. ``from_id`` is its original
    key, and ``links_merged`` is the number of links it represents.
    """
    other_key = next(name for name in _LINK_KEY if name != key)
    preferred_link = F.min_by(F.struct(links.columns), F.struct(*order_by))
    return (
        links.join(id_mapping, key)
        .groupBy("kept_id", other_key)
        .agg(preferred_link.alias("link"), F.count("*").alias("links_merged"))
        .select(
            "link.*", F.col(f"link.{key}").alias("from_id"), "links_merged", "kept_id"
        )
        .withColumn(key, F.col("kept_id"))
        .drop("kept_id")
    )


@dataclass(frozen=True)
class Repair:
    """Edits to ``papers`` and ``links`` that apply the import's cleaning rules to a corpus.

    ``outcomes`` holds each paper's corrected values, ``link_count``, ``promoted_author_id`` and
    ``repaired`` flag. The removed links are the orphans, each with a ``reason``.
    """

    papers: TableEdit
    links: TableEdit
    outcomes: DataFrame


def repair(corpus: Corpus, settings: ImportSettings) -> Repair:
    """Drop orphan links, derive years from dates, cap counts, and recount authors.

    If a paper has a first author name but no first-author link, its earliest link is promoted.
    """
    papers, _, links = corpus
    orphan_links = materialize(_find_orphan_links(corpus))
    valid_links = links.join(orphan_links.select(_LINK_KEY), _LINK_KEY, "left_anti")
    link_stats = valid_links.groupBy("paper_id").agg(
        F.count("*").alias("link_count"),
        F.count_if(F.col("author_position") == FIRST).alias("first_links"),
        F.min_by("author_id", F.struct(author_sequence_order())).alias("earliest"),
    )
    caps = {
        "cited_by_count": settings.max_citations,
        "referenced_works_count": settings.max_referenced_works,
    }
    corrected = {
        "publication_year": F.coalesce(F.year("publication_date"), "publication_year"),
        **{
            name: F.least(F.zeroifnull(name), F.lit(cap)).cast("int")
            for name, cap in caps.items()
        },
        "author_count": F.coalesce(F.col("link_count").cast("int"), "author_count"),
    }
    promoted_id = F.expr(
        "if(first_author_name != '' AND first_links = 0, earliest, NULL)"
    )
    is_changed = F.struct(*corrected) != F.struct(
        *(col.alias(n) for n, col in corrected.items())
    )
    outcomes = materialize(
        papers.join(link_stats, "paper_id", "left").select(
            "paper_id",
            *(value.alias(name) for name, value in corrected.items()),
            F.zeroifnull("link_count").alias("link_count"),
            promoted_id.alias("promoted_author_id"),
            (is_changed | promoted_id.isNotNull()).alias("repaired"),
        )
    )
    # Usually few papers need repair, so the updates can be joined without shuffling the tables.
    updates = materialize(outcomes.filter("repaired"))
    new_papers = papers.drop(*corrected).join(
        updates.select("paper_id", *corrected), "paper_id"
    )
    promotions = updates.selectExpr("paper_id", "promoted_author_id AS author_id")
    new_links = links.join(promotions, _LINK_KEY).withColumn(
        "author_position", F.lit(FIRST)
    )
    return Repair(
        TableEdit(PAPERS, written=materialize(new_papers)),
        TableEdit(PAPER_AUTHORS, orphan_links, materialize(new_links)),
        outcomes,
    )


def _find_orphan_links(corpus: Corpus) -> DataFrame:
    papers, authors, links = corpus
    reason = F.concat_ws(
        ", ",
        F.when(F.isnull("has_paper"), "missing_paper"),
        F.when(F.isnull("has_author"), "missing_author"),
    )
    orphan_keys = materialize(
        links.select(_LINK_KEY)
        .join(
            authors.selectExpr("author_id", "true AS has_author"), "author_id", "left"
        )
        .join(papers.selectExpr("paper_id", "true AS has_paper"), "paper_id", "left")
        .select(*_LINK_KEY, reason.alias("reason"))
        .filter("reason != ''")
    )
    return links.join(orphan_keys, _LINK_KEY)
