"""Compute upserts to the three stored tables, and import counters, from routed records."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.operators import routing
from citeloom.operators.merge import INSERTED, MergePolicy, collapse_updates
from citeloom.schemas import AUTHOR_PROFILES, PAPER_AUTHORS, PAPERS
from citeloom.session import run_concurrently

# The latest record always overwrites these paper columns; nulls never overwrite the others.
_OVERWRITTEN_PAPER_COLUMNS = (
    "title",
    "author_count",
    "institution_count",
    "country_count",
    "cited_by_count",
    "referenced_works_count",
    "is_retracted",
    "is_paratext",
    "has_abstract",
    "updated_date",
    "ingested_at",
)
# External impact metrics, which incoming records do not include.
_IMPACT_COLUMNS = ("fwci", "citation_percentile")

PAPER_POLICY = MergePolicy(
    PAPERS,
    overwrite=_OVERWRITTEN_PAPER_COLUMNS,
    fill=[
        c
        for c in PAPERS.columns
        if c not in (*PAPERS.key, *_OVERWRITTEN_PAPER_COLUMNS, *_IMPACT_COLUMNS)
    ],
)
AUTHOR_POLICY = MergePolicy(
    AUTHOR_PROFILES,
    overwrite=["updated_at"],
    fill=["display_name", "orcid", "primary_institution", "primary_country"],
    on_insert=["created_at"],
)
LINK_POLICY = MergePolicy(
    PAPER_AUTHORS,
    overwrite=["author_position", "author_sequence", "is_corresponding", "created_at"],
    fill=[
        "institution_names",
        "institution_ids",
        "countries",
        "raw_affiliation_strings",
    ],
)


def compute_paper_changes(papers: DataFrame, routed: DataFrame) -> DataFrame:
    """Compute the paper upserts from accepted records.

    Audit timestamps use the batch time, not the wall clock, so merging a batch is idempotent.
    """
    updates = routing.accepted(routed).select(
        "*", *_position_and_audit_columns("ingested_at")
    )
    return collapse_updates(papers, updates, PAPER_POLICY)


def compute_author_changes(authors: DataFrame, routed: DataFrame) -> DataFrame:
    """Compute the author profile upserts from accepted records."""
    metadata_columns = _position_and_audit_columns("created_at", "updated_at")
    updates = routing.accepted(routed).select(F.inline("authors"), *metadata_columns)
    return collapse_updates(authors, updates, AUTHOR_POLICY)


def compute_link_changes(links: DataFrame, routed: DataFrame) -> DataFrame:
    """Compute the paper-author link upserts from accepted records. Links are never deleted."""
    updates = routing.accepted(routed).select(
        "paper_id", F.inline("links"), *_position_and_audit_columns("created_at")
    )
    return collapse_updates(links, updates, LINK_POLICY)


def compute_all_changes(stored: Corpus, routed: DataFrame) -> Corpus:
    """Compute the upserts for all three tables concurrently."""
    changes = run_concurrently(
        routed.sparkSession,
        lambda: compute_paper_changes(stored.papers, routed),
        lambda: compute_author_changes(stored.authors, routed),
        lambda: compute_link_changes(stored.paper_authors, routed),
    )
    return Corpus(*changes)


def import_counters(routed: DataFrame, changes: Corpus) -> DataFrame:
    """Count accepted, skipped and rejected records, inserts, updates and repairs per batch.

    Writes are counted, not keys: a new author on three records is one insert and two updates.
    """
    outcome = F.col("outcome")

    def if_accepted(value: Column) -> Column:
        return F.when(outcome == routing.ACCEPTED, value.cast("bigint"))

    record_events = routed.select(
        *routing.BATCH_KEY,
        outcome,
        if_accepted(F.size("authors")).alias("team"),
        if_accepted(F.col("year_fixed")).alias("years_fixed"),
        if_accepted(F.col("values_capped")).alias("values_capped"),
        if_accepted(F.col("lost_authors")).alias("author_lists_fixed"),
    )
    changes_by_kind = {
        "papers": changes.papers,
        "authors": changes.authors,
        "links": changes.paper_authors,
    }
    insert_events = (
        df.filter(F.col("action") == INSERTED).select(
            *(f"first_position.{column}" for column in routing.BATCH_KEY),
            F.lit(kind).alias("kind"),
        )
        for kind, df in changes_by_kind.items()
    )
    events = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        insert_events,
        record_events,
    )

    def sum_column(name: str) -> Column:
        return F.zeroifnull(F.sum(name))

    accepted = F.count_if(outcome == routing.ACCEPTED)
    write_counts = []
    for kind in changes_by_kind:
        inserted = F.count_if(F.col("kind") == kind)
        updated = (accepted if kind == "papers" else sum_column("team")) - inserted
        write_counts += [
            inserted.alias(f"{kind}_inserted"),
            updated.alias(f"{kind}_updated"),
        ]
    return events.groupBy(*routing.BATCH_KEY).agg(
        F.count(outcome).alias("records"),
        accepted.alias("accepted"),
        F.count_if(outcome == routing.DUPLICATE_DOI).alias("duplicate_dois"),
        F.count_if(outcome.isin(*routing.FAILURES)).alias("failed"),
        *write_counts,
        *(
            sum_column(n).alias(n)
            for n in ("years_fixed", "values_capped", "author_lists_fixed")
        ),
    )


def _position_and_audit_columns(*audit_columns: str) -> list[Column]:
    """Return a record's merge-order position and its batch time aliased as each audit column."""
    position = F.struct(*routing.RECORD_KEY).alias("position")
    return [position, *(F.col("fetched_at").alias(name) for name in audit_columns)]
