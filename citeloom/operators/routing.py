"""Clean and validate raw records, assigning each one outcome. A bad record never fails its batch.

A record is identified by its batch (``fetched_at`` and, for file sources, ``file_name``) and by
its position ``ord``. Records are applied in that order.
"""

import operator
from collections.abc import Collection
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.identifiers import doi_key
from citeloom.operators import authorships, flatten
from citeloom.operators.constraints import (
    VIOLATIONS_COLUMN,
    violated_rule_names,
    row_violation_conditions,
)
from citeloom.operators.skew import with_group_totals
from citeloom.schemas import AUTHORS, PAPER_AUTHORS, PAPERS, WORK, Table
from citeloom.settings import ImportSettings
from citeloom.sources.scratch import is_broadcastable, materialize

BATCH_KEY = ("fetched_at", "file_name")
RECORD_KEY = (*BATCH_KEY, "ord")

ACCEPTED = "accepted"
DUPLICATE_DOI = "duplicate_doi"
MISSING_ID = "missing_id"
MISSING_TITLE = "missing_title"
NO_VALID_AUTHORS = "no_valid_authors"
CONSTRAINT_VIOLATION = "constraint_violation"
FAILURES = (MISSING_ID, MISSING_TITLE, NO_VALID_AUTHORS, CONSTRAINT_VIOLATION)
OUTCOMES = (ACCEPTED, DUPLICATE_DOI, *FAILURES)


def prepare_records(records: DataFrame, settings: ImportSettings) -> DataFrame:
    """Flatten and validate each record independently, in a single narrow stage.

    Each row holds the paper's columns, its ``authors`` and ``links`` as arrays, and the rejection
    reason, if any, in ``fault``. An invalid record keeps its JSON in ``record`` so that it can be
    fixed and resubmitted. Columns outside the work schema pass through.
    """
    if "file_name" not in records.columns:
        records = records.withColumn("file_name", F.lit(""))
    flattened = authorships.with_valid_authorships(records).select(
        *(name for name in records.columns if name not in WORK),
        *flatten.paper_columns(settings),
        *flatten.subject_columns(),
        *authorships.author_summary_columns(),
        "lost_authors",
        authorships.author_rows(settings).alias("authors"),
        authorships.link_rows().alias("links"),
        F.struct(*WORK).alias("record"),
    )
    invalid_dates = (
        F.isnotnull(f"record.{name}") & F.isnull(name) for name in flatten.DATE_FIELDS
    )
    rules = {
        **row_violation_conditions(PAPERS, flattened.columns),
        "readable_date": reduce(operator.or_, invalid_dates),
        "valid_authors": _any_row_violates(flattened, "authors", AUTHORS),
        "valid_links": _any_row_violates(flattened, "links", PAPER_AUTHORS),
    }
    rejection_reason = (
        F.when(F.isnull("paper_id"), MISSING_ID)
        .when(F.isnull("title"), MISSING_TITLE)
        .when(F.col("author_count") == 0, NO_VALID_AUTHORS)
        .when(F.size(VIOLATIONS_COLUMN) > 0, CONSTRAINT_VIOLATION)
    )
    return (
        flattened.withColumn(VIOLATIONS_COLUMN, violated_rule_names(rules))
        .withColumn("fault", rejection_reason)
        .withColumn("record", F.when(F.isnotnull("fault"), F.to_json("record")))
    )


def find_batch_duplicate_dois(papers: DataFrame, settings: ImportSettings) -> DataFrame:
    """Return the records that repeat a DOI within a batch, with the first occurrence's ``ord``.

    Any record with an id counts as an occurrence, even if it is rejected for another reason.
    Placeholder DOIs create hot keys, so this uses a salted join rather than a window.
    """
    doi_records = papers.filter("paper_id IS NOT NULL AND doi IS NOT NULL").select(
        *RECORD_KEY, doi_key("doi", settings.doi_prefix).alias("doi_key")
    )
    first_ord = F.min("ord").alias("duplicate_of")
    duplicate_groups = with_group_totals(
        doi_records,
        [*BATCH_KEY, "doi_key"],
        "holders",
        first_ord,
        spread_by=["ord"],
        min_size=2,
    )
    return duplicate_groups.filter("ord > duplicate_of").select(
        *RECORD_KEY, "duplicate_of"
    )


def assign_outcomes(prepared: DataFrame, settings: ImportSettings) -> DataFrame:
    """Add ``outcome`` and ``duplicate_of`` to prepared rows, which should be materialized.

    Only key columns are shuffled by DOI; duplicates are joined back on the unique record key. If
    there are too many to broadcast, the result is materialized so consumers share one shuffle.
    """
    duplicates = materialize(find_batch_duplicate_dois(prepared, settings))
    can_broadcast = is_broadcastable(duplicates)
    duplicate_outcome = F.when(F.isnotnull("duplicate_of"), DUPLICATE_DOI)
    routed = (
        prepared.join(
            F.broadcast(duplicates) if can_broadcast else duplicates,
            list(RECORD_KEY),
            "left",
        )
        .withColumn("outcome", F.coalesce(duplicate_outcome, "fault", F.lit(ACCEPTED)))
        .drop("fault")
    )
    return routed if can_broadcast else materialize(routed)


def route_records(
    records: DataFrame, settings: ImportSettings, payload: Collection[str] | None = None
) -> DataFrame:
    """Prepare raw records once and assign their outcomes. The result is cheap to reuse.

    Pass ``payload`` to keep only those prepared columns, plus the ones needed for routing.
    """
    prepared = prepare_records(records, settings)
    if payload is not None:
        required = {
            *RECORD_KEY,
            "paper_id",
            "doi",
            "fault",
            VIOLATIONS_COLUMN,
            "record",
            *payload,
        }
        prepared = prepared.select(
            *(name for name in prepared.columns if name in required)
        )
    return assign_outcomes(materialize(prepared), settings)


def accepted(routed: DataFrame) -> DataFrame:
    """Return the records accepted for storage."""
    return routed.filter(F.col("outcome") == ACCEPTED)


def get_rejected_records(routed: DataFrame) -> DataFrame:
    """Return the records that were skipped or rejected, with the reason."""
    return routed.filter(F.col("outcome") != ACCEPTED).select(
        *RECORD_KEY, "paper_id", "outcome", "duplicate_of", VIOLATIONS_COLUMN, "record"
    )


def rejection_reasons(rejected: DataFrame) -> DataFrame:
    """Count the rows of ``get_rejected_records`` by batch and reason, with the first ``ord``.

    A record that violates several constraints is counted under each of them.
    """
    outcome = F.col("outcome")
    reasons = F.when(outcome == CONSTRAINT_VIOLATION, F.col(VIOLATIONS_COLUMN))
    return (
        rejected.withColumn("reason", F.explode(reasons.otherwise(F.array(outcome))))
        .groupBy(*BATCH_KEY, "reason")
        .agg(F.count("*").alias("records"), F.min("ord").alias("first_ord"))
    )


def _any_row_violates(df: DataFrame, array_col: str, table: Table) -> Column:
    columns = df.schema[array_col].dataType.elementType.names
    return F.exists(
        array_col,
        lambda row: reduce(
            operator.or_,
            row_violation_conditions(table, columns, row.getField).values(),
        ),
    )
