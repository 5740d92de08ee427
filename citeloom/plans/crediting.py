"""Affiliation job: match links that lack an institution id to institutions by affiliation text."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.learning.affiliations import resolve_affiliations
from citeloom.schemas import PAPER_AUTHORS
from citeloom.sources.versioned import Version, VersionedTables

RESOLVED_LINKS_TABLE = "resolved_links"
MATCHED_AFFILIATIONS_TABLE = "matched_affiliations"
MATCH_QUALITY_TABLE = "match_quality"


def publish_affiliation_matches(
    links: DataFrame, output: VersionedTables, train_before: date
) -> Version:
    """Publish all matches, the matches for links without ids, and match quality on links with ids.

    The tables atomically replace those of the previous run. Stored links are not modified.
    """
    with output.draft() as draft:
        draft.replace(RESOLVED_LINKS_TABLE, resolve_affiliations(links, train_before))
        resolved = draft.read(RESOLVED_LINKS_TABLE)
        institution_id = F.explode("matched_ids").alias("institution_id")
        matches = resolved.filter("size(stored_ids) = 0").select(
            *PAPER_AUTHORS.key, institution_id
        )
        draft.replace_all(
            {
                MATCHED_AFFILIATIONS_TABLE: matches,
                MATCH_QUALITY_TABLE: _evaluate_match_quality(resolved),
            }
        )
        draft.publish()
    return draft


def _evaluate_match_quality(resolved: DataFrame) -> DataFrame:
    true_positives = F.sum(F.size(F.array_intersect("stored_ids", "matched_ids")))
    return resolved.filter("size(stored_ids) > 0").agg(
        F.count("*").alias("held_out_links"),
        F.try_divide(true_positives, F.sum(F.size("matched_ids"))).alias("precision"),
        F.try_divide(true_positives, F.sum(F.size("stored_ids"))).alias("recall"),
    )
