"""Clean a record's authorships and derive author rows, paper-author links and summary columns.

All transformations are row-level and require no shuffle. The column builders depend on the
columns added by ``with_valid_authorships``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import filter_non_empty, length_or_zero, null_if_empty
from citeloom.functions.identifiers import bare_id, strip_orcid_url, last_segment
from citeloom.settings import ImportSettings

FIRST = "first"
UNKNOWN_AUTHOR = "Unknown Author"


def with_valid_authorships(works: DataFrame) -> DataFrame:
    """Add ``team``: the authorships that have an author id, numbered from 1.

    Also adds ``team_by_author``, the same array sorted by author id, and ``lost_authors``, which
    is true if any authorship was dropped.
    """

    def build_member(authorship: Column, index: Column) -> Column:
        return F.struct(
            last_segment(authorship["author"]["id"]).alias("author_id"),
            (index + 1).alias("sequence"),
            authorship.alias("entry"),
        )

    valid_authorships = F.filter(
        "authorships", lambda entry: last_segment(entry["author"]["id"]) != ""
    )
    return works.withColumn(
        "team", F.transform(valid_authorships, build_member)
    ).withColumns(
        {
            "team_by_author": F.sort_array("team"),
            "lost_authors": length_or_zero("team") < length_or_zero("authorships"),
        }
    )


def author_summary_columns() -> list[Column]:
    """Return a paper's author count, lead author, institution and country columns.

    The author count and first author use only valid authorships. The other columns use the raw
    array, because an author without an id still has a name and an affiliation.
    """
    first_author = F.coalesce(
        _flagged_first_author(), F.when(F.col("lost_authors"), F.get("team", 0))
    )
    corresponding = F.get(
        F.filter("authorships", lambda entry: entry["is_corresponding"]), 0
    )
    institutions = filter_non_empty(
        _flatten_non_null("authorships.institutions")["display_name"]
    )
    countries = filter_non_empty(_flatten_non_null("authorships.countries"))
    return [
        length_or_zero("team").alias("author_count"),
        _author_name(first_author["entry"]).alias("first_author_name"),
        _author_name(corresponding).alias("corresponding_author_name"),
        length_or_zero(F.array_distinct(institutions)).alias("institution_count"),
        length_or_zero(F.array_distinct(countries)).alias("country_count"),
        F.get(institutions, 0).alias("first_institution"),
        F.get(countries, 0).alias("first_country"),
    ]


def author_rows(settings: ImportSettings) -> Column:
    """Build an array of author rows, deduplicated by author id, keeping the last occurrence."""

    def build_author_row(member: Column) -> Column:
        entry = member["entry"]
        return F.struct(
            member["author_id"].alias("author_id"),
            F.coalesce(_author_name(entry), F.lit(UNKNOWN_AUTHOR)).alias(
                "display_name"
            ),
            strip_orcid_url(entry["author"]["orcid"], settings.orcid_prefix).alias(
                "orcid"
            ),
            F.get(entry["institutions"], 0)["display_name"].alias(
                "primary_institution"
            ),
            F.get(entry["countries"], 0).alias("primary_country"),
        )

    return F.transform(
        _deduplicate_authors(F.reverse("team_by_author")), build_author_row
    )


def link_rows() -> Column:
    """Build an array of paper-author links, keeping the first occurrence of each author.

    If authorships were dropped and no remaining one is flagged as first author, the first
    remaining author is promoted, provided they have a name.
    """

    def build_link_row(member: Column) -> Column:
        entry = member["entry"]
        sequence = member["sequence"]
        institutions = entry["institutions"]
        promote_to_first = (
            (sequence == 1)
            & F.col("lost_authors")
            & (_author_name(entry) != "")
            & _flagged_first_author().isNull()
        )
        institution_ids = F.transform(
            filter_non_empty(institutions["id"]), last_segment
        )
        return F.struct(
            member["author_id"].alias("author_id"),
            F.when(promote_to_first, FIRST)
            .otherwise(entry["author_position"])
            .alias("author_position"),
            sequence.alias("author_sequence"),
            entry["is_corresponding"].eqNullSafe(True).alias("is_corresponding"),
            null_if_empty(filter_non_empty(institutions["display_name"])).alias(
                "institution_names"
            ),
            null_if_empty(institution_ids).alias("institution_ids"),
            null_if_empty(entry["countries"]).alias("countries"),
            null_if_empty(entry["raw_affiliation_strings"]).alias(
                "raw_affiliation_strings"
            ),
        )

    return F.transform(_deduplicate_authors(F.col("team_by_author")), build_link_row)


def summarize_authors(works: DataFrame) -> DataFrame:
    """Return ``ord`` and the author summary columns for each record."""
    return with_valid_authorships(works).select("ord", *author_summary_columns())


def extract_authors(works: DataFrame, settings: ImportSettings) -> DataFrame:
    """Return one author row per record and author."""
    return with_valid_authorships(works).select("ord", F.inline(author_rows(settings)))


def extract_links(works: DataFrame) -> DataFrame:
    """Return one paper-author link per record and author."""
    return with_valid_authorships(works).select(
        "ord", bare_id("id").alias("paper_id"), F.inline(link_rows())
    )


def _deduplicate_authors(members: Column) -> Column:
    """Keep the first element for each author. The array must be sorted by author id."""
    prev_ids = F.array_prepend(members["author_id"], "")
    first_occurrences = F.zip_with(
        members,
        prev_ids,
        lambda member, prev_id: F.when(member["author_id"] != prev_id, member),
    )
    return F.array_compact(first_occurrences)


def _flagged_first_author() -> Column:
    return F.get(
        F.filter("team", lambda member: member["entry"]["author_position"] == FIRST), 0
    )


def _flatten_non_null(column: str) -> Column:
    return F.flatten(F.array_compact(column))


def _author_name(authorship: Column) -> Column:
    return authorship["author"]["display_name"]
