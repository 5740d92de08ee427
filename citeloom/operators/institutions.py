"""Derive the institutions table from the affiliation arrays on paper-author links."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.functions.arrays import filter_non_empty
from citeloom.schemas import PAPER_AUTHORS

MENTION = ("institution_id", "names", "countries")
BALLOT = ("institution_id", "subject", "value")

_LINK = ("paper_id", "author_id", "author_position")


def affiliations(links: DataFrame) -> DataFrame:
    """Return one row per link and ``institution_id``, without a shuffle."""
    return links.select(*_LINK, F.explode(_ids()).alias("institution_id"))


def link_countries(links: DataFrame) -> DataFrame:
    """Return one row per link and ``country`` (not normalized), without a shuffle."""
    return links.select(
        *_LINK,
        F.explode(F.array_distinct(filter_non_empty("countries"))).alias("country"),
    )


def look_up_links(
    institution_index: DataFrame,
    country_index: DataFrame,
    countries: Sequence[str] = (),
    institution_ids: Sequence[str] = (),
) -> DataFrame:
    """Compute ``profiles.affiliation_lookup`` from ``affiliations`` and ``link_countries``.

    Unlike filters on array elements, filters on these tables can be pushed down to the scan.
    """

    def filter_index(index: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
        return index.filter(F.col(column).isin(*values)).select(
            *_LINK, F.lit(column).alias("by")
        )

    country_matches = filter_index(country_index, "country", countries)
    return (
        country_matches.union(
            filter_index(institution_index, "institution_id", institution_ids)
        )
        .groupBy(*_LINK)
        .agg(
            F.bool_or(F.col("by") == "country").alias("by_country"),
            F.bool_or(F.col("by") == "institution_id").alias("by_institution"),
        )
    )


def institutions(links: DataFrame) -> DataFrame:
    """Return each institution with its most frequent name and country, and its link count.

    A link contributes names only if its id and name arrays have the same length, and a country
    only if it has exactly one. Ties resolve to the smallest value.
    """
    return resolve_institutions_by_vote(
        ballots(mentions(links)).groupBy(*BALLOT).agg(F.count("*").alias("votes"))
    )


def mentions(links: DataFrame) -> DataFrame:
    """Return one row per link and ``institution_id`` with candidate ``names`` and ``countries``."""
    ids = F.col("institution_ids")
    names = F.col("institution_names")
    countries = F.array_distinct(
        F.transform(filter_non_empty(F.col("countries")), lambda c: F.upper(c))
    )
    matching_names = F.filter(
        names, lambda _, i: F.get(ids, i) == F.col("institution_id")
    )
    exploded = links.select(
        *PAPER_AUTHORS.key,
        ids,
        F.when(F.size(ids) == F.size(names), names).alias("institution_names"),
        F.when(F.size(countries) == 1, countries).alias("countries"),
        F.explode(_ids()).alias("institution_id"),
    )
    distinct_names = F.array_distinct(filter_non_empty(matching_names)).alias("names")
    return exploded.select(
        *PAPER_AUTHORS.key, "institution_id", distinct_names, "countries"
    )


def ballots(mentioned: DataFrame, *kept: str) -> DataFrame:
    """Explode each mention into vote rows: one for the link, and one per name and country.

    ``kept`` lists passthrough columns, such as a duplicate mention count, to copy to each row.
    """
    values_by_attribute = F.expr(
        "map('link', array(''), 'name', names, 'country', countries)"
    )
    attributes = F.explode(values_by_attribute).alias("subject", "values")
    exploded = mentioned.select("institution_id", *kept, attributes)
    return exploded.withColumn("value", F.explode("values")).select(*BALLOT, *kept)


def resolve_institutions_by_vote(votes: DataFrame) -> DataFrame:
    """Build the ``institutions`` rows from the number of ``votes`` for each candidate value."""

    def pick_most_frequent(attribute: str) -> Column:
        sort_key = F.struct((-F.col("votes")).alias("behind"), "value")
        return F.min(F.when(F.col("subject") == attribute, sort_key))

    return votes.groupBy("institution_id").agg(
        pick_most_frequent("name")["value"].alias("display_name"),
        pick_most_frequent("country")["value"].alias("country"),
        F.zeroifnull(-pick_most_frequent("name")["behind"]).alias("name_links"),
        (-pick_most_frequent("link")["behind"]).alias("affiliation_count"),
    )


def _ids() -> Column:
    return F.array_distinct(filter_non_empty(F.col("institution_ids")))
