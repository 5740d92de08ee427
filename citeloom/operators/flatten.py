"""Flatten nested work records into paper columns. No transformation here requires a shuffle."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from citeloom.functions.arrays import length_or_zero, null_if_empty
from citeloom.functions.dates import parse_date, parse_timestamp
from citeloom.functions.identifiers import strip_doi_url, bare_id, strip_orcid_url
from citeloom.functions.numbers import score_or_zero
from citeloom.functions.text import null_if_empty_string
from citeloom.schemas import PAPERS
from citeloom.settings import ImportSettings

# Paper columns copied unchanged from the record, mapped to their source field paths.
COPIED_FIELDS = {
    "paper_type": "type",
    "language": "language",
    "journal_name": "primary_location.source.display_name",
    "publisher": "primary_location.source.host_organization_name",
    "journal_issn": "primary_location.source.issn_l",
    "is_core_journal": "primary_location.source.is_core",
    "is_open_access": "open_access.is_oa",
    "oa_status": "open_access.oa_status",
    "landing_page_url": "primary_location.landing_page_url",
    "license": "primary_location.license",
}

# Lowercase substrings that set a paper's AI flag, and the score assigned to flagged papers.
AI_SUBSTRINGS = (
    "artificial intelligence",
    "machine learning",
    "deep learning",
    "neural network",
    "ai",
    "ml",
    "dl",
)
AI_FLAG_THRESHOLD = 0.5

DATE_FIELDS = ("publication_date", "created_date", "updated_date")
TOP_CONCEPTS = 3


def paper_columns(settings: ImportSettings) -> list[Column]:
    """Return a paper's identifier, venue, access, date and count columns.

    A parseable publication date overrides the source year, and counts are capped. ``year_fixed``
    and ``values_capped`` track these corrections to the source values.
    """
    publication_date = parse_date("publication_date")
    source_year = F.col("publication_year")
    caps = {
        "cited_by_count": settings.max_citations,
        "referenced_works_count": settings.max_referenced_works,
    }
    column_exprs = {
        **{name: F.col(path) for name, path in COPIED_FIELDS.items()},
        **{name: F.least(F.zeroifnull(name), F.lit(cap)) for name, cap in caps.items()},
        **{
            name: F.col(name).eqNullSafe(True)
            for name in ("is_retracted", "is_paratext")
        },
        **{name: parse_timestamp(name) for name in ("created_date", "updated_date")},
        "paper_id": bare_id("id"),
        "doi": strip_doi_url(F.col("doi"), settings.doi_prefix),
        "title": F.coalesce(null_if_empty_string("title"), "display_name"),
        "publication_year": F.coalesce(F.year(publication_date), source_year),
        "publication_date": publication_date,
        "pdf_url": F.coalesce(
            null_if_empty_string("primary_location.pdf_url"), "open_access.oa_url"
        ),
        "has_abstract": length_or_zero("abstract_inverted_index") > 0,
    }
    capped_count = sum(
        (F.zeroifnull(name) > cap).cast("int") for name, cap in caps.items()
    )
    return [
        *(
            column_exprs[name].alias(name)
            for name in PAPERS.columns
            if name in column_exprs
        ),
        ((source_year != 0) & (source_year != F.year(publication_date)))
        .eqNullSafe(True)
        .alias("year_fixed"),
        capped_count.alias("values_capped"),
    ]


def key_columns(settings: ImportSettings) -> list[Column]:
    """Return a record's normalized identifiers, for joining raw works to other tables."""
    institutions = F.flatten(F.array_compact("authorships.institutions"))
    id_arrays = {
        "author_ids": F.transform("authorships.author.id", bare_id),
        "orcids": F.transform(
            "authorships.author.orcid",
            lambda orcid: strip_orcid_url(orcid, settings.orcid_prefix),
        ),
        "institution_ids": F.transform(institutions["id"], bare_id),
    }
    return [
        bare_id("id").alias("paper_id"),
        strip_doi_url(F.col("doi"), settings.doi_prefix).alias("doi"),
        *(
            null_if_empty(F.array_compact(ids)).alias(name)
            for name, ids in id_arrays.items()
        ),
    ]


def subject_columns() -> list[Column]:
    """Return the primary topic, top concept, keyword and AI flag columns.

    The flag is a coarse substring match (e.g. "HTML" matches "ml") and is independent of the
    relevance score used when fetching.
    """
    ranked_names = F.sort_array(F.transform("concepts", _concept_sort_key))["name"]
    search_text = F.concat_ws(
        "|", "title", "concepts.display_name", "keywords.display_name"
    )
    has_ai_term = F.lower(search_text).rlike("|".join(AI_SUBSTRINGS))
    score = F.when(has_ai_term, AI_FLAG_THRESHOLD).otherwise(0.0)
    return [
        first_topic().alias("primary_topic"),
        *(
            F.get(ranked_names, i).alias(f"top_concept_{i + 1}")
            for i in range(TOP_CONCEPTS)
        ),
        null_if_empty(F.col("keywords.display_name")).alias("keywords"),
        has_ai_term.alias("has_ai_field"),
        score.cast(PAPERS.types["ai_relevance_score"]).alias("ai_relevance_score"),
    ]


def first_topic() -> Column:
    """Return the display name of a record's first topic."""
    return F.get("topics.display_name", 0)


def _concept_sort_key(concept: Column, place: Column) -> Column:
    return F.struct(
        (-score_or_zero(concept["score"])).alias("rank"),
        place.alias("place"),
        concept["display_name"].alias("name"),
    )
