"""Duplicate detection for papers, authors and journals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.functions.identifiers import normalize_doi
from citeloom.functions.text import normalize_alphanumeric, null_if_empty_string, strip
from citeloom.operators.components import connected_components
from citeloom.operators.skew import salted_join, with_group_totals
from citeloom.settings import ImportSettings
from citeloom.sources.scratch import materialize

# Placeholders that sources use until a real DOI is assigned.
PLACEHOLDER_DOIS = ("10.0000/pending",)


def papers_with_duplicate_doi(papers: DataFrame) -> DataFrame:
    """Return each paper whose DOI exactly matches another's, with that DOI's ``paper_count``."""
    paper_dois = papers.select("paper_id", "doi", "title")
    duplicates = with_group_totals(
        paper_dois, ["doi"], "paper_count", spread_by=["paper_id"], min_size=2
    )
    return duplicates.select(*paper_dois.columns, "paper_count")


def find_duplicate_dois(papers: DataFrame) -> DataFrame:
    """Return one row per duplicate DOI, with its paper ids and titles concatenated in id order.

    DOIs are counted first, so titles are aggregated only for duplicates. Each row is built in one
    task and must fit within Spark's 2 GB limit; ``papers_with_duplicate_doi`` has no such limit.
    """
    counts = papers.groupBy("doi").agg(F.count("*").alias("paper_count"))
    return (
        papers.join(counts.filter("paper_count > 1"), "doi")
        .groupBy("doi", "paper_count")
        .agg(
            F.expr("listagg(paper_id, ', ') WITHIN GROUP (ORDER BY paper_id)").alias(
                "paper_ids"
            ),
            F.expr("listagg(title, ' | ') WITHIN GROUP (ORDER BY paper_id)").alias(
                "titles"
            ),
        )
    )


def find_duplicate_groups(
    papers: DataFrame,
    doi_prefix: str = ImportSettings.doi_prefix,
    placeholders: Sequence[str] = PLACEHOLDER_DOIS,
) -> DataFrame:
    """Group papers that match transitively on DOI, or on title and first author.

    The most-cited paper in a group is flagged ``is_kept`` and is the ``kept_id`` of all its
    members. Papers are grouped by match key, with no pairwise comparisons.
    """
    doi = normalize_doi("doi", doi_prefix)
    # Normalized titles never contain "|", so DOI keys and title-author keys cannot collide.
    match_keys = F.array(
        F.when(~doi.isin(*placeholders), F.concat(F.lit("|"), doi)),
        F.concat(
            null_if_empty_string(normalize_alphanumeric("title")),
            F.lit("|"),
            null_if_empty_string("first_author_name"),
        ),
    )
    paper_keys = papers.select("paper_id", F.explode(match_keys).alias("key")).filter(
        "key IS NOT NULL"
    )
    components = connected_components(materialize(paper_keys), "paper_id", "key")
    members = materialize(
        components.join(papers, "paper_id").select(
            "paper_id", F.col("component_id").alias("group_id"), "cited_by_count"
        )
    )
    citations = F.col("cited_by_count").cast("bigint")
    canonical_id = F.min_by(
        "paper_id", F.struct(citations.isNull(), -citations, "paper_id")
    )
    return with_group_totals(
        members,
        ["group_id"],
        "group_size",
        canonical_id.alias("kept_id"),
        spread_by=["paper_id"],
    ).selectExpr(
        "paper_id", "group_id", "group_size", "paper_id = kept_id AS is_kept", "kept_id"
    )


def find_duplicate_authors(corpus: Corpus, exact: bool = False) -> DataFrame:
    """Find author profiles that share an ORCID and so split one person's papers and citations.

    ``main_id`` is the profile with the most papers, with ties broken by smallest id. ORCID
    matching ignores case and surrounding whitespace unless ``exact`` is set.
    """
    orcid = F.col("orcid") if exact else F.upper(strip("orcid"))
    paper_counts = corpus.paper_authors.groupBy("author_id").agg(
        F.count("*").alias("papers")
    )
    profiles = materialize(
        corpus.authors.select("author_id", "display_name", orcid.alias("orcid"))
        .filter("trim(orcid) != ''")
        .join(paper_counts, "author_id", "left")
        .fillna(0)
    )
    canonical_id = F.min_by("author_id", F.struct(-F.col("papers"), "author_id")).alias(
        "main_id"
    )
    return with_group_totals(
        profiles,
        ["orcid"],
        "profiles",
        canonical_id,
        spread_by=["author_id"],
        min_size=2,
    )


def find_journal_name_variants(papers: DataFrame, min_spellings: int = 2) -> DataFrame:
    """Find journal names that differ only in case or whitespace.

    Reports match names exactly, so variants appear as separate journals. ``usual_name`` is the
    variant with the most papers, with ties broken by ascending name. ``journal_papers`` is the
    paper count across all variants.
    """
    name_col = "journal_name"
    normalized_name = F.regexp_replace(F.lower(strip(name_col)), r"(?U)\s+", " ")
    variants = materialize(
        papers.groupBy(name_col)
        .agg(F.count("*").alias("papers"))
        .withColumn("journal", null_if_empty_string(normalized_name))
    )
    canonical_name = F.min_by(name_col, F.struct(-F.col("papers"), name_col)).alias(
        "usual_name"
    )
    aggregates = (canonical_name, F.sum("papers").alias("journal_papers"))
    return with_group_totals(
        variants,
        ["journal"],
        "spellings",
        *aggregates,
        spread_by=[name_col],
        min_size=min_spellings
    ).drop("journal")


def canonical_journal_names(papers: DataFrame) -> DataFrame:
    """Return each paper's canonical and original journal names and the journal's paper count.

    Null or whitespace-only names match no journal and are left unchanged.
    """
    variants = materialize(find_journal_name_variants(papers, min_spellings=1))
    paper_journals = papers.select("paper_id", "journal_name")
    return salted_join(
        paper_journals, variants, ["journal_name"], ["paper_id"], how="left"
    ).selectExpr(
        "paper_id",
        "coalesce(usual_name, journal_name) AS journal_name",
        "journal_name AS from_journal_name",
        "(usual_name != journal_name) IS TRUE AS renamed",
        "journal_papers",
        "spellings AS spellings_merged",
    )
