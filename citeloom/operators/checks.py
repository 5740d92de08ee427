"""Data quality check definitions and the DataFrames they run against."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.operators.authorships import FIRST
from citeloom.operators.constraints import FIRST_YEAR, LAST_YEAR
from citeloom.operators.views import run_sql
from citeloom.settings import QualitySettings

# Check categories, keyed by the part of the check id before the dot.
CATEGORIES = {
    "1": "Data Completeness",
    "2": "Data Validity",
    "3": "Business Logic",
    "4": "Data Quality",
    "5": "Referential Integrity",
    "6": "Timestamps & Metadata",
}
OTHER_CATEGORY = "Custom"

# Open and closed access statuses. Sources can send "null" as a literal string.
OPEN_STATUSES = ("gold", "hybrid", "green", "bronze")
CLOSED_STATUSES = ("closed", "null")


def all_papers(corpus: Corpus) -> DataFrame:
    """Return the papers table unchanged."""
    return corpus.papers


def papers_with_link_counts(corpus: Corpus) -> DataFrame:
    """Return papers with their total (``link_count``) and first-author (``first_links``) link counts."""
    counts = corpus.paper_authors.groupBy("paper_id").agg(
        F.count("*").alias("link_count"),
        F.count_if(F.col("author_position") == FIRST).alias("first_links"),
    )
    return corpus.papers.join(counts, "paper_id", "left").fillna(
        0, ["link_count", "first_links"]
    )


def doi_counts(corpus: Corpus) -> DataFrame:
    """Return the ``paper_count`` for each non-null DOI, without normalizing DOIs."""
    papers_with_doi = corpus.papers.filter("doi IS NOT NULL")
    return papers_with_doi.groupBy("doi").agg(F.count("*").alias("paper_count"))


def orphan_links(corpus: Corpus) -> DataFrame:
    """Return paper-author links that reference a missing paper."""
    return corpus.paper_authors.join(corpus.papers, "paper_id", "left_anti").select(
        "paper_id",
        "author_id",
        "author_position",
        "author_sequence",
        "is_corresponding",
        "created_at",
    )


@dataclass(frozen=True)
class Check:
    """A data quality check whose ``condition`` matches failing rows. Expressions are Spark SQL.

    Checks with the same ``subject`` are evaluated in a single pass over that DataFrame.
    """

    check_id: str
    name: str
    condition: str
    # Select list used for samples of failing rows.
    details: str = "doi, title"
    # Numeric sort keys that rank the most relevant failures first; ``offender`` breaks ties.
    largest_first: Sequence[str] = ()
    smallest_first: Sequence[str] = ()
    # Deviation from the expected value, where applicable.
    gap: str = "NULL"
    offender: str = "paper_id"
    subject: Callable[[Corpus], DataFrame] = all_papers

    @classmethod
    def from_sql(cls, check_id: str, name: str, query: str) -> "Check":
        """Create a check from a query that returns failing rows, identified by its first column."""

        def query_failing_rows(corpus: Corpus) -> DataFrame:
            df = run_sql(corpus, query)
            return df.select(df[0].alias("offender"), F.struct("*").alias("found"))

        return cls(
            check_id,
            name,
            "true",
            "found.*",
            offender="offender",
            subject=query_failing_rows,
        )

    @property
    def category(self) -> str:
        return CATEGORIES.get(self.check_id.partition(".")[0], OTHER_CATEGORY)


def _seconds_between(timestamp: str, since: str = "TIMESTAMP_NTZ '1970-01-01'") -> str:
    """Return a SQL expression for elapsed seconds, independent of the session time zone."""
    return f"CAST({timestamp} - {since} AS DECIMAL(20,6))"


NO_AUTHORS = Check(
    "1.3",
    "Paper has no authors",
    "link_count = 0",
    "doi, title, publication_year, author_count, first_author_name",
    largest_first=[_seconds_between("created_date")],
    subject=papers_with_link_counts,
)
SHARED_DOI = Check(
    "4.1",
    "Several papers hold one DOI",
    "paper_count > 1",
    "paper_count",
    largest_first=["paper_count"],
    offender="doi",
    subject=doi_counts,
)
NO_FIRST_AUTHOR = Check(
    "5.2",
    "Named first author has no link",
    "first_author_name IS NOT NULL AND first_links = 0",
    "doi, title, first_author_name, author_count, link_count",
    largest_first=["publication_year"],
    subject=papers_with_link_counts,
)
# Not a standard check: an author listed twice causes a false positive on a correct import.
AUTHOR_COUNT_MISMATCH = Check(
    "3.3",
    "Author count differs from the links",
    "author_count != link_count",
    "doi, title, author_count, link_count",
    subject=papers_with_link_counts,
)


def standard_checks(settings: QualitySettings) -> list[Check]:
    """Return the fifteen standard data quality checks, ordered by id."""
    today = f"DATE '{settings.today}'"
    retraction_cutoff = settings.today - timedelta(days=settings.retraction_days)
    year_diff = "bigint(publication_year) - year(publication_date)"
    days_ahead = f"datediff(publication_date, {today})"
    seconds_early = _seconds_between("created_date", since="ingested_at")
    return [
        Check(
            "1.1",
            "Title is missing",
            "coalesce(trim(title), '') = ''",
            "doi, title, publication_year, created_date",
        ),
        Check(
            "1.2",
            "Neither year nor date is known",
            "publication_year IS NULL AND publication_date IS NULL",
            "doi, title, journal_name, created_date",
            largest_first=[_seconds_between("created_date")],
        ),
        NO_AUTHORS,
        Check(
            "2.1",
            "Year is out of range",
            f"publication_year NOT BETWEEN {FIRST_YEAR} AND {LAST_YEAR}",
            "doi, title, publication_year, publication_date, created_date",
            smallest_first=["publication_year"],
        ),
        Check(
            "2.2",
            "A count is negative",
            "least(cited_by_count, referenced_works_count) < 0",
            "doi, title, cited_by_count, referenced_works_count, publication_year",
            smallest_first=["cited_by_count", "referenced_works_count"],
        ),
        Check(
            "2.3",
            "Year and date disagree",
            f"{year_diff} != 0",
            f"doi, title, publication_year, publication_date, {year_diff} AS year_difference",
            largest_first=[f"abs({year_diff})"],
            gap=year_diff,
        ),
        Check(
            "3.1",
            "Open-access flag contradicts the status",
            f"""CASE is_open_access
                WHEN true THEN oa_status IN {CLOSED_STATUSES}
                WHEN false THEN oa_status IN {OPEN_STATUSES}
            END""",
            "doi, title, is_open_access, oa_status, pdf_url, license",
            largest_first=["publication_year"],
        ),
        Check(
            "3.2",
            "Percentile is out of range",
            "citation_percentile NOT BETWEEN 0 AND 100",
            "doi, title, citation_percentile, cited_by_count, publication_year",
            largest_first=["citation_percentile"],
        ),
        SHARED_DOI,
        Check(
            "4.2",
            "Citation count is implausibly high",
            f"cited_by_count > {settings.citation_threshold:d}",
            "doi, title, cited_by_count, publication_year, journal_name, fwci, citation_percentile",
            largest_first=["cited_by_count"],
        ),
        Check(
            "4.3",
            "Retracted paper changed recently",
            f"is_retracted AND updated_date > TIMESTAMP_NTZ '{retraction_cutoff}'",
            "doi, title, updated_date, publication_year, journal_name, cited_by_count",
            largest_first=[_seconds_between("updated_date")],
        ),
        Check(
            "5.1",
            "Link has no paper",
            "true",
            "author_position, author_sequence, is_corresponding, created_at",
            largest_first=[_seconds_between("created_at")],
            offender="concat_ws('|', paper_id, author_id)",
            subject=orphan_links,
        ),
        NO_FIRST_AUTHOR,
        Check(
            "6.1",
            "Publication lies in the future",
            f"publication_date > {today}",
            f"doi, title, publication_date, created_date, {days_ahead} AS days_in_future",
            largest_first=[days_ahead],
            gap=days_ahead,
        ),
        Check(
            "6.2",
            "Stored before the source created it",
            "ingested_at < created_date",
            f"doi, title, created_date, ingested_at, {seconds_early} AS seconds_early",
            largest_first=[seconds_early],
            gap=f"floor({seconds_early})",
        ),
    ]
