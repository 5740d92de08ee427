"""Jobs that create, maintain and query the store."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.views import run_sql
from citeloom.plans import deploy, indexing, mending, upkeep
from citeloom.queries import SETTINGS, resolve_output_folder
from citeloom.schemas import CITATION_UPDATES, PAPER_AUTHORS, PAPERS, REMOVALS
from citeloom.sources.store import Store
from citeloom.sources.tables import read_corpus, read_table
from citeloom.sources.versioned import VersionedTables

FIRST_AUTHORED_PER_YEAR = """
    SELECT publication_year,
           count(DISTINCT paper_id) AS paper_count,
           count(DISTINCT author_id) AS author_count,
           max(cited_by_count) AS max_citations
    FROM first_authors JOIN papers USING (paper_id)
    WHERE array_contains(countries, :country)
      AND publication_year >= :first_year
      AND contains(title, :fragment)
    GROUP BY publication_year
"""
FIRST_AUTHORED_VALUES = {"country": "XB", "first_year": 2020, "fragment": "'s"}


def deploy_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Create a store from the input tables and summarize its three tables and three views."""
    store = Store(spark, resolve_output_folder(spark, output))
    return deploy.deploy_store(read_corpus(spark, data_dir), store)


def refresh_citations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert citation updates into the papers table and return each paper's new citation count."""
    updates = read_table(spark, data_dir, CITATION_UPDATES)
    return upkeep.refresh_citations(
        updates, _open_papers_store(spark, data_dir, output)
    ).select(
        "paper_id", "action", "title", "cited_by_count", "updated_date", "ingested_at"
    )


def cascade_delete(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cascade-delete the requested papers and authors; count links removed per remaining entity."""
    store = _open_store(spark, data_dir, output)
    return upkeep.cascade_delete(read_table(spark, data_dir, REMOVALS), store)


def enforce_constraints(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each table's valid and rejected rows and return the constraint violations."""
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    return upkeep.enforce_constraints(read_corpus(spark, data_dir), tables)


def merge_duplicate_papers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate papers, write the store and return its paper-author links."""
    links = mending.merge_duplicate_papers(
        _open_store(spark, data_dir, output), SETTINGS.imports
    )
    return _select_link_columns(links, "from_paper_id")


def merge_split_authors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate author profiles by ORCID, write the store and return its paper-author links."""
    links = mending.merge_split_authors(_open_store(spark, data_dir, output))
    return _select_link_columns(links, "from_author_id")


def merge_journal_spellings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the papers with canonical journal names and return the new and original names."""
    return mending.merge_journal_spellings(_open_papers_store(spark, data_dir, output))


def repair_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair years, counts and author lists, write the store and return each paper's outcome."""
    outcomes, _ = mending.repair_store(_open_store(spark, data_dir, output), SETTINGS)
    return outcomes


def normalize_institutions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the ``institutions`` and ``affiliations`` tables and return the institutions."""
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    version = indexing.normalize_institutions(
        read_table(spark, data_dir, PAPER_AUTHORS), tables
    )
    return version.read(indexing.INSTITUTIONS_TABLE)


def sql_query(
    spark: SparkSession,
    data_dir: str,
    query: str = FIRST_AUTHORED_PER_YEAR,
    values: Mapping = FIRST_AUTHORED_VALUES,
) -> DataFrame:
    """Run a parameterized SQL query against the tables and views.

    The default query counts one country's first-authored papers per year.
    """
    return run_sql(read_corpus(spark, data_dir), query, values)


def _open_store(spark: SparkSession, data_dir: str, output: str | None) -> Store:
    return Store(
        spark, resolve_output_folder(spark, output), read_corpus(spark, data_dir)
    )


def _open_papers_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> VersionedTables:
    papers = read_table(spark, data_dir, PAPERS)
    return VersionedTables(
        spark, resolve_output_folder(spark, output), {PAPERS.name: papers}
    )


def _select_link_columns(links: DataFrame, original_id_col: str) -> DataFrame:
    return links.select(
        *PAPER_AUTHORS.key,
        original_id_col,
        "links_merged",
        "author_position",
        "author_sequence",
        "is_corresponding",
        "institution_ids",
        "total_papers",
        "total_citations",
        "h_index",
    )
