"""Queries that ingest raw works and landed files into the store, as single steps and full jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.arrays import length_or_zero
from citeloom.functions.identifiers import bare_id
from citeloom.operators import (
    authorships,
    flatten,
    relevance,
    removal,
    routing,
    upserts,
)
from citeloom.operators.checks import papers_with_link_counts
from citeloom.operators.merge import with_action
from citeloom.plans import daily, deploy, fetch, importing
from citeloom.queries import SETTINGS, resolve_output_folder
from citeloom.schemas import (
    AUTHOR_METRICS,
    AUTHOR_PROFILES,
    CONCEPTS,
    PAPER_AUTHORS,
    PAPERS,
    RAW_WORKS,
    WORK_FILES,
)
from citeloom.sources import work_files
from citeloom.sources.scratch import materialize
from citeloom.sources.staging import read_staged
from citeloom.sources.store import REJECTED_RECORDS, UNUSABLE_FILES, Store
from citeloom.sources.tables import read_corpus, read_repartitioned, read_table
from citeloom.sources.versioned import VersionedTables


def scan_recent_works(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records each run retrieves: works with the AI concept in its three-day lookback."""
    is_retrieved = relevance.is_retrieved(
        _resolve_concept_id(spark, data_dir), SETTINGS.fetch.days_back
    )
    retrieved = read_table(spark, data_dir, RAW_WORKS).filter(is_retrieved)
    return retrieved.select("ord", "fetched_at", "id", "title", "publication_date")


def look_back_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the works a fetch would retrieve and miss for each lookback window."""
    return relevance.look_back_coverage(read_table(spark, data_dir, RAW_WORKS))


def relevance_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw work's AI relevance score and whether it passes the relevance filter."""
    scored = relevance.with_relevance_scores(read_table(spark, data_dir, RAW_WORKS))
    return scored.select("ord", "relevance_score", "has_ai_topic", "kept")


def relevance_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return retrieved and kept counts per fetch run, with score statistics for the kept works."""
    works = read_table(spark, data_dir, RAW_WORKS)
    concept_id = _resolve_concept_id(spark, data_dir)
    return relevance.run_statistics(
        relevance.select_works(works, concept_id, SETTINGS.fetch)
    )


def fetch_relevant_works(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the fetch job and return each work's rank and scores from the staged files."""
    works, concepts = (
        read_table(spark, data_dir, table) for table in (RAW_WORKS, CONCEPTS)
    )
    fetched = fetch.fetch_works(
        works, concepts, resolve_output_folder(spark, output), SETTINGS.fetch
    )
    paper_id = bare_id("id").alias("paper_id")
    return read_staged(spark, fetched.folder).select(
        "ord", "fetched_at", "run_rank", paper_id, "relevance_score", "has_ai_topic"
    )


def validate_work_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an import, reporting whether each file can be loaded and its record count."""
    return work_files.validate_files(read_table(spark, data_dir, WORK_FILES))


def read_work_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the main fields of each record in the landed files, and report unusable files."""
    parsed = work_files.parse_files(read_table(spark, data_dir, WORK_FILES)).select(
        "file_name",
        "status",
        F.col("ord").cast("int"),
        "id",
        "doi",
        "title",
        "publication_date",
        "cited_by_count",
        F.col(flatten.COPIED_FIELDS["journal_name"]).alias("journal_name"),
        F.col("keywords.display_name").alias("keyword_names"),
        length_or_zero("authorships").alias("authorship_count"),
        (length_or_zero("abstract_inverted_index") > 0).alias("has_abstract"),
    )
    parsed = materialize(parsed)
    _tables(spark, output).publish({UNUSABLE_FILES: work_files.unusable_files(parsed)})
    return work_files.records(parsed).withColumnRenamed("ord", "record_no")


def normalize_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each raw work's id, DOI, author ids, ORCIDs and institution ids for storage."""
    works = read_table(spark, data_dir, RAW_WORKS)
    return works.select("ord", *flatten.key_columns(SETTINGS.imports))


def flatten_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each raw work into identifier, venue, access, date and count columns."""
    works = read_table(spark, data_dir, RAW_WORKS)
    return works.select("ord", *flatten.paper_columns(SETTINGS.imports))


def paper_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw work's topic, top concepts, keywords and stored AI flag."""
    return read_table(spark, data_dir, RAW_WORKS).select(
        "ord", *flatten.subject_columns()
    )


def paper_author_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw work's author count, lead authors, institutions and countries."""
    return authorships.summarize_authors(read_table(spark, data_dir, RAW_WORKS))


def extract_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the author rows from each raw work."""
    return authorships.extract_authors(
        read_table(spark, data_dir, RAW_WORKS), SETTINGS.imports
    )


def extract_paper_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cleaned paper-author links from each raw work."""
    links = authorships.extract_links(read_table(spark, data_dir, RAW_WORKS))
    return links.select("ord", "author_id", *links.drop("ord", "author_id").columns)


def repeated_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw works that duplicate an earlier DOI in their batch, with the retained record."""
    prepared = routing.prepare_records(
        read_table(spark, data_dir, RAW_WORKS), SETTINGS.imports
    )
    return routing.find_batch_duplicate_dois(prepared, SETTINGS.imports).drop(
        "file_name"
    )


def route_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return each raw work's routing outcome, and quarantine rejected records with the reason."""
    routed = _route_raw_works(spark, data_dir)
    _tables(spark, output).publish(
        {REJECTED_RECORDS: routing.get_rejected_records(routed)}
    )
    return routed.select("ord", "paper_id", "outcome", "duplicate_of")


def rejection_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch's rejected records by rule, to help fix the upstream feed."""
    rejected = routing.get_rejected_records(_route_raw_works(spark, data_dir))
    return routing.rejection_reasons(rejected).drop("file_name")


def upsert_papers(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the accepted raw works into the papers table and write the result."""
    papers = read_table(spark, data_dir, PAPERS)
    changes = upserts.compute_paper_changes(
        papers, _route_raw_works(spark, data_dir, *PAPERS.columns)
    )
    return importing.upsert_table(
        papers, changes, upserts.PAPER_POLICY, _tables(spark, output)
    )


def upsert_authors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the authors of the accepted raw works into the profiles and write the result."""
    authors = read_table(spark, data_dir, AUTHOR_PROFILES)
    changes = upserts.compute_author_changes(
        authors, _route_raw_works(spark, data_dir, "authors")
    )
    return importing.upsert_table(
        authors, changes, upserts.AUTHOR_POLICY, _tables(spark, output)
    )


def upsert_paper_authors(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the links of the accepted raw works into the stored links and write the result."""
    links = read_table(spark, data_dir, PAPER_AUTHORS)
    changes = upserts.compute_link_changes(
        links, _route_raw_works(spark, data_dir, "links")
    )
    return importing.upsert_table(
        links, changes, upserts.LINK_POLICY, _tables(spark, output)
    )


def import_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records an import would accept, reject, insert, update and repair in each batch."""
    routed = routing.route_records(
        read_repartitioned(spark, data_dir, RAW_WORKS), SETTINGS.imports
    )
    changes = upserts.compute_all_changes(read_corpus(spark, data_dir), routed)
    return upserts.import_counters(routed, changes).drop("file_name")


def stale_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored links that are missing from their paper's latest raw record."""
    links, works = (
        read_table(spark, data_dir, table) for table in (PAPER_AUTHORS, RAW_WORKS)
    )
    return removal.find_stale_links(links, works)


def import_work_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the import job on the landed files and return all papers in the resulting store."""
    store = Store(
        spark, resolve_output_folder(spark, output), read_corpus(spark, data_dir)
    )
    files = read_table(spark, data_dir, WORK_FILES)
    changes = importing.import_files(files, store, SETTINGS.imports).changes
    return with_action(
        papers_with_link_counts(store.corpus()), changes.papers, PAPERS
    ).select(
        "paper_id",
        "action",
        "doi",
        "title",
        "publication_year",
        "publication_date",
        "journal_name",
        "cited_by_count",
        "author_count",
        "first_author_name",
        "keywords",
        "updated_date",
        "ingested_at",
        "link_count",
    )


def import_into_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deploy a store, import the landed files partition by partition, and return its authors.

    Every import after the initial load works this way: author metrics are updated incrementally.
    """
    store = Store(spark, resolve_output_folder(spark, output))
    deploy.deploy_store(read_corpus(spark, data_dir), store)
    importing.import_files(
        read_table(spark, data_dir, WORK_FILES), store, SETTINGS.imports
    )
    return store.corpus().authors.select("author_id", "display_name", *AUTHOR_METRICS)


def ingest_end_to_end(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily job with ``force_store`` and return its record, row and check failure counts."""
    folder = resolve_output_folder(spark, output)
    store = Store(spark, f"{folder}/store", read_corpus(spark, data_dir))
    works, concepts = (
        read_table(spark, data_dir, table) for table in (RAW_WORKS, CONCEPTS)
    )
    return daily.run_daily(
        works, concepts, store, folder, SETTINGS, force_store=True
    ).metrics()


def check_daily_batch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the daily job with a quality gate on the papers it writes; return failures per check."""
    folder = resolve_output_folder(spark, output)
    store = Store(spark, f"{folder}/store", read_corpus(spark, data_dir))
    works, concepts = (
        read_table(spark, data_dir, table) for table in (RAW_WORKS, CONCEPTS)
    )
    result = daily.run_daily(works, concepts, store, folder, SETTINGS, check_batch=True)
    return result.report.results.select("check_id", "failure_count", "passed")


def _resolve_concept_id(spark: SparkSession, data_dir: str) -> str | None:
    return relevance.resolve_concept(
        read_table(spark, data_dir, CONCEPTS), SETTINGS.fetch.concept
    )


def _route_raw_works(
    spark: SparkSession, data_dir: str, *payload_columns: str
) -> DataFrame:
    works = read_repartitioned(spark, data_dir, RAW_WORKS)
    return routing.route_records(works, SETTINGS.imports, payload_columns)


def _tables(spark: SparkSession, output: str | None) -> VersionedTables:
    return VersionedTables(spark, resolve_output_folder(spark, output))
