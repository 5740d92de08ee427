"""Data quality queries on the stored tables: the quality report and the records to repair."""

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators import checks, duplicates, quality
from citeloom.plans import audit
from citeloom.queries import SETTINGS, resolve_output_folder
from citeloom.schemas import AUTHORS, PAPER_AUTHORS, PAPERS
from citeloom.settings import Settings
from citeloom.sources.tables import read_corpus, read_table
from citeloom.sources.versioned import VersionedTables

_CHECKED = (PAPERS, PAPER_AUTHORS)


def quality_report(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Run the quality job and return each check's failure count from the written report."""
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    report = audit.run_checks(
        read_corpus(spark, data_dir, *_CHECKED), tables, settings.quality
    )
    return report.results.select("check_id", "failure_count", "passed")


def quality_samples(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return the top-ranked violations of each failed check (ten by default)."""
    standard_checks = checks.standard_checks(settings.quality)
    violations_df = quality.find_violations(
        read_corpus(spark, data_dir, *_CHECKED), standard_checks
    )
    return quality.sample_violations(violations_df, settings.quality.sample_size).drop(
        "details"
    )


def quality_summary(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Count passed checks and issues per category and overall, for ``passes_quality_gate``."""
    standard_checks = checks.standard_checks(settings.quality)
    violations_df = quality.find_violations(
        read_corpus(spark, data_dir, *_CHECKED), standard_checks
    )
    return quality.summarize(quality.check_results(violations_df, standard_checks))


def profile_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return column profiles: missing values, range, maximum length and mode."""
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    return audit.profile_store(read_corpus(spark, data_dir), tables)


def check_offenders(
    spark: SparkSession,
    data_dir: str,
    check_id: str = "2.3",
    settings: Settings = SETTINGS,
) -> DataFrame:
    """Return a check's failing rows and invalid values (year/date mismatches by default)."""
    available_checks = (
        *checks.standard_checks(settings.quality),
        checks.AUTHOR_COUNT_MISMATCH,
    )
    checks_by_id = {check.check_id: check for check in available_checks}
    if check_id not in checks_by_id:
        raise ValueError(
            f"there is no check {check_id}; choose from {', '.join(sorted(checks_by_id))}"
        )
    return quality.get_failing_rows(
        read_corpus(spark, data_dir, *_CHECKED), checks_by_id[check_id]
    )


def paper_violations(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Return one row per paper and failed row-level check."""
    papers_df = read_table(spark, data_dir, PAPERS)
    return quality.paper_violations(papers_df, checks.standard_checks(settings.quality))


def authorship_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return papers whose author columns do not match their paper-author links."""
    return quality.find_authorship_mismatches(read_corpus(spark, data_dir, *_CHECKED))


def duplicate_dois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each duplicate DOI with the IDs and titles of the papers that share it."""
    return duplicates.find_duplicate_dois(read_table(spark, data_dir, PAPERS))


def shared_doi_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paper with a duplicate DOI and the number of papers sharing that DOI."""
    return duplicates.papers_with_duplicate_doi(read_table(spark, data_dir, PAPERS))


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paper-author links that reference a missing paper."""
    return checks.orphan_links(read_corpus(spark, data_dir, *_CHECKED))


def duplicate_paper_groups(
    spark: SparkSession, data_dir: str, settings: Settings = SETTINGS
) -> DataFrame:
    """Group duplicate papers with different IDs and flag each group's canonical record."""
    papers_df = read_table(spark, data_dir, PAPERS)
    return duplicates.find_duplicate_groups(
        papers_df, settings.imports.doi_prefix
    ).drop("kept_id")


def split_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return author profiles that share an ORCID, with the canonical profile to merge into."""
    return duplicates.find_duplicate_authors(
        read_corpus(spark, data_dir, AUTHORS, PAPER_AUTHORS)
    )


def journal_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return journal name variants that reports count separately, with their canonical name."""
    return duplicates.find_journal_name_variants(
        read_table(spark, data_dir, PAPERS)
    ).drop("journal_papers")
