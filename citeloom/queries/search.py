"""Jobs that index titles and abstracts and run the queries in the search requests table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.functions.stemming import ENGLISH
from citeloom.operators import index_search, search
from citeloom.plans import indexing
from citeloom.queries import SETTINGS, resolve_output_folder
from citeloom.schemas import AUTHOR_PROFILES, PAPERS, RAW_WORKS, SEARCH_REQUESTS
from citeloom.sources.tables import read_repartitioned, read_table, read_version
from citeloom.sources.versioned import VersionedTables


def title_terms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the search index, which holds the distinct terms of each title."""
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    return indexing.build_term_index(
        read_repartitioned(spark, data_dir, PAPERS), tables
    )


def import_abstracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the abstracts and their index, and return each abstract with word and term counts."""
    index = _build_abstract_index(spark, data_dir, output)
    joined = index.abstracts.join(
        index.terms.groupBy("paper_id").count(), "paper_id", "left"
    )
    return joined.withColumn("term_count", F.zeroifnull("count").cast("int")).drop(
        "count"
    )


def search_papers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most-cited matches per title search, including inflected word forms."""
    papers = read_repartitioned(spark, data_dir, PAPERS)
    return search.search_titles(papers, _read_search_requests(spark, data_dir, "title"))


def search_papers_linguistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``search_papers``, but also stem derived forms: "optimize" matches "optimization"."""
    papers = read_repartitioned(spark, data_dir, PAPERS)
    return search.search_titles(
        papers, _read_search_requests(spark, data_dir, "title"), ENGLISH
    )


def search_papers_indexed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the title term and fragment indexes and use them to compute ``search_papers``."""
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    index = indexing.build_title_index(
        read_repartitioned(spark, data_dir, PAPERS), tables
    )
    read_papers = partial(read_version(spark, data_dir, PAPERS).read, PAPERS.name)
    return index_search.search_titles(
        index, read_papers, _read_search_requests(spark, data_dir, "title")
    )


def search_abstracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the abstract index and return the top 20 abstracts per title search by BM25 score."""
    index = _build_abstract_index(spark, data_dir, output)
    return index_search.search_abstracts(
        index, _read_search_requests(spark, data_dir, "title")
    )


def fuzzy_author_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most similar names per author search, tolerating typos and any word order."""
    authors = read_repartitioned(spark, data_dir, AUTHOR_PROFILES)
    return search.search_authors(
        authors, _read_search_requests(spark, data_dir, "author")
    )


def _build_abstract_index(
    spark: SparkSession, data_dir: str, output: str | None
) -> index_search.AbstractIndex:
    works = read_repartitioned(spark, data_dir, RAW_WORKS)
    tables = VersionedTables(spark, resolve_output_folder(spark, output))
    return indexing.import_abstracts(works, tables, SETTINGS.imports)


def _read_search_requests(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    return read_table(spark, data_dir, SEARCH_REQUESTS).filter(F.col("kind") == kind)
