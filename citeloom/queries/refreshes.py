"""Queries that incrementally refresh a store's indexes after an import, avoiding a full rebuild."""

from collections.abc import Callable
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from citeloom.operators.index_search import search_titles
from citeloom.plans import deploy, importing, indexing
from citeloom.queries import SETTINGS, resolve_output_folder
from citeloom.schemas import PAPERS, SEARCH_REQUESTS, WORK_FILES
from citeloom.sources.store import Store
from citeloom.sources.tables import read_corpus, read_table
from citeloom.sources.versioned import Version, VersionedTables

T = TypeVar("T")


def refresh_title_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the title index, refresh it after importing landed files, and run title searches."""
    store, index = _import_and_refresh(
        spark, data_dir, output, indexing.refresh_title_index
    )
    requests_df = read_table(spark, data_dir, SEARCH_REQUESTS).filter("kind = 'title'")
    return search_titles(index, partial(store.current().read, PAPERS.name), requests_df)


def refresh_institutions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalise a store's institutions, import landed files, and return the refreshed table."""
    _, tables = _import_and_refresh(
        spark, data_dir, output, indexing.refresh_institutions
    )
    return tables.read(indexing.INSTITUTIONS_TABLE)


def _import_and_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    refresh_index: Callable[[Version, VersionedTables], T],
) -> tuple[Store, T]:
    output_dir = resolve_output_folder(spark, output)
    store = Store(spark, f"{output_dir}/store")
    index = VersionedTables(spark, f"{output_dir}/index")
    deploy.deploy_store(read_corpus(spark, data_dir), store)
    refresh_index(store.current(), index)
    importing.import_files(
        read_table(spark, data_dir, WORK_FILES), store, SETTINGS.imports
    )
    return store, refresh_index(store.current(), index)
