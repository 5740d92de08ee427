"""Deploy job: create or replace the store from existing data, and verify it."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.operators.metrics import recompute_author_metrics
from citeloom.operators.views import VIEWS, register_views, tables_and_views
from citeloom.schemas import AUTHOR_PAPERS, STORED_TABLES, Table
from citeloom.session import run_concurrently
from citeloom.sources.store import Store, load_corpus, overwrite_tables
from citeloom.sources.tables import conform


def deploy_store(source: Corpus, store: Store, dry_run: bool = False) -> DataFrame:
    """Load all rows, valid or not, into typed tables and describe the resulting tables and views.

    Missing columns get their defaults and author metrics are recomputed. The store is published
    only after schemas and row counts are verified. A dry run returns the summary without writing.

    Each table is range-partitioned by its key, averaging ``spark.citeloom.partitionRows`` rows per
    partition. The store keeps that partition size until it is redeployed.
    """
    conformed = Corpus(*map(conform, source, STORED_TABLES))
    conformed = conformed._replace(authors=recompute_author_metrics(conformed))
    if dry_run:
        return describe(tables_and_views(conformed))
    with store.draft() as draft:
        author_index = conformed.paper_authors.select(*AUTHOR_PAPERS.key)
        for table in (*STORED_TABLES, AUTHOR_PAPERS):
            draft.tables.pop(table.name, None)
        overwrite_tables(
            draft, *zip(STORED_TABLES, conformed), (AUTHOR_PAPERS, author_index)
        )
        written = load_corpus(draft)
        checks = (
            partial(_verify_row_count, *args)
            for args in zip(STORED_TABLES, source, written)
        )
        run_concurrently(store.spark, *checks)
        draft.publish()
    return describe(register_views(written))


def describe(relations: Mapping[str, DataFrame]) -> DataFrame:
    """Return the object type, column count and row count of each table and view."""
    return reduce(
        DataFrame.union,
        (
            df.select(
                F.lit(name).alias("object_name"),
                F.lit("view" if name in VIEWS else "table").alias("object_type"),
                F.lit(len(df.columns)).alias("column_count"),
                F.count("*").alias("row_count"),
            )
            for name, df in relations.items()
        ),
    )


def _verify_row_count(table: Table, given: DataFrame, written: DataFrame) -> None:
    if written.dtypes != list(table.types.items()):
        raise RuntimeError(
            f"{table.name} was written with the columns {written.dtypes}"
        )
    if (actual := written.count()) != (expected := given.count()):
        raise RuntimeError(
            f"{table.name} reads back with {actual} rows instead of {expected}"
        )
