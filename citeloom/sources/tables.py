"""Input tables stored as ``<folder>/<name>.parquet``, each a single file or a folder of files."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.corpus import Corpus
from citeloom.schemas import AUTHOR_PROFILES, PAPER_AUTHORS, PAPERS, Table
from citeloom.sources.versioned import Version, VersionedTables

# By default, a file stream silently skips files a week older than the newest it has seen, and
# moved or copied files keep their modification time.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}
# By default, the JSON parser treats a string of over 20 million characters as a syntax error.
UNLIMITED_JSON_SIZE_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen"), str(2**31 - 1)
)


def read_table(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table with its declared schema. If the folder is a store, read the latest version."""
    return _read_parquet(VersionedTables(spark, folder).current(), table)


def read_repartitioned(spark: SparkSession, folder: str, table: Table) -> DataFrame:
    """Read a table for expensive per-row processing, such as parsing or tokenising.

    A few small files would leave most cores idle, so they are repartitioned by key first. A table
    that already has enough parallelism is not shuffled.
    """
    df = read_table(spark, folder, table)
    parallelism = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() <= parallelism and len(df.inputFiles()) < parallelism:
        return df.repartition(parallelism, *table.key)
    return df


def read_corpus(spark: SparkSession, folder: str, *required_tables: Table) -> Corpus:
    """Read papers, authors and links. Author metrics are included only when reading a store.

    If ``required_tables`` is given, the other tables need not exist and are returned as None.
    """
    tables = (PAPERS, AUTHOR_PROFILES, PAPER_AUTHORS)
    names = {table.name for table in required_tables or tables}
    version = VersionedTables(spark, folder).current()
    return Corpus(
        *(
            _read_parquet(version, table) if table.name in names else None
            for table in tables
        )
    )


def read_version(spark: SparkSession, folder: str, *tables: Table) -> Version:
    """Return the tables as a ``Version`` for key lookups, with partition pruning for a store."""
    version = VersionedTables(spark, folder).current()
    version.initial = {table.name: _read_parquet(version, table) for table in tables}
    return version


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of Parquet files, regardless of file age."""
    reader = spark.readStream.schema(table.ddl).options(**UNLIMITED_FILE_AGE_OPTIONS)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source treats a plain path as a folder; a glob also matches a single file.
    return reader.parquet(f"{folder}/{{{table.name}.parquet}}")


def conform(rows: DataFrame, table: Table) -> DataFrame:
    """Select and cast columns to match the table's schema, using defaults for missing columns."""
    input_columns = set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({name if name in input_columns else table.defaults.get(name, 'NULL')} AS {data_type})"
            f" AS {name}"
            for name, data_type in table.types.items()
        )
    )


def empty_table(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    return conform(spark.range(1).limit(0), table)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows of job metadata without starting Python workers."""
    parsed = F.from_json(
        F.lit(json.dumps(list(rows))),
        f"array<struct<{ddl}>>",
        UNLIMITED_JSON_SIZE_OPTIONS,
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def _read_parquet(version: Version, table: Table) -> DataFrame:
    if table.name in version.tables:
        return version.read(table.name)
    return version.spark.read.schema(table.ddl).parquet(
        f"{version.location}/{table.name}.parquet"
    )
