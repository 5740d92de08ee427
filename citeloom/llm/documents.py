"""Document loading and column expressions shared by the operators."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.sources.paths import SharedPath

WHITE_SPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SMALL_TABLE_BYTES = 32 * 2**20


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning across all cores if it is a few small files."""
    path = f"{data_dir}/documents.parquet"
    docs = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if (
        SharedPath(spark, path).size() < SMALL_TABLE_BYTES
        and len(docs.inputFiles()) < parallelism
    ):
        return docs.repartition(parallelism, "doc_id")
    return docs


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def text_or_empty(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    """Return a text column as UTF-8 bytes, treating nulls as empty."""
    return text_or_empty(name).cast("binary")


def word_count(name: str = "text") -> Column:
    """Count words, defined as runs of characters other than ASCII whitespace."""
    return F.regexp_count(text_or_empty(name), F.lit(WORD_PATTERN)).cast("long")


def digest(value: Column) -> Column:
    """Return the first 128 bits of a text's SHA-256, for use as a join or grouping key."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def pack_keyed_rows(docs: DataFrame, key: Column) -> DataFrame:
    """Pack each row into a ``row`` struct alongside its ``key`` to avoid column name collisions."""
    return docs.select(key.alias("key"), F.struct("*").alias("row"))


def unpack_rows(packed_df: DataFrame, **changes: Column) -> DataFrame:
    """Expand the ``row`` struct back into columns, adding or replacing those in ``changes``."""
    row = F.col("row")
    for name, value in changes.items():
        row = row.withField(name, value)
    return packed_df.select(row.alias("row")).select("row.*")


def build_text_updates(docs: DataFrame, text: Column) -> dict[str, Column]:
    """Return column updates that replace ``text`` and recompute ``n_chars`` if present."""
    length_update = (
        {"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {}
    )
    return {"text": text} | length_update
