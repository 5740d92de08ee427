"""Exact deduplication of texts, so that large duplicate groups never reach text comparison."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.llm.documents import digest, text_or_empty
from citeloom.operators.skew import salted_join
from citeloom.sources.scratch import materialize


def document_key() -> Column:
    """Return a composite key that distinguishes documents even with duplicate or null ids."""
    return F.struct("doc_id", digest(text_or_empty()).alias("digest"))


@dataclass(frozen=True)
class DistinctTexts:
    """The distinct texts of ``docs``, each with a ``text_id`` ordered by its smallest ``doc_id``.

    ``holders`` has the ``doc_id`` and ``digest`` of every input row. ``texts`` has one row per
    ``digest``, with its ``text_id``, smallest id (``first_doc_id``) and number of ``copies``.
    """

    docs: DataFrame
    holders: DataFrame
    texts: DataFrame

    @classmethod
    def of(cls, docs: DataFrame) -> "DistinctTexts":
        docs = docs.select("doc_id", "text")
        doc_keys = materialize(docs.select(document_key().alias("key")).select("key.*"))
        sort_cols = (F.asc_nulls_last("first_doc_id"), "digest")
        texts = materialize(
            doc_keys.groupBy("digest")
            .agg(F.min("doc_id").alias("first_doc_id"), F.count("*").alias("copies"))
            .repartitionByRange(*sort_cols)
            .sortWithinPartitions(*sort_cols)
            .withColumn("text_id", F.monotonically_increasing_id())
        )
        return cls(docs, doc_keys, texts)

    def each(self, text_expr: Column) -> DataFrame:
        """Evaluate an aliased ``text`` expression per ``text_id``, shuffling only its result."""
        values = self.docs.select(digest(text_or_empty()).alias("digest"), text_expr)
        text_ids = self.texts.select("digest", "text_id")
        return text_ids.join(values.dropDuplicates(["digest"]), "digest").drop("digest")

    def with_text(self, df: DataFrame) -> DataFrame:
        """Add the ``text`` column to a DataFrame with one row per ``text_id``."""
        join_key = F.struct(F.col("first_doc_id").alias("doc_id"), "digest")
        keyed_df = df.join(
            self.texts.select("text_id", join_key.alias("key")), "text_id"
        )
        texts = self.docs.select(document_key().alias("key"), "text").dropDuplicates(
            ["key"]
        )
        return keyed_df.join(texts, "key").drop("key")

    def per_holder(self, texts_df: DataFrame) -> DataFrame:
        """Join rows of ``texts``, with any added columns, back to each document with that text."""
        return salted_join(
            self.holders, materialize(texts_df), ["digest"], ["doc_id"], "copies"
        )
