"""From raw documents to a tokenised training mix: filter, deduplicate, mix and encode.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's full
output. All but the last preserve their input columns, including extra columns with any name.
Empty input produces empty output. Run with ``python corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm import byte_bpe
from citeloom.llm.documents import read_documents, unpack_rows
from citeloom.llm.jaccard import drop_near_duplicates
from citeloom.llm.line_dedup import deduplicate_lines
from citeloom.llm.quality import filter_by_quality
from citeloom.llm.queries import load_standard_bpe, plan_standard_mix
from citeloom.llm.shuffles import freeing_shuffles
from citeloom.session import get_session
from citeloom.sources.scratch import delete_materialized, materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short, repetitive or incompressible texts. Duplicate rows get the same result."""
    return filter_by_quality(docs)


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen three-line spans and drop documents left with no words.

    Texts that were already null or empty are unchanged. Duplicate rows get the same result.
    """
    return deduplicate_lines(docs)


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each near-duplicate group and one copy of each duplicate row.

    Null IDs sort last. Texts with no words are never near duplicates, so they are kept.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice according to the mix, excluding those with no words.

    Null is treated as a regular source, and duplicate rows count as separate documents.
    """
    return plan_standard_mix(docs).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. Null text yields no tokens.

    ``round_trip_ok`` indicates whether the IDs decode back to the original text.
    """
    packed = docs.select("text", F.struct("*").alias("row"))
    encoded = byte_bpe.encode_with_round_trip_check(packed, load_standard_bpe())
    added_columns = {
        name: F.col(name) for name in encoded.columns if name not in packed.columns
    }
    return unpack_rows(encoded, **added_columns).drop("text")


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("jaccard_join", dedup_documents),
    ("mix_sources", mix_sources),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``.

    Each stage's output is materialized as Parquet in the shared folder.
    """
    docs = read_documents(spark, sf_dir)
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            stage_output = materialize(stage(spark, docs, sf_dir))
            delete_materialized(docs)
            docs = stage_output
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the encoded mix")
    arguments = parser.parse_args()
    run(get_session(), arguments.data).write.parquet(arguments.output)
