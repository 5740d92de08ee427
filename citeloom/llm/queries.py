"""Queries that run each operator on the full tables of a directory, given ``(spark, data_dir)``."""

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.llm import (
    byte_bpe,
    embeddings,
    jaccard,
    licenses,
    mixing,
    passages,
    quality,
)
from citeloom.llm.documents import read_documents, resolve_tokenizer_path
from citeloom.llm.line_dedup import remove_repeated_lines
from citeloom.llm.tasks import make_arrow_udf
from citeloom.llm.token_counts import count_tokens

COUNTING_TOKENIZER = "word_bpe_49k.json"
BYTE_BPE_RANKS = "byte_bpe_50k.tiktoken"

SOURCE_WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_EPOCHS = 2


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen three-line spans from each document and report what was removed."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license families that each document declares."""
    docs = read_documents(spark, data_dir)
    notices = licenses.find_notices(docs, licenses.train_classifier(docs))
    return licenses.summarize_document_licenses(docs, notices)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents over a 2,048-token context limit."""
    path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(read_documents(spark, data_dir), path)
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, keep/reject decision and rejection reason."""
    return quality.assess_quality(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "compression_ratio",
        "reject_reason",
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    bpe = load_standard_bpe(tokenizer_dir)
    encoded_df = byte_bpe.encode(read_documents(spark, data_dir), bpe)
    digest_udf = make_arrow_udf(spark, _ids_digest, "string")
    return encoded_df.select(
        "doc_id",
        "n_tokens",
        digest_udf("token_ids").alias("ids_sha256"),
        F.sha2(byte_bpe.make_decoder(spark, bpe)("token_ids"), 256).alias(
            "decoded_sha256"
        ),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count the standard mix uses from each document, with its source's target."""
    return plan_standard_mix(read_documents(spark, data_dir)).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find passages of at least 50 words that also occur in an earlier document."""
    return passages.find_repeated_passages(read_documents(spark, data_dir))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents whose five-word shingles have Jaccard similarity >= 0.8."""
    return jaccard.find_near_duplicate_groups(read_documents(spark, data_dir))


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and component within its label, linking at cosine >= 0.98."""
    return embeddings.find_near_duplicate_vectors(
        spark.read.parquet(f"{data_dir}/embeddings.parquet")
    )


def load_standard_bpe(tokenizer_dir: str | None = None) -> byte_bpe.ByteBpe:
    """Load the byte-level BPE vocabulary used to encode the corpus."""
    return byte_bpe.ByteBpe.from_file(
        resolve_tokenizer_path(BYTE_BPE_RANKS, tokenizer_dir)
    )


def plan_standard_mix(docs: DataFrame) -> mixing.Mix:
    """Plan a mix of 1.5x the corpus word count, with cyclic weights 3, 1, 2 and up to two epochs."""
    weights = mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return mixing.plan_mix(docs, weights, BUDGET_SHARE, MAX_EPOCHS)


def _ids_digest(ids: np.ndarray) -> str:
    return hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest()
