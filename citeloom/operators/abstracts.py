"""Reconstruct abstracts from the source's inverted index of word positions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeloom.sources.scratch import materialize

_INVERTED_INDEX_COLUMN = "abstract_inverted_index"
_RECORD_KEY = ["fetched_at", "ord"]


def get_latest_abstracts(works_df: DataFrame, accepted_df: DataFrame) -> DataFrame:
    """Return each paper's latest non-empty ``abstract`` and ``word_count`` among accepted records.

    Words are sorted by position, with ties broken lexicographically and gaps ignored. The latest
    records are selected on a narrow projection, so only their abstracts are reconstructed.
    """
    has_words = F.exists(
        F.map_entries(_INVERTED_INDEX_COLUMN),
        lambda entry: (entry.key != "")
        & F.exists(entry.value, lambda pos: pos.isNotNull()),
    )
    with_abstract_df = works_df.filter(has_words).select(
        *_RECORD_KEY, _INVERTED_INDEX_COLUMN
    )
    latest_keys_df = materialize(
        accepted_df.join(with_abstract_df, _RECORD_KEY, "left_semi")
        .groupBy("paper_id")
        .agg(F.max(F.struct(_RECORD_KEY)).alias("delivery"))
        .select("paper_id", "delivery.*")
    )
    deduplicated = F.filter(
        "placed", lambda entry, i: ~entry.eqNullSafe(F.get("placed", i - 1))
    )
    return (
        works_df.join(latest_keys_df, _RECORD_KEY)
        .select(
            "paper_id", "ord", F.sort_array(_words_with_positions()).alias("placed")
        )
        .withColumn("words", deduplicated["word"])
        .select(
            "paper_id",
            "ord",
            F.array_join("words", " ").alias("abstract"),
            F.size("words").alias("word_count"),
        )
    )


def _words_with_positions() -> Column:
    def expand_entry(entry: Column) -> Column:
        positions = F.array_compact(entry.value)
        return F.transform(
            positions, lambda pos: F.struct(pos, entry.key.alias("word"))
        )

    entries = F.filter(
        F.map_entries(_INVERTED_INDEX_COLUMN), lambda entry: entry.key != ""
    )
    return F.flatten(F.array_compact(F.transform(entries, expand_entry)))
