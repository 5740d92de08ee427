"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the
cumulative size of its queue up to and including it, divided by the source's target size. Taking
documents in finish-time order keeps every contiguous range of the mix close to the target
proportions, and the mix ends when the budget is reached. Both cumulative sums use range
partitioning, so no source has to fit in one task, and only sizes and keys are sorted. Only built-in
Spark functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.llm.documents import pack_keyed_rows, unpack_rows, word_count
from citeloom.llm.shuffles import freeing_shuffles
from citeloom.operators.ranking import SLICE_COLUMN, with_row_number, with_range_slices
from citeloom.operators.skew import salted_join
from citeloom.sources.scratch import broadcast_if_small, materialize
from citeloom.sources.tables import create_literal_df


@dataclass(frozen=True)
class Mix:
    """A mix plan: row ``sizes``, target sizes of the ``sources`` and selected rows (``served``)."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    served: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, source size, source target and total size ``taken``."""
        sampled_sizes = self.served.groupBy("serial").agg(F.sum("size").alias("taken"))
        usage_df = self.sizes.join(sampled_sizes, "serial", "left")
        return salted_join(
            usage_df, self.sources, ["queue"], ["serial"], "documents"
        ).select(
            "key.doc_id",
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
            "queue.source",
        )

    def documents(self) -> DataFrame:
        """Return the selected documents with their original columns, one row per selection."""
        return unpack_rows(self._served_rows())

    def schedule(self) -> DataFrame:
        """Return ``documents`` with ``epoch`` and ``mix_offset``, the total size of prior rows."""
        return unpack_rows(
            self._served_rows(), epoch=F.col("epoch"), mix_offset=F.col("mix_offset")
        )

    def _served_rows(self) -> DataFrame:
        # Match the key type exactly so that the join reuses the deduplication shuffle.
        join_key = _row_key().cast(self.served.schema["key"].dataType)
        return (
            pack_keyed_rows(self.docs, join_key)
            .dropDuplicates(["key"])
            .join(self.served, "key")
        )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame | Mapping[str | None, float],
    budget_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Plan a mix of ``budget_share`` times the size of ``docs``, which must have a ``source``.

    ``weights`` maps each ``source`` to a ``weight``. Null is a valid source, and sources without a
    positive weight are excluded. Each document is selected at most ``max_epochs`` times, and any
    resulting shortfall is redistributed among the other sources by weight. ``size`` defaults to
    the word count. Zero-size documents, such as null texts, are never selected. Duplicate rows
    count as separate documents, and each keeps its own extra columns. The result is deterministic
    for a given seed, regardless of partitioning.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "the budget cannot be negative, and there must be at least one epoch"
        )
    spark = docs.sparkSession
    if isinstance(weights, Mapping):
        weight_rows = [
            {"source": source, "weight": weight} for source, weight in weights.items()
        ]
        weights = create_literal_df(spark, weight_rows, "source string, weight double")
    doc_size = F.greatest(word_count() if size is None else size, F.lit(0)).cast("long")
    with freeing_shuffles(spark):
        sizes = materialize(
            docs.select(
                F.monotonically_increasing_id().alias("serial"),
                _row_key().alias("key"),
                _null_safe_source_key(),
                doc_size.alias("size"),
            )
        )
        sources = materialize(_join_source_weights(sizes, weights))
        budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
        sources = _with_targets(sources, budget, max_epochs)
        finish_times = _with_finish_times(sizes, sources, max_epochs, seed)
        selected = (
            _with_cumulative_size(
                finish_times, "spent", ["finish_time", "queue", "queued"]
            )
            .filter(F.col("spent") <= budget)
            .select(
                "serial", "key", "size", "epoch", F.expr("spent - size AS mix_offset")
            )
        )
    return Mix(docs, sizes, sources, selected)


def assign_cyclic_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` round-robin to sources in code-point order, nulls last."""
    sources = with_row_number(
        docs.select("source").distinct(), "place", [F.asc_nulls_last("source")]
    )
    index = ((F.col("place") - 1) % len(pattern)).cast("int")
    return sources.select(
        "source", F.get(F.lit(list(map(float, pattern))), index).alias("weight")
    )


def _row_key() -> Column:
    """Build the row key. ``rest`` hashes the non-text columns and does not affect the mix order."""
    metadata_hash = F.xxhash64(F.to_json(F.struct("*").dropFields("text"))).alias(
        "rest"
    )
    return F.struct("doc_id", "source", F.xxhash64("text").alias("hash"), metadata_hash)


def _null_safe_source_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("queue")


def _join_source_weights(sizes: DataFrame, weights: DataFrame) -> DataFrame:
    totals = sizes.groupBy("queue").agg(
        F.count("*").alias("documents"), F.sum("size").alias("source_size")
    )
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    return totals.join(source_weights, "queue", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0))
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: int) -> DataFrame:
    """Add target sizes by water-filling: raise the size per unit weight until the budget is met."""
    capacity = F.col("source_size") * max_epochs
    size_per_weight, prev_n_exhausted = 0.0, -1
    while True:
        is_exhausted = F.col("weight") * size_per_weight >= capacity
        n_exhausted, exhausted_size, remaining_weight = sources.agg(
            F.count_if(is_exhausted),
            F.sum(F.when(is_exhausted, capacity).otherwise(0)),
            F.sum(F.when(~is_exhausted, F.col("weight"))),
        ).first()
        if n_exhausted == prev_n_exhausted or not remaining_weight:
            return sources.withColumn(
                "target", F.least(F.col("weight") * size_per_weight, capacity)
            )
        size_per_weight = max(
            size_per_weight, (budget - exhausted_size) / remaining_weight
        )
        prev_n_exhausted = n_exhausted


def _with_finish_times(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    eligible = salted_join(
        sizes.filter("size > 0"),
        sources.filter("target > 0"),
        ["queue"],
        ["serial"],
        "documents",
    )
    n_epochs = F.least(
        F.floor(F.col("target") / F.col("source_size")) + 1, F.lit(max_epochs)
    )
    entries = eligible.select(
        *sizes.columns,
        "target",
        F.explode(F.sequence(F.lit(1), n_epochs.cast("int"))).alias("epoch"),
    ).withColumn(
        "lot", F.xxhash64(F.lit(seed), "epoch", F.col("key").dropFields("rest"))
    )
    queued = _with_cumulative_size(
        entries, "queued", ["epoch", "lot", "key", "serial"], ["queue"]
    )
    return queued.withColumn("finish_time", F.col("queued") / F.col("target")).drop(
        "lot", "target"
    )


def _with_cumulative_size(
    df: DataFrame,
    output_col: str,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add a running sum of ``size`` over a total order: within range slices, then across them."""
    slice_window = (
        Window.partitionBy("piece")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sliced = materialize(
        with_range_slices(df, [*group_cols, *order_cols])
        .select(*df.columns, F.struct(SLICE_COLUMN, *group_cols).alias("piece"))
        .withColumn("within", F.sum("size").over(slice_window))
    )
    group_window = Window.partitionBy(
        *(f"piece.{column}" for column in group_cols)
    ).orderBy("piece")
    slice_offsets = broadcast_if_small(
        sliced.groupBy("piece")
        .agg(F.sum("size").alias("total"))
        .select(
            "piece",
            (F.sum("total").over(group_window) - F.col("total")).alias("earlier"),
        )
    )
    cumulative_size = (F.col("earlier") + F.col("within")).alias(output_col)
    return sliced.join(slice_offsets, "piece").select(*df.columns, cumulative_size)
