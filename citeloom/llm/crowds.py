"""Skew-aware aggregation by hash, for tables where most hashes are unique and a few are hot."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.operators.skew import rows_per_slice
from citeloom.sources.scratch import delete_materialized, materialize

# Fraction of rows sampled to detect hot keys.
SKEW_SAMPLE_FRACTION = 1 / 64
# Any key beyond this limit has at most about 1/20,000 of the rows and uses the window function.
MAX_HOT_KEYS = 20_000


def with_key_aggregates(rows: DataFrame, key: str, **aggs: Column) -> DataFrame:
    """Add per-key aggregates to each row. ``key`` must be a non-null long column.

    A groupBy and join would shuffle the many unique keys twice; a window shuffles them once. Hot
    keys bypass the window: they are aggregated map-side and the results (at most ``MAX_HOT_KEYS``
    rows) are broadcast. Sampling only decides which keys are hot and does not affect the result.
    """
    is_hot = _build_hot_key_predicate(
        rows.select(key).sample(SKEW_SAMPLE_FRACTION, seed=0), key
    )
    window_aggs = {
        name: agg.over(Window.partitionBy(key)) for name, agg in aggs.items()
    }
    if is_hot is None:
        return rows.withColumns(window_aggs)
    hot_df = rows.filter(is_hot)
    hot_aggs_df = hot_df.groupBy(key).agg(
        *(agg.alias(name) for name, agg in aggs.items())
    )
    cold_df = rows.filter(~is_hot).withColumns(window_aggs)
    return cold_df.unionByName(hot_df.join(F.broadcast(hot_aggs_df), key))


@contextmanager
def repeated_hashes(
    rows: DataFrame, sample: DataFrame, weight: Column
) -> Iterator[DataFrame]:
    """Yield the rows whose hash is repeated. Requires ``hash``, ``place`` and ``text_id`` columns.

    Adds ``holders`` (the hash's total ``weight``), ``source_id`` (the text of its first occurrence)
    and ``shift`` (the offset from that occurrence). Unlike in ``with_key_aggregates``, ``rows`` is
    computed once and shuffled directly, so the caller must supply a ``sample`` drawn at
    ``SKEW_SAMPLE_FRACTION``. Hot hashes are salted by text for the shuffle and aggregated
    afterwards. The result is only valid inside the ``with`` block.
    """
    is_hot = _build_hot_key_predicate(sample, "hash")
    key = F.col("hash")
    has_hot_keys = is_hot is not None
    is_hot = F.lit(False) if is_hot is None else is_hot
    salted_key = F.when(is_hot, F.xxhash64(key, "text_id")).otherwise(key)
    window = Window.partitionBy(salted_key if has_hot_keys else key)
    aggs = {"holders": F.sum(weight), "source": F.min(F.struct("text_id", "place"))}
    windowed_df = rows.withColumns(
        {name: agg.over(window) for name, agg in aggs.items()}
    )
    repeated_df = materialized_df = materialize(
        windowed_df.filter(is_hot | (F.col("holders") > 1))
    )
    if has_hot_keys:
        agg_struct = F.struct(*(agg.alias(name) for name, agg in aggs.items())).alias(
            "whole"
        )
        hot_aggs_df = materialize(
            materialized_df.filter(is_hot).groupBy(key).agg(agg_struct)
        )
        merged_aggs = {name: F.coalesce(f"whole.{name}", name) for name in aggs}
        repeated_df = materialized_df.join(
            F.broadcast(hot_aggs_df), "hash", "left"
        ).withColumns(merged_aggs)
    yield repeated_df.filter("holders > 1").selectExpr(
        *rows.columns,
        "holders",
        "source.text_id AS source_id",
        "place - source.place AS shift",
    )
    delete_materialized(materialized_df)


def _build_hot_key_predicate(sample: DataFrame, key: str) -> Column | None:
    """Return a predicate matching the hot keys found in ``sample``, or None if there are none."""
    hot_key_rows = (
        sample.groupBy(key)
        .count()
        .filter(
            F.col("count")
            > max(rows_per_slice(sample.sparkSession) * SKEW_SAMPLE_FRACTION, 1)
        )
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    key_literals = ", ".join(f"{row[key]}L" for row in hot_key_rows)
    return F.expr(f"{key} IN ({key_literals})") if key_literals else None
