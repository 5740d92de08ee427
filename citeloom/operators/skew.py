"""Salted joins for skewed keys.

Adaptive query execution splits a hot key in a join of two scanned tables. It cannot do so for a
window, or for a join with an aggregate or with pre-partitioned rows. The operators use these
helpers in those cases. Only hot keys are salted, so the other side grows by a few rows per hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.sources.scratch import materialize

ROWS_PER_SLICE_SETTING = "spark.citeloom.rowsPerSlice"
DEFAULT_ROWS_PER_SLICE = 20_000
MAX_SLICES = 4096
# Keys beyond this limit each hold under 0.1% of the rows and are joined without salting.
MAX_HOT_KEYS = 1000

SALT_COLUMN = "_salt"


def add_salt(df: DataFrame, size: str, spread_by: Sequence[str]) -> DataFrame:
    """Assign each row a salt bucket. ``size`` is a SQL expression for its key's row count."""
    num_salts = _slice_count(df.sparkSession, size)
    return df.withColumn(
        SALT_COLUMN, F.expr(f"pmod({_hash_expr(spread_by)}, {num_salts})")
    )


def replicate_per_salt(df: DataFrame, size: str) -> DataFrame:
    """Replicate each key's row for every salt that ``add_salt`` can assign to that key."""
    num_salts = _slice_count(df.sparkSession, size)
    return df.withColumn(SALT_COLUMN, F.expr(f"explode(sequence(0, {num_salts} - 1))"))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    size: str | None = None,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join to a lookup table with one row per key, salting any hot keys.

    ``spread_by`` names columns that distinguish rows with the same key. If ``lookup`` has a column
    with each key's row count, pass its name as ``size`` to avoid recounting.
    """
    key = list(key)
    key_counts = lookup.select(*key, size) if size else df.groupBy(*key).count()
    hot_keys = dict(
        key_counts.toDF(*key, "_rows")
        .filter(f"_rows > {rows_per_slice(df.sparkSession)}")
        .orderBy(F.desc("_rows"))
        .selectExpr(_hash_expr(key), "_rows")
        .take(MAX_HOT_KEYS)
    )
    if not hot_keys:
        return df.join(lookup, key, how)
    if df.select(key).dtypes != lookup.select(key).dtypes:
        raise TypeError(f"{key} must have the same types on both sides to hash alike")
    entries = ", ".join(
        f"{key_hash}L, {count}L" for key_hash, count in hot_keys.items()
    )
    hashes = ", ".join(f"{key_hash}L" for key_hash in hot_keys)
    size_expr = (
        f"if({_hash_expr(key)} IN ({hashes}), map({entries})[{_hash_expr(key)}], 1)"
    )
    replicated = replicate_per_salt(lookup, size_expr)
    return (
        add_salt(df, size_expr, spread_by)
        .join(replicated, [*key, SALT_COLUMN], how)
        .drop(SALT_COLUMN)
    )


def with_group_totals(
    df: DataFrame,
    key: Sequence[str],
    size: str,
    *aggregates: Column,
    spread_by: Sequence[str],
    min_size: int = 1,
) -> DataFrame:
    """Add the group size and any other group aggregates to each row.

    This replaces a window over the group, which would put a skewed group into a single task. Rows
    with a null key and rows in groups smaller than ``min_size`` are dropped.
    """
    groups = (
        df.dropna(subset=list(key))
        .groupBy(*key)
        .agg(F.count("*").alias(size), *aggregates)
        .filter(F.col(size) >= min_size)
    )
    return salted_join(df, materialize(groups), key, spread_by, size)


def rows_per_slice(spark: SparkSession) -> int:
    """Return the target number of rows per slice (one salt bucket of a key)."""
    return int(spark.conf.get(ROWS_PER_SLICE_SETTING, str(DEFAULT_ROWS_PER_SLICE)))


def _slice_count(spark: SparkSession, size: str) -> str:
    return f"least(greatest(ceil({size} / {rows_per_slice(spark)}), 1), {MAX_SLICES})"


def _hash_expr(columns: Sequence[str]) -> str:
    return f"xxhash64({', '.join(columns)})"
