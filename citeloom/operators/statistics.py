"""Column profiling: missing data, ranges, lengths and dominant values.

The first pass aggregates each column into a few metrics and two small sketches. The second computes
exact counts for the few heavy-hitter candidates from the sketches. No full column is ever shuffled.
"""

import math
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NumericType,
    StringType,
    TimestampNTZType,
)

from citeloom.session import run_concurrently
from citeloom.sources.tables import create_literal_df

# A value is dominant if it is the most frequent and makes up at least 1/N of its column's values.
DOMINANT_SHARE_DENOMINATOR = 100
# 2^14 buckets estimate the distinct count with a standard error of 0.8%.
_HLL_PRECISION = 14
# With this many counters, the sketch overcounts by at most 0.1% of all values and never undercounts.
_SKETCH_COUNTERS = 3_000

_SORT_KEY_TYPE = "decimal(38,10)"
_STATS_SCHEMA = """table_name string, column_name string, row_count bigint, null_count bigint,
    empty_count bigint, distinct_count bigint, min_value string, max_value string, max_length int,
    top_value string, top_count bigint"""


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per column of each table, including empty tables.

    Array columns are profiled by element, and nulls do not count as values. ``distinct_count`` is
    approximate; all other metrics are exact. ``top_value`` is null unless a value is dominant, with
    ties broken by the smallest value. Values are compared in their own type, then cast to strings.
    """
    spark = next(iter(tables.values())).sparkSession
    profiles = run_concurrently(
        spark, *(partial(_profile_table, *table) for table in tables.items())
    )
    return create_literal_df(spark, sum(profiles, []), _STATS_SCHEMA)


def _profile_table(table_name: str, rows: DataFrame) -> list[dict]:
    array_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, ArrayType)
    ]
    scalar_dfs = [
        rows.drop(*array_cols),
        *(rows.select(F.explode(name).alias(name)) for name in array_cols),
    ]
    jobs = [partial(_scalar_column_stats, df) for df in scalar_dfs if df.columns]
    *scalar_stats, array_stats = run_concurrently(
        rows.sparkSession, *jobs, partial(_array_column_stats, rows, array_cols)
    )
    stats = reduce(dict.__or__, scalar_stats)
    return [
        {"table_name": table_name, "column_name": name}
        | stats[name]
        | array_stats.get(name, {})
        for name in rows.columns
    ]


def _array_column_stats(rows: DataFrame, names: list[str]) -> dict[str, dict]:
    """Compute completeness counts for array columns, per row rather than per element."""
    return _collect_aggregates(
        rows,
        {
            name: _completeness_aggregates(rows[name], F.size(name) == 0)
            for name in names
        },
    )


def _scalar_column_stats(values: DataFrame) -> dict[str, dict]:
    """Compute statistics for non-array columns."""
    aggregates = {
        field.name: _value_aggregates(values[field.name], field.dataType)
        for field in values.schema
    }
    stats = _collect_aggregates(values, aggregates)
    candidates = {
        name: _heavy_hitter_candidates(col_stats) for name, col_stats in stats.items()
    }
    for top in _most_frequent(
        values, {name: hashes for name, hashes in candidates.items() if hashes}
    ):
        if (
            top.top_count * DOMINANT_SHARE_DENOMINATOR
            >= stats[top.column_name]["value_count"]
        ):
            stats[top.column_name] |= top.asDict()
    return stats


def _collect_aggregates(
    rows: DataFrame, aggregates: Mapping[str, Mapping[str, Column]]
) -> dict[str, dict]:
    structs = [
        F.struct(*(value.alias(metric) for metric, value in metrics.items())).alias(
            name
        )
        for name, metrics in aggregates.items()
    ]
    return rows.agg(*structs).first().asDict(recursive=True) if structs else {}


def _completeness_aggregates(column: Column, is_empty: Column) -> dict[str, Column]:
    total = F.count("*")
    empty_count = F.count_if(is_empty)
    return {
        "row_count": total,
        "null_count": total - F.count(column),
        "empty_count": empty_count,
    }


def _value_aggregates(value: Column, dtype: DataType) -> dict[str, Column]:
    length = F.length(value if isinstance(dtype, StringType) else F.lit(None))
    value_hash = F.when(value.isNotNull(), F.xxhash64(value))
    sketch_size = (F.lit(2 * DOMINANT_SHARE_DENOMINATOR), F.lit(_SKETCH_COUNTERS))
    return _completeness_aggregates(value, length == 0) | {
        "value_count": F.count(value),
        "distinct_count": F.hll_sketch_estimate(
            F.hll_sketch_agg(value_hash, _HLL_PRECISION)
        ),
        "min_value": _format_value(F.min(value), dtype),
        "max_value": _format_value(F.max(value), dtype),
        "max_length": F.max(length),
        "frequent": F.call_function("approx_top_k", value_hash, *sketch_size),
    }


def _heavy_hitter_candidates(col_stats: dict) -> list[int]:
    """Return the hashes of the values that could be dominant, given their estimated counts."""
    counts = {entry["item"]: entry["count"] for entry in col_stats.pop("frequent")}
    counts.pop(None, None)
    min_count = math.ceil(col_stats["value_count"] / DOMINANT_SHARE_DENOMINATOR)
    threshold = max(min_count, max(counts.values(), default=0) - min_count // 2)
    return [value_hash for value_hash, count in counts.items() if count >= threshold]


def _most_frequent(values: DataFrame, candidates: Mapping[str, list[int]]) -> list[Row]:
    """Return each column's ``top_value`` and exact ``top_count`` among its candidate hashes."""

    def match_candidate(name: str) -> Column:
        value = values[name]
        dtype = values.schema[name].dataType
        sort_key = (value if isinstance(dtype, NumericType) else F.lit(None)).try_cast(
            _SORT_KEY_TYPE
        )
        formatted = _format_value(value, dtype).alias("top_value")
        hashes = ", ".join(f"{value_hash}L" for value_hash in candidates[name])
        return F.when(
            value.isNotNull() & F.expr(f"xxhash64(`{name}`) IN ({hashes})"),
            F.struct(
                F.lit(name).alias("column_name"), sort_key.alias("number"), formatted
            ),
        )

    if not candidates:
        return []
    return (
        values.select(
            F.inline(F.array_compact(F.array(*map(match_candidate, candidates))))
        )
        .groupBy("column_name", "number", "top_value")
        .count()
        .groupBy("column_name")
        .agg(
            F.expr("min_by(top_value, struct(-count, number, top_value)) AS top_value"),
            F.max("count").alias("top_count"),
        )
        .collect()
    )


def _format_value(value: Column, dtype: DataType) -> Column:
    """Cast a value to string. NTZ timestamps get six decimals and ignore the session time zone."""
    text = value.cast("string")
    if not isinstance(dtype, TimestampNTZType):
        return text
    seconds, fraction = (F.split_part(text, F.lit("."), F.lit(part)) for part in (1, 2))
    return F.concat(seconds, F.lit("."), F.rpad(fraction, 6, "0"))
