"""Range partitioning by key, so that a batch reads and rewrites only a few partitions of a table.

Each partition is a standard ``partitionBy`` directory, sorted by key. Its lower bound is a key
whose hash is divisible by the target row count. The average partition size therefore stays constant
as the table grows, regardless of key distribution, and no job is needed to split partitions. A
skewed value in a leading key column, such as a prolific author, simply spans many partitions.
"""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from citeloom.sources.paths import SharedPath

PARTITION_ROWS_SETTING = "spark.citeloom.partitionRows"
DEFAULT_PARTITION_ROWS = 500_000
# Partitions are split into files of this many rows so that tasks can read them in parallel.
FILE_ROWS = 50_000

# Lower bound of the first partition.
MIN_KEY = ""

_PARTITION_COLUMN = "key_range"
_BOUND_COLUMNS = ("low", "high")
# The key separator is the lowest-sorting character, so all keys with the same leading columns sort
# between that prefix and the prefix followed by the next-lowest character.
_JOINT, _PAST_JOINT = "\x00", "\x01"


@dataclass(frozen=True)
class KeyRanges:
    """Range partitions on ``key`` of about ``rows`` rows each, identified by their lower bounds."""

    key: Sequence[str]
    rows: int

    @classmethod
    def configured(cls, spark: SparkSession, key_columns: Sequence[str]) -> "KeyRanges":
        """Create key ranges using the target partition size from the session config."""
        target_rows = spark.conf.get(
            PARTITION_ROWS_SETTING, str(DEFAULT_PARTITION_ROWS)
        )
        return cls(list(key_columns), int(target_rows))

    def touched(self, lower_bounds: Iterable[str], keys_df: DataFrame) -> set[str]:
        """Return the lower bounds of the partitions the keys fall into, including new partitions.

        ``keys_df`` must have the key columns or a prefix of them. Only a few values per partition
        are collected to the driver, regardless of the number of keys.
        """
        if keys_df.columns != list(self.key[: len(keys_df.columns)]):
            raise ValueError(
                f"{keys_df.columns} are not the leading columns of the key {self.key}"
            )
        sorted_bounds = sorted({MIN_KEY, *lower_bounds})
        encoded_key = _encode_key(keys_df.columns)
        is_full_key = len(keys_df.columns) == len(self.key)
        endpoints = (
            [encoded_key]
            if is_full_key
            else [encoded_key, F.concat(encoded_key, F.lit(_PAST_JOINT))]
        )
        is_boundary = F.lit(is_full_key) & (F.xxhash64(encoded_key) % self.rows == 0)
        ranges_df = keys_df.select(*endpoints, F.when(is_boundary, encoded_key)).toDF(
            *_BOUND_COLUMNS[: len(endpoints)], "start"
        )
        for bound_column in _BOUND_COLUMNS[: len(endpoints)]:
            ranges_df = _assign_range_index(
                ranges_df, F.col(bound_column), sorted_bounds, bound_column
            )
        affected_bounds = set()
        for *indices, boundary in ranges_df.distinct().collect():
            affected_bounds.update(
                sorted_bounds[indices[0] : indices[-1] + 1],
                () if boundary is None else [boundary],
            )
        return affected_bounds

    def write(
        self,
        df: DataFrame,
        lower_bounds: Iterable[str],
        output_dir: str,
        gather: bool = True,
        order: Sequence[str] = (),
        options: Mapping[str, str] | None = None,
    ) -> dict[str, str]:
        """Write to a new directory; return each non-empty partition's subdirectory by lower bound.

        If ``gather`` is true, rows are first shuffled by key range; otherwise each task writes its
        own rows. Files are sorted by ``order``, which defaults to the key columns. ``options`` are
        passed to the Parquet writer.
        """
        sorted_bounds = sorted({MIN_KEY, *lower_bounds})
        indexed_df = _assign_range_index(
            df, _encode_key(self.key), sorted_bounds, _PARTITION_COLUMN
        )
        (
            (indexed_df.hint("rebalance", _PARTITION_COLUMN) if gather else indexed_df)
            .sortWithinPartitions(_PARTITION_COLUMN, *(order or self.key))
            .write.options(**(options or {}))
            .partitionBy(_PARTITION_COLUMN)
            .parquet(output_dir)
        )
        written_names = set(SharedPath(df.sparkSession, output_dir).names())
        subdirs = {
            bound: f"{_PARTITION_COLUMN}={index}"
            for index, bound in enumerate(sorted_bounds)
        }
        return {
            bound: subdir
            for bound, subdir in subdirs.items()
            if subdir in written_names
        }


def _encode_key(columns: Sequence[str]) -> Column:
    key_parts = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.concat_ws(_JOINT, *key_parts) if len(key_parts) > 1 else key_parts[0]


def _assign_range_index(
    df: DataFrame, text: Column, lower_bounds: Sequence[str], output_column: str
) -> DataFrame:
    """Set ``output_column`` to the index of the last lower bound <= ``text``, using binary search.

    Each step is a projection so that Spark can use codegen; a loop over an array would be
    interpreted.
    """
    bounds_array = F.from_json(F.lit(json.dumps(lower_bounds)), "array<string>")
    search_key = F.col("_sought")
    index = F.col("_number")
    search_df = df.withColumns({"_sought": text, "_number": F.lit(0)})
    for step in (
        1 << power for power in reversed(range(len(lower_bounds).bit_length()))
    ):
        next_index = F.when(
            F.get(bounds_array, index + step) <= search_key, index + step
        ).otherwise(index)
        search_df = search_df.withColumn("_number", next_index)
    return search_df.withColumn(output_column, index).drop("_sought", "_number")
