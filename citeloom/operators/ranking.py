"""Top-k selection and row numbering without sorting a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from citeloom.sources.scratch import broadcast_if_small, materialize

Order = Sequence[Column | str]

SLICE_COLUMN = "_slice"


def top(df: DataFrame, order_by: Order, limit: int) -> DataFrame:
    """Return the top ``limit`` rows by ``order_by``, with a 1-based rank in ``place``.

    Each task applies the limit locally, so the window processes at most ``limit`` rows.
    """
    top_rows = df.orderBy(*order_by).limit(limit)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_per_group(
    df: DataFrame, group: Sequence[str], order_by: Order, limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with a 1-based rank in ``place``.

    Spark applies the limit in every map task, so few rows are shuffled even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_range_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Range-partition rows into roughly equal slices and add the partition id as ``SLICE_COLUMN``.

    Range boundaries are sampled, so materialize any derived DataFrame before reusing it.
    """
    return df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )


def with_row_number(
    df: DataFrame, output_col: str, order_by: Order, group: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based row numbers within groups of any size. ``order_by`` must be a total ordering.

    Rows are numbered within sorted range partitions, then offset by their group's row count in
    earlier partitions. Only those per-partition counts pass through a window.
    """
    sorted_df = materialize(
        with_range_slices(df, [*group, *order_by])
        .sortWithinPartitions(*group, *order_by)
        .withColumn("_serial", F.monotonically_increasing_id())
    ).withColumn("_piece", F.struct(SLICE_COLUMN, *group))
    cumulative_window = Window.partitionBy(
        *(f"_piece.{column}" for column in group)
    ).orderBy("_piece")
    offsets = broadcast_if_small(
        sorted_df.groupBy("_piece")
        .agg(F.count("*").alias("size"), F.max("_serial").alias("last"))
        .select(
            "_piece",
            (F.sum("size").over(cumulative_window) - F.col("last")).alias("_shift"),
        )
    )
    row_number = (F.col("_serial") + F.col("_shift")).alias(output_col)
    return sorted_df.join(offsets, "_piece").select(*df.columns, row_number)
