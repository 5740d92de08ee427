"""Helpers for running Python text-processing functions over Arrow batches in Spark tasks."""

import sys
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

# Pickle this package's functions by value so it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__package__])


def make_arrow_udf(
    spark: SparkSession,
    function: Callable,
    returns: str,
    setup: Callable | None = None,
    batched: bool = False,
) -> Callable[..., Column]:
    """Wrap a Python function as an Arrow UDF. Numeric array values are passed as NumPy arrays.

    ``setup`` runs once per Python worker, and its result is passed as the function's first argument.
    That state is reused across tasks and may hold caches, but results must not depend on them.
    If ``batched`` is true, the function takes whole Arrow arrays and returns the batch's results.
    """
    limit_arrow_batch_size(spark)
    return_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(return_type)
    # Each worker keeps its own copy of a broadcast value for as long as its tasks use it.
    worker_state = spark.sparkContext.broadcast([]) if setup else None

    def evaluate(*columns: pa.Array) -> pa.Array:
        if worker_state and not worker_state.value:
            worker_state.value.append(setup())
        bound_fn = partial(function, *worker_state.value) if worker_state else function
        results = (
            bound_fn(*columns)
            if batched
            else list(map(bound_fn, *map(_iter_values, columns)))
        )
        return pa.array(results, arrow_type)

    # Mark as nondeterministic so the optimizer does not rerun the UDF for each filter on its result.
    return F.arrow_udf(evaluate, return_type).asNondeterministic()


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns."""
    temp_col = f"fields_{uuid4().hex}"
    struct_df = rows.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: F.col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def expand(
    rows: DataFrame, function: Callable[..., Sequence[np.ndarray]], returns: str
) -> DataFrame:
    """Flat-map each row, repeating its first column and passing the others to ``function``.

    The function returns one array per column of ``returns``, all of the same length.
    """

    def expand_batch(*columns: Iterator) -> list[np.ndarray]:
        results = list(map(function, *columns))
        row_indices = np.repeat(
            np.arange(len(results)), [len(result[0]) for result in results]
        )
        return [row_indices, *map(np.concatenate, zip(*results))]

    return expand_batches(rows, expand_batch, returns)


def expand_batches(
    rows: DataFrame, function: Callable[..., Sequence[np.ndarray]], returns: str
) -> DataFrame:
    """Like ``expand``, but per batch. ``function`` returns input row indices as its first array."""
    limit_arrow_batch_size(rows.sparkSession)
    schema = DataType.fromDDL(f"{' '.join(rows.dtypes[0])}, {returns}")
    arrow_schema = to_arrow_schema(schema)

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices, *columns = function(*map(_iter_values, batch.columns[1:]))
            yield pa.record_batch(
                [batch[0].take(row_indices), *columns], schema=arrow_schema
            )

    return rows.mapInArrow(evaluate, schema)


def _iter_values(column: pa.Array) -> Iterator:
    if pa.types.is_list(column.type):
        return (
            x.values.to_numpy(zero_copy_only=False) if x.is_valid else None
            for x in column
        )
    return (value.as_py() for value in column)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already set, as text grows severalfold in Python memory."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, str(BATCH_BYTES))
