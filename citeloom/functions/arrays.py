"""Null-safe helpers for array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def length_or_zero(collection: Column | str) -> Column:
    """Return the size of an array or map, or 0 if it is null."""
    return F.greatest(F.size(collection), F.lit(0))


def null_if_empty(items: Column) -> Column:
    """Return the array, or null if it is empty."""
    return F.when(F.size(items) > 0, items)


def filter_non_empty(strings: Column | str) -> Column:
    """Remove nulls and empty strings from an array, preserving order and duplicates."""
    return F.filter(strings, lambda text: text != "")
