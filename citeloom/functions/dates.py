"""Strict parsing of date and timestamp strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[T ]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"Z|[+-]\d{2}:\d{2}"


def parse_timestamp(text: Column | str) -> Column:
    """Parse ``yyyy-MM-dd`` with an optional time, returning null for any other input.

    A time zone suffix is dropped, not applied. The format is validated first because a plain
    cast would also accept partial dates such as ``2025`` and ``2025-06``.
    """
    local_timestamp = F.regexp_extract(
        text, rf"\A({_DATE_PATTERN}(?:\z|{_TIME_PATTERN}))(?:{_TIMEZONE_PATTERN})?\z", 1
    )
    return local_timestamp.try_cast("timestamp_ntz")


def parse_date(text: Column | str) -> Column:
    """Parse a date from any string that ``parse_timestamp`` accepts."""
    return parse_timestamp(text).cast("date")
