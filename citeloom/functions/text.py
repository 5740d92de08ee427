"""String cleaning, matching and tokenization."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTER_OR_DIGIT = r"\p{L}\p{Nd}"


def null_if_empty_string(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = F.col(text) if isinstance(text, str) else text
    return F.when(text != "", text)


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Return whether the text contains any of the substrings, or null for null input."""
    return reduce(operator.or_, (text.contains(substring) for substring in substrings))


def words(text: Column | str) -> Column:
    """Split the text into lowercase alphanumeric tokens, preserving order and duplicates."""
    return F.regexp_extract_all(F.lower(text), F.lit(f"[{_LETTER_OR_DIGIT}]+"), 0)


def normalize_alphanumeric(text: Column | str) -> Column:
    """Lowercase the text and remove non-alphanumeric characters."""
    return F.regexp_replace(F.lower(text), f"[^{_LETTER_OR_DIGIT}]+", "")


def pieces(text: Column | str, length: int) -> Column:
    """Return the distinct character n-grams of the given length."""
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))."), 1)
    )


def word_trigrams(text: Column | str) -> Column:
    """Return the distinct character trigrams of words padded as ``"  word "``; never null."""
    padded = F.regexp_replace(F.concat_ws("|", words(text)), "[^|]+", "  $0 ")
    return F.array_distinct(F.regexp_extract_all(padded, F.lit("(?=([^|]{3}))."), 1))
