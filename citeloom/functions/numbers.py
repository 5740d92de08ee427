"""Helpers for counts, scores and ratios with half-up or half-even rounding."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clamp_non_negative(count: Column | str) -> Column:
    """Replace null and negative values with 0."""
    return F.greatest(count, F.lit(0))


def score_or_zero(score: Column) -> Column:
    """Replace null and NaN scores with 0."""
    zero = F.lit(0.0)
    return F.coalesce(F.nanvl(score, zero), zero)


def sum_or_zero(values: Column | str) -> Column:
    """Sum the values in a group, returning 0 if there are no non-null values."""
    return F.coalesce(F.sum(values), F.lit(0))


def exact_ratio(numerator: Column, denominator: Column, decimals: int) -> Column:
    """Divide integers, rounding ties away from zero; return null if the denominator is 0.

    Uses decimal arithmetic because 201/200 is slightly below 1.005 as a double.
    """
    return F.round(
        F.try_divide(numerator.cast("decimal(20,0)"), denominator), decimals
    ).cast("double")


def exact_mean(values: Column | str) -> Column:
    """Average the non-null integers in a group, rounding to two decimal places."""
    return exact_ratio(F.sum(values), F.count(values), 2)


def exact_percentage(part: Column, total: Column) -> Column:
    """Return a percentage rounded half-up to one decimal place: 1 of 16 is 6.3."""
    return exact_ratio(part * 100, total, 1)


def percentage_half_even(part: Column, total: Column) -> Column:
    """Return a percentage rounded half-even to one decimal, as in the charts: 1 of 16 is 6.2."""
    return F.rint(part / total * 100 * 10) / 10
