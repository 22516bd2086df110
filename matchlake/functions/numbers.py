"""Null-safe and zero-safe arithmetic, and the two rounding modes used in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, rint, try_divide


def null_to_zero(value: Column | str) -> Column:
    """Replace nulls in ``value`` with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Return the sum of the non-null values, or 0 if there are none."""
    return null_to_zero(F.sum(value))


def totals(*column_names: str) -> list[Column]:
    """Return the ``total`` of each column, aliased to its original name."""
    return [total(name).alias(name) for name in column_names]


def percentage(numerator: str, denominator: str) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return try_divide(col(numerator) * 100.0, denominator)


def round_half_away(value: Column, decimals: int) -> Column:
    """Scale the double and round half away from zero, matching SQL engines.

    Spark's ``round(value, decimals)`` uses the decimal string representation and gives different
    results for ratios such as 41/40.
    """
    return F.round(value * 10**decimals) / 10**decimals


def round_half_even(value: Column, decimals: int) -> Column:
    """Scale the double and round half to even, matching DataFrame libraries."""
    # Adding zero normalizes -0.0 to 0.0.
    return rint(value * 10**decimals) / 10**decimals + 0.0
