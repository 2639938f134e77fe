"""Arithmetic and casts that return null instead of raising on invalid input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT64_LIMIT = 2.0**63


def is_finite(value: Column) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinities with null so that aggregates ignore them."""
    return F.when(is_finite(value), value)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, numerator / denominator)


def truncate_to_long(value: Column) -> Column:
    """Truncate a floating-point value to a long; NaN and values that overflow become null."""
    return F.when(value < _INT64_LIMIT, value.try_cast("long"))


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, ignoring surrounding spaces."""
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(r"\A[+-]?[0-9]+\z"), trimmed.try_cast("long"))


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, with full 64-bit precision."""
    return value - F.pmod(value, F.lit(step))


def two_decimals(value: Column) -> Column:
    """Format a number with two decimal places and no thousands separator, or 'N/A' for null.

    Rounding follows the double's exact binary value with ties to even, so 2.675 gives '2.67'.
    """
    return F.coalesce(
        F.call_function("format_number", value, F.lit("0.00")), F.lit("N/A")
    )
