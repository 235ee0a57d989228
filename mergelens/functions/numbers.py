"""Integer arithmetic helpers for rounding without floating-point error."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def quotient(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating toward zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def quotient_up(dividend: Column, divisor: Column | int) -> Column:
    """Apply ceiling division to a non-negative dividend and a positive divisor."""
    return quotient(dividend + divisor - 1, divisor)


def nearest_quotient(dividend: Column, divisor: Column | int) -> Column:
    """Divide and round to the nearest integer, with ties away from zero. Return null if ``divisor`` is 0."""
    magnitude = quotient(
        2 * F.abs(dividend) + divisor, F.nullifzero(2 * F.lit(divisor))
    )
    return F.when(dividend < 0, -magnitude).otherwise(magnitude)


def percentage(part: Column, total: Column) -> Column:
    """Return the unrounded percentage, or null if ``total`` is 0."""
    return F.try_divide(part, total) * 100


def rounded_percentage(part: Column, total: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded exactly to two decimal places."""
    return nearest_quotient(part * 10_000, total) / 100
