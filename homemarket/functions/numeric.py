"""Numeric expressions that return null instead of raising an error or producing NaN."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from homemarket.functions.logic import Expression, as_column, only_if


def finite(value: Expression) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    value = as_column(value)
    return only_if(F.abs(value) < math.inf, value)


def safe_divide(dividend: Expression, divisor: Expression) -> Column:
    """Return the quotient, or null if the divisor is zero or null. Negative divisors are allowed."""
    return F.try_divide(as_column(dividend), as_column(divisor))


def positive_ratio(dividend: Expression, divisor: Expression) -> Column:
    """Return the quotient if the divisor is positive, otherwise null."""
    divisor = as_column(divisor)
    return only_if(divisor > 0, safe_divide(dividend, divisor))


def round_half_even(value: Expression, decimals: int = 0) -> Column:
    """Scale by a power of ten, round to the nearest integer with ties to even, and scale back.

    This matches NumPy. ``bround`` uses the decimal representation instead and rounds 1.015 to 1.02, not 1.01.
    """
    scale = 10.0**decimals
    return F.rint(as_column(value) * scale) / scale
