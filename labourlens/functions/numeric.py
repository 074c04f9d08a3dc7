"""Ratios and rounding.

Rounding is half away from zero on the decimal value: a computed double is
first rounded to ten decimal places (so that 1.005 stored as 1.00499999...
still reads 1.005), then to the requested number of places.  Spark's decimal
``round`` rounds half up, i.e. away from zero.  Division by zero or by NULL
gives NULL (``try_divide``), never an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TEN_PLACES = "decimal(38,10)"


def round_half_up(value: Column, digits: int) -> Column:
    """Round a numeric column half away from zero, returning a double."""
    return F.round(value.try_cast(_TEN_PLACES), digits).cast("double")


def safe_ratio(numerator: Column, denominator: Column, scale: float = 1, digits: int = 2) -> Column:
    """``numerator / denominator * scale`` rounded; NULL on a NULL or zero divisor."""
    quotient = F.try_divide(numerator.cast("double"), denominator.cast("double"))
    if scale != 1:
        quotient = quotient * F.lit(float(scale))
    return round_half_up(quotient, digits)


def percent_change(current: Column, previous: Column, digits: int = 2) -> Column:
    """Change from ``previous`` in percent; NULL when previous is 0 or NULL."""
    return safe_ratio(current - previous, previous, 100, digits)
