"""Floating-point arithmetic with explicit rules for zero divisors, infinities and NaN.

Spark orders NaN above every number, so ``NaN > x`` is true and ``min`` already skips NaN, while ``max``
needs :func:`max_skipping_nan`.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, nanvl, when

from growthsieve.functions import ColumnOrName, as_column

# Prices within this tolerance are treated as equal, so floating-point summation error cannot flip a comparison.
PRICE_TOLERANCE = 1e-6


def is_finite(value: ColumnOrName) -> Column:
    """Return true for finite numbers, false for NaN and infinities, and null for null."""
    return F.abs(value) < math.inf


def ieee_divide(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Divide, returning infinity with the dividend's sign for a zero divisor, and NaN for 0/0."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return when(divisor == 0, dividend * math.inf).otherwise(dividend / divisor)


def max_skipping_nan(value: ColumnOrName) -> Column:
    """Return the group maximum ignoring NaN, or NaN if all non-null values are NaN."""
    return coalesce(F.max(nanvl(value, lit(None))), F.max(value))


def exceeds_with_tolerance(value: ColumnOrName, threshold: ColumnOrName) -> Column:
    """Return whether ``value`` exceeds ``threshold`` by more than :data:`PRICE_TOLERANCE`."""
    return as_column(value) - as_column(threshold) > PRICE_TOLERANCE


def positive_or_null(value: ColumnOrName) -> Column:
    """Return the value if positive, otherwise null, for use as a divisor or logarithm argument."""
    value = as_column(value)
    return when(value > 0, value)


def clamp(value: ColumnOrName, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``, returning null for NaN and null."""
    number = nanvl(value, lit(None))
    return when(number < low, low).when(number > high, high).otherwise(number)
