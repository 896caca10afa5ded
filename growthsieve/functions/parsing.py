"""Strict string parsers that return null for invalid input instead of raising.

Spark's casts are too permissive: they accept ``NaN``, ``1149D`` and ``0x1p3`` as numbers, and ``2025``
or ``2025-03-10 old`` as dates. Each cast is therefore guarded by a format check.
"""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, ltrim, replace, rtrim, substring, when

from growthsieve.functions import ColumnOrName, as_column
from growthsieve.functions.arithmetic import is_finite

_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"
_DIGITS_PATTERN = r"\A[0-9]+\z"


def readable_number(text: ColumnOrName) -> Column:
    """Parse a finite ASCII decimal as a double. Sign, decimal point, exponent and surrounding spaces are optional."""
    # Avoiding null checks keeps the generated code for ten such columns small enough for the JVM to compile.
    text = coalesce(text, lit(""))
    number = text.try_cast("double")
    # Besides decimals, the cast accepts only special literals, type suffixes, surrounding control characters and hex.
    # Rejecting those directly is much cheaper than a regex, which would dominate the runtime of every screening job.
    has_valid_ends = (ltrim(text) > " ") & lit("0123456789.").contains(
        substring(rtrim(text), -1, 1)
    )
    return when(
        has_valid_ends & ~text.contains("x") & ~text.contains("X") & is_finite(number),
        number,
    )


def grouped_number(text: ColumnOrName) -> Column:
    """Parse a number like :func:`readable_number`, allowing thousands separators."""
    return readable_number(replace(text, lit(",")))


def readable_date(text: ColumnOrName) -> Column:
    """Parse a valid year-month-day date. Month and day need not be zero-padded."""
    text = as_column(text)
    return when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def readable_id(text: ColumnOrName) -> Column:
    """Parse a digits-only string as a 64-bit integer."""
    text = as_column(text)
    return when(text.rlike(_DIGITS_PATTERN), text.try_cast("bigint"))
