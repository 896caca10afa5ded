"""Helpers for reading JSON values as strings without losing numeric precision.

For string fields, ``from_json`` converts fractional numbers through a double: ``1234567890123456.78`` loses its
last digit, and ``1e400`` becomes ``Infinity``. ``VARIANT`` does the same beyond 38 digits or with an exponent. To
avoid this, unsafe numbers are quoted as marker-prefixed strings before parsing and unquoted in the parsed values.
"""

import uuid

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Randomly generated per process, so it cannot collide with document content.
_NUMBER_MARKER = f"number-{uuid.uuid4().hex}:"
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# A double preserves any 15 digits, and integers are never converted through a double.
_SAFE_NUMBER_PATTERN = r"-?[0-9.]{1,16}+(?![0-9.eE])"
# Each match is anchored to the end of the previous one, so the scan is linear and skips digits inside strings.
_NEXT_UNSAFE_NUMBER_PATTERN = rf'\G((?:{_STRING_PATTERN}|[^"0-9-]++|{_SAFE_NUMBER_PATTERN})*+)(-?[0-9][0-9.eE+-]*+)'


def may_lose_precision(json_text: Column) -> Column:
    """Run a cheap pre-check that is false only if :func:`quote_unsafe_numbers` would be a no-op."""
    return json_text.rlike("[0-9](?:[0-9.]{16}|[eE])")


def quote_unsafe_numbers(json_text: Column) -> Column:
    """Replace long numbers and numbers with an exponent in valid JSON with marker-prefixed strings."""
    return regexp_replace(
        json_text, _NEXT_UNSAFE_NUMBER_PATTERN, f'$1"{_NUMBER_MARKER}$2"'
    )


def unquote_numbers(value: Column) -> Column:
    """Undo :func:`quote_unsafe_numbers` in a parsed number or nested JSON value, restoring the original literals."""
    return regexp_replace(value, f'"?{_NUMBER_MARKER}([^"]*+)"?', "$1")
