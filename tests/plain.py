"""Pure-Python reference implementations of the parsing rules, used to verify Spark results."""

import math
import re
from datetime import date

_DECIMAL = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")


def reference_parse_number(text: str | None) -> float | None:
    return (
        float(text)
        if text and _DECIMAL.fullmatch(text) and math.isfinite(float(text))
        else None
    )


def reference_parse_date(text: str | None) -> date | None:
    match = re.fullmatch(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})", text or "")
    try:
        return match and date(*map(int, match.groups()))
    except ValueError:
        return None


def round_trip_shift_jis(text: str | None) -> str | None:
    """Replace characters that do not round-trip through Shift_JIS with "?". Return None for null or empty text."""
    if not text:
        return None
    decoded = text.encode("shift_jis", "replace").decode("shift_jis")
    return "".join(
        char if char == decoded_char else "?"
        for char, decoded_char in zip(text, decoded, strict=True)
    )
