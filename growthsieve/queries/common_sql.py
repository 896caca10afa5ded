"""DuckDB expressions shared by the ``*_sql`` modules."""

from collections.abc import Iterable


def number(text: str) -> str:
    """Return SQL that parses a finite ASCII decimal as a double, or yields null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST(trim({text}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def day(text: str) -> str:
    """Return SQL that parses a year-month-day string as a date, or yields null if it is invalid."""
    pattern = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"
    is_valid_format = (
        f"regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000')"
    )
    return f"CASE WHEN {is_valid_format} THEN TRY_CAST({text} AS DATE) END"


def divide(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields signed infinity or NaN when the divisor is zero."""
    return f"""(CASE WHEN ({divisor}) <> 0 THEN ({dividend}) / ({divisor})
        WHEN ({divisor}) = 0 AND ({dividend}) > 0 THEN 'inf'::DOUBLE
        WHEN ({divisor}) = 0 AND ({dividend}) < 0 THEN '-inf'::DOUBLE
        WHEN ({divisor}) = 0 AND ({dividend}) = 0 THEN 'nan'::DOUBLE END)"""


def is_business_day(date: str) -> str:
    """Return a SQL predicate that is true for weekdays that are not market holidays."""
    return f"(isodow({date}) <= 5 AND {date} NOT IN (SELECT holiday_date FROM market_holidays))"


def latest_business_day(date: str) -> str:
    """Return SQL for the latest business day in the 30 days ending on ``date``, falling back to ``date``."""
    return f"""coalesce((
        SELECT max(candidate) FROM (SELECT {date} - back::INT AS candidate FROM range(30) AS offsets(back))
        WHERE {is_business_day("candidate")}), {date})"""


def date_range_sql(start_date: str, end_date: str) -> str:
    """Return SQL that generates one row per date from ``start_date`` to ``end_date``, inclusive."""
    return f"unnest(generate_series({start_date}, {end_date}, INTERVAL 1 DAY))::DATE"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Substitute each name for ``@`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)
