"""DuckDB SQL equivalents of the queries in :mod:`growthsieve.queries.quality`."""

from growthsieve.queries.common_sql import (
    date_range_sql,
    expand_template,
    is_business_day,
    latest_business_day,
)
from growthsieve.queries.ingest_sql import CURRENT_QUOTES, DATED_FEED
from growthsieve.schemas import QUOTE_VALUES

_LAST_QUOTE_DATES = (
    "SELECT code, max(quote_date) AS last_quote_date FROM daily_quotes GROUP BY code"
)

BUSINESS_DAY_CALENDAR = f"""
SELECT calendar_date, {is_business_day("calendar_date")} AS is_business_day,
    {latest_business_day("calendar_date")} AS latest_business_day,
    (SELECT count(DISTINCT code) FROM daily_quotes WHERE quote_date = calendar_date) AS quoted_codes,
    (SELECT count(DISTINCT disclosure_number) FROM fin_statements WHERE disclosed_date = calendar_date) AS filings
FROM (
    SELECT {date_range_sql("min(seen)", "max(seen)")} AS calendar_date
    FROM (SELECT quote_date AS seen FROM daily_quotes UNION SELECT disclosed_date FROM fin_statements))"""

FILING_BUSINESS_DAYS = f"""
SELECT *, {is_business_day("disclosed_date")} AS is_business_day,
    {latest_business_day("disclosed_date")} AS latest_business_day,
    (SELECT holiday_name FROM market_holidays WHERE holiday_date = disclosed_date) AS holiday_name
FROM (SELECT DISTINCT disclosure_number, code, disclosed_date FROM fin_statements)"""

QUOTE_FRESHNESS = f"""
WITH codes AS (
    SELECT code, last_quote_date, {latest_business_day("DATE '2025-05-14'")} AS target
    FROM ({_LAST_QUOTE_DATES}) FULL JOIN companies USING (code)),
lags AS (
    SELECT code, count(*) AS missed
    FROM (SELECT code, {date_range_sql("last_quote_date + 1", "target")} AS since FROM codes)
    WHERE {is_business_day("since")} GROUP BY code)
SELECT code, last_quote_date, if(last_quote_date IS NULL, NULL, coalesce(missed, 0))::INT AS days_behind,
    coalesce(last_quote_date >= target, false) AS is_current,
    coalesce(bool_or(last_quote_date >= target) OVER (), false) AS table_is_current
FROM codes LEFT JOIN lags USING (code)"""

MISSING_QUOTE_SPELLS = f"""
WITH expected AS (
    SELECT *, row_number() OVER (PARTITION BY code ORDER BY quote_date) AS place
    FROM (
        SELECT code, {date_range_sql("min(quote_date)", "max(quote_date)")} AS quote_date
        FROM daily_quotes GROUP BY code)
    WHERE {is_business_day("quote_date")})
SELECT code, min(quote_date) AS first_missing, max(quote_date) AS last_missing, count(*)::INT AS missing_days
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY code ORDER BY quote_date) AS spell
    FROM expected ANTI JOIN daily_quotes USING (code, quote_date))
GROUP BY code, spell"""

LATE_QUOTE_AUDIT = f"""
SELECT feed_seq, feed.code, feed.quote_date, CASE
        WHEN feed.code IS NULL OR feed.quote_date IS NULL THEN 'invalid'
        WHEN last_quote_date IS NULL THEN 'unknown_code'
        WHEN held.code IS NULL THEN 'missing_day'
        WHEN {expand_template("(feed.@ IS NOT DISTINCT FROM held.@)", QUOTE_VALUES, " AND ")} THEN 'repeat'
        ELSE 'correction' END AS reason,
    feed.close_price AS feed_close, held.close_price AS stored_close
FROM ({DATED_FEED}) feed LEFT JOIN ({_LAST_QUOTE_DATES}) marks ON marks.code = feed.code
LEFT JOIN ({CURRENT_QUOTES}) held ON held.code = feed.code AND held.quote_date = feed.quote_date
WHERE (feed.quote_date > last_quote_date) IS NOT TRUE"""

QUOTE_QUALITY_AUDIT = f"""
SELECT * FROM (
    SELECT code, count(*) AS stored_rows, count(DISTINCT quote_date) AS quote_days,
        count(*) - count(DISTINCT load_seq) AS repeated_rows,
        count(DISTINCT load_seq) - count(DISTINCT quote_date) AS superseded_rows
    FROM daily_quotes GROUP BY code)
JOIN (
    SELECT code, count(*) FILTER (close_price IS NULL) AS no_trade_days,
        count(*) FILTER (open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0
            OR high_price < low_price OR volume < 0) AS bad_value_days,
        count(*) FILTER (NOT {is_business_day("quote_date")}) AS closed_days
    FROM ({CURRENT_QUOTES}) GROUP BY code) USING (code)"""
