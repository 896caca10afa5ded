"""DuckDB SQL equivalents of the final output tables of :mod:`growthsieve.queries.streams`."""

from growthsieve.queries.changes_sql import COHORT_CHANGES
from growthsieve.queries.common_sql import expand_template
from growthsieve.queries.fundamentals_sql import IS_QUARTERLY, LATEST_QUARTERLY_FILINGS
from growthsieve.queries.ingest_sql import (
    DATED_FEED,
    RESPONSE_OUTCOMES,
    QUOTE_VALUE_COLUMNS,
)
from growthsieve.queries.prices_sql import TECHNICAL_INDICATOR_TABLE
from growthsieve.queries.screening_sql import categories_as_of_sql
from growthsieve.schemas import AMOUNTS

STREAM_COHORT_CHANGES = COHORT_CHANGES

ACCEPTED_FEED = f"""
WITH feed AS (SELECT * FROM ({DATED_FEED}) WHERE code IS NOT NULL AND quote_date IS NOT NULL)
SELECT * FROM feed
WHERE NOT EXISTS (FROM daily_quotes held WHERE held.code = feed.code AND held.quote_date >= feed.quote_date)
    AND NOT EXISTS (
        FROM feed earlier WHERE earlier.code = feed.code AND earlier.delivery_date < feed.delivery_date
            AND earlier.quote_date >= feed.quote_date)
QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY code, quote_date)"""

STREAM_QUOTE_REFRESH = f"SELECT code, quote_date, delivery_date, {QUOTE_VALUE_COLUMNS} FROM ({ACCEPTED_FEED})"

STREAM_LATEST_INDICATORS = f"""
SELECT * FROM ({TECHNICAL_INDICATOR_TABLE}) QUALIFY quote_date = max(quote_date) OVER (PARTITION BY code)"""

STREAM_LATEST_FILINGS = f"""
SELECT code, period_end, disclosure_number, disclosed_date, period_type, {expand_template("@", AMOUNTS)}, versions
FROM ({LATEST_QUARTERLY_FILINGS}) JOIN (
    SELECT code, period_end, count(DISTINCT disclosure_number) AS versions
    FROM fin_statements WHERE {IS_QUARTERLY} GROUP BY ALL) USING (code, period_end)"""

STREAM_SCREEN_ALERTS = f"""
SELECT code, as_of_date AS disclosed_date,
    lag(category, 1, 'その他') OVER (PARTITION BY code ORDER BY as_of_date) AS old_category,
    category AS new_category
FROM ({categories_as_of_sql("SELECT DISTINCT code, disclosed_date AS as_of_date FROM fin_statements")})
QUALIFY old_category <> new_category"""

STREAM_RESPONSE_HEALTH = f"""
SELECT time_bucket(INTERVAL 10 MINUTE, fetched_at) AS window_start, endpoint, count(*) AS calls,
    {expand_template("count(*) FILTER (outcome = '@') AS @_calls", ("failed", "malformed", "usable", "empty"))}
FROM ({RESPONSE_OUTCOMES}) GROUP BY ALL"""
