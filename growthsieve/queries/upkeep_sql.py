"""DuckDB SQL equivalents of the queries in :mod:`growthsieve.queries.upkeep`, except the CSV archive backfill."""

from growthsieve.queries.common_sql import expand_template
from growthsieve.queries.ingest_sql import (
    CURRENT_QUOTES,
    FEED_QUOTES,
    INGEST_BULK_QUOTES,
    INGEST_COMPANY_MASTER,
    deduplicated_statements_sql,
    fetched_statements_sql,
)
from growthsieve.queries.prices_sql import TECHNICAL_INDICATOR_TABLE
from growthsieve.queries.screening_sql import SCREENING_RUN
from growthsieve.queries.streams_sql import ACCEPTED_FEED
from growthsieve.schemas import QUOTE_VALUES

MAINTAIN_QUOTE_STORE = f"""
SELECT * FROM ({CURRENT_QUOTES})
UNION ALL BY NAME SELECT * EXCLUDE (feed_seq, delivery_date, date_text) FROM ({ACCEPTED_FEED})"""

_RETAINED_STATEMENTS = (
    "SELECT DISTINCT * FROM fin_statements WHERE NOT EXISTS (FROM fetched)"
)
PUBLISH_FIXED_EXPORTS = f"""
WITH master AS MATERIALIZED ({INGEST_COMPANY_MASTER}),
    loaded AS MATERIALIZED ({INGEST_BULK_QUOTES}),
    fetched AS MATERIALIZED ({fetched_statements_sql("FROM master")}),
    screened AS MATERIALIZED (FROM ({deduplicated_statements_sql("FROM master")}) UNION ALL {_RETAINED_STATEMENTS}),
    records AS (
        SELECT 'listed_companies.csv' AS place, code, NULL::DATE AS day FROM master
        UNION ALL SELECT 'stock_price/stock_data.csv', code, quote_date
        FROM (FROM loaded UNION ALL FROM ({CURRENT_QUOTES}) WHERE NOT EXISTS (FROM loaded))
        UNION ALL SELECT 'finance/finance_data.csv', code, disclosed_date
        FROM (FROM fetched UNION ALL BY NAME {_RETAINED_STATEMENTS})
        UNION ALL SELECT 'agg_data/2025-05-15/consolidated_target_metrics.csv', code, quarter_eps_date
        FROM (WITH companies AS (FROM master), fin_statements AS (FROM screened) FROM ({SCREENING_RUN})))
SELECT place, nullif(code, '') AS code, count(*) AS records, max(day) AS last_date FROM records GROUP BY 1, 2"""

_CORRECTION_TEMPLATE = """
SELECT code, quote_date, delivery_date, '@' AS field, held.@ AS stored_value, feed.@ AS feed_value
FROM held JOIN feed USING (code, quote_date) WHERE held.@ IS DISTINCT FROM feed.@"""
QUOTE_CORRECTIONS = f"""
WITH held AS ({CURRENT_QUOTES}), feed AS ({FEED_QUOTES}) {expand_template(_CORRECTION_TEMPLATE, QUOTE_VALUES, " UNION ALL ")}"""

STORED_QUOTE_INDICATORS = f"""
WITH maintained AS MATERIALIZED ({MAINTAIN_QUOTE_STORE})
SELECT * FROM (WITH daily_quotes AS (SELECT 0 AS load_seq, * FROM maintained) FROM ({TECHNICAL_INDICATOR_TABLE}))"""
