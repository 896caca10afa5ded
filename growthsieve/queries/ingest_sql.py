"""DuckDB SQL equivalents of the queries in :mod:`growthsieve.queries.ingest`, excluding the CSV imports."""

from growthsieve.queries.common_sql import (
    day,
    expand_template,
    latest_business_day,
    number,
)
from growthsieve.schemas import (
    QUOTE_VALUE_FIELDS,
    QUOTE_VALUES,
    STATEMENT_DATES,
    STATEMENT_FIELDS,
)

QUOTE_VALUE_COLUMNS = ", ".join(QUOTE_VALUES)

CURRENT_QUOTES = f"""
SELECT code, quote_date, {QUOTE_VALUE_COLUMNS} FROM daily_quotes
QUALIFY row_number() OVER (PARTITION BY code, quote_date ORDER BY load_seq DESC) = 1"""

DATED_FEED = f"SELECT DISTINCT *, {day('date_text')} AS quote_date FROM quote_feed"

FEED_QUOTES = f"""
SELECT * FROM ({DATED_FEED}) WHERE code IS NOT NULL AND quote_date IS NOT NULL
QUALIFY feed_seq = max(feed_seq) OVER (PARTITION BY code, quote_date)"""

_FEED_VALUES = f"SELECT code, quote_date, {QUOTE_VALUE_COLUMNS} FROM ({FEED_QUOTES})"

RESPONSE_OUTCOMES = """
SELECT *, CASE
    WHEN http_status IS DISTINCT FROM 200 THEN 'failed'
    WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
    WHEN list_bool_and(list_transform(records, lambda record: coalesce(json_type(record), '') = 'OBJECT'))
        THEN 'usable'
    ELSE 'empty' END AS outcome
FROM (
    SELECT *, json_extract(json_extract(document, '/' || endpoint), '$[*]') AS records
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS document FROM api_responses))"""


def _json_field_sql(field: str) -> str:
    return f"json_extract_string(record, '{field}')"


def _unnest_records_sql(responses_sql: str) -> str:
    return f"""SELECT response_id, requested_code, generate_subscripts(records, 1) AS position,
        unnest(records) AS record FROM ({responses_sql})"""


def _usable_responses_sql(endpoint: str) -> str:
    return f"SELECT * FROM ({RESPONSE_OUTCOMES}) WHERE endpoint = '{endpoint}' AND outcome = 'usable'"


def _latest_usable_responses_sql(endpoint: str, codes_sql: str) -> str:
    return f"""{_usable_responses_sql(endpoint)} AND requested_code IN (SELECT code FROM ({codes_sql}))
        QUALIFY response_id = max(response_id) OVER (PARTITION BY requested_code)"""


LISTED_COMPANIES = f"""
SELECT {_json_field_sql("Code")} AS code, {_json_field_sql("CompanyName")} AS company_name,
    {_json_field_sql("Sector17CodeName")} AS sector, {_json_field_sql("MarketCode")} AS market_code
FROM ({_unnest_records_sql(_usable_responses_sql("info"))}) WHERE {_json_field_sql("Code")} <> ''
QUALIFY row_number() OVER (PARTITION BY {_json_field_sql("Code")} ORDER BY response_id DESC, position DESC) = 1"""

INGEST_COMPANY_MASTER = f"""
WITH listed AS ({LISTED_COMPANIES})
SELECT * FROM listed UNION ALL SELECT * FROM companies WHERE NOT EXISTS (FROM listed)"""

_QUOTE_COLUMNS = f"""{_json_field_sql("Code")} AS code, {day(_json_field_sql("Date"))} AS quote_date,
    {", ".join(f"{number(_json_field_sql(field))} AS {name}" for name, field in QUOTE_VALUE_FIELDS.items())}"""

INGEST_BULK_QUOTES = f"SELECT {_QUOTE_COLUMNS} FROM ({_unnest_records_sql(_latest_usable_responses_sql('daily_quotes', LISTED_COMPANIES))})"

FETCHED_NEW_DAYS = f"""
SELECT code, quote_date, {QUOTE_VALUE_COLUMNS}
FROM (SELECT *, {_QUOTE_COLUMNS} FROM ({_unnest_records_sql(_latest_usable_responses_sql("daily_quotes", "FROM daily_quotes"))}))
ANTI JOIN daily_quotes USING (code, quote_date)
WHERE code <> '' AND quote_date > (SELECT max(quote_date) FROM daily_quotes held WHERE held.code = requested_code)
    AND (SELECT max(quote_date) FROM daily_quotes) < {latest_business_day("DATE '2025-05-15'")}
QUALIFY row_number() OVER (PARTITION BY code, quote_date ORDER BY response_id DESC, position DESC) = 1"""


def fetched_statements_sql(codes_sql: str) -> str:
    """Build SQL for all statements fetched for the codes in ``codes_sql``, with their response ID and position."""
    columns = {name: _json_field_sql(field) for name, field in STATEMENT_FIELDS.items()}
    columns |= {name: day(columns[name]) for name in STATEMENT_DATES}
    raw_number = columns["disclosure_number"]
    columns["disclosure_number"] = (
        f"if(regexp_full_match({raw_number}, '[0-9]+'), TRY_CAST({raw_number} AS BIGINT), NULL)"
    )
    return f"""SELECT {", ".join(f"{expr} AS {name}" for name, expr in columns.items())}, response_id, position
        FROM ({_unnest_records_sql(_latest_usable_responses_sql("statements", codes_sql))})"""


def deduplicated_statements_sql(codes_sql: str) -> str:
    """Build SQL for the latest fetched statement per disclosure number, dropping rows with a null number or code."""
    return f"""
SELECT * EXCLUDE (response_id, position) FROM ({fetched_statements_sql(codes_sql)})
WHERE disclosure_number IS NOT NULL AND code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY disclosure_number ORDER BY response_id DESC, position DESC) = 1"""


_STORED_MASTER = f"""
SELECT * FROM companies UNION ALL SELECT * FROM ({LISTED_COMPANIES}) WHERE NOT EXISTS (FROM companies)"""

INGEST_BULK_STATEMENTS = f"SELECT * EXCLUDE (response_id, position) FROM ({fetched_statements_sql(_STORED_MASTER)})"

COLLECT_ALL_FEEDS = f"""
SELECT code, company_name, coalesce(quotes.total, 0) AS quote_rows, first_quote_date, last_quote_date,
    coalesce(statements.total, 0) AS statement_rows, last_disclosure_number
FROM ({LISTED_COMPANIES})
LEFT JOIN (
    SELECT code, count(*) AS total, min(quote_date) AS first_quote_date, max(quote_date) AS last_quote_date
    FROM ({INGEST_BULK_QUOTES}) GROUP BY code) quotes USING (code)
LEFT JOIN (
    SELECT code, count(*) AS total, max(disclosure_number) AS last_disclosure_number
    FROM ({fetched_statements_sql(LISTED_COMPANIES)}) GROUP BY code) statements USING (code)"""

INCREMENTAL_QUOTE_REFRESH = f"""
SELECT feed.* FROM ({_FEED_VALUES}) feed
WHERE quote_date > (SELECT max(quote_date) FROM daily_quotes WHERE daily_quotes.code = feed.code)
    AND (SELECT max(quote_date) FROM daily_quotes) < {latest_business_day("DATE '2025-06-01'")}"""

UPSERT_QUOTES = f"""
WITH held AS ({CURRENT_QUOTES}), feed AS ({_FEED_VALUES})
SELECT feed.*, CASE
    WHEN held.code IS NULL THEN 'inserted'
    WHEN {expand_template("(feed.@ IS DISTINCT FROM held.@)", QUOTE_VALUES, " OR ")} THEN 'updated'
    ELSE 'kept' END AS merge_action
FROM feed LEFT JOIN held USING (code, quote_date)
UNION ALL SELECT *, 'kept' FROM held ANTI JOIN feed USING (code, quote_date)"""

UPSERT_FILINGS = f"""
WITH incoming AS ({deduplicated_statements_sql(_STORED_MASTER)})
SELECT *, disclosure_number NOT IN (SELECT disclosure_number FROM fin_statements) AS is_new FROM incoming
UNION ALL SELECT DISTINCT *, false FROM fin_statements ANTI JOIN incoming USING (disclosure_number)"""

_COMPANY_ATTRIBUTES = ("company_name", "sector", "market_code")
COMPANY_MASTER_CHANGES = f"""
SELECT code,
    CASE WHEN was.code IS NULL THEN 'listed' WHEN now.code IS NULL THEN 'delisted' ELSE 'changed' END
        AS change_type,
    {expand_template("was.@ AS old_@, now.@ AS new_@", _COMPANY_ATTRIBUTES)}
FROM companies was FULL JOIN ({INGEST_COMPANY_MASTER}) now USING (code)
WHERE {expand_template("(was.@ IS DISTINCT FROM now.@)", ("code", *_COMPANY_ATTRIBUTES), " OR ")}"""

REJECTED_RESPONSES = f"""
WITH calls AS ({RESPONSE_OUTCOMES})
SELECT response_id, endpoint, requested_code, http_status, outcome AS reason,
    EXISTS (
        FROM calls later WHERE later.outcome = 'usable' AND later.response_id > calls.response_id
            AND later.endpoint = calls.endpoint AND later.requested_code IS NOT DISTINCT FROM calls.requested_code
    ) AS recovered
FROM calls WHERE outcome <> 'usable'"""

REFETCH_QUEUE = f"""
SELECT code, wanted.endpoint, count(response_id) AS attempts,
    coalesce(last(outcome ORDER BY response_id), 'not_requested') AS last_reason,
    last(http_status ORDER BY response_id) AS last_http_status
FROM (SELECT code, unnest(['daily_quotes', 'statements']) AS endpoint FROM companies) wanted
LEFT JOIN ({RESPONSE_OUTCOMES}) calls ON requested_code = code AND calls.endpoint = wanted.endpoint
GROUP BY code, wanted.endpoint HAVING count(*) FILTER (outcome = 'usable') = 0"""

_BIGINT_COLUMNS = (
    "feed_seq",
    "limit_flag",
    "lot_size",
    "trade_count",
    "turnover_value",
    "halt_code",
)
_COLUMN_RANGE_TEMPLATE = "SELECT '@' AS column_name, min(@) AS min_value, max(@) AS max_value FROM quote_feed"
INTEGER_WIDTH_PROFILE = f"""
SELECT *, CASE
    WHEN min_value >= -128 AND max_value <= 127 THEN 8
    WHEN min_value >= -32768 AND max_value <= 32767 THEN 16
    WHEN min_value >= -2147483648 AND max_value <= 2147483647 THEN 32
    ELSE 64 END AS bits
FROM ({expand_template(_COLUMN_RANGE_TEMPLATE, _BIGINT_COLUMNS, " UNION ALL ")})"""
