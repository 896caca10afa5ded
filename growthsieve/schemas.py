"""Input table schemas, and mappings from column names to the field names used in files and API responses."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

# Internal column name -> the data provider's field name in JSON responses and CSV headers.
COMPANY_FIELDS = {
    "code": "Code",
    "company_name": "CompanyName",
    "sector": "Sector17CodeName",
    "market_code": "MarketCode",
}
QUOTE_VALUE_FIELDS = {
    "open_price": "Open",
    "high_price": "High",
    "low_price": "Low",
    "close_price": "Close",
    "volume": "Volume",
    "adj_open": "AdjustmentOpen",
    "adj_high": "AdjustmentHigh",
    "adj_low": "AdjustmentLow",
    "adj_close": "AdjustmentClose",
    "adj_volume": "AdjustmentVolume",
}
QUOTE_FIELDS = {"code": "Code", "quote_date": "Date", **QUOTE_VALUE_FIELDS}
AMOUNT_FIELDS = {
    "net_sales": "NetSales",
    "operating_profit": "OperatingProfit",
    "profit": "Profit",
    "eps": "EarningsPerShare",
    "total_assets": "TotalAssets",
    "equity": "Equity",
}
STATEMENT_FIELDS = {
    "disclosure_number": "DisclosureNumber",
    "code": "LocalCode",
    "disclosed_date": "DisclosedDate",
    "disclosed_time": "DisclosedTime",
    "document_type": "TypeOfDocument",
    "period_type": "TypeOfCurrentPeriod",
    "period_start": "CurrentPeriodStartDate",
    "period_end": "CurrentPeriodEndDate",
    "fiscal_year_start": "CurrentFiscalYearStartDate",
    **AMOUNT_FIELDS,
}
REPORT_MEMBER_FIELDS = {
    "code": "LocalCode",
    "company_name": "CompanyName",
    "sector": "Sector17CodeName",
    "category": "分類",
}

# Unmapped provider fields are stored by name in a single map column and exported as JSON under this header.
EXTRA_FIELDS = "extra_fields"
EXTRA_HEADER = {EXTRA_FIELDS: "ExtraFields"}

QUOTE_KEY = ("code", "quote_date")
QUOTE_VALUES = tuple(QUOTE_VALUE_FIELDS)
AMOUNTS = tuple(AMOUNT_FIELDS)
STATEMENT_DATES = ("disclosed_date", "period_start", "period_end", "fiscal_year_start")


def build_columns_ddl(columns: Iterable[str], sql_type: str) -> str:
    """Build a DDL fragment that declares each of ``columns`` as ``sql_type``."""
    return ", ".join(f"`{name}` {sql_type}" for name in columns)


def column_names(schema: str) -> list[str]:
    """Return the column names of a DDL schema string defined in this module."""
    return [column.split()[0].strip("`") for column in schema.split(", ")]


COMPANIES_SCHEMA = build_columns_ddl(COMPANY_FIELDS, "string")
QUOTES_SCHEMA = (
    f"code string, quote_date date, {build_columns_ddl(QUOTE_VALUES, 'double')}"
)
STATEMENTS_SCHEMA = (
    "disclosure_number bigint, code string, disclosed_date date, disclosed_time string, "
    "document_type string, period_type string, period_start date, period_end date, "
    f"fiscal_year_start date, {build_columns_ddl(AMOUNTS, 'string')}"
)
# Required columns of a quote feed. Additional columns are allowed.
FEED_SCHEMA = f"feed_seq bigint, delivery_date date, code string, date_text string, {build_columns_ddl(QUOTE_VALUES, 'double')}"
REPORT_FOLDERS_SCHEMA = "folder_name string, written_at timestamp_ntz"

# Lineage columns that also order records by fetch time: higher values were fetched later.
FETCH_ORDER = ("response_id", "position")
# Partition column of stored quotes: a day or a month.
QUOTE_PERIOD = "quote_period"
# Stored rows also carry their lineage, where known, and the action applied by the last merge.
_EXTRAS = f"{EXTRA_FIELDS} map<string,string>"
_LINEAGE = "response_id bigint, position int, merge_action string"
STORED_COMPANIES_SCHEMA = f"{COMPANIES_SCHEMA}, {_EXTRAS}"
STORED_QUOTES_SCHEMA = (
    f"{QUOTES_SCHEMA}, {_EXTRAS}, {_LINEAGE}, delivery_date date, {QUOTE_PERIOD} string"
)
STORED_STATEMENTS_SCHEMA = f"{STATEMENTS_SCHEMA}, {_EXTRAS}, {_LINEAGE}"

INPUT_TABLES = {
    "companies": COMPANIES_SCHEMA,
    "fin_statements": STATEMENTS_SCHEMA,
    "daily_quotes": f"load_seq bigint, {QUOTES_SCHEMA}",
    "quote_feed": (
        f"{FEED_SCHEMA}, limit_flag bigint, lot_size bigint, trade_count bigint, turnover_value bigint, halt_code bigint"
    ),
    "api_responses": (
        "response_id bigint, fetched_at timestamp_ntz, endpoint string, requested_code string, "
        "http_status int, body string"
    ),
    "csv_files": "file_id bigint, file_name string, file_kind string, file_bytes binary",
    "market_holidays": "holiday_date date, holiday_name string",
    "report_folders": REPORT_FOLDERS_SCHEMA,
    "report_rows": f"folder_name string, {build_columns_ddl(REPORT_MEMBER_FIELDS, 'string')}",
    "report_files": "file_id bigint, folder_name string, file_bytes binary",
    "watchlists": "list_name string, code string",
}


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns."""


def require_columns(
    df: DataFrame, required_columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` if it has all required columns; otherwise raise an error naming the table and missing columns."""
    actual_columns = set(df.columns)
    missing = [name for name in required_columns if name not in actual_columns]
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns {', '.join(missing)}"
        )
    return df
