"""DuckDB reference queries for :mod:`growthsieve.queries.fundamentals`."""

from growthsieve.queries.common_sql import divide, expand_template, number
from growthsieve.schemas import AMOUNTS

IS_ANNUAL = (
    "period_end IS NOT NULL AND document_type = 'FYFinancialStatements_Consolidated_JP'"
)
IS_QUARTERLY = "period_end IS NOT NULL AND contains(document_type, 'FinancialStatements_Consolidated_JP')"
PARSED_STATEMENTS = f"SELECT DISTINCT * REPLACE ({expand_template(number('@') + ' AS @', AMOUNTS)}) FROM fin_statements"

_HISTORY_WINDOW = "WINDOW history AS (PARTITION BY code ORDER BY period_end)"
_QUALIFY_LATEST_VERSION = "QUALIFY disclosure_number = max(disclosure_number) OVER (PARTITION BY code, period_end)"

LATEST_ANNUAL_FILINGS = (
    f"SELECT * FROM ({PARSED_STATEMENTS}) WHERE {IS_ANNUAL} {_QUALIFY_LATEST_VERSION}"
)
LATEST_QUARTERLY_FILINGS = f"SELECT * FROM ({PARSED_STATEMENTS}) WHERE {IS_QUARTERLY} {_QUALIFY_LATEST_VERSION}"


def latest_rows_sql(history_sql: str, count: int = 1) -> str:
    """Return a subquery for the latest ``count`` rows per code, ranked in ``age`` (1 is the most recent)."""
    ranked_sql = f"SELECT *, row_number() OVER (PARTITION BY code ORDER BY period_end DESC) AS age FROM ({history_sql})"
    return f"(SELECT * FROM ({ranked_sql}) WHERE age <= {count})"


def _growth_sql(source_sql: str, metric: str) -> str:
    return f"""
SELECT *, {divide(metric, f"{metric}_before")} - 1 AS {metric}_growth_percent,
    {metric} - {metric}_before AS {metric}_growth_value
FROM (SELECT *, lag({metric}) OVER history AS {metric}_before FROM ({source_sql}) {_HISTORY_WINDOW})"""


def _select_amount_sql(filings_sql: str, amount_col: str, alias: str) -> str:
    return f"""SELECT disclosed_date, code, period_start, period_end, fiscal_year_start,
        coalesce({amount_col}, 0) AS {alias} FROM ({filings_sql})"""


ANNUAL_EPS_GROWTH = _growth_sql(
    _select_amount_sql(LATEST_ANNUAL_FILINGS, "eps", "eps"), "eps"
)
QUARTERLY_EPS_GROWTH = _growth_sql(
    _select_amount_sql(LATEST_QUARTERLY_FILINGS, "eps", "eps"), "eps"
)
ANNUAL_SALES_GROWTH = _growth_sql(
    _select_amount_sql(LATEST_ANNUAL_FILINGS, "net_sales", "netsales"), "netsales"
)

_SINGLE_QUARTER_SALES = f"""
SELECT disclosed_date, code, period_type, period_start, period_end, fiscal_year_start,
    coalesce(net_sales, 0) AS netsales_cumsum,
    coalesce(net_sales, 0) - lag(coalesce(net_sales, 0)) OVER history AS netsales_diff,
    CASE WHEN period_type = '1Q' THEN netsales_cumsum ELSE netsales_diff END AS netsales
FROM ({LATEST_QUARTERLY_FILINGS}) {_HISTORY_WINDOW}"""
QUARTERLY_SALES_GROWTH = _growth_sql(_SINGLE_QUARTER_SALES, "netsales")

ANNUAL_ROE = f"""
SELECT *, {divide("profit", "equity")} AS roe
FROM (SELECT disclosed_date, code, period_start, period_end,
    coalesce(profit, 0) AS profit, coalesce(equity, 0) AS equity FROM ({LATEST_ANNUAL_FILINGS}))"""

QUARTERLY_YEAR_ON_YEAR = f"""
WITH amounts AS (
    SELECT code, period_end, period_type, coalesce(eps, 0) AS eps, coalesce(net_sales, 0) AS sales
    FROM ({LATEST_QUARTERLY_FILINGS})),
quarters AS (
    SELECT code, period_end,
        CASE WHEN period_type = '1Q' THEN eps ELSE eps - lag(eps) OVER history END AS quarter_eps,
        CASE WHEN period_type = '1Q' THEN sales ELSE sales - lag(sales) OVER history END AS quarter_sales,
        row_number() OVER history AS place
    FROM amounts {_HISTORY_WINDOW})
SELECT this.* EXCLUDE (place),
    CASE WHEN base.quarter_eps > 0 THEN this.quarter_eps / base.quarter_eps - 1 END AS eps_yoy,
    CASE WHEN base.quarter_sales > 0 THEN this.quarter_sales / base.quarter_sales - 1 END AS sales_yoy
FROM quarters this LEFT JOIN quarters base ON base.code = this.code AND base.place = this.place - 4
    AND year(base.period_end) = year(this.period_end) - 1 AND month(base.period_end) = month(this.period_end)"""


def _trailing_stats_sql(metric: str, history_sql: str, growth_col: str) -> str:
    return f"""
SELECT code, '{metric}' AS metric, count(*)::INT AS periods, count({growth_col})::INT AS growth_count,
    coalesce(min({growth_col}) FILTER (NOT isnan({growth_col})), min({growth_col})) AS growth_min,
    sum({growth_col}) / count({growth_col}) AS growth_avg,
    coalesce(max({growth_col}) FILTER (NOT isnan({growth_col})), max({growth_col})) AS growth_max
FROM {latest_rows_sql(history_sql, 3)} GROUP BY code"""


TRAILING_GROWTH_STATS = f"""
{_trailing_stats_sql("annual_eps", ANNUAL_EPS_GROWTH, "eps_growth_percent")}
UNION ALL {_trailing_stats_sql("quarter_eps", QUARTERLY_EPS_GROWTH, "eps_growth_percent")}
UNION ALL {_trailing_stats_sql("quarter_sales", QUARTERLY_SALES_GROWTH, "netsales_growth_percent")}"""

_TTM_TEMPLATE = """CASE WHEN this.period_type = 'FY' THEN this.@
    WHEN ago.period_type = this.period_type THEN this.@ + whole.@ - ago.@ END"""
TRAILING_TWELVE_MONTHS = f"""
WITH filings AS ({LATEST_QUARTERLY_FILINGS})
SELECT this.code, this.period_end, {expand_template(_TTM_TEMPLATE, ["net_sales"])} AS ttm_sales,
    {expand_template(_TTM_TEMPLATE + " AS ttm_@", ["profit", "eps"])},
    if(this.equity > 0, ttm_profit / this.equity, NULL) AS ttm_roe
FROM filings this
LEFT JOIN filings ago ON ago.code = this.code AND date_diff('month', ago.period_end, this.period_end) = 12
LEFT JOIN filings whole ON whole.code = this.code AND whole.period_type = 'FY'
    AND date_diff('month', whole.period_end, this.period_end) BETWEEN 1 AND 11
QUALIFY row_number() OVER (
    PARTITION BY this.code, this.period_end ORDER BY ago.period_end DESC, whole.period_end DESC) = 1"""

FINANCIAL_RATIOS = f"""
SELECT disclosure_number, code, document_type, period_end,
    profit / nullif(equity, 0) * 100 AS roe_pct,
    profit / nullif(total_assets, 0) * 100 AS roa_pct,
    operating_profit / nullif(net_sales, 0) * 100 AS operating_margin_pct,
    profit / nullif(net_sales, 0) * 100 AS net_margin_pct,
    equity / nullif(total_assets, 0) * 100 AS equity_ratio_pct,
    net_sales / nullif(total_assets, 0) AS asset_turnover
FROM ({PARSED_STATEMENTS})"""

LATEST_COMPANY_METRICS = f"""
SELECT companies.*,
    ae.eps AS latest_annual_eps, ae.eps_growth_percent AS latest_annual_eps_growth,
    ae.period_end AS latest_annual_date,
    qe.eps AS latest_quarter_eps, qe.eps_growth_percent AS latest_quarter_eps_growth,
    qe.period_end AS latest_quarter_date,
    ans.netsales AS latest_annual_netsales, ans.netsales_growth_percent AS latest_annual_netsales_growth,
    qns.netsales AS latest_quarter_netsales, qns.netsales_growth_percent AS latest_quarter_netsales_growth,
    ar.roe AS latest_roe
FROM companies
LEFT JOIN {latest_rows_sql(ANNUAL_EPS_GROWTH)} ae USING (code)
LEFT JOIN {latest_rows_sql(QUARTERLY_EPS_GROWTH)} qe USING (code)
LEFT JOIN {latest_rows_sql(ANNUAL_SALES_GROWTH)} ans USING (code)
LEFT JOIN {latest_rows_sql(QUARTERLY_SALES_GROWTH)} qns USING (code)
LEFT JOIN {latest_rows_sql(ANNUAL_ROE)} ar USING (code)"""

RESTATEMENT_AUDIT = f"""
SELECT disclosure_number, code, period_end, lag(disclosure_number) OVER versions AS previous_number,
    (disclosed_date - lag(disclosed_date) OVER versions)::INT AS days_after,
    eps, lag(eps) OVER versions AS previous_eps, net_sales, lag(net_sales) OVER versions AS previous_net_sales,
    {expand_template("(@ IS DISTINCT FROM lag(@) OVER versions)", AMOUNTS, " OR ")} AS figures_changed
FROM ({PARSED_STATEMENTS}) WHERE {IS_QUARTERLY}
WINDOW versions AS (PARTITION BY code, period_end ORDER BY disclosure_number)
QUALIFY previous_number IS NOT NULL"""

FILING_SEQUENCE_BREAKS = f"""
WITH linked AS (
    SELECT code, period_end, period_type, lag(period_end) OVER history AS previous_period_end,
        lag(period_type) OVER history AS previous_period_type,
        fiscal_year_start = lag(fiscal_year_start) OVER history AS same_year
    FROM ({LATEST_QUARTERLY_FILINGS}) {_HISTORY_WINDOW})
SELECT * EXCLUDE (same_year), CASE
    WHEN period_type = '1Q' THEN NULL
    WHEN period_type IS NULL OR period_type NOT IN ('2Q', '3Q', 'FY') THEN 'unknown_period'
    WHEN previous_period_end IS NULL THEN 'no_previous'
    WHEN concat(previous_period_type, '>', period_type) NOT IN ('1Q>2Q', '2Q>3Q', '3Q>FY') THEN 'wrong_quarter'
    WHEN same_year IS NOT TRUE THEN 'other_year' END AS reason
FROM linked WHERE reason IS NOT NULL"""

SECTOR_ROE_RANKS = f"""
SELECT code, sector, period_end, roe, count(*) OVER (PARTITION BY sector) AS peers,
    rank() OVER (PARTITION BY sector ORDER BY roe DESC) AS roe_rank,
    median(roe) OVER (PARTITION BY sector) AS sector_median
FROM {latest_rows_sql(ANNUAL_ROE)} JOIN companies USING (code) WHERE equity > 0"""

CLIPPED_SECTOR_GROWTH = f"""
WITH RECURSIVE clipping AS (
    SELECT sector, count(*) AS total_values, 0 AS rounds, list(eps_growth_percent) AS kept
    FROM ({ANNUAL_EPS_GROWTH}) JOIN companies USING (code) WHERE isfinite(eps_growth_percent) GROUP BY sector
    UNION ALL
    SELECT sector, total_values, rounds + 1, remaining
    FROM (
        SELECT *, list_filter(kept, lambda growth: abs(growth - mean) <= 3 * deviation) AS remaining
        FROM (SELECT *, list_avg(kept) AS mean, list_stddev_samp(kept) AS deviation FROM clipping))
    WHERE deviation > 0 AND len(remaining) < len(kept))
SELECT sector, total_values, len(kept) AS kept_values, rounds, list_avg(kept) AS mean_growth,
    list_stddev_samp(kept) AS growth_stddev
FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY sector)"""
