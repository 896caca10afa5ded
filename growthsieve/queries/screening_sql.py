"""DuckDB SQL equivalents of the queries in :mod:`growthsieve.queries.screening`."""

from growthsieve.queries import fundamentals_sql as base
from growthsieve.queries.common_sql import expand_template
from growthsieve.queries.fundamentals_sql import latest_rows_sql
from growthsieve.queries.ingest_sql import (
    CURRENT_QUOTES,
    FETCHED_NEW_DAYS,
    LISTED_COMPANIES,
    deduplicated_statements_sql,
)

_PROFITABLE_YEARS = f"""
SELECT code, count(*)::INT AS periods, max(period_end) AS latest_period_end, min(eps) AS min_eps,
    min(eps_growth_percent) AS min_growth
FROM {latest_rows_sql(base.ANNUAL_EPS_GROWTH, 3)} GROUP BY code HAVING min_eps > 0"""

_ACCELERATING_QUARTERS = f"""
SELECT code, max(period_end) AS latest_period_end, min(eps) AS min_eps, min(eps_growth_percent) AS min_growth,
    max(eps_growth_value) FILTER (age = 1) AS latest_step
FROM {latest_rows_sql(base.QUARTERLY_EPS_GROWTH, 3)} GROUP BY code
HAVING min_eps > 0 AND latest_step > max(eps_growth_value) FILTER (age = 2)
    AND max(eps_growth_value) FILTER (age = 2) > max(eps_growth_value) FILTER (age = 3)"""

_RECENT_SALES = f"""
SELECT code, max(period_end) AS latest_period_end, min(netsales_growth_percent) AS min_growth,
    max(netsales_growth_percent) FILTER (age = 1) AS latest_growth
FROM {latest_rows_sql(base.QUARTERLY_SALES_GROWTH, 3)} GROUP BY code"""

_LATEST_ROE = f"SELECT code, period_end, profit, equity, roe FROM {latest_rows_sql(base.ANNUAL_ROE)}"

ANNUAL_EPS_SCREEN = f"SELECT * FROM ({_PROFITABLE_YEARS}) WHERE min_growth > 0.25"
QUARTERLY_EPS_SCREEN = (
    f"SELECT * FROM ({_ACCELERATING_QUARTERS}) WHERE min_growth > 0.25"
)
ROE_SCREEN = f"SELECT * FROM ({_LATEST_ROE}) WHERE roe > 0.15 OR isnan(roe)"
SALES_GROWTH_SCREEN = f"""
SELECT *, coalesce(min_growth > 0 OR isnan(min_growth), false) AS steady_growth,
    coalesce(latest_growth > 0.25 OR isnan(latest_growth), false) AS strong_latest
FROM ({_RECENT_SALES}) WHERE steady_growth OR strong_latest"""

SCREEN_FLAGS = f"""
SELECT *, annual_eps_pass AND quarterly_eps_pass AS eps_cohort,
    eps_cohort AND sales_pass AND roe_pass AS all_conditions,
    CASE WHEN all_conditions THEN '全条件' WHEN eps_cohort THEN 'EPS条件のみ' ELSE 'その他' END AS category
FROM (
    SELECT code,
        code IN (SELECT code FROM ({ANNUAL_EPS_SCREEN})) AS annual_eps_pass,
        code IN (SELECT code FROM ({QUARTERLY_EPS_SCREEN})) AS quarterly_eps_pass,
        code IN (SELECT code FROM ({SALES_GROWTH_SCREEN})) AS sales_pass,
        code IN (SELECT code FROM ({ROE_SCREEN})) AS roe_pass
    FROM (SELECT DISTINCT code FROM fin_statements WHERE {base.IS_QUARTERLY}))"""


def _three_finite_periods_sql(history_sql: str, growth_col: str) -> str:
    return f"SELECT code FROM {latest_rows_sql(history_sql, 3)} WHERE isfinite({growth_col}) GROUP BY code HAVING count(*) = 3"


STRICT_SCREEN = f"""
SELECT code, years.min_growth AS min_annual_growth, quarters.min_growth AS min_quarter_growth, roe
FROM ({ANNUAL_EPS_SCREEN}) years JOIN ({QUARTERLY_EPS_SCREEN}) quarters USING (code)
JOIN ({SALES_GROWTH_SCREEN}) USING (code) JOIN ({ROE_SCREEN}) USING (code)
JOIN ({_three_finite_periods_sql(base.ANNUAL_EPS_GROWTH, "eps_growth_percent")}) USING (code)
JOIN ({_three_finite_periods_sql(base.QUARTERLY_EPS_GROWTH, "eps_growth_percent")}) USING (code)
JOIN ({_three_finite_periods_sql(base.QUARTERLY_SALES_GROWTH, "netsales_growth_percent")}) USING (code)
WHERE equity > 0"""

SCREEN_NEAR_MISSES = f"""
WITH quarters AS (
    SELECT code, min(eps_growth_percent) AS min_growth, list(eps_growth_value ORDER BY age) AS steps,
        least(steps[1] - steps[2], steps[2] - steps[3]) / max(eps) FILTER (age = 1) AS acceleration
    FROM {latest_rows_sql(base.QUARTERLY_EPS_GROWTH, 3)} GROUP BY code HAVING min(eps) > 0 AND count(eps_growth_percent) = 3),
sales AS (SELECT *, min_growth > 0 OR -min_growth < 0.25 - latest_growth AND NOT isnan(latest_growth) AS steady
    FROM ({_RECENT_SALES})),
conditions AS (
    SELECT code,
        unnest(['annual_eps_growth', 'quarterly_eps_growth', 'quarterly_eps_acceleration',
            if(steady, 'steady_sales_growth', 'latest_sales_growth'), 'roe']) AS failed_condition,
        unnest([years.min_growth, quarters.min_growth, acceleration, if(steady, sales.min_growth, latest_growth), roe])
            AS figure,
        unnest([0.25, 0.25, 0, if(steady, 0, 0.25), 0.15]::DOUBLE[]) AS threshold
    FROM ({_PROFITABLE_YEARS}) years JOIN quarters USING (code) JOIN sales USING (code)
    JOIN ({_LATEST_ROE}) USING (code))
SELECT code, company_name, sector, threshold - figure AS shortfall, failed_condition, figure, threshold
FROM conditions JOIN companies USING (code) WHERE NOT coalesce(figure > threshold, false)
QUALIFY count(*) OVER (PARTITION BY code) = 1 AND shortfall < 0.25"""

YEAR_ON_YEAR_SCREEN = f"""
WITH quarters AS (
    SELECT *, quarter_eps - lag(quarter_eps, 4) OVER (PARTITION BY code ORDER BY period_end) AS step
    FROM ({base.QUARTERLY_YEAR_ON_YEAR}))
SELECT *, CASE WHEN NOT (annual_eps_pass AND quarterly_eps_pass) THEN 'その他'
    WHEN sales_pass AND roe_pass THEN '全条件' ELSE 'EPS条件のみ' END AS category
FROM (
    SELECT code, max(period_end) AS latest_period_end,
        max(eps_yoy) FILTER (age = 1) AS eps_yoy, max(sales_yoy) FILTER (age = 1) AS sales_yoy,
        code IN (SELECT code FROM ({ANNUAL_EPS_SCREEN})) AS annual_eps_pass,
        count(*) FILTER (quarter_eps > 0 AND eps_yoy > 0.25) = 3
            AND max(step) FILTER (age = 1) > max(step) FILTER (age = 2)
            AND max(step) FILTER (age = 2) > max(step) FILTER (age = 3) AS quarterly_eps_pass,
        coalesce(min(sales_yoy) > 0 OR max(sales_yoy) FILTER (age = 1) > 0.25, false) AS sales_pass,
        code IN (SELECT code FROM ({ROE_SCREEN})) AS roe_pass
    FROM {latest_rows_sql("FROM quarters", 3)} GROUP BY code)"""

SCREEN_FUNNEL = f"""
SELECT sector, market_code, count(*) AS listed, count(flags.code) AS with_filings,
    count(*) FILTER (annual_eps_pass) AS after_annual_eps, count(*) FILTER (eps_cohort) AS after_quarterly_eps,
    count(*) FILTER (eps_cohort AND sales_pass) AS after_sales, count(*) FILTER (all_conditions) AS after_roe
FROM companies LEFT JOIN ({SCREEN_FLAGS}) flags USING (code) GROUP BY sector, market_code"""

SCREEN_THRESHOLD_SWEEP = f"""
WITH candidates AS (
    SELECT least(years.min_growth, quarters.min_growth) AS eps_growth, sales.min_growth, latest_growth, roe
    FROM ({_PROFITABLE_YEARS}) years JOIN ({_ACCELERATING_QUARTERS}) quarters USING (code)
    JOIN ({_RECENT_SALES}) sales USING (code) JOIN ({_LATEST_ROE}) USING (code)
    WHERE years.min_growth IS NOT NULL),
grid AS (
    SELECT growth_pct, unnest([5, 10, 15, 20, 25]) AS roe_pct
    FROM (SELECT unnest([10, 20, 25, 30, 40, 50]) AS growth_pct))
SELECT growth_pct, roe_pct, count(eps_growth) AS eps_cohort,
    count(*) FILTER ((min_growth > 0 OR latest_growth > growth_pct / 100) AND roe > roe_pct / 100)
        AS all_conditions
FROM grid LEFT JOIN candidates ON eps_growth > growth_pct / 100 GROUP BY growth_pct, roe_pct"""


def categories_as_of_sql(dates_sql: str) -> str:
    """Build SQL for the point-in-time category of each ``(code, as_of_date)`` pair in ``dates_sql``.

    Each pair is screened independently under a composite key, using only the filings disclosed by that date.
    """
    return f"""
WITH known AS (
    SELECT filed.* REPLACE (as_of_date::VARCHAR || code AS code)
    FROM fin_statements filed JOIN ({dates_sql}) USING (code) WHERE disclosed_date <= as_of_date)
SELECT code[:10]::DATE AS as_of_date, code[11:] AS code, category, latest_period_end
FROM (WITH fin_statements AS (FROM known) {SCREEN_FLAGS})
JOIN (SELECT code, max(period_end) AS latest_period_end FROM known WHERE {base.IS_QUARTERLY} GROUP BY code)
    USING (code)"""


_MONTH_ENDS_PER_CODE = """
SELECT code, last_day(unnest((
    SELECT generate_series(date_trunc('month', min(disclosed_date)), max(disclosed_date), INTERVAL 1 MONTH)
    FROM fin_statements))) AS as_of_date
FROM (SELECT DISTINCT code FROM fin_statements)"""
SCREEN_BACKFILL = f"SELECT * FROM ({categories_as_of_sql(_MONTH_ENDS_PER_CODE)}) WHERE category <> 'その他'"

OVERDUE_FILERS = f"""
WITH newest AS (
    SELECT code, max(period_end) AS latest_period_end,
        max(period_end) FILTER ({base.IS_QUARTERLY}) AS screened_period_end,
        last_day(latest_period_end + INTERVAL 3 MONTH) + 45 AS due_date
    FROM fin_statements WHERE contains(document_type, 'FinancialStatements') AND disclosed_date <= '2025-05-14'
    GROUP BY code)
SELECT code, company_name, latest_period_end, screened_period_end,
    CASE WHEN due_date IS NULL THEN 'never_filed' WHEN due_date < '2025-05-14' THEN 'overdue'
        WHEN last_day(screened_period_end + INTERVAL 3 MONTH) + 45 < '2025-05-14' THEN 'changed_standard' END AS reason,
    due_date, if(reason = 'overdue', DATE '2025-05-14' - due_date, NULL)::INT AS days_overdue
FROM companies LEFT JOIN newest USING (code) WHERE reason IS NOT NULL"""


def _metric_history_sql(metric: str, history_sql: str, value_col: str) -> str:
    return f"""SELECT '{metric}' AS metric, code, period_end, disclosed_date, {value_col} AS metric_value,
        {value_col}_growth_percent AS growth_percent, {value_col}_growth_value AS growth_value FROM ({history_sql})"""


COHORT_METRIC_HISTORIES = f"""
SELECT * FROM (
    {_metric_history_sql("eps_annual", base.ANNUAL_EPS_GROWTH, "eps")}
    UNION ALL {_metric_history_sql("eps_quarter", base.QUARTERLY_EPS_GROWTH, "eps")}
    UNION ALL {_metric_history_sql("netsales_annual", base.ANNUAL_SALES_GROWTH, "netsales")}
    UNION ALL {_metric_history_sql("netsales_quarter", base.QUARTERLY_SALES_GROWTH, "netsales")}
    UNION ALL SELECT 'roe_annual', code, period_end, disclosed_date, roe, NULL, NULL FROM ({base.ANNUAL_ROE}))
WHERE code IN (SELECT code FROM ({SCREEN_FLAGS}) WHERE eps_cohort)"""

_STATISTICS = ("growth_min", "growth_avg", "growth_max")
SCREENING_RUN = f"""
WITH stats AS ({base.TRAILING_GROWTH_STATS})
SELECT code, company_name, sector, market_code, category,
    latest_annual_eps AS annual_eps, latest_annual_eps_growth AS annual_eps_growth,
    latest_annual_date AS annual_eps_date, {expand_template("years.@ AS annual_eps_@", _STATISTICS)},
    latest_quarter_eps AS quarter_eps, latest_quarter_eps_growth AS quarter_eps_growth,
    latest_quarter_date AS quarter_eps_date, {expand_template("quarters.@ AS quarter_eps_@", _STATISTICS)},
    latest_annual_netsales AS annual_sales, latest_annual_netsales_growth AS annual_sales_growth,
    latest_annual_date AS annual_sales_date,
    latest_quarter_netsales AS quarter_sales, latest_quarter_netsales_growth AS quarter_sales_growth,
    latest_quarter_date AS quarter_sales_date, {expand_template("sales.@ AS quarter_sales_@", _STATISTICS)},
    latest_roe AS roe, latest_annual_date AS roe_date
FROM ({SCREEN_FLAGS}) JOIN ({base.LATEST_COMPANY_METRICS}) USING (code)
JOIN (FROM stats WHERE metric = 'annual_eps') years USING (code)
JOIN (FROM stats WHERE metric = 'quarter_eps') quarters USING (code)
JOIN (FROM stats WHERE metric = 'quarter_sales') sales USING (code)
WHERE eps_cohort"""

_SCORE_WEIGHTS = {
    "annual_eps_growth_min": 30,
    "quarter_eps_growth_min": 25,
    "quarter_sales_growth_avg": 20,
    "roe": 25,
}
_WEIGHTED_SCORE_EXPR = " + ".join(
    f"if({name} IS NULL, 0, {weight} * (rank() OVER (ORDER BY {name} NULLS LAST) - 1) / count({name}) OVER ())"
    for name, weight in _SCORE_WEIGHTS.items()
)
COMPOSITE_SCORE_RANKING = f"""
SELECT rank() OVER (ORDER BY composite_score DESC) AS score_rank, code, company_name, sector, market_code,
    category, composite_score, {expand_template("@", _SCORE_WEIGHTS)}
FROM (
    SELECT *, round({_WEIGHTED_SCORE_EXPR}, 9) AS composite_score
    FROM (SELECT * REPLACE ({expand_template("if(isfinite(@), @, NULL) AS @", _SCORE_WEIGHTS)}) FROM ({SCREENING_RUN})))"""

TOP_SCREENED_COMPANIES = f"""
SELECT * FROM companies JOIN (
    SELECT code, (row_number() OVER (ORDER BY code))::INT AS list_position
    FROM ({SCREEN_FLAGS}) WHERE all_conditions) USING (code)
WHERE list_position <= 50"""


def with_ingested_tables(query: str) -> str:
    """Wrap ``query`` in CTEs for the company master and statements produced by an initial load into an empty store."""
    return f"""
WITH companies AS MATERIALIZED ({LISTED_COMPANIES}),
    fin_statements AS MATERIALIZED ({deduplicated_statements_sql("FROM companies")})
SELECT * FROM ({query})"""


REFRESH_AND_SCREEN = with_ingested_tables(
    f"""
SELECT code, company_name, sector, market_code, period_end AS latest_annual_date, eps AS latest_annual_eps
FROM ({TOP_SCREENED_COMPANIES}) JOIN {latest_rows_sql(base.ANNUAL_EPS_GROWTH)} USING (code)"""
)

INCREMENT_AND_SCREEN = f"""
SELECT quotes.*, list_position
FROM (SELECT *, false AS is_new FROM ({CURRENT_QUOTES}) UNION ALL SELECT *, true FROM ({FETCHED_NEW_DAYS})) quotes
LEFT JOIN ({TOP_SCREENED_COMPANIES}) USING (code)"""

WATCHLIST_EXPORT = f"""
SELECT * FROM (SELECT DISTINCT list_name, code FROM watchlists) JOIN ({base.LATEST_COMPANY_METRICS}) USING (code)"""
