"""DuckDB SQL equivalents of the exact (non-approximate) queries in :mod:`growthsieve.queries.prices`."""

from growthsieve.queries.common_sql import divide, expand_template
from growthsieve.queries.fundamentals_sql import (
    IS_ANNUAL,
    IS_QUARTERLY,
    PARSED_STATEMENTS,
)
from growthsieve.queries.ingest_sql import CURRENT_QUOTES
from growthsieve.queries.screening_sql import SCREEN_BACKFILL, SCREENING_RUN

_SERIES_WINDOW = "WINDOW series AS (PARTITION BY code ORDER BY quote_date)"
PRICES = f"SELECT * FROM ({CURRENT_QUOTES}) WHERE adj_close > 0"
DAILY_RETURNS = f"""
SELECT code, quote_date, adj_close / lag(adj_close) OVER series - 1 AS daily_return
FROM ({PRICES}) {_SERIES_WINDOW} QUALIFY daily_return IS NOT NULL"""


def _rolling_aggregate_sql(agg_func: str, expr: str, window_size: int) -> str:
    frame = f"(series ROWS {window_size - 1} PRECEDING)"
    return f"CASE WHEN count({expr}) OVER {frame} = {window_size} THEN {agg_func}({expr}) OVER {frame} END"


def _per_quote_sql(columns: str) -> str:
    return f"""
SELECT code, quote_date, adj_close, {columns}
FROM (SELECT *, adj_close - lag(adj_close) OVER series AS move FROM ({CURRENT_QUOTES}) {_SERIES_WINDOW}) {_SERIES_WINDOW}"""


_MOVING_AVERAGE_COLUMNS = ", ".join(
    f"{_rolling_aggregate_sql('avg', 'adj_close', window_size)} AS ma{window_size}"
    for window_size in (5, 25, 75)
)
_PRICE_CHANGE_COLUMNS = expand_template(
    f"{divide('adj_close', 'lag(adj_close, @) OVER series')} - 1 AS price_change_@d",
    ("1", "5", "25"),
)
_VOLATILITY = f"{_rolling_aggregate_sql('stddev_samp', 'adj_close', 20)} AS volatility"
_RELATIVE_STRENGTH = divide(
    _rolling_aggregate_sql("avg", "(abs(move) + move) / 2", 14),
    _rolling_aggregate_sql("avg", "(abs(move) - move) / 2", 14),
)
_RSI = f"100 - 100 / (1 + {_RELATIVE_STRENGTH}) AS rsi"

MOVING_AVERAGES = _per_quote_sql(_MOVING_AVERAGE_COLUMNS)
PRICE_CHANGES = _per_quote_sql(_PRICE_CHANGE_COLUMNS)
PRICE_VOLATILITY = _per_quote_sql(_VOLATILITY)
RELATIVE_STRENGTH_INDEX = _per_quote_sql(_RSI)
TECHNICAL_INDICATOR_TABLE = _per_quote_sql(
    f"{_MOVING_AVERAGE_COLUMNS}, {_PRICE_CHANGE_COLUMNS}, {_VOLATILITY}, {_RSI}"
)

_BAND_INPUTS = f"{_rolling_aggregate_sql('avg', 'adj_close', 25)} AS middle_band, {_rolling_aggregate_sql('stddev_samp', 'adj_close', 25)} AS sd"
BOLLINGER_BANDS = f"""
SELECT * EXCLUDE (sd), middle_band + 2 * sd AS upper_band, middle_band - 2 * sd AS lower_band,
    CASE WHEN sd IS NULL THEN NULL WHEN adj_close - upper_band > 1e-6 THEN 'above'
        WHEN lower_band - adj_close > 1e-6 THEN 'below' ELSE 'inside' END AS band_position
FROM ({_per_quote_sql(_BAND_INPUTS)})"""

SMOOTHED_INDICATORS = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT code, quote_date, adj_close, adj_close - lag(adj_close) OVER series AS move,
        row_number() OVER series AS place
    FROM ({PRICES}) {_SERIES_WINDOW}),
smoothed AS (
    SELECT code, quote_date, adj_close, {expand_template("adj_close AS ema@", ("5", "25", "75"))},
        0::DOUBLE AS gain, 0::DOUBLE AS loss, place
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT now.code, now.quote_date, now.adj_close,
        {expand_template("ema@ + 2 / (@ + 1) * (now.adj_close - ema@)", ("5", "25", "75"))},
        (if(now.place <= 15, 14, 13) * gain + greatest(move, 0)) / 14,
        (if(now.place <= 15, 14, 13) * loss + greatest(-move, 0)) / 14, now.place
    FROM smoothed JOIN numbered now ON now.code = smoothed.code AND now.place = smoothed.place + 1)
SELECT * EXCLUDE (gain, loss, place), if(place >= 15, 100 * {divide("gain", "gain + loss")}, NULL) AS wilder_rsi
FROM smoothed"""

MOVING_AVERAGE_CROSSOVERS = f"""
SELECT code, quote_date, if(ma25 > ma75, 'up', 'down') AS direction, ma25, ma75
FROM ({MOVING_AVERAGES}) WHERE abs(ma25 - ma75) > 1e-6 {_SERIES_WINDOW}
QUALIFY (ma25 > ma75) <> lag(ma25 > ma75) OVER series"""

WEEKLY_PRICE_BARS = f"""
SELECT code, date_trunc('week', quote_date)::DATE AS week_start, count(*)::INT AS quote_days,
    first(adj_open ORDER BY quote_date) AS week_open, max(adj_high) AS week_high, min(adj_low) AS week_low,
    last(adj_close ORDER BY quote_date) AS week_close, sum(adj_volume) AS week_volume
FROM ({PRICES}) GROUP BY ALL"""

STOCK_SPLITS = f"""
SELECT code, quote_date, lag(quote_date) OVER series AS previous_date,
    lag(close_price / adj_close) OVER series / (close_price / adj_close) AS split_ratio
FROM ({PRICES}) WHERE close_price > 0 {_SERIES_WINDOW} QUALIFY split_ratio > 1.05 OR split_ratio < 1 / 1.05"""

MARKET_BREADTH = f"""
SELECT quote_date, sector, count(*) AS codes,
    count(*) FILTER (price_change_1d > 0 AND NOT isnan(price_change_1d)) AS advancers,
    count(*) FILTER (price_change_1d < 0) AS decliners,
    count(*) FILTER (adj_close - ma25 > 1e-6) AS above_ma25,
    count(*) FILTER (round(rsi, 6) > 70 AND NOT isnan(rsi)) AS overbought,
    count(*) FILTER (round(rsi, 6) < 30) AS oversold
FROM ({TECHNICAL_INDICATOR_TABLE}) LEFT JOIN companies USING (code) GROUP BY quote_date, sector"""

MOMENTUM_LEADERS = f"""
SELECT quote_date, sector,
    (row_number() OVER (PARTITION BY quote_date, sector ORDER BY price_change_25d DESC, code))::INT AS leader_rank,
    code, price_change_25d
FROM ({PRICE_CHANGES}) JOIN companies USING (code) WHERE isfinite(price_change_25d) QUALIFY leader_rank <= 5"""

SECTOR_RETURN_INDEX = f"""
SELECT *, 100 * product(1 + mean_return) OVER (PARTITION BY sector ORDER BY quote_date) AS index_level
FROM (
    SELECT sector, quote_date, count(*) AS codes, avg(daily_return) AS mean_return
    FROM ({DAILY_RETURNS}) JOIN companies USING (code) GROUP BY ALL)"""

PRICE_RISK_PROFILE = f"""
SELECT * FROM (
    SELECT code, count(*) AS return_days, stddev_samp(daily_return) AS return_volatility,
        covar_samp(daily_return, market) / nullif(var_samp(market), 0) AS beta
    FROM (SELECT *, avg(daily_return) OVER (PARTITION BY quote_date) AS market FROM ({DAILY_RETURNS}))
    GROUP BY code HAVING return_days >= 20)
JOIN (
    SELECT code, max(fall) AS max_drawdown
    FROM (SELECT code, 1 - adj_close / max(adj_close) OVER series AS fall FROM ({PRICES}) {_SERIES_WINDOW})
    GROUP BY code) USING (code)"""

DAILY_VALUATION = f"""
SELECT quotes.code, quote_date, close_price, disclosure_number, period_end, eps,
    if(eps > 0, close_price / eps, NULL) AS price_earnings
FROM ({CURRENT_QUOTES}) quotes
LEFT JOIN (FROM ({PARSED_STATEMENTS}) WHERE {IS_ANNUAL}) filings
    ON filings.code = quotes.code AND disclosed_date < quote_date
WHERE close_price > 0
QUALIFY row_number() OVER (
    PARTITION BY quotes.code, quote_date ORDER BY period_end DESC, disclosure_number DESC) = 1"""

EARNINGS_PRICE_REACTION = f"""
SELECT code, period_end, disclosed_date, base_date, base_price,
    {expand_template("later[@] / base_price - 1 AS return_@", ("1", "5", "25"))}
FROM (
    SELECT code, period_end, disclosed_date,
        max(quote_date) FILTER (quote_date < disclosed_date) AS base_date,
        arg_max(adj_close, quote_date) FILTER (quote_date < disclosed_date) AS base_price,
        list(adj_close ORDER BY quote_date) FILTER (quote_date > disclosed_date) AS later
    FROM (
        SELECT code, period_end, arg_min(disclosed_date, disclosure_number) AS disclosed_date
        FROM fin_statements WHERE {IS_QUARTERLY} GROUP BY ALL)
    JOIN ({PRICES}) USING (code) GROUP BY ALL)
WHERE base_date IS NOT NULL"""

SCREEN_FORWARD_RETURNS = f"""
WITH monthly AS (
    SELECT code, last_day(quote_date) AS as_of_date, arg_max(adj_close, quote_date) AS price
    FROM ({PRICES}) GROUP BY ALL),
ahead AS (
    SELECT this.code, this.as_of_date, following.price / this.price - 1 AS gain
    FROM monthly this JOIN monthly following
        ON following.code = this.code AND following.as_of_date = last_day(this.as_of_date + 1))
SELECT as_of_date, coalesce(category, 'その他') AS category, count(*) AS codes,
    count(*) FILTER (gain > 0) AS winners, avg(gain) AS mean_return
FROM ahead LEFT JOIN ({SCREEN_BACKFILL}) USING (code, as_of_date) GROUP BY 1, 2"""

COHORT_TECHNICAL_OVERLAY = f"""
SELECT code, company_name, category, quote_date, adj_close, ma25, ma75, rsi, upper_band, lower_band
FROM ({SCREENING_RUN}) LEFT JOIN (
    SELECT * FROM ({TECHNICAL_INDICATOR_TABLE}) JOIN ({BOLLINGER_BANDS}) USING (code, quote_date, adj_close)
    QUALIFY quote_date = max(quote_date) OVER (PARTITION BY code)) USING (code)"""

WATCHLIST_CORRELATIONS = f"""
WITH entries AS (SELECT DISTINCT * FROM watchlists), moves AS MATERIALIZED ({DAILY_RETURNS}),
pairs AS (
    SELECT a.code AS code_a, b.code AS code_b, count(*) AS shared_lists
    FROM entries a JOIN entries b ON a.list_name = b.list_name AND a.code < b.code GROUP BY ALL)
SELECT code_a, code_b, shared_lists, count(*) AS common_days, corr(a.daily_return, b.daily_return) AS correlation
FROM pairs JOIN moves a ON a.code = code_a JOIN moves b ON b.code = code_b AND b.quote_date = a.quote_date
GROUP BY code_a, code_b, shared_lists
HAVING common_days >= 60
    AND min(a.daily_return) < max(a.daily_return) AND min(b.daily_return) < max(b.daily_return)"""

CORRELATED_GROUPS = f"""
WITH RECURSIVE linked AS MATERIALIZED (
    SELECT unnest([code_a, code_b]) AS code, unnest([code_b, code_a]) AS other
    FROM ({WATCHLIST_CORRELATIONS}) WHERE round(correlation, 6) > 0.6),
reached AS (
    SELECT code, code AS other FROM linked
    UNION SELECT reached.code, linked.other FROM reached JOIN linked ON linked.code = reached.other)
SELECT code, min(other) AS group_code, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.code = reached.code) AS links
FROM reached GROUP BY code"""
