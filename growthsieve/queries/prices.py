"""Price queries: technical indicators, market-wide aggregates and joins between prices and filings."""

from pyspark.sql import DataFrame, SparkSession

from growthsieve.execution import materialize
from growthsieve.operators import (
    correlation,
    indicators,
    market,
    peers,
    quotes,
    valuation,
)
from growthsieve.operators.keyed import filter_by_codes
from growthsieve.operators.point_in_time import get_month_end_cohorts
from growthsieve.operators.reports import build_full_report
from growthsieve.operators.screens import screen_companies
from growthsieve.operators.smoothing import smooth_prices
from growthsieve.operators.trading_days import get_last_business_days
from growthsieve.operators.watchlists import get_watchlist_entries
from growthsieve.plans.derived_tables import build_indicator_table
from growthsieve.schemas import QUOTE_KEY
from growthsieve.sources.tables import read_table
from growthsieve.store import Store


def moving_averages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute simple moving averages of the adjusted close over 5, 25 and 75 quotes, per code and date."""
    return indicators.with_moving_averages(_load_closing_prices(spark, sf_dir))


def price_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the relative change in the adjusted close over 1, 5 and 25 quotes, per code and date."""
    return indicators.with_price_changes(_load_closing_prices(spark, sf_dir))


def price_volatility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the rolling standard deviation of the adjusted close over 20 quotes, per code and date."""
    return indicators.with_volatility(_load_closing_prices(spark, sf_dir))


def relative_strength_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the 14-period RSI from simple averages of gains and losses, per code and date."""
    return indicators.with_rsi(_load_closing_prices(spark, sf_dir))


def bollinger_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute Bollinger Bands (25 quotes, two standard deviations) and each close's position relative to them."""
    return indicators.with_bollinger_bands(_load_closing_prices(spark, sf_dir))


def technical_indicator_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the quotes with all eight indicators and return the indicators read back from the table."""
    table = build_indicator_table(
        Store.fresh(spark), read_table(spark, sf_dir, "daily_quotes")
    )
    return table.select(*QUOTE_KEY, "adj_close", *indicators.INDICATOR_COLUMNS)


def smoothed_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exponential moving averages and Wilder's RSI for every valid price."""
    return smooth_prices(_load_current_quotes(spark, sf_dir))


def moving_average_crossovers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the dates on which a code's 25-quote moving average crosses its 75-quote moving average."""
    return indicators.find_ma_crossovers(_load_closing_prices(spark, sf_dir))


def weekly_price_bars(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate quotes into split-adjusted weekly OHLCV bars."""
    return quotes.build_weekly_bars(_load_current_quotes(spark, sf_dir))


def stock_splits(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect stock splits from the quotes. EPS is not comparable across a split."""
    return quotes.detect_stock_splits(_load_current_quotes(spark, sf_dir))


def market_breadth(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count codes advancing, declining, above their moving average, overbought or oversold, per sector and date."""
    return market.compute_market_breadth(
        _load_closing_prices(spark, sf_dir), read_table(spark, sf_dir, "companies")
    )


def momentum_leaders(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five codes by 25-quote return for each sector and date."""
    return market.get_top_gainers(
        _load_closing_prices(spark, sf_dir), read_table(spark, sf_dir, "companies")
    )


def sector_return_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute an equal-weighted daily return and price index for each sector."""
    returns = quotes.compute_daily_returns(_load_current_quotes(spark, sf_dir))
    return market.compute_sector_indices(
        returns, read_table(spark, sf_dir, "companies")
    )


def price_risk_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each code's return volatility, market beta and maximum drawdown."""
    return market.compute_risk_profiles(_load_current_quotes(spark, sf_dir))


def approx_return_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the approximate median and tail quantiles of market-wide daily returns for each month."""
    return market.compute_monthly_return_quantiles(
        quotes.compute_daily_returns(_load_current_quotes(spark, sf_dir))
    )


def approx_traded_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct counts of traded codes, to monitor coverage cheaply."""
    return market.compute_monthly_coverage(read_table(spark, sf_dir, "daily_quotes"))


def daily_valuation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the daily point-in-time P/E ratio from the latest annual EPS disclosed before each date."""
    return valuation.price_earnings(
        _load_current_quotes(spark, sf_dir), read_table(spark, sf_dir, "fin_statements")
    )


def earnings_price_reaction(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute returns 1, 5 and 25 quotes after each period's first earnings announcement."""
    return valuation.compute_announcement_returns(
        read_table(spark, sf_dir, "fin_statements"), _load_current_quotes(spark, sf_dir)
    )


def screen_forward_returns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the one-month forward return of each month-end cohort and of all remaining codes."""
    cohorts = get_month_end_cohorts(read_table(spark, sf_dir, "fin_statements"))
    return valuation.compute_cohort_forward_returns(
        cohorts, _load_current_quotes(spark, sf_dir)
    )


def cohort_technical_overlay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Join the report's companies to their latest price, moving averages, RSI and Bollinger Bands."""
    screened = screen_companies(read_table(spark, sf_dir, "fin_statements"))
    report = build_full_report(screened, read_table(spark, sf_dir, "companies"))
    report_companies = report.select("code", "company_name", "category")
    return indicators.join_latest_indicators(
        report_companies, read_table(spark, sf_dir, "daily_quotes")
    )


def watchlist_correlations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute pairwise daily return correlations within each watchlist, to reveal concentration risk."""
    return correlation.compute_watchlist_correlations(
        *_load_watchlist_returns(spark, sf_dir)
    )


def correlated_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group correlated watchlist codes into connected components, to identify redundant exposure."""
    return correlation.find_correlated_groups(*_load_watchlist_returns(spark, sf_dir))


def similar_return_peers(
    spark: SparkSession, sf_dir: str, days: int = 120
) -> DataFrame:
    """Find each code's five nearest neighbors across the market by recent daily returns."""
    daily_quotes = read_table(spark, sf_dir, "daily_quotes")
    recent_days = get_last_business_days(
        daily_quotes, read_table(spark, sf_dir, "market_holidays"), days
    )
    returns = quotes.compute_daily_returns(quotes.get_current_quotes(daily_quotes))
    return peers.nearest_peers(peers.return_vectors(returns, recent_days, days), days)


def _load_current_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quotes.get_current_quotes(read_table(spark, sf_dir, "daily_quotes"))


def _load_closing_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    return indicators.get_closing_prices(read_table(spark, sf_dir, "daily_quotes"))


def _load_watchlist_returns(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    entries = materialize(
        get_watchlist_entries(read_table(spark, sf_dir, "watchlists"))
    )
    watchlist_quotes = filter_by_codes(
        read_table(spark, sf_dir, "daily_quotes"), entries
    )
    return entries, quotes.compute_daily_returns(
        quotes.get_current_quotes(watchlist_quotes)
    )
