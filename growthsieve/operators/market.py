"""Market-wide aggregates by day, month and sector. A null sector is treated as a separate group."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nanvl,
    percentile_approx,
    product,
    regr_slope,
    row_number,
    stddev_samp,
    trunc,
)

from growthsieve.functions.arithmetic import exceeds_with_tolerance, is_finite
from growthsieve.operators.indicators import (
    with_moving_averages,
    with_price_changes,
    with_rsi,
)
from growthsieve.operators.quotes import (
    filter_valid_prices,
    quote_window,
    with_daily_return,
)

# The rank error of an approximate quantile is at most 1/1000 of the group size.
QUANTILE_ACCURACY = 1000
# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
SKETCH_LG_CONFIG_K = 14


def with_sector(df: DataFrame, companies: DataFrame, how: str = "inner") -> DataFrame:
    """Add each code's ``sector``. Codes missing from the company master are dropped unless ``how`` is ``left``."""
    return df.join(companies.select("code", "sector"), "code", how)


def approximate_quantiles(
    value_col: str, quantiles: Mapping[str, float]
) -> list[Column]:
    """Return named aggregate expressions that estimate quantiles from one shared, mergeable sketch."""
    estimates = percentile_approx(
        value_col, list(quantiles.values()), QUANTILE_ACCURACY
    )
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]


def compute_market_breadth(
    prices: DataFrame,
    companies: DataFrame,
    overbought: float = 70,
    oversold: float = 30,
) -> DataFrame:
    """Count advancers, decliners, codes above their moving average and RSI extremes per day and sector."""
    indicators_df = with_rsi(
        with_price_changes(with_moving_averages(prices, [25]), [1])
    )
    # Null out NaN, which compares greater than any number. Round so floating-point error cannot push an RSI of 70 over 70.
    change = nanvl("price_change_1d", lit(None))
    rsi = F.round(nanvl("rsi", lit(None)), 6)
    conditions = {
        "advancers": change > 0,
        "decliners": change < 0,
        "above_ma25": exceeds_with_tolerance("adj_close", "ma25"),
        "overbought": rsi > overbought,
        "oversold": rsi < oversold,
    }
    return (
        with_sector(indicators_df, companies, "left")
        .groupBy("quote_date", "sector")
        .agg(
            count("*").alias("codes"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
    )


def get_top_gainers(
    quotes: DataFrame, companies: DataFrame, top_n: int = 5, offset: int = 25
) -> DataFrame:
    """Return the ``top_n`` codes by finite price change per day and sector, breaking ties by ascending code.

    Spark limits each task to ``top_n`` rows per group before the shuffle, so a large sector does not cause skew.
    """
    change_col = f"price_change_{offset}d"
    rank_window = Window.partitionBy("quote_date", "sector").orderBy(
        desc(change_col), "code"
    )
    return (
        with_sector(
            with_price_changes(quotes, [offset]).filter(is_finite(change_col)),
            companies,
        )
        .select(
            "quote_date",
            "sector",
            row_number().over(rank_window).alias("leader_rank"),
            "code",
            change_col,
        )
        .filter(col("leader_rank") <= top_n)
    )


def compute_sector_indices(
    returns: DataFrame, companies: DataFrame, base_level: float = 100.0
) -> DataFrame:
    """Compound each sector's equal-weighted daily return into an index."""
    cumulative_window = Window.partitionBy("sector").orderBy("quote_date")
    return (
        with_sector(returns, companies)
        .groupBy("sector", "quote_date")
        .agg(count("*").alias("codes"), avg("daily_return").alias("mean_return"))
        .withColumn(
            "index_level",
            product(col("mean_return") + 1).over(cumulative_window) * base_level,
        )
    )


def compute_risk_profiles(quotes: DataFrame, min_returns: int = 20) -> DataFrame:
    """Compute each code's return volatility, beta to the equal-weighted market, and maximum drawdown."""
    history_df = with_daily_return(filter_valid_prices(quotes)).withColumn(
        "drawdown", 1 - col("adj_close") / F.max("adj_close").over(quote_window())
    )
    # A code's first price has no return, and dropping its drawdown of 0 does not affect the maximum.
    returns_df = history_df.filter(col("daily_return").isNotNull())
    # Safe to broadcast: one row per date, regardless of market size.
    market_returns_df = returns_df.groupBy("quote_date").agg(
        avg("daily_return").alias("market_return")
    )
    return (
        returns_df.join(broadcast(market_returns_df), "quote_date", "left")
        .groupBy("code")
        .agg(
            count("*").alias("return_days"),
            stddev_samp("daily_return").alias("return_volatility"),
            regr_slope("daily_return", "market_return").alias("beta"),
            F.max("drawdown").alias("max_drawdown"),
        )
        .filter(col("return_days") >= min_returns)
    )


def compute_monthly_return_quantiles(returns: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of daily returns across all codes for each month."""
    quantiles = {"return_p05": 0.05, "return_p50": 0.5, "return_p95": 0.95}
    return returns.groupBy(trunc("quote_date", "month").alias("month_start")).agg(
        count("*").alias("return_count"),
        *approximate_quantiles("daily_return", quantiles),
    )


def compute_monthly_coverage(daily_quotes: DataFrame) -> DataFrame:
    """Count trading days per month and estimate the monthly and cumulative number of distinct codes traded.

    To avoid a distinct shuffle, each task emits one HyperLogLog sketch of codes and one bitmask of days per
    month. The cumulative count merges the sketches in an unpartitioned window, with only twelve rows per year.
    """
    monthly_df = (
        daily_quotes.filter(col("volume") > 0)
        .groupBy(trunc("quote_date", "month").alias("month_start"))
        .agg(
            expr("bit_or(shiftleft(1L, dayofmonth(quote_date)))").alias("days"),
            hll_sketch_agg("code", SKETCH_LG_CONFIG_K).alias("codes"),
        )
    )
    cumulative_sketch = hll_union_agg("codes").over(Window.orderBy("month_start"))
    return monthly_df.select(
        "month_start",
        bit_count("days").cast("bigint").alias("trading_days"),
        hll_sketch_estimate("codes").alias("traded_codes"),
        hll_sketch_estimate(cumulative_sketch).alias("codes_so_far"),
    )
