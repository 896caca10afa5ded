"""Technical indicators over each code's current quotes.

Spans are measured in quotes, not calendar days. An indicator is null until its window is full and whenever the
window contains a null price. All ``with_*`` functions use the same partitioning and ordering, so chaining them
costs one shuffle and one sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, when

from growthsieve.execution import materialize, repartition_by_size
from growthsieve.functions.arithmetic import exceeds_with_tolerance, ieee_divide
from growthsieve.functions.rolling import rolling_mean, rolling_stddev
from growthsieve.operators.keyed import latest_per_key, filter_by_codes
from growthsieve.operators.quotes import get_current_quotes, quote_window
from growthsieve.schemas import QUOTE_KEY

MOVING_AVERAGE_SPANS = (5, 25, 75)
PRICE_CHANGE_LAGS = (1, 5, 25)
INDICATOR_COLUMNS = (
    *(f"ma{span}" for span in MOVING_AVERAGE_SPANS),
    *(f"price_change_{offset}d" for offset in PRICE_CHANGE_LAGS),
    "volatility",
    "rsi",
)
# The longest lookback of any standard indicator, in quotes.
MAX_WINDOW_SPAN = max(MOVING_AVERAGE_SPANS)


def get_closing_prices(daily_quotes: DataFrame) -> DataFrame:
    """Return ``code``, ``quote_date`` and ``adj_close`` of the current quotes, partitioned for sliding windows."""
    return repartition_by_size(
        get_current_quotes(daily_quotes).select(*QUOTE_KEY, "adj_close"), "code"
    )


def with_moving_averages(
    quotes: DataFrame,
    spans: Sequence[int] = MOVING_AVERAGE_SPANS,
    price: str = "adj_close",
) -> DataFrame:
    """Add ``ma<span>``, the simple moving average of the price, for each span."""
    return quotes.withColumns(
        {f"ma{span}": rolling_mean(price, quote_window(), span) for span in spans}
    )


def with_price_changes(
    quotes: DataFrame,
    offsets: Sequence[int] = PRICE_CHANGE_LAGS,
    price: str = "adj_close",
) -> DataFrame:
    """Add ``price_change_<offset>d``, the fractional price change; a zero base price gives infinity or NaN."""
    lagged_prices = {
        offset: lag(price, offset).over(quote_window()) for offset in offsets
    }
    return quotes.withColumns(
        {
            f"price_change_{offset}d": ieee_divide(price, base) - 1
            for offset, base in lagged_prices.items()
        }
    )


def with_volatility(
    quotes: DataFrame, span: int = 20, price: str = "adj_close"
) -> DataFrame:
    """Add ``volatility``, the rolling sample standard deviation of the price itself, not of its returns."""
    return quotes.withColumn("volatility", rolling_stddev(price, quote_window(), span))


def with_rsi(quotes: DataFrame, span: int = 14, price: str = "adj_close") -> DataFrame:
    """Add ``rsi``, the relative strength index (0 to 100) over ``span`` price changes; NaN if all are zero."""
    window = quote_window()
    price_change = col("_move")
    avg_gain = rolling_mean(
        when(price_change < 0, 0.0).otherwise(price_change), window, span
    )
    avg_abs_change = rolling_mean(F.abs(price_change), window, span)
    return (
        quotes.withColumn("_move", col(price) - lag(price).over(window))
        .withColumns({"_gain": avg_gain, "_motion": avg_abs_change})
        .withColumn("rsi", ieee_divide("_gain", "_motion") * 100)
        .drop("_move", "_gain", "_motion")
    )


def with_bollinger_bands(
    quotes: DataFrame,
    span: int = 25,
    num_stddevs: float = 2.0,
    price: str = "adj_close",
) -> DataFrame:
    """Add ``middle_band``, ``upper_band``, ``lower_band`` and the price's ``band_position``."""
    middle_band = col("middle_band")
    band_offset = col("_deviation") * num_stddevs
    band_position = (
        when(exceeds_with_tolerance(price, "upper_band"), "above")
        .when(exceeds_with_tolerance("lower_band", price), "below")
        .when(middle_band.isNotNull(), "inside")
    )
    rolling_stats = {
        "middle_band": rolling_mean(price, quote_window(), span),
        "_deviation": rolling_stddev(price, quote_window(), span),
    }
    return (
        quotes.withColumns(rolling_stats)
        .withColumns(
            {
                "upper_band": middle_band + band_offset,
                "lower_band": middle_band - band_offset,
            }
        )
        .withColumn("band_position", band_position)
        .drop("_deviation")
    )


def with_indicators(quotes: DataFrame, price: str = "adj_close") -> DataFrame:
    """Add the eight standard indicators in :data:`INDICATOR_COLUMNS`."""
    for add_indicator in (
        with_moving_averages,
        with_price_changes,
        with_volatility,
        with_rsi,
    ):
        quotes = add_indicator(quotes, price=price)
    return quotes


def find_ma_crossovers(
    quotes: DataFrame, fast_span: int = 25, slow_span: int = 75
) -> DataFrame:
    """Return the days on which the fast moving average crosses the slow one. Ties do not count as crossovers."""
    fast_col = f"ma{fast_span}"
    slow_col = f"ma{slow_span}"
    direction = when(exceeds_with_tolerance(fast_col, slow_col), "up").when(
        exceeds_with_tolerance(slow_col, fast_col), "down"
    )
    return (
        with_moving_averages(quotes, (fast_span, slow_span))
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
        .withColumn("before", lag("direction").over(quote_window()))
        .filter(col("direction") != col("before"))
        .select(*QUOTE_KEY, "direction", fast_col, slow_col)
    )


def join_latest_indicators(members: DataFrame, daily_quotes: DataFrame) -> DataFrame:
    """Left-join each member to its latest price, moving averages, RSI and Bollinger Bands."""
    members = materialize(members)
    prices = get_closing_prices(filter_by_codes(daily_quotes, members))
    indicators = with_bollinger_bands(with_rsi(with_moving_averages(prices, (25, 75))))
    latest_indicators = latest_per_key(
        indicators.filter(col("adj_close").isNotNull()), ["code"], "quote_date"
    )
    return members.join(
        latest_indicators.drop("middle_band", "band_position"), "code", "left"
    )
