"""Stored and incoming quotes, and the price and return series derived from them."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    lag,
    max_by,
    min_by,
    row_number,
    trunc,
    unix_date,
    when,
)

from growthsieve.execution import (
    repartition_by_size,
    repartition_if_large,
    estimate_num_partitions,
)
from growthsieve.functions import quoted
from growthsieve.functions.parsing import readable_date
from growthsieve.operators.bloom import apply_bloom_filter
from growthsieve.operators.keyed import latest_per_key_partitioned, latest_per_key
from growthsieve.schemas import (
    EXTRA_HEADER,
    FEED_SCHEMA,
    QUOTE_FIELDS,
    QUOTE_KEY,
    QUOTE_VALUES,
    STORED_QUOTES_SCHEMA,
    column_names,
)

# The quote table's columns, its export headers, and the intermediate columns used during a refresh.
_RESERVED_NAMES = {
    *column_names(STORED_QUOTES_SCHEMA),
    *(header.lower() for header in (QUOTE_FIELDS | EXTRA_HEADER).values()),
    *("version", "last_quote_date", "reached"),
}


def quote_window() -> WindowSpec:
    """Return a window partitioned by code and ordered by ascending quote date."""
    return Window.partitionBy("code").orderBy("quote_date")


def get_current_quotes(daily_quotes: DataFrame) -> DataFrame:
    """Return the most recently loaded row for each code and date.

    Nearly all stored keys are unique, so an aggregate holds a task's entire input in a hash table. A table too large
    for one task is instead split into partitions of bounded size and sorted. A hot code is distributed by date.
    """
    if estimate_num_partitions(daily_quotes) == 1:
        return latest_per_key(daily_quotes, QUOTE_KEY, "load_seq").select(
            *QUOTE_KEY, *QUOTE_VALUES
        )
    row_num = row_number().over(
        Window.partitionBy(*QUOTE_KEY).orderBy(desc("load_seq"))
    )
    ranked_df = repartition_by_size(daily_quotes, *QUOTE_KEY).select(
        *QUOTE_KEY, *QUOTE_VALUES, row_num.alias("age")
    )
    return ranked_df.filter(col("age") == 1).drop("age")


def filter_valid_prices(quotes: DataFrame) -> DataFrame:
    """Filter current quotes to those with a positive adjusted close."""
    return quotes.filter(col("adj_close") > 0)


def with_daily_return(prices: DataFrame) -> DataFrame:
    """Add ``daily_return``: the return since the code's previous price, regardless of gaps; null for its first price."""
    return prices.withColumn(
        "daily_return", col("adj_close") / lag("adj_close").over(quote_window()) - 1
    )


def compute_daily_returns(quotes: DataFrame) -> DataFrame:
    """Return ``code``, ``quote_date`` and ``daily_return`` for every valid price except each code's first."""
    returns_df = with_daily_return(filter_valid_prices(quotes))
    return returns_df.filter(col("daily_return").isNotNull()).select(
        *QUOTE_KEY, "daily_return"
    )


def get_last_quote_dates(quotes: DataFrame) -> DataFrame:
    """Return each code's ``last_quote_date``, including quotes without a valid price."""
    return quotes.groupBy("code").agg(F.max("quote_date").alias("last_quote_date"))


def parse_feed_dates(feed: DataFrame) -> DataFrame:
    """Parse the feed's ``date_text`` into ``quote_date``, which is null if parsing fails."""
    return feed.withColumn("quote_date", readable_date("date_text"))


def has_quote_key() -> Column:
    """Return a condition that is true when both ``code`` and ``quote_date`` are non-null."""
    return col("code").isNotNull() & col("quote_date").isNotNull()


def find_invalid_key_quotes(quotes: DataFrame) -> DataFrame:
    """Return the rows with a null code or date, with a ``reason`` column."""
    reason = when(col("code").isNull(), "no_code").otherwise("unreadable_date")
    return quotes.filter(~has_quote_key()).withColumn("reason", reason)


def feed_quotes(feed: DataFrame, per_delivery: bool = False) -> DataFrame:
    """Deduplicate the feed to the latest version of each code and date, either overall or per delivery.

    Extra columns are preserved. Any whose name is reserved by the quote table or its export is prefixed with ``feed_``.
    """
    base_cols = column_names(FEED_SCHEMA)
    resolved_cols = []
    used_names = {name.lower() for name in (*_RESERVED_NAMES, *feed.columns)}
    for name in feed.columns:
        has_conflict = name not in base_cols and name.lower() in _RESERVED_NAMES
        while has_conflict and name.lower() in used_names:
            name = f"feed_{name}"
        resolved_cols.append(name)
    keys = (*QUOTE_KEY, "delivery_date") if per_delivery else QUOTE_KEY
    latest_df = latest_per_key_partitioned(
        parse_feed_dates(feed.toDF(*resolved_cols)).filter(has_quote_key()),
        keys,
        "feed_seq",
    )
    extra_cols = [quoted(name) for name in resolved_cols if name not in base_cols]
    return latest_df.select(*QUOTE_KEY, "delivery_date", *QUOTE_VALUES, *extra_cols)


def find_quote_corrections(daily_quotes: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return one row per ``field`` that differs between a stored quote and the feed, with both values.

    ``incoming`` is the materialized output of :func:`feed_quotes`. A feed covers a small fraction of the history,
    so a Bloom filter on its keys prunes the stored rows before any shuffle.
    """
    stored_df = get_current_quotes(
        apply_bloom_filter(daily_quotes, incoming.select(*QUOTE_KEY), incoming.count())
    )
    field_structs = ", ".join(
        f"struct('{name}' AS field, stored.{name} AS stored_value, incoming.{name} AS feed_value)"
        for name in QUOTE_VALUES
    )
    return (
        stored_df.alias("stored")
        .join(incoming.alias("incoming"), list(QUOTE_KEY))
        .selectExpr(*QUOTE_KEY, "delivery_date", f"inline(array({field_structs}))")
        .filter(~col("stored_value").eqNullSafe(col("feed_value")))
    )


def filter_after_watermarks(
    incoming: DataFrame,
    watermarks: DataFrame,
    include_new_codes: bool = False,
    by: str = "code",
) -> DataFrame:
    """Return the incoming quotes dated after their code's watermark from :func:`get_last_quote_dates`, joined on ``by``."""
    watermark = col("last_quote_date")
    join_type = "left" if include_new_codes else "inner"
    joined_df = repartition_if_large(incoming, by).join(
        watermarks.withColumnRenamed("code", by), by, join_type
    )
    return joined_df.filter(watermark.isNull() | (col("quote_date") > watermark)).drop(
        "last_quote_date"
    )


def filter_after_earlier_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the quotes dated after their code's latest quote date in all earlier deliveries."""
    prior_deliveries_window = (
        Window.partitionBy("code")
        .orderBy(unix_date("delivery_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    watermark = col("reached")
    watermarked_df = repartition_if_large(deliveries, "code").withColumn(
        "reached", F.max("quote_date").over(prior_deliveries_window)
    )
    return watermarked_df.filter(
        watermark.isNull() | (col("quote_date") > watermark)
    ).drop("reached")


def build_weekly_bars(quotes: DataFrame) -> DataFrame:
    """Aggregate quotes into split-adjusted OHLCV bars per code and week, Monday to Sunday."""
    return (
        filter_valid_prices(quotes)
        .groupBy("code", trunc("quote_date", "week").alias("week_start"))
        .agg(
            count("*").cast("int").alias("quote_days"),
            min_by("adj_open", "quote_date").alias("week_open"),
            F.max("adj_high").alias("week_high"),
            F.min("adj_low").alias("week_low"),
            max_by("adj_close", "quote_date").alias("week_close"),
            F.sum("adj_volume").alias("week_volume"),
        )
    )


def detect_stock_splits(quotes: DataFrame, tolerance: float = 0.05) -> DataFrame:
    """Return the dates on which the ratio of raw to adjusted close changes by more than ``tolerance``.

    ``split_ratio`` is the number of new shares per old share, so it is below 1 for a reverse split. Smaller
    changes are treated as rounding error in the adjusted prices.
    """
    adjustment_factor = col("close_price") / col("adj_close")
    split_ratio = col("split_ratio")
    return (
        filter_valid_prices(quotes)
        .filter(col("close_price") > 0)
        .select(
            *QUOTE_KEY,
            lag("quote_date").over(quote_window()).alias("previous_date"),
            (lag(adjustment_factor).over(quote_window()) / adjustment_factor).alias(
                "split_ratio"
            ),
        )
        .filter(greatest(split_ratio, 1 / split_ratio) > 1 + tolerance)
    )
