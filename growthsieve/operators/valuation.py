"""Point-in-time valuation and return metrics, using only the filings that were public on each date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    expr,
    last,
    last_day,
    lead,
    lit,
    max_by,
    min_by,
    struct,
    unix_date,
    when,
)

from growthsieve.functions.arithmetic import positive_or_null
from growthsieve.operators.asof import asof_join
from growthsieve.operators.filings import (
    ANNUAL,
    QUARTERLY,
    get_filing_versions,
    in_series,
)
from growthsieve.operators.quotes import filter_valid_prices
from growthsieve.operators.screens import OTHER
from growthsieve.schemas import QUOTE_KEY


def price_earnings(quotes: DataFrame, statements: DataFrame) -> DataFrame:
    """Compute the P/E ratio from the unadjusted close and the annual EPS disclosed before each quote date.

    The effective filing is the one with the latest period, then the highest disclosure number, so a late
    restatement of an earlier year does not supersede it.
    """
    cumulative_window = Window.partitionBy("code").orderBy("disclosed_date")
    effective_filings = (
        get_filing_versions(statements, ANNUAL)
        .groupBy("code", "disclosed_date")
        .agg(F.max(struct("period_end", "disclosure_number", "eps")).alias("filing"))
        .withColumn("filing", F.max("filing").over(cumulative_window))
        .select(
            "code",
            "disclosed_date",
            "filing.disclosure_number",
            "filing.period_end",
            "filing.eps",
        )
    )
    close_prices = quotes.filter(col("close_price") > 0).select(
        *QUOTE_KEY, "close_price"
    )
    return (
        asof_join(
            close_prices,
            effective_filings,
            "code",
            "quote_date",
            "disclosed_date",
            same_day=False,
        )
        .withColumn("price_earnings", col("close_price") / positive_or_null("eps"))
        .drop("disclosed_date")
    )


def compute_announcement_returns(
    statements: DataFrame, quotes: DataFrame, horizons: Sequence[int] = (1, 5, 25)
) -> DataFrame:
    """Compute the return from the last price before each initial disclosure to the n-th price after it.

    The price on the disclosure date is skipped because the announcement may have come before or after the close.
    """
    announcements = (
        statements.filter(in_series(QUARTERLY))
        .groupBy("code", "period_end")
        .agg(min_by("disclosed_date", "disclosure_number").alias("disclosed_date"))
    )
    events = filter_valid_prices(quotes).selectExpr(
        "code", "quote_date AS day", "adj_close AS price"
    )
    events = events.unionByName(
        announcements.withColumnRenamed("disclosed_date", "day"),
        allowMissingColumns=True,
    )
    prior_days_window = (
        Window.partitionBy("code")
        .orderBy(unix_date("day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    # Price rows have a null period_end, so they sort before announcements on the same day.
    event_window = Window.partitionBy("code").orderBy("day", "period_end")
    price_cols = {
        "base_date": F.max(when(col("price").isNotNull(), col("day"))).over(
            prior_days_window
        ),
        "base_price": last("price", ignorenulls=True).over(prior_days_window),
        **{
            f"after_{n}": expr(f"lead(price, {n}) IGNORE NULLS").over(event_window)
            for n in horizons
        },
    }
    return_exprs = [f"after_{n} / base_price - 1 AS return_{n}" for n in horizons]
    return (
        events.withColumns(price_cols)
        .filter(col("period_end").isNotNull() & col("base_date").isNotNull())
        .selectExpr(
            "code",
            "period_end",
            "day AS disclosed_date",
            "base_date",
            "base_price",
            *return_exprs,
        )
    )


def compute_cohort_forward_returns(cohorts: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute one-month forward returns per month-end and category. Codes outside the cohorts count as ``OTHER``."""
    month_window = Window.partitionBy("code").orderBy("as_of_date")
    has_next_month = lead("as_of_date").over(month_window) == last_day(
        date_add("as_of_date", 1)
    )
    forward_returns = (
        filter_valid_prices(quotes)
        .groupBy("code", last_day("quote_date").alias("as_of_date"))
        .agg(max_by("adj_close", "quote_date").alias("price"))
        .withColumn(
            "forward_return",
            when(has_next_month, lead("price").over(month_window) / col("price") - 1),
        )
        .filter(col("forward_return").isNotNull())
    )
    return (
        forward_returns.join(cohorts, ["code", "as_of_date"], "left")
        .groupBy("as_of_date", coalesce("category", lit(OTHER)).alias("category"))
        .agg(
            count("*").alias("codes"),
            count_if(col("forward_return") > 0).alias("winners"),
            avg("forward_return").alias("mean_return"),
        )
    )
