"""Trading calendar operations. Business days are Monday to Friday, excluding dates in the holidays table.

The holidays table and the date tables derived here have at most one row per date (a few hundred per year
regardless of market size), so they are broadcast.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    desc,
    explode,
    lead,
    lit,
    sequence,
    weekday,
    when,
)

from growthsieve.execution import materialize
from growthsieve.operators.quotes import get_last_quote_dates, quote_window
from growthsieve.schemas import QUOTE_KEY

# Number of calendar days to search for the latest business day, including the date itself.
MAX_LOOKBACK_DAYS = 30


def with_business_day_flag(
    df: DataFrame, date_col: str, holidays: DataFrame
) -> DataFrame:
    """Add ``holiday_name`` and ``is_business_day`` based on ``date_col``."""
    joined = df.join(broadcast(holidays), col(date_col) == col("holiday_date"), "left")
    is_business_day = (weekday(date_col) < 5) & col("holiday_date").isNull()
    return joined.withColumn("is_business_day", is_business_day).drop("holiday_date")


def filter_business_days(
    df: DataFrame, date_col: str, holidays: DataFrame
) -> DataFrame:
    """Return the rows where ``date_col`` is a business day."""
    weekdays = df.filter(weekday(date_col) < 5)
    return weekdays.join(
        broadcast(holidays), col(date_col) == col("holiday_date"), "left_anti"
    )


def build_business_day_lookup(
    df: DataFrame, date_col: str, holidays: DataFrame
) -> DataFrame:
    """Return ``is_business_day``, ``latest_business_day`` and ``holiday_name`` for each distinct ``date_col`` value.

    ``latest_business_day`` falls back to the date itself if there is none within :data:`MAX_LOOKBACK_DAYS`.
    """
    lookback_dates = sequence(date_sub(date_col, MAX_LOOKBACK_DAYS - 1), date_col)
    candidates = (
        df.select(date_col).distinct().withColumn("candidate", explode(lookback_dates))
    )
    candidate = col("candidate")
    is_business_day = col("is_business_day")
    is_same_date = candidate == col(date_col)
    return (
        with_business_day_flag(candidates, "candidate", holidays)
        .groupBy(date_col)
        .agg(
            bool_or(is_same_date & is_business_day).alias("is_business_day"),
            coalesce(F.max(when(is_business_day, candidate)), date_col).alias(
                "latest_business_day"
            ),
            F.max(when(is_same_date, col("holiday_name"))).alias("holiday_name"),
        )
    )


def latest_business_day(holidays: DataFrame, as_of_date: date) -> date:
    """Return the latest business day on or before ``as_of_date``. Jobs use this to decide whether to run."""
    offsets = holidays.sparkSession.range(
        MAX_LOOKBACK_DAYS, numPartitions=1
    ).selectExpr("int(id) AS offset")
    candidates = offsets.withColumn("candidate", date_sub(lit(as_of_date), "offset"))
    min_offset = (
        filter_business_days(candidates, "candidate", holidays)
        .agg(F.min("offset"))
        .first()[0]
    )
    return as_of_date - timedelta(days=min_offset or 0)


def get_last_business_days(
    quotes: DataFrame, holidays: DataFrame, num_days: int
) -> DataFrame:
    """Return the last ``num_days`` business days up to the latest quote, as ``quote_date``."""
    # Look back enough weeks to cover the worst case, where every holiday falls within the range.
    num_weeks = ceil((holidays.agg(count("*")).scalar() + num_days) / 5).cast("int")
    latest = quotes.agg(F.max("quote_date").alias("last"))
    date_range = latest.withColumn("first", date_sub("last", num_weeks * 7))
    dates = date_range.select(explode(sequence("first", "last")).alias("quote_date"))
    return (
        filter_business_days(dates, "quote_date", holidays)
        .orderBy(desc("quote_date"))
        .limit(num_days)
    )


def align_filings_to_business_days(
    statements: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return each distinct disclosure with the :func:`build_business_day_lookup` columns for its disclosure date."""
    date_lookup = broadcast(
        build_business_day_lookup(statements, "disclosed_date", holidays)
    )
    filings = statements.select(
        "disclosure_number", "code", "disclosed_date"
    ).distinct()
    return filings.join(date_lookup, "disclosed_date", "left").select(
        *filings.columns, "is_business_day", "latest_business_day", "holiday_name"
    )


def build_activity_calendar(
    quotes: DataFrame, statements: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Return every date in the data's range with its counts of quoted codes and filings."""
    quote_counts = quotes.groupBy(col("quote_date").alias("calendar_date")).agg(
        count_distinct("code").alias("quoted_codes")
    )
    filing_counts = statements.groupBy(
        col("disclosed_date").alias("calendar_date")
    ).agg(count_distinct("disclosure_number").alias("filings"))
    activity = materialize(quote_counts.join(filing_counts, "calendar_date", "full"))
    date_range = activity.agg(
        sequence(F.min("calendar_date"), F.max("calendar_date")).alias("dates")
    )
    calendar = build_business_day_lookup(
        date_range.select(explode("dates").alias("calendar_date")),
        "calendar_date",
        holidays,
    )
    return (
        calendar.drop("holiday_name")
        .join(broadcast(activity), "calendar_date", "left")
        .fillna(0)
    )


def compute_quote_freshness(
    quotes: DataFrame, companies: DataFrame, holidays: DataFrame, run_date: date
) -> DataFrame:
    """Compute how many business days each quoted or listed code is behind as of ``run_date``."""
    target_date = lit(latest_business_day(holidays, run_date))
    last_quote_date = col("last_quote_date")
    watermarks = materialize(get_last_quote_dates(quotes))
    # Many codes share the same last quote date, so compute the lag once per distinct date.
    stale_dates = (
        watermarks.select(last_quote_date)
        .filter(last_quote_date < target_date)
        .distinct()
    )
    elapsed_days = stale_dates.withColumn(
        "day", explode(sequence(date_add(last_quote_date, 1), target_date))
    )
    lags = (
        filter_business_days(elapsed_days, "day", holidays)
        .groupBy(last_quote_date)
        .agg(count("*").alias("lag"))
    )
    max_quote_date = watermarks.agg(F.max(last_quote_date)).scalar()
    return (
        watermarks.join(broadcast(lags), "last_quote_date", "left")
        .join(companies.select("code"), "code", "full")
        .select(
            "code",
            last_quote_date,
            when(last_quote_date.isNotNull(), coalesce("lag", lit(0)))
            .cast("int")
            .alias("days_behind"),
            (last_quote_date >= target_date).eqNullSafe(True).alias("is_current"),
            (max_quote_date >= target_date).eqNullSafe(True).alias("table_is_current"),
        )
    )


def find_quote_gaps(quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Return each range of consecutive business days without a quote, between a code's first and last quote.

    Only the gaps between adjacent quotes are exploded into days. A quote on a non-business day does not
    split a range, so gaps are grouped by the running count of business days with a quote.
    """
    quote_dates = with_business_day_flag(
        quotes.select(*QUOTE_KEY).distinct(), "quote_date", holidays
    )
    gaps = quote_dates.select(
        "code",
        date_add("quote_date", 1).alias("gap_start"),
        date_sub(lead("quote_date").over(quote_window()), 1).alias("gap_end"),
        count_if("is_business_day").over(quote_window()).alias("spell"),
    ).filter(col("gap_start") <= col("gap_end"))
    gap_days = gaps.withColumn("day", explode(sequence("gap_start", "gap_end")))
    return (
        filter_business_days(gap_days, "day", holidays)
        .groupBy("code", "spell")
        .agg(
            F.min("day").alias("first_missing"),
            F.max("day").alias("last_missing"),
            count("*").cast("int").alias("missing_days"),
        )
        .drop("spell")
    )
