"""Data-quality audits of quotes, filings and the company master."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    last_day,
    least,
    lit,
    max_by,
    struct,
    when,
)

from growthsieve.execution import (
    broadcast_if_small,
    materialize,
    repartition_by_size,
    estimate_num_partitions,
)
from growthsieve.operators.filings import (
    PERIOD_TYPES,
    QUARTERLY,
    filter_disclosed_as_of,
    get_filing_versions,
    in_series,
)
from growthsieve.operators.keyed import join_old_and_new
from growthsieve.operators.ordering import with_previous_row
from growthsieve.operators.quotes import (
    get_current_quotes,
    parse_feed_dates,
    has_quote_key,
    get_last_quote_dates,
)
from growthsieve.operators.skew import salted_lookup_join
from growthsieve.operators.trading_days import with_business_day_flag
from growthsieve.schemas import (
    AMOUNTS,
    COMPANY_FIELDS,
    EXTRA_FIELDS,
    QUOTE_KEY,
    QUOTE_VALUES,
)


def audit_quote_quality(daily_quotes: DataFrame, holidays: DataFrame) -> DataFrame:
    """Count each code's duplicate and superseded rows, and its no-trade, invalid-value and market-closed days.

    Rows are aggregated by version, then day, then code, so a skewed code shrinks at each step. The first two steps
    have nearly one group per row, so a table too large for one task is first split into partitions of bounded size.
    """
    has_invalid_values = (
        (least("open_price", "high_price", "low_price", "close_price") <= 0)
        | (col("high_price") < col("low_price"))
        | (col("volume") < 0)
    )
    flags = daily_quotes.select(
        *QUOTE_KEY,
        "load_seq",
        col("close_price").isNull().alias("no_trade"),
        has_invalid_values.alias("impossible"),
    )
    if estimate_num_partitions(flags) > 1:
        flags = repartition_by_size(flags, *QUOTE_KEY)
    version_stats = flags.groupBy(*QUOTE_KEY, "load_seq").agg(
        count("*").alias("rows"),
        bool_or("no_trade").alias("no_trade"),
        bool_or("impossible").alias("impossible"),
    )
    daily_stats = version_stats.groupBy(*QUOTE_KEY).agg(
        F.sum("rows").alias("rows"),
        count("*").alias("versions"),
        max_by("no_trade", "load_seq").alias("no_trade"),
        max_by("impossible", "load_seq").alias("impossible"),
    )
    return (
        with_business_day_flag(daily_stats, "quote_date", holidays)
        .groupBy("code")
        .agg(
            F.sum("rows").alias("stored_rows"),
            count("*").alias("quote_days"),
            F.sum(col("rows") - col("versions")).alias("repeated_rows"),
            F.sum(col("versions") - 1).alias("superseded_rows"),
            count_if("no_trade").alias("no_trade_days"),
            count_if("impossible").alias("bad_value_days"),
            count_if(~col("is_business_day")).alias("closed_days"),
        )
    )


def find_dropped_feed_rows(feed: DataFrame, daily_quotes: DataFrame) -> DataFrame:
    """Return the feed rows that an incremental refresh would drop, with the ``reason``.

    The reasons are ``invalid`` (missing code or unparseable date), ``unknown_code``, and for dates on or before
    the code's last stored quote, ``missing_day`` (the row would fill a gap), ``repeat`` and ``correction``.
    """
    feed_rows = parse_feed_dates(feed).select(
        "feed_seq", *QUOTE_KEY, struct(*QUOTE_VALUES).alias("incoming")
    )
    feed_keys = materialize(
        feed_rows.filter(has_quote_key()).select(*QUOTE_KEY).distinct()
    )
    matched_quotes = daily_quotes.join(
        broadcast_if_small(feed_keys), list(QUOTE_KEY), "left_semi"
    )
    stored = get_current_quotes(matched_quotes).select(
        *QUOTE_KEY, struct(*QUOTE_VALUES).alias("stored")
    )
    lookup_df = feed_keys.join(get_last_quote_dates(daily_quotes), "code").join(
        stored, list(QUOTE_KEY), "left"
    )
    reason = (
        when(~has_quote_key(), "invalid")
        .when(col("last_quote_date").isNull(), "unknown_code")
        .when(col("quote_date") > col("last_quote_date"), None)
        .when(col("stored").isNull(), "missing_day")
        .when(col("stored") == col("incoming"), "repeat")
        .otherwise("correction")
    )
    return (
        salted_lookup_join(
            feed_rows.distinct(), lookup_df, QUOTE_KEY, salt_by="feed_seq", how="left"
        )
        .select(
            "feed_seq",
            *QUOTE_KEY,
            reason.alias("reason"),
            col("incoming.close_price").alias("feed_close"),
            col("stored.close_price").alias("stored_close"),
        )
        .filter(col("reason").isNotNull())
    )


def find_restatements(statements: DataFrame) -> DataFrame:
    """Return each consolidated restatement with the version it supersedes, the days elapsed and the changes."""
    version_columns = ("disclosure_number", "disclosed_date", "figures")
    versions = get_filing_versions(statements, QUARTERLY).withColumn(
        "figures", struct(*AMOUNTS)
    )
    versions = materialize(
        versions.select("code", "period_end", *version_columns).distinct()
    )
    return (
        with_previous_row(
            versions, ["code", "period_end"], "disclosure_number", version_columns
        )
        .filter(col("previous").isNotNull())
        .selectExpr(
            "disclosure_number",
            "code",
            "period_end",
            "previous.disclosure_number AS previous_number",
            "datediff(disclosed_date, previous.disclosed_date) AS days_after",
            "figures.eps AS eps",
            "previous.figures.eps AS previous_eps",
            "figures.net_sales AS net_sales",
            "previous.figures.net_sales AS previous_net_sales",
            "figures != previous.figures AS figures_changed",
        )
    )


def find_sequence_breaks(quarterly_filings: DataFrame) -> DataFrame:
    """Return the filings whose single-quarter figures are unreliable, with the ``reason``.

    A single-quarter figure is the year-to-date amount minus the previous filing's, which is correct only if
    that filing covers the preceding quarter of the same fiscal year.
    """
    company_window = Window.partitionBy("code").orderBy("period_end")
    previous_columns = {
        f"previous_{name}": lag(name).over(company_window)
        for name in ("period_end", "period_type", "fiscal_year_start")
    }
    quarter, previous_quarter = (
        coalesce(array_position(lit(list(PERIOD_TYPES)), col(name)), lit(0))
        for name in ("period_type", "previous_period_type")
    )
    is_same_year = (
        col("fiscal_year_start") == col("previous_fiscal_year_start")
    ).eqNullSafe(True)
    reason = (
        when(quarter == 0, "unknown_period")
        .when(col("previous_period_end").isNull(), "no_previous")
        .when(previous_quarter != quarter - 1, "wrong_quarter")
        .when(~is_same_year, "other_year")
    )
    return (
        quarterly_filings.withColumns(previous_columns)
        .withColumn("reason", reason)
        .filter(~col("opens_year") & col("reason").isNotNull())
        .select(
            "code",
            "period_end",
            "period_type",
            "previous_period_end",
            "previous_period_type",
            "reason",
        )
    )


def find_overdue_results(
    statements: DataFrame, companies: DataFrame, run_date: date, deadline_days: int = 45
) -> DataFrame:
    """Return the listed companies whose screening data is stale or missing on ``run_date``, with the ``reason``.

    Results are due ``deadline_days`` after the end of the quarter following the latest statement under any accounting
    standard. A company is ``overdue`` after that date and ``never_filed`` if it has no statements. It is flagged
    ``changed_standard`` if it is up to date but the screened series, which ends at ``screened_period_end``, is stale.
    """

    def next_due_date(period_end_col: str) -> Column:
        return date_add(last_day(add_months(period_end_col, 3)), deadline_days)

    latest_periods = (
        filter_disclosed_as_of(statements, run_date)
        .filter(col("document_type").contains("FinancialStatements"))
        .groupBy("code")
        .agg(
            F.max("period_end").alias("latest_period_end"),
            F.max(when(in_series(QUARTERLY), col("period_end"))).alias(
                "screened_period_end"
            ),
        )
    )
    due_date = next_due_date("latest_period_end")
    reason = (
        when(due_date.isNull(), "never_filed")
        .when(due_date < run_date, "overdue")
        .when(next_due_date("screened_period_end") < run_date, "changed_standard")
    )
    days_overdue = when(due_date < run_date, datediff(lit(run_date), due_date))
    return (
        companies.select("code", "company_name")
        .join(latest_periods, "code", "left")
        .withColumns(
            {"reason": reason, "due_date": due_date, "days_overdue": days_overdue}
        )
        .filter(col("reason").isNotNull())
    )


def diff_company_masters(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the companies listed, delisted or changed between two master snapshots, with old and new values."""
    change_type = (
        when(col("old").isNull(), "listed")
        .when(col("new").isNull(), "delisted")
        .otherwise("changed")
    )
    value_columns = [
        col(f"{side}.{name}").alias(f"{side}_{name}")
        for name in COMPANY_FIELDS
        if name != "code"
        for side in ("old", "new")
    ]
    return (
        join_old_and_new(old, new.select(*COMPANY_FIELDS), ["code"])
        .filter(~col("old").eqNullSafe(col("new")))
        .select("code", change_type.alias("change_type"), *value_columns)
    )


def extra_field_rows(stored: DataFrame, table_name: str) -> DataFrame:
    """Explode a stored table's ``extra_fields`` into one row per entry. Key columns the table lacks are null."""
    key_types = {
        "file_id": "bigint",
        "code": "string",
        "quote_date": "date",
        "disclosure_number": "bigint",
    }
    return stored.select(
        lit(table_name).alias("table_name"),
        *[
            name if name in stored.columns else lit(None).cast(dtype).alias(name)
            for name, dtype in key_types.items()
        ],
        explode(EXTRA_FIELDS).alias("field_name", "field_value"),
    )
