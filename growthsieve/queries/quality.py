"""Trading calendar queries and data quality checks for stored and incoming quotes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthsieve.operators import audits, trading_days
from growthsieve.queries.screening import SCREENING_DATE
from growthsieve.sources.tables import read_table


def business_day_calendar(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a calendar over the data's date range, with a business day flag and quote and filing counts."""
    tables = (
        read_table(spark, sf_dir, name)
        for name in ("daily_quotes", "fin_statements", "market_holidays")
    )
    return trading_days.build_activity_calendar(*tables)


def filing_business_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each filing was disclosed on a business day and add the latest business day as of that date."""
    statements = read_table(spark, sf_dir, "fin_statements")
    return trading_days.align_filings_to_business_days(
        statements, read_table(spark, sf_dir, "market_holidays")
    )


def quote_freshness(
    spark: SparkSession, sf_dir: str, run_date: date = SCREENING_DATE
) -> DataFrame:
    """Return each code's latest stored quote date and its lag in business days."""
    tables = (
        read_table(spark, sf_dir, name)
        for name in ("daily_quotes", "companies", "market_holidays")
    )
    return trading_days.compute_quote_freshness(*tables, run_date)


def missing_quote_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find gaps of consecutive business days in each code's quote history that need backfilling."""
    daily_quotes = read_table(spark, sf_dir, "daily_quotes")
    return trading_days.find_quote_gaps(
        daily_quotes, read_table(spark, sf_dir, "market_holidays")
    )


def late_quote_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the incoming quotes that an incremental refresh would drop, with the reason for each."""
    feed = read_table(spark, sf_dir, "quote_feed")
    return audits.find_dropped_feed_rows(
        feed, read_table(spark, sf_dir, "daily_quotes")
    )


def quote_quality_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count duplicates, superseded versions, no-trade days and invalid values in each code's stored quotes."""
    daily_quotes = read_table(spark, sf_dir, "daily_quotes")
    return audits.audit_quote_quality(
        daily_quotes, read_table(spark, sf_dir, "market_holidays")
    )
