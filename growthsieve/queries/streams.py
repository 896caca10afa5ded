"""Streaming queries. Each runs its job until all available input is processed, then returns the output table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthsieve.operators.quotes import get_current_quotes
from growthsieve.schemas import QUOTE_KEY, QUOTE_VALUES
from growthsieve.sources.tables import read_table, stream_table
from growthsieve.store import Store
from growthsieve.streaming import filings, quotes, reports, responses


def stream_quote_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the quote feed and return the rows appended after each code's latest stored date."""
    store = Store.fresh(
        spark, quotes=get_current_quotes(read_table(spark, sf_dir, "daily_quotes"))
    )
    quotes.start_quote_refresh(
        store, stream_table(spark, sf_dir, "quote_feed")
    ).awaitTermination()
    appended_df = store.quotes.read().filter(col("delivery_date").isNotNull())
    return appended_df.select(*QUOTE_KEY, "delivery_date", *QUOTE_VALUES)


def stream_latest_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the latest indicators per code from a quote stream with late-arriving rows and corrections."""
    store = Store.fresh(spark)
    quotes.start_latest_indicators(
        store, stream_table(spark, sf_dir, "daily_quotes")
    ).awaitTermination()
    return quotes.latest_indicators_table(store).read().drop("recent")


def stream_latest_filings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the current consolidated statements from a stream with late or duplicate restatements."""
    store = Store.fresh(spark)
    filings.start_latest_filings(
        store, stream_table(spark, sf_dir, "fin_statements")
    ).awaitTermination()
    return filings.latest_filings_table(store).read()


def stream_screen_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an alert for each date on which a company's filings moved it into, out of or between cohorts."""
    store = Store.fresh(spark)
    filings.start_screen_alerts(
        store, stream_table(spark, sf_dir, "fin_statements")
    ).awaitTermination()
    return filings.screen_alerts_table(store).read()


def stream_cohort_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return cohort entries and exits from a stream of completed report folders, which may arrive out of order."""
    store = Store.fresh(spark)
    read_rows = partial(read_table, spark, sf_dir, "report_rows")
    reports.start_cohort_changes(
        store, stream_table(spark, sf_dir, "report_folders"), read_rows
    ).awaitTermination()
    return reports.cohort_changes_table(store).read()


def stream_response_health(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream API responses and return call counts by outcome for each endpoint and 10-minute window."""
    store = Store.fresh(spark)
    responses.start_response_health(
        store, stream_table(spark, sf_dir, "api_responses")
    ).awaitTermination()
    return responses.response_health_table(store).read()
