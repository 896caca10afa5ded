"""Ingestion queries for API responses, quote feeds and CSV archives."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from growthsieve.execution import materialize, run_concurrently
from growthsieve.operators.audits import extra_field_rows, diff_company_masters
from growthsieve.operators.quotes import get_current_quotes
from growthsieve.plans import collection, imports, quote_refresh
from growthsieve.plans.derived_tables import write_downcast_table
from growthsieve.plans.quarantine import audit_responses
from growthsieve.queries.screening import COLLECTION_DATE
from growthsieve.schemas import EXTRA_FIELDS
from growthsieve.sources.csv_files import COMPANY_CSV, QUOTE_CSV, STATEMENT_CSV
from growthsieve.sources.responses import (
    LISTING,
    deduplicate_companies,
    extract_listing_records,
    classify_responses,
    find_unanswered_requests,
)
from growthsieve.sources.tables import read_feed, read_table
from growthsieve.store import Store

_CSV_LAYOUTS = {
    "companies": COMPANY_CSV,
    "quotes": QUOTE_CSV,
    "statements": STATEMENT_CSV,
}


def ingest_company_master(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the company master from the listing and return it, unchanged if the listing is empty."""
    store = Store.fresh(spark, companies=read_table(spark, sf_dir, "companies"))
    collection.refresh_companies(store, read_table(spark, sf_dir, "api_responses"))
    return store.companies.read().drop(EXTRA_FIELDS)


def ingest_bulk_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a new quote table from the latest usable response for each listed code."""
    return collection.load_quotes(
        Store.fresh(spark), read_table(spark, sf_dir, "api_responses")
    )


def ingest_bulk_statements(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load a new statement table from the latest usable response for each code in the stored company master."""
    store = Store.fresh(spark, companies=read_table(spark, sf_dir, "companies"))
    return collection.load_statements(store, read_table(spark, sf_dir, "api_responses"))


def collect_all_feeds(
    spark: SparkSession,
    sf_dir: str,
    mode: str = collection.ALL,
    run_date: date = COLLECTION_DATE,
) -> DataFrame:
    """Collect the company master, quotes and statements into an empty store and summarize it by company."""
    store = Store.fresh(spark)
    collection.collect(
        store, collection.Feeds.read(spark, sf_dir, mode), mode, run_date
    )
    return collection.summarize_store_by_company(store)


def incremental_quote_refresh(
    spark: SparkSession, sf_dir: str, run_date: date = date(2025, 6, 1)
) -> DataFrame:
    """Append and return feed quotes newer than each stored code's latest date, unless the table is up to date."""
    store = Store.fresh(
        spark, quotes=get_current_quotes(read_table(spark, sf_dir, "daily_quotes"))
    )
    feed = read_feed(spark, sf_dir)
    holidays = read_table(spark, sf_dir, "market_holidays")
    return quote_refresh.refresh_from_feed(store, feed, holidays, run_date)


def upsert_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the full feed into the stored quotes, including corrections, backfilled dates and new codes."""
    store = Store.fresh(
        spark, quotes=get_current_quotes(read_table(spark, sf_dir, "daily_quotes"))
    )
    return quote_refresh.upsert_feed(store, read_feed(spark, sf_dir))


def upsert_filings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert newly fetched filings into the stored statements, preserving history."""
    companies = read_table(spark, sf_dir, "companies")
    statements = read_table(spark, sf_dir, "fin_statements")
    store = Store.fresh(spark, companies=companies, statements=statements)
    return collection.merge_statements(
        store, read_table(spark, sf_dir, "api_responses")
    )


def company_master_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the companies a master refresh would list, delist or update, or no rows if the listing is empty."""
    stored = read_table(spark, sf_dir, "companies")
    listed = materialize(
        deduplicate_companies(
            extract_listing_records(
                classify_responses(read_table(spark, sf_dir, "api_responses"), LISTING)
            )
        )
    )
    return diff_company_masters(stored, listed).filter(listed.exists())


def rejected_responses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return unusable responses with the rejection reason and whether a later retry succeeded."""
    return audit_responses(
        Store.fresh(spark), read_table(spark, sf_dir, "api_responses")
    )


def refetch_queue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the requests to retry for stored companies with no usable quote or statement response."""
    return find_unanswered_requests(
        read_table(spark, sf_dir, "api_responses"),
        read_table(spark, sf_dir, "companies"),
    )


def integer_width_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store the feed with its integer columns downcast and return the narrowest type for each."""
    return write_downcast_table(
        Store.fresh(spark), "quote_feed", read_table(spark, sf_dir, "quote_feed")
    )


def load_quote_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load typed quotes from plain and gzipped CSV files with mixed column orders and number formats."""
    return _import_csv_by_kind(Store.fresh(spark), sf_dir, "quotes").drop(EXTRA_FIELDS)


def load_statement_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load typed statements from CSV files, keeping codes as strings and setting malformed values to null."""
    return _import_csv_by_kind(Store.fresh(spark), sf_dir, "statements").drop(
        EXTRA_FIELDS
    )


def load_company_csv(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load companies from CSV files, preserving codes and names verbatim."""
    return _import_csv_by_kind(Store.fresh(spark), sf_dir, "companies").drop(
        EXTRA_FIELDS
    )


def load_report_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the companies in archived reports from files with mixed, undeclared encodings."""
    return imports.import_report_archive(
        Store.fresh(spark), read_table(spark, sf_dir, "report_files")
    )


def carry_extra_fields(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all fields outside the known schemas that a collection run and the CSV imports preserve."""
    store = Store.fresh(spark)
    _, *imported = run_concurrently(
        spark,
        partial(collection.collect, store, collection.Feeds.read(spark, sf_dir)),
        *[partial(_import_csv_by_kind, store, sf_dir, kind) for kind in _CSV_LAYOUTS],
    )
    collected = [store.companies.read(), store.quotes.read(), store.statements.read()]
    return reduce(
        DataFrame.union,
        map(extra_field_rows, collected + imported, [*_CSV_LAYOUTS] * 2),
    )


def _import_csv_by_kind(store: Store, sf_dir: str, kind: str) -> DataFrame:
    files = read_table(store.spark, sf_dir, "csv_files").filter(
        col("file_kind") == kind
    )
    return imports.import_csv_files(
        store, f"imported_{kind}", files, _CSV_LAYOUTS[kind]
    )
