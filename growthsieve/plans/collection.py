"""Data collection: load the company master, quotes and statements from landed API responses."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from growthsieve.execution import materialize, run_concurrently
from growthsieve.operators.keyed import INSERTED, merge_rows
from growthsieve.plans import quote_refresh
from growthsieve.plans.quarantine import sift_calls
from growthsieve.plans.table_exports import export_table, update_export
from growthsieve.schemas import COMPANY_FIELDS, QUOTE_FIELDS, STATEMENT_FIELDS
from growthsieve.sinks.quote_table import AS_FETCHED, partition_by_month
from growthsieve.sinks.tables import has_rows
from growthsieve.sources import responses as landed
from growthsieve.sources.tables import read_validated_table, read_feed
from growthsieve.store import Store

COLLECTION_MODES = ("bulk-stock", "incremental-stock", "bulk-finance", "all")
BULK_STOCK, INCREMENTAL_STOCK, BULK_FINANCE, ALL = COLLECTION_MODES


@dataclass(frozen=True)
class Feeds:
    """Inputs for a collection run.

    The bulk modes require ``responses``. The incremental mode requires ``holidays``, and reads quotes from
    ``quote_feed`` if provided, falling back to ``responses``.
    """

    responses: DataFrame | None = None
    quote_feed: DataFrame | None = None
    holidays: DataFrame | None = None

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, mode: str = ALL, from_feed: bool = False
    ) -> "Feeds":
        """Read the input tables for ``mode`` from ``folder``. ``from_feed`` uses the quote feed for new dates."""
        if mode != INCREMENTAL_STOCK:
            return cls(responses=read_validated_table(spark, folder, "api_responses"))
        holidays = read_validated_table(spark, folder, "market_holidays")
        if from_feed:
            return cls(quote_feed=read_feed(spark, folder), holidays=holidays)
        return cls(
            responses=read_validated_table(spark, folder, "api_responses"),
            holidays=holidays,
        )


def collect(
    store: Store, feeds: Feeds, mode: str = ALL, run_date: date | None = None
) -> None:
    """Run the collection in one of :data:`COLLECTION_MODES`. Arguments are validated before anything is written.

    ``bulk-stock`` reloads the company master and the quotes, ``bulk-finance`` the statements, and ``all`` does both.
    ``incremental-stock`` adds only new dates to the stored quotes, and requires ``run_date``.
    Every mode exports the tables it loads to CSV.
    """
    if mode not in COLLECTION_MODES:
        raise ValueError(
            f"unknown mode {mode!r}; choose one of {', '.join(COLLECTION_MODES)}"
        )
    if mode == INCREMENTAL_STOCK:
        _collect_incremental_quotes(store, feeds, run_date)
        return
    if feeds.responses is None:
        raise ValueError(f"mode {mode} needs responses")
    loader = {
        BULK_STOCK: load_quotes,
        BULK_FINANCE: load_statements,
        ALL: load_everything,
    }[mode]
    loader(store, feeds.responses)


def _collect_incremental_quotes(
    store: Store, feeds: Feeds, run_date: date | None
) -> None:
    if run_date is None or feeds.holidays is None:
        raise ValueError(f"mode {INCREMENTAL_STOCK} needs a run date and holidays")
    if feeds.quote_feed is not None:
        quote_refresh.refresh_from_feed(
            store, feeds.quote_feed, feeds.holidays, run_date
        )
    elif feeds.responses is not None:
        quote_refresh.refresh_from_responses(
            store, feeds.responses, feeds.holidays, run_date
        )
    else:
        raise ValueError(f"mode {INCREMENTAL_STOCK} needs a quote feed or responses")
    export_table(store, "quotes")


def refresh_companies(store: Store, responses: DataFrame) -> DataFrame:
    """Overwrite the company master with the listing, unless the listing is empty, and return the listed companies."""
    records = materialize(
        landed.extract_listing_records(sift_calls(store, responses, landed.LISTING))
    )
    missing_code_df = records.filter(~landed.has_code()).withColumn(
        "reason", lit("no_code")
    )
    companies = landed.deduplicate_companies(records)
    listed_companies, _ = run_concurrently(
        store.spark,
        lambda: _overwrite_and_export(store, "companies", companies, COMPANY_FIELDS),
        lambda: store.quarantine("company_records").replace(missing_code_df),
    )
    return listed_companies


def load_quotes(store: Store, responses: DataFrame) -> DataFrame:
    """Refresh the company master, overwrite the quotes with those fetched for the listed codes, and return them."""
    listed_companies, quote_responses = _load_master_and_responses(
        store, responses, refresh_companies, landed.QUOTES
    )
    return _replace_quotes(store, quote_responses, listed_companies)


def load_statements(store: Store, responses: DataFrame) -> DataFrame:
    """Overwrite the statements with those fetched for the codes in the stored company master, and return them."""
    master, statement_responses = _load_master_and_responses(
        store, responses, _get_or_refresh_master, landed.STATEMENTS
    )
    return _replace_statements(store, statement_responses, master)


def load_everything(store: Store, responses: DataFrame) -> None:
    """Refresh the company master, then overwrite the quotes and the statements concurrently."""
    listed_companies, quote_responses, statement_responses = _load_master_and_responses(
        store, responses, refresh_companies, landed.QUOTES, landed.STATEMENTS
    )
    run_concurrently(
        store.spark,
        lambda: _replace_quotes(store, quote_responses, listed_companies),
        lambda: _replace_statements(store, statement_responses, store.companies.read()),
    )


def merge_statements(store: Store, responses: DataFrame) -> DataFrame:
    """Upsert the fetched statements by disclosure number, keeping history that the provider no longer returns.

    Returns the merged table, with ``is_new`` marking the newly inserted rows.
    """
    key, *value_columns = STATEMENT_FIELDS
    master, statement_responses = _load_master_and_responses(
        store, responses, _get_or_refresh_master, landed.STATEMENTS
    )
    existing_df = store.statements.read()
    fetched_df = materialize(landed.extract_statements(statement_responses, master))
    merged_df = merge_rows(
        landed.distinct_disclosures(existing_df),
        landed.distinct_disclosures(fetched_df),
        [key],
        value_columns,
    )
    missing_key_df = fetched_df.unionByName(
        existing_df.select(*fetched_df.columns)
    ).filter(~landed.has_disclosure_key())
    missing_key_df = missing_key_df.withColumn("reason", lit("no_number_or_code"))
    run_concurrently(
        store.spark,
        lambda: store.statements.replace(merged_df),
        lambda: store.quarantine("statement_records").replace(missing_key_df),
    )
    export_table(store, "statements")
    return store.statements.read().select(
        key, *value_columns, (col("merge_action") == INSERTED).alias("is_new")
    )


def _get_or_refresh_master(store: Store, responses: DataFrame) -> DataFrame:
    master = store.companies.read()
    return refresh_companies(store, responses) if master.isEmpty() else master


def _load_master_and_responses(
    store: Store,
    responses: DataFrame,
    get_master: Callable[[Store, DataFrame], DataFrame],
    *endpoints: str,
) -> list:
    """Load the company master and classify each endpoint's responses. These are independent, so run concurrently."""
    classify_tasks = [
        partial(sift_calls, store, responses, endpoint) for endpoint in endpoints
    ]
    return run_concurrently(
        store.spark, partial(get_master, store, responses), *classify_tasks
    )


def _replace_quotes(
    store: Store, responses: landed.ClassifiedResponses, codes: DataFrame
) -> DataFrame:
    return _overwrite_and_export(
        store,
        "quotes",
        partition_by_month(
            landed.extract_quotes(responses, codes).drop("requested_code")
        ),
        QUOTE_FIELDS,
    )


def _replace_statements(
    store: Store, responses: landed.ClassifiedResponses, codes: DataFrame
) -> DataFrame:
    return _overwrite_and_export(
        store,
        "statements",
        landed.extract_statements(responses, codes),
        STATEMENT_FIELDS,
    )


def _overwrite_and_export(
    store: Store, table_name: str, df: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Overwrite and export a table unless ``df`` is empty, and return ``columns`` of the loaded rows as read back."""
    table = getattr(store, table_name)
    if not table.replace(df, label=AS_FETCHED, accept=has_rows):
        update_export(store, table_name)
        return df.select(*columns).limit(0)
    export_table(store, table_name)
    return table.read().select(*columns)


def summarize_store_by_company(store: Store) -> DataFrame:
    """Summarize the stored quotes and statements for each company in the master table."""
    quotes_by_code = store.quotes.read().groupBy("code")
    statements_by_code = store.statements.read().groupBy("code")
    quote_summary = quotes_by_code.agg(
        count("*").alias("quote_rows"),
        F.min("quote_date").alias("first_quote_date"),
        F.max("quote_date").alias("last_quote_date"),
    )
    statement_summary = statements_by_code.agg(
        count("*").alias("statement_rows"),
        F.max("disclosure_number").alias("last_disclosure_number"),
    )
    return (
        store.companies.read()
        .select("code", "company_name")
        .join(quote_summary, "code", "left")
        .join(statement_summary, "code", "left")
        .fillna(0, ["quote_rows", "statement_rows"])
    )
