"""Store maintenance queries: incremental loads, compaction, fixed-path exports, backfills and bucketed quotes."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif

from growthsieve.execution import materialize, run_concurrently
from growthsieve.functions import quoted
from growthsieve.operators.indicators import INDICATOR_COLUMNS
from growthsieve.operators.keyed import distinct_partitioned
from growthsieve.operators.quotes import (
    find_quote_corrections,
    get_current_quotes,
    feed_quotes,
)
from growthsieve.operators.reports import REPORT_HEADERS
from growthsieve.plans.adoption import backfill_from_archive
from growthsieve.plans.collection import Feeds
from growthsieve.plans.daily import collect_and_screen, screen_store
from growthsieve.plans.maintenance import maintain_quotes
from growthsieve.plans.price_series import quotes_by_code, compute_indicators_from_store
from growthsieve.plans.quote_refresh import apply_deliveries
from growthsieve.plans.screening import REPORT_FILE
from growthsieve.plans.table_exports import EXPORT_PATHS, export_table
from growthsieve.queries.screening import COLLECTION_DATE
from growthsieve.schemas import (
    COMPANY_FIELDS,
    QUOTE_FIELDS,
    QUOTE_KEY,
    STATEMENT_FIELDS,
)
from growthsieve.sources.csv_files import read_export
from growthsieve.sources.tables import read_feed, read_table
from growthsieve.store import Store


def maintain_quote_store(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply each delivery in order, compact the quote table and return it with any columns added by the feed."""
    store = Store.fresh(spark, quotes=_read_current_quotes(spark, sf_dir))
    maintain_quotes(store, read_feed(spark, sf_dir))
    return store.quotes.read().select(
        *QUOTE_FIELDS, *map(quoted, store.quotes.gained_columns())
    )


def publish_fixed_exports(
    spark: SparkSession, sf_dir: str, run_date: date = COLLECTION_DATE
) -> DataFrame:
    """Export and reload a store, then return the record count and latest date per code at the four fixed paths."""
    store = _create_populated_store(
        spark, sf_dir, companies=read_table(spark, sf_dir, "companies")
    )
    export_tasks = [partial(export_table, store, name) for name in EXPORT_PATHS]
    run_concurrently(spark, partial(screen_store, store, run_date), *export_tasks)
    collect_and_screen(store, Feeds.read(spark, sf_dir), run_date)

    report_path = f"{store.report_folder(run_date)}/{REPORT_FILE}".removeprefix(
        f"{store.export_root}/"
    )
    columns_by_path = {
        EXPORT_PATHS["companies"]: (COMPANY_FIELDS["code"], None),
        EXPORT_PATHS["quotes"]: (QUOTE_FIELDS["code"], QUOTE_FIELDS["quote_date"]),
        EXPORT_PATHS["statements"]: (
            STATEMENT_FIELDS["code"],
            STATEMENT_FIELDS["disclosed_date"],
        ),
        report_path: (REPORT_HEADERS["code"], REPORT_HEADERS["quarter_eps_date"]),
    }
    export_dfs = [
        read_export(spark, f"{store.export_root}/{path}").select(
            lit(path).alias("place"),
            nullif(col(code_col), lit("")).alias("code"),
            (col(date_col) if date_col else lit(None)).cast("date").alias("day"),
        )
        for path, (code_col, date_col) in columns_by_path.items()
    ]
    grouped = reduce(DataFrame.union, export_dfs).groupBy("place", "code")
    return grouped.agg(count("*").alias("records"), F.max("day").alias("last_date"))


def adopt_csv_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill missing quotes and statements from the CSV archive, and count each file's records by outcome."""
    return backfill_from_archive(
        _create_populated_store(spark, sf_dir), read_table(spark, sf_dir, "csv_files")
    )


def quote_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored and incoming values wherever the feed differs from the store, for review before an upsert."""
    incoming_df = materialize(feed_quotes(read_table(spark, sf_dir, "quote_feed")))
    return find_quote_corrections(
        read_table(spark, sf_dir, "daily_quotes"), incoming_df
    )


def stored_quote_indicators(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Append the feed's new dates to the quote table bucketed by code, then compute the eight indicators from it."""
    store = Store.fresh(spark, quotes=_read_current_quotes(spark, sf_dir))
    quotes_by_code(store)
    apply_deliveries(store, read_feed(spark, sf_dir), "feed")
    return compute_indicators_from_store(store).select(
        *QUOTE_KEY, "adj_close", *INDICATOR_COLUMNS
    )


def _read_current_quotes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return get_current_quotes(read_table(spark, sf_dir, "daily_quotes"))


def _create_populated_store(
    spark: SparkSession, sf_dir: str, **more: DataFrame
) -> Store:
    statements_df = distinct_partitioned(read_table(spark, sf_dir, "fin_statements"))
    return Store.fresh(
        spark,
        quotes=_read_current_quotes(spark, sf_dir),
        statements=statements_df,
        **more,
    )
