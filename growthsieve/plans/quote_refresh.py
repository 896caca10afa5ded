"""Incremental refresh of the quote table and its CSV export.

The initial merge deduplicates and sorts the whole table, leaving one row per code and date. Later refreshes write
only the dates that receive new quotes, in both the table and its export, even if some codes lag far behind.
Each code's *watermark* (its latest stored date) is kept in a separate table, so refreshes avoid a full scan.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from growthsieve.execution import materialize, run_concurrently, materialize_as_parquet
from growthsieve.operators.keyed import KEPT, merge_rows
from growthsieve.operators.quotes import (
    parse_feed_dates,
    feed_quotes,
    get_last_quote_dates,
    filter_after_earlier_deliveries,
    filter_after_watermarks,
    find_invalid_key_quotes,
)
from growthsieve.operators.trading_days import latest_business_day
from growthsieve.plans.quarantine import quarantine_feed, sift_calls
from growthsieve.plans.table_exports import update_export
from growthsieve.schemas import QUOTE_KEY, QUOTE_VALUES
from growthsieve.sinks.quote_table import (
    AS_FETCHED,
    MERGED,
    MergeFunction,
    in_periods,
    deduplicate_by_fetch_order,
)
from growthsieve.sinks.tables import Table
from growthsieve.sources.responses import QUOTES, extract_quotes
from growthsieve.store import Store


def quote_marks(store: Store) -> DataFrame:
    """Return the watermark (``last_quote_date``) of each stored code.

    Saved watermarks are labelled with the quote table version they describe. After a bulk load, or a failure
    between the two writes, the label is stale and the watermarks are recomputed with one full table scan.
    """
    if _watermarks_are_current(store):
        return _get_watermark_table(store).read()
    return materialize(get_last_quote_dates(store.quotes.read()))


def is_current(store: Store, holidays: DataFrame, run_date: date) -> bool:
    """Return whether any code has a stored quote on or after the latest business day."""
    return not store.quotes.read_since(
        latest_business_day(holidays, run_date)
    ).isEmpty()


def refresh_from_feed(
    store: Store,
    feed: DataFrame,
    holidays: DataFrame,
    run_date: date,
    include_new_codes: bool = False,
    skip_if_current: bool = True,
) -> DataFrame:
    """Append feed rows newer than each code's watermark, including any extra columns, and return the added rows.

    Corrections and backfilled dates are dropped; use :func:`upsert_feed` to apply them. By default, codes that
    are not stored yet are dropped too, and the refresh is skipped if the table :func:`is_current`.
    """
    if skip_if_current and is_current(store, holidays, run_date):
        return _sync_without_new_quotes(store)
    # Quarantine first: once the new quotes are written, a rerun may find the table current and exit early.
    watermarks, _ = run_concurrently(
        store.spark, partial(quote_marks, store), partial(quarantine_feed, store, feed)
    )
    return _append_new_quotes(
        store,
        watermarks,
        filter_after_watermarks(feed_quotes(feed), watermarks, include_new_codes),
    )


def refresh_from_responses(
    store: Store, responses: DataFrame, holidays: DataFrame, run_date: date
) -> DataFrame:
    """Refresh like :func:`refresh_from_feed`, using newly fetched API responses for the stored codes as the feed.

    Each record is filtered by the watermark of the requested code. A record with a different code is added under
    its own code, unless that code and date are already stored.
    """
    if is_current(store, holidays, run_date):
        return _sync_without_new_quotes(store)
    with store.quotes.caching_initial():
        return _append_fetched_quotes(store, responses, run_date)


def apply_deliveries(store: Store, deliveries: DataFrame, label: str) -> None:
    """Append quotes newer than their code's watermark as it stood before each delivery. New codes are accepted.

    Deliveries must be complete and later than those already applied. Reapplying them with the same ``label``
    is idempotent for both the table and the ``quote_deliveries`` quarantine.
    """
    incoming = filter_after_earlier_deliveries(
        feed_quotes(deliveries, per_delivery=True)
    )
    watermarks = quote_marks(store)
    accepted, _ = run_concurrently(
        store.spark,
        lambda: materialize(
            filter_after_watermarks(incoming, watermarks, include_new_codes=True)
        ),
        lambda: store.quarantine("quote_deliveries").append_once(
            find_invalid_key_quotes(parse_feed_dates(deliveries)), label
        ),
    )
    store.quotes.add(accepted)
    _sync_watermarks_and_export(store, watermarks, accepted)


def upsert_feed(store: Store, feed: DataFrame) -> DataFrame:
    """Upsert the whole feed into the quote table and return the table with each row's ``merge_action``."""
    upsert = partial(merge_rows, keys=QUOTE_KEY, values=QUOTE_VALUES)
    merged_dates, _ = run_concurrently(
        store.spark,
        lambda: merge_quotes(store, materialize(feed_quotes(feed)), upsert),
        lambda: quarantine_feed(store, feed),
    )
    # Rows on other dates may still have a stale action from the merge that last wrote them.
    action = when(in_periods(merged_dates), col("merge_action")).otherwise(KEPT)
    return store.quotes.read().select(
        *QUOTE_KEY, *QUOTE_VALUES, action.alias("merge_action")
    )


def merge_quotes(
    store: Store,
    incoming: DataFrame,
    combine: MergeFunction = DataFrame.unionByName,
    marks: DataFrame | None = None,
) -> list[str]:
    """Merge materialized quotes into the table, update the watermarks and export, and return the incoming dates.

    With the default ``combine``, all incoming rows must be new. Bulk-loaded rows with no code or date are
    quarantined.
    """
    marks = quote_marks(store) if marks is None else marks
    if store.quotes.shape() == AS_FETCHED:
        store.quarantine("stored_quotes").replace(
            find_invalid_key_quotes(store.quotes.read())
        )
    merged_dates = store.quotes.merge(
        incoming, combine, marks.agg(F.max("last_quote_date")).first()[0]
    )
    _sync_watermarks_and_export(store, marks, incoming)
    return merged_dates


def ensure_initial_quote_merge(store: Store, feed: DataFrame) -> None:
    """Run the initial merge if it has not run yet, adding the feed's extra columns but none of its rows."""
    if store.quotes.shape() != MERGED:
        with store.quotes.caching_initial():
            merge_quotes(store, feed_quotes(feed.limit(0)))


def compact_quotes(store: Store, before: date | None = None) -> None:
    """Compact small delivery files into monthly partitions, optionally only for months that ended ``before`` a date."""
    # Compaction changes no rows, so an up-to-date export stays valid without being rewritten.
    update_export(store, "quotes")
    watermarks = quote_marks(store)
    store.quotes.compact(before)
    _sync_watermarks_and_export(store, watermarks, _empty_quotes_df(store))


def _get_watermark_table(store: Store) -> Table:
    return store.table("quote_marks", "code string, last_quote_date date")


def _watermarks_are_current(store: Store) -> bool:
    saved_version = _get_watermark_table(store).folder.current()
    return saved_version is not None and saved_version.label == str(
        store.quotes.version_number()
    )


def _empty_quotes_df(store: Store) -> DataFrame:
    return store.quotes.read_periods([]).select(*QUOTE_KEY, *QUOTE_VALUES).limit(0)


def _sync_without_new_quotes(store: Store) -> DataFrame:
    """Update the export, in case an earlier run failed after writing the table, and return an empty DataFrame."""
    update_export(store, "quotes")
    return _empty_quotes_df(store)


def _append_fetched_quotes(
    store: Store, responses: DataFrame, run_date: date
) -> DataFrame:
    watermarks, calls = run_concurrently(
        store.spark,
        partial(quote_marks, store),
        partial(sift_calls, store, responses, QUOTES),
    )
    fetched = materialize(extract_quotes(calls, watermarks).replace("", None, "code"))
    store.quarantine("quote_records").replace(find_invalid_key_quotes(fetched))
    new_quotes = materialize(
        deduplicate_by_fetch_order(
            filter_after_watermarks(fetched, watermarks, by="requested_code")
        )
    )
    first_mismatch_date = (
        new_quotes.filter(col("code") != col("requested_code"))
        .agg(F.min("quote_date"))
        .first()[0]
    )
    if first_mismatch_date is not None:
        new_quotes = new_quotes.join(
            store.quotes.read_since(first_mismatch_date), list(QUOTE_KEY), "left_anti"
        )
    return _append_new_quotes(
        store,
        watermarks,
        new_quotes.drop("requested_code").withColumn("delivery_date", lit(run_date)),
    )


def _append_new_quotes(
    store: Store, marks: DataFrame, new_quotes: DataFrame
) -> DataFrame:
    # Materialize as Parquet so the new rows count towards the number of tasks that sort them into the table.
    added = materialize_as_parquet(new_quotes)
    if store.quotes.shape() == MERGED:
        store.quotes.add(added)
        _sync_watermarks_and_export(store, marks, added)
    else:
        merge_quotes(store, added, marks=marks)
    return added.select(*QUOTE_KEY, *QUOTE_VALUES)


def _sync_watermarks_and_export(
    store: Store, marks: DataFrame, written_quotes: DataFrame
) -> None:
    """Update the watermarks and the export, given the pre-write :func:`quote_marks` and the rows just written."""

    def advance_watermarks() -> None:
        if not _watermarks_are_current(store):
            quote_keys = marks.toDF(*QUOTE_KEY).union(written_quotes.select(*QUOTE_KEY))
            _get_watermark_table(store).replace(
                get_last_quote_dates(quote_keys),
                label=str(store.quotes.version_number()),
            )

    run_concurrently(
        store.spark, advance_watermarks, partial(update_export, store, "quotes")
    )
