"""A copy of the stored quotes bucketed by code, for per-code time series computations.

The quote table is ordered by date, which suits deliveries but forces a full shuffle for every indicator. The
``quotes_by_code`` table is a copy that is bucketed and sorted by code. Each quote is shuffled once on write; after
that, any number of windows, aggregations and joins by code run without an exchange.
"""

from pyspark.sql import DataFrame

from growthsieve.execution import get_shuffle_partitions, estimate_num_partitions
from growthsieve.operators.indicators import with_indicators
from growthsieve.schemas import QUOTE_KEY, QUOTES_SCHEMA
from growthsieve.sinks.bucketed import BucketedTable
from growthsieve.sinks.quote_table import in_periods
from growthsieve.store import Store

# Every append adds a file to each bucket, so the table is rebuilt after this many appends.
REBUILD_THRESHOLD = 24


def quotes_by_code(store: Store, buckets: int | None = None) -> DataFrame:
    """Sync the bucketed table with the stored quotes and return it, with one row per code and date.

    If the only changes since the last sync are inserts, they are appended; otherwise the table is rebuilt. Changing
    ``buckets``, which initially defaults to the session's shuffle partition count, also triggers a rebuild. One task
    reads each bucket, so unless ``buckets`` is given, each rebuild raises the bucket count to fit the data size.
    """
    bucketed_table = BucketedTable(
        store.spark, store.table_path("quotes_by_code"), QUOTES_SCHEMA, QUOTE_KEY
    )
    versions = bucketed_table.folder.manifest().versions
    source_version = str(store.quotes.version_number())
    target_buckets = (
        buckets or bucketed_table.buckets() or get_shuffle_partitions(store.spark)
    )
    changes = (
        store.quotes.changes_since(int(versions[-1].label))
        if target_buckets == bucketed_table.buckets()
        else None
    )
    if changes is None or not changes.only_added or len(versions) > REBUILD_THRESHOLD:
        quotes = store.quotes.read_current()
        bucketed_table.replace(
            quotes,
            buckets or max(target_buckets, estimate_num_partitions(quotes)),
            source_version,
        )
    elif changes.periods:
        existing_df = bucketed_table.read().filter(in_periods(changes.periods))
        source_df = store.quotes.read_current(changes.periods)
        bucketed_table.append(
            source_df.join(existing_df, list(QUOTE_KEY), "left_anti"), source_version
        )
    return bucketed_table.read()


def compute_indicators_from_store(store: Store) -> DataFrame:
    """Return the stored quotes with the eight standard indicators, computed without a shuffle."""
    return with_indicators(quotes_by_code(store))
