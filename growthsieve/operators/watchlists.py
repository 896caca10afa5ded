"""Operators for user-maintained watchlists of company codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, col, collect_list, sort_array, when

from growthsieve.operators.skew import salted_lookup_join
from growthsieve.operators.snapshots import ADDED, REMOVED, change_count_aggregates

# Each entry for a hot code joins to that code's full history, so keep the salt buckets small.
_ENTRIES_PER_SALT_BUCKET = 10_000


def get_watchlist_entries(watchlists: DataFrame) -> DataFrame:
    """Return the distinct ``list_name`` and ``code`` pairs, excluding null codes."""
    return (
        watchlists.filter(col("code").isNotNull())
        .select("list_name", "code")
        .distinct()
    )


def fan_out_to_watchlists(entries: DataFrame, df: DataFrame) -> DataFrame:
    """Join ``df`` to watchlist entries by code. The join is salted because one code may be on most watchlists."""
    return salted_lookup_join(
        entries,
        df,
        ["code"],
        salt_by="list_name",
        rows_per_slice=_ENTRIES_PER_SALT_BUCKET,
    )


def aggregate_watchlist_changes(entries: DataFrame, changes: DataFrame) -> DataFrame:
    """Count and list the codes added to and removed from the report, per watchlist and date.

    Each row lists every changed code, so its size grows with the watchlist's changes on that date.
    """

    def collect_codes(change_type: str) -> Column:
        changed_codes = collect_list(
            when(col("change_type") == change_type, col("code"))
        )
        return array_join(sort_array(changed_codes), ",").alias(f"{change_type}_codes")

    return (
        fan_out_to_watchlists(
            entries, changes.select("code", "snapshot_date", "change_type")
        )
        .groupBy("list_name", "snapshot_date")
        .agg(*change_count_aggregates(), collect_codes(ADDED), collect_codes(REMOVED))
    )
