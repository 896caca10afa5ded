"""Streaming job for completed report folders."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, date_add, explode
from pyspark.sql.streaming import StreamingQuery

from growthsieve.execution import materialize, run_concurrently, repartition_for_write
from growthsieve.operators.digests import render_digests
from growthsieve.operators.snapshots import (
    CHANGES_SCHEMA,
    get_published_runs,
    build_run_pairs,
)
from growthsieve.plans.change_check import (
    compute_pair_changes,
    get_pair_folders,
    enqueue_notifications,
)
from growthsieve.schemas import REPORT_FOLDERS_SCHEMA
from growthsieve.sinks.tables import Table
from growthsieve.store import Store
from growthsieve.streaming.runner import start_stream


def cohort_changes_table(store: Store) -> Table:
    """Return the table of cohort entries and exits between runs on consecutive days."""
    return store.table("cohort_changes", CHANGES_SCHEMA, "snapshot_date")


def start_cohort_changes(
    store: Store,
    folders: DataFrame,
    read_rows: Callable[[], DataFrame] | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Write day-over-day changes to :func:`cohort_changes_table` and the outbox once both runs have arrived.

    Folders may arrive in any order, and a late one may supersede a folder with the same date in another format, so
    each batch overwrites the pairs on either side of its dates. Report rows come from the store, or from
    ``read_rows``, which is called for each batch so that it sees the rows of the latest folders.
    """
    read_rows = read_rows or store.reports.read
    seen_folders = store.keyed_table(
        "arrived_folders", REPORT_FOLDERS_SCHEMA, ["folder_name"]
    )

    def compare_adjacent_runs(batch: DataFrame, _label: str) -> None:
        seen_folders.upsert(batch)
        same_and_next_day = explode(
            array("snapshot_date", date_add("snapshot_date", 1))
        )
        affected_dates = get_published_runs(batch).select(
            same_and_next_day.alias("snapshot_date")
        )
        pairs = materialize(
            build_run_pairs(get_published_runs(seen_folders.read())).join(
                affected_dates, "snapshot_date", "left_semi"
            )
        )
        dates = [pair.snapshot_date for pair in pairs.select("snapshot_date").collect()]
        if not dates:
            return
        changes = compute_pair_changes(pairs, read_rows(), get_pair_folders(pairs))
        partitioned_changes = repartition_for_write(changes, "snapshot_date", "code")
        run_concurrently(
            store.spark,
            lambda: cohort_changes_table(store).write_partitions(
                partitioned_changes, dates
            ),
            lambda: enqueue_notifications(store, render_digests(pairs, changes), dates),
        )

    return start_stream(store, "cohort_changes", folders, compare_adjacent_runs, every)
