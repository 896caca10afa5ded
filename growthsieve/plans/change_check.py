"""Compare published reports and enqueue notifications in the outbox, which holds one message per date.

Message delivery is the responsibility of the outbox consumer.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from growthsieve.execution import materialize, repartition_by_keys
from growthsieve.operators.digests import render_digests, strip_timestamp
from growthsieve.operators.snapshots import (
    PreviousRunMode,
    find_membership_changes,
    get_published_runs,
    build_run_pairs,
)
from growthsieve.store import Store


@dataclass(frozen=True)
class ChangeCheck:
    """Result of a change check: the detected ``changes``, and a ``failure`` message if there was nothing to compare."""

    changes: DataFrame
    failure: str | None = None


def check_changes(
    store: Store, target_date: date, previous: PreviousRunMode = "calendar"
) -> ChangeCheck:
    """Compare the ``target_date`` report with the previous one, and enqueue a notification if membership changed."""
    run_pairs = build_run_pairs(get_published_runs(store.runs.read()), previous)
    target_pair = materialize(
        run_pairs.filter(col("snapshot_date") == lit(target_date))
    )
    folders = get_pair_folders(target_pair)
    changes = compute_pair_changes(
        target_pair, store.reports.read_partitions(folders.__contains__), folders
    )
    if not folders:
        return ChangeCheck(
            changes, f"the run of {target_date}, or the run before it, is missing"
        )
    enqueue_notifications(store, render_digests(target_pair, changes), [target_date])
    return ChangeCheck(changes)


def enqueue_notifications(
    store: Store, notifications: DataFrame, dates: Sequence[date] | None = None
) -> None:
    """Replace the outbox messages for ``dates`` (all dates by default) with ``notifications``.

    Only dates whose content changed are written, so a rerun leaves no duplicate message on disk even though its
    completion timestamp differs. The comparison is skipped if none of the dates has a message yet.
    """
    existing_dates = set(store.outbox.partition_values())
    if dates is not None:
        existing_dates &= {day.isoformat() for day in dates}
    if dates is None or len(dates) > 1:
        notifications = repartition_by_keys(notifications, "snapshot_date")
    if not existing_dates:
        store.outbox.write_partitions(notifications, [])
        return
    notifications = materialize(notifications)
    queued_df = store.outbox.read_partitions(existing_dates.__contains__)
    message_counts = (
        notifications.unionByName(queued_df)
        .groupBy("snapshot_date", "added", "removed", strip_timestamp("message"))
        .count()
    )
    changed_dates = sorted(
        {
            row.snapshot_date
            for row in message_counts.filter(col("count") == 1)
            .select("snapshot_date")
            .collect()
        }
    )
    if changed_dates:
        store.outbox.write_partitions(
            notifications.filter(col("snapshot_date").isin(changed_dates)),
            changed_dates,
        )


def get_pair_folders(run_pairs: DataFrame) -> set[str]:
    """Return the report folder names referenced by ``run_pairs``, two per date."""
    return {
        name
        for pair in run_pairs.select("folder_name", "previous_folder").collect()
        for name in pair
    }


def compute_pair_changes(
    run_pairs: DataFrame, report_rows: DataFrame, folders: set[str]
) -> DataFrame:
    """Materialize the membership changes of ``run_pairs``, reading only ``folders`` (see :func:`get_pair_folders`)."""
    return materialize(
        find_membership_changes(
            run_pairs, report_rows.filter(col("folder_name").isin(folders))
        )
    )


def rebuild_outbox(store: Store, previous: PreviousRunMode = "calendar") -> DataFrame:
    """Rebuild the outbox from the full report history and return it."""
    run_pairs = materialize(
        build_run_pairs(get_published_runs(store.runs.read()), previous)
    )
    changes = materialize(find_membership_changes(run_pairs, store.reports.read()))
    enqueue_notifications(store, render_digests(run_pairs, changes))
    return store.outbox.read()
