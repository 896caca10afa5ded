"""Snapshot history of published reports: the available runs and the membership changes between them.

``folders`` has one row per completed report folder and ``report_rows`` holds the companies in those folders,
so an empty run is distinguishable from a day without a run. The run and run-pair tables have one row per
date regardless of market size, so they are broadcast and ordered in an unpartitioned window.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from growthsieve.functions.parsing import readable_date
from growthsieve.operators.screens import ALL_CONDITIONS, EPS_ONLY

ADDED, REMOVED = "added", "removed"
RUN_PAIR_KEY = ("snapshot_date", "previous_date")
CHANGES_SCHEMA = (
    "snapshot_date date, previous_date date, change_type string, code string, company_name string, "
    "sector string, category string"
)

PreviousRunMode = Literal["calendar", "available"]


def get_published_runs(folders: DataFrame) -> DataFrame:
    """Return one run per date parsed from the folder names, keeping the smallest (zero-padded) name among duplicates."""
    return (
        folders.groupBy(readable_date("folder_name").alias("snapshot_date"))
        .agg(
            F.min("folder_name").alias("folder_name"),
            min_by("written_at", "folder_name").alias("written_at"),
        )
        .filter(col("snapshot_date").isNotNull())
    )


def build_run_pairs(
    runs: DataFrame, previous: PreviousRunMode = "calendar"
) -> DataFrame:
    """Return the runs that have a previous run, adding its ``previous_date`` and ``previous_folder``.

    ``previous`` selects the run from the prior day (``calendar``) or the latest earlier run (``available``).
    """
    if previous == "available":
        return _with_previous_run(runs).filter(col("previous_date").isNotNull())
    if previous != "calendar":
        raise ValueError(f"previous is 'calendar' or 'available', not {previous!r}")
    previous_runs = runs.selectExpr(
        "snapshot_date AS previous_date", "folder_name AS previous_folder"
    )
    return runs.join(
        broadcast(previous_runs), date_sub("snapshot_date", 1) == col("previous_date")
    )


def _with_previous_run(runs: DataFrame) -> DataFrame:
    date_window = Window.orderBy("snapshot_date")
    return runs.withColumns(
        {
            "previous_date": lag("snapshot_date").over(date_window),
            "previous_folder": lag("folder_name").over(date_window),
        }
    )


def _get_run_members(runs: DataFrame, report_rows: DataFrame) -> DataFrame:
    return (
        report_rows.select("folder_name", "code", "category")
        .distinct()
        .join(broadcast(runs), "folder_name")
    )


def build_run_catalogue(runs: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Return every run with the previous run's date and the size of each cohort."""
    cohort_sizes = (
        _get_run_members(runs, report_rows)
        .groupBy("snapshot_date")
        .agg(
            count("*").alias("members"),
            count_if(col("category") == ALL_CONDITIONS).alias("all_conditions"),
            count_if(col("category") == EPS_ONLY).alias("eps_only"),
        )
        .withColumn(
            "uncategorised", col("members") - col("all_conditions") - col("eps_only")
        )
    )
    runs_with_previous = _with_previous_run(runs).select(
        "snapshot_date", "folder_name", "previous_date"
    )
    return runs_with_previous.join(
        broadcast(cohort_sizes), "snapshot_date", "left"
    ).fillna(0)


def _compare_members(
    run_pairs: DataFrame, report_rows: DataFrame, *detail_cols: str
) -> DataFrame:
    """Return one row per run pair and member of either run, with ``detail_cols`` in ``now`` and ``before`` structs.

    Each report row is joined to the pairs that include its folder (at most two), so a single shuffle on date
    and code compares all pairs.
    """
    pair_folders = run_pairs.selectExpr(
        *RUN_PAIR_KEY,
        "stack(2, folder_name, true, previous_folder, false) AS (folder_name, is_later)",
    )
    details = struct(*detail_cols)
    is_later = col("is_later")
    return (
        report_rows.join(broadcast(pair_folders), "folder_name")
        .groupBy(*RUN_PAIR_KEY, "code")
        .agg(
            F.max(when(is_later, details)).alias("now"),
            F.max(when(~is_later, details)).alias("before"),
        )
    )


def find_membership_changes(run_pairs: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Return the companies added or removed in each run pair, with attributes from the run that contains them.

    A change of name, sector or category alone is not a membership change.
    """
    current, previous = col("now"), col("before")
    return (
        _compare_members(run_pairs, report_rows, "company_name", "sector", "category")
        .filter(current.isNull() | previous.isNull())
        .withColumn("change_type", when(previous.isNull(), ADDED).otherwise(REMOVED))
        .withColumn("member", coalesce(current, previous))
        .select(*RUN_PAIR_KEY, "change_type", "code", "member.*")
    )


def change_count_aggregates() -> list[Column]:
    """Return the ``added`` and ``removed`` count expressions for the output of :func:`find_membership_changes`."""
    return [
        count_if(col("change_type") == change_type).alias(change_type)
        for change_type in (ADDED, REMOVED)
    ]


def compute_turnover(run_pairs: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Count the added, removed, retained and recategorised members for each run pair."""
    in_current = col("now").isNotNull()
    in_previous = col("before").isNotNull()
    category_changed = ~col("now.category").eqNullSafe(col("before.category"))
    conditions = {
        "members": in_current,
        "previous_members": in_previous,
        "added": ~in_previous,
        "removed": ~in_current,
        "kept": in_current & in_previous,
        "recategorised": in_current & in_previous & category_changed,
    }
    counts = (
        _compare_members(run_pairs, report_rows, "category")
        .groupBy("snapshot_date")
        .agg(
            *[count_if(condition).alias(name) for name, condition in conditions.items()]
        )
    )
    return (
        run_pairs.select(*RUN_PAIR_KEY)
        .join(broadcast(counts), "snapshot_date", "left")
        .fillna(0)
    )


def find_membership_streaks(runs: DataFrame, report_rows: DataFrame) -> DataFrame:
    """Return each streak of consecutive runs that include a company. Days without a run do not end a streak."""
    date_window = Window.orderBy("snapshot_date")
    numbered_runs = runs.withColumns(
        {
            "run_number": row_number().over(date_window),
            "next_date": lead("snapshot_date").over(date_window),
        }
    )
    runs_missed = col("run_number") - row_number().over(
        Window.partitionBy("code").orderBy("run_number")
    )
    return (
        _get_run_members(numbered_runs, report_rows)
        .withColumn("runs_missed", runs_missed)
        .groupBy("code", "runs_missed")
        .agg(
            F.min("snapshot_date").alias("first_date"),
            F.max("snapshot_date").alias("last_date"),
            max_by("next_date", "snapshot_date").alias("exit_date"),
            count("*").cast("int").alias("runs"),
            count_if(col("category") == ALL_CONDITIONS)
            .cast("int")
            .alias("all_conditions_runs"),
        )
        .drop("runs_missed")
    )
