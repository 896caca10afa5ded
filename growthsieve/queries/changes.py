"""Queries for the history of published reports and for cohort entry and exit notifications."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthsieve.operators import snapshots
from growthsieve.operators.watchlists import (
    aggregate_watchlist_changes,
    get_watchlist_entries,
)
from growthsieve.plans.change_check import ChangeCheck, check_changes, rebuild_outbox
from growthsieve.plans.collection import Feeds
from growthsieve.plans.daily import run_daily
from growthsieve.plans.exports import export_for_windows
from growthsieve.queries.screening import COLLECTION_DATE, SCREENING_DATE
from growthsieve.sources.tables import read_table
from growthsieve.store import Store

_log = logging.getLogger(__name__)


def snapshot_catalogue(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the published runs with their cohort sizes, ignoring folders whose name is not a date."""
    return snapshots.build_run_catalogue(
        _load_published_runs(spark, sf_dir), read_table(spark, sf_dir, "report_rows")
    )


def cohort_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every entry into and exit from the report between consecutive days."""
    run_pairs = snapshots.build_run_pairs(_load_published_runs(spark, sf_dir))
    return snapshots.find_membership_changes(
        run_pairs, read_table(spark, sf_dir, "report_rows")
    )


def cohort_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count entries, exits and category changes since the previous run, across weekends and gaps."""
    run_pairs = snapshots.build_run_pairs(
        _load_published_runs(spark, sf_dir), previous="available"
    )
    return snapshots.compute_turnover(
        run_pairs, read_table(spark, sf_dir, "report_rows")
    )


def cohort_membership_spells(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each company's streaks of consecutive runs in the report."""
    return snapshots.find_membership_streaks(
        _load_published_runs(spark, sf_dir), read_table(spark, sf_dir, "report_rows")
    )


def watchlist_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate daily entries and exits for each watchlist that contains the affected companies."""
    return aggregate_watchlist_changes(
        get_watchlist_entries(read_table(spark, sf_dir, "watchlists")),
        cohort_changes(spark, sf_dir),
    )


def change_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild and return the outbox, with one message for each day on which membership changed."""
    return rebuild_outbox(_create_store_with_reports(spark, sf_dir))


def cohort_change_check(
    spark: SparkSession, sf_dir: str, target_date: date = SCREENING_DATE
) -> DataFrame:
    """Compare one day's report with the previous day's, queue the notification and return the changes."""
    return _get_detected_changes(
        check_changes(_create_store_with_reports(spark, sf_dir), target_date)
    )


def daily_run(
    spark: SparkSession, sf_dir: str, run_date: date = COLLECTION_DATE
) -> DataFrame:
    """Collect, screen, publish and queue the notification; return the changes since the previous day."""
    feeds = Feeds.read(spark, sf_dir)
    return _get_detected_changes(
        run_daily(_create_store_with_reports(spark, sf_dir), feeds, run_date)
    )


def shift_jis_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export all reports as Shift_JIS and read them back, flagging rows that lost characters in the encoding."""
    return export_for_windows(
        Store.fresh(spark), read_table(spark, sf_dir, "report_rows")
    )


def _load_published_runs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshots.get_published_runs(read_table(spark, sf_dir, "report_folders"))


def _create_store_with_reports(spark: SparkSession, sf_dir: str) -> Store:
    runs = read_table(spark, sf_dir, "report_folders")
    reports = read_table(spark, sf_dir, "report_rows")
    return Store.fresh(spark, runs=runs, reports=reports)


def _get_detected_changes(result: ChangeCheck) -> DataFrame:
    if result.failure:
        _log.error("change check failed: %s", result.failure)
    return result.changes
