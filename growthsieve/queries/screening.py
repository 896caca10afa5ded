"""Stock screens, screening reports and the jobs that publish them."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthsieve.execution import materialize
from growthsieve.operators import reports, screens
from growthsieve.operators.audits import find_overdue_results
from growthsieve.operators.growth import stack_metric_histories
from growthsieve.operators.quotes import get_current_quotes
from growthsieve.plans.collection import ALL, INCREMENTAL_STOCK, Feeds
from growthsieve.plans.daily import collect_and_screen
from growthsieve.plans.exports import export_watchlists
from growthsieve.plans.screening import (
    ScreeningRun,
    backfill,
    publish_histories,
    run_screening,
)
from growthsieve.plans.table_exports import read_exported_quotes, date_pushdown_filter
from growthsieve.schemas import COMPANY_FIELDS, QUOTE_KEY
from growthsieve.sources.tables import read_validated_table, read_table
from growthsieve.store import Store

# Default run dates for screening the stored tables and for the subsequent collection run.
SCREENING_DATE = date(2025, 5, 14)
COLLECTION_DATE = date(2025, 5, 15)


def annual_eps_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return companies whose annual EPS was positive and grew over 25% in each of the last three years."""
    return screens.annual_eps_growers(read_table(spark, sf_dir, "fin_statements"))


def quarterly_eps_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return companies whose reported EPS growth exceeded 25% and accelerated over the last three quarters."""
    return screens.quarterly_eps_growers(read_table(spark, sf_dir, "fin_statements"))


def sales_growth_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return companies whose sales grew in each of the last three quarters, or by over 25% in the latest."""
    return screens.sales_growers(read_table(spark, sf_dir, "fin_statements"))


def roe_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return companies whose latest annual return on equity (ROE) exceeds 15%."""
    return screens.high_roe_companies(read_table(spark, sf_dir, "fin_statements"))


def screen_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the pass/fail flag for each screen and the resulting category for every company with filings."""
    return _compute_screen_flags(spark, sf_dir).select(
        "code", *screens.SCREEN_FLAGS, "eps_cohort", "all_conditions", "category"
    )


def strict_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return companies that meet all conditions with complete histories, finite growth and positive equity."""
    return screens.filter_strict_passes(_compute_screen_flags(spark, sf_dir))


def year_on_year_screen(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the four screens on year-over-year growth of standalone quarters to remove seasonality."""
    return screens.screen_companies_yoy(read_table(spark, sf_dir, "fin_statements"))


def screen_near_misses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return likely next entrants: companies missing one condition by under 25 points, with the shortfall."""
    return screens.find_near_misses(
        _compute_screen_flags(spark, sf_dir), read_table(spark, sf_dir, "companies")
    )


def overdue_filers(
    spark: SparkSession, sf_dir: str, run_date: date = SCREENING_DATE
) -> DataFrame:
    """Return listed companies with stale or missing financials: overdue, never filed, or on another accounting standard."""
    statements, companies = (
        read_table(spark, sf_dir, name) for name in ("fin_statements", "companies")
    )
    return find_overdue_results(statements, companies, run_date)


def screen_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the companies remaining after each successive screen, by sector and market."""
    return screens.build_screen_funnel(
        _compute_screen_flags(spark, sf_dir), read_table(spark, sf_dir, "companies")
    )


def screen_threshold_sweep(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the size of both cohorts over a grid of growth and ROE thresholds."""
    return screens.sweep_thresholds(
        screens.build_profiles_from_statements(
            read_table(spark, sf_dir, "fin_statements")
        )
    )


def composite_score_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank the report's companies by a composite growth and profitability score."""
    return reports.rank_by_composite_score(
        _compute_screen_flags(spark, sf_dir), read_table(spark, sf_dir, "companies")
    )


def screen_backfill(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill point-in-time cohorts for every past month end, using only filings disclosed by that date."""
    return backfill(Store.fresh(spark), read_table(spark, sf_dir, "fin_statements"))


def cohort_metric_histories(
    spark: SparkSession, sf_dir: str, run_date: date = SCREENING_DATE
) -> DataFrame:
    """Publish the five full metric histories of the EPS cohort and return them as one table."""
    statements = read_validated_table(spark, sf_dir, "fin_statements")
    return stack_metric_histories(
        publish_histories(Store.fresh(spark), statements, run_date)
    )


def screening_run(
    spark: SparkSession, sf_dir: str, run_date: date = SCREENING_DATE
) -> DataFrame:
    """Publish a screening run to its dated directory and return the 28-column report."""
    return _run_and_publish_screening(spark, sf_dir, run_date).report


def top_screened_companies(
    spark: SparkSession, sf_dir: str, run_date: date = SCREENING_DATE, top: int = 50
) -> DataFrame:
    """Publish a run and return master records for the first ``top`` companies, by code, that meet all conditions."""
    cohort = _run_and_publish_screening(spark, sf_dir, run_date).cohort
    companies = read_table(spark, sf_dir, "companies")
    return reports.build_shortlist(cohort, companies, top).select(
        *COMPANY_FIELDS, "list_position"
    )


def refresh_and_screen(
    spark: SparkSession,
    sf_dir: str,
    run_date: date = COLLECTION_DATE,
    top: int = 50,
    mode: str = ALL,
) -> DataFrame:
    """Collect the feeds into an empty store, publish a screening run on that data and return its shortlist."""
    feeds = Feeds.read(spark, sf_dir, mode)
    return collect_and_screen(
        Store.fresh(spark), feeds, run_date, mode, top
    ).selectExpr(
        *COMPANY_FIELDS,
        "annual_date AS latest_annual_date",
        "annual_eps AS latest_annual_eps"
    )


def increment_and_screen(
    spark: SparkSession, sf_dir: str, run_date: date = COLLECTION_DATE, top: int = 50
) -> DataFrame:
    """Run the routine incremental job on a populated store: append quotes, update their export, screen and publish.

    Returns the rows read back from the export, with an ``is_new`` flag and each code's shortlist position.
    """
    companies, statements = (
        read_validated_table(spark, sf_dir, name)
        for name in ("companies", "fin_statements")
    )
    quotes = get_current_quotes(read_validated_table(spark, sf_dir, "daily_quotes"))
    store = Store.fresh(
        spark, companies=companies, statements=statements, quotes=quotes
    )
    feeds = Feeds.read(spark, sf_dir, INCREMENTAL_STOCK)
    shortlist = collect_and_screen(store, feeds, run_date, INCREMENTAL_STOCK, top)
    # The shortlist is safe to broadcast: it has at most `top` codes regardless of market size.
    return _read_export_with_new_flag(store).join(
        shortlist.select("code", "list_position").hint("broadcast"), "code", "left"
    )


def watchlist_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export each watchlist's compact report and five metric histories, and return the reports."""
    tables = (
        read_table(spark, sf_dir, name)
        for name in ("watchlists", "fin_statements", "companies")
    )
    return export_watchlists(Store.fresh(spark), *tables)


def _read_export_with_new_flag(store: Store) -> DataFrame:
    """Return the exported quotes with ``is_new``. Each file is read once, and only dates with new quotes are joined."""
    new_keys = (
        store.quotes.read()
        .filter("delivery_date IS NOT NULL")
        .selectExpr(*QUOTE_KEY, "true AS is_new")
    )
    new_keys, exported = materialize(new_keys), read_exported_quotes(store)
    is_affected_date = date_pushdown_filter(
        [
            quote_date
            for (quote_date,) in new_keys.selectExpr("string(quote_date)")
            .distinct()
            .collect()
        ]
    )
    joined = exported.filter(is_affected_date).join(new_keys, list(QUOTE_KEY), "left")
    return joined.unionByName(
        exported.filter(~is_affected_date), allowMissingColumns=True
    ).fillna({"is_new": False})


def _compute_screen_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    return screens.screen_companies(read_table(spark, sf_dir, "fin_statements"))


def _run_and_publish_screening(
    spark: SparkSession, sf_dir: str, run_date: date
) -> ScreeningRun:
    statements, companies = (
        read_validated_table(spark, sf_dir, name)
        for name in ("fin_statements", "companies")
    )
    return run_screening(Store.fresh(spark), statements, companies, run_date)
