"""End-to-end daily pipeline: collect, screen, publish, compare and notify."""

from datetime import date

from pyspark.sql import DataFrame

from growthsieve.operators.reports import build_shortlist
from growthsieve.operators.screens import Criteria
from growthsieve.operators.snapshots import PreviousRunMode
from growthsieve.plans.change_check import ChangeCheck, check_changes
from growthsieve.plans.collection import ALL, Feeds, collect
from growthsieve.plans.screening import ScreeningRun, run_screening
from growthsieve.sources.responses import undisplaced_disclosures
from growthsieve.store import Store


def screen_store(
    store: Store,
    run_date: date,
    criteria: Criteria = Criteria(),
    as_of: date | None = None,
) -> ScreeningRun:
    """Screen the store's current data and publish the results. ``as_of`` limits it to data disclosed by that date."""
    statements = undisplaced_disclosures(store.statements.read())
    return run_screening(
        store, statements, store.companies.read(), run_date, criteria, as_of
    )


def collect_and_screen(
    store: Store,
    feeds: Feeds,
    run_date: date,
    mode: str = ALL,
    top_n: int = 50,
    criteria: Criteria = Criteria(),
) -> DataFrame:
    """Collect data, screen the updated tables, and return a shortlist of the ``top_n`` companies."""
    collect(store, feeds, mode, run_date)
    return build_shortlist(
        screen_store(store, run_date, criteria).cohort, store.companies.read(), top_n
    )


def run_daily(
    store: Store,
    feeds: Feeds,
    run_date: date,
    mode: str = ALL,
    criteria: Criteria = Criteria(),
    previous: PreviousRunMode = "calendar",
) -> ChangeCheck:
    """Collect, screen and publish, then compare the published report with the previous one."""
    collect(store, feeds, mode, run_date)
    screen_store(store, run_date, criteria)
    return check_changes(store, run_date, previous)
