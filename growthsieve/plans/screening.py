"""The screening run and its backfill over past month ends.

A run publishes the folder ``exports/agg_data/<run date>`` with these tables, each at the fixed path ``<name>.csv``:

* ``consolidated_target_metrics``: the full report, ordered by category and code;
* ``eps_annual``, ``eps_quarter``, ``netsales_annual``, ``netsales_quarter`` and ``roe_annual``: the full
  metric histories of the earnings cohort;
* ``target_listed_info``: the company master rows of the companies that meet all conditions;
* under ``windows/``, Shift_JIS copies of the report and the histories.
"""

from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, localtimestamp

from growthsieve.execution import materialize, run_concurrently, repartition_for_write
from growthsieve.operators.filings import get_current_filings, filter_disclosed_as_of
from growthsieve.operators.growth import (
    METRIC_HISTORIES,
    select_metric_history,
    build_metric_panel,
)
from growthsieve.operators.keyed import filter_by_codes
from growthsieve.operators.point_in_time import (
    get_month_end_cohorts,
    generate_month_ends,
)
from growthsieve.operators.reports import REPORT_HEADERS, build_full_report
from growthsieve.operators.screens import Criteria, screen_companies
from growthsieve.schemas import (
    COMPANY_FIELDS,
    EXTRA_HEADER,
    STATEMENT_FIELDS,
    require_columns,
)
from growthsieve.sinks.csv_export import SHIFT_JIS, CsvOutput, write_csv
from growthsieve.store import Store

REPORT_FILE = "consolidated_target_metrics.csv"
SELECTED_FILE = "target_listed_info.csv"
WINDOWS_FOLDER = "windows"
# Histories are exported with the provider's field names, except for derived metrics.
HISTORY_HEADERS = {
    name: header for name, header in STATEMENT_FIELDS.items() if name != "eps"
}


@dataclass(frozen=True)
class ScreeningRun:
    """The result of a screening run.

    Attributes:
        cohort: Profile and screening results of every code in the earnings cohort, listed or not.
        panel: The metric panel of those codes, from which the histories are selected.
        report: The published report, read back from the store.
    """

    cohort: DataFrame
    panel: DataFrame
    report: DataFrame


def run_screening(
    store: Store,
    statements: DataFrame,
    companies: DataFrame,
    run_date: date,
    criteria: Criteria = Criteria(),
    as_of: date | None = None,
    finished_at: datetime | None = None,
) -> ScreeningRun:
    """Screen all companies and publish the results, overwriting only an earlier run of the same date.

    With ``as_of``, later disclosures are ignored, which reproduces a past run. The run record is written last,
    even if no company passed, so a recorded run is always complete. ``finished_at`` defaults to now.
    """
    require_columns(statements, STATEMENT_FIELDS, "statements")
    require_columns(companies, COMPANY_FIELDS, "companies")
    statements = filter_disclosed_as_of(statements, as_of)
    cohort = _build_earnings_cohort(statements, criteria)
    report, panel = run_concurrently(
        store.spark,
        lambda: materialize(
            build_full_report(cohort, companies).orderBy("category", "code")
        ),
        lambda: _build_sorted_panel(statements, cohort, criteria),
    )
    selected = companies.join(cohort.filter("all_conditions"), "code", "left_semi")
    outputs = [
        CsvOutput(REPORT_FILE, report, REPORT_HEADERS),
        *_build_history_outputs(panel),
    ]
    outputs += [
        replace(output, place=f"{WINDOWS_FOLDER}/{output.place}", encoding=SHIFT_JIS)
        for output in outputs
    ]
    outputs.append(CsvOutput(SELECTED_FILE, selected, COMPANY_FIELDS | EXTRA_HEADER))
    folder_name = lit(run_date.isoformat()).alias("folder_name")

    run_concurrently(
        store.spark,
        lambda: write_csv(store.report_folder(run_date), *outputs),
        lambda: store.reports.write_partitions(
            report.select(folder_name, "*"), [run_date]
        ),
    )
    written_at = (
        localtimestamp()
        if finished_at is None
        else lit(str(finished_at)).cast("timestamp_ntz")
    )
    run_record = store.spark.range(1, numPartitions=1).select(
        folder_name, written_at.alias("written_at")
    )
    store.runs.write_partitions(run_record, [run_date])
    return ScreeningRun(cohort, panel, read_published_report(store, run_date))


def read_published_report(store: Store, run_date: date) -> DataFrame:
    """Read the stored report for a run date."""
    return (
        store.reports.read()
        .filter(col("folder_name") == run_date.isoformat())
        .drop("folder_name")
    )


def publish_histories(
    store: Store, statements: DataFrame, run_date: date, criteria: Criteria = Criteria()
) -> DataFrame:
    """Export only the earnings cohort's five metric histories to ``exports/histories/<run date>``.

    Returns the cohort's metric panel.
    """
    panel = _build_sorted_panel(
        statements, _build_earnings_cohort(statements, criteria), criteria
    )
    write_csv(
        f"{store.export_root}/histories/{run_date}", *_build_history_outputs(panel)
    )
    return panel


def _build_earnings_cohort(statements: DataFrame, criteria: Criteria) -> DataFrame:
    return materialize(screen_companies(statements, criteria).filter("eps_cohort"))


def _build_sorted_panel(
    statements: DataFrame, cohort: DataFrame, criteria: Criteria
) -> DataFrame:
    """Build the cohort's panel, sorted once for all histories since filters and projections preserve order."""
    filings = get_current_filings(filter_by_codes(statements, cohort))
    return materialize(
        build_metric_panel(filings, criteria.rules).orderBy("code", "period_end")
    )


def _build_history_outputs(panel: DataFrame) -> list[CsvOutput]:
    return [
        CsvOutput(f"{name}.csv", select_metric_history(panel, name), HISTORY_HEADERS)
        for name in METRIC_HISTORIES
    ]


def backfill(
    store: Store, statements: DataFrame, criteria: Criteria = Criteria()
) -> DataFrame:
    """Store and return the cohorts of every past month end, one snapshot per date.

    ``backfill_dates`` records every date with its member count, so an empty month is not mistaken
    for one that was never screened.
    """
    cohorts = materialize(get_month_end_cohorts(statements, criteria))
    snapshot_table = store.table("backfill", cohorts.schema, "as_of_date")
    snapshot_table.replace(repartition_for_write(cohorts, "as_of_date", "code"))
    stored_cohorts = snapshot_table.read()
    member_counts = stored_cohorts.groupBy("as_of_date").agg(
        count("*").alias("members")
    )
    store.table("backfill_dates").replace(
        generate_month_ends(statements)
        .join(member_counts, "as_of_date", "left")
        .fillna(0)
    )
    return stored_cohorts
