"""User-facing exports: per-watchlist reports and Windows-compatible copies of the published reports."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    nullif,
    octet_length,
    regexp_count,
    sha1,
    struct,
    substring,
    when,
)

from growthsieve.execution import materialize, run_concurrently
from growthsieve.operators.filings import get_current_filings
from growthsieve.operators.growth import (
    METRIC_HISTORIES,
    select_metric_history,
    build_metric_panel,
)
from growthsieve.operators.keyed import filter_by_codes
from growthsieve.operators.reports import REPORT_HEADERS, build_compact_report
from growthsieve.operators.screens import build_company_profiles
from growthsieve.operators.watchlists import (
    fan_out_to_watchlists,
    get_watchlist_entries,
)
from growthsieve.plans.screening import HISTORY_HEADERS
from growthsieve.schemas import REPORT_MEMBER_FIELDS
from growthsieve.sinks.csv_export import (
    ESCAPED_IN_FOLDERS,
    PYTHON_CODECS,
    SHIFT_JIS,
    CsvOutput,
    round_trip_encoding,
    japanese_encodings,
    write_csv_folders,
)
from growthsieve.sources.csv_files import (
    BINARY_FILE_SCHEMA,
    REPORT_CSV,
    get_accepted_rows,
    split_records,
)
from growthsieve.store import Store

COMPACT_REPORT_FILE = "target_metrics"
MEMBERS_FILE = "members"
# File system limit on the length of a file or folder name.
_MAX_NAME_BYTES = 255


def export_watchlists(
    store: Store, watchlists: DataFrame, statements: DataFrame, companies: DataFrame
) -> DataFrame:
    """Export each watchlist's compact report and five metric histories to ``exports/watchlists``; return the reports.

    Each of the six outputs has a ``list=<name>`` subfolder per watchlist, with a header-only file if it has no rows.
    Metrics are computed once per code, however many watchlists contain it, and a single job writes all the files.
    """
    entries = materialize(get_watchlist_entries(watchlists))
    panel = materialize(
        build_metric_panel(get_current_filings(filter_by_codes(statements, entries)))
    )
    entries_with_folder = entries.withColumn("list", _safe_folder_name())
    compact_report = build_compact_report(build_company_profiles(panel), companies)
    reports, histories = run_concurrently(
        store.spark,
        lambda: materialize(fan_out_to_watchlists(entries_with_folder, compact_report)),
        lambda: materialize(fan_out_to_watchlists(entries_with_folder, panel)),
    )
    outputs = [CsvOutput(COMPACT_REPORT_FILE, reports, REPORT_HEADERS)]
    for name in METRIC_HISTORIES:
        outputs.append(
            CsvOutput(
                name,
                select_metric_history(histories, name, "list", "list_name"),
                HISTORY_HEADERS,
            )
        )
    watchlist_folders = watchlists.select(_safe_folder_name().alias("list")).distinct()
    with store.export("watchlists").writing() as path:
        write_csv_folders(
            path, outputs, "list", ["code", "period_end"], all_folders=watchlist_folders
        )
    return reports.drop("list")


def _safe_folder_name() -> Column:
    """Return the watchlist name, or a prefix plus its hash if the escaped name exceeds the file system limit."""
    name = col("list_name")
    escaped_length = octet_length(name) + 2 * regexp_count(
        name, lit(ESCAPED_IN_FOLDERS)
    )
    is_within_limit = len("list=") + escaped_length <= _MAX_NAME_BYTES
    return when(is_within_limit, name).otherwise(
        concat_ws("~", substring(name, 1, 50), sha1(name))
    )


def export_for_windows(
    store: Store, report_rows: DataFrame, encoding: str = SHIFT_JIS
) -> DataFrame:
    """Copy every report folder to ``exports/windows_reports``, and return the rows as read back.

    Characters that cannot be encoded are replaced with a question mark, and the ``lossy`` column flags their rows.
    Windows-31J preserves vendor-specific characters such as circled digits.
    """
    text_columns = list(REPORT_MEMBER_FIELDS)
    row_text = concat_ws("", *text_columns)
    rows = materialize(report_rows.select("folder_name", *text_columns).distinct())
    with store.export("windows_reports").writing() as path, japanese_encodings(
        store.spark
    ):
        output = CsvOutput(MEMBERS_FILE, rows, REPORT_MEMBER_FIELDS, encoding)
        round_trip_columns = [
            nullif(round_trip_encoding(col(name), encoding), lit("")).alias(name)
            for name in text_columns
        ]
        is_lossy = (round_trip_encoding(row_text, encoding) != row_text).alias("lossy")
        write_csv_folders(path, [output], "folder_name", ["code"])
        expected_df = materialize(
            rows.select(
                struct("folder_name", *round_trip_columns).alias("row"), is_lossy
            )
        )
    if rows.isEmpty():
        return expected_df.select("row.*", "lossy")

    files = store.spark.read.load(
        f"{path}/{MEMBERS_FILE}",
        "binaryFile",
        f"{BINARY_FILE_SCHEMA}, folder_name string",
    )
    # Spark stores an empty partition value as null.
    files = files.selectExpr(
        "0L AS file_id",
        "coalesce(folder_name, '') AS file_name",
        "content AS file_bytes",
    )
    layout = replace(REPORT_CSV, encodings=(PYTHON_CODECS[encoding],))
    actual_df = get_accepted_rows(
        split_records(files, layout), layout
    ).withColumnRenamed("file_name", "folder_name")
    actual_df = actual_df.select(
        struct("folder_name", *text_columns).alias("row")
    ).distinct()
    return actual_df.join(expected_df, "row", "left").select("row.*", "lossy")
