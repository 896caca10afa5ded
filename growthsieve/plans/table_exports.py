"""UTF-8 CSV exports of the store's three tables, each at a fixed path under ``exports``.

After each export, a metadata file under ``exports/_shown`` records the exported table version. Exporting is
therefore a no-op when the export is up to date, and catches up after an interrupted run.
"""

import json
from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import regexp_replace

from growthsieve.functions import quoted
from growthsieve.schemas import (
    COMPANY_FIELDS,
    EXTRA_HEADER,
    QUOTE_FIELDS,
    QUOTE_VALUES,
    STATEMENT_FIELDS,
)
from growthsieve.sinks.csv_export import CsvOutput, write_csv, write_daily_csv
from growthsieve.sources.csv_files import read_export
from growthsieve.store import Store

EXPORT_PATHS = {
    "companies": "listed_companies.csv",
    "quotes": "stock_price/stock_data.csv",
    "statements": "finance/finance_data.csv",
}
_EXPORT_FIELDS = {
    "companies": COMPANY_FIELDS,
    "quotes": QUOTE_FIELDS,
    "statements": STATEMENT_FIELDS,
}
_QUOTE_SORT_COLUMNS = ("quote_date", "code")


def export_table(store: Store, name: str) -> None:
    """Sync the export of ``companies``, ``quotes`` or ``statements`` with its table.

    Quotes are exported as daily files sorted by code, and only the dates written since the last export are
    rewritten. If the table gains a column, all dates are rewritten so that every file has the same header.
    """
    table = getattr(store, name)
    headers = _EXPORT_FIELDS[name] | EXTRA_HEADER
    metadata_path = _export_metadata_path(store, name)
    columns = [*headers, *(table.gained_columns() if name == "quotes" else [])]
    version, (exported_version, exported_columns) = (
        table.version_number(),
        _read_export_metadata(store, name),
    )
    if (exported_version, exported_columns) == (version, columns):
        return

    def build_output(df: DataFrame) -> CsvOutput:
        return CsvOutput(EXPORT_PATHS[name], df.select(*map(quoted, columns)), headers)

    def write_daily_files(periods: list[str] | None = None) -> None:
        unsorted, presorted = table.read_by_order(periods)
        write_daily_csv(
            store.export_root,
            build_output(unsorted),
            _QUOTE_SORT_COLUMNS,
            periods,
            presorted=presorted,
        )

    if name != "quotes":
        write_csv(store.export_root, build_output(table.read()))
    elif (
        exported_columns != columns
        or (changes := table.changes_since(exported_version)) is None
    ):
        write_daily_files()
    elif changes.periods:
        write_daily_files(changes.periods)
    table.folder.files.write(metadata_path, json.dumps([version, columns]).encode())


def update_export(store: Store, name: str) -> None:
    """Run :func:`export_table` only if the export exists, as it does after the table's first collection."""
    if store.quotes.folder.files.exists(f"{store.export_root}/{EXPORT_PATHS[name]}"):
        export_table(store, name)


def read_exported_quotes(store: Store) -> DataFrame:
    """Read the codes, dates and values from the quote export, which must exist."""
    raw_df = read_export(store.spark, f"{store.export_root}/{EXPORT_PATHS['quotes']}")
    column_types = {
        "code": "string",
        "quote_date": "date",
        **dict.fromkeys(QUOTE_VALUES, "double"),
    }
    return raw_df.select(
        *[
            raw_df[header].cast(column_types[name]).alias(name)
            for name, header in QUOTE_FIELDS.items()
        ]
    )


def date_pushdown_filter(dates: Sequence[str]) -> Column:
    """Return a date predicate for :func:`read_exported_quotes` that matches on file names so Spark can prune files."""
    return regexp_replace("_metadata.file_name", r"-[0-9]+\.csv$", "").isin(*dates)


def _export_metadata_path(store: Store, name: str) -> str:
    return f"{store.export_root}/_shown/{name}.json"


def _read_export_metadata(store: Store, name: str) -> list:
    """Return the exported table version and columns.

    Both are None if the export is missing, or if its metadata file is missing or truncated.
    """
    files = store.quotes.folder.files
    metadata_path = _export_metadata_path(store, name)
    if files.exists(metadata_path) and files.exists(
        f"{store.export_root}/{EXPORT_PATHS[name]}"
    ):
        with suppress(ValueError):
            return json.loads(files.read(metadata_path))
    return [None, None]
