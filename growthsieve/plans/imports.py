"""Import CSV files into typed tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from growthsieve.execution import materialize, run_concurrently, repartition_for_write
from growthsieve.functions.parsing import readable_date
from growthsieve.operators.keyed import latest_per_key
from growthsieve.plans.table_exports import update_export
from growthsieve.sinks.quote_table import AS_FETCHED, partition_by_month
from growthsieve.sinks.tables import has_rows
from growthsieve.sources.csv_files import (
    COMPANY_CSV,
    QUOTE_CSV,
    REPORT_CSV,
    STORED_STATEMENT_CSV,
    CsvLayout,
    get_accepted_rows,
    read_uniform_csv,
    get_rejected_records,
    split_records,
)
from growthsieve.store import Store

RESTORABLE_TABLES = ("companies", "quotes", "statements")


def import_csv_files(
    store: Store, table_name: str, files: DataFrame, layout: CsvLayout
) -> DataFrame:
    """Load ``files`` into ``table_name`` and return the table. Rejects go to the quarantine table of the same name."""
    records = materialize(split_records(files, layout))
    return _write_table_and_rejects(
        store, table_name, get_accepted_rows(records, layout).drop("file_name"), records
    )


def import_report_archive(store: Store, files: DataFrame) -> DataFrame:
    """Load the files in date-named folders into the ``report_archive`` table, partitioned by date."""
    # An archived file has only an id and a folder, so use the folder as its file name.
    dated_files = files.filter(readable_date("folder_name").isNotNull()).withColumn(
        "file_name", col("folder_name")
    )
    records = materialize(split_records(dated_files, REPORT_CSV))
    df = get_accepted_rows(records, REPORT_CSV).select(
        "file_id",
        readable_date("file_name").alias("snapshot_date"),
        *REPORT_CSV.headers,
    )
    return _write_table_and_rejects(
        store,
        "report_archive",
        repartition_for_write(df, "snapshot_date", "code"),
        records,
        "snapshot_date",
    )


def restore_table(
    store: Store, table_name: str, path: str | list[str], splittable: bool = False
) -> None:
    """Overwrite the store's ``companies``, ``quotes`` or ``statements`` table from a CSV export of that table.

    Use this to migrate tables previously kept as CSV. ``splittable`` is passed to :func:`read_uniform_csv`.
    Empty input raises an error and leaves the table unchanged. To add to a table instead, see :mod:`.adoption`.
    """
    if table_name == "companies":
        table = store.companies
        df = read_uniform_csv(store.spark, path, COMPANY_CSV, splittable)
        df = latest_per_key(
            df.dropna(subset="code"), ["code"], "company_name", "sector", "market_code"
        )
    elif table_name == "quotes":
        table = store.quotes
        df = partition_by_month(
            read_uniform_csv(store.spark, path, QUOTE_CSV, splittable)
        )
    elif table_name == "statements":
        table = store.statements
        df = read_uniform_csv(store.spark, path, STORED_STATEMENT_CSV, splittable)
    else:
        raise ValueError(
            f"unknown table {table_name!r}; choose one of {', '.join(RESTORABLE_TABLES)}"
        )
    if not table.replace(df, label=AS_FETCHED, accept=has_rows):
        raise ValueError(f"{path} holds no rows")
    update_export(store, table_name)


def _write_table_and_rejects(
    store: Store,
    table_name: str,
    df: DataFrame,
    records: DataFrame,
    partition_by: str | None = None,
) -> DataFrame:
    table = store.table(table_name, df.schema, partition_by)
    run_concurrently(
        store.spark,
        lambda: table.replace(df),
        lambda: store.quarantine(table_name).replace(get_rejected_records(records)),
    )
    return table.read()
