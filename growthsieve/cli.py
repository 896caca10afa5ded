"""Command-line interface: ``python -m growthsieve <command>``.

The master and other Spark settings come from ``spark-submit`` or ``spark-defaults.conf`` as usual.
"""

import argparse
import inspect
import sys
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from growthsieve.operators.quotes import get_current_quotes
from growthsieve.operators.reports import build_shortlist
from growthsieve.plans.adoption import FILE_KINDS, backfill_from_archive
from growthsieve.plans.change_check import ChangeCheck, check_changes
from growthsieve.plans.collection import ALL, COLLECTION_MODES, Feeds, collect
from growthsieve.plans.daily import collect_and_screen, run_daily, screen_store
from growthsieve.plans.imports import RESTORABLE_TABLES, restore_table
from growthsieve.plans.maintenance import (
    remove_superseded_folders,
    list_export_files,
    maintain_quotes,
)
from growthsieve.plans.price_series import compute_indicators_from_store
from growthsieve.plans.quote_refresh import compact_quotes
from growthsieve.plans.table_exports import EXPORT_PATHS, export_table
from growthsieve.queries import (
    changes,
    fundamentals,
    ingest,
    learning,
    prices,
    quality,
    screening,
    streams,
    upkeep,
)
from growthsieve.schemas import COMPANY_FIELDS
from growthsieve.session import build_session
from growthsieve.sources.csv_files import read_files
from growthsieve.sources.tables import read_validated_table, read_feed
from growthsieve.store import Store


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of the ``queries`` package, keyed by name."""
    return {
        name: function
        for module in (
            ingest,
            upkeep,
            fundamentals,
            screening,
            changes,
            prices,
            quality,
            streams,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    return options.command(SparkSession.getActiveSession() or build_session(), options)


def _collect(spark: SparkSession, options: argparse.Namespace) -> int:
    """Load landed responses, or a quote feed, into the store."""
    collect(
        _store(spark, options), _read_feeds(spark, options), options.mode, options.date
    )
    return 0


def _restore(spark: SparkSession, options: argparse.Namespace) -> int:
    """Overwrite a store table from its CSV export."""
    restore_table(
        _store(spark, options), options.table, options.csv, options.splittable
    )
    return 0


def _adopt(spark: SparkSession, options: argparse.Namespace) -> int:
    """Backfill missing history into the store from a folder of CSV files. Later paths take precedence."""
    files_df = read_files(spark, options.archive).withColumn(
        "file_kind", lit(options.kind)
    )
    backfill_from_archive(_store(spark, options), files_df).drop("file_id").groupBy(
        "file_kind"
    ).sum().show()
    return 0


def _maintain(spark: SparkSession, options: argparse.Namespace) -> int:
    """Apply each quote feed delivery in turn and compact; print the superseded folders of earlier runs."""
    return _print_lines(
        maintain_quotes(
            _store(spark, options), read_feed(spark, options.tables), options.before
        )
    )


def _compact(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compact daily quote partitions into monthly ones; print the superseded folders of earlier runs."""
    store = _store(spark, options)
    compact_quotes(store, options.before)
    return _print_lines(remove_superseded_folders(store))


def _export(spark: SparkSession, options: argparse.Namespace) -> int:
    """Refresh the CSV exports of the company master, quotes and statements."""
    store = _store(spark, options)
    for table_name in EXPORT_PATHS:
        export_table(store, table_name)
    return 0


def _files(spark: SparkSession, options: argparse.Namespace) -> int:
    """Print each CSV output's live files in reading order, then its superseded ones."""
    files_df = list_export_files(_store(spark, options)).orderBy(
        "output", "state", "position", "path"
    )
    return _print_lines(
        map("\t".join, files_df.select("output", "state", "path").toLocalIterator())
    )


def _indicators(spark: SparkSession, options: argparse.Namespace) -> int:
    """Rebuild the table of technical indicators from the stored quotes."""
    store = _store(spark, options)
    store.table("indicators").replace(compute_indicators_from_store(store))
    return 0


def _screen(spark: SparkSession, options: argparse.Namespace) -> int:
    """Screen the store, publish the dated report and show the shortlist."""
    store = _store(spark, options)
    cohort = screen_store(store, options.date, as_of=options.as_of).cohort
    return _show_shortlist(
        build_shortlist(cohort, store.companies.read(), options.top), options
    )


def _collect_and_screen(spark: SparkSession, options: argparse.Namespace) -> int:
    """Collect, then screen."""
    store = _store(spark, options)
    feeds = _read_feeds(spark, options)
    return _show_shortlist(
        collect_and_screen(store, feeds, options.date, options.mode, options.top),
        options,
    )


def _check_changes(spark: SparkSession, options: argparse.Namespace) -> int:
    """Compare a day's report with the previous one and queue a notification; fail if either report is missing."""
    return _show_check_result(
        check_changes(_store(spark, options), options.date, options.previous)
    )


def _daily(spark: SparkSession, options: argparse.Namespace) -> int:
    """Collect, screen and check for changes."""
    store = _store(spark, options)
    feeds = _read_feeds(spark, options)
    return _show_check_result(
        run_daily(store, feeds, options.date, options.mode, previous=options.previous)
    )


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    """Run a named query, and show its first rows or write all of them as Parquet."""
    result_df = discover_queries()[options.name](spark, options.tables)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=False)
    return 0


def _store(spark: SparkSession, options: argparse.Namespace) -> Store:
    if options.base is None:
        return Store(spark, options.store)
    return Store(
        spark,
        options.store,
        companies=read_validated_table(spark, options.base, "companies"),
        quotes=get_current_quotes(
            read_validated_table(spark, options.base, "daily_quotes")
        ),
        statements=read_validated_table(spark, options.base, "fin_statements"),
        runs=read_validated_table(spark, options.base, "report_folders"),
        reports=read_validated_table(spark, options.base, "report_rows"),
    )


def _read_feeds(spark: SparkSession, options: argparse.Namespace) -> Feeds:
    return Feeds.read(spark, options.tables, options.mode, options.from_feed)


def _print_lines(lines: Iterable[str]) -> int:
    for line in lines:
        print(line)
    return 0


def _show_shortlist(shortlist_df: DataFrame, options: argparse.Namespace) -> int:
    shortlist_df.orderBy("list_position").select("list_position", *COMPANY_FIELDS).show(
        options.top
    )
    return 0


def _show_check_result(result: ChangeCheck) -> int:
    if result.failure:
        print(result.failure, file=sys.stderr)
        return 1
    result.changes.groupBy("change_type").count().show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    arg_specs = {
        "--store": {"required": True, "help": "root folder of the store"},
        "--base": {
            "help": "folder of existing tables that the store starts from; give it on every run"
        },
        "--date": {
            "type": date.fromisoformat,
            "default": date.today(),
            "help": "run date (default: today)",
        },
        "--as-of": {
            "type": date.fromisoformat,
            "help": "ignore filings disclosed after this date",
        },
        "--tables": {"required": True, "help": "folder of input tables"},
        "--mode": {
            "choices": COLLECTION_MODES,
            "default": ALL,
            "help": "what to collect (default: all)",
        },
        "--from-feed": {
            "action": "store_true",
            "help": "take new days from quote_feed, not from responses",
        },
        "--top": {
            "type": int,
            "default": 50,
            "help": "length of the shortlist (default: 50)",
        },
        "--previous": {
            "choices": ("calendar", "available"),
            "default": "calendar",
            "help": "compare with the calendar day before (default), or with the latest earlier run",
        },
        "--splittable": {
            "action": "store_true",
            "help": "no cell holds a line break, so files may be split",
        },
        "--before": {
            "type": date.fromisoformat,
            "help": "compact only the months that ended before this date",
        },
        "--output": {"help": "a new folder for the result"},
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "table": {"choices": RESTORABLE_TABLES},
        "kind": {"choices": sorted(FILE_KINDS)},
        "archive": {
            "help": "folder of plain or gzip CSV files, each with its own header"
        },
        "csv": {
            "nargs": "+",
            "help": "CSV files, or folders of them, with the same header",
        },
    }
    store_args = ["--store", "--base"]
    feed_args = ["--tables", "--mode", "--from-feed"]
    commands = {
        "collect": (_collect, [*store_args, "--date", *feed_args]),
        "restore": (_restore, [*store_args, "--splittable", "table", "csv"]),
        "adopt": (_adopt, [*store_args, "kind", "archive"]),
        "maintain": (_maintain, [*store_args, "--tables", "--before"]),
        "compact": (_compact, [*store_args, "--before"]),
        "export": (_export, store_args),
        "files": (_files, store_args),
        "indicators": (_indicators, store_args),
        "screen": (_screen, [*store_args, "--date", "--as-of", "--top"]),
        "collect-and-screen": (
            _collect_and_screen,
            [*store_args, "--date", *feed_args, "--top"],
        ),
        "check-changes": (_check_changes, [*store_args, "--date", "--previous"]),
        "daily": (_daily, [*store_args, "--date", *feed_args, "--previous"]),
        "query": (_query, ["name", "--tables", "--output"]),
    }
    parser = argparse.ArgumentParser(
        prog="growthsieve", description="Growth screening of listed companies."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in commands.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **arg_specs[arg_name])
    return parser
