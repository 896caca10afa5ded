"""Tests that a quote table too large for the shuffle partition count uses more tasks without changing results."""

import math
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from growthsieve import execution
from growthsieve.operators.audits import audit_quote_quality
from growthsieve.operators.indicators import get_closing_prices
from growthsieve.operators.quotes import get_current_quotes
from growthsieve.plans import quote_refresh
from growthsieve.plans.adoption import backfill_from_archive
from growthsieve.plans.derived_tables import build_indicator_table
from growthsieve.plans.price_series import quotes_by_code
from growthsieve.plans.table_exports import EXPORT_PATHS, export_table
from growthsieve.sinks import csv_export
from growthsieve.sources.tables import read_table
from growthsieve.store import Store
from tests import builders
from tests.compare import assert_rows

CODES = [f"{number:04}" for number in range(1000)]
DAYS = [date(2025, 4, 30), date(2025, 5, 13)]
CURRENT_ROWS = [(code, day, float(day.day)) for code in CODES for day in DAYS]
# The session's eight shuffle partitions would hold 250 quotes each, exceeding MOST_ROWS.
TASKS, MOST_ROWS = 20, 175


@pytest.fixture
def daily_quotes(spark, tmp_path, monkeypatch) -> DataFrame:
    """Return quotes with superseded and duplicate rows, with bytes per task set to yield twenty tasks."""
    superseded_rows = [
        builders.make_quote(CODES[0], day, -1.0) for day in DAYS for _ in range(50)
    ]
    current_rows = [builders.make_quote(*row, volume=None) for row in CURRENT_ROWS]
    input_dir = tmp_path / "100% of the quotes"
    input_dir.mkdir()
    builders.write_tables(
        input_dir, daily_quotes=[*current_rows, *superseded_rows, current_rows[0]]
    )
    file_size = (input_dir / "daily_quotes.parquet").stat().st_size
    monkeypatch.setattr(
        execution, "FILE_BYTES_PER_TASK", math.ceil(file_size / TASKS), raising=False
    )
    return read_table(spark, str(input_dir), "daily_quotes")


@pytest.fixture
def store(spark, tmp_path, daily_quotes) -> Store:
    return Store(
        spark, str(tmp_path / "store"), quotes=get_current_quotes(daily_quotes)
    )


def assert_file_sizes_bounded(quotes_df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the rows match and every file, and hence every write task, has fewer than ``MOST_ROWS`` rows."""
    assert_rows(quotes_df.select("code", "quote_date", "close_price"), expected)
    assert (
        max(pq.read_metadata(file).num_rows for file in quotes_df.inputFiles())
        < MOST_ROWS
    )


def test_quote_deduplication_keeps_whole_rows_and_bounds_partition_size(daily_quotes):
    quotes_df = get_current_quotes(daily_quotes)
    assert_rows(
        quotes_df.select("code", "quote_date", "close_price", "volume"),
        [(*row, None) for row in CURRENT_ROWS],
    )
    assert (
        max(
            row_count
            for _, row_count in quotes_df.groupBy(spark_partition_id())
            .count()
            .collect()
        )
        < MOST_ROWS
    )


def test_quotes_by_code_scales_bucket_count_with_table_size(store):
    assert_file_sizes_bounded(quotes_by_code(store), CURRENT_ROWS)


def test_initial_merge_bounds_file_size(spark, store):
    quote_refresh.ensure_initial_quote_merge(store, builders.table(spark, "quote_feed"))
    assert_file_sizes_bounded(store.quotes.read(), CURRENT_ROWS)


def test_refresh_from_responses_bounds_file_size(spark, store):
    response_row = builders.response(
        "daily_quotes", "0007", [{"Code": "0007", "Date": "2025-05-14", "Close": 2.0}]
    )
    responses_df = builders.table(spark, "api_responses", [response_row])
    holidays_df = builders.table(spark, "market_holidays")
    quote_refresh.refresh_from_responses(
        store, responses_df, holidays_df, date(2025, 5, 15)
    )
    assert_file_sizes_bounded(
        store.quotes.read(), [*CURRENT_ROWS, ("0007", date(2025, 5, 14), 2.0)]
    )


def test_archive_backfill_bounds_file_size(spark, store):
    content = b"Date,Code,Close\n2025-04-30,0007,9\n2025-04-01,0007,2\n"
    file_row = {
        "file_id": 1,
        "file_name": "a.csv",
        "file_kind": "quotes",
        "file_bytes": content,
    }
    assert_rows(
        backfill_from_archive(store, builders.table(spark, "csv_files", [file_row])),
        [(1, "quotes", 0, 1, 0, 1)],
    )
    assert_file_sizes_bounded(
        store.quotes.read(), [*CURRENT_ROWS, ("0007", date(2025, 4, 1), 2.0)]
    )


def read_exported_keys(store: Store) -> list[tuple[str, str]]:
    return [
        (day, code)
        for code, day, *_ in builders.read_csv_records(
            Path(store.export_root) / EXPORT_PATHS["quotes"]
        )[1]
    ]


def test_export_sorts_rows_and_bounds_file_size(store):
    export_table(store, "quotes")
    assert read_exported_keys(store) == [
        (str(day), code) for day in DAYS for code in CODES
    ]
    assert (
        max(
            file.read_text().count("\n")
            for file in Path(store.export_root).rglob("20*.csv")
        )
        < MOST_ROWS
    )


def test_audit_repartitions_before_aggregating_versions(spark, daily_quotes, capsys):
    audit_df = audit_quote_quality(
        daily_quotes, builders.table(spark, "market_holidays")
    )
    audit_df.explain()
    _, repartition_match, upstream_plan = capsys.readouterr().out.partition(
        f", {TASKS}), REPARTITION_BY_NUM"
    )
    assert (
        repartition_match and "Aggregate" not in upstream_plan.partition("FileScan")[0]
    )
    assert_rows(
        audit_df,
        [
            (CODES[0], 103, 2, 1, 100, 0, 0, 0),
            *((code, 2, 2, 0, 0, 0, 0, 0) for code in CODES[1:]),
        ],
    )


def test_indicator_build_bounds_partition_size(store, daily_quotes):
    indicators_df = build_indicator_table(store, daily_quotes)
    assert_file_sizes_bounded(indicators_df, CURRENT_ROWS)
    assert_rows(
        indicators_df.select("code", "price_change_1d").dropna(),
        [(code, 13 / 30 - 1) for code in CODES],
    )
    assert get_closing_prices(daily_quotes).rdd.getNumPartitions() == TASKS


def test_refresh_from_feed_bounds_file_size_and_keeps_table_sorted(spark, store):
    feed_df = builders.table(
        spark, "quote_feed", [builders.make_feed_row("0007", "2025-05-14", 2.0)]
    )
    quote_refresh.refresh_from_feed(
        store, feed_df, builders.table(spark, "market_holidays"), date(2025, 6, 1)
    )
    assert_file_sizes_bounded(
        store.quotes.read(), [*CURRENT_ROWS, ("0007", date(2025, 5, 14), 2.0)]
    )
    files = [
        file
        for path in store.quotes.folder.live_paths()
        for file in sorted(Path(path).rglob("*.parquet"))
    ]
    keys = [
        (row["quote_date"], row["code"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert keys == sorted(keys)


def test_export_of_merged_table_sorts_only_dates_with_late_data(
    spark, store, monkeypatch
):
    sorted_row_counts = []

    def spy_in_order(df: DataFrame, *keys: str) -> DataFrame:
        sorted_row_counts.append(df.count())
        return execution.in_order(df, *keys)

    monkeypatch.setattr(csv_export, "in_order", spy_in_order)
    existing_keys = [(str(day), code) for day in DAYS for code in CODES]
    new_keys = [(day, "0500A") for day in ("2025-04-30", "2025-05-13", "2025-05-14")]
    feed_df = builders.table(
        spark,
        "quote_feed",
        [builders.make_feed_row(code, day, 2.0) for day, code in new_keys],
    )
    quote_refresh.ensure_initial_quote_merge(store, feed_df)
    export_table(store, "quotes")
    assert read_exported_keys(store) == existing_keys
    quote_refresh.apply_deliveries(store, feed_df, "late")
    assert read_exported_keys(store) == sorted(existing_keys + new_keys)
    assert sorted_row_counts == [0, len(CODES) + 1]
