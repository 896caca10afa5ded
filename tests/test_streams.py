"""Tests that streaming jobs match their batch results across micro-batch splits and restarts."""

import random
from collections.abc import Callable, Iterator
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from growthsieve.operators.quotes import get_current_quotes
from growthsieve.queries import changes_sql, streams_sql
from growthsieve.schemas import QUOTE_KEY, QUOTE_VALUES
from growthsieve.sinks.tables import PartitionedKeyedTable
from growthsieve.sources.tables import read_table, stream_table
from growthsieve.store import Store
from growthsieve.streaming import filings, quotes, reports, responses
from tests.builders import (
    make_arrow_table,
    make_feed_row,
    filing,
    folder,
    member,
    read_rows,
    table,
)
from tests.compare import assert_matches_sql, collect_sorted_rows


def land_files_incrementally(
    landing_dir: Path, table_name: str, batches: list[list[dict]]
) -> Iterator[int]:
    """Write one Parquet file per iteration, renaming it atomically so a stream never reads a partial file."""
    (landing_dir / f"{table_name}.parquet").mkdir()
    for batch_index, rows in enumerate(batches):
        pq.write_table(make_arrow_table(table_name, rows), landing_dir / "incoming")
        (landing_dir / "incoming").rename(
            landing_dir / f"{table_name}.parquet" / f"{batch_index}.parquet"
        )
        yield batch_index


def split_into_thirds(rows: list[dict], range_column: str | None) -> list[list[dict]]:
    """Split rows into three batches, by ascending ranges of ``range_column`` or randomly if it is None."""
    if range_column is None:
        shuffled = random.Random(0).sample(rows, len(rows))
        return [shuffled[i::3] for i in range(3)]
    values = sorted({row[range_column] for row in rows})
    return [
        [row for row in rows if values.index(row[range_column]) * 3 // len(values) == i]
        for i in range(3)
    ]


def read_stored_codes(file: Path) -> list[str]:
    return pq.ParquetFile(file).read()["code"].to_pylist()


@pytest.fixture
def run_in_thirds(spark, awkward_market, tmp_path, stopped_before) -> Callable:
    """Stream a table in three runs. The second fails once before each commit in ``crash_points``, then succeeds."""

    def run(
        start_query: Callable,
        store: Store,
        table_name: str,
        crash_points: list[str],
        range_column: str | None = None,
    ) -> None:
        for batch_index in land_files_incrementally(
            tmp_path,
            table_name,
            split_into_thirds(read_rows(awkward_market, table_name), range_column),
        ):
            stream_df = stream_table(spark, str(tmp_path), table_name)
            for crash_point in crash_points if batch_index == 1 else []:
                with stopped_before(crash_point):
                    start_query(store, stream_df).awaitTermination()
            start_query(store, stream_df).awaitTermination()

    return run


def test_quote_refresh(spark, awkward_market, tmp_path, run_in_thirds):
    initial_df = get_current_quotes(read_table(spark, awkward_market, "daily_quotes"))
    store = Store(spark, str(tmp_path / "store"), quotes=initial_df)
    run_in_thirds(
        quotes.start_quote_refresh,
        store,
        "quote_feed",
        ["quote_deliveries", "quote_marks"],
        "delivery_date",
    )
    appended_df = (
        store.quotes.read()
        .filter("delivery_date IS NOT NULL")
        .select(*QUOTE_KEY, "delivery_date", *QUOTE_VALUES)
    )
    assert_matches_sql(appended_df, streams_sql.STREAM_QUOTE_REFRESH, awkward_market)
    null_code_rows = [
        row for row in read_rows(awkward_market, "quote_feed") if row["code"] is None
    ]
    assert store.quarantine("quote_deliveries").read().filter(
        "reason = 'no_code'"
    ).count() == len(null_code_rows)


def test_latest_indicators(store, awkward_market, run_in_thirds):
    run_in_thirds(
        quotes.start_latest_indicators, store, "daily_quotes", ["latest_indicators"]
    )
    latest_df = quotes.latest_indicators_table(store).read().drop("recent")
    assert_matches_sql(latest_df, streams_sql.STREAM_LATEST_INDICATORS, awkward_market)


def test_latest_filings(store, awkward_market, run_in_thirds):
    run_in_thirds(
        filings.start_latest_filings,
        store,
        "fin_statements",
        ["seen_filings", "latest_filings"],
    )
    assert_matches_sql(
        filings.latest_filings_table(store).read(),
        streams_sql.STREAM_LATEST_FILINGS,
        awkward_market,
    )
    disclosure_numbers = collect_sorted_rows(
        store.table("seen_filings").read(), "disclosure_number"
    )
    assert len(disclosure_numbers) == len(set(disclosure_numbers))


def test_filings_batch_reads_only_affected_partitions_and_compacts_at_threshold(
    spark, store, tmp_path, monkeypatch
):
    monkeypatch.setattr(PartitionedKeyedTable, "COMPACT_AFTER", 2)
    history = [
        filing(code, year, eps=1) for code in "ABCDEFGH" for year in (2023, 2024)
    ]
    state_dir = Path(store.table_path("seen_filings"))
    for batch_index in land_files_incrementally(
        tmp_path,
        "fin_statements",
        [history, *([filing("A", 2024, eps=eps)] for eps in (2, 3))],
    ):
        # Restarting with a different bucket count must not reassign any key.
        stream_df = stream_table(spark, str(tmp_path), "fin_statements")
        filings.start_latest_filings(
            store, stream_df, buckets=4 + batch_index
        ).awaitTermination()
        if batch_index == 0:
            files = list(state_dir.rglob("*.parquet"))
            (target_file,) = [
                file
                for file in files
                if "slot=2024" in str(file) and "A" in read_stored_codes(file)
            ]
            assert len(files) >= 6
            # Corrupt the other partitions so that any attempt to read them fails.
            for file in set(files) - {target_file}:
                file.write_bytes(b"made up for the test")
    latest_rows = collect_sorted_rows(
        filings.latest_filings_table(store).read(), "code", "eps", "versions"
    )
    assert (
        latest_rows[:3] == [("A", 1.0, 1), ("A", 3.0, 3), ("B", 1.0, 1)]
        and len(latest_rows) == 16
    )
    live_paths = [
        Path(path) for path in store.table("seen_filings").folder.live_paths()
    ]
    assert [
        path.parent.name for path in live_paths if path.name == target_file.parent.name
    ] == ["version=3"]


def test_screen_alerts(store, awkward_market, run_in_thirds):
    crash_points = ["screen_alerts", "screened_filings"]
    run_in_thirds(
        filings.start_screen_alerts,
        store,
        "fin_statements",
        crash_points,
        "disclosed_date",
    )
    assert_matches_sql(
        filings.screen_alerts_table(store).read(),
        streams_sql.STREAM_SCREEN_ALERTS,
        awkward_market,
    )


@pytest.mark.parametrize(
    ("start", "source", "state"),
    [
        (filings.start_screen_alerts, "fin_statements", "screened_filings"),
        (quotes.start_latest_indicators, "daily_quotes", "latest_indicators"),
    ],
)
def test_single_code_batch_reads_only_its_bucket(
    spark, store, awkward_market, tmp_path, start, source, state
):
    history = read_rows(awkward_market, source)
    second_batch = []
    state_dir = Path(store.table_path(state))
    for batch_index in land_files_incrementally(
        tmp_path, source, [history, second_batch]
    ):
        start(
            store, stream_table(spark, str(tmp_path), source), buckets=3
        ).awaitTermination()
        if batch_index == 0:
            target_file, *other_files = sorted(state_dir.rglob("*.parquet"))
            code = read_stored_codes(target_file)[0]
            second_batch += [row for row in history if row["code"] == code]
            assert len(other_files) == 2
            # Corrupt the other buckets so that any attempt to read them fails.
            for file in other_files:
                file.write_bytes(b"made up for the test")
    (written_file,) = (state_dir / "version=2").rglob("*.parquet")
    assert written_file.parent.name == target_file.parent.name and set(
        read_stored_codes(written_file)
    ) == {code}


def test_response_health(store, awkward_market, run_in_thirds):
    run_in_thirds(
        responses.start_response_health, store, "api_responses", ["response_health"]
    )
    counts_df = responses.response_health_table(store).read()
    assert_matches_sql(counts_df, streams_sql.STREAM_RESPONSE_HEALTH, awkward_market)


def test_cohort_changes(spark, awkward_market, tmp_path, run_in_thirds):
    store = Store(
        spark,
        str(tmp_path / "store"),
        reports=read_table(spark, awkward_market, "report_rows"),
    )
    run_in_thirds(reports.start_cohort_changes, store, "report_folders", ["outbox"])
    assert_matches_sql(
        reports.cohort_changes_table(store).read(),
        streams_sql.STREAM_COHORT_CHANGES,
        awkward_market,
    )
    assert_matches_sql(store.outbox.read(), changes_sql.CHANGE_DIGESTS, awkward_market)


def test_late_folder_that_sorts_first_retracts_changes_and_notification(
    spark, tmp_path
):
    rows = [
        member("2025-05-01", "A"),
        member("2025-5-2", "B"),
        member("2025-05-02", "A"),
    ]
    store = Store(
        spark, str(tmp_path / "store"), reports=table(spark, "report_rows", rows)
    )
    batches = [[folder(name)] for name in ("2025-5-2", "2025-05-01", "2025-05-02")]
    results = []
    for _ in land_files_incrementally(tmp_path, "report_folders", batches):
        reports.start_cohort_changes(
            store, stream_table(spark, str(tmp_path), "report_folders")
        ).awaitTermination()
        results.append(
            (
                reports.cohort_changes_table(store).read().count(),
                collect_sorted_rows(store.outbox.read(), "snapshot_date"),
            )
        )
    assert results == [(0, []), (2, [(date(2025, 5, 2),)]), (0, [])]


def test_running_stream_tracks_high_water_mark_per_code(spark, store, tmp_path):
    first_delivery = date(2025, 5, 15)
    second_delivery = date(2025, 5, 16)
    initial_rows = [
        make_feed_row("A", "2025-05-15", 0, first_delivery),
        make_feed_row("A", "2025-5-15", 1, first_delivery),
    ]
    late_and_new_rows = [
        make_feed_row("A", "2025-05-15", 9, second_delivery),
        make_feed_row("B", "2025-05-01", 2, second_delivery),
    ]
    file_arrivals = land_files_incrementally(
        tmp_path,
        "quote_feed",
        [
            initial_rows,
            late_and_new_rows,
            late_and_new_rows,
            [make_feed_row(None, None, 9)],
        ],
    )
    next(file_arrivals)
    stream_df = stream_table(spark, str(tmp_path), "quote_feed", files_per_batch=1)
    query = quotes.start_quote_refresh(store, stream_df, every="100 milliseconds")
    try:
        query.processAllAvailable()
        for _ in file_arrivals:
            query.processAllAvailable()
    finally:
        query.stop()
    store.quotes.compact()
    assert collect_sorted_rows(
        store.quotes.read(), "code", "delivery_date", "close_price"
    ) == [("A", first_delivery, 1), ("B", second_delivery, 2)]


def test_quote_stream_has_schema_before_first_file_arrives(spark, tmp_path):
    (tmp_path / "quote_feed.parquet").mkdir()
    assert (
        stream_table(spark, str(tmp_path), "quote_feed").dtypes
        == table(spark, "quote_feed").dtypes
    )
