"""Tests that a feed too large for the shuffle partition count is split across more tasks with the same results."""

from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from growthsieve import execution
from growthsieve.operators.quotes import feed_quotes, filter_after_earlier_deliveries
from growthsieve.plans.quote_refresh import refresh_from_feed
from growthsieve.sources.tables import read_feed, stream_table
from growthsieve.store import Store
from tests import builders
from tests.compare import assert_rows
from tests.test_task_sizes import (
    CODES,
    CURRENT_ROWS,
    DAYS,
    MOST_ROWS,
    TASKS,
    assert_file_sizes_bounded,
)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch) -> DataFrame:
    """Return a feed with a hot key, a duplicate, nulls and an extra column, read from a file sized for twenty tasks."""
    superseded_rows = [
        builders.make_feed_row(CODES[0], str(DAYS[0]), -1.0, on=date(2025, 5, 14))
        for _ in range(500)
    ]
    current_rows = [
        builders.make_feed_row(code, str(day), close) | {"volume": None}
        for code, day, close in CURRENT_ROWS
    ]
    edge_case_rows = [
        builders.make_feed_row("new", "2025-05-13", 1.0) | {"feed_seq": None},
        builders.make_feed_row(None, "junk", 1.0),
    ]
    folder = builders.write_tables(
        tmp_path,
        quote_feed=[*current_rows, *superseded_rows, current_rows[0], *edge_case_rows],
    )
    monkeypatch.setattr(
        execution,
        "FILE_BYTES_PER_TASK",
        (tmp_path / "quote_feed.parquet").stat().st_size // TASKS,
    )
    return read_feed(spark, folder).withColumn("bid.size", col("feed_seq"))


def max_partition_size(df: DataFrame) -> int:
    return max(size for _, size in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize(
    "choose",
    [
        feed_quotes,
        lambda feed: filter_after_earlier_deliveries(
            feed_quotes(feed, per_delivery=True)
        ),
    ],
    ids=["overall", "per_delivery"],
)
def test_repartitioned_deduplication_matches_single_aggregation(
    feed, monkeypatch, choose
):
    repartitioned_df = choose(feed)
    assert max_partition_size(repartitioned_df) < MOST_ROWS
    monkeypatch.undo()
    assert_rows(repartitioned_df, choose(feed))


def test_large_feed_refreshes_small_store_with_bounded_file_sizes(
    spark, tmp_path, feed
):
    stored_rows = [(code, date(2025, 4, 1), 1.0) for code in CODES]
    quotes_df = builders.table(
        spark, "daily_quotes", [builders.make_quote(*row) for row in stored_rows]
    )
    store = Store(spark, str(tmp_path / "store"), quotes=quotes_df)
    added_df = refresh_from_feed(
        store, feed, builders.table(spark, "market_holidays"), date(2025, 6, 1)
    )
    assert_rows(
        added_df.select("code", "quote_date", "close_price", "volume"),
        [(*row, None) for row in CURRENT_ROWS],
    )
    assert_file_sizes_bounded(store.quotes.read(), stored_rows + CURRENT_ROWS)


def test_streaming_deduplication_does_not_require_size_estimate(spark, tmp_path):
    assert feed_quotes(
        stream_table(spark, builders.write_tables(tmp_path), "quote_feed")
    ).isStreaming
