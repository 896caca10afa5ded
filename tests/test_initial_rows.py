"""Tests that the first job to write a table computes its initial rows only once and unpersists them afterwards."""

from datetime import date

import pytest
from pyspark import Accumulator, StorageLevel
from pyspark.sql import DataFrame

from growthsieve.plans import quote_refresh
from growthsieve.plans.adoption import backfill_from_archive
from growthsieve.plans.maintenance import maintain_quotes
from growthsieve.store import Store
from tests.builders import make_feed_row, filing, make_quote, response, table
from tests.compare import assert_rows
from tests.test_large_archives import make_archive_row

APRIL_30 = date(2025, 4, 30)
MAY_13 = date(2025, 5, 13)
MAY_14 = date(2025, 5, 14)
# (code, quote_date, close_price) rows, including a null in each column and a duplicate row.
STORED_ROWS = [
    ("A", APRIL_30, 1.0),
    ("A", MAY_13, None),
    (None, MAY_13, 2.0),
    ("B", None, 3.0),
    *[("", MAY_13, 4.0)] * 2,
]


def with_row_counter(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a DataFrame with the same rows and an accumulator that counts them each time they are computed."""
    row_counter = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), row_counter


def stored_quotes(spark, rows: list[tuple] = STORED_ROWS) -> DataFrame:
    return table(spark, "daily_quotes", [make_quote(*row) for row in rows])


def assert_closes(store: Store, expected: list[tuple]) -> None:
    assert_rows(
        store.quotes.read().select("code", "quote_date", "close_price"), expected
    )


@pytest.mark.parametrize("stored", [STORED_ROWS, []], ids=["odd", "empty"])
def test_maintenance_computes_initial_quotes_once(spark, tmp_path, stored):
    quotes_df, row_counter = with_row_counter(stored_quotes(spark, stored))
    store = Store(spark, str(tmp_path), quotes=quotes_df)
    maintain_quotes(
        store, table(spark, "quote_feed", [make_feed_row("A", str(MAY_14), 5.0)])
    )
    assert_closes(store, [*stored, ("A", MAY_14, 5.0)])
    assert (
        row_counter.value == len(stored) and quotes_df.storageLevel == StorageLevel.NONE
    )


@pytest.mark.parametrize(
    "stored, numbers", [(STORED_ROWS, [7, 7, None]), ([], [])], ids=["odd", "empty"]
)
def test_backfill_computes_initial_quotes_and_statements_once(
    spark, tmp_path, stored, numbers
):
    quotes_df, quote_counter = with_row_counter(stored_quotes(spark, stored))
    filings = [filing("A", 2024, disclosure_number=number) for number in numbers]
    statements_df, statement_counter = with_row_counter(
        table(spark, "fin_statements", filings)
    )
    store = Store(spark, str(tmp_path), quotes=quotes_df, statements=statements_df)
    # Synthetic archive with one invalid record in each file.
    files = [
        make_archive_row(
            1,
            "quotes",
            "Code,Date,Close",
            f"A,{APRIL_30},9",
            f"A,{MAY_14},9",
            f"A,{MAY_14},5",
            f",{MAY_13},9",
        ),
        make_archive_row(
            2,
            "statements",
            "DisclosureNumber,LocalCode,DisclosedDate",
            *(f"{n},A,{MAY_13}" for n in (7, 8, "")),
        ),
    ]

    outcomes_df = backfill_from_archive(store, table(spark, "csv_files", files))
    num_existing = 1 if stored else 0
    assert_rows(
        outcomes_df,
        [
            (1, "quotes", 1, num_existing, 1, 2 - num_existing),
            (2, "statements", 1, num_existing, 0, 2 - num_existing),
        ],
    )
    assert_closes(store, [*(stored or [("A", APRIL_30, 9.0)]), ("A", MAY_14, 5.0)])
    assert_rows(
        store.statements.read().select("disclosure_number"),
        [(n,) for n in [*(numbers or [7]), 8]],
    )
    assert (quote_counter.value, statement_counter.value) == (len(stored), len(numbers))
    assert quotes_df.storageLevel == statements_df.storageLevel == StorageLevel.NONE


@pytest.mark.parametrize("stored", [STORED_ROWS, []], ids=["odd", "empty"])
def test_refresh_from_responses_computes_stale_initial_quotes_once(
    spark, tmp_path, stored
):
    quotes_df, row_counter = with_row_counter(stored_quotes(spark, stored))
    store = Store(spark, str(tmp_path), quotes=quotes_df)
    holidays_df = table(spark, "market_holidays")
    records = [
        {"Code": code, "Date": str(MAY_14), "Close": 5}
        for code in ("A", "A", "other", "", None)
    ]
    responses_df = table(
        spark, "api_responses", [response("daily_quotes", "A", records)]
    )
    quote_refresh.refresh_from_responses(
        store, responses_df, holidays_df, date(2025, 5, 15)
    )
    assert_closes(
        store, stored and [*stored, ("A", MAY_14, 5.0), ("other", MAY_14, 5.0)]
    )
    # The extra scan is the freshness check, whose filter cannot be pushed down below the row counter.
    assert (
        row_counter.value == 2 * len(stored)
        and quotes_df.storageLevel == StorageLevel.NONE
    )


def test_interrupted_merge_unpersists_cache_and_leaves_table_readable(
    spark, tmp_path, stopped_before
):
    store = Store(spark, str(tmp_path), quotes=stored_quotes(spark))
    with stopped_before("tables/quotes"):
        quote_refresh.ensure_initial_quote_merge(store, table(spark, "quote_feed"))
    assert store.quotes.initial.storageLevel == StorageLevel.NONE
    assert_closes(store, STORED_ROWS)


def test_dataframe_cached_by_caller_stays_cached(spark, tmp_path):
    quotes_df = stored_quotes(spark).persist(StorageLevel.MEMORY_ONLY)
    quote_refresh.ensure_initial_quote_merge(
        Store(spark, str(tmp_path), quotes=quotes_df), table(spark, "quote_feed")
    )
    assert quotes_df.storageLevel == StorageLevel.MEMORY_ONLY
    quotes_df.unpersist()
