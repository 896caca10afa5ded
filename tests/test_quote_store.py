"""Tests for the quote store across feed deliveries: incremental writes, schema evolution and compaction."""

import re
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from growthsieve.operators.indicators import with_bollinger_bands, with_indicators
from growthsieve.plans import quote_refresh
from growthsieve.plans.maintenance import maintain_quotes
from growthsieve.plans.price_series import quotes_by_code
from growthsieve.plans.table_exports import EXPORT_PATHS, export_table
from growthsieve.schemas import FEED_SCHEMA, QUOTE_FIELDS, column_names
from growthsieve.sources.tables import stream_table
from growthsieve.store import Store
from growthsieve.streaming.quotes import start_quote_refresh
from tests.builders import (
    make_arrow_table,
    read_csv_records,
    make_feed_row,
    get_file_fingerprints,
    make_quote,
    table,
)
from tests.compare import assert_rows, collect_sorted_rows


@pytest.fixture
def store(spark, tmp_path) -> Store:
    """Return a store where B is current as of May 14, A lags by one day, and C has no quotes after April."""
    dates_by_code = {
        "A": ["04-29", "05-12", "05-13"],
        "B": ["04-29", "04-30", "05-12", "05-13", "05-14"],
        "C": ["04-29"],
    }
    quotes = [
        make_quote(code, date.fromisoformat(f"2025-{day}"), 1.0)
        for code in dates_by_code
        for day in dates_by_code[code]
    ]
    return Store(
        spark, str(tmp_path / "the store"), quotes=table(spark, "daily_quotes", quotes)
    )


def make_feed_df(spark, *rows: dict):
    return table(spark, "quote_feed", rows).select(*column_names(FEED_SCHEMA))


def get_export_dir(store: Store) -> Path:
    return Path(store.export_root) / EXPORT_PATHS["quotes"]


def list_live_files(store: Store) -> list[Path]:
    return [
        file
        for path in store.quotes.folder.live_paths()
        for file in sorted(Path(path).rglob("*.parquet"))
    ]


def read_stored_keys(store: Store) -> list[tuple[str, str]]:
    rows = (
        row
        for file in list_live_files(store)
        for row in pq.ParquetFile(file).read().to_pylist()
    )
    return [(str(row["quote_date"]), row["code"]) for row in rows]


def assert_export_matches_sorted_table(store: Store) -> None:
    assert [
        (day, code) for code, day, *_ in read_csv_records(get_export_dir(store))[1]
    ] == sorted(read_stored_keys(store))


@pytest.fixture(params=["batch", "stream"])
def refresh(request, spark, tmp_path):
    """Return a function that applies one delivery (an Arrow table) via the batch job or one streaming run."""
    landing_dir = tmp_path / "quote_feed.parquet"
    landing_dir.mkdir()
    file_counter = count()

    def apply_delivery(store: Store, delivery: pa.Table) -> None:
        if request.param == "batch":
            feed_df = spark.createDataFrame(delivery)
            holidays_df = table(spark, "market_holidays")
            quote_refresh.refresh_from_feed(
                store, feed_df, holidays_df, date(2025, 6, 2)
            )
        else:
            file = landing_dir / f"{next(file_counter)}.parquet"
            pq.write_table(delivery, file)
            start_quote_refresh(
                store, stream_table(spark, str(tmp_path), "quote_feed")
            ).awaitTermination()
            # Archive the file, because all files in the landing directory must have matching column types.
            file.rename(tmp_path / file.name)

    return apply_delivery


def test_late_quotes_rewrite_only_affected_dates_in_table_and_export(
    spark, store, refresh
):
    quote_refresh.upsert_feed(
        store, table(spark, "quote_feed", [make_feed_row("B", "2025-05-15", 2)])
    )
    export_table(store, "quotes")
    table_files = set(list_live_files(store))
    export_fingerprints = get_file_fingerprints(get_export_dir(store))
    table_fingerprints = get_file_fingerprints(store.quotes.path, "*.parquet")

    late_rows = [
        make_feed_row("A", "2025-05-14", 3),
        make_feed_row("C", "2025-04-30", 4),
        make_feed_row("B", "2025-05-16", 5),
    ]
    refresh(store, make_arrow_table("quote_feed", late_rows))

    affected_dates = ["2025-04-30", "2025-05-14", "2025-05-16"]
    written_partitions = sorted(
        file.parent.name for file in set(list_live_files(store)) - table_files
    )
    assert written_partitions == [f"quote_period={day}" for day in affected_dates]
    assert [file.parent.name for file in table_files - set(list_live_files(store))] == [
        "quote_period=2025-05-14"
    ]
    assert (
        table_fingerprints.items()
        <= get_file_fingerprints(store.quotes.path, "*.parquet").items()
    )
    assert (
        sorted(
            name[:10]
            for name, _ in get_file_fingerprints(get_export_dir(store)).items()
            - export_fingerprints.items()
        )
        == affected_dates
    )
    assert len(read_stored_keys(store)) == 13 and read_stored_keys(store) == sorted(
        read_stored_keys(store)
    )
    assert_export_matches_sorted_table(store)


def test_schema_evolution_propagates_column_names_and_types_to_table_and_export(
    store, refresh
):
    def make_delivery(day: int, **extra_columns: pa.Array | list) -> pa.Table:
        rows = [
            make_feed_row("B", date_str, 2)
            for date_str in ("2025-05-14", f"2025-05-{day}", f"2025-05-{day}")
        ]
        base_table = make_arrow_table("quote_feed", rows).select(
            column_names(FEED_SCHEMA)
        )
        return pa.table(
            dict(zip(base_table.column_names, base_table.columns)) | extra_columns
        )

    export_table(store, "quotes")
    edge_case_columns = {
        "venue.name": ["old", "loses", 'a,"b"'],
        "position": [7, 8, None],
        "Date": [1, 2, 3],
    }
    refresh(
        store,
        make_delivery(
            15,
            lots=pa.array([1, 2, 3], pa.int32()),
            halt=pa.nulls(3, pa.int64()),
            **edge_case_columns,
        ),
    )
    refresh(
        store,
        make_delivery(
            16, lots=pa.array([1, 2, 2**40]), later=pa.array([0.5, 0.5, 1.5])
        ),
    )

    stored_df = store.quotes.read()
    added_columns = {
        name: dtype
        for name, dtype in stored_df.dtypes
        if name in store.quotes.gained_columns()
    }
    assert added_columns == {"venue.name": "string", "later": "double"} | dict.fromkeys(
        ("lots", "halt", "feed_position", "feed_Date"), "bigint"
    )
    latest_rows = (
        stored_df.filter("code = 'B' AND quote_date >= '2025-05-14'")
        .orderBy("quote_date")
        .collect()
    )
    expected = [
        [None] * 6,
        [3, None, 'a,"b"', None, 3, None],
        [2**40, None, None, None, None, 1.5],
    ]
    assert [[row[name] for name in added_columns] for row in latest_rows] == expected
    header, records = read_csv_records(get_export_dir(store))
    assert header[13:] == list(added_columns) and {
        len(record) for record in records
    } == {len(header)}
    assert [record[13:] for record in records[-3:]] == [
        [str(value or "") for value in row] for row in expected
    ]

    with pytest.raises(
        Exception, match="lots is stored as bigint, but has come as string"
    ):
        refresh(store, make_delivery(19, lots=pa.array(["a", "b", "c"])))
    assert store.quotes.read().count() == 11


def test_maintenance_recovers_from_failures_and_leaves_only_live_files(
    spark, store, stopped_before
):
    first_delivery = [
        make_feed_row("A", "2025-05-14", 2),
        make_feed_row("C", "2025-04-30", 3),
        make_feed_row(None, "2025-05-15", 9),
    ]
    second_delivery = [
        make_feed_row(code, "2025-05-14", 4, date(2025, 5, 16)) for code in ("A", "new")
    ]
    feed_df = make_feed_df(spark, *first_delivery, *second_delivery).withColumn(
        "lots", col("close_price") * 10
    )
    for folder in ("stock_data.csv", "quote_deliveries", "tables/quotes"):
        with stopped_before(folder):
            maintain_quotes(store, feed_df)
        assert store.quotes.read().count() == 9
    for _ in range(2):
        assert maintain_quotes(store, feed_df) == []
        added_df = store.quotes.read().filter("lots IS NOT NULL")
        assert (
            collect_sorted_rows(added_df, "code", "lots")
            == [("A", 20), ("C", 30), ("new", 40)]
            and len(read_stored_keys(store)) == 12
        )
    assert sorted(Path(store.quotes.path).rglob("*.parquet")) == list_live_files(store)
    assert [file.parent.name for file in list_live_files(store)] == [
        "quote_period=2025-04",
        "quote_period=2025-05",
    ]
    assert read_stored_keys(store) == sorted(read_stored_keys(store))
    assert collect_sorted_rows(
        store.quarantine("quote_deliveries").read(), "reason"
    ) == [("no_code",)]
    assert_export_matches_sorted_table(store)


def test_compaction_preserves_rows_and_exported_files(spark, store, stopped_before):
    quote_refresh.upsert_feed(
        store, make_feed_df(spark, make_feed_row("B", "2025-05-15", 2))
    )
    quote_refresh.apply_deliveries(
        store, make_feed_df(spark, make_feed_row("C", "2025-04-30", 3)), "late"
    )
    export_table(store, "quotes")
    rows = collect_sorted_rows(store.quotes.read(), *QUOTE_FIELDS)
    export_fingerprints = get_file_fingerprints(get_export_dir(store))
    with stopped_before("tables/quotes"):
        quote_refresh.compact_quotes(store)
    quote_refresh.compact_quotes(store, before=date(2025, 5, 31))
    assert sorted(store.quotes.partition_values()) == [
        "2025-04",
        *(f"2025-05-{day}" for day in (12, 13, 14, 15)),
    ]
    assert (
        collect_sorted_rows(store.quotes.read(), *QUOTE_FIELDS),
        get_file_fingerprints(get_export_dir(store)),
    ) == (rows, export_fingerprints)
    assert all(
        "2025-05-15" in file
        for file in store.quotes.read_since(date(2025, 5, 15)).inputFiles()
    )

    merged_df = quote_refresh.upsert_feed(
        store, make_feed_df(spark, make_feed_row("C", "2025-04-29", 7))
    )
    assert collect_sorted_rows(
        merged_df.filter("merge_action != 'kept'"), "code", "close_price"
    ) == [("C", 7)]
    assert {
        name[:7]
        for name, _ in get_file_fingerprints(get_export_dir(store)).items()
        - export_fingerprints.items()
    } == {"2025-04"}
    assert_export_matches_sorted_table(store)


def test_bucketed_copy_stays_in_sync_and_avoids_shuffle(spark, store, capsys):
    def sync_and_get_write_modes(**options) -> list[str]:
        assert_rows(
            quotes_by_code(store, **options), store.quotes.read().select(*QUOTE_FIELDS)
        )
        return [
            version.mode for version in store.table("quotes_by_code").folder.versions()
        ]

    assert (
        sync_and_get_write_modes(buckets=3) == sync_and_get_write_modes() == ["replace"]
    )
    snapshot_df = quotes_by_code(store)
    quote_refresh.apply_deliveries(
        store, make_feed_df(spark, make_feed_row("A", "2025-05-14", 2)), "late"
    )
    assert (
        sync_and_get_write_modes() == ["replace", "append"] and snapshot_df.count() == 9
    )

    for catalog_table in spark.catalog.listTables(pattern="growthsieve_*"):
        spark.sql(f"DROP TABLE {catalog_table.name}")
    indicators_df = with_bollinger_bands(with_indicators(quotes_by_code(store)))
    indicators_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and re.search(
        "SelectedBucketsCount: 3 out of 3", plan
    )
    assert collect_sorted_rows(
        indicators_df.filter("price_change_1d != 0"), "code", "price_change_1d"
    ) == [("A", 1.0)]

    quote_refresh.upsert_feed(
        store, make_feed_df(spark, make_feed_row("A", "2025-05-14", 5))
    )
    assert sync_and_get_write_modes() == ["replace", "append", "replace"]
