"""Tests for collection and quote refresh on a persistent store. The failed and truncated responses are synthetic."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from growthsieve.operators.quotes import get_current_quotes
from growthsieve.plans import collection, quote_refresh
from growthsieve.plans.collection import Feeds, collect
from growthsieve.plans.daily import screen_store
from growthsieve.plans.derived_tables import build_indicator_table, write_downcast_table
from growthsieve.plans.imports import restore_table
from growthsieve.plans.quarantine import audit_responses
from growthsieve.plans.table_exports import EXPORT_PATHS, read_exported_quotes
from growthsieve.queries import ingest
from growthsieve.schemas import COMPANY_FIELDS, QUOTE_FIELDS, STATEMENT_FIELDS
from growthsieve.store import Store
from tests.builders import (
    to_api_record,
    make_collection_responses,
    read_csv_records,
    make_feed_row,
    filing,
    make_price_series,
    make_quote,
    response,
    table,
    write_tables,
)
from tests.compare import assert_rows, collect_sorted_rows

RUN_DATE = date(2025, 5, 20)


def make_responses_df(spark, *responses: dict):
    return table(spark, "api_responses", responses)


def make_listing_response(*codes: str | None) -> dict:
    return response(
        "info",
        None,
        [{"Code": code, "CompanyName": f' "{code}",\n社'} for code in codes],
    )


def make_quotes_response(code: str, *days: str, close: float = 1.0) -> dict:
    return response(
        "daily_quotes",
        code,
        [{"Code": code, "Date": day, "Close": close} for day in days],
    )


def collect_close_prices(df) -> list[tuple]:
    return sorted(
        (code, str(day), close)
        for code, day, close in collect_sorted_rows(
            df, "code", "quote_date", "close_price"
        )
    )


@pytest.fixture
def no_holidays(spark):
    return table(spark, "market_holidays")


@pytest.fixture
def quote_store(spark, tmp_path):
    """Return a store with quotes for code A on April 30 and May 14 (corrected), and for code B on May 12."""
    quotes = [
        make_quote("A", date(2025, 4, 30), 1),
        make_quote("A", date(2025, 5, 14), 0),
        make_quote("A", date(2025, 5, 14), 2),
        make_quote("B", date(2025, 5, 12), 3),
    ]
    current_quotes_df = get_current_quotes(table(spark, "daily_quotes", quotes))
    return Store(spark, str(tmp_path / "store"), quotes=current_quotes_df)


def test_invalid_arguments_are_rejected_before_any_write(spark, store):
    with pytest.raises(ValueError, match="unknown mode"):
        collect(
            store,
            Feeds(make_responses_df(spark, make_listing_response("A"))),
            "everything",
        )
    with pytest.raises(ValueError, match="needs a run date"):
        collect(
            store,
            Feeds(make_responses_df(spark, make_listing_response("A"))),
            collection.INCREMENTAL_STOCK,
        )
    with pytest.raises(ValueError, match="needs responses"):
        collect(store, Feeds(), collection.BULK_FINANCE)
    assert not Path(store.root).exists()


def test_company_refresh_overwrites_and_exports_master_and_quarantines_rejects(
    spark, store
):
    store.companies.replace(table(spark, "companies", [{"code": "delisted"}]))
    truncated_response = response("info", None, '{"info":[{"Code":"X"')
    collection.refresh_companies(
        store,
        make_responses_df(
            spark, make_listing_response("007", "", None), truncated_response
        ),
    )
    assert collect_sorted_rows(store.companies.read(), "code") == [("007",)]
    assert read_csv_records(f"{store.export_root}/listed_companies.csv") == (
        ["Code", "CompanyName", "Sector17CodeName", "MarketCode", "ExtraFields"],
        [["007", ' "007",\n社', "", "", ""]],
    )
    assert collect_sorted_rows(
        store.quarantine("info_responses").read(), "body", "reason"
    ) == [(truncated_response["body"], "malformed")]
    assert store.quarantine("company_records").read().count() == 2


def test_interrupted_collection_completes_on_rerun_and_empty_feeds_are_noop(
    spark, store, stopped_before
):
    statements_response = response(
        "statements", "A", [to_api_record(filing("A", 2024, disclosure_number=7))]
    )
    feeds = Feeds(
        make_responses_df(
            spark,
            make_listing_response("A"),
            make_quotes_response("A", "2025-05-14", "junk"),
            statements_response,
        )
    )
    with stopped_before("tables/statements"):
        collect(store, feeds)
    collect(store, feeds)
    expected = [("A", 2, date(2025, 5, 14), date(2025, 5, 14), 1, 7)]
    assert_rows(
        collection.summarize_store_by_company(store).drop("company_name"), expected
    )
    assert read_exported_quotes(store).count() == 2

    collect(
        store,
        Feeds(
            make_responses_df(
                spark,
                make_listing_response(),
                make_quotes_response("A", "2025-05-15"),
                response("statements", "A", []),
            )
        ),
    )
    assert_rows(
        collection.summarize_store_by_company(store).drop("company_name"), expected
    )


def test_load_statements_loads_company_master_only_when_missing(spark, store):
    responses = [
        response("statements", code, [to_api_record(filing(code, 2024))])
        for code in "AB"
    ]
    for listed_code in "AB":
        loaded_df = collection.load_statements(
            store,
            make_responses_df(spark, make_listing_response(listed_code), *responses),
        )
        assert collect_sorted_rows(loaded_df, "code") == [("A",)]


def test_merge_statements_is_idempotent(spark, store):
    old_filing, changed_filing, new_filing = (
        filing("A", year, eps=1) for year in (2019, 2023, 2024)
    )
    store.statements.replace(
        table(spark, "fin_statements", [old_filing, old_filing, changed_filing])
    )
    records = [
        to_api_record(row)
        for row in (
            changed_filing | {"eps": None},
            new_filing,
            new_filing | {"disclosure_number": "?"},
        )
    ]
    responses_df = make_responses_df(
        spark, make_listing_response("A"), response("statements", "A", records)
    )
    for is_new in (True, False):
        merged_rows = collect_sorted_rows(
            collection.merge_statements(store, responses_df),
            "period_end",
            "eps",
            "is_new",
        )
        assert [row[1:] for row in merged_rows] == [
            ("1", False),
            (None, False),
            ("1", is_new),
        ]
    assert store.quarantine("statement_records").read().count() == 1


def test_quarantined_responses_retain_raw_body(spark, store):
    responses = [
        response("info", None, " <html>\n", 503),
        make_listing_response("A"),
        response("info", None, "{}"),
    ]
    audit_df = audit_responses(store, make_responses_df(spark, *responses))
    assert collect_sorted_rows(audit_df, "reason", "recovered") == [
        ("empty", False),
        ("failed", True),
    ]
    assert collect_sorted_rows(store.quarantine("responses").read(), "body") == [
        (" <html>\n",),
        ("{}",),
    ]


def test_refresh_skips_write_when_table_is_up_to_date(spark, quote_store, no_holidays):
    feed_df = table(
        spark,
        "quote_feed",
        [make_feed_row("B", "2025-05-13", 4), make_feed_row("C", "2025-05-13", 5)],
    )
    assert quote_refresh.refresh_from_feed(
        quote_store, feed_df, no_holidays, date(2025, 5, 14)
    ).isEmpty()
    assert not Path(quote_store.root).exists()
    added_df = quote_refresh.refresh_from_feed(
        quote_store,
        feed_df,
        no_holidays,
        date(2025, 5, 14),
        include_new_codes=True,
        skip_if_current=False,
    )
    assert collect_close_prices(added_df) == [
        ("B", "2025-05-13", 4),
        ("C", "2025-05-13", 5),
    ]


def test_refresh_recovers_from_interruption_and_is_idempotent(
    spark, quote_store, no_holidays, stopped_before
):
    valid_rows = [
        ("A", "2025-05-14", 9),
        ("A", "2025-05-15", 9),
        ("A", "2025-5-15", 4),
        ("B", "2025-05-14", 5),
    ]
    excluded_rows = [
        ("C", "2025-05-15", 9),
        (None, "2025-05-15", 9),
        ("A", "2025/05/16", 9),
    ]
    feed_df = table(
        spark, "quote_feed", [make_feed_row(*row) for row in valid_rows + excluded_rows]
    )
    existing_quotes = [
        ("A", "2025-04-30", 1),
        ("A", "2025-05-14", 2),
        ("B", "2025-05-12", 3),
    ]
    new_quotes = [("A", "2025-05-15", 4), ("B", "2025-05-14", 5)]

    with stopped_before("tables/quotes"):
        quote_refresh.refresh_from_feed(quote_store, feed_df, no_holidays, RUN_DATE)
    assert collect_close_prices(quote_store.quotes.read()) == existing_quotes
    for expected_added in (new_quotes, []):
        assert (
            collect_close_prices(
                quote_refresh.refresh_from_feed(
                    quote_store, feed_df, no_holidays, RUN_DATE
                )
            )
            == expected_added
        )
        assert collect_close_prices(quote_store.quotes.read()) == sorted(
            existing_quotes + new_quotes
        )
    assert collect_sorted_rows(
        quote_store.quarantine("quote_feed").read(), "reason"
    ) == [("no_code",), ("unreadable_date",)]

    files = sorted(Path(quote_store.quotes.folder.current().path).glob("*/*.parquet"))
    keys_on_disk = [
        (row["quote_date"], row["code"])
        for file in files
        for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(keys_on_disk) == 5 and keys_on_disk == sorted(keys_on_disk)


def test_subsequent_upserts_rewrite_only_affected_partitions(spark, quote_store):
    first_upsert_df = quote_refresh.upsert_feed(
        quote_store,
        table(spark, "quote_feed", [make_feed_row("A", "2025-04-30", None)]),
    )
    assert collect_sorted_rows(first_upsert_df, "merge_action") == [
        ("kept",),
        ("kept",),
        ("updated",),
    ]
    feed_df = table(
        spark,
        "quote_feed",
        [make_feed_row("A", "2025-05-14", 2), make_feed_row("C", "2025-05-01", 6)],
    )
    second_upsert_df = quote_refresh.upsert_feed(quote_store, feed_df).select(
        "code", "close_price", "merge_action"
    )
    assert_rows(
        second_upsert_df,
        [
            ("A", None, "kept"),
            ("A", 2.0, "kept"),
            ("B", 3.0, "kept"),
            ("C", 6.0, "inserted"),
        ],
    )
    rewritten_partitions = Path(quote_store.quotes.folder.current().path).glob(
        "quote_period=*"
    )
    assert sorted(partition.name for partition in rewritten_partitions) == [
        "quote_period=2025-05-01",
        "quote_period=2025-05-14",
    ]


def test_incremental_load_after_bulk_load(spark, store, no_holidays):
    bulk_df = make_responses_df(
        spark,
        make_listing_response("A"),
        make_quotes_response("A", "2025-05-14", "2025-05-14", "junk"),
    )
    collect(store, Feeds(bulk_df), collection.BULK_STOCK)
    incremental_df = make_responses_df(
        spark,
        make_quotes_response("A", "2025-05-14", "2025-05-15", close=2.0),
        make_quotes_response("B", "2025-05-15"),
    )
    collect(
        store,
        Feeds(incremental_df, holidays=no_holidays),
        collection.INCREMENTAL_STOCK,
        RUN_DATE,
    )
    assert collect_close_prices(store.quotes.read()) == [
        ("A", "2025-05-14", 1),
        ("A", "2025-05-15", 2),
    ]
    assert store.quarantine("stored_quotes").read().count() == 1


def test_mismatched_code_uses_requested_code_watermark_and_never_overwrites(
    spark, quote_store, no_holidays
):
    quote_keys = [
        ("A", "2025-05-12"),
        ("A", "2025-05-13"),
        ("A", "2025-05-14"),
        ("new", "2025-05-13"),
        ("", "2025-05-13"),
    ]
    quotes_response = response(
        "daily_quotes",
        "B",
        [{"Code": code, "Date": day, "Close": 9} for code, day in quote_keys],
    )
    added_df = quote_refresh.refresh_from_responses(
        quote_store, make_responses_df(spark, quotes_response), no_holidays, RUN_DATE
    )
    assert collect_close_prices(added_df) == [
        ("A", "2025-05-13", 9),
        ("new", "2025-05-13", 9),
    ]
    assert collect_sorted_rows(
        quote_store.quarantine("quote_records").read(), "reason"
    ) == [("no_code",)]


def test_watermarks_and_export_stay_in_sync_after_interruptions(
    spark, quote_store, no_holidays, stopped_before
):
    def refresh(day: int, *late_rows: dict) -> None:
        feed_df = table(
            spark, "quote_feed", [make_feed_row("B", f"2025-05-{day}", day), *late_rows]
        )
        collect(
            quote_store,
            Feeds(None, feed_df, no_holidays),
            collection.INCREMENTAL_STOCK,
            date(2025, 5, day),
        )

    def read_exported_keys() -> list[str]:
        return [
            code + day[-2:]
            for code, day, *_ in read_csv_records(
                f"{quote_store.export_root}/{EXPORT_PATHS['quotes']}"
            )[1]
        ]

    refresh(15)
    for day, interrupted_path in ((16, "tables/quote_marks"), (19, "stock_data.csv")):
        with stopped_before(interrupted_path):
            refresh(day)
        refresh(day)
        assert collect_close_prices(
            read_exported_quotes(quote_store)
        ) == collect_close_prices(quote_store.quotes.read())
    watermarks_df = quote_refresh.quote_marks(quote_store)
    assert collect_sorted_rows(watermarks_df) == [
        ("A", date(2025, 5, 14)),
        ("B", date(2025, 5, 19)),
    ]
    assert {Path(file).parent.parent.name for file in watermarks_df.inputFiles()} == {
        "quote_marks"
    }

    assert quote_store.quotes.changes_since(1).periods == ["2025-05-16", "2025-05-19"]
    assert read_exported_keys() == ["A30", "B12", "A14", "B15", "B16", "B19"]

    with stopped_before("stock_data.csv"):
        refresh(20, make_feed_row("A", "2025-05-19", 7))
    refresh(20)
    assert read_exported_keys() == [
        "A30",
        "B12",
        "A14",
        "B15",
        "B16",
        "A19",
        "B19",
        "B20",
    ]
    assert collect_close_prices(
        read_exported_quotes(quote_store)
    ) == collect_close_prices(quote_store.quotes.read())


def test_collection_query_runs_in_incremental_mode(spark, tmp_path):
    assert ingest.collect_all_feeds(
        spark, write_tables(tmp_path), collection.INCREMENTAL_STOCK
    ).isEmpty()


def test_unknown_fields_in_responses_and_files_are_preserved(spark, tmp_path):
    record = '{"Code":"A","Date":"2025-05-14","Turnover":12,"code":" x\\u00e9",'
    record += '"Gone":1,"Gone":null,"Limits":{"up":[true]}}'
    responses = [
        make_listing_response("A"),
        response("daily_quotes", "A", f'{{"daily_quotes":[{record}]}}'),
    ]
    content = b'Note,Code,Note,Blank\nfirst,B,"N/A",\n,C,,\nragged,D\n'
    files = [
        {
            "file_id": 7,
            "file_name": "a.csv",
            "file_kind": "companies",
            "file_bytes": content,
        }
    ]
    extra_fields = [("Turnover", "12"), ("code", " xé"), ("Limits", '{"up":[true]}')]
    expected_quote_rows = [
        ("quotes", None, "A", date(2025, 5, 14), None, *field) for field in extra_fields
    ]
    assert_rows(
        ingest.carry_extra_fields(
            spark, write_tables(tmp_path, api_responses=responses, csv_files=files)
        ),
        [("companies", 7, "B", None, None, "Note", "N/A"), *expected_quote_rows],
    )


def test_unknown_fields_round_trip_through_exports(spark, store, tmp_path):
    collect(
        store,
        Feeds(
            make_responses_df(
                spark,
                *make_collection_responses("A"),
                response("info", None, [{"Code": "A", "Scale": "大型"}]),
            )
        ),
    )
    screen_store(store, RUN_DATE)
    export_path = f"{store.export_root}/listed_companies.csv"
    for csv_dir in (
        export_path,
        f"{store.report_folder(RUN_DATE)}/target_listed_info.csv",
    ):
        assert read_csv_records(csv_dir)[1] == [["A", "", "", "", '{"Scale":"大型"}']]
    (tmp_path / "by_hand.csv").write_text(
        "Code,Scale,Empty\nA,大型,\n", encoding="utf-8"
    )
    for path in (export_path, str(tmp_path / "by_hand.csv")):
        restore_table(store, "companies", path)
        assert store.companies.read().first().extra_fields == {"Scale": "大型"}


def test_downcast_table_preserves_values(spark, store):
    bounds_by_column = {
        "a": (-128, 127),
        "b": (0, 128),
        "c": (-32769, 0),
        "d": (0, 2**31),
        "e": (None, None),
    }
    df = spark.createDataFrame(
        list(zip(*bounds_by_column.values())),
        ", ".join(f"{column} bigint" for column in bounds_by_column),
    )
    assert [
        bits
        for _, bits in collect_sorted_rows(
            write_downcast_table(store, "t", df), "column_name", "bits"
        )
    ] == [8, 16, 32, 64, 64]
    stored_df = store.table("t").read()
    assert [dtype for _, dtype in stored_df.dtypes] == [
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "bigint",
    ]
    assert_rows(stored_df, df)


def test_rebuilding_indicator_table_overwrites_it(spark, store):
    for code in "AB":
        indicators_df = build_indicator_table(
            store, table(spark, "daily_quotes", make_price_series(code, [2.0, 3.0]))
        )
    assert_rows(
        indicators_df.select("code", "price_change_1d"), [("B", None), ("B", 0.5)]
    )


def test_store_can_be_restored_from_csv_exports(spark, store, awkward_market, tmp_path):
    collect(store, Feeds.read(spark, awkward_market))
    restored_store = Store(spark, str(tmp_path / "restored"))
    for table_name, columns in (
        ("companies", COMPANY_FIELDS),
        ("quotes", QUOTE_FIELDS),
        ("statements", STATEMENT_FIELDS),
    ):
        restore_table(
            restored_store,
            table_name,
            f"{store.export_root}/{EXPORT_PATHS[table_name]}",
        )
        # CSV does not distinguish empty strings from nulls.
        original_df, restored_df = (
            getattr(source_store, table_name).read().select(*columns).replace("", None)
            for source_store in (store, restored_store)
        )
        assert_rows(
            restored_df,
            (
                original_df.dropna(subset="code")
                if table_name == "companies"
                else original_df
            ),
        )
    with pytest.raises(ValueError, match="no rows"):
        restore_table(restored_store, "quotes", str(tmp_path / "absent"))
    assert not restored_store.quotes.read().isEmpty()
