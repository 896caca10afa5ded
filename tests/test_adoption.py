"""Tests that backfilling from a CSV archive accounts for every record. The corrupt files are synthetic."""

import gzip
from collections import Counter
from datetime import date

import pytest

from growthsieve.plans.adoption import backfill_from_archive
from growthsieve.plans.quote_refresh import quote_marks
from growthsieve.queries.upkeep import adopt_csv_archive
from growthsieve.sinks.tables import Table
from growthsieve.sources.csv_files import QUOTE_CSV, STATEMENT_CSV
from growthsieve.store import Store
from tests.builders import filing, make_quote, read_rows, table
from tests.compare import assert_rows, collect_sorted_rows
from tests.test_csv_imports import reference_records, reference_value

QUOTES = b"Date,Code,Close\n"
STATEMENTS = b"DisclosureNumber,LocalCode,DisclosedDate,Profit,Note\n"
FILES = {
    1: (
        "quotes",
        QUOTES
        + b"2025-05-14,A,9\n2025-5-14,A,9\n2020-01-06,A,2\n2020-01-07,A,3\njunk,A,9\nragged\n",
    ),
    2: (
        "quotes",
        QUOTES
        + b'2020-01-06,A,4\n2020-1-6,A,"5,000"\n2025-05-15,B,\n2020-01-06,N/A,9\n',
    ),
    3: ("quotes", gzip.compress(QUOTES + b"2019-01-04,A,9\n")[:-4]),
    4: (
        "statements",
        STATEMENTS
        + b"7,A,2025-02-09,9,\n8,A,2020-02-09,1,\n008,A,2020-02-09,nan,x\n9,,2020-02-09,1,\n",
    ),
    5: ("statements", STATEMENTS),
    6: ("companies", b"Code\nA\n"),
}


@pytest.fixture
def store(spark, tmp_path) -> Store:
    quotes_df = table(spark, "daily_quotes", [make_quote("A", date(2025, 5, 14), 1.0)])
    statements_df = table(
        spark, "fin_statements", [filing("A", 2024, disclosure_number=7, profit=5)]
    )
    return Store(spark, str(tmp_path), quotes=quotes_df, statements=statements_df)


@pytest.fixture
def files(spark):
    rows = [
        {
            "file_id": file_id,
            "file_name": "a.csv" + ".gz" * (file_id == 3),
            "file_kind": kind,
            "file_bytes": content,
        }
        for file_id, (kind, content) in FILES.items()
    ]
    return table(spark, "csv_files", rows)


def test_backfill_recovers_from_interruption_and_is_idempotent(
    store, files, stopped_before
):
    with stopped_before("tables/quotes"):
        backfill_from_archive(store, files.filter("file_kind = 'quotes'"))
    assert store.quotes.read().count() == 1

    first_run_counts = [
        (1, 1, 2, 1, 1),
        (2, 1, 0, 1, 2),
        (3, 0, 0, 0, 0),
        (4, 1, 1, 1, 1),
        (5, 0, 0, 0, 0),
    ]
    assert_rows(backfill_from_archive(store, files).drop("file_kind"), first_run_counts)
    versions = store.quotes.version_number(), store.statements.version_number()
    rerun_counts = [
        (file_id, invalid_count, sum(valid_counts), 0, 0)
        for file_id, invalid_count, *valid_counts in first_run_counts
    ]
    assert_rows(backfill_from_archive(store, files).drop("file_kind"), rerun_counts)
    assert (
        store.quotes.version_number(),
        store.statements.version_number(),
    ) == versions

    expected_close_prices = [("A", 1.0), ("A", 3.0), ("A", 5000.0), ("B", None)]
    assert (
        collect_sorted_rows(store.quotes.read(), "code", "close_price")
        == expected_close_prices
    )
    assert sorted(store.quotes.partition_values()) == [
        "2020-01",
        "2025-05-14",
        "2025-05-15",
    ]
    assert collect_sorted_rows(quote_marks(store)) == [
        ("A", date(2025, 5, 14)),
        ("B", date(2025, 5, 15)),
    ]
    statements = collect_sorted_rows(
        store.statements.read(), "disclosure_number", "profit", "extra_fields"
    )
    assert statements == [(7, "5", None), (8, None, [("Note", "x")])]
    expected_reasons = {
        "adopted_quotes": [("broken_gzip",), ("wrong_field_count",)],
        "invalid_quotes": [("no_code",), ("no_quote_date",)],
        "invalid_statements": [("no_code",)],
    }
    assert {
        name: collect_sorted_rows(store.quarantine(name).read(), "reason")
        for name in expected_reasons
    } == expected_reasons


def test_backfill_raises_on_row_count_mismatch_after_write(store, files, monkeypatch):
    lossy_table = store.statements
    monkeypatch.setattr(
        lossy_table,
        "_write",
        lambda df, path: Table._write(lossy_table, df.limit(1), path),
    )
    with pytest.raises(
        RuntimeError, match="1 statements were added, but the table has grown by 0"
    ):
        backfill_from_archive(store, files.filter("file_kind = 'statements'"))


def test_backfill_counts_match_python_reference(spark, market):
    specs_by_kind = {
        "quotes": (QUOTE_CSV, "daily_quotes", ["code", "quote_date"], []),
        "statements": (
            STATEMENT_CSV,
            "fin_statements",
            ["disclosure_number"],
            ["code", "disclosed_date"],
        ),
    }
    expected = []
    for kind, (
        layout,
        table_name,
        key_columns,
        other_required_columns,
    ) in specs_by_kind.items():
        existing_keys = {
            tuple(row[column] for column in key_columns)
            for row in read_rows(market, table_name)
        }
        inserted_keys = set()
        matching_files = [
            file for file in read_rows(market, "csv_files") if file["file_kind"] == kind
        ]
        for file in sorted(matching_files, key=lambda file: -file["file_id"]):
            counts = Counter()
            for record in reversed(
                reference_records(
                    file["file_bytes"], layout, file["file_name"].endswith(".gz")
                )
            ):
                required_values = tuple(
                    reference_value(kind, column, record[column])
                    for column in key_columns + other_required_columns
                )
                record_key = required_values[: len(key_columns)]
                outcome = [
                    None in required_values,
                    record_key in existing_keys,
                    record_key in inserted_keys,
                    True,
                ].index(True)
                counts[outcome] += 1
                inserted_keys.update([record_key] * (outcome == 3))
            expected.append(
                (file["file_id"], kind, *(counts[outcome] for outcome in range(4)))
            )
    assert_rows(adopt_csv_archive(spark, market), expected)
