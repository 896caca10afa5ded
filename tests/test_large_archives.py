"""Tests that a large archive or statements table is split across more tasks without changing the results."""

from datetime import date

import pyarrow.parquet as pq

from growthsieve import execution
from growthsieve.plans.adoption import backfill_from_archive
from growthsieve.queries.upkeep import adopt_csv_archive
from growthsieve.store import Store
from tests import builders
from tests.compare import assert_rows
from tests.test_task_sizes import (
    CODES,
    CURRENT_ROWS,
    MOST_ROWS,
    TASKS,
    assert_file_sizes_bounded,
)


def make_archive_row(file_id: int, kind: str, *lines: str) -> dict:
    return {
        "file_id": file_id,
        "file_name": "a.csv",
        "file_kind": kind,
        "file_bytes": "\n".join(lines).encode(),
    }


def test_large_archive_backfills_small_store_with_bounded_file_sizes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "FILE_BYTES_PER_TASK", 4096)
    stored_row = ("0007", date(2025, 4, 1), 2.0)
    store = Store(
        spark,
        str(tmp_path),
        quotes=builders.table(
            spark, "daily_quotes", [builders.make_quote(*stored_row)]
        ),
    )
    header = "Code,Date,Close"
    superseded_lines = ["0000,2025-04-30,-1"] * 50
    files = [
        make_archive_row(1, "quotes", header, "0007,2025-04-01,9", *superseded_lines),
        make_archive_row(
            2,
            "quotes",
            header,
            *superseded_lines,
            *(f"{code},{day},{close}" for code, day, close in CURRENT_ROWS),
        ),
    ]
    outcomes_df = backfill_from_archive(
        store, builders.table(spark, "csv_files", files)
    )
    assert_rows(
        outcomes_df,
        [(1, "quotes", 0, 1, 50, 0), (2, "quotes", 0, 0, 50, len(CURRENT_ROWS))],
    )
    assert_file_sizes_bounded(store.quotes.read(), [stored_row, *CURRENT_ROWS])


def test_large_statements_table_drops_only_exact_duplicates_with_bounded_file_sizes(
    spark, tmp_path, monkeypatch
):
    filings = [
        builders.filing(code, year, profit=year)
        for code in CODES
        for year in (2023, 2024)
    ]
    filings += [filings[0] | {"profit": None}, filings[0] | {"disclosure_number": None}]
    file = make_archive_row(
        1,
        "statements",
        "DisclosureNumber,LocalCode,DisclosedDate,Profit",
        "900000000,A,2020-02-09,1",
    )
    folder = builders.write_tables(
        tmp_path, fin_statements=filings + filings[-50:], csv_files=[file]
    )
    monkeypatch.setattr(
        execution,
        "FILE_BYTES_PER_TASK",
        (tmp_path / "fin_statements.parquet").stat().st_size // TASKS,
    )
    monkeypatch.setattr(
        "growthsieve.store.new_work_folder", lambda _: f"{folder}/store"
    )

    assert_rows(adopt_csv_archive(spark, folder), [(1, "statements", 0, 0, 0, 1)])
    statements_df = Store(spark, f"{folder}/store").statements.read()
    deduplicated_rows = [(row["disclosure_number"], row["profit"]) for row in filings]
    assert_rows(
        statements_df.select("disclosure_number", "profit"),
        [*deduplicated_rows, (900_000_000, "1")],
    )
    assert (
        max(pq.read_metadata(path).num_rows for path in statements_df.inputFiles())
        < MOST_ROWS
    )
