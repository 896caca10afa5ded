"""End-to-end CLI tests, from argument parsing to the data written to the store."""

from datetime import date

import pytest

from growthsieve.cli import main
from tests.builders import (
    make_collection_responses,
    make_feed_row,
    make_growth_filings,
    make_quote,
    write_tables,
)
from tests.compare import collect_sorted_rows


@pytest.fixture
def folder_of(tmp_path_factory):
    return lambda **tables: write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture
def run(store):
    return lambda command, *args: main([command, "--store", store.root, *args])


def test_consecutive_daily_runs_detect_changes(store, run, folder_of, capsys):
    monday_dir = folder_of(api_responses=make_collection_responses("11110"))
    tuesday_dir = folder_of(api_responses=make_collection_responses("11110", "22220"))
    assert (
        run("collect-and-screen", "--tables", monday_dir, "--date", "2025-05-12") == 0
    )
    assert "11110" in capsys.readouterr().out
    assert run("check-changes", "--date", "2025-05-12") == 1
    assert run("daily", "--tables", tuesday_dir, "--date", "2025-05-13") == 0
    assert collect_sorted_rows(store.outbox.read(), "added", "removed") == [(1, 0)]


def test_store_bootstraps_from_base_tables(store, run, folder_of, tmp_path, capsys):
    base_dir = folder_of(
        fin_statements=make_growth_filings("A"),
        daily_quotes=[make_quote("A", date(2025, 5, 14), 1.0)],
        quote_feed=[make_feed_row("A", "2025-05-15", 2.0)],
    )
    base_args = ["--base", base_dir, "--date", "2025-05-15"]
    assert (
        run(
            "collect",
            *base_args,
            "--tables",
            base_dir,
            "--mode",
            "incremental-stock",
            "--from-feed",
        )
        == 0
    )
    assert collect_sorted_rows(store.quotes.read(), "close_price") == [(1.0,), (2.0,)]

    (tmp_path / "master.csv").write_text("Code,CompanyName\nA,Restored Ltd.\n")
    assert run("restore", "companies", str(tmp_path / "master.csv")) == 0
    assert run("screen", *base_args) == 0
    assert "Restored Ltd." in capsys.readouterr().out


def test_store_maintenance_commands(store, run, folder_of, tmp_path, capsys):
    (tmp_path / "archive").mkdir()
    for file_name, close in (("a.csv", 1), ("b.csv", 2)):
        (tmp_path / "archive" / file_name).write_text(
            f"Date,Code,AdjustmentClose\n2025-04-30,A,{close}\n"
        )
    assert run("adopt", "quotes", str(tmp_path / "archive")) == 0
    feed_dir = folder_of(quote_feed=[make_feed_row("A", "2025-05-15", 3.0)])
    assert run("maintain", "--tables", feed_dir, "--before", "2025-05-15") == 0
    assert sorted(store.quotes.partition_values()) == ["2025-04", "2025-05-15"]
    assert run("compact") == run("export") == run("indicators") == 0
    assert collect_sorted_rows(
        store.table("indicators").read(), "adj_close", "price_change_1d"
    ) == [(3.0, 0.5), (2.0, None)]
    capsys.readouterr()
    assert run("files") == 0
    listed_files = [line.split("\t") for line in capsys.readouterr().out.splitlines()]
    quote_file_names = [
        path.rpartition("/")[2]
        for output, _, path in listed_files
        if output == "stock_price/stock_data.csv"
    ]
    assert (
        quote_file_names == ["2025-04-30-000000.csv", "2025-05-15-000000.csv"]
        and len(listed_files) == 4
    )


def test_named_query_prints_or_writes_result(spark, folder_of, tmp_path, capsys):
    query_args = [
        "query",
        "roe_screen",
        "--tables",
        folder_of(fin_statements=make_growth_filings("11110")),
    ]
    assert main(query_args) == 0
    assert "11110" in capsys.readouterr().out
    assert main([*query_args, "--output", str(tmp_path / "result")]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "code", "roe"
    ) == [("11110", 0.2)]


def test_unknown_mode_exits_with_usage_error(run, folder_of):
    with pytest.raises(SystemExit, match="2"):
        run("collect", "--tables", folder_of(), "--mode", "everything")
