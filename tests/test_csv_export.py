"""Tests for CSV files that tasks commit under their final names, and for the fixed export paths that hold them."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, raise_error, substring_index, when

from growthsieve.plans.collection import Feeds, collect
from growthsieve.plans.maintenance import list_export_files
from growthsieve.plans.table_exports import EXPORT_PATHS, export_table
from growthsieve.queries import upkeep, upkeep_sql
from growthsieve.sinks import csv_export
from growthsieve.sinks.csv_export import (
    SHIFT_JIS,
    CsvOutput,
    write_csv,
    write_csv_folders,
)
from growthsieve.sinks.files import FileSystemClient
from growthsieve.sources.csv_files import read_export
from growthsieve.store import Store
from tests.builders import (
    read_csv_records,
    get_file_fingerprints,
    make_growth_filings,
    make_quote,
    response,
    table,
    write_tables,
)
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows


def read_file_contents(folder: Path) -> dict[str, bytes]:
    return {
        str(file.relative_to(folder)): file.read_bytes()
        for file in folder.rglob("*")
        if file.is_file()
    }


def test_write_csv_round_trips_text_and_serializes_other_types(spark, tmp_path):
    root = tmp_path / "出力 100%"
    texts = ["", None, " a ", "#", 'say "hi", ok', "cr\rlf\n", "\\"]
    select_list = "12345678901D AS `a.b`, 0.5D AS `x,y`, DATE'2025-05-14' AS d, map('k', 'v') AS m, true AS t, X'00FF' AS b"
    write_csv(
        str(root),
        CsvOutput(
            "texts.csv",
            spark.createDataFrame(pa.table({"n": range(len(texts)), "text": texts})),
        ),
        CsvOutput("other.csv", spark.sql(f"SELECT {select_list}"), {"d": "Date"}),
    )
    assert_rows(
        read_export(spark, str(root / "texts.csv")),
        [(str(n), text) for n, text in enumerate(texts)],
    )
    expected = (
        b'a.b,"x,y",Date,m,t,b\n12345678901,0.5,2025-05-14,"{""k"":""v""}",true,00FF\n'
    )
    assert read_file_contents(root / "other.csv") == {"part-000000.csv": expected}


def test_partitioned_outputs_use_single_write_without_per_file_driver_calls(
    spark, tmp_path, monkeypatch
):
    write_calls = []
    write_files = csv_export.write_files
    monkeypatch.setattr(
        csv_export,
        "write_files",
        lambda *args: write_calls.append(args) or write_files(*args),
    )
    for operation in ("children", "read", "write", "rename"):
        monkeypatch.delattr(FileSystemClient, operation)
    large_df = spark.range(3000).selectExpr(
        "if(id < 2900, '大', 'small') AS list", "2999 - id AS n", "'表' AS text"
    )
    outputs = [
        CsvOutput("large", large_df, encoding=SHIFT_JIS),
        CsvOutput("none", large_df.drop("text").limit(0)),
    ]
    lists_df = spark.createDataFrame([("大",), ("small",), ("empty",)], "list string")
    write_csv_folders(str(tmp_path), outputs, "list", ["n"], lists_df)

    assert len(write_calls) == 1 and all(
        name.endswith(".csv") for name in read_file_contents(tmp_path)
    )
    assert read_csv_records(tmp_path / "large/list=大", "shift_jis")[1] == [
        [str(n), "表"] for n in range(100, 3000)
    ]
    assert len(read_file_contents(tmp_path / "large/list=大")) > 4
    assert list(read_file_contents(tmp_path / "large/list=empty").values()) == [
        b"n,text\r\n"
    ]
    assert list(read_file_contents(tmp_path / "none").values()) == [b"n\n"] * 3


def test_failed_task_leaves_existing_file_intact(spark, tmp_path):
    write_csv(str(tmp_path), CsvOutput("p", spark.range(2, numPartitions=1)))
    failing_col = (
        when(col("id") < 50_000, col("id"))
        .otherwise(raise_error("stopped by the test"))
        .alias("id")
    )
    with pytest.raises(Exception, match="stopped by the test"):
        write_csv(
            str(tmp_path),
            CsvOutput("p", spark.range(60_000, numPartitions=1).select(failing_col)),
        )
    assert read_file_contents(tmp_path) == {"p/part-000000.csv": b"id\n0\n1\n"}


def test_overwrite_clears_stale_records_and_listing_reports_file_states(spark, store):
    assert list_export_files(store).isEmpty()
    export_dir = Path(store.export_root) / "a/b.csv"
    write_csv(store.export_root, CsvOutput("a/b.csv", spark.range(6, numPartitions=3)))
    (export_dir / "notes.txt").write_text("mine")
    smaller_output = CsvOutput(
        "a/b.csv", spark.range(10, 12, numPartitions=2), {"id": "n"}
    )
    write_csv(store.export_root, smaller_output, CsvOutput("empty.csv", spark.range(0)))
    assert read_csv_records(export_dir) == (["n"], [["10"], ["11"]])
    assert [
        read_file_contents(export_dir)[name]
        for name in ("part-000002.csv", "notes.txt")
    ] == [b"n\n", b"mine"]

    for _ in range(2):
        with store.export("lists").writing() as path:
            write_csv(path, CsvOutput("all", spark.range(1, numPartitions=1)))
    files_df = list_export_files(store).withColumn(
        "path", substring_index("path", "/exports/", -1)
    )
    assert collect_sorted_rows(files_df, "output", "state", "position", "path") == [
        ("a/b.csv", "live", 1, "a/b.csv/part-000000.csv"),
        ("a/b.csv", "live", 2, "a/b.csv/part-000001.csv"),
        ("a/b.csv", "superseded", None, "a/b.csv/part-000002.csv"),
        ("empty.csv", "live", 1, "empty.csv/part-000000.csv"),
        ("lists/all", "live", 1, "lists/version=2/all/part-000000.csv"),
        ("lists/all", "superseded", None, "lists/version=1/all/part-000000.csv"),
    ]


def test_date_split_across_tasks_writes_consecutive_sorted_files(spark, tmp_path):
    keys = [
        (f"{code:03}", date(2025, 5, day)) for day in (13, 14) for code in range(50)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    quotes_df = table(
        session, "daily_quotes", [make_quote(*key, 1.0) for key in keys[::-1]]
    )
    store = Store(session, str(tmp_path), quotes=quotes_df)
    export_table(store, "quotes")
    export_dir = Path(store.export_root) / EXPORT_PATHS["quotes"]
    assert [
        (code, date.fromisoformat(day))
        for code, day, *_ in read_csv_records(export_dir)[1]
    ] == keys
    assert {
        f"2025-05-{day}-00000{file_index}.csv"
        for day in (13, 14)
        for file_index in range(4)
    } <= set(read_file_contents(export_dir))


def test_interrupted_reload_resumes_and_replaces_all_dates(
    spark, store, stopped_before
):
    def run_bulk_load(*days: str) -> None:
        responses = [response("info", None, [{"Code": "A"}])]
        responses += [
            response("daily_quotes", "A", [{"Code": "A", "Date": day} for day in days])
        ]
        collect(store, Feeds(table(spark, "api_responses", responses)), "bulk-stock")

    export_dir = Path(store.export_root) / EXPORT_PATHS["quotes"]
    run_bulk_load("2025-05-12", "2025-05-13", "junk")
    with stopped_before("stock_data.csv"):
        run_bulk_load("2025-05-14", "2025-05-13")
    run_bulk_load()
    assert [day for _, day, *_ in read_csv_records(export_dir)[1]] == [
        "2025-05-13",
        "2025-05-14",
    ]
    fingerprints_before = get_file_fingerprints(export_dir)
    export_table(store, "quotes")
    assert get_file_fingerprints(export_dir) == fingerprints_before


def test_empty_feeds_leave_all_fixed_exports_unchanged(spark, tmp_path):
    quotes = [make_quote("A", date(2025, 5, day), 1.0) for day in (13, 14, 14)]
    folder = write_tables(
        tmp_path,
        companies=[{"code": "A"}],
        fin_statements=make_growth_filings("A") * 2,
        daily_quotes=quotes,
    )
    result_df = upkeep.publish_fixed_exports(spark, folder)
    assert collect_sorted_rows(result_df) == [
        (
            "agg_data/2025-05-15/consolidated_target_metrics.csv",
            "A",
            1,
            date(2024, 12, 31),
        ),
        ("finance/finance_data.csv", "A", 8, date(2025, 2, 9)),
        ("listed_companies.csv", "A", 1, None),
        ("stock_price/stock_data.csv", "A", 2, date(2025, 5, 14)),
    ]
    assert_matches_sql(result_df, upkeep_sql.PUBLISH_FIXED_EXPORTS, folder)
