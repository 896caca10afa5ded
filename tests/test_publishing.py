"""Tests for published report folders, exports, change notifications and the daily job."""

import hashlib
from datetime import date, datetime
from pathlib import Path

import pytest

from growthsieve.operators.growth import METRIC_HISTORIES
from growthsieve.operators.reports import REPORT_HEADERS
from growthsieve.plans.change_check import check_changes, rebuild_outbox
from growthsieve.plans.collection import Feeds
from growthsieve.plans.daily import run_daily
from growthsieve.plans.exports import export_for_windows, export_watchlists
from growthsieve.plans.screening import backfill, read_published_report, run_screening
from growthsieve.queries.changes import shift_jis_export
from growthsieve.queries.screening import screening_run
from growthsieve.schemas import MissingColumnsError
from growthsieve.sinks.csv_export import SHIFT_JIS, WINDOWS_31J, CsvOutput, write_csv
from growthsieve.store import Store
from tests.builders import (
    make_collection_responses,
    read_csv_records,
    filing,
    folder,
    make_growth_filings,
    member,
    read_rows,
    table,
)
from tests.compare import assert_rows, collect_sorted_rows
from tests.plain import round_trip_shift_jis

FRIDAY = date(2025, 5, 9)
MONDAY = date(2025, 5, 12)
TUESDAY = date(2025, 5, 13)


@pytest.fixture
def statements(spark):
    return table(
        spark,
        "fin_statements",
        [
            *make_growth_filings("B"),
            *make_growth_filings("A"),
            *make_growth_filings("Z", roe=0.1),
            filing("slow", 2024),
        ],
    )


@pytest.fixture
def companies(spark):
    return table(
        spark,
        "companies",
        [{"code": code, "company_name": "極洋髙①"} for code in ("A", "B", "Z", "slow")],
    )


def make_store_with_reports(
    spark, root: Path, reports_by_date: dict[date, list[dict]]
) -> Store:
    runs_df = table(
        spark, "report_folders", [folder(str(day)) for day in reports_by_date]
    )
    rows = [
        row | {"folder_name": str(day)}
        for day, report in reports_by_date.items()
        for row in report
    ]
    return Store(
        spark, str(root), runs=runs_df, reports=table(spark, "report_rows", rows)
    )


def test_published_folder_contents(spark, store, statements, companies):
    run_screening(
        store, statements, companies, MONDAY, finished_at=datetime(2025, 3, 9, 2, 30)
    )
    report_dir = Path(store.report_folder(MONDAY))

    header, report = read_csv_records(report_dir / "consolidated_target_metrics.csv")
    assert header == list(REPORT_HEADERS.values()) and len(header) == 28
    assert [(row[4], row[0]) for row in report] == [
        ("EPS条件のみ", "Z"),
        ("全条件", "A"),
        ("全条件", "B"),
    ]
    assert report[0][header.index("年次売上高_netsales")] == "112000000000"
    assert sorted(
        row[0] for row in read_csv_records(report_dir / "target_listed_info.csv")[1]
    ) == ["A", "B"]
    for name in METRIC_HISTORIES:
        header, history = read_csv_records(report_dir / f"{name}.csv")
        keys = [
            (row[header.index("LocalCode")], row[header.index("CurrentPeriodEndDate")])
            for row in history
        ]
        assert keys == sorted(keys) and len(keys) == (
            6 if name.endswith("annual") else 24
        )
        assert read_csv_records(
            report_dir / "windows" / f"{name}.csv", "shift_jis"
        ) == (header, history)

    (windows_file,) = (report_dir / "windows" / "consolidated_target_metrics.csv").glob(
        "*.csv"
    )
    assert (
        windows_file.read_bytes().startswith(b"LocalCode,")
        and windows_file.read_bytes().count(b"\r\n") == 4
    )
    assert "極洋??".encode("shift_jis") in windows_file.read_bytes()
    assert collect_sorted_rows(store.runs.read()) == [
        ("2025-05-12", datetime(2025, 3, 9, 2, 30))
    ]
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_rerun_overwrites_only_its_date_and_records_empty_run(
    store, statements, companies
):
    for day in (MONDAY, TUESDAY):
        run_screening(store, statements, companies, day)
    run_screening(store, statements, companies, TUESDAY, as_of=date(2023, 12, 31))
    assert [read_published_report(store, day).count() for day in (MONDAY, TUESDAY)] == [
        3,
        0,
    ]
    assert collect_sorted_rows(store.runs.read(), "folder_name") == [
        ("2025-05-12",),
        ("2025-05-13",),
    ]
    for name in METRIC_HISTORIES:
        header, history = read_csv_records(f"{store.report_folder(TUESDAY)}/{name}.csv")
        assert "LocalCode" in header and not history
    assert (
        collect_sorted_rows(check_changes(store, TUESDAY).changes, "change_type")
        == [("removed",)] * 3
    )


def test_missing_required_column_fails_run(
    spark, store, statements, companies, tmp_path
):
    with pytest.raises(
        MissingColumnsError, match="statements lacks the required columns eps"
    ):
        run_screening(store, statements.drop("eps"), companies, MONDAY)
    assert not Path(store.root).exists()
    statements.drop("equity").write.parquet(str(tmp_path / "fin_statements.parquet"))
    with pytest.raises(MissingColumnsError, match="equity"):
        screening_run(spark, str(tmp_path))


def test_backfill_records_each_month_once_after_restart(
    store, statements, stopped_before
):
    with stopped_before("backfill_dates"):
        backfill(store, statements)
    assert collect_sorted_rows(backfill(store, statements), "as_of_date", "code") == [
        (date(2025, 2, 28), code) for code in "ABZ"
    ]
    months = sorted(collect_sorted_rows(store.table("backfill_dates").read()))
    assert (len(months), months[0], months[-1]) == (
        22,
        (date(2023, 5, 31), 0),
        (date(2025, 2, 28), 3),
    )


def test_notification_has_expected_text_and_is_queued_once(spark, tmp_path):
    retained_row = member("", "B", category="EPS条件のみ")
    removed_row = member("", "A")
    added_row = member("", "C", sector="機械", category="全条件")
    recategorized_row = retained_row | {"category": "全条件"}
    store = make_store_with_reports(
        spark,
        tmp_path,
        {MONDAY: [removed_row, retained_row], TUESDAY: [recategorized_row, added_row]},
    )
    for _ in range(2):
        result = check_changes(store, TUESDAY)
    assert (
        result.failure,
        collect_sorted_rows(result.changes, "code", "change_type"),
    ) == (None, [("A", "removed"), ("C", "added")])
    lines = ["📊 銘柄変動通知", "", "📅 2025-05-12 → 2025-05-13", ""]
    lines += ["🆕 新規追加 (1銘柄):", "• C C Ltd.", "  [機械] 全条件", ""]
    lines += [
        "❌ 削除 (1銘柄):",
        "• A A Ltd.",
        "  [N/A] N/A",
        "",
        "🕐 2025-03-09 02:30:00",
    ]
    assert collect_sorted_rows(store.outbox.read()) == [
        (TUESDAY, MONDAY, 1, 1, "\n".join(lines), False)
    ]


def test_reruns_leave_one_outbox_message_for_plain_parquet_readers(
    spark, store, statements, companies
):
    run_screening(store, statements.limit(0), companies, MONDAY)
    for hour in (6, 7):
        run_screening(
            store,
            statements,
            companies,
            TUESDAY,
            finished_at=datetime(2025, 5, 13, hour),
        )
        check_changes(store, TUESDAY)
    rebuild_outbox(store)
    assert spark.read.parquet(store.outbox.path).count() == 1


def test_change_check_fails_on_missing_run_but_not_on_unchanged_report(spark, tmp_path):
    store = make_store_with_reports(
        spark,
        tmp_path,
        {FRIDAY: [], MONDAY: [member("", "A")], TUESDAY: [member("", "A")]},
    )
    monday_result = check_changes(store, MONDAY)
    assert "missing" in monday_result.failure and monday_result.changes.isEmpty()
    assert check_changes(store, TUESDAY).failure is None
    assert store.outbox.read().isEmpty()
    assert check_changes(store, MONDAY, previous="available").changes.count() == 1
    assert collect_sorted_rows(
        store.outbox.read(), "snapshot_date", "previous_date"
    ) == [(MONDAY, FRIDAY)]


def test_messages_are_truncated_only_above_length_limit(spark, tmp_path):
    def build_notification(store_name: str, report: list[dict]):
        return rebuild_outbox(
            make_store_with_reports(
                spark, tmp_path / store_name, {MONDAY: [], TUESDAY: report}
            )
        ).first()

    max_name_length = 2000 - len(
        build_notification("bare", [member("", "A", company_name="")]).message
    )
    at_limit, over_limit = (
        build_notification(str(n), [member("", "A", company_name="𠮷" * n)])
        for n in (max_name_length, max_name_length + 1)
    )
    assert (len(at_limit.message), at_limit.truncated, over_limit.truncated) == (
        2000,
        False,
        True,
    )
    assert (
        over_limit.message
        == at_limit.message[:1900] + "\n\n（メッセージが長いため省略されました）"
    )
    bulk_notification = build_notification(
        "crowd",
        [
            member("", chr(0x4E00 + n), company_name="", sector="", category="")
            for n in range(900)
        ],
    )
    assert (
        bulk_notification.added,
        bulk_notification.truncated,
        len(bulk_notification.message),
    ) == (900, True, len(over_limit.message))


def test_daily_job_is_idempotent_after_failure_at_each_stage(
    spark, tmp_path, stopped_before
):
    store = make_store_with_reports(
        spark, tmp_path, {MONDAY: [member("", "A"), member("", "gone")]}
    )
    feeds = Feeds(table(spark, "api_responses", make_collection_responses("A", "new")))
    for stage in ("2025-05-13/eps_annual.csv", "tables/runs"):
        with stopped_before(stage):
            run_daily(store, feeds, TUESDAY)
        assert check_changes(store, TUESDAY).failure
    with stopped_before("tables/outbox"):
        run_daily(store, feeds, TUESDAY)
    changes_df = run_daily(store, feeds, TUESDAY).changes
    assert collect_sorted_rows(changes_df, "code", "change_type") == [
        ("gone", "removed"),
        ("new", "added"),
    ]
    tables = store.statements, store.reports, store.runs, store.outbox
    assert [stored_table.read().count() for stored_table in tables] == [16, 4, 2, 1]


def test_watchlist_export(spark, store, statements, companies):
    max_length_name = "x" * 250
    overlong_name = "/" * 84
    entries = [
        ("注目", "slow"),
        ("注目", "A"),
        ("注目", "A"),
        ("注目", None),
        ("../up", "B"),
        (max_length_name, "?"),
        (overlong_name, None),
    ]
    for rows in ([("old", "A")], entries):
        watchlists_df = table(
            spark,
            "watchlists",
            [{"list_name": name, "code": code} for name, code in rows],
        )
        export_watchlists(store, watchlists_df, statements, companies)
    export_dir = Path(store.export("watchlists").current().path)
    partition_values = [
        "%2F" * 50 + "~" + hashlib.sha1(overlong_name.encode()).hexdigest(),
        "..%2Fup",
        max_length_name,
        "注目",
    ]
    for name in ("target_metrics", *METRIC_HISTORIES):
        assert sorted(path.name for path in export_dir.glob(f"{name}/list=*")) == [
            f"list={value}" for value in partition_values
        ]
        assert read_csv_records(export_dir / name / f"list={max_length_name}") == (
            read_csv_records(export_dir / name / "list=注目")[0],
            [],
        )
    assert [
        row[1]
        for row in read_csv_records(export_dir / "target_metrics" / "list=注目")[1]
    ] == ["A", "slow"]
    for name in METRIC_HISTORIES:
        header, history = read_csv_records(export_dir / name / "list=注目")
        keys = [(row[2], row[header.index("CurrentPeriodEndDate")]) for row in history]
        assert keys == sorted(keys) and len(keys) == (
            3 if name.endswith("annual") else 9
        )


def test_shift_jis_csv_preserves_embedded_line_breaks(spark, tmp_path):
    df = spark.createDataFrame(
        [("lf\n", "cr\r"), ('表\r\n"', None), ("", " a,b ")], "a string, `名` string"
    )
    outputs = {"one": df.coalesce(1), "many": df, "none": df.limit(0)}
    write_csv(
        str(tmp_path),
        *[
            CsvOutput(path, output_df, encoding=SHIFT_JIS)
            for path, output_df in outputs.items()
        ],
    )
    (coalesced_csv,), (empty_csv,) = (
        [file.read_bytes() for file in tmp_path.glob(f"{name}/*.csv")]
        for name in ("one", "none")
    )
    assert (
        coalesced_csv.decode("shift_jis")
        == 'a,名\r\n"lf\n","cr\r"\r\n"表\r\n""",\r\n""," a,b "\r\n'
    )
    assert empty_csv.decode("shift_jis") == "a,名\r\n"
    assert read_csv_records(tmp_path / "many", "shift_jis") == read_csv_records(
        tmp_path / "one", "shift_jis"
    )


def test_shift_jis_export_replaces_only_unencodable_characters(spark, store):
    characters = "".join(
        chr(code_point)
        for code_point in [*range(0xD800), *range(0xE000, 0x10000), 0x20BB7]
    )
    names = [characters[start : start + 64] for start in range(0, len(characters), 64)]
    names += [
        ' a,"b" ',
        "lf\ncr\rcrlf\r\n",
        "\r",
        '"',
        '\\"\\',
        "#why?",
        "ｿ表\\",
        "\t",
        "",
        None,
    ]
    rows = [
        member("2025-3-7", str(index), company_name=name)
        for index, name in enumerate(names)
    ]
    exported_df = export_for_windows(store, table(spark, "report_rows", rows * 2))
    round_tripped = [round_trip_shift_jis(name) for name in names]
    expected = [
        (str(index), text, text != (names[index] or None))
        for index, text in enumerate(round_tripped)
    ]
    assert_rows(exported_df.select("code", "company_name", "lossy"), expected)


def test_all_reports_round_trip_through_shift_jis(spark, any_market):
    expected = set()
    for folder_name, *texts in (
        row.values() for row in read_rows(any_market, "report_rows")
    ):
        round_tripped = [round_trip_shift_jis(text) for text in texts]
        expected.add(
            (
                folder_name,
                *round_tripped,
                round_tripped != [text or None for text in texts],
            )
        )
    assert_rows(shift_jis_export(spark, any_market), expected)


def test_windows_31j_export_preserves_folder_names_and_vendor_characters(spark, store):
    folder_names = ["2025-3-7", "2025-03-07", "007", "作業中", "a/b%20", "_x", ""]
    rows = [member(name, "A", company_name="髙①") for name in folder_names]
    exported_df = export_for_windows(
        store, table(spark, "report_rows", rows), WINDOWS_31J
    )
    assert_rows(
        exported_df, [(name, "A", "髙①", None, None, False) for name in folder_names]
    )
    (file,) = Path(store.export("windows_reports").current().path).glob(
        "members/folder_name=007/*.csv"
    )
    assert (
        file.read_bytes().decode("cp932")
        == "LocalCode,CompanyName,Sector17CodeName,分類\r\nA,髙①,,\r\n"
    )
