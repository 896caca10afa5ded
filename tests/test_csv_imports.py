"""Tests for CSV imports. The malformed and incorrectly encoded files here are synthetic test data."""

import csv
import gzip
import io
import re
from datetime import date

import pytest

from growthsieve.operators.screens import annual_eps_growers
from growthsieve.plans.imports import import_csv_files, import_report_archive
from growthsieve.queries import ingest
from growthsieve.schemas import (
    AMOUNTS,
    QUOTE_VALUES,
    STATEMENT_DATES,
    STATEMENT_FIELDS,
    MissingColumnsError,
)
from growthsieve.sinks.csv_export import CsvOutput, write_csv
from growthsieve.sources import csv_files
from growthsieve.sources.csv_files import (
    COMPANY_CSV,
    QUOTE_CSV,
    REPORT_CSV,
    STATEMENT_CSV,
)
from tests.builders import make_growth_filings, read_rows, table
from tests.compare import assert_rows, collect_sorted_rows
from tests.plain import reference_parse_date, reference_parse_number


def archive(spark, files: dict[str, bytes]):
    rows = [
        {"file_id": file_id, "file_name": name, "file_bytes": files[name]}
        for file_id, name in enumerate(files)
    ]
    return table(spark, "csv_files", rows)


def test_quote_columns_resolve_by_name_in_plain_and_gzip_files(spark, store):
    files = {
        "a.csv": b'\xef\xbb\xbfDate,Code,Close\r\n2025-3-7,0130A,"1,234,567"\r\nN/A,NULL,n/a\r\n',
        "b.csv.gz": gzip.compress(
            b"Extra,Close,Code,Date\nx,12d,1062E0,2025/05/20\nx,12d,1062E0,2025/05/20"
        ),
    }
    quotes_df = import_csv_files(store, "q", archive(spark, files), QUOTE_CSV)
    expected = [
        ("0130A", date(2025, 3, 7), 1234567.0, None),
        (None,) * 4,
        *[("1062E0", None, None, None)] * 2,
    ]
    assert_rows(
        quotes_df.select("code", "quote_date", "close_price", "volume"), expected
    )


def test_malformed_files_and_records_are_quarantined_with_reason(spark, store):
    csv_bytes = (
        b'Code,CompanyName\n1," a ""b"",\r\nc "\n2\n3,N/A,extra\n4,'
        + b"x" * 200_000
        + b"\n"
    )
    files = {
        "good.csv": csv_bytes,
        "cut.csv.gz": gzip.compress(csv_bytes)[:-6],
        "plain.csv.gz": csv_bytes,
        "late_error.csv": csv_bytes + "5,極洋".encode("shift_jis"),
        "empty.csv": b"",
        "lower.csv": b"code\n1\n",
        "header.csv": b"Code\n",
    }
    companies_df = import_csv_files(store, "c", archive(spark, files), COMPANY_CSV)
    assert collect_sorted_rows(companies_df, "code", "company_name") == [
        ("1", ' a "b",\r\nc '),
        ("4", "x" * 200_000),
    ]
    assert collect_sorted_rows(
        store.quarantine("c").read(), "file_name", "record_number", "reason"
    ) == [
        ("cut.csv.gz", None, "broken_gzip"),
        ("empty.csv", None, "missing_columns"),
        ("good.csv", 2, "wrong_field_count"),
        ("good.csv", 3, "wrong_field_count"),
        ("late_error.csv", None, "wrong_encoding"),
        ("lower.csv", None, "missing_columns"),
        ("plain.csv.gz", None, "broken_gzip"),
    ]


def test_file_truncated_in_quoted_field_keeps_complete_records(spark, store):
    files = {
        "open.csv": b'Code,CompanyName\n0,"a"\n1,"open\n2,two\n',
        "first.csv": b'Code\n"3',
        "closed.csv": b'Code\n"4"',
    }
    assert collect_sorted_rows(
        import_csv_files(store, "c", archive(spark, files), COMPANY_CSV), "code"
    ) == [("0",), ("4",)]
    assert collect_sorted_rows(
        store.quarantine("c").read(), "file_name", "record_number", "reason", "record"
    ) == [
        ("first.csv", 1, "unclosed_quote", '"3'),
        ("open.csv", 2, "unclosed_quote", '1,"open\n2,two\n'),
    ]


def test_blank_lines_are_quarantined_but_empty_fields_are_not(spark, store):
    files = {
        "one.csv": b"Code\n1\n\n2\n",
        "two.csv": b'Code,Note\r\n\r\n,\r\n3,"a\n\nb"\r\n',
    }
    companies_df = import_csv_files(store, "c", archive(spark, files), COMPANY_CSV)
    assert collect_sorted_rows(companies_df, "code") == [
        ("1",),
        ("2",),
        ("3",),
        (None,),
    ]
    quarantined_rows = collect_sorted_rows(
        store.quarantine("c").read(), "file_name", "record_number", "reason"
    )
    assert quarantined_rows == [
        ("one.csv", 2, "blank_line"),
        ("two.csv", 1, "blank_line"),
    ]


def test_report_archive_on_disk_detects_encoding_per_file(spark, store, tmp_path):
    names_by_encoding = {
        "utf-8": "𠮷野",
        "utf-8-sig": "é",
        "shift_jis": "表ソ",
        "cp932": "髙①",
        "latin-1": "Café, S.A.",
    }
    for folder in ("2024-3-7", "backup"):
        (tmp_path / "archive" / folder).mkdir(parents=True)
        for encoding, name in names_by_encoding.items():
            text = f'LocalCode,CompanyName\r\n{encoding},"{name}"\r\n'
            (tmp_path / "archive" / folder / f"{encoding}.csv").write_bytes(
                text.encode(encoding)
            )
    members_df = import_report_archive(
        store, csv_files.read_files(spark, str(tmp_path / "archive"))
    )
    expected = [
        (date(2024, 3, 7), encoding, name, None, None)
        for encoding, name in names_by_encoding.items()
    ]
    assert_rows(members_df.drop("file_id"), expected)
    assert all("snapshot_date=2024-03-07" in path for path in members_df.inputFiles())


def test_exported_statements_can_be_read_back_and_screened(spark, tmp_path):
    write_csv(
        str(tmp_path),
        CsvOutput(
            "out",
            table(spark, "fin_statements", make_growth_filings("010000")),
            STATEMENT_FIELDS,
        ),
    )
    statements_df = csv_files.read_uniform_csv(
        spark, str(tmp_path / "out"), STATEMENT_CSV, splittable=True
    )
    assert collect_sorted_rows(
        annual_eps_growers(statements_df), "code", "min_growth"
    ) == [("010000", 1.0)]
    with pytest.raises(MissingColumnsError, match="Code, Date"):
        csv_files.read_uniform_csv(spark, str(tmp_path / "out"), QUOTE_CSV)


def test_missing_path_returns_empty_dataframe_with_schema(spark, tmp_path):
    quotes_df = csv_files.read_uniform_csv(spark, str(tmp_path / "absent"), QUOTE_CSV)
    assert quotes_df.isEmpty()
    assert quotes_df.dtypes[:3] == [
        ("code", "string"),
        ("quote_date", "date"),
        ("open_price", "double"),
    ]


def reference_records(
    content: bytes, layout: csv_files.CsvLayout, is_gzipped: bool = False
) -> list[dict]:
    """Parse an entire CSV file in memory, as a simple reference implementation."""
    for encoding in layout.encodings:
        try:
            text = (gzip.decompress(content) if is_gzipped else content).decode(
                encoding
            )
        except (EOFError, UnicodeDecodeError):
            continue
        header, *records = list(csv.reader(io.StringIO(text, newline=""))) or [[]]
        has_required_columns = all(
            layout.headers[name] in header for name in layout.required
        )
        valid_records = [
            dict(zip(header, record))
            for record in records
            if has_required_columns and len(record) == len(header)
        ]
        return [
            {name: record.get(field) or None for name, field in layout.headers.items()}
            for record in valid_records
        ]
    return []


def reference_value(kind: str, column_name: str, text: str | None):
    if text is None or (kind == "quotes" and text in csv_files.NULL_TOKENS):
        return None
    if column_name in ("quote_date", *STATEMENT_DATES):
        return reference_parse_date(text)
    if column_name in (*QUOTE_VALUES, *AMOUNTS):
        return reference_parse_number(
            text.replace(",", "") if kind == "quotes" else text
        )
    if column_name == "disclosure_number":
        return int(text) if re.fullmatch("[0-9]+", text) and int(text) < 2**63 else None
    return text


@pytest.mark.parametrize(
    ("kind", "layout", "query"),
    [
        ("quotes", QUOTE_CSV, ingest.load_quote_csv),
        ("statements", STATEMENT_CSV, ingest.load_statement_csv),
        ("companies", COMPANY_CSV, ingest.load_company_csv),
    ],
)
def test_imports_match_reference_parser(spark, market, kind, layout, query):
    expected = [
        (file["file_id"], *(reference_value(kind, *field) for field in record.items()))
        for file in read_rows(market, "csv_files")
        if file["file_kind"] == kind
        for record in reference_records(
            file["file_bytes"], layout, file["file_name"].endswith(".gz")
        )
    ]
    assert expected
    assert_rows(query(spark, market), expected)


def test_report_archive_matches_reference_parser(spark, market):
    expected = [
        (file["file_id"], reference_parse_date(file["folder_name"]), *record.values())
        for file in read_rows(market, "report_files")
        if reference_parse_date(file["folder_name"])
        for record in reference_records(file["file_bytes"], REPORT_CSV)
    ]
    assert expected
    assert_rows(ingest.load_report_archive(spark, market), expected)
