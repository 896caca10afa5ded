"""Builders for small test input tables. All companies, amounts and API responses are synthetic."""

import csv
import itertools
import json
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from growthsieve.schemas import INPUT_TABLES, QUOTE_VALUES, STATEMENT_FIELDS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "binary": pa.binary(),
}
_sequence_counter = itertools.count(1)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with null."""
    columns = (
        column.split() for column in INPUT_TABLES[name].replace("`", "").split(", ")
    )
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns}),
    )


def table(spark: SparkSession, name: str, rows: Iterable[dict] = ()) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), INPUT_TABLES[name])


def write_tables(output_dir: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to ``output_dir`` as Parquet. Tables that are not provided are written empty."""
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def read_csv_records(
    directory: str | Path, encoding: str = "utf-8"
) -> tuple[list[str], list[list[str]]]:
    """Return the header and records of the CSV files in a directory, in filename order."""
    files = []
    for path in sorted(Path(directory).glob("*.csv")):
        with path.open(encoding=encoding, newline="") as csv_file:
            files.append(list(csv.reader(csv_file)))
    return files[0][0], [record for records in files for record in records[1:]]


def get_file_fingerprints(
    directory: str | Path, pattern: str = "*.csv"
) -> dict[str, tuple[int, int]]:
    """Map the relative path of each matching file under ``directory`` to its (inode, mtime), to detect rewrites."""
    stats = {
        str(path.relative_to(directory)): path.stat()
        for path in Path(directory).rglob(pattern)
        if path.is_file()
    }
    return {name: (stat.st_ino, stat.st_mtime_ns) for name, stat in stats.items()}


def filing(code: str, year: int, quarter: int = 4, **values) -> dict:
    """Build a consolidated statement for a calendar fiscal year, disclosed 40 days after the period ends."""
    period_type = "FY" if quarter == 4 else f"{quarter}Q"
    period_end = date(year + quarter // 4, quarter * 3 % 12 + 1, 1) - timedelta(days=1)
    row = {
        "disclosure_number": next(_sequence_counter),
        "code": code,
        "disclosed_date": period_end + timedelta(days=40),
        "document_type": f"{period_type}FinancialStatements_Consolidated_JP",
        "period_type": period_type,
        "period_start": date(year, 1, 1),
        "period_end": period_end,
        "fiscal_year_start": date(year, 1, 1),
    }
    for name, value in values.items():
        row[name] = str(value) if name not in row and value is not None else value
    return row


def years(code: str, amount_column: str, values: Sequence) -> list[dict]:
    """Build annual filings starting in 2015."""
    return [
        filing(code, 2015 + index, **{amount_column: value})
        for index, value in enumerate(values)
    ]


def quarters(
    code: str, amount_column: str, values: Sequence, first_quarter: int = 1
) -> list[dict]:
    """Build quarterly filings starting in 2015 from year-to-date values."""
    indexed_values = enumerate(values, start=first_quarter - 1)
    return [
        filing(code, 2015 + index // 4, index % 4 + 1, **{amount_column: value})
        for index, value in indexed_values
    ]


def make_growth_filings(code: str, roe: float = 0.2) -> list[dict]:
    """Build two years of filings that pass both earnings screens and the sales screen."""
    return [
        filing(
            code,
            year,
            quarter,
            eps=eps * scale,
            net_sales=eps * scale * 10**9,
            profit=roe * 1000,
            equity=1000,
        )
        for year, scale in ((2023, 1), (2024, 2))
        for quarter, eps in enumerate((10, 22, 37, 56), start=1)
    ]


def make_quote(code: str, day: date, price: float | None, **values) -> dict:
    return {
        "load_seq": next(_sequence_counter),
        "code": code,
        "quote_date": day,
        **dict.fromkeys(QUOTE_VALUES, price),
    } | values


def make_price_series(
    code: str, closes: Iterable[float | None], start: date = date(2024, 1, 1)
) -> list[dict]:
    """Build quotes for consecutive calendar days."""
    return [
        make_quote(code, start + timedelta(days=index), close)
        for index, close in enumerate(closes)
    ]


def make_feed_row(
    code: str | None,
    date_text: str | None,
    price: float | None,
    on: date = date(2025, 5, 15),
) -> dict:
    row = {
        "feed_seq": next(_sequence_counter),
        "delivery_date": on,
        "code": code,
        "date_text": date_text,
    }
    return row | dict.fromkeys(QUOTE_VALUES, price)


def response(
    endpoint: str,
    code: str | None,
    content: list | str | None,
    status: int | None = 200,
) -> dict:
    """Build a raw API response row from a list of records or a literal response body."""
    return {
        "response_id": next(_sequence_counter),
        "fetched_at": datetime(2025, 5, 15, 6),
        "endpoint": endpoint,
        "requested_code": code,
        "http_status": status,
        "body": (
            json.dumps({endpoint: content}) if isinstance(content, list) else content
        ),
    }


def to_api_record(statement: dict) -> dict:
    """Convert a statement to the provider's format: string values keyed by API field name."""
    return {
        STATEMENT_FIELDS[name]: None if value is None else str(value)
        for name, value in statement.items()
    }


def make_collection_responses(*codes: str) -> list[dict]:
    """Build the API responses for a collection run, using :func:`make_growth_filings` for each of ``codes``."""
    statement_responses = [
        response(
            "statements",
            code,
            [to_api_record(row) for row in make_growth_filings(code)],
        )
        for code in codes
    ]
    return [
        response("info", None, [{"Code": code} for code in codes]),
        *statement_responses,
    ]


def folder(name: str, written_at: datetime = datetime(2025, 3, 9, 2, 30)) -> dict:
    return {"folder_name": name, "written_at": written_at}


def member(folder_name: str, code: str, **overrides) -> dict:
    return {
        "folder_name": folder_name,
        "code": code,
        "company_name": f"{code} Ltd.",
    } | overrides
