"""Generate a small random market dataset full of edge cases. All data, including malformed values, is synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

from growthsieve.schemas import AMOUNTS, QUOTE_VALUE_FIELDS, QUOTE_VALUES
from tests import builders

CODES = [
    "10000",
    "010000",
    " 10000",
    "1149D",
    "1062E0",
    "",
    "ｚ1",
    "𠮷1",
    "a,b",
    *(f"2{n:03}0" for n in range(27)),
]
NAMES = [
    None,
    "",
    " padded ",
    'say "hi", ok',
    "two\nlines",
    "髙橋①",
    "100%s",
    "長" * 300,
    "plain",
    "plain",
]
SECTORS = [None, "", "銀行", "銀行 ", "機械", "機械", "機械"]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "nan",
    "Infinity",
    "1e999",
    "1,250",
    "12d",
    "0x1p3",
    "\t5",
    "5\n",
    "１２",
    "- 1",
]
EDGE_CASE_NUMBERS += ["0", "-0", "0.0", " 12 ", "+5", "5.", ".5", "-1.2E+03"]
EDGE_CASE_DATES = [
    None,
    "",
    "2025",
    "2025-02-30",
    "2025/05/20",
    "2025-05-20 ",
    "2025-05-20\n",
    "２０２５-05-20",
]
LAST_STORED_DAY = date(2025, 5, 14)


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    """Generate and write all input tables except the two file archives."""
    rng = random.Random(seed)
    statements = _generate_statements(rng)
    quotes = _generate_quotes(rng)
    report_folders, report_rows = _generate_reports(rng)
    closure_days = [date(2022, 4, 20) + timedelta(days=offset) for offset in range(45)]
    holidays = [
        *closure_days,
        date(2025, 4, 29),
        date(2025, 5, 3),
        date(2025, 5, 5),
        date(2025, 5, 14),
        date(2025, 5, 30),
    ]
    list_names = ["a/b", "", "x=y%20", "..", "注目", "long" * 100, "plain"]
    watchlists = [
        {"list_name": name, "code": rng.choice([*CODES, None, "?"])}
        for name in list_names
        for _ in range(16)
    ]
    builders.write_tables(
        output_dir,
        companies=[
            _generate_company(rng, code) for code in CODES if rng.random() < 0.9
        ],
        fin_statements=_shuffle_with_duplicates(rng, statements),
        daily_quotes=_shuffle_with_duplicates(rng, quotes),
        quote_feed=_shuffle_with_duplicates(rng, _generate_feed(rng, quotes)),
        api_responses=_responses(rng, statements),
        market_holidays=[
            {"holiday_date": day, "holiday_name": f"closed {day}"} for day in holidays
        ],
        report_folders=report_folders,
        report_rows=_shuffle_with_duplicates(rng, report_rows),
        watchlists=watchlists,
    )


def _shuffle_with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    return rng.sample(rows, len(rows))


def _generate_company(rng: random.Random, code: str) -> dict:
    choices_by_column = {
        "company_name": NAMES,
        "sector": SECTORS,
        "market_code": [None, "0111", "111"],
    }
    return {"code": code} | {
        name: rng.choice(choices) for name, choices in choices_by_column.items()
    }


def _generate_statements(rng: random.Random) -> list[dict]:
    rows = []
    for code in CODES[:-1]:
        growth = rng.choice([2, 2, 2, 1.5, 1.25, 1])
        base = rng.choice([1, 1, 1, 3, 0, -2])
        equity_multiple = rng.choice([4, 5, 9])
        for index in range(
            rng.choice([0, 0, 0, 1, 15, 17]), rng.choice([20, 20, 20, 20, 19])
        ):
            eps = base * growth ** (index // 4) * (10, 22, 37, 56)[index % 4]
            amounts = (
                eps * 1e9 + rng.randint(0, 9),
                eps * 20,
                eps * 10,
                eps,
                abs(eps) * 200,
                eps * 10 * equity_multiple,
            )
            for version in range(rng.choices([0, 1, 2, 3], [1, 30, 4, 1])[0]):
                row = builders.filing(
                    code,
                    2020 + index // 4,
                    index % 4 + 1,
                    **dict(zip(AMOUNTS, amounts)),
                )
                row["disclosed_date"] += timedelta(
                    days=rng.choice([0, 0, 3, 400] if version else [0] * 30 + [700])
                )
                rows.append(_corrupt_statement(rng, row))
    # Assign disclosure numbers independently of dates, so a lower number is often disclosed later.
    for row, disclosure_number in zip(rows, rng.sample(range(2**62), len(rows))):
        row["disclosure_number"] = disclosure_number
    return rows


def _corrupt_statement(rng: random.Random, row: dict) -> dict:
    document_type = row["document_type"]
    corrupt_values = {
        **dict.fromkeys(AMOUNTS, EDGE_CASE_NUMBERS),
        "document_type": [
            None,
            document_type + " ",
            document_type.lower(),
            "Notice",
            "FY" + document_type[2:],
        ],
        "period_type": [None, "", "1q", "1Q", "5Q"],
        "period_end": [None, row["period_end"] - timedelta(days=1)],
        "fiscal_year_start": [None, date(2019, 4, 1)],
    }
    return row | {
        name: rng.choice(values)
        for name, values in corrupt_values.items()
        if rng.random() < 0.025
    }


def _generate_quotes(rng: random.Random) -> list[dict]:
    days = [LAST_STORED_DAY - timedelta(days=offset) for offset in range(190, -1, -1)]
    factors = [{day: rng.gauss(0, 0.03) for day in days} for _ in range(4)]
    rows = []
    for code in CODES[1:]:
        factor_returns, noise = rng.choice(factors), rng.choice([0, 0.01, 0.025, 0.05])
        returns = {day: factor_returns[day] + rng.gauss(0, noise) for day in days}
        if rng.random() < 0.4:
            rows += _generate_price_history(rng, code, returns, dirt=0)
            continue
        quoted_days = days[rng.choice([0, 0, 70, 189]) :][: rng.choice([999, 999, 150])]
        flat_price_days = quoted_days[rng.choice([0, 60, 999, 999]) :]
        returns = {
            day: 0 if day in flat_price_days else returns[day] for day in quoted_days
        }
        rows += _generate_price_history(
            rng, code, returns, dirt=rng.choice([0, 0.01, 0.1])
        )
    return rows


def _generate_price_history(
    rng: random.Random, code: str, returns: dict[date, float], dirt: float
) -> list[dict]:
    """Generate quotes. ``dirt`` controls the rate of missing weekdays, weekend quotes and null or invalid values."""
    price, rows = rng.choice([0.1, 100, 3e5]), []
    for day, daily_return in returns.items():
        if rng.random() < (dirt * 2 if day.weekday() < 5 else 1 - dirt * 3):
            continue
        price *= 1 + daily_return
        for _ in range(rng.choice([1, 1, 1, 3])):
            corrupt_columns = [name for name in QUOTE_VALUES if rng.random() < dirt]
            corrupt_values = {
                name: rng.choice([None, 0.0, -0.0, -4.0]) for name in corrupt_columns
            }
            rows.append(builders.make_quote(code, day, price, **corrupt_values))
    return rows


def _generate_feed(rng: random.Random, quotes: list[dict]) -> list[dict]:
    rows = []
    for _ in range(700):
        day = LAST_STORED_DAY + timedelta(days=rng.randint(-6, 8))
        date_text = rng.choice(
            [str(day)] * 6
            + [f"{day.year}-{day.month}-{day.day}", rng.choice(EDGE_CASE_DATES)]
        )
        code = rng.choice([*CODES, None, "new"])
        delivery_date = date(2025, 5, rng.randint(15, 19))
        rows.append(
            builders.make_feed_row(
                code, date_text, rng.choice([None, 0.0, 7.5]), delivery_date
            )
        )
    for quote in rng.sample(quotes, 150):
        values = {name: quote[name] and quote[name] + 0.0 for name in QUOTE_VALUES}
        rows.append(
            builders.make_feed_row(quote["code"], str(quote["quote_date"]), None)
            | values
        )
    boundary_values = {
        "limit_flag": (-128, 127),
        "lot_size": (0, 128),
        "trade_count": (-32769, 0),
        "turnover_value": (0, 2**31),
    }
    return [
        row | {name: rng.choice(bounds) for name, bounds in boundary_values.items()}
        for row in rows
    ]


def _responses(rng: random.Random, statements: list[dict]) -> list[dict]:
    def make_listing_page() -> list[dict]:
        codes = rng.choices([*CODES, None, 7203], k=25)
        return [
            {"Code": code, "CompanyName": rng.choice(NAMES), "Extra": {"a": [1]}}
            for code in codes
        ] + [{}]

    def make_quote_record(code: str) -> dict:
        raw_values = [1.5, 3, 1e22, True, [1], {"a": 1}, *EDGE_CASE_NUMBERS]
        values = {
            field: rng.choice(raw_values)
            for field in QUOTE_VALUE_FIELDS.values()
            if rng.random() < 0.9
        }
        date_text = rng.choice(["2025-05-15", "2025-5-9", rng.choice(EDGE_CASE_DATES)])
        return {
            "Code": rng.choice([code] * 8 + [None, "10000"]),
            "Date": date_text,
            **values,
        }

    def make_statement_records(code: str) -> list[dict]:
        records = [
            builders.to_api_record(row) for row in statements if row["code"] == code
        ]
        overrides = [
            {"Equity": "1"},
            {"LocalCode": None},
            {"DisclosureNumber": rng.choice(["9" * 20, "-1", "007"])},
        ]
        return records + [record | rng.choice(overrides) for record in records[:2]]

    calls = [("info", None, make_listing_page()) for _ in range(6)] + [
        ("other feed", "10000", [{"a": 1}])
    ]
    for code in [*CODES, *CODES, None]:
        calls += [("daily_quotes", code, [make_quote_record(code) for _ in range(4)])]
        calls += [("statements", code, make_statement_records(code))]
    rows = [builders.response(*call) for call in calls] + [
        _generate_failed_response(rng, *call) for call in calls
    ]
    for row, response_id in zip(rows, rng.sample(range(10**6), len(rows))):
        # This hour is skipped by the daylight saving transition in the test session's time zone.
        row |= {
            "response_id": response_id,
            "fetched_at": datetime(2025, 3, 9, 2)
            + timedelta(minutes=rng.randint(0, 70)),
        }
    return rows


def _generate_failed_response(
    rng: random.Random, endpoint: str, code: str | None, records: list
) -> dict:
    body = json.dumps({endpoint: records})
    if rng.random() < 0.2:
        return builders.response(endpoint, code, body, rng.choice([None, 429, 500]))
    malformed_bodies = [
        None,
        "",
        " ",
        "null",
        "<html>",
        body[:-1],
        body + "x",
        body + "{}",
        body + "]",
        f"[{body}]",
        "{}",
    ]
    schema_variants = [
        json.dumps({endpoint: content})
        for content in ([], None, {}, "[{}]", [*records, None], [1, *records])
    ]
    return builders.response(
        endpoint,
        code,
        rng.choice([*malformed_bodies, *schema_variants, body.replace('"', "'")]),
    )


def _generate_reports(rng: random.Random) -> tuple[list[dict], list[dict]]:
    folder_names = [f"2025-05-{day:02}" for day in (1, 2, 3, 6, 7, 9, 10, 12, 13, 14)]
    folder_names += [
        "2025-5-2",
        "2025-5-8",
        "2025-05-8",
        "2025-02-30",
        "2025-05-11 ",
        "20250511",
        "作業中",
    ]
    report_folders = [
        builders.folder(name, datetime(2025, 3, 9, 2, 30, 5, rng.choice([0, 999_999])))
        for name in folder_names
    ]
    categories = [None, "", "全条件", "全条件", "EPS条件のみ"]
    report_rows = [
        builders.member(
            name, code, company_name=rng.choice(NAMES), category=rng.choice(categories)
        )
        for name in folder_names
        for code in rng.sample(CODES, rng.choice([0, 3, 20, 33, len(CODES)]))
    ]
    return report_folders, report_rows
