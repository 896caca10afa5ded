"""Tests for the parsing and arithmetic column functions against pure-Python reference results."""

import itertools
import math
from datetime import date

from pyspark.sql.functions import lit

from growthsieve.functions.arithmetic import clamp, ieee_divide, max_skipping_nan
from growthsieve.functions.parsing import (
    grouped_number,
    readable_date,
    readable_id,
    readable_number,
)
from tests.compare import assert_rows
from tests.plain import reference_parse_number


def check_parser(spark, parser, expected: dict) -> None:
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert_rows(input_df.select("text", parser("text")), expected.items())


def test_readable_number_matches_reference_parser_on_all_short_strings(spark):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in itertools.product("01.-+e dx\t/", repeat=length)
    ]
    texts += [
        None,
        "NaN",
        "-Infinity",
        "inf",
        "1e999",
        "0x1p3",
        "0X1P3",
        "1,250",
        "１",
        "5\n",
        "5\0",
        "1f",
        "1_0",
    ]
    check_parser(
        spark, readable_number, {text: reference_parse_number(text) for text in texts}
    )


def test_grouped_number_strips_all_commas(spark):
    check_parser(
        spark,
        grouped_number,
        {"1,234,567.5": 1234567.5, "12": 12.0, ",": None, None: None},
    )


def test_readable_date_accepts_only_valid_year_month_day_dates(spark):
    invalid_cases = [
        "2025-02-30",
        "2025/05/20",
        "2025",
        "2025-03",
        " 2025-03-07",
        "2025-03-07\n",
        "0000-01-01",
        "",
        None,
    ]
    valid_cases = {"2025-3-7": date(2025, 3, 7), "2024-02-29": date(2024, 2, 29)}
    check_parser(spark, readable_date, valid_cases | dict.fromkeys(invalid_cases))


def test_readable_id_accepts_only_digits_within_bigint_range(spark):
    invalid_cases = dict.fromkeys([str(2**63), "-1", "+1", " 1", "1.0", ""])
    check_parser(
        spark, readable_id, {"007": 7, str(2**63 - 1): 2**63 - 1} | invalid_cases
    )


def test_division_by_zero_takes_sign_of_dividend(spark):
    cases = [
        (6.0, 3.0, 2.0),
        (5.0, 0.0, math.inf),
        (5.0, -0.0, math.inf),
        (-5.0, 0.0, -math.inf),
    ]
    cases += [(0.0, 0.0, math.nan), (None, 0.0, None), (1.0, None, None)]
    operands_df = spark.createDataFrame(
        [case[:2] for case in cases], "a double, b double"
    )
    assert_rows(operands_df.select("*", ieee_divide("a", "b")), cases)


def test_max_skips_nan_unless_all_non_null_values_are_nan(spark):
    rows = [
        ("mixed", 1.0),
        ("mixed", math.nan),
        ("mixed", None),
        ("nan", math.nan),
        ("null", None),
    ]
    max_df = (
        spark.createDataFrame(rows, "kind string, x double")
        .groupBy("kind")
        .agg(max_skipping_nan("x"))
    )
    assert_rows(max_df, [("mixed", 1.0), ("nan", math.nan), ("null", None)])


def test_clamp_returns_null_for_null_and_nan(spark):
    clamped_cols = [
        clamp(lit(value).cast("double"), 0.0, 1.0)
        for value in (-math.inf, 0.5, 7.0, math.nan, None)
    ]
    assert tuple(spark.range(1).select(*clamped_cols).first()) == (
        0.0,
        0.5,
        1.0,
        None,
        None,
    )
