"""Tests for classifying raw API responses by outcome. The corrupted bodies are synthetic."""

import json

from growthsieve.sources.responses import (
    deduplicate_companies,
    distinct_disclosures,
    extract_statements,
    extract_listing_records,
    outcome,
    classify_responses,
    undisplaced_disclosures,
)
from tests.builders import response, table
from tests.compare import assert_rows, collect_sorted_rows


def reference_outcome(body: str) -> str:
    try:
        document = json.loads(body)
    except ValueError:
        return "malformed"
    if not isinstance(document, dict):
        return "malformed"
    records = document.get("info")
    has_records = (
        isinstance(records, list)
        and records
        and all(isinstance(record, dict) for record in records)
    )
    return "usable" if has_records else "empty"


def test_classification_matches_strict_parser_for_single_character_corruptions(spark):
    body = r' {"a":[1,{}],"info":[{"Code":"ア\n","N":-1.5e3},{"Code":null,"B":true}],"z":"x"} '
    bodies = {
        body[:offset] + inserted + body[offset + num_removed :]
        for offset in range(len(body))
        for inserted in ["", *"{}[]\",:\\0x\n'/"]
        for num_removed in (0, 1, len(body))
    }
    responses_df = table(
        spark, "api_responses", [response("info", None, text) for text in bodies]
    )
    assert_rows(
        responses_df.select("body", outcome()),
        [(text, reference_outcome(text)) for text in bodies],
    )


def test_extra_and_duplicate_json_keys_are_tolerated(spark):
    body = '{"statements":7,"info":[{"Code":"A","CompanyName":"x","CompanyName":"y","Deep":[[{}]]}],"next":"2"}'
    responses = classify_responses(
        table(spark, "api_responses", [response("info", None, body)]), "info"
    )
    assert collect_sorted_rows(
        extract_listing_records(responses), "code", "company_name", "extra_fields"
    ) == [("A", "y", [("Deep", "[[{}]]")])]


def test_numbers_keep_full_precision_at_any_nesting_level(spark):
    numbers = [
        "1234567890123456.78",
        "1e400",
        "-1E-400",
        "0." + "1234567890" * 5,
        "9007199254740993.0",
        "2e23",
    ]
    json_strings = [
        r'"1234567890123456.78"',
        r'"a\" 1e400 \\"',
        r'"1e5\\\" :0.12345678901234567890"',
    ]
    json_strings.append('"' + "x" * 100_000 + '"')
    fields = {
        f"n{index}": text
        for index, text in enumerate(
            [*numbers, *json_strings, "12.5", "-7", "true", "1" * 30]
        )
    }
    fields |= {
        "1e5": '{"deep":[' + ",".join(numbers) + ',"1e400",false]}',
        "CompanyName": numbers[0],
    }
    record = (
        '{"Code":"A","n0":1e999,'
        + ",".join(f'"{name}" : {text}' for name, text in fields.items())
        + "}"
    )
    bodies = [
        f'{{"info":[{record}]}}',
        '{"info":[{"Code":"B","n":1234567890123456.7.8}]}',
        '{"info":[{"n":1e}]}',
    ]
    responses = classify_responses(
        table(
            spark, "api_responses", [response("info", None, body) for body in bodies]
        ),
        "info",
    )
    (row,) = extract_listing_records(responses).collect()
    expected = {
        name: json.loads(text) if text[0] == '"' else text
        for name, text in fields.items()
    }
    assert row.extra_fields | {"CompanyName": row.company_name} == expected
    assert collect_sorted_rows(responses.rejected(), "reason") == [("malformed",)] * 2


def test_deduplicate_companies_keeps_last_record_without_merging_fields(spark):
    first_response = response(
        "info",
        None,
        [{"Code": "B"}, {"Code": "A", "CompanyName": "old", "MarketCode": "0111"}],
    )
    page = [
        {"Code": "A", "CompanyName": "new"},
        {"Code": "B"},
        {"Code": "B", "MarketCode": "1"},
    ]
    second_response = response("info", None, page)
    failed_response = response(
        "info", None, [{"Code": "A", "CompanyName": "error page"}], status=500
    )
    companies_df = deduplicate_companies(
        extract_listing_records(
            classify_responses(
                table(
                    spark,
                    "api_responses",
                    [failed_response, second_response, first_response],
                ),
                "info",
            )
        )
    )
    assert collect_sorted_rows(companies_df.drop("extra_fields")) == [
        ("A", "new", None, None),
        ("B", None, None, "1"),
    ]


def test_duplicate_disclosure_numbers_keep_last_record_with_non_null_code(spark):
    def make_record(disclosure_number: str, code: str | None, eps: str) -> dict:
        return {
            "DisclosureNumber": disclosure_number,
            "LocalCode": code,
            "EarningsPerShare": eps,
        }

    company_a_records = [
        make_record("2", "A", "first"),
        make_record("2", "A", "second"),
        make_record("1", "A", "old"),
    ]
    earlier_response = response("statements", "A", company_a_records)
    later_response = response(
        "statements",
        "B",
        [
            make_record("01", "B", "moved"),
            make_record("2", None, "?"),
            make_record("3", "B", "only"),
        ],
    )
    companies_df = table(spark, "companies", [{"code": "A"}, {"code": "B"}])
    statements_df = extract_statements(
        classify_responses(
            table(spark, "api_responses", [later_response, earlier_response]),
            "statements",
        ),
        companies_df,
    )
    for deduplicate in (distinct_disclosures, undisplaced_disclosures):
        assert collect_sorted_rows(
            deduplicate(statements_df), "disclosure_number", "eps"
        ) == [(1, "moved"), (2, "second"), (3, "only")]
