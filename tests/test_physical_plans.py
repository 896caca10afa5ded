"""Tests for the physical plan properties that determine whether queries scale."""

import re

import pytest

from growthsieve import execution
from growthsieve.cli import discover_queries
from growthsieve.sources.csv_files import QUOTE_CSV, get_accepted_rows, split_records
from growthsieve.sources.responses import QUOTES, extract_quotes, classify_responses
from growthsieve.sources.tables import read_table

QUERIES = discover_queries()
# Maximum number of shuffles per query when no table is small enough to broadcast.
SHUFFLE_BUDGETS = {
    "financial_ratios": 1,
    "latest_quarterly_filings": 1,
    "quarterly_sales_growth": 2,
    "trailing_growth_stats": 2,
    "screen_flags": 2,
    "screen_threshold_sweep": 3,
    "latest_company_metrics": 3,
    "moving_averages": 2,
    "moving_average_crossovers": 2,
    "missing_quote_spells": 2,
    "approx_traded_codes": 2,
    "earnings_price_reaction": 3,
    "daily_valuation": 4,
    "market_breadth": 4,
    "cohort_changes": 3,
}


@pytest.fixture
def plan_of(spark, market, capsys):
    def explain_query(name: str) -> str:
        QUERIES[name](spark, market).explain("formatted")
        return capsys.readouterr().out

    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield explain_query
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize("name", SHUFFLE_BUDGETS)
def test_query_runs_in_jvm_within_shuffle_budget(plan_of, name):
    plan = plan_of(name)
    assert not re.search("Python|Arrow|Pandas|CartesianProduct|NestedLoop", plan)
    assert (
        len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))
        <= SHUFFLE_BUDGETS[name]
    )


def test_all_four_screens_share_one_filtered_scan(plan_of):
    plan = plan_of("screen_flags")
    (read_schema,) = re.findall("ReadSchema: (.*)", plan)
    assert "StringContains(document_type" in plan
    assert "total_assets" not in read_schema and "SortAggregate" not in plan


def test_indicators_prune_columns_and_deduplicate_before_shuffle(plan_of):
    plan = plan_of("moving_averages")
    assert (
        "ReadSchema: struct<load_seq:bigint,code:string,quote_date:date,adj_close:double>"
        in plan
    )
    assert "partial_max_by" in plan


def test_sector_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 5, Partial", plan_of("momentum_leaders"))


@pytest.mark.parametrize("broadcast_limit", [execution.MAX_BROADCAST_ROWS, -1])
def test_response_bodies_are_never_shuffled_or_sorted(
    spark, market, plan_of, capsys, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(execution, "MAX_BROADCAST_ROWS", broadcast_limit)
    responses = classify_responses(read_table(spark, market, "api_responses"), QUOTES)
    extract_quotes(responses, read_table(spark, market, "companies")).explain(
        "formatted"
    )
    exchange_and_sort_nodes = re.findall(
        r"^\(\d+\) \w*(?:Exchange|Sort)\b.*\nInput.*",
        capsys.readouterr().out,
        re.MULTILINE,
    )
    assert exchange_and_sort_nodes and not any(
        "body" in node for node in exchange_and_sort_nodes
    )


def test_correlations_build_tiles_once(plan_of):
    main_plan = plan_of("watchlist_correlations").partition("Subqueries")[0]
    assert len(re.findall(r"^\(\d+\) Exchange", main_plan, re.MULTILINE)) <= 8


def test_csv_quote_cast_codegen_stays_under_jit_method_size_limit(
    spark, market, capsys
):
    get_accepted_rows(
        split_records(read_table(spark, market, "csv_files"), QUOTE_CSV), QUOTE_CSV
    ).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8000
    )
