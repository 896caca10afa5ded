"""Tests for the stock screens using hand-calculated filing histories, listed oldest value first."""

import math
from datetime import date

import pytest
from pyspark.sql.functions import desc, year

from growthsieve.operators import reports, screens
from growthsieve.operators.filings import (
    ANNUAL,
    QUARTERLY,
    get_current_filings,
    filter_disclosed_as_of,
)
from growthsieve.operators.growth import (
    GrowthConfig,
    build_metric_panel,
    compute_trailing_growth,
    compute_ttm_metrics,
)
from growthsieve.operators.point_in_time import get_month_end_cohorts
from growthsieve.operators.screens import ALL_CONDITIONS, EPS_ONLY, OTHER, Criteria
from growthsieve.queries.screening import screen_threshold_sweep
from growthsieve.queries.screening_sql import SCREEN_THRESHOLD_SWEEP
from growthsieve.sources.tables import read_table
from tests.builders import (
    filing,
    make_growth_filings,
    quarters,
    table,
    write_tables,
    years,
)
from tests.compare import assert_matches_sql, assert_rows, collect_sorted_rows


def get_passing_codes(
    spark, screen, histories: list[list[dict]], criteria: Criteria = Criteria()
) -> set[str]:
    statements_df = table(
        spark, "fin_statements", [row for history in histories for row in history]
    )
    return {
        code for (code,) in collect_sorted_rows(screen(statements_df, criteria), "code")
    }


def test_annual_earnings_screen(spark):
    histories = [
        years("steady", "eps", [10, 13, 17, 22]),
        years("exactly 25%", "eps", [64, 80, 100, 125]),
        years("short", "eps", [10, 13]),
        years("lone", "eps", [10]),
        years("from zero", "eps", [0, 10, 13, 17]),
        years("from junk", "eps", ["n/a", 10, 13, 17]),
        years("from a loss", "eps", [-5, 10, 13, 17]),
        years("recent loss", "eps", [10, 13, -1, 22]),
        years("old slump", "eps", [99, 10, 13, 17, 22]),
    ]
    full_history_codes = {"steady", "old slump"}
    assert get_passing_codes(
        spark, screens.annual_eps_growers, histories
    ) == full_history_codes | {"short", "from zero", "from junk"}
    strict_criteria = Criteria(
        min_annual_periods=3, rules=GrowthConfig(null_on_zero=True)
    )
    assert (
        get_passing_codes(spark, screens.annual_eps_growers, histories, strict_criteria)
        == full_history_codes
    )


def test_quarterly_earnings_screen(spark):
    histories = [
        quarters("accelerating", "eps", [10, 22, 37, 56]),
        quarters("three filings", "eps", [10, 22, 37]),
        quarters("equal steps", "eps", [10, 20, 30, 40]),
        quarters("slowing", "eps", [10, 30, 45, 58]),
        quarters("new year", "eps", [10, 22, 37, 56, 25]),
    ]
    assert get_passing_codes(spark, screens.quarterly_eps_growers, histories) == {
        "accelerating"
    }
    two_quarter_criteria = Criteria(rules=GrowthConfig(lookback=2))
    assert get_passing_codes(
        spark, screens.quarterly_eps_growers, histories, two_quarter_criteria
    ) == {"accelerating", "three filings"}


def test_quarterly_earnings_screen_supports_yoy_growth(spark):
    history = quarters("seasonal", "eps", [10, 15, 35, 40, 20, 30, 65, 95])
    yoy_criteria = Criteria(rules=GrowthConfig(quarter_lag=4, single_quarter_eps=True))
    assert get_passing_codes(spark, screens.quarterly_eps_growers, [history]) == set()
    assert get_passing_codes(
        spark, screens.quarterly_eps_growers, [history], yoy_criteria
    ) == {"seasonal"}


def test_sales_screen(spark):
    histories = [
        quarters("steady", "net_sales", [100, 210, 325, 445]),
        quarters("late jump", "net_sales", [100, 190, 270, 390]),
        quarters("exactly 25%", "net_sales", [100, 190, 270, 370]),
        quarters("zero over zero", "net_sales", [100, 100, 100, 100]),
        quarters("from mid-year", "net_sales", [200, 330, 500], first_quarter=2),
        quarters("lone", "net_sales", [100]),
    ]
    expected = {"steady", "late jump", "zero over zero", "from mid-year"}
    assert get_passing_codes(spark, screens.sales_growers, histories) == expected


def test_return_on_equity_screen(spark):
    cases = {
        "high": (16, 100),
        "exactly 15%": (15, 100),
        "no equity": (5, 0),
        "nothing": (0, 0),
        "insolvent": (-1, -2),
    }
    histories = [
        [filing(code, 2024, profit=profit, equity=equity)]
        for code, (profit, equity) in cases.items()
    ]
    histories.append(
        [
            filing("faded", 2023, profit=50, equity=100),
            filing("faded", 2024, profit=1, equity=100),
        ]
    )
    assert get_passing_codes(spark, screens.high_roe_companies, histories) == {
        "high",
        "no equity",
        "nothing",
        "insolvent",
    }
    assert get_passing_codes(
        spark,
        screens.high_roe_companies,
        histories,
        Criteria(require_positive_equity=True),
    ) == {"high"}


def test_restatement_replaces_entire_filing_only_within_its_series(spark):
    original = filing("A", 2024, eps=1, equity=9)
    restated = filing("A", 2024, eps=2)
    mistyped = filing(
        "A", 2024, eps=3, document_type="FYFinancialStatements_Consolidated_JP "
    )
    dividend_notice = filing("A", 2024, eps=4, document_type="DividendNotice")
    statements_df = table(
        spark,
        "fin_statements",
        [original, restated, restated, mistyped, dividend_notice],
    )
    current_df = get_current_filings(statements_df).select("series", "eps", "equity")
    assert_rows(current_df, [(ANNUAL, 2.0, None), (QUARTERLY, 3.0, None)])


def test_single_quarter_sales_sum_to_annual_total(spark):
    statements_df = table(
        spark,
        "fin_statements",
        quarters("A", "net_sales", [5, 12, 10, 30, 7, 20, 21, 50]),
    )
    panel_df = build_metric_panel(get_current_filings(statements_df, QUARTERLY))
    assert_rows(
        panel_df.groupBy(year("period_end")).sum("netsales"),
        [(2015, 30.0), (2016, 50.0)],
    )


def test_ttm_sales_handle_missing_quarter(spark):
    rows = quarters("A", "net_sales", [1, 3, 6, 10, 5, 11, 18])
    del rows[5]
    ttm_df = compute_ttm_metrics(
        get_current_filings(table(spark, "fin_statements", rows), QUARTERLY)
    )
    assert [
        total
        for _, total in sorted(collect_sorted_rows(ttm_df, "period_end", "ttm_sales"))
    ] == [None, None, None, 10, 14, 22]


def test_nan_propagates_to_trailing_mean_but_not_min_or_max(spark):
    statements_df = table(spark, "fin_statements", years("A", "eps", [4, 0, 0]))
    stats_df = compute_trailing_growth(
        build_metric_panel(get_current_filings(statements_df, ANNUAL))
    )
    assert_rows(stats_df, [("A", "annual_eps", 3, 2, -1.0, math.nan, -1.0)])


def test_categories_and_shortlist(spark):
    rows = [
        *make_growth_filings("A", 0.2),
        *make_growth_filings("B unlisted", 0.3),
        *make_growth_filings("C", 0.4),
        *make_growth_filings("D", 0.1),
        filing("E", 2024, 1),
    ]
    screened_df = screens.screen_companies(table(spark, "fin_statements", rows))
    companies_df = table(spark, "companies", [{"code": code} for code in "ACDE"])
    categories = [
        category for _, category in collect_sorted_rows(screened_df, "code", "category")
    ]
    assert categories == [ALL_CONDITIONS] * 3 + [EPS_ONLY, OTHER]
    assert collect_sorted_rows(
        reports.build_shortlist(screened_df, companies_df, 3), "code", "list_position"
    ) == [("A", 1), ("C", 3)]
    top_roe_df = reports.build_shortlist(
        screened_df, companies_df, 2, order=[desc("roe")]
    )
    assert collect_sorted_rows(top_roe_df, "code", "list_position") == [("C", 1)]


def test_sweep_uses_strict_thresholds_and_excludes_single_annual_filing(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        fin_statements=[
            *make_growth_filings("A", roe=0.2),
            *make_growth_filings("one year")[:4],
        ],
    )
    sweep_df = screen_threshold_sweep(spark, data_dir)
    assert collect_sorted_rows(
        sweep_df.filter("growth_pct = 25 AND roe_pct IN (15, 20)")
    ) == [(25, 15, 1, 1), (25, 20, 1, 0)]
    assert_matches_sql(sweep_df, SCREEN_THRESHOLD_SWEEP, data_dir)


def test_composite_score_rewards_high_roe_but_not_zero_equity(spark):
    zero_equity_rows = [
        row | {"equity": "0"} for row in make_growth_filings("no equity")
    ]
    rows = [
        *make_growth_filings("weak", 0.16),
        *make_growth_filings("twin", 0.3),
        *make_growth_filings("strong", 0.3),
        *zero_equity_rows,
    ]
    companies_df = table(
        spark, "companies", [{"code": code} for code in {row["code"] for row in rows}]
    )
    ranked_df = reports.rank_by_composite_score(
        screens.screen_companies(table(spark, "fin_statements", rows)), companies_df
    )
    assert dict(collect_sorted_rows(ranked_df, "code", "score_rank")) == {
        "strong": 1,
        "twin": 1,
        "weak": 3,
        "no equity": 3,
    }


@pytest.mark.parametrize(
    "rules",
    [GrowthConfig(lookback=1), GrowthConfig(quarter_lag=4, single_quarter_eps=True)],
)
def test_month_end_cohorts_match_point_in_time_screening_with_custom_config(
    spark, awkward_market, rules
):
    statements_df = read_table(spark, awkward_market, "fin_statements")
    criteria = Criteria(rules=rules)
    cohort_rows = collect_sorted_rows(
        get_month_end_cohorts(statements_df, criteria), "as_of_date", "code", "category"
    )
    for as_of_date in (date(2023, 2, 28), date(2025, 3, 31)):
        as_of_df = screens.screen_companies(
            filter_disclosed_as_of(statements_df, as_of_date), criteria
        ).filter("eps_cohort")
        expected = collect_sorted_rows(as_of_df, "code", "category")
        assert expected
        assert_rows([row[1:] for row in cohort_rows if row[0] == as_of_date], expected)


def test_growth_config_rejects_zero_lookback():
    with pytest.raises(ValueError, match="at least 1"):
        GrowthConfig(lookback=0)
