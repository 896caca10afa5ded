"""Tests that compare approximate results with exact ones and evaluate trained models on holdout periods."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, when

from growthsieve.models.anomalies import score_filings
from growthsieve.models.eps_growth import predict_growth_probabilities
from growthsieve.models.peer_groups import FEATURES, fundamental_peer_groups
from growthsieve.models.sales_forecast import forecast_sales
from growthsieve.queries import (
    fundamentals,
    fundamentals_sql,
    learning,
    prices,
    prices_sql,
)
from growthsieve.queries.common_sql import is_business_day
from growthsieve.sources.tables import read_table
from tests.builders import filing, quarters, table, years
from tests.compare import assert_rows, connect, collect_sorted_rows


def assert_quantiles(
    estimates: list[tuple], groups: list[tuple], quantiles: tuple[float, ...]
) -> None:
    values_by_key = {tuple(key): np.array(values) for *key, values in groups}
    assert len(estimates) == len(values_by_key)
    for *key, count, low, middle, high in estimates:
        values = values_by_key[tuple(key)]
        assert count == len(values) and low <= middle <= high
        for quantile, estimate in zip(quantiles, (low, middle, high)):
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.01) * count + 1
            assert (values <= estimate).sum() >= (quantile - 0.01) * count - 1


def test_return_on_equity_quantiles(spark, any_market):
    groups_sql = f"""SELECT sector, year(period_end), list(roe)
        FROM ({fundamentals_sql.ANNUAL_ROE}) JOIN companies USING (code) WHERE equity > 0 GROUP BY ALL"""
    estimates = collect_sorted_rows(
        fundamentals.approx_ratio_quantiles(spark, any_market)
    )
    assert_quantiles(
        estimates, connect(any_market).sql(groups_sql).fetchall(), (0.1, 0.5, 0.9)
    )


def test_daily_return_quantiles(spark, any_market):
    groups_sql = f"""SELECT date_trunc('month', quote_date)::DATE, list(daily_return)
        FROM ({prices_sql.DAILY_RETURNS}) GROUP BY ALL"""
    estimates = collect_sorted_rows(prices.approx_return_quantiles(spark, any_market))
    assert_quantiles(
        estimates, connect(any_market).sql(groups_sql).fetchall(), (0.05, 0.5, 0.95)
    )


def test_traded_code_counts(spark, any_market):
    monthly_sql = """SELECT date_trunc('month', quote_date)::DATE, count(DISTINCT quote_date), list(DISTINCT code)
        FROM daily_quotes WHERE volume > 0 GROUP BY ALL ORDER BY 1"""
    estimates = sorted(
        collect_sorted_rows(prices.approx_traded_codes(spark, any_market))
    )
    seen_codes = set()
    for estimate, (month, num_days, codes) in zip(
        estimates, connect(any_market).sql(monthly_sql).fetchall(), strict=True
    ):
        seen_codes.update(codes)
        assert estimate[:2] == (month, num_days)
        assert estimate[2:] == pytest.approx(
            (len(codes), len(seen_codes)), rel=0.05, abs=2
        )


def test_return_peers(spark, any_market):
    vectors_sql = f"""
        WITH days AS (
            SELECT (SELECT max(quote_date) FROM daily_quotes) - back::INT AS quote_date FROM range(400) AS t(back)),
        recent AS (FROM days WHERE {is_business_day("quote_date")} ORDER BY quote_date DESC LIMIT 120)
        SELECT code, list(daily_return ORDER BY quote_date) FROM ({prices_sql.DAILY_RETURNS}) NATURAL JOIN recent
        GROUP BY code HAVING count(*) = 120 AND min(daily_return) < max(daily_return) ORDER BY code"""
    exact_corr = (
        pd.DataFrame(dict(connect(any_market).sql(vectors_sql).fetchall()))
        .corr()
        .round(12)
    )
    top_peers = {code: exact_corr[code].drop(code).nlargest(5) for code in exact_corr}
    expected_pairs = {
        (code, peer)
        for code in exact_corr
        for peer in top_peers[code][top_peers[code] >= 0.7].index
    }
    actual_rows = collect_sorted_rows(prices.similar_return_peers(spark, any_market))
    assert_rows(
        actual_rows,
        [
            (code, peer, float(exact_corr.loc[code, peer]))
            for code, peer, _ in actual_rows
        ],
    )
    assert expected_pairs and len(
        expected_pairs & {row[:2] for row in actual_rows}
    ) >= 0.8 * len(expected_pairs)


def test_peer_groups_have_low_variance_and_ignore_row_order(spark, any_market):
    clusters_df = learning.fundamental_clusters(spark, any_market)
    companies_pdf = clusters_df.toPandas()
    feature_ranks = (companies_pdf[list(FEATURES)].rank(method="min") - 1) / len(
        companies_pdf
    )
    within_cluster_sse = (
        (
            (
                feature_ranks
                - feature_ranks.groupby(companies_pdf.cluster_id).transform("mean")
            )
            ** 2
        )
        .to_numpy()
        .sum()
    )
    assert set(companies_pdf.cluster_id) == set(range(6))
    assert (
        within_cluster_sse
        <= 0.4 * ((feature_ranks - feature_ranks.mean()) ** 2).to_numpy().sum()
    )
    assert_rows(
        fundamental_peer_groups(
            read_table(spark, any_market, "fin_statements").repartition(5, "eps")
        ),
        clusters_df,
    )


def test_identical_companies_share_peer_group(spark):
    financials = {
        "net_sales": 9,
        "operating_profit": 2,
        "profit": 1,
        "total_assets": 20,
        "equity": 5,
    }
    rows = [filing(code, 2024, **financials) for code in "AB"] + [
        filing("incomplete", 2024, profit=1)
    ]
    clusters_df = fundamental_peer_groups(table(spark, "fin_statements", rows))
    assert collect_sorted_rows(clusters_df, "code", "cluster_id") == [
        ("A", 0),
        ("B", 0),
    ]


def test_growth_classifier_beats_base_rate_on_holdout_years(spark, market):
    examples_sql = f"""
        SELECT code, period_end, lead(eps_growth_percent) OVER (PARTITION BY code ORDER BY period_end) > 0.25
        FROM ({fundamentals_sql.ANNUAL_EPS_GROWTH}) QUALIFY eps > 0"""
    examples = connect(market).sql(examples_sql).fetchall()
    predictions = collect_sorted_rows(learning.eps_growth_classifier(spark, market))
    assert_rows(
        [row[:3] for row in predictions],
        [row for row in examples if row[1].year >= 2023],
    )
    base_rate = np.mean(
        [
            label
            for _, period_end, label in examples
            if period_end.year < 2023 and label is not None
        ]
    )
    labels, probabilities = np.array(
        [row[2:] for row in predictions if row[2] is not None], dtype=float
    ).T
    assert len(labels) >= 100 and all(0 <= row[3] <= 1 for row in predictions)
    assert np.mean((probabilities - labels) ** 2) <= 0.8 * np.mean(
        (base_rate - labels) ** 2
    )


def test_sales_forecast_beats_seasonal_naive_baseline_on_holdout_periods(spark, market):
    examples_sql = f"""
        SELECT code, period_end, netsales, lag(netsales, 4) OVER history
        FROM ({fundamentals_sql.QUARTERLY_SALES_GROWTH}) WINDOW history AS (PARTITION BY code ORDER BY period_end)
        QUALIFY count(*) FILTER (netsales > 0) OVER (history ROWS 5 PRECEDING) = 6 AND period_end >= '2024-04-01'"""
    forecasts = collect_sorted_rows(learning.quarterly_sales_forecast(spark, market))
    assert_rows(
        [row[:4] for row in forecasts], connect(market).sql(examples_sql).fetchall()
    )
    actual, naive, predicted = np.array([row[2:] for row in forecasts]).T
    assert len(actual) >= 100 and np.all((predicted > 0) & np.isfinite(predicted))
    assert np.median(abs(predicted / actual - 1)) <= 0.8 * np.median(
        abs(naive / actual - 1)
    )


def test_predictions_do_not_leak_future_data(spark, market):
    statements_df = read_table(spark, market, "fin_statements")
    is_future = col("period_end") >= "2024-12-31"
    perturbed_df = statements_df.withColumn(
        "net_sales", when(is_future, "9e14").otherwise(col("net_sales"))
    )

    def run_models(df):
        forecasts_df = forecast_sales(df, date(2024, 4, 1)).where(
            "period_end = '2024-12-31'"
        )
        probabilities_df = predict_growth_probabilities(df, date(2023, 1, 1)).where(
            ~is_future
        )
        return (
            dict(collect_sorted_rows(forecasts_df, "code", "predicted_sales")),
            probabilities_df,
        )

    (forecasts, probabilities_df), (perturbed_forecasts, perturbed_probabilities_df) = (
        run_models(statements_df),
        run_models(perturbed_df),
    )
    assert forecasts
    assert_rows(
        forecasts.items(), [(code, perturbed_forecasts[code]) for code in forecasts]
    )
    assert_rows(probabilities_df, perturbed_probabilities_df)


def test_classifier_learns_alternating_growth(spark):
    rows = years("junk", "eps", ["n/a", 0, -3, 2, None, 5, "1e999", 7])
    for company in range(30):
        growth_factors = [1.6 if (year + company) % 2 else 0.9 for year in range(8)]
        rows += years(str(company), "eps", np.cumprod(growth_factors).tolist()) * 2
    predictions_df = predict_growth_probabilities(
        table(spark, "fin_statements", rows), date(2020, 1, 1)
    )
    holdout_rows = collect_sorted_rows(
        predictions_df.where("label IS NOT NULL AND code != 'junk'"),
        "label",
        "probability",
    )
    assert len(holdout_rows) == 60 and all(
        abs(probability - label) < 0.2 for label, probability in holdout_rows
    )


def test_forecast_learns_to_discount_noise_despite_unit_errors(spark):
    rng = np.random.default_rng(2)
    rows = quarters("junk", "net_sales", [None, "", 0, -5, "1,000"] * 4)
    for company in range(80):
        year_to_date = (
            (np.array([1, 2, 4, 3]) * 1e6 * rng.lognormal(0, 0.04, (6, 4)))
            .cumsum(axis=1)
            .ravel()
        )
        year_to_date[company % 12] *= 1000 if company % 5 == 0 else 1
        rows += quarters(str(company), "net_sales", year_to_date.tolist())
    statements_df = table(spark, "fin_statements", rows)
    cutoff = date(2020, 1, 1)

    def compute_median_error(forecasts_df):
        errors_df = forecasts_df.where(col("period_end") >= lit(cutoff)).selectExpr(
            "predicted_sales / actual_sales - 1"
        )
        return np.median(np.abs(collect_sorted_rows(errors_df)))

    baseline_df = forecast_sales(statements_df, date(2015, 1, 1))
    assert compute_median_error(
        forecast_sales(statements_df, cutoff)
    ) < 0.95 * compute_median_error(baseline_df)


def test_models_fall_back_to_heuristics_without_training_data(spark):
    earnings_df = table(spark, "fin_statements", years("A", "eps", [1, 2]))
    assert collect_sorted_rows(
        predict_growth_probabilities(earnings_df, date(2016, 1, 1)),
        "label",
        "probability",
    ) == [(None, 2 / 3)]
    sales_df = table(
        spark, "fin_statements", quarters("A", "net_sales", [10, 40, 50, 60, 20, 90])
    )
    assert_rows(
        forecast_sales(sales_df, date(2015, 1, 1)).drop("period_end"),
        [("A", 70.0, 30.0, 60.0)],
    )


@pytest.mark.parametrize("companies", [1, 2])
def test_forecast_trains_on_as_few_as_one_example(spark, companies):
    train_rows = [
        row
        for n in range(companies)
        for row in quarters(str(n), "net_sales", [10, 20, 30, 40, 10, 21 + n / 100])
    ]
    holdout_rows = quarters(
        "later", "net_sales", [10, 20, 30, 40, 10, 20], first_quarter=5
    )
    forecasts_df = forecast_sales(
        table(spark, "fin_statements", train_rows + holdout_rows), date(2017, 1, 1)
    )
    assert forecasts_df.first().predicted_sales == pytest.approx(11, abs=0.01)


def make_steady_filings() -> list[dict]:
    rng, rows = np.random.default_rng(1), []
    for code in "ABCDEFGH":
        for index in range(16):
            scale = 1e9 * 1.08**index * rng.lognormal(0, 0.05)
            quarter = index % 4 + 1
            financials = {
                "net_sales": scale * quarter,
                "total_assets": scale * 5,
                "equity": scale * 2,
                "eps": scale / 1e7,
            }
            financials |= {
                "profit": scale / 10,
                "operating_profit": scale * quarter / 8,
            }
            rows.append(filing(code, 2020 + index // 4, quarter, **financials))
    return rows


def score_with_injected_errors(
    spark, errors: dict[int, tuple[str, float]]
) -> tuple[list, list]:
    """Multiply the given amounts by their error factors and score all filings.

    Return the scores of the corrupted filings in ``errors`` order, and those of the clean filings in descending order.
    """
    rows = make_steady_filings()
    for index, (column_name, factor) in errors.items():
        rows[index][column_name] = str(float(rows[index][column_name]) * factor)
    companies_df = table(
        spark, "companies", [{"code": code, "sector": "機械"} for code in "ABCD"]
    )
    scores = {
        row.disclosure_number: row
        for row in score_filings(
            table(spark, "fin_statements", rows), companies_df
        ).collect()
    }
    corrupted = [scores.pop(rows[index]["disclosure_number"]) for index in errors]
    assert len(scores) == len(rows) - len(errors) and not any(
        row.suspect for row in scores.values()
    )
    return corrupted, sorted(scores.values(), key=lambda row: -row.anomaly_score)


def test_unit_errors_get_highest_anomaly_scores(spark):
    unit_errors = {
        5: ("net_sales", 1000),
        31: ("total_assets", 0.001),
        48: ("equity", 1000),
        70: ("operating_profit", 1000),
    }
    corrupted, clean = score_with_injected_errors(spark, unit_errors)
    assert [(row.suspect_measure, row.looks_like_unit_slip) for row in corrupted] == [
        (column_name, True) for column_name, _ in unit_errors.values()
    ]
    assert min(row.anomaly_score for row in corrupted) > 10 * clean[0].anomaly_score


def test_zero_negative_and_unparseable_amounts_score_above_clean_filings(spark):
    errors = {
        3: ("equity", 0),
        20: ("eps", 0),
        40: ("net_sales", 0),
        60: ("total_assets", -1),
        90: ("profit", np.nan),
    }
    corrupted, clean = score_with_injected_errors(spark, errors)
    expected_faults = [
        "zero_equity",
        "zero_eps",
        "zero_net_sales",
        "negative_total_assets",
        "unreadable_profit",
    ]
    assert [(row.faults, row.suspect) for row in corrupted] == [
        (fault, True) for fault in expected_faults
    ]
    assert min(row.anomaly_score for row in corrupted) > 10 * clean[0].anomaly_score


def test_every_screened_filing_gets_one_finite_anomaly_score(spark, any_market):
    scores = collect_sorted_rows(
        learning.filing_anomaly_scores(spark, any_market),
        "disclosure_number",
        "anomaly_score",
    )
    disclosure_numbers = connect(any_market).sql(
        f"SELECT disclosure_number FROM ({fundamentals_sql.LATEST_QUARTERLY_FILINGS})"
    )
    assert_rows([row[:1] for row in scores], disclosure_numbers.fetchall())
    assert all(0 <= score < np.inf for _, score in scores)
