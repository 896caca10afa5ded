"""Machine learning queries over financial statements."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from growthsieve.models.anomalies import score_filings
from growthsieve.models.eps_growth import predict_growth_probabilities
from growthsieve.models.peer_groups import fundamental_peer_groups
from growthsieve.models.sales_forecast import forecast_sales
from growthsieve.sources.tables import read_table


def fundamental_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster companies into six peer groups by profitability, solvency and efficiency."""
    return fundamental_peer_groups(read_table(spark, sf_dir, "fin_statements"))


def eps_growth_classifier(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2023, 1, 1)
) -> DataFrame:
    """Predict the probability that next year's EPS growth exceeds 25%, for years from ``cutoff`` onward."""
    return predict_growth_probabilities(
        read_table(spark, sf_dir, "fin_statements"), cutoff
    )


def quarterly_sales_forecast(
    spark: SparkSession, sf_dir: str, cutoff: date = date(2024, 4, 1)
) -> DataFrame:
    """Return one-quarter-ahead sales forecasts alongside actuals, for quarters from ``cutoff`` onward."""
    return forecast_sales(read_table(spark, sf_dir, "fin_statements"), cutoff)


def filing_anomaly_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each filing for likely unit or data errors, relative to its company and sector."""
    return score_filings(
        read_table(spark, sf_dir, "fin_statements"),
        read_table(spark, sf_dir, "companies"),
    )
