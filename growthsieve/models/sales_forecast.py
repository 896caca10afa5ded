"""One-quarter-ahead sales forecast for each company."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, lit, log

from growthsieve.execution import materialize
from growthsieve.functions.arithmetic import clamp
from growthsieve.models.linear import linear_score, with_feature_vector
from growthsieve.operators.filings import QUARTERLY, get_current_filings
from growthsieve.operators.growth import build_metric_panel

# Lagged quarterly sales, each as a log ratio to sales in the target quarter of the previous year.
FEATURES = {f"back_{lag}": lag for lag in (1, 2, 3, 5)}
# The log error that halves a training example's weight, and the cap on the predicted log change.
_TYPICAL_ERROR, _LARGEST_CHANGE = 0.1, 10.0
_RIDGE_PENALTY = 1e-4


def build_forecast_examples(statements: DataFrame) -> DataFrame:
    """Build :data:`FEATURES` for each quarter where it and the five preceding quarters have positive sales."""
    company_window = Window.partitionBy("code").orderBy("period_end")
    lagged_sales = {
        f"sales_{lag}": F.lag("netsales", lag).over(company_window) for lag in range(6)
    }
    examples = build_metric_panel(
        get_current_filings(statements, QUARTERLY)
    ).withColumns(lagged_sales)
    for name in lagged_sales:
        examples = examples.filter(col(name) > 0)
    return examples.select(
        "code",
        "period_end",
        col("sales_0").alias("actual_sales"),
        col("sales_4").alias("naive_sales"),
        *[
            (log(f"sales_{lag}") - log("sales_4")).alias(name)
            for name, lag in FEATURES.items()
        ],
    )


def forecast_sales(statements: DataFrame, cutoff: date) -> DataFrame:
    """Train on the quarters before ``cutoff`` and predict sales for those on or after it.

    The seasonal baseline is the same quarter a year ago, scaled by the previous quarter's year-over-year growth.
    A linear regression is fitted to the baseline's residuals. Unit errors and missing quarters would dominate
    least squares, so examples with large residuals or extreme features are down-weighted.
    There is no minimum training set size; the baseline is left uncorrected only if the training set is empty.
    """
    examples = materialize(build_forecast_examples(statements))
    is_training = col("period_end") < lit(cutoff)
    log_change = col("back_1") - col("back_5")
    residual = log("actual_sales") - log("naive_sales") - log_change
    leverage = 1 + sum(col(name) ** 2 for name in FEATURES)
    training_df = examples.filter(is_training).withColumns(
        {
            "error": residual,
            "weight": 1 / (1 + (residual / _TYPICAL_ERROR) ** 2) / leverage**2,
        }
    )
    if not training_df.isEmpty():
        estimator = LinearRegression(
            labelCol="error",
            weightCol="weight",
            regParam=_RIDGE_PENALTY,
            solver="normal",
        )
        log_change += linear_score(
            estimator.fit(with_feature_vector(training_df, FEATURES)), FEATURES
        )
    forecast = col("naive_sales") * exp(
        clamp(log_change, -_LARGEST_CHANGE, _LARGEST_CHANGE)
    )
    return (
        examples.filter(~is_training)
        .withColumn("predicted_sales", forecast)
        .drop(*FEATURES)
    )
