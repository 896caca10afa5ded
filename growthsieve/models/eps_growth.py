"""Predict the probability of high growth in a profitable company's next annual earnings per share (EPS)."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import coalesce, col, count, count_if, exp, lead, lit

from growthsieve.execution import materialize
from growthsieve.functions.arithmetic import clamp, positive_or_null
from growthsieve.models.linear import linear_score, with_feature_vector
from growthsieve.operators.filings import ANNUAL, get_current_filings
from growthsieve.operators.growth import build_metric_panel

FEATURES = (
    "eps_growth",
    "grew_fast",
    "fast_year_share",
    "sales_growth",
    "return_on_equity",
    "no_growth_figure",
)
_RIDGE_PENALTY = 0.03


def build_growth_examples(statements: DataFrame, threshold: float = 0.25) -> DataFrame:
    """Return the :data:`FEATURES` and ``label`` for each annual filing with positive EPS.

    The label is whether EPS growth in the company's next filing exceeds ``threshold``, or null if there is no
    next filing. Features use only the filing itself and earlier periods. Ratios are clamped, since growth from
    a tiny base is extreme and uninformative; missing ratios are imputed with roughly typical market values.
    """
    company_window = Window.partitionBy("code").orderBy("period_end")

    def growth_rate(metric: str) -> Column:
        return positive_or_null(metric) / positive_or_null(f"{metric}_before") - 1

    is_high_growth = growth_rate("eps") > threshold
    features = (
        coalesce(clamp(growth_rate("eps"), -0.5, 0.6), lit(0.15)),
        coalesce(is_high_growth.cast("double"), lit(0.5)),
        (count_if(is_high_growth).over(company_window) + 0.5)
        / (count(is_high_growth).over(company_window) + 1),
        coalesce(clamp(growth_rate("netsales"), -0.3, 0.5), lit(0.15)),
        coalesce(clamp(col("profit") / positive_or_null("equity"), 0.0, 0.4), lit(0.1)),
        is_high_growth.isNull().cast("double"),
    )
    next_eps_growth = lead("eps_growth_percent").over(company_window)
    return (
        build_metric_panel(get_current_filings(statements, ANNUAL))
        .withColumns(
            {
                "label": next_eps_growth > threshold,
                **dict(zip(FEATURES, features, strict=True)),
            }
        )
        .filter(col("eps") > 0)
        .select("code", "period_end", "label", *FEATURES)
    )


def predict_growth_probabilities(
    statements: DataFrame, cutoff: date, threshold: float = 0.25
) -> DataFrame:
    """Fit a logistic regression on the periods before ``cutoff`` and score the periods on or after it.

    If the training data does not contain both classes, every example gets the Laplace-smoothed positive rate instead.
    """
    examples_df = materialize(build_growth_examples(statements, threshold))
    is_before_cutoff = col("period_end") < lit(cutoff)
    train_df = examples_df.filter(is_before_cutoff & col("label").isNotNull())
    num_examples, num_positive = train_df.agg(count("*"), count_if("label")).first()
    if 0 < num_positive < num_examples:
        assembled_df = with_feature_vector(train_df, FEATURES).withColumn(
            "label", col("label").cast("double")
        )
        model = LogisticRegression(regParam=_RIDGE_PENALTY, tol=1e-4).fit(assembled_df)
        probability = 1 / (1 + exp(-linear_score(model, FEATURES)))
    else:
        probability = lit((num_positive + 1) / (num_examples + 2))
    return examples_df.filter(~is_before_cutoff).select(
        "code", "period_end", "label", probability.alias("probability")
    )
