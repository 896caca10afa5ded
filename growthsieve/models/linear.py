"""Helpers for using named feature columns with MLlib linear models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def with_feature_vector(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Assemble ``feature_cols`` into the ``features`` vector column that MLlib estimators expect."""
    return VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform(df)


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, feature_cols: Sequence[str]
) -> Column:
    """Return a fitted model's linear predictor as a column expression, so scoring needs no vectors or model object."""
    terms = (
        col(name) * float(weight)
        for name, weight in zip(feature_cols, model.coefficients, strict=True)
    )
    return sum(terms, lit(model.intercept))
