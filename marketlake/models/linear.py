"""Linear models, fitted with Spark ML and returned as plain column expressions.

Scoring needs no feature vectors and stays within whole-stage codegen. Coefficients are rounded to
six decimal places to remove noise caused by floating-point summation order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, lit

_RIDGE_PENALTY = 0.001


def _fit(
    estimator: LogisticRegression | LinearRegression,
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
) -> Column:
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    model = estimator.fit(assembled.withColumn("label", label.cast("double")))
    score = lit(round(model.intercept, 6))
    for name, weight in zip(features, model.coefficients.toArray().tolist()):
        score += col(name) * round(weight, 6)
    return score


def fit_logistic_regression(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return its probability, or 0.5 if ``examples`` is empty."""
    if examples.isEmpty():
        return lit(0.5)
    return 1 / (
        1
        + exp(
            -_fit(
                LogisticRegression(regParam=_RIDGE_PENALTY), examples, features, label
            )
        )
    )


def fit_linear_regression(
    examples: DataFrame, features: Sequence[str], label: Column, fallback: Column
) -> Column:
    """Fit by least squares and return the prediction, or ``fallback`` if ``examples`` is empty."""
    if examples.isEmpty():
        return fallback
    return _fit(LinearRegression(solver="normal"), examples, features, label)
