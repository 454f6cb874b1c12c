"""Linear and logistic models: fitted on the cluster, saved as a one-row table, scored as SQL."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotewright.functions.columns import comma_separated, project
from quotewright.sources.scratch import materialise
from quotewright.sources.tables import Table


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature column."""

    intercept: float
    weights: dict[str, float]

    @property
    def value(self) -> str:
        """SQL expression for the linear predictor over the feature columns."""
        terms = "".join(
            f" + {weight!r}D * {feature}" for feature, weight in self.weights.items()
        )
        return f"({self.intercept!r}D{terms})"

    @property
    def probability(self) -> str:
        """SQL expression that applies the logistic function to the linear predictor."""
        return f"(1 / (1 + exp(-{self.value})))"

    def save(self, table: Table) -> None:
        coefficients = {"intercept": self.intercept, **self.weights}
        table.replace(
            table.spark.sql(
                "SELECT "
                + comma_separated(
                    f"{value!r}D AS {name}" for name, value in coefficients.items()
                )
            )
        )

    @classmethod
    def load(cls, table: Table) -> LinearModel:
        [coefficients] = (row.asDict() for row in table.read().collect())
        return cls(coefficients.pop("intercept"), coefficients)


def fit_least_squares(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str
) -> LinearModel:
    """Fit ordinary least squares with an intercept, returning the minimum-norm solution.

    A single aggregation builds the normal equations, whose size depends only on the number of features.
    """
    terms = ["1D", *feature_cols]
    [sums] = examples.selectExpr(
        *(f"coalesce(sum({a} * {b}), 0D)" for a in terms for b in [*terms, label_col])
    ).collect()
    equations = np.reshape(sums, (len(terms), len(terms) + 1))
    intercept, *weights = (
        np.linalg.pinv(equations[:, :-1], rcond=1e-14, hermitian=True)
        @ equations[:, -1]
    ).tolist()
    return LinearModel(intercept, dict(zip(feature_cols, weights)))


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_expr: str
) -> LinearModel:
    """Fit logistic regression with an L2 penalty inversely proportional to the number of examples.

    If either class is missing, the model predicts the Laplace-smoothed positive rate. Coefficients
    are rounded so that floating-point summation order across tasks does not affect the scores.
    """
    training_df = materialise(
        project(
            examples,
            label=f"double({label_expr})",
            features=f"array({comma_separated(feature_cols)})",
        )
    )
    [(positives, negatives)] = training_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).collect()
    if not positives or not negatives:
        return LinearModel(
            math.log((positives + 1) / (negatives + 1)),
            dict.fromkeys(feature_cols, 0.0),
        )
    vectors = training_df.withColumn("features", array_to_vector(F.col("features")))
    model = LogisticRegression(regParam=1 / (positives + negatives), tol=1e-5).fit(
        vectors
    )
    return LinearModel(
        round(model.intercept, 6),
        dict(zip(feature_cols, model.coefficients.toArray().round(6).tolist())),
    )
