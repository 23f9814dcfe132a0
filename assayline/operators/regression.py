"""Linear models that are fitted on the cluster and applied as plain column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from assayline.operators.frames import small_frame

INTERCEPT = "(intercept)"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one slope per feature column."""

    intercept: float
    slopes: dict[str, float]

    def score(self) -> Column:
        """Return the linear prediction for each row."""
        terms = (F.col(name) * slope for name, slope in self.slopes.items())
        return sum(terms, F.lit(self.intercept))

    def probability(self) -> Column:
        """Convert the score from log-odds to a probability."""
        return 1 / (1 + F.exp(-self.score()))


def model_to_dataframe(spark: SparkSession, model: LinearModel | None) -> DataFrame:
    """Serialize a model as ``term`` and ``coefficient`` rows; ``None`` gives an empty DataFrame."""
    terms = {INTERCEPT: model.intercept, **model.slopes} if model else {}
    return small_frame(spark, terms.items(), "term STRING, coefficient DOUBLE")


def model_from_dataframe(df: DataFrame) -> LinearModel | None:
    """Deserialize the output of ``model_to_dataframe``, or return ``None`` if it is empty."""
    terms = {row.term: row.coefficient for row in df.collect()}
    return LinearModel(terms.pop(INTERCEPT), terms) if terms else None


def fit_ridge(
    df: DataFrame,
    feature_cols: Sequence[str],
    target: str,
    reg_param: float = 1.0,
    weight: str = "1D",
) -> LinearModel | None:
    """Fit a weighted ridge regression, or return ``None`` for empty input.

    Minimises the weighted squared errors plus ``reg_param`` times the squared slopes. A single
    aggregation computes the Gram matrix needed to solve the normal equations. Features are not
    scaled, and the intercept is not penalised.
    """
    terms = ["1D", *feature_cols, target]
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    sums = df.selectExpr(
        *(f"sum({weight} * {terms[i]} * {terms[j]})" for i, j in pairs)
    ).first()
    if sums[0] is None:
        return None
    gram = np.empty((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums, strict=True):
        gram[i, j] = gram[j, i] = total
    l2_penalty = np.diag([0.0, *(reg_param for _ in feature_cols)])
    intercept, *slopes = np.linalg.solve(
        gram[:-1, :-1] + l2_penalty, gram[:-1, -1]
    ).tolist()
    return LinearModel(intercept, dict(zip(feature_cols, slopes, strict=True)))


def fit_huber(
    df: DataFrame,
    feature_cols: Sequence[str],
    target: str,
    delta: float,
    iterations: int = 3,
) -> LinearModel | None:
    """Fit a ridge regression with Huber loss, which is linear for residuals beyond ``delta``.

    Iteratively reweighted least squares limits the influence of outliers without dropping rows.
    Each iteration costs one more aggregation, weighted by the residuals of the previous fit.
    """
    model = fit_ridge(df, feature_cols, target)
    for _ in range(iterations if model else 0):
        clipped_residual = F.greatest(
            F.abs(F.expr(target) - model.score()), F.lit(delta)
        )
        weighted = df.withColumn("_weight", delta / clipped_residual)
        model = fit_ridge(weighted, feature_cols, target, weight="_weight")
    return model


def fit_logistic(
    df: DataFrame, feature_cols: Sequence[str], label_col: str, reg_param: float = 1e-4
) -> LinearModel:
    """Fit a logistic regression on a 0/1 label.

    A small L2 penalty applies to the unscaled slopes. It keeps them finite on separable data and
    stops the model from overfitting to noise in near-constant features.
    """
    train_df = df.select(
        array_to_vector(F.array(*feature_cols)).alias("features"), label_col
    )
    estimator = LogisticRegression(
        labelCol=label_col, regParam=reg_param, standardization=False, tol=1e-4
    )
    model = estimator.fit(train_df)
    slopes = model.coefficients.toArray().tolist()
    return LinearModel(model.intercept, dict(zip(feature_cols, slopes, strict=True)))
