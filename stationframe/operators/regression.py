"""Ordinary least squares from one pass of co-moments, and its evaluation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class LinearModel:
    """Fitted least-squares model: ``label ~ intercept + sum(coefficient * feature)``."""

    features: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float
    n: int

    def terms(self) -> list[tuple[str, float]]:
        """(term, estimate) pairs, intercept first."""
        return [("intercept", self.intercept), *zip(self.features, self.coefficients)]

    def prediction(self) -> Column:
        """The model's prediction as a column expression (runs inside codegen)."""
        expr = F.lit(self.intercept)
        for name, beta in zip(self.features, self.coefficients):
            expr = expr + F.lit(beta) * F.col(name).cast("double")
        return expr


def fit_least_squares(df: DataFrame, features: Sequence[str], label: str) -> LinearModel:
    """Unregularised least squares with intercept, minimising squared residuals.

    A single aggregation computes the means and sample covariances of features and
    label (merged stably across partitions); only that one row reaches the driver,
    where the k x k normal equations are solved. Rows must be free of NULL and NaN.
    Raises on an empty input or when the solution is not unique.
    """
    feats = list(features)
    aggs = [F.count(F.lit(1)).alias("n"), F.avg(label).alias(f"m__{label}")]
    aggs += [F.avg(f).alias(f"m__{f}") for f in feats]
    for i, a in enumerate(feats):
        for b in feats[i:]:
            aggs.append(F.covar_samp(a, b).alias(f"c__{a}__{b}"))
        aggs.append(F.covar_samp(a, label).alias(f"c__{a}__{label}"))
    row = df.agg(*aggs).first()
    n = int(row["n"])
    if n == 0:
        raise ValueError("cannot fit a linear model on no rows")
    k = len(feats)
    if n <= k:
        raise ValueError(f"{n} rows cannot determine {k} coefficients and an intercept")
    xx = np.zeros((k, k))
    xy = np.zeros(k)
    for i, a in enumerate(feats):
        for j in range(i, k):
            xx[i, j] = xx[j, i] = row[f"c__{a}__{feats[j]}"]
        xy[i] = row[f"c__{a}__{label}"]
    if np.linalg.matrix_rank(xx) < k:
        raise ValueError("features are collinear; the least-squares solution is not unique")
    beta = np.linalg.solve(xx, xy)
    means = np.array([row[f"m__{f}"] for f in feats])
    intercept = float(row[f"m__{label}"] - means @ beta)
    return LinearModel(tuple(feats), tuple(float(b) for b in beta), intercept, n)


def rmse(label: str, prediction: str = "prediction") -> Column:
    """Root mean squared error aggregate of ``label - prediction``."""
    return F.sqrt(F.avg(F.pow(F.col(label) - F.col(prediction), F.lit(2.0))))
