"""Elastic-net fits from counts, means and covariances instead of rows.

One pass over the samples gives these moments for any number of groups
(periods, folds). Groups are then joined by arithmetic, so a model for every
prefix of a history, or for all folds but one, costs no further pass. Only a
few numbers for each group come to Spark's driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Count, means and sums of products about the means; the label is the last column."""

    rows: int
    means: np.ndarray
    products: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        rows = self.rows + other.rows
        apart = other.means - self.means
        return Moments(
            rows,
            self.means + apart * (other.rows / rows),
            self.products + other.products + np.outer(apart, apart) * (self.rows * other.rows / rows),
        )


def total(parts: Sequence[Moments]) -> Moments:
    """The moments of all rows of some groups together."""
    return reduce(Moments.__add__, parts)


def group_moments(df: DataFrame, columns: Sequence[str], by: str) -> dict[object, Moments]:
    """Moments of the rows that have all ``columns``, for each value of ``by``, in its order."""
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    found = df.dropna(subset=list(columns)).groupBy(by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.array(*(F.avg(c) for c in columns)).alias("means"),
        F.array(*(F.covar_pop(columns[i], columns[j]) for i, j in pairs)).alias("products"),
    )
    out = {}
    for key, rows, means, products in found.orderBy(by).collect():
        square = np.zeros((len(columns), len(columns)))
        for (i, j), product in zip(pairs, products):
            square[i, j] = square[j, i] = product * rows
        out[key] = Moments(rows, np.array(means), square)
    return out


def fit_moments(moments: Moments, alpha: float, l1_ratio: float) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the elastic-net objective of ``operators.regression``.

    Coordinate descent finds which weights are zero and the signs of the
    others; with these known, the weights solve a linear system. The result
    is returned once no weight could lower the objective.
    """
    l1, l2 = alpha * l1_ratio, alpha * (1 - l1_ratio)
    covariance = moments.products[:-1, :-1] / moments.rows
    target = moments.products[:-1, -1] / moments.rows
    curvature = np.diag(covariance) + l2
    weights = np.zeros(len(target))
    slack = 1e-10 * max(1.0, float(np.abs(target).max(initial=0)))
    for _ in range(10_000):
        for _ in range(20):
            for i in np.flatnonzero(curvature):
                pull = target[i] - covariance[i] @ weights + covariance[i, i] * weights[i]
                weights[i] = np.sign(pull) * max(abs(pull) - l1, 0.0) / curvature[i]
        used, signs = np.flatnonzero(weights), np.sign(weights)
        exact = np.zeros_like(weights)
        system = covariance[np.ix_(used, used)] + l2 * np.eye(len(used))
        exact[used] = np.linalg.lstsq(system, target[used] - l1 * signs[used], rcond=None)[0]
        slope = target - covariance @ exact - l2 * exact
        if (exact * signs >= 0).all() and (np.abs(slope) <= l1 + slack).all():
            return exact, float(moments.means[-1] - moments.means[:-1] @ exact)
    raise ArithmeticError("the elastic net did not settle")


def squared_error(moments: Moments, weights: np.ndarray, intercept: float) -> float:
    """Sum of squared residuals of a linear model over the rows behind ``moments``."""
    direction = np.append(-weights, 1.0)
    bias = direction @ moments.means - intercept
    return float(max(direction @ moments.products @ direction, 0.0) + moments.rows * bias**2)
