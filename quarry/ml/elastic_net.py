"""Linear regression over a whole search grid from one scan: every fit is solved from sums of products.

Means and covariances of the features and the label are all that a linear fit
depends on.  One aggregate collects them for each fold, a small matrix per
fold whatever the number of rows.  Each grid point is then solved for each
choice of folds on the driver, and its error on the fold left out follows from
that fold's own matrix.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Moments:
    """Row count, means and population covariances of the features, the label last."""

    count: float
    means: np.ndarray
    covariances: np.ndarray

    def __add__(self, other: Moments) -> Moments:
        count = self.count + other.count
        apart = other.means - self.means
        between = np.outer(apart, apart) * (self.count * other.count / count**2)
        return Moments(
            count,
            self.means + apart * (other.count / count),
            (self.covariances * self.count + other.covariances * other.count) / count + between,
        )


@dataclass(frozen=True)
class LinearFit:
    coefficients: np.ndarray
    intercept: float

    def rmse(self, rows: Moments) -> float:
        """Root mean squared error over the rows that ``rows`` sums up."""
        weights = np.append(-self.coefficients, 1.0)
        bias = weights @ rows.means - self.intercept
        return float(np.sqrt(max(0.0, weights @ rows.covariances @ weights + bias**2)))


def moments_by_fold(rows: DataFrame, features: Sequence[str], label: str, fold: Column) -> dict[int, Moments]:
    """The moments of each fold in one aggregate; rows with a null feature, label or fold are left out."""
    names = [*features, label]
    values = rows.select(fold.alias("fold"), *[F.col(name).cast("double").alias(f"x{i}") for i, name in enumerate(names)]).dropna()
    pairs = list(combinations_with_replacement(range(len(names)), 2))
    sums = values.groupBy("fold").agg(
        F.count("*").alias("count"),
        F.array(*[F.avg(f"x{i}") for i in range(len(names))]).alias("means"),
        F.array(*[F.covar_pop(f"x{i}", f"x{j}") for i, j in pairs]).alias("products"),
    )
    found = {}
    for row in sums.collect():
        covariances = np.zeros((len(names), len(names)))
        for (i, j), value in zip(pairs, row["products"]):
            covariances[i, j] = covariances[j, i] = value
        found[row["fold"]] = Moments(row["count"], np.array(row["means"]), covariances)
    return found


def solve(rows: Moments, reg: float, mix: float, tolerance: float = 1e-12) -> LinearFit:
    """Elastic-net fit by coordinate descent, with the objective of Spark's ``LinearRegression``.

    Features and label are scaled to a standard deviation of one; a constant
    feature has coefficient zero.
    """
    deviations = np.sqrt(np.diag(rows.covariances))
    spread, label_spread = deviations[:-1], deviations[-1]
    used = np.flatnonzero(spread > 0)
    coefficients = np.zeros(len(spread))
    if label_spread > 0 and len(used):
        scaled = rows.covariances[np.ix_(used, used)] / np.outer(spread[used], spread[used])
        target = rows.covariances[used, -1] / (spread[used] * label_spread)
        lasso, ridge = reg * mix / label_spread, reg * (1 - mix) / label_spread
        solution, change = np.zeros(len(used)), np.inf
        while change > tolerance:
            change = 0.0
            for i in range(len(used)):
                pull = target[i] - scaled[i] @ solution + scaled[i, i] * solution[i]
                new = np.sign(pull) * max(0.0, abs(pull) - lasso) / (scaled[i, i] + ridge)
                change = max(change, abs(new - solution[i]))
                solution[i] = new
        coefficients[used] = solution * label_spread / spread[used]
    return LinearFit(coefficients, float(rows.means[-1] - coefficients @ rows.means[:-1]))


def cross_validate(folds: dict[int, Moments], regs: Sequence[float], mixes: Sequence[float]) -> list[tuple[float, float, float]]:
    """``(reg, mix, mean RMSE on the folds left out)`` of every grid point, the best first, ties in grid order."""
    rest = {out: sum((folds[i] for i in folds if i != out and i != start), folds[start]) for out in folds for start in [min(set(folds) - {out})]}
    found = [
        (reg, mix, float(np.mean([solve(rest[out], reg, mix).rmse(folds[out]) for out in folds]))) for reg in regs for mix in mixes
    ]
    return sorted(found, key=lambda point: point[2])
