"""Class shares corrected for a classifier's mistakes.

Among rows of true class ``l``, the classifier predicts ``p`` with a chance that is
known from labelled rows. The corrected shares are those under which the predictions
that were counted are most likely. That is a concave problem of one number per class.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

# The likelihood reached is below its maximum by at most this times the number of classes.
PRECISION = 1e-9


def mistake_rates(rows: dict[tuple[str, str], int], classes: list[str]) -> np.ndarray:
    """Chance of each prediction (column) for each true class (row), from counts by (label, prediction).

    Every pair counts one more than was seen, so classes without labelled rows get equal chances.
    """
    counts = np.array([[rows.get((label, told), 0) + 1.0 for told in classes] for label in classes])
    return counts / counts.sum(axis=1, keepdims=True)


def likeliest_shares(counted: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """For each row of counted shares, the true shares that make it most likely.

    Newton steps on the log likelihood plus ``weight * sum(ln(shares))``, which keeps shares
    above 0; the weight falls to ``PRECISION``. All rows advance together.
    """
    n, k = counted.shape
    shares = np.full((n, k), 1.0 / k)

    def value(q: np.ndarray, weight: float) -> np.ndarray:
        return (counted * np.log(q @ rates)).sum(axis=1) + weight * np.log(q).sum(axis=1)

    weight = 1.0
    while weight > PRECISION:
        weight = max(weight / 8, PRECISION)
        for _ in range(50):
            told = shares @ rates
            slope = (counted / told) @ rates.T + weight / shares
            # Steps keep the sum of the shares: the last row and column hold that condition.
            system = np.zeros((n, k + 1, k + 1))
            system[:, :k, :k] = -np.einsum("lp,np,mp->nlm", rates, counted / told ** 2, rates)
            system[:, range(k), range(k)] -= weight / shares ** 2
            system[:, k, :k] = system[:, :k, k] = 1.0
            right = np.concatenate([-slope, np.zeros((n, 1))], axis=1)
            step = np.linalg.solve(system, right[:, :, None])[:, :k, 0]
            gain = (slope * step).sum(axis=1)
            if n == 0 or gain.max() < weight * 1e-3:
                break
            shrink = np.where(step < 0, -shares / np.minimum(step, -1e-300), np.inf).min(axis=1)
            size = np.minimum(1.0, 0.99 * shrink)
            before = value(shares, weight)
            for _ in range(40):
                worse = value(shares + size[:, None] * step, weight) < before
                if not worse.any():
                    break
                size = np.where(worse, size / 2, size)
            shares = shares + np.where(worse, 0.0, size)[:, None] * step
    return shares / shares.sum(axis=1, keepdims=True)


def corrected_shares(counts: Column, rates: np.ndarray) -> Column:
    """Array of true class shares for an array of counts by predicted class, in the order of ``rates``."""

    @F.pandas_udf("array<double>")
    def solve(rows: pd.Series) -> pd.Series:
        told = np.array(rows.tolist(), float).reshape(len(rows), len(rates))
        return pd.Series(list(likeliest_shares(told / told.sum(axis=1, keepdims=True), rates)), dtype=object)

    return solve(counts)
