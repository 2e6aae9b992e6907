"""Ridge regression from precomputed moments, where the last variable is the target.

Spark aggregates the rows into moments once. Models for any number of penalties,
predictor subsets or unions of groups can then be solved without rescanning the
data.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from sunledger.operators.moments import Moments


@dataclass(frozen=True)
class RidgeModel:
    coefficients: np.ndarray
    intercept: float

    @classmethod
    def fit(
        cls, moments: Moments, penalty: float, excluded_indices: Sequence[int] = ()
    ) -> RidgeModel:
        """Minimize mean squared error plus `penalty` times the squared standardized coefficients.

        Constant predictors and those in `excluded_indices` get a coefficient of 0.
        """
        stddev = moments.spread[:-1]
        active = [i for i in np.flatnonzero(stddev) if i not in excluded_indices]
        scale = stddev[active]
        correlation = moments.covariance[np.ix_(active, active)] / np.outer(
            scale, scale
        )
        regularized = correlation + penalty * np.eye(len(active))

        coefficients = np.zeros(len(stddev))
        coefficients[active] = (
            np.linalg.solve(regularized, moments.covariance[active, -1] / scale) / scale
        )
        return cls(
            coefficients, float(moments.mean[-1] - moments.mean[:-1] @ coefficients)
        )

    def mse(self, moments: Moments) -> float:
        """Return the mean squared error on the rows summarized by `moments`."""
        weights = np.append(self.coefficients, -1.0)
        bias = moments.mean @ weights + self.intercept
        return float(max(weights @ moments.covariance @ weights, 0.0) + bias**2)

    def rmse(self, moments: Moments) -> float:
        return self.mse(moments) ** 0.5
