"""Exact least squares and lasso solvers over :class:`Moments` whose last column is the target.

Spark ML's solvers stop at a tolerance and assign arbitrary weights to collinear features. Trailing
sums are highly, and often perfectly, collinear, so the weights are solved for directly.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.models.moments import Moments

# Singular values below this fraction of the largest are treated as numerical noise.
RANK_TOLERANCE = 1e-12

# A feature enters the active set only if its gradient exceeds the penalty by this relative margin.
_LASSO_TOLERANCE = 1e-9


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature."""

    intercept: float
    weights: np.ndarray

    @property
    def coefficients(self) -> np.ndarray:
        """The weights followed by the intercept."""
        return np.append(self.weights, self.intercept)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Predict for a single feature vector or for each row of a matrix."""
        return self.intercept + features @ self.weights

    def prediction(self, feature_cols: Sequence[str]) -> Column:
        """Return the prediction as a native column expression over ``feature_cols``."""
        terms = (
            F.col(name) * float(weight)
            for name, weight in zip(feature_cols, self.weights)
        )
        return sum(terms, F.lit(self.intercept))

    def mse(self, moments: Moments) -> float:
        """Return the mean squared error on the data summarized by ``moments``."""
        residual_weights = np.append(self.weights, -1.0)
        bias = self.intercept + moments.mean @ residual_weights
        return float(
            np.sum((moments.root @ residual_weights) ** 2) / moments.n + bias**2
        )


def least_squares(moments: Moments) -> LinearModel:
    """Fit least squares with an intercept, using the minimum-norm solution if rank-deficient."""
    weights = np.linalg.lstsq(
        moments.root[:, :-1], moments.root[:, -1], rcond=RANK_TOLERANCE
    )[0]
    return _with_intercept(moments, weights)


def lasso(moments: Moments, penalty: float) -> LinearModel:
    """Fit a lasso model, minimizing ``MSE / 2`` plus ``penalty`` times the L1 norm of the weights.

    Uses an active-set method (Osborne, Presnell and Turlach, 2000): add the feature that most
    violates optimality, solve on the active set, and drop features whose weight would change sign.
    """
    features = moments.root[:, :-1]
    target = moments.root[:, -1]
    weights = np.zeros(features.shape[1])
    seen_signs = set()
    while True:
        neg_gradient = features.T @ (target - features @ weights) / moments.n
        violation = np.where(
            weights == 0, abs(neg_gradient) - penalty * (1 + _LASSO_TOLERANCE), 0.0
        )
        signs = np.sign(weights)
        signs[violation.argmax()] = np.sign(neg_gradient[violation.argmax()])

        # Each exact step lowers the objective, so only floating-point error repeats a sign pattern.
        if violation.max() <= 0 or signs.tobytes() in seen_signs:
            return _with_intercept(moments, weights)
        seen_signs.add(signs.tobytes())
        weights = _solve_with_fixed_signs(
            features, target, penalty * moments.n, weights, signs
        )


def _solve_with_fixed_signs(
    features: np.ndarray,
    target: np.ndarray,
    penalty: float,
    weights: np.ndarray,
    signs: np.ndarray,
) -> np.ndarray:
    """Move the weights to the optimum for ``signs``, dropping features whose weight hits zero."""
    while True:
        active = np.flatnonzero(signs)
        active_features = features[:, active]

        # A negligible ridge term keeps the system solvable with perfectly collinear features.
        ridge = np.diag(np.linalg.norm(active_features, axis=0) * RANK_TOLERANCE)
        q, r = np.linalg.qr(np.vstack([active_features, ridge]))
        shrinkage = np.linalg.solve(r.T, penalty * signs[active])
        solution = np.zeros_like(weights)
        solution[active] = np.linalg.solve(r, target @ q[: len(target)] - shrinkage)

        sign_flips = np.flatnonzero(solution * signs < 0)
        if len(sign_flips) == 0:
            return solution
        step_sizes = weights[sign_flips] / (weights - solution)[sign_flips]
        weights = weights + step_sizes.min() * (solution - weights)
        drop_index = sign_flips[step_sizes.argmin()]
        weights[drop_index] = signs[drop_index] = 0.0


def _with_intercept(moments: Moments, weights: np.ndarray) -> LinearModel:
    return LinearModel(float(moments.mean[-1] - moments.mean[:-1] @ weights), weights)
