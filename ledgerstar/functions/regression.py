"""Logistic and Poisson regression on counts pre-aggregated by Spark into a bounded number of groups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

MAX_STEPS = 200


def fit_logistic(
    features: np.ndarray, trials: np.ndarray, successes: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Fit a binomial logistic regression with a per-coefficient L2 ``penalty`` and return the coefficients."""

    def compute_moments(linear_predictor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        probability = 1 / (1 + np.exp(-linear_predictor))
        return trials * probability, trials * probability * (1 - probability)

    return _fit_newton(features, successes, penalty, compute_moments)


def fit_poisson(
    features: np.ndarray, exposure: np.ndarray, counts: np.ndarray, penalty: np.ndarray
) -> np.ndarray:
    """Fit a Poisson regression of counts per unit of ``exposure`` with an L2 ``penalty`` and return the coefficients."""
    return _fit_newton(
        features,
        counts,
        penalty,
        lambda linear_predictor: (exposure * np.exp(linear_predictor),) * 2,
    )


def _fit_newton(
    features: np.ndarray,
    observed: np.ndarray,
    penalty: np.ndarray,
    compute_moments: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> np.ndarray:
    coefficients = np.zeros(features.shape[1])
    for _ in range(MAX_STEPS):
        expected, variance = compute_moments(features @ coefficients)
        gradient = features.T @ (observed - expected) - penalty * coefficients
        step = np.linalg.solve(
            (features.T * variance) @ features + np.diag(penalty), gradient
        )
        # Cap the step size so that an outlier group can't make the fit diverge.
        coefficients += step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            return coefficients
    raise ArithmeticError(f"the regression has not converged after {MAX_STEPS} steps")
