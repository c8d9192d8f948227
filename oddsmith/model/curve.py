"""Fit a two-parameter logistic curve to a score histogram.

Spark aggregates the loans to one row per score, a few hundred at most; this module fits the curve on the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 2000
TOLERANCE = 1e-14
MAX_LOG_ODDS = 300


class LogisticCurve(NamedTuple):
    """``P(bad) = 1 / (1 + exp(-(a + b * x)))``, with the standard errors of both parameters."""

    a: float
    b: float
    a_std_err: float
    b_std_err: float


def _root(func: Callable[[float], tuple[float, float]], guess: float) -> float:
    """Find the root of an increasing function that returns its value and derivative.

    Newton steps are capped in size and fall back to bisection outside the current bracket, to prevent divergence.
    """
    low, high = -math.inf, math.inf
    for _ in range(MAX_ITERATIONS):
        value, derivative = func(guess)
        low, high = (guess, high) if value < 0 else (low, guess)
        max_step = 1 + abs(guess)
        if (
            abs(value) <= derivative * max_step * TOLERANCE
            or high - low <= max_step * TOLERANCE
        ):
            return guess
        guess -= value / max(derivative, abs(value) / max_step)
        if not low < guess < high:
            guess = (low + high) / 2
    raise ArithmeticError(
        f"The calibration curve did not converge in {MAX_ITERATIONS} steps."
    )


def fit_curve(
    x: np.ndarray, loans: np.ndarray, bads: np.ndarray
) -> LogisticCurve | None:
    """Fit the curve by maximum likelihood, returning None if there is no unique finite solution.

    A solution exists if and only if no threshold on ``x`` separates the bads from the goods. For any slope,
    one intercept makes predicted bads equal actual bads; the optimal slope is the one whose
    residuals are uncorrelated with ``x``. Both are roots of increasing functions.
    """
    goods = loans - bads
    bad_x, good_x = x[bads > 0], x[goods > 0]
    if not (
        bad_x.size
        and good_x.size
        and bad_x.min() < good_x.max()
        and good_x.min() < bad_x.max()
    ):
        return None

    def compute_residuals_and_weights(
        a: float, b: float
    ) -> tuple[np.ndarray, np.ndarray]:
        odds = np.exp(np.clip(a + b * x, -MAX_LOG_ODDS, MAX_LOG_ODDS))
        p_bad, p_good = odds / (1 + odds), 1 / (1 + odds)
        return goods * p_bad - bads * p_good, loans * p_bad * p_good

    def solve_intercept(b: float) -> float:
        return _root(
            lambda a: np.sum(compute_residuals_and_weights(a, b), axis=1),
            -b * np.average(x, weights=loans),
        )

    def compute_gradient_and_hessian(b: float) -> tuple[float, float]:
        residuals, weights = compute_residuals_and_weights(solve_intercept(b), b)
        centred_x = x - np.average(x, weights=weights)
        return residuals @ centred_x, weights @ centred_x**2

    b = _root(compute_gradient_and_hessian, 0.0)
    a = solve_intercept(b)
    b_variance = 1 / compute_gradient_and_hessian(b)[1]
    _, weights = compute_residuals_and_weights(a, b)
    a_variance = 1 / weights.sum() + np.average(x, weights=weights) ** 2 * b_variance
    return LogisticCurve(
        float(a), float(b), math.sqrt(a_variance), math.sqrt(b_variance)
    )
