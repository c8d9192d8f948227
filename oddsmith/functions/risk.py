"""Credit-risk formulas and their grading thresholds."""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    greatest,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

PROBABILITY_CLIP = 1e-6
SHARE_FLOOR = 1e-4

# Industry-standard grades, as (exclusive upper bound, label) pairs.
IV_GRADES = ((0.02, "unpredictive"), (0.1, "weak"), (0.3, "medium"), (0.5, "strong"))
DRIFT_GRADES = ((0.10, "stable"), (0.25, "monitor"))
BACKTEST_GRADES = ((1.96, "green"), (2.58, "amber"))
SIGNIFICANT_SHIFT = "significant shift"


def _grade(
    value: Column, grades: Sequence[tuple[float, str]], default_label: str
) -> Column:
    return coalesce(
        *[when(value < bound, label) for bound, label in grades], lit(default_label)
    )


def iv_strength(iv: Column) -> Column:
    """Classify a feature's predictive strength from its information value (IV)."""
    return _grade(iv, IV_GRADES, "very strong")


def drift_status(index: Column) -> Column:
    """Classify drift severity from a population or characteristic stability index (PSI or CSI)."""
    return _grade(index, DRIFT_GRADES, SIGNIFICANT_SHIFT)


def traffic_light(z: Column) -> Column:
    """Return the traffic-light status of a two-sided backtest at the 5% and 1% significance levels."""
    return when(z.isNull(), "n/a").otherwise(_grade(F.abs(z), BACKTEST_GRADES, "red"))


def log_odds(probability: Column) -> Column:
    """Compute ``ln(p / (1 - p))``, clipping ``p`` away from 0 and 1."""
    clipped = least(
        greatest(probability, lit(PROBABILITY_CLIP)), lit(1 - PROBABILITY_CLIP)
    )
    return log(clipped / (1 - clipped))


def backtest_z(probability: Column, loans: Column, bads: Column) -> Column:
    """Aggregate function: return the z-score of the observed number of bads against the expected number."""
    expected = loans * probability
    return try_divide(
        F.sum(bads) - F.sum(expected), sqrt(F.sum(expected * (1 - probability)))
    )


def wilson_upper_bound(bads: Column, loans: Column, confidence: float) -> Column:
    """Return the one-sided upper confidence bound on the default rate (Wilson 1927), or null if there are no loans."""
    z = NormalDist().inv_cdf(confidence)
    return (
        bads + z**2 / 2 + z * sqrt(bads * (1 - try_divide(bads, loans)) + z**2 / 4)
    ) / (loans + z**2)


def stability_index(expected_counts: str, actual_counts: str) -> Column:
    """Compute the stability index, the sum of ``(a - e) * ln(a / e)``, from two SQL arrays of counts aligned by bin.

    A null count is treated as an empty bin. The terms are summed in ascending order, so the floating-point
    result is exactly the same regardless of the order in which the bins were collected.
    """

    def sum_sql(values: str) -> str:
        return (
            f"aggregate({values}, 0D, (so_far, value) -> so_far + coalesce(value, 0))"
        )

    def shares_sql(counts: str) -> str:
        return f"transform({counts}, count -> greatest(try_divide(count, {sum_sql(counts)}), {SHARE_FLOOR}D))"

    terms = f"zip_with({shares_sql(expected_counts)}, {shares_sql(actual_counts)}, (e, a) -> (a - e) * ln(a / e))"
    return expr(sum_sql(f"sort_array({terms})"))
