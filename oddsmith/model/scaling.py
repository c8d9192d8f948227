"""Scaling between log-odds and scorecard points."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaling:
    """``base_score`` corresponds to good-to-bad odds of ``base_odds``; ``pdo`` is the points to double the odds."""

    base_score: int = 600
    base_odds: int = 50
    pdo: int = 20

    @property
    def factor(self) -> float:
        """Points per unit of log-odds."""
        return self.pdo / math.log(2)

    @property
    def offset(self) -> float:
        """The score at even odds."""
        return self.base_score - self.factor * math.log(self.base_odds)

    def points(self, bin_log_odds: float, intercept: float, n_features: int) -> int:
        """Convert a bin's contribution to the log-odds of default into points, rounding half to even.

        The intercept and the offset are split equally across the scorecard's features.
        """
        return round(
            -(bin_log_odds + intercept / n_features) * self.factor
            + self.offset / n_features
        )

    def probability(self, score: Column) -> Column:
        """Convert a score to an unrounded through-the-cycle probability of default."""
        return 1 / (
            1 + self.base_odds * F.pow(2.0, (score - self.base_score) / self.pdo)
        )
