"""Distributions of a scorecard's development sample, used as the baseline for drift monitoring."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass


@dataclass(frozen=True)
class Baseline:
    """Score band cut points of the training sample, with its loan counts per band and per feature bin.

    Its size depends on the scorecard, not on the size of the portfolio.
    """

    cuts: Sequence[float]
    band_loans: Sequence[int]
    bin_loans: Mapping[str, Mapping[str, int]]
