"""Convert target weights into per-domain token quotas that the corpus can supply.

A domain that cannot fill its quota is sampled at the maximum rate, and its shortfall is redistributed to the other
domains in proportion to their weights. The size of a mixture is therefore set by its budget, not its rarest domain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Quotas:
    """Per-domain token counts: those requested by the weights (``wanted``) and the feasible ``targets``."""

    wanted: np.ndarray
    targets: np.ndarray

    @property
    def shortfall(self) -> np.ndarray:
        """The number of requested tokens that each domain cannot supply, rounded to whole tokens."""
        return np.maximum(self.wanted - self.targets, 0).round()


def compute_balanced_budget(
    available_tokens: np.ndarray,
    weights: np.ndarray,
    max_rate: float,
    max_shortfall_weight: float = 0.1,
    min_share: float = 0.5,
) -> float:
    """Return the largest token budget at which domains with a shortfall hold at most ``max_shortfall_weight`` of the weight.

    The result is clamped between ``min_share`` of the corpus size and the full corpus size.
    """
    capacity = max_rate * available_tokens[weights > 0]
    weights = weights[weights > 0]
    if not len(weights):
        return 0.0
    scarcity_order = np.argsort(capacity / weights)
    bottleneck = scarcity_order[
        np.argmax(
            np.cumsum(weights[scarcity_order]) > max_shortfall_weight * weights.sum()
        )
    ]
    balanced_budget = np.minimum(
        capacity, weights * capacity[bottleneck] / weights[bottleneck]
    ).sum()
    return float(
        np.clip(
            balanced_budget, min_share * available_tokens.sum(), available_tokens.sum()
        )
    )


def allocate_quotas(
    overlap: np.ndarray, weights: np.ndarray, max_rate: float, budget: float
) -> Quotas:
    """Allocate ``budget`` tokens by weight. If ``max_rate`` cannot fill it, every weighted domain is used to capacity.

    ``overlap[k, d]`` is the token count of domain ``d`` in documents whose most likely domain is ``k``. The targets
    are the totals produced by one sampling rate per such document class, which guarantees that they are feasible.
    """
    if (weights < 0).any() or budget < 0:
        raise ValueError("Weights and the budget must not be negative.")
    if not weights.any():
        return Quotas(*np.zeros((2, len(weights))))
    shares = weights / weights.sum()
    domain_sizes = np.maximum(overlap.sum(axis=0), 1)

    def compute_targets(requested_tokens: float) -> np.ndarray:
        rates = np.zeros(len(shares))
        for _ in range(100):
            rates = np.clip(
                rates + (requested_tokens * shares - rates @ overlap) / domain_sizes,
                0,
                max_rate,
            )
        return rates @ overlap

    low = 0.0
    high = (max_rate * domain_sizes[shares > 0] / shares[shares > 0]).max()
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if compute_targets(mid).sum() < budget else (low, mid)
    return Quotas(min(budget, high) * shares, compute_targets(high))
