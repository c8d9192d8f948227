"""Per-document sampling rates that achieve a target domain mixture under soft domain assignments.

A document with ``n`` tokens, sampling rate ``r`` and domain posterior ``p`` contributes ``r * n * p`` expected
tokens to that domain. Accelerated projected gradient descent minimises the squared errors between the domain
totals and their targets, each divided by the domain size, with rates constrained between 0 and a maximum.

Each step updates a rate by the dot product of its posteriors and one shared vector, the relative residual per
domain. The residual history therefore determines all rates, and each step needs only one aggregation.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    struct,
    when,
    zip_with,
)

from oddsmith.llm.domains import likeliest
from oddsmith.llm.frames import doubles, deterministic_uniform, let, stored
from oddsmith.runtime import collect_bounded

log = logging.getLogger(__name__)

# Materialise the rates at this interval to limit how many steps each iteration has to replay.
MAX_REPLAY_STEPS = 8


class ConvergenceError(RuntimeError):
    """Raised when gradient descent does not converge within the step limit."""


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture: the residual vector of each step, and the target and expected tokens per domain."""

    steps: list[np.ndarray]
    max_rate: float
    targets: np.ndarray
    expected: np.ndarray


def _initial_state(max_rate: float) -> Column:
    return struct(*[lit(min(1.0, max_rate)).alias(name) for name in ("rate", "ahead")])


def _replay_steps(
    state: Column, steps: Sequence[np.ndarray], start_step: int, max_rate: float
) -> Column:
    """Replay gradient steps to compute a document's ``rate`` and its Nesterov lookahead point, ``ahead``.

    ``state`` holds both values after the first ``start_step`` steps. The next gradient is evaluated at ``ahead``.
    """
    if start_step == len(steps):
        return state
    residuals = array(*map(doubles, steps[start_step:]))

    def apply_step(state: Column, step: Column) -> Column:
        gradient_terms = zip_with(
            "posteriors",
            get(residuals, step - start_step),
            lambda posterior, residual: posterior * residual,
        )
        unclipped_rate = aggregate(
            gradient_terms, state["ahead"], lambda rate, term: rate - term
        )
        return let(
            least(greatest(unclipped_rate, lit(0.0)), lit(max_rate)),
            lambda rate: struct(
                rate.alias("rate"),
                (rate + step / (step + 3) * (rate - state.rate)).alias("ahead"),
            ),
        )

    return aggregate(sequence(lit(start_step), lit(len(steps) - 1)), state, apply_step)


def _explode_by_domain(memberships: DataFrame) -> DataFrame:
    """Explode to one row per document and ``domain``, with the expected ``tokens`` in that domain."""
    exploded = memberships.select(
        "*", posexplode("posteriors").alias("domain", "posterior")
    )
    return exploded.withColumn("tokens", col("n_tokens") * col("posterior")).filter(
        col("tokens") > 0
    )


def compute_domain_overlap(memberships: DataFrame, num_domains: int) -> np.ndarray:
    """Return expected tokens per domain (columns), grouped by each document's most likely domain (rows)."""
    exploded = _explode_by_domain(
        memberships.select("n_tokens", "posteriors", likeliest().alias("likeliest"))
    )
    overlap = np.zeros((num_domains, num_domains))
    for *indices, tokens in collect_bounded(
        exploded.groupBy("likeliest", "domain").sum("tokens"), overlap.size, "totals"
    ):
        overlap[*indices] = tokens
    return overlap


def _expected_token_totals(rates_df: DataFrame, num_domains: int) -> np.ndarray:
    """Return expected tokens per domain, with one row for ``rate`` and one for ``ahead``."""
    sums = (
        _explode_by_domain(rates_df)
        .groupBy("domain")
        .agg(*[F.sum(col("tokens") * col(name)) for name in ("rate", "ahead")])
    )
    totals = np.zeros((2, num_domains))
    for domain, *tokens in collect_bounded(sums, num_domains, "domains"):
        totals[:, domain] = tokens
    return totals


def fit_mixture(
    memberships: DataFrame,
    targets: Sequence[float],
    max_rate: float,
    tolerance: float = 1e-3,
    max_steps: int = 1000,
) -> Mixture:
    """Fit sampling rates to ``targets``, the desired token count per domain.

    ``memberships`` needs ``n_tokens`` and ``posteriors``; rows with a null are excluded from the totals. It is
    scanned once per step, so it should be materialised. Fitting stops when every total is within ``tolerance`` of
    its target, relative to the domain size. If the targets are infeasible, it logs a warning and stops once the
    totals plateau. Raises ``ConvergenceError`` if more than ``max_steps`` steps are needed.
    """
    targets = np.array(targets, float)
    max_rate = float(max_rate)
    if not (targets >= 0).all() or not max_rate > 0:
        raise ValueError(
            "Targets must not be negative, and the highest rate must be positive."
        )
    base_df = memberships.select(
        "n_tokens", "posteriors", inline(array(_initial_state(max_rate)))
    )
    steps = []
    checkpoint_step = 0
    totals = _expected_token_totals(base_df, len(targets))
    previous_totals = np.inf
    domain_sizes = np.maximum(totals[0] / min(1.0, max_rate), 1)
    # Put a floor on the threshold so that slow drift in a tiny domain does not prevent early stopping.
    plateau_threshold = (
        tolerance / 10 * np.maximum(domain_sizes, domain_sizes.sum() / 100)
    )
    while (np.abs(totals[0] - targets) > tolerance * domain_sizes).any():
        if (np.abs(totals - previous_totals) <= plateau_threshold).all():
            log.warning(
                "After %d steps the mix has %s tokens for targets of %s.",
                len(steps),
                totals[0],
                targets,
            )
            break
        if len(steps) == max_steps:
            raise ConvergenceError(
                f"After {max_steps} steps the mix has {totals[0]} tokens for targets of {targets}."
            )
        steps.append((totals[1] - targets) / domain_sizes)
        state = _replay_steps(struct("rate", "ahead"), steps, checkpoint_step, max_rate)
        rates_df = base_df.select("n_tokens", "posteriors", inline(array(state)))
        if len(steps) - checkpoint_step == MAX_REPLAY_STEPS:
            base_df = rates_df = stored(rates_df)
            checkpoint_step = len(steps)
        previous_totals = totals
        totals = _expected_token_totals(rates_df, len(targets))
    return Mixture(steps, max_rate, targets, totals[0])


def with_sampling_rates(
    memberships: DataFrame, mixture: Mixture, seed: int = 0
) -> DataFrame:
    """Add ``rate`` and ``copies``, an unbiased stochastic rounding of the rate keyed on ``doc_id``.

    Rows with the same id share a random draw, as do rows with a null id. Documents with no tokens get rate 0.
    """
    rate = _replay_steps(
        _initial_state(mixture.max_rate), mixture.steps, 0, mixture.max_rate
    )["rate"]
    rates_df = memberships.withColumn(
        "rate", when(col("n_tokens") > 0, rate).otherwise(0.0)
    )
    return rates_df.withColumn(
        "copies",
        floor(col("rate") + deterministic_uniform(f"mixing {seed}", "doc_id")).cast(
            "int"
        ),
    )


def explode_copies(rates_df: DataFrame) -> DataFrame:
    """Repeat each row ``copies`` times, adding a zero-based ``copy`` index."""
    sampled_df = rates_df.filter(col("copies") > 0)
    return sampled_df.withColumn("copy", explode(sequence(lit(0), col("copies") - 1)))
