"""A quality classifier that needs no bad examples: positive-unlabelled learning.

Trusted documents are the positives, and the crawl itself is a mixture of good and bad. The share of
good ones is estimated first (Garg et al. 2021); then the non-negative risk is minimised (Kiryo et al.
2017). The model is additive and piecewise linear in the text statistics, so it scores as a projection.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    col,
    exp,
    greatest,
    least,
    lit,
    xxhash64,
)

from oddsmith.llm.fitting import minimise_with_adam, sigmoid
from oddsmith.llm.frames import ID_COLUMNS, doubles
from oddsmith.llm.samples import sample_rows, with_texts
from oddsmith.llm.text_statistics import RATIOS, compute_text_statistics
from oddsmith.runtime import materialize

L2_PENALTY = 0.002
KNOT_QUANTILES = (0.005, 0.02, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.98, 0.995)


@dataclass(frozen=True)
class Ramps:
    """Features that each rise from 0 to 1 while one statistic goes from ``low`` to ``high``."""

    statistic: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @classmethod
    def between_quantiles(cls, statistics: np.ndarray) -> Ramps:
        """Ramps that together span the observed range of every statistic."""
        knots = [
            np.unique(np.quantile(column, KNOT_QUANTILES)) for column in statistics.T
        ]
        statistic = np.repeat(
            np.arange(len(knots)), [len(points) - 1 for points in knots]
        )
        return cls(
            statistic,
            np.concatenate([at[:-1] for at in knots]),
            np.concatenate([at[1:] for at in knots]),
        )

    def design(self, statistics: np.ndarray) -> np.ndarray:
        """The value of every ramp in every row."""
        return np.clip(
            (statistics[:, self.statistic] - self.low) / (self.high - self.low), 0, 1
        )


@dataclass(frozen=True)
class QualityModel:
    """Log-odds of being good, and the estimated share of good documents in the crawl."""

    ramps: Ramps
    weights: np.ndarray
    intercept: float
    prior: float

    def score(self) -> Column:
        """The probability of being good, from the columns of :func:`text_statistics`."""
        logit = lit(self.intercept)
        for number, name in enumerate(RATIOS):
            own = self.ramps.statistic == number
            parts = {
                "low": self.ramps.low,
                "high": self.ramps.high,
                "weight": self.weights,
            }
            ramps = arrays_zip(
                *[doubles(values[own]).alias(part) for part, values in parts.items()]
            )
            logit += _ramp_sum(col(name), ramps)
        return 1 / (1 + exp(-logit))


def _ramp_sum(value: Column, ramps: Column) -> Column:
    def add(total: Column, ramp: Column) -> Column:
        rise = (value - ramp["low"]) / (ramp["high"] - ramp["low"])
        return total + ramp["weight"] * least(greatest(rise, lit(0.0)), lit(1.0))

    return aggregate(ramps, lit(0.0), add)


def estimate_prior(
    positives: np.ndarray, unlabelled: np.ndarray, penalty: float
) -> float:
    """The share of positives among the unlabelled rows.

    A classifier that tells the two samples apart ranks the rows it was not fitted on. The top of that
    ranking is purely positive, so there the samples' shares differ by just the prior. The cut is the
    one with the lowest upper confidence bound on that ratio.
    """
    if min(len(positives), len(unlabelled)) < 2:
        return 1.0
    ranked_positives, ranked_unlabelled = [], []
    for half in (0, 1):
        trusted, crawl = positives[half::2], unlabelled[half::2]

        def gradient(weights: np.ndarray) -> np.ndarray:
            apart = sigmoid(crawl @ weights) @ crawl / len(crawl) - sigmoid(
                -trusted @ weights
            ) @ trusted / len(trusted)
            return apart + penalty * weights

        weights = minimise_with_adam(
            gradient, np.zeros(positives.shape[1]), steps=200, rate=0.1
        )
        ranked_positives.append(positives[1 - half :: 2] @ weights)
        ranked_unlabelled.append(unlabelled[1 - half :: 2] @ weights)
    cuts = np.sort(np.concatenate(ranked_positives))
    others = np.sort(np.concatenate(ranked_unlabelled))
    positive_share, unlabelled_share = (
        1 - np.searchsorted(scores, cuts) / len(scores) for scores in (cuts, others)
    )
    best = np.argmin(
        (unlabelled_share + len(cuts) ** -0.5 + len(others) ** -0.5) / positive_share
    )
    return float(min(unlabelled_share[best] / positive_share[best], 1.0))


def minimise_pu_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, penalty: float
) -> np.ndarray:
    """Weights that minimise the non-negative risk. The last column is the unpenalised constant.

    The loss is the squared error of the probability, which is bounded, so chance differences between the two
    samples cannot outweigh real ones. The loss on negatives is estimated as that on unlabelled rows less the
    positives' part in it. An estimate below zero can only be overfitting, and the step then goes to raise it.
    """

    def gradient(weights: np.ndarray) -> np.ndarray:
        trusted = sigmoid(positives @ weights)
        crawl = sigmoid(unlabelled @ weights)
        by_trusted, by_crawl = (
            2 * scores * (1 - scores) / len(scores) for scores in (trusted, crawl)
        )
        negative_risk = (crawl**2).mean() - prior * (trusted**2).mean()
        negative_slope = (crawl * by_crawl) @ unlabelled - prior * (
            trusted * by_trusted
        ) @ positives
        positive_slope = prior * ((trusted - 1) * by_trusted) @ positives
        slope = (
            positive_slope + negative_slope if negative_risk >= 0 else -negative_slope
        )
        return slope + penalty * np.append(weights[:-1], 0)

    return minimise_with_adam(
        gradient, np.zeros(positives.shape[1]), steps=500, rate=0.1
    )


def fit_quality_model(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float | None = None
) -> QualityModel:
    """Fit the model to rows of ``RATIOS``."""
    if not len(positives) or not len(unlabelled):
        return QualityModel(Ramps(*np.empty((3, 0))), np.empty(0), 0.0, 0.5)
    ramps = Ramps.between_quantiles(unlabelled)
    centre = ramps.design(unlabelled).mean(axis=0)
    trusted, crawl = (
        np.c_[ramps.design(rows) - centre, np.ones(len(rows))]
        for rows in (positives, unlabelled)
    )
    penalty = L2_PENALTY / np.sqrt(min(len(trusted), len(crawl)))
    prior = estimate_prior(trusted, crawl, penalty) if prior is None else prior
    weights = minimise_pu_risk(trusted, crawl, prior, penalty)
    return QualityModel(
        ramps, weights[:-1], float(weights[-1] - centre @ weights[:-1]), prior
    )


def train_quality_model(
    documents: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    max_examples: int = 10_000,
) -> QualityModel:
    """Learn from the documents whose ``doc_id`` is in ``trusted``, against the crawl as a whole.

    At most ``max_examples`` of each are used. ``prior``, the share of good documents in the crawl, is
    estimated unless given. Without trusted documents, everything scores one half.
    """
    ids = materialize(documents.select("doc_id").dropna().distinct())
    positives = sample_rows(
        ids.join(trusted.select("doc_id").distinct(), "doc_id", "left_semi"),
        max_examples,
        "doc_id",
    )
    chosen = positives.withColumn("trusted", lit(True)).unionByName(
        sample_rows(ids, max_examples, "doc_id").withColumn("trusted", lit(False))
    )
    sample = compute_text_statistics(
        with_texts(chosen, documents), ("doc_id", "trusted")
    )
    rows = sorted(sample.select(xxhash64("doc_id"), "trusted", *RATIOS).collect())
    table = np.array(rows, float).reshape(-1, 2 + len(RATIOS))
    return fit_quality_model(
        table[table[:, 1] == 1, 2:], table[table[:, 1] == 0, 2:], prior
    )


def score_quality(
    documents: DataFrame, model: QualityModel, keep: Iterable[str] = ID_COLUMNS
) -> DataFrame:
    """Every document's statistics and ``score``, from 0 to 1.

    A long text is measured whole, and a null or empty one is scored on its zeros.
    """
    return compute_text_statistics(documents, keep).withColumn("score", model.score())
