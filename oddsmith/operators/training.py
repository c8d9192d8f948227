"""Train a points-based scorecard on a labelled sample and build its documentation tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from oddsmith.config import DEFAULT_TRAINING, TARGET, TRAIN, TrainingSettings
from oddsmith.model.scaling import Scaling
from oddsmith.model.scorecard import Characteristic, Scorecard
from oddsmith.operators.binning import fit_bins
from oddsmith.operators.evidence import WoeEncoder
from oddsmith.operators.regression import INTERCEPT
from oddsmith.operators.selection import IN_MODEL, CandidateSet
from oddsmith.runtime import create_local_df


def select_training_sample(loans: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the training rows that have a non-null target."""
    return loans.filter((col("sample_role") == TRAIN) & col(target).isNotNull())


def scale_to_points(
    intercept: float,
    coefficients: Mapping[str, float],
    encoders: Mapping[str, WoeEncoder],
    scaling: Scaling,
) -> Scorecard:
    """Convert a logistic regression on weight-of-evidence (WoE) features to integer points per bin."""

    def to_points(log_odds: float) -> int:
        return scaling.points(log_odds, intercept, len(coefficients))

    characteristics = []
    for feature, coefficient in coefficients.items():
        woe_by_bin = encoders[feature].weights
        points_by_bin = {
            label: to_points(coefficient * woe) for label, woe in woe_by_bin.items()
        }
        characteristics.append(
            Characteristic(
                encoders[feature].bins, coefficient, points_by_bin, woe_by_bin
            )
        )
    return Scorecard(
        tuple(characteristics),
        intercept,
        neutral_points=to_points(0.0),
        scaling=scaling,
    )


def build_coefficient_table(candidates: CandidateSet) -> DataFrame:
    """Return the final model's coefficients with significance tests, information value and variance inflation."""
    fit = candidates.selection.fit
    terms = fit.terms if fit else ()
    features = [term.name for term in terms if term.name != INTERCEPT]
    iv = {row.feature: row.iv for row in candidates.ranked}
    vif = {
        name: candidates.design.correlations.variance_inflation(name, features)
        for name in features
    }
    return create_local_df(
        candidates.sample.sparkSession,
        [
            (t.name, t.coef, t.std_err, t.z, t.p_value, iv.get(t.name), vif.get(t.name))
            for t in terms
        ],
        "term string, coef double, std_err double, z double, p_value double, iv double, vif double",
    )


def build_candidate_table(
    candidates: CandidateSet, trends: Mapping[str, str]
) -> DataFrame:
    """Return each candidate feature's predictive strength, stability and reason for being selected or dropped."""
    rows = []
    for row in candidates.ranked:
        decision = candidates.selection.verdicts[row.feature]
        metrics = (
            row.type,
            row.n_bins,
            row.iv,
            trends.get(row.feature),
            row.strength,
            row.median_yearly_csi,
        )
        selection_fields = (
            decision.reason == IN_MODEL,
            decision.reason,
            decision.correlated_with,
            decision.dropped_in_round,
        )
        rows.append((row.feature, row.iv_rank, *metrics, *selection_fields))
    return create_local_df(
        candidates.sample.sparkSession,
        rows,
        """feature string, iv_rank bigint, type string, n_bins bigint, iv double, trend string, strength string,
        median_yearly_csi double, selected boolean, reason string, correlated_with string, dropped_in_round bigint""",
    )


@dataclass(frozen=True)
class TrainingResult:
    """A trained scorecard and the diagnostics for its candidate features."""

    card: Scorecard
    candidates: CandidateSet
    trends: dict[str, str]

    @property
    def sample_rows(self) -> int:
        """The number of rows in the training sample."""
        return max(encoder.sample_rows for encoder in self.candidates.encoders.values())

    def card_table(self) -> DataFrame:
        """Return one row per scorecard bin, with its training statistics and points."""
        rows = []
        for characteristic in self.card.characteristics:
            for row in self.candidates.encoders[characteristic.feature].rows:
                bin_stats = (
                    row.n,
                    row.bads,
                    row.pct_pop,
                    row.bad_rate,
                    row.woe,
                    row.iv,
                )
                rows.append(
                    (
                        characteristic.feature,
                        row.bin,
                        *bin_stats,
                        characteristic.points[row.bin],
                    )
                )
        return create_local_df(
            self.candidates.sample.sparkSession,
            rows,
            """feature string, bin string, n bigint, bads bigint, pct_pop double, bad_rate double,
            woe double, iv double, points bigint""",
        )


def train(
    sample_df: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> TrainingResult:
    """Run binning, feature selection, model fitting and points scaling in three passes over the sample.

    Every row must have a non-null target. If no feature is selected, the scorecard has no characteristics.
    """
    binning = fit_bins(sample_df, settings)
    candidates = CandidateSet(sample_df, binning.bins, settings)
    fit = candidates.selection.fit
    card = Scorecard(scaling=settings.scaling)
    if fit:
        coefficients = {term.name: term.coef for term in fit.slopes}
        card = scale_to_points(
            fit.intercept.coef, coefficients, candidates.encoders, settings.scaling
        )
    return TrainingResult(
        replace(card, target=settings.target), candidates, binning.trends
    )
