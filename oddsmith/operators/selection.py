"""Feature selection: screening on information value (IV), stability and correlation, then backward elimination."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import DataFrame

from oddsmith.config import DEFAULT_TRAINING, TrainingSettings
from oddsmith.model.bins import Bins
from oddsmith.operators import evidence, regression
from oddsmith.operators.regression import CorrelationMatrix, DesignMatrix, LogisticFit
from oddsmith.runtime import collect_bounded, run_concurrently, materialize

KEPT = "kept"
IN_MODEL = "in_model"


@dataclass(frozen=True)
class Candidate:
    """A candidate feature's IV and stability metrics on the training sample."""

    feature: str
    type: str
    n_bins: int
    iv: float
    strength: str
    iv_rank: int
    years: int
    exact_median: float | None
    median_yearly_csi: float | None


@dataclass(frozen=True)
class SelectionDecision:
    """The reason a candidate feature was selected or dropped."""

    reason: str
    correlated_with: str | None = None
    dropped_in_round: int | None = None


@dataclass(frozen=True)
class SelectionResult:
    """The decision for every candidate, and the final fit if any feature was selected."""

    verdicts: dict[str, SelectionDecision]
    fit: LogisticFit | None


def is_eligible(candidate: Candidate, settings: TrainingSettings) -> bool:
    """Return whether a feature's rounded metrics meet the IV and stability thresholds."""
    is_stable = (
        candidate.median_yearly_csi is not None
        and candidate.median_yearly_csi <= settings.max_yearly_csi
    )
    return is_stable and candidate.iv >= settings.min_iv


def screen(
    ranked: Sequence[Candidate],
    correlations: CorrelationMatrix,
    settings: TrainingSettings,
) -> dict[str, SelectionDecision]:
    """Screen candidates in descending IV order, keeping eligible ones not highly correlated with a kept feature."""
    decisions: dict[str, SelectionDecision] = {}
    for candidate in ranked:
        if is_eligible(candidate, settings):
            correlated_features = (
                name
                for name in shortlist(decisions)
                if (correlations.absolute(name, candidate.feature) or 0.0)
                > settings.max_correlation
            )
            correlated_with = next(correlated_features, None)
            decision = (
                SelectionDecision("correlated", correlated_with=correlated_with)
                if correlated_with
                else SelectionDecision(KEPT)
            )
        else:
            decision = SelectionDecision(
                "unstable"
                if (candidate.exact_median or 0.0) > settings.max_yearly_csi
                else "low_iv"
            )
        decisions[candidate.feature] = decision
    return decisions


def shortlist(decisions: dict[str, SelectionDecision]) -> list[str]:
    """Return the features that passed screening, in descending IV order."""
    return [name for name, decision in decisions.items() if decision.reason == KEPT]


def _find_feature_to_drop(
    fit: LogisticFit, max_p_value: float
) -> tuple[str, str] | None:
    """Return the next feature to drop and the reason, or None if all features pass.

    Higher WoE means lower risk, so a positive coefficient has the wrong sign.
    """
    for term in fit.slopes:
        if term.coef > 0:
            return term.name, "wrong_sign"
    least_significant = max(fit.slopes, key=lambda term: term.p_value)
    return (
        (least_significant.name, "not_significant")
        if least_significant.p_value > max_p_value
        else None
    )


def run_backward_elimination(
    features: Sequence[str],
    fit_model: Callable[[list[str]], LogisticFit | None],
    max_p_value: float,
) -> tuple[dict[str, SelectionDecision], LogisticFit | None]:
    """Refit, dropping one feature at a time, until every coefficient is negative and significant."""
    dropped: dict[str, SelectionDecision] = {}
    for round_number in count(1):
        remaining = [name for name in features if name not in dropped]
        fit = fit_model(remaining) if remaining else None
        if fit is None:
            return (
                dropped
                | dict.fromkeys(
                    remaining,
                    SelectionDecision("no_fit", dropped_in_round=round_number),
                ),
                None,
            )
        to_drop = _find_feature_to_drop(fit, max_p_value)
        if to_drop is None:
            return dropped | dict.fromkeys(remaining, SelectionDecision(IN_MODEL)), fit
        name, reason = to_drop
        dropped[name] = SelectionDecision(reason, dropped_in_round=round_number)


class CandidateSet:
    """Binned candidate features evaluated on a training sample in which every row has a non-null target."""

    def __init__(
        self,
        sample: DataFrame,
        bins: Sequence[Bins],
        settings: TrainingSettings = DEFAULT_TRAINING,
    ):
        self.sample, self.settings = sample, settings
        # One row per bin and vintage. Coalesce to a single partition so downstream queries avoid a shuffle.
        bin_counts = materialize(
            evidence.count_bins(sample, bins, target=settings.target)
        ).coalesce(1)
        woe = evidence.woe_table(bin_counts, settings.min_woe_rows)
        self.encoders, iv_rows, stability_rows = run_concurrently(
            sample.sparkSession,
            lambda: evidence.build_woe_encoders(woe, bins),
            lambda: collect_bounded(
                evidence.information_values(woe, bins), len(bins), "features"
            ),
            lambda: collect_bounded(
                evidence.compute_yearly_stability(bin_counts, bins),
                len(bins),
                "features",
            ),
        )
        stability_by_feature = {row.feature: row.asDict() for row in stability_rows}
        candidates = [
            Candidate(**row.asDict() | stability_by_feature[row.feature])
            for row in iv_rows
        ]
        self.ranked = sorted(candidates, key=lambda candidate: candidate.iv_rank)

    @property
    def eligible(self) -> list[evidence.WoeEncoder]:
        """The encoders of the features that meet the IV and stability thresholds."""
        return [
            self.encoders[candidate.feature]
            for candidate in self.ranked
            if is_eligible(candidate, self.settings)
        ]

    def screen(self) -> dict[str, SelectionDecision]:
        """Return the screening decisions only, using one extra pass without building the design matrix."""
        encoded = regression.encode(self.sample, self.eligible)
        return screen(
            self.ranked, regression.correlations(encoded, self.eligible), self.settings
        )

    @cached_property
    def design(self) -> DesignMatrix:
        """The design matrix of eligible features, reused for correlation and fitting to avoid rescanning the loans."""
        return DesignMatrix(self.sample, self.eligible, self.settings.target)

    def shortlist_fit(self) -> LogisticFit | None:
        """Fit a model on all features that pass screening."""
        return self.design.fit(
            shortlist(screen(self.ranked, self.design.correlations, self.settings))
        )

    @cached_property
    def selection(self) -> SelectionResult:
        """The result of screening followed by backward elimination."""
        screening_decisions = screen(
            self.ranked, self.design.correlations, self.settings
        )
        final_decisions, fit = run_backward_elimination(
            shortlist(screening_decisions), self.design.fit, self.settings.max_p_value
        )
        return SelectionResult(screening_decisions | final_decisions, fit)
