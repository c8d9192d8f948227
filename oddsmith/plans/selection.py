"""Feature selection and model fitting jobs, using the stored bins of the modeling portfolio."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators import evidence, regression, training
from oddsmith.operators.selection import KEPT
from oddsmith.plans.books import ModelingPortfolio
from oddsmith.runtime import create_local_df


def _compute_candidate_correlations(
    portfolio: ModelingPortfolio,
) -> tuple[list[str], regression.CorrelationMatrix]:
    encoders = portfolio.encoders()
    feature_names = sorted(encoder.feature for encoder in encoders)
    return feature_names, regression.correlations(
        regression.encode(portfolio.sample, encoders), encoders
    )


def woe_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute pairwise correlations of the weight-of-evidence (WoE) encoded candidate features."""
    feature_names, correlations = _compute_candidate_correlations(
        ModelingPortfolio(spark, data_dir)
    )
    rows = [
        (feature_a, feature_b, correlations.absolute(feature_a, feature_b))
        for feature_a, feature_b in combinations(feature_names, 2)
    ]
    return create_local_df(
        spark, rows, "feature_a string, feature_b string, abs_r double"
    )


def variance_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure multicollinearity as each candidate's variance inflation factor (VIF) against all the others."""
    feature_names, correlations = _compute_candidate_correlations(
        ModelingPortfolio(spark, data_dir)
    )
    rows = [
        (name, correlations.variance_inflation(name, feature_names))
        for name in feature_names
    ]
    return create_local_df(spark, rows, "feature string, vif double")


def feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shortlist features by information value and stability, then drop those highly correlated with a stronger one."""
    candidates = ModelingPortfolio(spark, data_dir).candidates()
    decisions = candidates.screen()
    rows = []
    for candidate in candidates.ranked:
        decision = decisions[candidate.feature]
        decision_fields = (
            decision.reason == KEPT,
            decision.reason,
            decision.correlated_with,
        )
        rows.append(
            (
                candidate.feature,
                candidate.iv,
                candidate.iv_rank,
                candidate.median_yearly_csi,
                *decision_fields,
            )
        )
    return create_local_df(
        spark,
        rows,
        """feature string, iv double, iv_rank bigint, median_yearly_csi double,
        kept boolean, reason string, correlated_with string""",
    )


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression of default on the shortlisted WoE features, with standard errors and p-values."""
    fit = ModelingPortfolio(spark, data_dir).candidates().shortlist_fit()
    rows = [
        (term.name, term.coef, term.std_err, term.z, term.p_value)
        for term in (fit.terms if fit else ())
    ]
    return create_local_df(
        spark,
        rows,
        "term string, coef double, std_err double, z double, p_value double",
    )


def backward_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit until no coefficient is insignificant or has the wrong sign, and return each candidate's selection status."""
    candidates_df = training.build_candidate_table(
        ModelingPortfolio(spark, data_dir).candidates(), trends={}
    )
    return candidates_df.select(
        "feature", "iv_rank", "selected", "reason", "dropped_in_round"
    )


def model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's coefficient table, with one row per term."""
    return training.build_coefficient_table(
        ModelingPortfolio(spark, data_dir).candidates()
    )


def scorecard_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each stored scorecard's points from current WoE values and compare them with the stored points."""
    portfolio = ModelingPortfolio(spark, data_dir)
    cards = portfolio.catalogue.cards
    bins = list(
        {
            definition.feature: definition
            for card in cards.values()
            for definition in card.bins
        }.values()
    )
    encoders = evidence.build_woe_encoders(portfolio.woe_table(bins), bins)
    rows = []
    for card_name, card in cards.items():
        coefficients = {item.feature: item.coefficient for item in card.characteristics}
        rescaled_card = training.scale_to_points(
            card.intercept, coefficients, encoders, card.scaling
        )
        for stored, rescaled in zip(
            card.characteristics, rescaled_card.characteristics, strict=True
        ):
            for bin_label, points in rescaled.points.items():
                stored_points = stored.points.get(bin_label, card.neutral_points)
                rows.append(
                    (
                        card_name,
                        rescaled.feature,
                        bin_label,
                        rescaled.woe[bin_label],
                        points,
                        stored_points,
                        points - stored_points,
                    )
                )
    return create_local_df(
        spark,
        rows,
        """card string, feature string, bin string, woe double,
        points bigint, stored_points bigint, points_change bigint""",
    )
