"""Forecasts for the raw portfolio, using the champion scorecard unless ``model`` points to a saved model directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.config import DEFAULT_POLICY, LabelPolicy
from oddsmith.model.scorecard import Scorecard
from oddsmith.operators import features, forecasts, scoring
from oddsmith.plans.books import RawPortfolio
from oddsmith.runtime import materialize
from oddsmith.sources.cards import scoring_card
from oddsmith.sources.warehouse import Warehouse


def _load_calibrated_card(
    spark: SparkSession, data_dir: str, model: str | None
) -> Scorecard:
    card = scoring_card(spark, data_dir, model)
    if card.calibration is None:
        raise ValueError(
            f"The card in {model} has no calibration, which this forecast needs."
        )
    return card


def _score_loans(portfolio: RawPortfolio, card: Scorecard) -> DataFrame:
    scored_loans = scoring.apply_scorecard(
        features.recode_channel(features.build_origination_features(portfolio.loans)),
        card,
    )
    return forecasts.single_loans(scored_loans, portfolio.as_of, portfolio.policy)


def expected_loss(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate loss severity from past defaults, compute expected loss per loan and compare it with realized losses.

    Writes ``loan_expected_loss`` and ``loss_by_vintage``, and returns the latter.
    """
    portfolio = RawPortfolio(spark, data_dir, policy)
    store = Warehouse(spark, output)
    loans = _score_loans(portfolio, _load_calibrated_card(spark, data_dir, model))
    losses = materialize(
        forecasts.compute_realized_losses(loans, portfolio.performance, policy)
    )
    stored_df = store.replace(
        "loan_expected_loss",
        forecasts.with_expected_loss(losses, forecasts.estimate_loss_severity(losses)),
    )
    return store.replace(
        "loss_by_vintage", forecasts.summarize_losses_by_vintage(stored_df)
    )


def early_default_monitor(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare each quarter's defaults to date with those predicted at that loan age, for loans too recent to label."""
    portfolio = RawPortfolio(spark, data_dir, policy)
    loans = _score_loans(portfolio, _load_calibrated_card(spark, data_dir, model))
    return forecasts.compare_early_defaults(loans, portfolio.performance, policy)


def lifetime_pd_curves(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Estimate lifetime PD curves by score band, accounting for loan exits and right-censoring."""
    portfolio = RawPortfolio(spark, data_dir, policy)
    loans = _score_loans(portfolio, scoring_card(spark, data_dir, model))
    return forecasts.estimate_lifetime_curves(loans, portfolio.performance, policy)
