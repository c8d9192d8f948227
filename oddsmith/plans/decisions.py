"""Credit decision reports. They use the stored champion unless ``model`` points to a saved scorecard's directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsmith.config import OUT_OF_TIME
from oddsmith.operators import decisions, scoring
from oddsmith.plans.books import ModelingPortfolio
from oddsmith.runtime import materialize
from oddsmith.sources.cards import CHALLENGER, CHAMPION, scoring_card

# Risk appetites: maximum acceptable default rates for approved loans over the outcome window.
APPETITES = (0.01, 0.02, 0.03, 0.05)


def score_reason_codes(
    spark: SparkSession, data_dir: str, model: str | None = None, places: int = 4
) -> DataFrame:
    """Return each loan's top ``places`` reason codes by points lost, as required for adverse action notices."""
    loans_df = ModelingPortfolio(spark, data_dir).loans
    card = scoring_card(spark, data_dir, model)
    reason_cols = [
        f"{prefix}_{rank}"
        for rank in range(1, places + 1)
        for prefix in ("reason", "shortfall")
    ]
    return decisions.with_reason_codes(loans_df, card, places).select(
        "loan_id", "score", *reason_cols
    )


def reason_code_summary(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    declined_bands: int = 2,
) -> DataFrame:
    """Count reason codes for declined loans by vintage, to check that adverse action reasons are stable over time.

    Loans in the riskiest ``declined_bands`` score bands are treated as declined.
    """
    portfolio = ModelingPortfolio(spark, data_dir)
    scored_portfolio = portfolio.scored(model)
    return decisions.summarize_reason_codes(
        portfolio.loans, scored_portfolio.card, scored_portfolio.bands, declined_bands
    )


def cutoff_strategy(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Report the approved loan count, default rates and defaults avoided at each score cut-off."""
    card = scoring_card(spark, data_dir, model)
    scores_df = scoring.apply_scorecard(ModelingPortfolio(spark, data_dir).loans, card)
    histogram_df = materialize(
        scoring.build_risk_histogram(scores_df, card, ["sample_role"], card.target)
    )
    return decisions.build_cutoff_strategy(histogram_df, card)


def risk_appetite_cutoffs(
    spark: SparkSession,
    data_dir: str,
    model: str | None = None,
    appetites: Sequence[float] = APPETITES,
    confidence: float = 0.95,
) -> DataFrame:
    """Select a cut-off for each risk appetite on the out-of-time sample, and backtest it on every vintage."""
    card = scoring_card(spark, data_dir, model)
    scores_df = scoring.apply_scorecard(ModelingPortfolio(spark, data_dir).loans, card)
    histogram_df = materialize(
        scoring.build_risk_histogram(
            scores_df, card, ["sample_role", "orig_year"], card.target
        )
    )
    strategy_df = decisions.build_cutoff_strategy(
        histogram_df.filter(col("sample_role") == OUT_OF_TIME), card
    )
    return decisions.backtest_risk_appetites(
        histogram_df,
        decisions.select_appetite_cutoffs(strategy_df, appetites, confidence),
        confidence,
    )


def card_swap_sets(
    spark: SparkSession, data_dir: str, model: str | None = None
) -> DataFrame:
    """Report the count and performance of loans on which the champion and challenger decisions differ (swap sets).

    Uses the scorecard in ``model`` as the challenger if given, and the stored challenger otherwise.
    """
    portfolio = ModelingPortfolio(spark, data_dir)
    challenger = (
        scoring_card(spark, data_dir, model)
        if model
        else portfolio.catalogue.cards[CHALLENGER]
    )
    return decisions.compute_swap_sets(
        decisions.build_joint_histogram(
            portfolio.loans, portfolio.catalogue.cards[CHAMPION], challenger
        )
    )
