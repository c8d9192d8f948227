"""Loan scoring jobs. They use the stored champion scorecard unless ``model`` is a training job's output directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators import features, scoring
from oddsmith.operators.cleaning import clean_loans
from oddsmith.plans.books import ModelingPortfolio, score_champion_portfolio
from oddsmith.sources.cards import CHALLENGER, load_card, save_card, scoring_card
from oddsmith.sources.inputs import read_input
from oddsmith.sources.progress import reset_finished_steps
from oddsmith.sources.warehouse import Warehouse


def score_loans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score the full portfolio and write the scores, including each feature's bin and points."""
    portfolio = ModelingPortfolio(spark, data_dir)
    store = Warehouse(spark, output)
    card = scoring_card(spark, data_dir, model)
    reset_finished_steps(store)
    return store.replace("scores", scoring.build_scores_table(portfolio.loans, card))


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the range and exact median of the portfolio's scores."""
    return scoring.summarize_scores(
        score_champion_portfolio(spark, data_dir).histogram_by()
    )


def calibrated_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's point-in-time probability of default (PD) using the champion's stored calibration."""
    return score_champion_portfolio(spark, data_dir).scores.select(
        "loan_id", "orig_year", "sample_role", "score", "pd", "pd_pit"
    )


def model_spec_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serialize the challenger to JSON, reload it and score the portfolio using only the reloaded model."""
    portfolio = ModelingPortfolio(spark, data_dir)
    store = Warehouse(spark, output)
    save_card(store, portfolio.catalogue.cards[CHALLENGER], "challenger.json")
    loaded_card = load_card(store, "challenger.json")
    return scoring.apply_scorecard(portfolio.loans, loaded_card).select(
        "loan_id", "sample_role", "score", "pd", "pd_pit"
    )


def score_raw_originations(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score loans directly from raw origination records, without performance history or labels."""
    card = scoring_card(spark, data_dir, model)
    cleaned = clean_loans(read_input(spark, data_dir, "orig_raw"))
    scored_df = scoring.apply_scorecard(
        features.recode_channel(features.build_origination_features(cleaned.typed)),
        card,
    )
    scores_df = scored_df.select(
        "loan_id",
        "orig_year",
        "rate_spread",
        "score",
        "pd",
        "pd_pit",
        "neutral_features",
    )
    tables = {"origination_scores": scores_df, "loans_rejected": cleaned.rejected}
    return Warehouse(spark, output).replace_all(tables)["origination_scores"]
