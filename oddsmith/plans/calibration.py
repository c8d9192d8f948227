"""Fit and backtest the mapping from score to point-in-time probability of default (PD)."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsmith.config import BACKTEST_ROLES, OUT_OF_TIME
from oddsmith.operators import bands, calibration
from oddsmith.plans.books import (
    ModelingPortfolio,
    ScoredPortfolio,
    score_champion_portfolio,
)
from oddsmith.runtime import run_concurrently
from oddsmith.sources.cards import (
    MODEL_DOCUMENT,
    read_documentation_tables,
    has_matching_card,
    open_model_store,
    save_card,
)
from oddsmith.sources.progress import CALIBRATE, card_step
from oddsmith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def store_calibration(
    warehouse: Warehouse, portfolio: ScoredPortfolio, sample_role: str = OUT_OF_TIME
) -> DataFrame:
    """Recalibrate the portfolio's scorecard and save both backtests, the lookup table and the model.

    Returns the lookup table with the fitted ``a`` and ``b``. Fails if the warehouse contains a different scorecard.
    """
    is_saved = has_matching_card(warehouse, portfolio.card)
    card = replace(
        portfolio.card,
        calibration=calibration.fit_calibration(portfolio.histogram, sample_role),
    )
    if card.calibration is None:
        log.warning(
            "The sample %r allows no calibration; point-in-time probabilities are null.",
            sample_role,
        )
    tables = {
        "calibration_summary": calibration.calibration_summary(
            portfolio.histogram, card
        ),
        "calibration_bands": calibration.calibration_bands(
            portfolio.histogram, card, portfolio.bands
        ),
        "score_to_pd": calibration.score_to_pd(portfolio.histogram, card),
    }
    with card_step(warehouse, CALIBRATE):
        saved_tables, baseline = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_all(tables, csv_copies=True),
            portfolio.baseline,
        )
        card = replace(card, baseline=baseline)
        if is_saved:
            warehouse.write_document(MODEL_DOCUMENT, card.to_document())
        else:
            save_card(warehouse, card)
    return saved_tables["score_to_pd"].select(
        "*", *calibration.calibration_parameters(card)
    )


def calibrate_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Refit a scorecard's calibration on the out-of-time sample, backtest it and publish the lookup table.

    Uses the stored champion unless ``model`` points to a training job's output directory. In that case, the
    model's documentation tables are also copied to the output directory if they are not already there.
    """
    warehouse = Warehouse(spark, output)
    lookup_df = store_calibration(
        warehouse, ModelingPortfolio(spark, data_dir).scored(model)
    )
    if model is not None:
        documentation_tables = read_documentation_tables(open_model_store(spark, model))
        warehouse.replace_all(
            {
                name: df
                for name, df in documentation_tables.items()
                if not warehouse.exists(name)
            }
        )
    return lookup_df


def calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration on each labelled sample, to help choose the calibration window."""
    return calibration.fit_segment_calibrations(
        score_champion_portfolio(spark, data_dir).histogram_by("sample_role"),
        "sample_role",
    )


def calibration_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration per vintage, to show how the intercept and slope vary over the economic cycle."""
    return calibration.fit_segment_calibrations(
        score_champion_portfolio(spark, data_dir).histogram_by("orig_year"), "orig_year"
    )


def score_to_pd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current lookup table of uncalibrated and calibrated PD per score, using the stored calibration."""
    portfolio = score_champion_portfolio(spark, data_dir)
    return calibration.score_to_pd(portfolio.histogram_by(), portfolio.card)


def calibration_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest predicted against actual defaults in each sample, before and after calibration."""
    portfolio = score_champion_portfolio(spark, data_dir)
    return calibration.calibration_summary(
        portfolio.histogram_by("sample_role"), portfolio.card
    )


def calibration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the calibrated PD in every score band of the out-of-time samples."""
    return score_champion_portfolio(spark, data_dir).calibration_bands()


def traffic_light_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the calibration traffic-light status to one row per score band and one column per out-of-time sample."""
    return bands.pivot_by_role(
        calibration_bands(spark, data_dir), col("traffic_light"), BACKTEST_ROLES
    )
