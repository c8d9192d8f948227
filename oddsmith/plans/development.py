"""Scorecard development, plus refit studies that compare default definitions and training cutoffs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from oddsmith.config import (
    DEFAULT_TRAINING,
    RAW_TARGET,
    TARGET,
    TRAIN,
    TrainingSettings,
)
from oddsmith.functions.measures import weighted_mean
from oddsmith.model.scorecard import Scorecard
from oddsmith.operators import calibration, scoring, training
from oddsmith.operators.dashboards import count_outcomes
from oddsmith.operators.discrimination import compute_discrimination
from oddsmith.plans.books import (
    ModelingPortfolio,
    ScoredPortfolio,
    load_scored_portfolio,
)
from oddsmith.plans.calibration import store_calibration
from oddsmith.plans.validation import store_validation
from oddsmith.runtime import run_concurrently
from oddsmith.sources.cards import MODEL_DOCUMENT, load_card, save_card
from oddsmith.sources.progress import SCORE, card_step
from oddsmith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

DEFAULT_DEFINITIONS = {"adjusted": TARGET, "unadjusted": RAW_TARGET}


def train_and_store(
    store: Warehouse,
    loans: DataFrame,
    settings: TrainingSettings = DEFAULT_TRAINING,
    outcomes: DataFrame | None = None,
) -> DataFrame:
    """Train a scorecard, score all ``loans``, save the model, baseline and tables, and return the scorecard table.

    Outcome counts for the dashboards are computed from ``outcomes``, which defaults to ``loans``. If training
    selects no features, the tables are still overwritten with empty ones so that no stale results remain.
    """
    training_result = training.train(
        training.select_training_sample(loans, settings.target), settings
    )
    card = training_result.card
    if not card.features:
        log.warning(
            "No feature survived training, so there is no card; %s says why.",
            store.path("feature_iv"),
        )
    tables = {
        "feature_iv": training.build_candidate_table(
            training_result.candidates, training_result.trends
        ),
        "model_coefficients": training.build_coefficient_table(
            training_result.candidates
        ),
        "scorecard": training_result.card_table(),
    }
    train_portfolio = ScoredPortfolio(
        scoring.apply_scorecard(loans.filter(col("sample_role") == TRAIN), card),
        card,
        card.bins,
    )
    with card_step(store, SCORE):
        baseline, stored_tables, *_ = run_concurrently(
            store.spark,
            train_portfolio.baseline,
            lambda: store.replace_all(tables, csv_copies=True),
            lambda: store.replace("scores", scoring.build_scores_table(loans, card)),
            lambda: store.replace(
                "outcome_counts",
                count_outcomes(loans if outcomes is None else outcomes),
            ),
        )
        store.set_builder(MODEL_DOCUMENT, None)
        save_card(store, replace(card, baseline=baseline))
    return stored_tables["scorecard"]


def develop_and_store(
    store: Warehouse, loans: DataFrame, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Train a scorecard, validate and calibrate it from the stored results, and return the validation metrics."""
    train_and_store(store, loans, settings)
    portfolio = load_scored_portfolio(store)
    metrics = store_validation(store, portfolio)
    store_calibration(store, portfolio)
    return metrics


def train_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Bin and select features, fit the model, scale it to points, score every loan and save the scorecard."""
    return train_and_store(
        Warehouse(spark, output), ModelingPortfolio(spark, data_dir).loans, settings
    )


def develop_scorecard(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Train, validate and calibrate a scorecard, and return its performance metrics by sample role."""
    store = Warehouse(spark, output)
    metrics = develop_and_store(
        store, ModelingPortfolio(spark, data_dir).loans, settings
    )
    card = load_card(store)
    pit_summary = store.read("calibration_summary").filter(col("pd_type") == "pit")
    return (
        metrics.filter(col("level") == "sample_role")
        .withColumnRenamed("segment", "sample_role")
        .join(
            pit_summary.select(
                "sample_role", col("predicted_bad_rate").alias("mean_pd_pit")
            ),
            "sample_role",
        )
        .select(
            "sample_role",
            lit(len(card.features)).cast("bigint").alias("n_features"),
            "n",
            "bads",
            "mean_pd",
            "gini",
            "ks",
            "gini_credit_score_only",
            *calibration.calibration_parameters(card),
            "mean_pd_pit",
        )
    )


def _feature_list(card: Scorecard) -> Column:
    return lit(",".join(sorted(card.features))).alias("features")


def _run_and_union_studies(
    spark: SparkSession, studies: Sequence[Callable[[], DataFrame]]
) -> DataFrame:
    return reduce(DataFrame.unionByName, run_concurrently(spark, *studies)).filter(
        col("gini").isNotNull()
    )


def _refit_with_definition(
    loans: DataFrame, definition: str, settings: TrainingSettings
) -> DataFrame:
    card = training.train(
        training.select_training_sample(loans, settings.target), settings
    ).card
    scores = scoring.apply_scorecard(loans, card)
    calibration_histogram = scoring.build_risk_histogram(
        scores, card, ["sample_role"], settings.target
    )
    card = replace(card, calibration=calibration.fit_calibration(calibration_histogram))
    metrics = compute_discrimination(
        scoring.build_risk_histogram(scores, card, ["sample_role"]),
        ["sample_role"],
        weighted_mean(card.point_in_time(col("pd")), "labeled").alias("mean_pd_pit"),
    )
    return metrics.select(
        lit(definition).alias("definition"),
        "sample_role",
        _feature_list(card),
        "n",
        "bads",
        "gini",
        *calibration.calibration_parameters(card),
        "mean_pd_pit",
    )


def unadjusted_target_refit(
    spark: SparkSession, data_dir: str, settings: TrainingSettings = DEFAULT_TRAINING
) -> DataFrame:
    """Develop a scorecard for each default definition and evaluate both against the adjusted target.

    This shows how counting forbearance as default would affect the model and its calibration.
    """
    loans = ModelingPortfolio(spark, data_dir).loans
    studies = [
        partial(
            _refit_with_definition, loans, definition, replace(settings, target=target)
        )
        for definition, target in DEFAULT_DEFINITIONS.items()
    ]
    return _run_and_union_studies(spark, studies)


def _evaluate_cutoff_year(
    labelled: DataFrame, cutoff: int, test_years: int, settings: TrainingSettings
) -> DataFrame:
    year = col("orig_year")
    training_result = training.train(labelled.filter(year <= cutoff), settings)
    scores = scoring.apply_scorecard(
        labelled.filter(year.between(cutoff + 1, cutoff + test_years)),
        training_result.card,
    )
    histogram = scoring.build_risk_histogram(
        scores, training_result.card, ["orig_year"], settings.target
    )
    return compute_discrimination(
        histogram, ["orig_year"], weighted_mean("pd", "labeled").alias("mean_pd")
    ).select(
        lit(cutoff).cast("bigint").alias("cutoff_year"),
        year,
        lit(training_result.sample_rows).cast("bigint").alias("train_loans"),
        _feature_list(training_result.card),
        "n",
        "bads",
        "mean_pd",
        "gini",
        "ks",
    )


def walk_forward_refit(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[int] = (2011, 2015, 2019),
    test_years: int = 4,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Backtest periodic retraining: train up to each cutoff year and test on the following vintages."""
    labelled = ModelingPortfolio(spark, data_dir).loans.filter(
        col(settings.target).isNotNull()
    )
    studies = [
        partial(_evaluate_cutoff_year, labelled, cutoff, test_years, settings)
        for cutoff in cutoffs
    ]
    return _run_and_union_studies(spark, studies)
