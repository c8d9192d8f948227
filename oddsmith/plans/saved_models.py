"""Post-training jobs for a saved scorecard: revalidation on another portfolio and report publishing.

Each step reads a saved model and the tables stored with it, so it can run independently without retraining.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from oddsmith.config import (
    DEFAULT_POLICY,
    DEFAULT_TRAINING,
    LabelPolicy,
    TrainingSettings,
)
from oddsmith.operators import backtests, charts, dashboards, features, scoring
from oddsmith.plans.books import ModelingPortfolio, RawPortfolio, load_scored_portfolio
from oddsmith.plans.calibration import store_calibration
from oddsmith.plans.charts import export_charts
from oddsmith.plans.development import develop_and_store
from oddsmith.plans.reporting import Dashboards
from oddsmith.plans.validation import store_validation
from oddsmith.runtime import materialize
from oddsmith.sources.cards import (
    MODEL_DOCUMENT,
    read_documentation_tables,
    has_matching_card,
    load_card,
    load_display_names,
    open_model_store,
    save_card,
)
from oddsmith.sources.inputs import has_input
from oddsmith.sources.progress import (
    CALIBRATE,
    CARD_STEPS,
    SCORE,
    VALIDATE,
    card_step,
    require_steps,
)
from oddsmith.sources.warehouse import Warehouse

DEVELOPMENT_FOLDER = "development"
_REVIEW_FOLDER = "review"


def store_review_scores(
    review_store: Warehouse,
    model_store: Warehouse,
    loans: DataFrame,
    outcomes: DataFrame,
) -> DataFrame:
    """Score another portfolio with a saved scorecard and return the stored ``scores`` table.

    An uncalibrated copy of the model and its documentation tables are also written to ``review_store``, so that
    validation, calibration and publishing need no other input. Raises ``FileExistsError`` if ``review_store``
    already contains a model that is not a review copy.
    """
    card = load_card(model_store)
    if card.baseline is None:
        raise ValueError(
            f"The card in {model_store.root} was saved without its baseline; train it again."
        )
    if card.target not in loans.columns:
        raise ValueError(
            f"The card predicts {card.target}, which this book does not have."
        )
    if (
        review_store.exists(MODEL_DOCUMENT)
        and review_store.builder(MODEL_DOCUMENT) != _REVIEW_FOLDER
    ):
        raise FileExistsError(
            f"{review_store.root} holds a card and its own results. Choose another output."
        )
    review_store.set_builder(MODEL_DOCUMENT, _REVIEW_FOLDER)
    tables = {
        "scores": scoring.build_scores_table(loans, card),
        "outcome_counts": dashboards.count_outcomes(outcomes),
    }
    with card_step(review_store, SCORE):
        scores = review_store.replace_all(
            tables | read_documentation_tables(model_store)
        )["scores"]
        save_card(review_store, replace(card, calibration=None))
    return scores


def _load_review_portfolio(
    spark: SparkSession, data_dir: str, policy: LabelPolicy
) -> tuple[DataFrame, DataFrame]:
    """Return loans and outcomes from the raw records in ``data_dir``, falling back to its modeling portfolio."""
    if not has_input(spark, data_dir, "orig_raw"):
        loans = ModelingPortfolio(spark, data_dir).loans
        return loans, loans
    portfolio = RawPortfolio(spark, data_dir, policy)
    outcomes = materialize(
        portfolio.outcomes.select("loan_id", *dashboards.OUTCOME_KEYS)
    )
    return (
        features.recode_channel(
            features.model_base(portfolio.loans, outcomes, portfolio.hot_ids)
        ),
        outcomes,
    )


def revalidate_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    steps: Collection[str] = CARD_STEPS,
    policy: LabelPolicy = DEFAULT_POLICY,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Score, validate and recalibrate a saved scorecard on another portfolio, and compare vintages with development.

    The portfolio comes from the raw records in ``data_dir``, falling back to its modeling portfolio. Score bands and
    drift use the original training sample as the baseline; bins, coefficients and points are unchanged. The ``model``
    directory is never modified. If ``model`` is omitted, a scorecard is first developed on the modeling portfolio and
    saved to ``<output>/development``. Each of the ``steps`` can run separately, using earlier results in ``output``.
    """
    if unknown_steps := set(steps) - set(CARD_STEPS):
        raise ValueError(
            f"Unknown steps {sorted(unknown_steps)}; choose from {CARD_STEPS}."
        )
    review_store = Warehouse(spark, output)
    if model is None and SCORE in steps:
        develop_and_store(
            Warehouse(spark, review_store.path(DEVELOPMENT_FOLDER)),
            ModelingPortfolio(spark, data_dir).loans,
            settings,
        )
    model_store = open_model_store(
        spark, model or review_store.path(DEVELOPMENT_FOLDER)
    )
    if model_store.root == review_store.root:
        raise FileExistsError(
            f"{review_store.root} is the model's own folder. Choose another output."
        )
    original_card = load_card(model_store)
    if SCORE in steps:
        store_review_scores(
            review_store, model_store, *_load_review_portfolio(spark, data_dir, policy)
        )
    require_steps(review_store, SCORE)
    has_matching_card(review_store, original_card)
    portfolio = load_scored_portfolio(review_store)
    if VALIDATE in steps:
        store_validation(review_store, portfolio)
    if CALIBRATE in steps:
        store_calibration(review_store, portfolio)
    return backtests.review_vintages(
        portfolio.histogram, portfolio.bands, original_card, load_card(review_store)
    )


def publish_results(
    results_store: Warehouse, store: Warehouse, display_names: Mapping[str, str]
) -> DataFrame:
    """Build and export the dashboard tables and charts from a model's stored results, and return a feature summary."""
    exported_tables = Dashboards.from_results(results_store).export(store)
    chart_datasets = export_charts(store, exported_tables, display_names)
    return charts.build_feature_summary(
        exported_tables["scorecard"],
        exported_tables["csi"],
        chart_datasets["points_range"],
        chart_datasets["scorecard"],
    )


def publish_saved_model(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
    display_names: Mapping[str, str] | None = None,
    settings: TrainingSettings = DEFAULT_TRAINING,
) -> DataFrame:
    """Publish the dashboards and charts for a saved scorecard and return a summary of its features.

    ``model`` is a directory in which a scorecard was trained or scored, then validated and calibrated. Loans are not
    rescored. If ``model`` is omitted, a scorecard is first developed on the modeling portfolio and saved to ``output``.
    Charts label features with ``display_names``, which defaults to the names in the ``feature_bins`` input table.
    """
    store = Warehouse(spark, output)
    if model is None:
        develop_and_store(store, ModelingPortfolio(spark, data_dir).loans, settings)
    feature_labels = (
        load_display_names(spark, data_dir) if display_names is None else display_names
    )
    return publish_results(
        open_model_store(spark, model or store.root), store, feature_labels
    )
