"""Scorecard persistence: saved JSON models and the analyst-maintained bin and scorecard definition tables."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import lit

from oddsmith.model.bins import (
    CategoricalBins,
    NumericBins,
    bins_from_document,
    collect_levels_by_feature,
)
from oddsmith.model.scaling import Scaling
from oddsmith.model.scorecard import Calibration, Characteristic, Scorecard
from oddsmith.runtime import collect_bounded, run_concurrently, create_local_df
from oddsmith.sources import files
from oddsmith.sources.inputs import has_input, read_input
from oddsmith.sources.warehouse import Warehouse

CHAMPION = "champion"
CHALLENGER = "challenger"
MODEL_DOCUMENT = "model.json"
LEVELS_SCHEMA = "feature string, level string"
MAX_DEFINITION_ROWS = 100_000
DOCUMENTATION_TABLES = ("scorecard", "feature_iv", "model_coefficients")


def _levels_path(name: str) -> str:
    return name.removesuffix(".json") + ".levels.json"


def save_card(store: Warehouse, card: Scorecard, name: str = MODEL_DOCUMENT) -> None:
    """Save a scorecard as a JSON model, using the same format regardless of its size.

    ``model.json`` contains everything except the rare categorical levels, whose cardinality is unbounded. Spark
    writes those to ``model.levels.json`` as JSON Lines with ``feature`` and ``level`` fields. Both are published
    together, so an interrupted run never pairs one scorecard with another's levels.
    """
    changes = []
    if bins_with_rare_levels := [
        bins for bins in card.bins if isinstance(bins, CategoricalBins) and bins.rare
    ]:
        inline_levels = [
            (bins.feature, level)
            for bins in bins_with_rare_levels
            if not bins.needs_join
            for level in bins.rare.levels
        ]
        lookup_dfs = [
            bins.rare.levels.select(lit(bins.feature), "rare_level")
            for bins in bins_with_rare_levels
            if bins.needs_join
        ]
        levels_df = reduce(
            DataFrame.union,
            lookup_dfs,
            create_local_df(store.spark, inline_levels, LEVELS_SCHEMA),
        )
        changes.append(store.json_draft(_levels_path(name), levels_df))
    store.publish(changes, {name: card.to_document()})


def load_card(store: Warehouse, name: str = MODEL_DOCUMENT) -> Scorecard:
    """Load a scorecard saved by :func:`save_card`. It does not depend on its source files, so it can overwrite them."""
    store.finish_publishing()
    document = store.read_document(name)
    rare_levels = {}
    entries = document["characteristics"].items()
    if features_with_rare_levels := [
        feature
        for feature, entry in entries
        if entry.get("rare_levels_join") is not None
    ]:
        levels_df = store.spark.read.json(
            store.path(_levels_path(name)), LEVELS_SCHEMA, mode="FAILFAST"
        )
        rare_levels = collect_levels_by_feature(levels_df, features_with_rare_levels)
    return Scorecard.from_document(document, rare_levels)


def has_matching_card(
    store: Warehouse, card: Scorecard, name: str = MODEL_DOCUMENT
) -> bool:
    """Return whether a saved model exists. Raise if it differs from ``card``, ignoring calibration and baseline."""
    store.finish_publishing()
    if not store.exists(name):
        return False
    ignored_fields = {"calibration": None, "baseline": None}
    if (
        store.read_document(name) | ignored_fields
        != card.to_document() | ignored_fields
    ):
        raise FileExistsError(
            f"{store.root} holds another card. Name it as the model, or choose another output."
        )
    return True


def open_model_store(spark: SparkSession, model: str) -> Warehouse:
    """Open the directory containing a saved scorecard. An invalid path raises an error instead of being created."""
    if not files.exists(spark, f"{model}/{MODEL_DOCUMENT}"):
        raise ValueError(f"There is no trained card in {model}.")
    return Warehouse(spark, model)


def read_documentation_tables(store: Warehouse) -> dict[str, DataFrame]:
    """Read the documentation tables written during training. The result is empty if the scorecard was not trained."""
    return {
        name: store.read(name) for name in DOCUMENTATION_TABLES if store.exists(name)
    }


@dataclass(frozen=True)
class CardCatalogue:
    """Stored scorecards keyed by name, and the feature display names used in charts."""

    cards: dict[str, Scorecard]
    display_names: dict[str, str]


def _collect_definitions(spark: SparkSession, folder: str, table: str) -> list[Row]:
    return collect_bounded(
        read_input(spark, folder, table), MAX_DEFINITION_ROWS, f"rows in {table}"
    )


def _bins_by_feature(rows: list[Row]) -> dict[str, NumericBins | CategoricalBins]:
    return {row.feature: bins_from_document(row.feature, row.asDict()) for row in rows}


def load_bins(
    spark: SparkSession, folder: str
) -> dict[str, NumericBins | CategoricalBins]:
    """Load the stored bin definitions of every candidate feature."""
    return _bins_by_feature(_collect_definitions(spark, folder, "feature_bins"))


def load_catalogue(spark: SparkSession, folder: str) -> CardCatalogue:
    """Load all scorecards from the ``feature_bins``, ``card_specs`` and ``card_points`` tables."""
    table_names = ("feature_bins", "card_specs", "card_points")
    bin_rows, specs, point_rows = run_concurrently(
        spark,
        *[partial(_collect_definitions, spark, folder, name) for name in table_names],
    )
    bins = _bins_by_feature(bin_rows)
    points = defaultdict(dict)
    for row in sorted(point_rows):
        points[row.card, row.feature][row.bin] = row.points
    cards = {
        spec.card: Scorecard(
            characteristics=tuple(
                Characteristic(bins[feature], coefficient, points[spec.card, feature])
                for feature, coefficient in spec.coefficients
            ),
            intercept=spec.intercept,
            neutral_points=spec.neutral_points,
            scaling=Scaling(spec.base_score, spec.base_odds, spec.pdo),
            calibration=Calibration(spec.cal_a, spec.cal_b),
        )
        for spec in specs
    }
    return CardCatalogue(cards, _display_names(bin_rows))


def _display_names(rows: list[Row]) -> dict[str, str]:
    return {
        row.feature: row.display_name for row in rows if row.display_name is not None
    }


def load_display_names(spark: SparkSession, folder: str) -> dict[str, str]:
    """Load feature display names for charts from ``feature_bins``. The result is empty if that table is missing."""
    if not has_input(spark, folder, "feature_bins"):
        return {}
    return _display_names(_collect_definitions(spark, folder, "feature_bins"))


def scoring_card(spark: SparkSession, folder: str, model: str | None) -> Scorecard:
    """Load the scorecard from the training output directory ``model``, or the stored champion if ``model`` is None."""
    if model is None:
        return load_catalogue(spark, folder).cards[CHAMPION]
    card = load_card(open_model_store(spark, model))
    if not card.features:
        raise ValueError(f"There is no trained card in {model}.")
    return card


def load_monitoring_card(
    spark: SparkSession, folder: str, model: str | None
) -> Scorecard:
    """Load the :func:`scoring_card`. A saved model needs a baseline, as it may have been trained on another portfolio."""
    card = scoring_card(spark, folder, model)
    if model is not None and card.baseline is None:
        raise ValueError(
            f"The card in {model} was saved without its baseline; train it again."
        )
    return card
