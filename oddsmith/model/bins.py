"""Bin definitions, and the ``CASE`` expressions that apply them without a join or a shuffle."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise
from typing import Any, ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from oddsmith.functions.literals import (
    Scalar,
    sql_literal_list,
    sql_literal,
    quote_identifier,
)
from oddsmith.runtime import materialize

MISSING = "MISSING"
OTHER = "OTHER"
UNSEEN = "__UNSEEN__"
MAX_LEVELS_IN_PLAN = 10_000


@dataclass(frozen=True)
class Bins(ABC):
    """Base class for rules that map every value of a feature, including null, to exactly one labelled bin."""

    feature: str
    kind: ClassVar[str]

    @abstractmethod
    def _rules(self) -> tuple[dict[str, str], str]:
        """Return the SQL condition for each label, in evaluation order, and the fallback label."""

    @property
    def labels(self) -> list[str]:
        """All possible bin labels, sorted."""
        conditions, fallback = self._rules()
        return sorted({*conditions, fallback})

    def position(self) -> Column:
        """Return the index of each row's bin in :attr:`labels`."""
        return expr(self._position_sql())

    def lookup(self, values: Mapping[str, Scalar], default: Scalar) -> Column:
        """Look up each row's bin in ``values``, falling back to ``default`` if it has no entry.

        Multiple lookups of the same feature in one projection evaluate the bin expression only once.
        """
        return expr(self.lookup_sql(values, default))

    def lookup_sql(self, values: Mapping[str, Scalar], default: Scalar) -> str:
        """Return the :meth:`lookup` expression as a SQL string."""
        return f"array({sql_literal_list(values.get(label, default) for label in self.labels)})[{self._position_sql()}]"

    def label(self) -> Column:
        """Return the label of each row's bin."""
        return self.lookup({label: label for label in self.labels}, UNSEEN)

    def _position_sql(self) -> str:
        (conditions, fallback), labels = self._rules(), self.labels
        branches = " ".join(
            f"WHEN {condition} THEN {labels.index(label)}"
            for label, condition in conditions.items()
        )
        return f"CASE {branches} ELSE {labels.index(fallback)} END" if branches else "0"


def format_edge(edge: float) -> str:
    """Format a bin edge to six significant digits, without an exponent or trailing decimal zeros."""
    return format(Decimal(f"{edge:z.6g}"), "f")


@dataclass(frozen=True)
class NumericBins(Bins):
    """Right-closed intervals up to each finite edge, an unbounded top interval, and a ``MISSING`` bin."""

    edges: tuple[float, ...]
    kind: ClassVar[str] = "numeric"

    @property
    def interval_labels(self) -> list[str]:
        """Labels such as ``01: (640, 680]``, from the lowest interval to the highest."""
        bounds = ["-inf", *map(format_edge, self.edges), "inf"]
        return [
            f"{index:02d}: ({low}, {high}]"
            for index, (low, high) in enumerate(pairwise(bounds))
        ]

    def _rules(self) -> tuple[dict[str, str], str]:
        *closed_labels, top_label = self.interval_labels
        # Coalesce null to NaN so that the comparisons generate far less code.
        value_sql = f"coalesce(try_cast({quote_identifier(self.feature)} AS DOUBLE), DOUBLE('NaN'))"
        conditions = {MISSING: f"isnan({value_sql})"}
        for label, edge in zip(closed_labels, self.edges, strict=True):
            conditions[label] = f"{value_sql} <= {sql_literal(float(edge))}"
        return conditions, top_label


def level_sql(feature: str) -> str:
    """Return a SQL expression for a categorical feature's level, mapping null to ``MISSING``."""
    return f"coalesce(STRING({quote_identifier(feature)}), '{MISSING}')"


@dataclass(frozen=True)
class RareLevels:
    """Levels too rare to form a bin even when pooled. They share the bin of the level named by ``join``.

    Their cardinality is unbounded. Small sets are held as a tuple and inlined in the query plan; large sets
    stay in a DataFrame with a ``rare_level`` column and are joined. Scores and saved models are the same either way.
    """

    join: str
    levels: tuple[str, ...] | DataFrame


@dataclass(frozen=True)
class CategoricalBins(Bins):
    """Mapping from each known level to its bin. Null is treated as the level ``MISSING``.

    A level in neither ``levels`` nor ``rare`` falls back to ``OTHER`` if that bin exists, and is marked as
    unseen otherwise.
    """

    levels: Mapping[str, str]
    rare: RareLevels | None = None
    kind: ClassVar[str] = "categorical"

    @property
    def needs_join(self) -> bool:
        """Whether the rare levels are stored in a DataFrame and must be joined."""
        return self.rare is not None and isinstance(self.rare.levels, DataFrame)

    def _rules(self) -> tuple[dict[str, str], str]:
        levels_by_label = defaultdict(list)
        for level, label in self.levels.items():
            levels_by_label[label].append(level)
        if self.rare and not self.needs_join:
            levels_by_label[self.levels[self.rare.join]] += self.rare.levels
        value_sql = level_sql(self.feature)
        conditions = {
            label: f"{value_sql} IN ({sql_literal_list(levels)})"
            for label, levels in levels_by_label.items()
        }
        if self.needs_join:
            conditions[
                self.levels[self.rare.join]
            ] += f" OR {quote_identifier(f'is_rare_{self.feature}')}"
        return conditions, OTHER if OTHER in levels_by_label else UNSEEN


@dataclass(frozen=True)
class AssignedBins(Bins):
    """The bins of a feature in a scores table, where ``bin_<feature>`` already holds the label."""

    known_labels: tuple[str, ...]
    kind: ClassVar[str] = "assigned"

    def _rules(self) -> tuple[dict[str, str], str]:
        column = quote_identifier(f"bin_{self.feature}")
        return {
            label: f"{column} = {sql_literal(label)}" for label in self.known_labels
        }, UNSEEN


def collect_levels_by_feature(
    levels_df: DataFrame, features: Iterable[str]
) -> dict[str, tuple[str, ...] | DataFrame]:
    """Group levels by feature, as tuples for up to ``MAX_LEVELS_IN_PLAN`` rows in total and as DataFrames beyond that."""
    rows = levels_df.select("feature", "level").take(MAX_LEVELS_IN_PLAN + 1)
    if len(rows) <= MAX_LEVELS_IN_PLAN:
        return {
            name: tuple(sorted(level for feature, level in rows if feature == name))
            for name in features
        }
    rare_levels_df = materialize(
        levels_df.select("feature", col("level").alias("rare_level"))
    )
    return {
        name: rare_levels_df.filter(col("feature") == name).drop("feature")
        for name in features
    }


def mark_rare_levels(df: DataFrame, bins: Iterable[Bins]) -> DataFrame:
    """Add ``is_rare_<feature>`` for rare levels stored in a DataFrame. Only rows with an unlisted level are joined."""
    join_bins = [
        item for item in bins if isinstance(item, CategoricalBins) and item.needs_join
    ]
    bins_by_flag = {
        f"is_rare_{item.feature}": item
        for item in join_bins
        if f"is_rare_{item.feature}" not in df.columns
    }
    if not bins_by_flag:
        return df
    all_listed = expr(
        " AND ".join(
            f"{level_sql(item.feature)} IN ({sql_literal_list(item.levels)})"
            for item in join_bins
        )
    )
    unlisted_df = df.filter(~all_listed)
    for flag_col, item in bins_by_flag.items():
        # The levels are materialized, so Spark can split skewed join partitions when one unseen level is very frequent.
        joined_df = unlisted_df.join(
            item.rare.levels, expr(level_sql(item.feature)) == col("rare_level"), "left"
        )
        unlisted_df = joined_df.withColumn(
            flag_col, col("rare_level").isNotNull()
        ).drop("rare_level")
    return (
        df.filter(all_listed)
        .withColumns(dict.fromkeys(bins_by_flag, lit(False)))
        .unionByName(unlisted_df)
    )


def bins_to_document(bins: NumericBins | CategoricalBins) -> dict[str, Any]:
    """Serialize a bin definition to a JSON-compatible dict. JSON has no infinity, so the last upper edge is null."""
    if isinstance(bins, NumericBins):
        return {"kind": bins.kind, "edges": [*bins.edges, None]}
    return {
        "kind": bins.kind,
        "levels": dict(bins.levels),
        "rare_levels_join": bins.rare and bins.rare.join,
    }


def bins_from_document(
    feature: str,
    document: Mapping[str, Any],
    rare_levels: tuple[str, ...] | DataFrame | None = None,
) -> NumericBins | CategoricalBins:
    """Deserialize the output of :func:`bins_to_document`. ``rare_levels`` is required if the feature has any."""
    target_level = document.get("rare_levels_join")
    if target_level is not None and rare_levels is None:
        raise ValueError(
            f"Feature {feature!r} needs its rare levels; load_card reads a model whole."
        )
    if document["kind"] == NumericBins.kind:
        return NumericBins(
            feature, tuple(edge for edge in document["edges"] if edge is not None)
        )
    if document["kind"] == CategoricalBins.kind:
        rare = None if target_level is None else RareLevels(target_level, rare_levels)
        return CategoricalBins(feature, dict(document["levels"]), rare)
    raise ValueError(f"Feature {feature!r} has the unknown kind {document['kind']!r}.")
