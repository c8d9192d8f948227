"""Loan scoring as a projection. The scorecard is embedded in the query plan, so batches and streams need no shuffle."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, percentile, rint

from oddsmith.config import TARGET
from oddsmith.functions.measures import outcome_counts, total
from oddsmith.model.bins import mark_rare_levels
from oddsmith.model.scorecard import Scorecard
from oddsmith.runtime import materialize

SCORES_COLUMNS = (
    "loan_id",
    "orig_year",
    "orig_quarter",
    "sample_role",
    TARGET,
    "score",
    "pd",
    "credit_score",
    "vantage_score4",
    "property_state",
)


def _sum_terms(terms: Iterable[str]) -> Column:
    return expr(" + ".join(["0L", *terms]))


def total_points(scorecard: Scorecard) -> Column:
    """Sum the points of a row's bins to get its score. Higher scores mean lower risk."""
    return _sum_terms(
        item.bins.lookup_sql(item.points, scorecard.neutral_points)
        for item in scorecard.characteristics
    )


def rounded_pd(scorecard: Scorecard) -> Column:
    """Convert the ``score`` column to a probability of default, rounded to the six decimals used for reporting."""
    return rint(scorecard.scaling.probability(col("score")) * 1e6) / 1e6


def neutral_features(scorecard: Scorecard) -> Column:
    """Count a row's features that fall into a bin with no points defined in the scorecard."""
    return _sum_terms(
        item.bins.lookup_sql(dict.fromkeys(item.points, 0), 1)
        for item in scorecard.characteristics
    )


def _prepare_for_scoring(loans: DataFrame, scorecard: Scorecard) -> DataFrame:
    return (
        mark_rare_levels(loans, scorecard.bins)
        if scorecard.features
        else loans.filter(lit(False))
    )


def apply_scorecard(loans: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Add ``score``, ``neutral_features``, ``pd`` and the calibrated ``pd_pit``.

    The result is empty if the scorecard has no features.
    """
    return (
        _prepare_for_scoring(loans, scorecard)
        .withColumns(
            {
                "score": total_points(scorecard),
                "neutral_features": neutral_features(scorecard),
            }
        )
        .withColumn("pd", rounded_pd(scorecard))
        .withColumn("pd_pit", scorecard.point_in_time(col("pd")))
    )


def build_scores_table(loans: DataFrame, scorecard: Scorecard) -> DataFrame:
    """Score loans, including a per-feature breakdown in ``pts_<feature>`` and ``bin_<feature>``."""
    detail_columns = {}
    for item in scorecard.characteristics:
        detail_columns[f"pts_{item.feature}"] = item.bins.lookup(
            item.points, scorecard.neutral_points
        )
        detail_columns[f"bin_{item.feature}"] = item.bins.label()
    scored = _prepare_for_scoring(loans, scorecard).withColumns(
        {"score": total_points(scorecard), **detail_columns}
    )
    return scored.withColumn("pd", rounded_pd(scorecard)).select(
        *dict.fromkeys([*SCORES_COLUMNS, scorecard.target]), *detail_columns
    )


def build_score_histogram(
    scores: DataFrame,
    group_cols: Sequence[str],
    score_col: str = "score",
    target: str = TARGET,
) -> DataFrame:
    """Count ``loans``, ``labeled`` and ``bads`` per group and integer ``score``.

    A scorecard produces a few hundred distinct scores regardless of the loan count, and all
    validation and calibration metrics can be derived from these counts.
    """
    return scores.groupBy(*group_cols, col(score_col).alias("score")).agg(
        *outcome_counts(target)
    )


def build_risk_histogram(
    scores: DataFrame,
    scorecard: Scorecard,
    group_cols: Sequence[str],
    target: str = TARGET,
) -> DataFrame:
    """Extend :func:`build_score_histogram` with ``pd``, computed once per score instead of once per loan."""
    return build_score_histogram(scores, group_cols, target=target).withColumn(
        "pd", rounded_pd(scorecard)
    )


def count_by_grouping_sets(
    scores: DataFrame, groupings: Mapping[str, Sequence[str]], target: str = TARGET
) -> dict[str, DataFrame]:
    """Count ``loans``, ``labeled`` and ``bads`` for several distinct grouping sets in a single scan."""
    columns = list(dict.fromkeys(name for keys in groupings.values() for name in keys))
    grouped = scores.groupingSets([list(keys) for keys in groupings.values()], *columns)
    counts = materialize(
        grouped.agg(F.grouping_id().alias("left_out"), *outcome_counts(target))
    )

    def select_grouping_set(keys: Sequence[str]) -> DataFrame:
        grouping_id = sum(
            1 << bit for bit, name in enumerate(reversed(columns)) if name not in keys
        )
        return counts.filter(col("left_out") == grouping_id).select(
            *keys, "loans", "labeled", "bads"
        )

    return {name: select_grouping_set(keys) for name, keys in groupings.items()}


def summarize_scores(histogram: DataFrame) -> DataFrame:
    """Return the loan count, score range and exact median score truncated to an integer."""
    return histogram.agg(
        total("loans").alias("loans"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        percentile("score", 0.5, col("loans")).cast("bigint").alias("median_score"),
    )
