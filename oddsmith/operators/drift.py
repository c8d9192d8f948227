"""Characteristic stability index (CSI): drift of each vintage's bin distribution from a baseline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    expr,
    map_from_entries,
    row_number,
    struct,
    try_divide,
    when,
)

from oddsmith.functions.measures import weighted_mean
from oddsmith.functions.risk import drift_status, stability_index
from oddsmith.model.baseline import Baseline
from oddsmith.model.scorecard import Scorecard
from oddsmith.runtime import collect_bounded, create_local_df


def collect_bin_counts(
    counts: DataFrame, scorecard: Scorecard
) -> dict[str, dict[str, int]]:
    """Collect bin counts to the driver. Expects at most one row per scorecard ``feature`` and ``bin``."""
    rows = sorted(
        collect_bounded(
            counts, sum(len(bins.labels) for bins in scorecard.bins), "bins"
        )
    )
    return {
        feature: {row.bin: row.loans for row in rows if row.feature == feature}
        for feature in scorecard.features
    }


def with_expected_counts(counts: DataFrame, baseline: Baseline | None) -> DataFrame:
    """Add ``expected``, each row's contribution to the baseline loan count.

    A saved baseline is appended as extra rows with a null vintage. Without one, the ``is_train`` rows are used.
    """
    if baseline is None:
        return counts.withColumn("expected", when(col("is_train"), col("loans")))
    rows = [
        (feature, *entry)
        for feature, bin_counts in baseline.bin_loans.items()
        for entry in bin_counts.items()
    ]
    baseline_df = create_local_df(
        counts.sparkSession, rows, "feature string, bin string, expected bigint"
    )
    return counts.unionByName(baseline_df, allowMissingColumns=True)


def compute_csi(counts: DataFrame, expected: Column, actual: Column) -> DataFrame:
    """Compute the characteristic stability index ``csi`` for each feature and vintage.

    ``counts`` has rows per ``feature``, ``bin`` and ``orig_year``. ``expected`` and ``actual`` give each
    row's contribution to the baseline and to its vintage. A feature has few bins, so its bin-by-vintage
    matrix is aggregated into a single row, which ensures that empty cells are included in the index.
    """
    year = col("orig_year")
    count_matrices = (
        counts.repartition("feature")
        .groupBy("feature", "bin", year)
        .agg(F.sum(expected).alias("expected"), F.sum(actual).alias("actual"))
        .groupBy("feature", "bin")
        .agg(
            F.sum("expected").alias("expected"),
            map_from_entries(
                collect_list(when(year.isNotNull(), struct(year, "actual")))
            ).alias("by_year"),
        )
        .groupBy("feature")
        .agg(collect_list(struct("expected", "by_year")).alias("bins"))
    )
    years = expr(
        "explode(array_distinct(flatten(transform(bins, bin -> map_keys(bin.by_year)))))"
    )
    return (
        count_matrices.withColumn("orig_year", years)
        .withColumn(
            "in_year",
            expr("transform(bins, bin -> try_element_at(bin.by_year, orig_year))"),
        )
        .select(
            "feature", year, stability_index("bins.expected", "in_year").alias("csi")
        )
    )


def feature_csi(counts: DataFrame, baseline: Baseline | None = None) -> DataFrame:
    """Compute CSI and drift status by feature and vintage, against ``baseline`` or else the ``is_train`` rows."""
    csi_df = compute_csi(
        with_expected_counts(counts, baseline), col("expected"), col("loans")
    )
    return csi_df.withColumn("status", drift_status(col("csi")))


def shift_attribution(
    counts: DataFrame, points: DataFrame, baseline: Baseline | None = None
) -> DataFrame:
    """Attribute the shift in each vintage's mean score to individual features.

    ``points`` lists every ``feature`` and ``bin`` of a scorecard. Scores are additive, so a vintage's
    ``points_shift`` values sum to its ``score_shift``. Both are null if the baseline has no loans.
    """
    feature_window = Window.partitionBy("feature")
    weighted_points = col("points").cast("double") * col("expected")
    by_vintage = (
        with_expected_counts(counts, baseline)
        .join(broadcast(points), ["feature", "bin"])
        .groupBy("orig_year", "feature")
        .agg(
            F.sum("loans").alias("loans"),
            weighted_mean("points", "loans").alias("mean_points"),
            F.sum(weighted_points).alias("expected_points"),
            F.sum("expected").alias("expected"),
        )
    )
    train_mean = try_divide(
        F.sum("expected_points").over(feature_window),
        F.sum("expected").over(feature_window),
    )
    return (
        by_vintage.select(
            "orig_year",
            "feature",
            "loans",
            "mean_points",
            train_mean.alias("train_mean_points"),
        )
        .filter(col("loans").isNotNull())
        .withColumn("points_shift", col("mean_points") - col("train_mean_points"))
        .withColumn(
            "score_shift", F.sum("points_shift").over(Window.partitionBy("orig_year"))
        )
    )


def get_top_csi_shifts(csi_df: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` feature-vintage pairs with the highest CSI, ranked from 1."""
    sort_cols = [desc("csi"), "feature", "orig_year"]
    rank = row_number().over(Window.orderBy(*sort_cols)).cast("bigint")
    return csi_df.orderBy(*sort_cols).limit(k).select(rank.alias("shift_rank"), "*")
