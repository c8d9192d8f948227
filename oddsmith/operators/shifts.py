"""Drift diagnostics: per-bin distribution shifts and their statistical significance.

The score is treated as an additional feature whose bins are the baseline score bands. A single scan therefore
produces all counts, and the same formula gives both the population (PSI) and characteristic (CSI) stability index.
"""

from __future__ import annotations

from collections.abc import Sequence
from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    inline,
    lit,
    log,
    sqrt,
    struct,
    try_divide,
)

from oddsmith.functions.literals import sql_literal_list
from oddsmith.functions.measures import totals
from oddsmith.functions.risk import SHARE_FLOOR, drift_status
from oddsmith.model.baseline import Baseline
from oddsmith.model.bins import AssignedBins
from oddsmith.model.scorecard import Scorecard
from oddsmith.operators.bands import ScoreBands
from oddsmith.operators.evidence import count_bins

SCORE = "score"
FALSE_ALARM_RATE = 0.01


def count_monitored_bins(
    scores_df: DataFrame, card: Scorecard, baseline: Baseline, group_cols: Sequence[str]
) -> DataFrame:
    """Count ``loans`` per period, ``feature`` and ``bin``, including the score. Supports streaming DataFrames."""
    bands = ScoreBands.of(baseline)
    banded_df = bands.assign(scores_df).withColumn(f"bin_{SCORE}", col("band"))
    counts_df = count_bins(
        banded_df,
        [AssignedBins(SCORE, tuple(bands.names)), *card.bins],
        group_cols,
        card.target,
    )
    return counts_df.select(*group_cols, "feature", "bin", "loans")


def _baseline_bins_array(baseline: Baseline) -> Column:
    counts_by_feature = {
        SCORE: dict(zip(ScoreBands.of(baseline).names, baseline.band_loans)),
        **baseline.bin_loans,
    }
    struct_literals = [
        f"({sql_literal_list([feature, *bin_count, 0])})"
        for feature, counts in counts_by_feature.items()
        for bin_count in counts.items()
    ]
    return expr(f"array({', '.join(struct_literals)})").cast(
        "array<struct<feature: string, bin: string, train_loans: bigint, loans: bigint>>"
    )


def compute_bin_drift(
    counts_df: DataFrame, baseline: Baseline, group_cols: Sequence[str]
) -> DataFrame:
    """Compute each bin's baseline share, period share and ``contribution`` to its feature's stability index.

    ``counts_df`` comes from :func:`count_monitored_bins`, so each period has at most one row per monitored bin.
    A bin is included if it has loans in the baseline or the period. ``train_share`` is null for an empty baseline.
    """
    bin_struct = struct(
        "feature", "bin", lit(0).cast("bigint").alias("train_loans"), "loans"
    )
    combined_counts_df = (
        counts_df.groupBy(*group_cols)
        .agg(collect_list(bin_struct).alias("cells"))
        .select(*group_cols, inline(concat("cells", _baseline_bins_array(baseline))))
        .groupBy(*group_cols, "feature", "bin")
        .agg(*totals("train_loans", "loans"))
        .filter("train_loans + loans > 0")
    )
    feature_window = Window.partitionBy(*group_cols, "feature")
    share_cols = [
        try_divide(count_col, F.sum(count_col).over(feature_window))
        for count_col in ("train_loans", "loans")
    ]
    expected, actual = (
        greatest(name, lit(SHARE_FLOOR)) for name in ("train_share", "share")
    )
    shares_df = combined_counts_df.withColumns(
        dict(zip(("train_share", "share"), share_cols))
    )
    return shares_df.withColumn(
        "contribution", (actual - expected) * log(actual / expected)
    )


def chi_square_limit(degrees_of_freedom: Column, false_alarm_rate: float) -> Column:
    """Approximate the chi-square critical value (Wilson and Hilferty 1931); null for zero degrees of freedom."""
    variance = try_divide(lit(2.0), 9 * degrees_of_freedom)
    return degrees_of_freedom * F.pow(
        1 - variance + NormalDist().inv_cdf(1 - false_alarm_rate) * sqrt(variance), 3
    )


def compute_drift_significance(
    bin_drift_df: DataFrame,
    group_cols: Sequence[str],
    false_alarm_rate: float = FALSE_ALARM_RATE,
) -> DataFrame:
    """Aggregate :func:`compute_bin_drift` into a stability index per feature and test its significance.

    The conventional thresholds ignore sample size: fifty loans sampled from the baseline itself are rarely
    ``stable``. ``beyond_chance`` accounts for sample size with Pearson's two-sample chi-square test. The test is
    conservative when the period is part of the baseline, and returns null for a single bin or an empty baseline.
    ``top_bin`` is the bin with the largest contribution, with ties broken by ascending name.
    """
    total_loans = F.sum("loans")
    total_train_loans = F.sum("train_loans")
    distance = F.sum(
        F.pow(col("share") - col("train_share"), 2)
        / (col("loans") + col("train_loans"))
    )
    stats_df = bin_drift_df.groupBy(*group_cols, "feature").agg(
        total_loans.alias("loans"),
        F.sum("contribution").alias("stability_index"),
        drift_status(F.sum("contribution")).alias("status"),
        F.min(struct(-F.round("contribution", 12), "bin")).bin.alias("top_bin"),
        (distance * total_loans * total_train_loans).alias("chi_square"),
        chi_square_limit(count("*") - 1, false_alarm_rate).alias("chi_square_limit"),
    )
    return stats_df.withColumn(
        "beyond_chance", col("chi_square") > col("chi_square_limit")
    )
