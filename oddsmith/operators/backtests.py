"""Scorecard validation by portfolio segment: geography, vintage and servicer."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, struct, when

from oddsmith.config import DEFAULT_POLICY, LabelPolicy
from oddsmith.functions.measures import weighted_mean
from oddsmith.model.scorecard import Scorecard
from oddsmith.operators.bands import ScoreBands
from oddsmith.operators.calibration import backtest_aggregates, calibration_parameters
from oddsmith.operators.discrimination import compute_discrimination
from oddsmith.operators.labels import MonthlyPredicates, window_complete


def validate_segments(
    histogram: DataFrame, group_cols: Sequence[str], card: Scorecard, bands: ScoreBands
) -> DataFrame:
    """Compute discrimination, calibration and drift metrics per segment, with a single shuffle of the histogram."""
    metrics_df = compute_discrimination(
        bands.assign(histogram).withColumn("pd_pit", card.point_in_time(col("pd"))),
        group_cols,
        F.sum("loans").alias("loans"),
        *backtest_aggregates(col("pd_pit")),
        bands.band_loans(),
    )
    metric_cols = [
        "loans",
        col("n").alias("labeled"),
        "bads",
        "gini",
        "ks",
        "z",
        "traffic_light",
        "band_loans",
    ]
    return bands.with_psi(metrics_df.select(*group_cols, *metric_cols))


def review_vintages(
    histogram: DataFrame,
    bands: ScoreBands,
    original: Scorecard,
    recalibrated: Scorecard,
) -> DataFrame:
    """Compute discrimination, drift and mean PD per vintage, under the scorecard's old and new calibration."""
    pd = col("pd")
    pd_exprs = {
        "mean_pd": pd,
        "old_pd_pit": original.point_in_time(pd),
        "new_pd_pit": recalibrated.point_in_time(pd),
    }
    metrics_df = compute_discrimination(
        bands.assign(histogram),
        ["orig_year"],
        F.sum("loans").alias("loans"),
        bands.band_loans(),
        *[
            weighted_mean(pd_expr, "loans").alias(name)
            for name, pd_expr in pd_exprs.items()
        ],
    )
    metric_cols = [
        "loans",
        col("n").alias("labeled"),
        "bads",
        "gini",
        "ks",
        "psi",
        "status",
        *pd_exprs,
    ]
    return bands.with_psi(metrics_df).select(
        "orig_year", *metric_cols, *calibration_parameters(recalibrated)
    )


def backtest_servicers(
    scored_df: DataFrame,
    performance_df: DataFrame,
    as_of: Column,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compare actual and predicted defaults of mature loans, grouped by the servicer that first reported them.

    ``scored_df`` holds typed loans with their ``pd_pit``. Duplicate loan IDs are excluded because their
    histories are ambiguous. Both sides are aggregated to one row per loan before the join.
    """
    predicates = MonthlyPredicates(policy)
    loan_servicers_df = performance_df.groupBy("loan_id", "servicer_name").agg(
        F.min("period_month").alias("since"),
        bool_or(predicates.default & predicates.in_window).alias("defaulted"),
    )
    has_date_and_servicer = col("since").isNotNull() & col("servicer_name").isNotNull()
    histories_df = loan_servicers_df.groupBy("loan_id").agg(
        F.min(when(has_date_and_servicer, struct("since", "servicer_name")))[
            "servicer_name"
        ].alias("servicer_name"),
        bool_or("defaulted").alias("defaulted"),
    )
    mature_loans_df = (
        scored_df.groupBy("loan_id")
        .agg(
            count("*").alias("labeled"),
            F.max("pd_pit").alias("pd_pit"),
            F.max("first_payment_date").alias("first_payment_date"),
        )
        .filter((col("labeled") == 1) & window_complete(as_of, policy.horizon_months))
    )
    return (
        mature_loans_df.join(histories_df, "loan_id", "left")
        .withColumn("bads", col("defaulted").eqNullSafe(True).cast("bigint"))
        .groupBy("servicer_name")
        .agg(
            count("*").alias("loans"),
            F.sum("bads").alias("bads"),
            F.sum("pd_pit").alias("expected_bads"),
            *backtest_aggregates(col("pd_pit")),
        )
    )
