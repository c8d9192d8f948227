"""Calibrate a scorecard's through-the-cycle (TTC) PD to a point-in-time (PIT) PD, and backtest both.

Calibration adjusts the intercept and slope of the log-odds and preserves the score's rank ordering. All
functions take a histogram from :func:`oddsmith.operators.scoring.build_risk_histogram`.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, create_map, explode, lit, sequence, try_divide

from oddsmith.config import BACKTEST_ROLES, OUT_OF_TIME
from oddsmith.functions.measures import weighted_mean
from oddsmith.functions.risk import backtest_z, log_odds, traffic_light
from oddsmith.model import curve
from oddsmith.model.scorecard import Calibration, Scorecard
from oddsmith.operators.bands import MAX_DISTINCT_SCORES, ScoreBands
from oddsmith.runtime import collect_bounded

# Pickle the solver by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(curve)


def _aggregate_by_log_odds(histogram: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        histogram.filter(col("labeled") > 0)
        .groupBy(*by, log_odds(col("pd")).alias("x"))
        .agg(F.sum("labeled").alias("n"), F.sum("bads").alias("bads"))
    )


def fit_calibration(
    histogram: DataFrame, role: str = OUT_OF_TIME
) -> Calibration | None:
    """Fit a calibration on the labeled loans of one sample role. Return None if there is no unique finite fit."""
    log_odds_counts = _aggregate_by_log_odds(
        histogram.filter(col("sample_role") == role), by=()
    )
    rows = sorted(
        collect_bounded(log_odds_counts, MAX_DISTINCT_SCORES, "different scores")
    )
    fitted = curve.fit_curve(*np.array(rows, dtype=float).reshape(-1, 3).T)
    return Calibration(fitted.a, fitted.b, role) if fitted else None


def fit_segment_calibrations(histogram: DataFrame, segment_col: str) -> DataFrame:
    """Fit a calibration per segment, with standard errors. Each task receives one pre-aggregated row per score."""
    fit_curve = curve.fit_curve
    curve_fields = curve.LogisticCurve._fields

    def fit_segment(group: pa.Table) -> pa.Table:
        x, n, bads = (
            group.sort_by("x")[name].to_numpy() for name in ("x", "n", "bads")
        )
        fitted = fit_curve(x, n, bads) or [None] * len(curve_fields)
        parameters = {
            name: pa.array([value], pa.float64())
            for name, value in zip(curve_fields, fitted, strict=True)
        }
        return pa.table(
            {
                segment_col: group[segment_col][:1],
                "n": [n.sum()],
                "bads": [bads.sum()],
                **parameters,
            }
        )

    segment_type = histogram.schema[segment_col].dataType.simpleString()
    schema = ", ".join(
        [
            f"{segment_col} {segment_type}",
            "n bigint",
            "bads bigint",
            *(f"{name} double" for name in curve_fields),
        ]
    )
    return (
        _aggregate_by_log_odds(histogram, [segment_col])
        .groupBy(segment_col)
        .applyInArrow(fit_segment, schema)
    )


def calibration_parameters(card: Scorecard) -> list[Column]:
    """Return the calibration parameters as literal columns ``a`` and ``b``, null for an uncalibrated scorecard."""
    a, b = (
        (card.calibration.a, card.calibration.b) if card.calibration else (None, None)
    )
    return [lit(a).cast("double").alias("a"), lit(b).cast("double").alias("b")]


def backtest_aggregates(probability: Column) -> list[Column]:
    """Return the ``z`` and ``traffic_light`` aggregates that backtest a probability over labeled histogram rows."""
    z = backtest_z(probability, col("labeled"), col("bads"))
    return [z.alias("z"), traffic_light(z).alias("traffic_light")]


def _observed_aggregates() -> list[Column]:
    loans, bads = F.sum("labeled"), F.sum("bads")
    return [
        loans.alias("loans"),
        bads.alias("bads"),
        (bads / loans).alias("actual_bad_rate"),
    ]


def calibration_summary(histogram: DataFrame, card: Scorecard) -> DataFrame:
    """Compare predicted and actual defaults per sample role, before (``ttc``) and after (``pit``) calibration."""
    pd_by_type = create_map(
        lit("ttc"), col("pd"), lit("pit"), card.point_in_time(col("pd"))
    )
    probability = col("probability")
    return (
        histogram.filter(col("labeled") > 0)
        .select(
            "sample_role",
            "labeled",
            "bads",
            explode(pd_by_type).alias("pd_type", "probability"),
        )
        .groupBy("sample_role", "pd_type")
        .agg(
            *_observed_aggregates(),
            weighted_mean(probability, "labeled").alias("predicted_bad_rate"),
            try_divide(F.sum("bads"), F.sum(probability * col("labeled"))).alias(
                "ratio_actual_to_predicted"
            ),
            *backtest_aggregates(probability),
        )
    )


def calibration_bands(
    histogram: DataFrame,
    card: Scorecard,
    bands: ScoreBands,
    roles: Sequence[str] = BACKTEST_ROLES,
) -> DataFrame:
    """Backtest the calibrated PD in each score band of the out-of-time samples."""
    labeled = histogram.filter(col("sample_role").isin(*roles) & (col("labeled") > 0))
    return (
        bands.assign(labeled)
        .withColumn("pd_pit", card.point_in_time(col("pd")))
        .groupBy("sample_role", "band")
        .agg(
            *_observed_aggregates(),
            weighted_mean("pd_pit", "labeled").alias("predicted_pd_pit"),
            weighted_mean("pd", "labeled").alias("predicted_pd_ttc"),
            *backtest_aggregates(col("pd_pit")),
        )
    )


def score_to_pd(histogram: DataFrame, card: Scorecard) -> DataFrame:
    """Build a lookup table of unrounded TTC and PIT PDs for every integer score in the portfolio's score range."""
    scores = histogram.agg(sequence(F.min("score"), F.max("score")).alias("scores"))
    return (
        scores.select(explode("scores").alias("score"))
        .withColumn("pd_ttc", card.scaling.probability(col("score")))
        .withColumn("pd_pit", card.point_in_time(col("pd_ttc")))
    )
