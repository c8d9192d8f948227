"""Build the small, pre-aggregated tables that the dashboards read."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    inline,
    lit,
    pmod,
    try_divide,
    when,
)
from pyspark.sql.types import NumericType

from oddsmith import config
from oddsmith.config import RAW_TARGET, TARGET
from oddsmith.functions.literals import sql_literal, quote_identifier
from oddsmith.functions.measures import total, totals, weighted_mean
from oddsmith.functions.text import map_labels
from oddsmith.model.scorecard import Scorecard

# Dashboard labels for vintages and samples. The leading digit sets the sort order.
VINTAGE_GROUPS = {
    config.TRAIN: "1 Development (2005-15)",
    config.TEST: "1 Development (2005-15)",
    config.OUT_OF_TIME: "2 Out-of-time (2016-19)",
    config.COVID_HOLDOUT: "3 COVID holdout (2020-21)",
    config.RECENT: "4 Recent out-of-time (2022+)",
}
UNLABELLED_GROUP = "5 Monitoring only"
SAMPLE_LABELS = {
    config.TRAIN: "1 Train",
    config.TEST: "2 Test",
    config.OUT_OF_TIME: "3 Out-of-time 2016-19",
    config.COVID_HOLDOUT: "4 COVID 2020-21",
    config.RECENT: "5 Recent 2022+",
}
UNLABELLED_SAMPLE = "6 Monitoring"

# Origination periods for the state report, keyed by their last vintage year.
PERIODS = {2015: "2005-2015", 2019: "2016-2019", 2021: "2020-2021"}
LATEST_PERIOD = "2022-2026"

OUTCOME_KEYS = ("orig_year", "sample_role", TARGET, RAW_TARGET, "any_forbearance")
STATE_KEYS = ("property_state", "orig_year", "score")


def _lookup_pd(card: Scorecard) -> Column:
    """Return the calibrated PD, computed from the unrounded PD to match the published lookup table."""
    return card.point_in_time(card.scaling.probability(col("score")))


def count_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count ``loans`` by ``OUTCOME_KEYS``."""
    return outcomes.groupBy(*OUTCOME_KEYS).agg(count("*").alias("loans"))


def _sample_group() -> Column:
    latest_group = F.max(map_labels("sample_role", VINTAGE_GROUPS, lit(None)))
    return coalesce(latest_group, lit(UNLABELLED_GROUP)).alias("sample_group")


def _select_score_psi(psi: DataFrame) -> DataFrame:
    return psi.select(
        "orig_year",
        col("psi").alias("score_psi"),
        col("status").alias("score_psi_status"),
    )


def vintage_drift(histogram: DataFrame, psi: DataFrame) -> DataFrame:
    """Return the :func:`dash_vintage` columns that depend only on the score histogram: sample group and score PSI."""
    return (
        histogram.groupBy("orig_year")
        .agg(_sample_group())
        .join(_select_score_psi(psi), "orig_year", "left")
    )


def vintage_outcomes(outcome_counts: DataFrame) -> DataFrame:
    """Aggregate each vintage's outcomes under both default definitions and assign its sample group."""
    loan_count, target = col("loans"), col(TARGET)
    return outcome_counts.groupBy("orig_year").agg(
        F.sum(loan_count).alias("loans"),
        total(when(target.isNotNull(), loan_count)).alias("labeled_loans"),
        total(target * loan_count).alias("bads"),
        weighted_mean(target, loan_count).alias("bad_rate"),
        weighted_mean(RAW_TARGET, loan_count).alias("bad_rate_unadjusted"),
        (total(when(col("any_forbearance"), loan_count)) / F.sum(loan_count)).alias(
            "pct_ever_forbearance"
        ),
        _sample_group(),
    )


def dash_vintage(
    outcome_counts: DataFrame,
    metrics: DataFrame,
    psi: DataFrame,
    histogram: DataFrame,
    bureau_histogram: DataFrame,
    card: Scorecard,
) -> DataFrame:
    """Join outcomes, discrimination metrics, predicted risk and drift into one row per vintage."""
    discrimination = metrics.filter(col("level") == "orig_year").select(
        col("segment").try_cast("bigint").alias("orig_year"),
        "gini",
        "ks",
        "auc",
        "gini_credit_score_only",
        (col("gini") - col("gini_credit_score_only")).alias(
            "gini_lift_vs_credit_score"
        ),
    )
    bureau_scores = bureau_histogram.select(
        "orig_year", col("score").alias("credit_score"), "loans"
    )
    predicted_risk = (
        histogram.withColumn("pd_pit", _lookup_pd(card))
        .unionByName(bureau_scores, allowMissingColumns=True)
        .groupBy("orig_year")
        .agg(
            weighted_mean("score", "loans").alias("avg_score"),
            weighted_mean("credit_score", "loans").alias("avg_credit_score"),
            weighted_mean("pd", "loans").alias("predicted_pd_ttc"),
            weighted_mean("pd_pit", "loans").alias("predicted_pd_pit"),
        )
    )
    report = vintage_outcomes(outcome_counts)
    for df in (discrimination, predicted_risk, _select_score_psi(psi)):
        report = report.join(df, "orig_year", "left")
    return report


def dash_score_bands(score_bands: DataFrame, calibration_bands: DataFrame) -> DataFrame:
    """Return rank ordering by sample and score band, with calibration backtest results where available."""
    join_keys = ["sample_role", "band"]
    backtests = calibration_bands.select(
        *join_keys, "predicted_pd_pit", col("z").alias("calibration_z"), "traffic_light"
    )
    return score_bands.join(backtests, join_keys, "left").select(
        "sample_role",
        map_labels("sample_role", SAMPLE_LABELS, lit(UNLABELLED_SAMPLE)).alias(
            "sample_label"
        ),
        "band",
        "score_range",
        "loans",
        "pct_of_role",
        "bads",
        "bad_rate",
        col("mean_pd").alias("predicted_pd_ttc"),
        "predicted_pd_pit",
        "calibration_z",
        "traffic_light",
    )


def dash_score_distribution(histogram: DataFrame, bucket_width: int = 10) -> DataFrame:
    """Group each sample's scores into equal-width buckets, with loan counts and default rates."""
    bucket = col("score") - pmod("score", lit(bucket_width))
    return histogram.groupBy("sample_role", bucket.alias("score_bucket")).agg(
        *totals("loans", "bads"),
        try_divide(F.sum("bads"), F.sum("labeled")).alias("bad_rate"),
    )


def dash_csi(csi: DataFrame, feature_iv: DataFrame) -> DataFrame:
    """Join each feature's CSI with its information value."""
    return csi.join(feature_iv.select("feature", "iv"), "feature", "left")


def dash_scorecard(
    scorecard: DataFrame, feature_iv: DataFrame, coefficients: DataFrame
) -> DataFrame:
    """Return one row per scorecard bin, with the feature's information value, stability and coefficient."""
    feature_stats = feature_iv.select(
        "feature", col("iv").alias("feature_iv"), "strength", "median_yearly_csi"
    )
    feature_coefficients = coefficients.select(
        col("term").alias("feature"), col("coef").alias("model_coefficient")
    )
    bins = scorecard.select(
        "feature",
        "bin",
        col("n").alias("train_loans"),
        "pct_pop",
        "bad_rate",
        "woe",
        "points",
    )
    return bins.join(feature_stats, "feature", "left").join(
        feature_coefficients, "feature", "left"
    )


def dash_state(state_counts: DataFrame, card: Scorecard) -> DataFrame:
    """Aggregate counts keyed by ``STATE_KEYS`` into default rates, scores and PDs by state and origination period."""
    year = col("orig_year")
    period = coalesce(
        *[when(year <= end_year, name) for end_year, name in PERIODS.items()],
        lit(LATEST_PERIOD),
    )
    return (
        state_counts.filter(col("property_state").isNotNull())
        .groupBy("property_state", period.alias("period"))
        .agg(
            total("loans").alias("loans"),
            total("labeled").alias("labeled_loans"),
            total("bads").alias("bads"),
            try_divide(F.sum("bads"), F.sum("labeled")).alias("bad_rate"),
            weighted_mean("score", "loans").alias("avg_score"),
            weighted_mean(_lookup_pd(card), "loans").alias("avg_predicted_pd_pit"),
        )
    )


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows in each table, reporting 0 for empty tables."""
    counts = [
        df.agg(lit(name), count("*")).toDF("table_name", "row_count")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def compute_control_totals(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the row count, null count and sum of absolute values or string lengths per dataset and column."""

    def aggregate_dataset(name: str, df: DataFrame) -> DataFrame:
        struct_exprs = []
        for field in df.schema:
            column = quote_identifier(field.name)
            magnitude_sql = (
                f"abs({column})"
                if isinstance(field.dataType, NumericType)
                else f"length({column})"
            )
            struct_exprs.append(
                f"struct({sql_literal(name)}, {sql_literal(field.name)}, count(*), count_if({column} IS NULL), "
                f"coalesce(sum(DOUBLE({magnitude_sql})), 0D))"
            )
        return df.agg(expr(f"array({', '.join(struct_exprs)})").alias("lines"))

    dataset_totals = reduce(
        DataFrame.unionByName,
        [aggregate_dataset(name, df) for name, df in datasets.items()],
    )
    return dataset_totals.select(
        inline("lines").alias(
            "dataset", "column_name", "row_count", "null_count", "total"
        )
    )
