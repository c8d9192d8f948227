"""Reshape the dashboard tables into one tidy dataset per chart, for use in any BI tool."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dense_rank,
    desc,
    explode,
    lit,
    map_from_arrays,
    max_by,
    struct,
)

from oddsmith.functions.text import (
    capitalise_first,
    map_labels,
    format_short_year,
    strip_sort_prefix,
)


class ChartAxes(NamedTuple):
    """The dataset columns that supply a chart's series, x-axis, value and optional annotation."""

    series: str
    x: str
    value: str
    note: str | None = None


CHART_AXES = {
    "target_story": ChartAxes("series", "orig_year", "bad_rate"),
    "gini_by_vintage": ChartAxes("model", "orig_year", "gini", "sample_group"),
    "score_psi": ChartAxes("sample_group", "orig_year", "score_psi", "status"),
    "rank_ordering": ChartAxes("sample", "band", "bad_rate", "score_range"),
    "calibration": ChartAxes("sample", "band", "predicted_pd_pit", "traffic_light"),
    "csi": ChartAxes("feature", "year", "csi", "status"),
}


def _unpivot_series(columns_by_label: Mapping[str, str]) -> Column:
    """Return a generator expression that unpivots columns into (label, value) rows, keeping null values."""
    return explode(
        map_from_arrays(lit(list(columns_by_label)), array(*columns_by_label.values()))
    )


def _display_name(display_names: Mapping[str, str]) -> Column:
    return map_labels("feature", display_names, col("feature"))


def target_story(dash_vintage: DataFrame) -> DataFrame:
    """Return the adjusted and unadjusted default rates of each labeled vintage."""
    series = {
        "Adjusted (forbearance excluded)": "bad_rate",
        "Unadjusted (raw 90+ days past due)": "bad_rate_unadjusted",
    }
    labeled = dash_vintage.filter(col("bad_rate").isNotNull())
    return labeled.select(
        "orig_year", _unpivot_series(series).alias("series", "bad_rate")
    )


def gini_by_vintage(dash_vintage: DataFrame) -> DataFrame:
    """Return the Gini of the scorecard and of the bureau score alone for each vintage."""
    series = {"Scorecard": "gini", "Credit score alone": "gini_credit_score_only"}
    return dash_vintage.filter(col("gini").isNotNull()).select(
        "orig_year",
        _unpivot_series(series).alias("model", "gini"),
        strip_sort_prefix("sample_group").alias("sample_group"),
    )


def score_psi(dash_vintage: DataFrame) -> DataFrame:
    """Return the score's population stability index (PSI) for each vintage."""
    return dash_vintage.select(
        "orig_year",
        "score_psi",
        col("score_psi_status").alias("status"),
        strip_sort_prefix("sample_group").alias("sample_group"),
    )


def rank_ordering(dash_score_bands: DataFrame) -> DataFrame:
    """Return the default rate of each score band in the labeled samples."""
    return dash_score_bands.filter(col("bad_rate").isNotNull()).select(
        strip_sort_prefix("sample_label").alias("sample"),
        "band",
        "score_range",
        "loans",
        "pct_of_role",
        "bad_rate",
    )


def calibration(dash_score_bands: DataFrame) -> DataFrame:
    """Return the actual and predicted default rates of the backtested score bands."""
    return dash_score_bands.filter(col("traffic_light").isNotNull()).select(
        strip_sort_prefix("sample_label").alias("sample"),
        "band",
        capitalise_first("traffic_light").alias("traffic_light"),
        "bad_rate",
        "predicted_pd_pit",
    )


def csi(dash_csi: DataFrame, display_names: Mapping[str, str]) -> DataFrame:
    """Return the characteristic stability index (CSI) by feature and vintage, for the drift heat map."""
    return dash_csi.select(
        _display_name(display_names).alias("feature"),
        "orig_year",
        format_short_year("orig_year").alias("year"),
        "csi",
        capitalise_first("status").alias("status"),
    )


def points_range(
    dash_scorecard: DataFrame, display_names: Mapping[str, str]
) -> DataFrame:
    """Compute the difference in points between each feature's highest- and lowest-scoring bins."""
    return dash_scorecard.groupBy(
        "feature", _display_name(display_names).alias("display_name")
    ).agg(
        (F.max("points") - F.min("points")).alias("points_range"),
        F.min("points").alias("min_points"),
        F.max("points").alias("max_points"),
        F.max("feature_iv").alias("feature_iv"),
    )


def scorecard(dash_scorecard: DataFrame, display_names: Mapping[str, str]) -> DataFrame:
    """Return the scorecard with display names and with features ranked by information value."""
    rank = dense_rank().over(Window.orderBy(desc("feature_iv"))).cast("bigint")
    return dash_scorecard.select(
        "feature",
        _display_name(display_names).alias("display_name"),
        "bin",
        "points",
        "pct_pop",
        "bad_rate",
        "feature_iv",
        rank.alias("feature_rank"),
    )


def get_riskiest_states(
    dash_state: DataFrame,
    period: str = "2005-2015",
    min_labeled: int = 300,
    k: int = 20,
) -> DataFrame:
    """Return the top ``k`` states by default rate in a period, among those with enough labeled loans."""
    return (
        dash_state.filter(
            (col("period") == period) & (col("labeled_loans") >= min_labeled)
        )
        .select(
            "property_state",
            "period",
            "loans",
            "labeled_loans",
            "bad_rate",
            "avg_score",
        )
        .orderBy(desc("bad_rate"), "property_state")
        .limit(k)
    )


def chart_datasets(
    reports: Mapping[str, DataFrame], display_names: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Build all nine chart datasets from the dashboard tables, keyed in ``reports`` without the ``dash_`` prefix."""
    return {
        "target_story": target_story(reports["vintage"]),
        "gini_by_vintage": gini_by_vintage(reports["vintage"]),
        "score_psi": score_psi(reports["vintage"]),
        "rank_ordering": rank_ordering(reports["score_bands"]),
        "calibration": calibration(reports["score_bands"]),
        "csi": csi(reports["csi"], display_names),
        "points_range": points_range(reports["scorecard"], display_names),
        "scorecard": scorecard(reports["scorecard"], display_names),
        "state": get_riskiest_states(reports["state"]),
    }


def union_chart_points(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Union the data points of the charts in ``CHART_AXES`` into one long-format table."""
    chart_points = [
        datasets[chart].select(
            lit(chart).alias("chart"),
            col(axes.series).alias("series"),
            col(axes.x).cast("string").alias("x"),
            col(axes.value).alias("value"),
            (col(axes.note) if axes.note else lit(None).cast("string")).alias("note"),
        )
        for chart, axes in CHART_AXES.items()
    ]
    return reduce(DataFrame.unionByName, chart_points)


def build_feature_summary(
    dash_scorecard: DataFrame,
    dash_csi: DataFrame,
    points_ranges: DataFrame,
    ranked_scorecard: DataFrame,
) -> DataFrame:
    """Summarize each feature of a published scorecard: display name, information value, points and maximum CSI.

    ``points_ranges`` and ``ranked_scorecard`` are the outputs of :func:`points_range` and :func:`scorecard`. The join
    key is ``feature``, so display names need not be unique. Ties for the maximum CSI go to the earliest year.
    """
    feature_stats = dash_scorecard.groupBy("feature").agg(
        F.max("model_coefficient").alias("model_coefficient"),
        count("*").alias("n_bins"),
        F.max("median_yearly_csi").alias("median_yearly_csi"),
    )
    max_csi_year = max_by("orig_year", struct("csi", -col("orig_year")))
    max_csi = dash_csi.groupBy("feature").agg(
        F.max("csi").alias("max_csi"), max_csi_year.alias("max_csi_year")
    )
    ranks = ranked_scorecard.select("feature", "feature_rank").distinct()
    summary = (
        points_ranges.join(ranks, "feature")
        .join(feature_stats, "feature")
        .join(max_csi, "feature", "left")
    )
    return summary.select(
        "feature",
        "display_name",
        "feature_rank",
        "feature_iv",
        "model_coefficient",
        "n_bins",
        "min_points",
        "max_points",
        "points_range",
        "median_yearly_csi",
        "max_csi",
        "max_csi_year",
    )
