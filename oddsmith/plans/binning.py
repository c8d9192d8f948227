"""Queries for the binning steps and for weight-of-evidence statistics of the stored bins on the modelling portfolio."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsmith.config import DEFAULT_TRAINING, NUMERIC_CANDIDATES, TARGET
from oddsmith.operators import binning, evidence, regression
from oddsmith.plans.books import ModelingPortfolio
from oddsmith.runtime import create_local_df


def _classing_table(
    spark: SparkSession, classings: Iterable[binning.Classing]
) -> DataFrame:
    return create_local_df(
        spark,
        [
            (
                classing.feature,
                bin_no,
                interval.upper_edge,
                interval.n,
                interval.bads,
                float(interval.rate),
                classing.trend,
            )
            for classing in classings
            for bin_no, interval in enumerate(classing.intervals)
        ],
        "feature string, bin_no bigint, upper_edge double, n bigint, bads bigint, smoothed_rate double, trend string",
    )


def fine_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each numeric candidate feature into up to twenty exact quantile bins on the training sample."""
    return binning.fine_bins(ModelingPortfolio(spark, data_dir).sample).drop("spearman")


def approx_fine_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate fine-bin cut points with exact counts, for when exact quantiles are too expensive."""
    return binning.compute_approximate_cuts(ModelingPortfolio(spark, data_dir).sample)


def feature_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use rank correlation to determine whether risk increases or decreases with each numeric candidate feature."""
    return binning.compute_feature_trends(
        binning.fine_bins(ModelingPortfolio(spark, data_dir).sample), NUMERIC_CANDIDATES
    )


def monotonic_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent fine bins until each feature's default rate is monotonic."""
    fine_classings = binning.fit_fine_classings(
        ModelingPortfolio(spark, data_dir).sample
    )
    return _classing_table(spark, [classing.monotonic() for classing in fine_classings])


def coarse_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalize numeric binning by merging bins that are too small or contain only one class."""
    coarse_classings = binning.fit_coarse_classings(
        ModelingPortfolio(spark, data_dir).sample
    )
    return _classing_table(spark, coarse_classings).drop("smoothed_rate", "trend")


def categorical_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin each categorical candidate feature on the training sample, pooling rare levels."""
    return binning.fit_categorical_bins(ModelingPortfolio(spark, data_dir).sample)


def assign_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan to a stored bin for every candidate feature, handling missing values and unseen levels."""
    portfolio = ModelingPortfolio(spark, data_dir)
    bin_cols = [bins.label().alias(f"bin_{bins.feature}") for bins in portfolio.bins]
    return portfolio.loans.select("loan_id", "sample_role", *bin_cols)


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight of evidence and information value of every stored bin."""
    return ModelingPortfolio(spark, data_dir).woe_table()


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each loan's features as weights of evidence to build the model's input matrix."""
    portfolio = ModelingPortfolio(spark, data_dir)
    return regression.encode(
        portfolio.loans, portfolio.encoders(), keep=["loan_id", "sample_role", TARGET]
    )


def iv_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank candidate features by information value and classify their predictive strength."""
    portfolio = ModelingPortfolio(spark, data_dir)
    ranked_df = evidence.information_values(portfolio.woe_table(), portfolio.bins)
    return ranked_df.join(feature_trend(spark, data_dir), "feature", "left").select(
        "feature", "type", "n_bins", "iv", "trend", "strength", "iv_rank"
    )


def stability_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag candidate features that drift across training vintages, a sign that they track the economic cycle."""
    portfolio = ModelingPortfolio(spark, data_dir)
    stability_df = evidence.compute_yearly_stability(
        evidence.count_bins(portfolio.sample, portfolio.bins), portfolio.bins
    )
    is_stable = col("median_yearly_csi") <= DEFAULT_TRAINING.max_yearly_csi
    return stability_df.select(
        "feature", "years", "median_yearly_csi", is_stable.alias("stable")
    )
