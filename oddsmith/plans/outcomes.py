"""Build default labels, sample roles and the modeling table from the raw portfolio."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.config import DEFAULT_POLICY, LabelPolicy
from oddsmith.operators import features, labels, outcome_reports
from oddsmith.plans.books import ModelingPortfolio, RawPortfolio
from oddsmith.sources.warehouse import Warehouse


def store_outcomes(store: Warehouse, outcomes: DataFrame) -> DataFrame:
    """Overwrite ``loan_outcomes`` and its two summary reports, and return the stored table."""
    stored_df = store.replace("loan_outcomes", outcomes)
    store.replace_all(
        {
            "vintage_default_rates": outcome_reports.vintage_default_rates(stored_df),
            "sample_design_summary": outcome_reports.sample_design_summary(stored_df),
        }
    )
    return stored_df


def store_model_base(store: Warehouse, model_base: DataFrame) -> DataFrame:
    """Overwrite ``model_base`` and its summary, and return the stored table."""
    stored_df = store.replace("model_base", model_base)
    store.replace("model_base_summary", features.model_base_summary(stored_df))
    return stored_df


def label_loans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Label every loan with its default outcome, assign it to a sample and store the result."""
    return store_outcomes(
        Warehouse(spark, output), RawPortfolio(spark, data_dir, policy).outcomes
    )


def build_model_base(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Build and store the modeling table: features known at origination, sample role and target."""
    portfolio = RawPortfolio(spark, data_dir, policy)
    return store_model_base(
        Warehouse(spark, output),
        features.model_base(portfolio.loans, portfolio.outcomes, portfolio.hot_ids),
    )


def window_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each loan's first 24 months into delinquency, relief and exit flags."""
    return labels.aggregate_window_events(RawPortfolio(spark, data_dir).performance)


def sample_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each loan a sample role. Only the latest reporting month is needed, so performance data is not joined."""
    portfolio = RawPortfolio(spark, data_dir)
    is_window_complete = labels.window_complete(
        portfolio.as_of, portfolio.policy.horizon_months
    )
    return portfolio.loans.select(
        *labels.LOAN_COLUMNS,
        labels.sample_role(is_window_complete, portfolio.policy).alias("sample_role"),
    )


def vintage_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vintage's default rate with and without the forbearance adjustment."""
    return outcome_reports.vintage_default_rates(RawPortfolio(spark, data_dir).outcomes)


def sample_design_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the size, default rate and vintages of each sample."""
    return outcome_reports.sample_design_summary(RawPortfolio(spark, data_dir).outcomes)


def forbearance_adjustment_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, by vintage, the apparent defaults that are explained by approved forbearance."""
    return outcome_reports.compute_forbearance_impact(
        RawPortfolio(spark, data_dir).outcomes
    )


def default_emergence_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vintage's cumulative defaults over the outcome window."""
    return outcome_reports.compute_emergence_curves(
        RawPortfolio(spark, data_dir).outcomes
    )


def label_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vintage's default rate across outcome windows of 12, 18, 24 and 36 months."""
    portfolio = RawPortfolio(spark, data_dir)
    return outcome_reports.compare_outcome_horizons(
        portfolio.loans, portfolio.performance, portfolio.as_of
    )


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive row-level categorical features from each loan's origination record."""
    features_df = features.derive_features(RawPortfolio(spark, data_dir).loans)
    return features_df.select(
        "loan_id",
        "term_bucket",
        "relief_refi_flag",
        "has_secondary_financing",
        "num_units",
    )


def rate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's interest rate spread over the mean rate for its quarter and term."""
    features_df = features.build_origination_features(
        RawPortfolio(spark, data_dir).loans
    )
    return features_df.select(
        "loan_id", *features.PEER_KEYS, "orig_interest_rate", "rate_spread"
    )


def channel_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recoded channel (retail or third party) for each loan in the modeling portfolio."""
    return ModelingPortfolio(spark, data_dir).loans.select(
        "loan_id", "orig_year", "channel"
    )


def model_base_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the modeling table by sample role, without materializing the join fan-out from duplicate loan IDs."""
    portfolio = RawPortfolio(spark, data_dir)
    weighted_df = features.build_weighted_model_base(
        portfolio.loans, portfolio.outcomes, portfolio.hot_ids
    )
    return features.model_base_summary(weighted_df, copies="copies")
