"""Default definition analyses and default forecasts that use only the monthly performance data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.config import DEFAULT_POLICY, LabelPolicy
from oddsmith.operators import chains, histories
from oddsmith.operators.chains import DEFAULT_FORECAST_SETTINGS, ForecastSettings
from oddsmith.plans.books import RawPortfolio


def delinquency_roll_rates(
    spark: SparkSession, data_dir: str, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count monthly transitions between delinquency states to show how often loans cure or roll forward."""
    return histories.compute_roll_rates(
        RawPortfolio(spark, data_dir).performance, policy
    )


def payment_pause_episodes(
    spark: SparkSession, data_dir: str, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """List forbearance and disaster relief episodes with their outcomes, to check that they are not true defaults."""
    return histories.find_forbearance_episodes(
        RawPortfolio(spark, data_dir).performance, policy
    )


def markov_default_forecast(
    spark: SparkSession,
    data_dir: str,
    forecast_settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Forecast defaults over the next year by delinquency state, to provision for loans already in arrears."""
    portfolio = RawPortfolio(spark, data_dir)
    return chains.get_current_forecast(
        chains.compute_monthly_forecasts(
            portfolio.performance, forecast_settings, policy
        ),
        portfolio.as_of,
    )


def markov_backtest(
    spark: SparkSession,
    data_dir: str,
    forecast_settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Backtest the roll-rate forecast for each historical month against the actual defaults that followed."""
    portfolio = RawPortfolio(spark, data_dir)
    return chains.backtest_forecasts(
        chains.compute_monthly_forecasts(
            portfolio.performance, forecast_settings, policy
        ),
        portfolio.as_of,
        forecast_settings,
    )
