"""Build the datasets for the nine scorecard charts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators import charts, dashboards
from oddsmith.plans import reporting
from oddsmith.plans.books import ModelingPortfolio
from oddsmith.plans.reporting import Dashboards
from oddsmith.sources.cards import load_display_names
from oddsmith.sources.warehouse import Warehouse


def export_charts(
    warehouse: Warehouse,
    dashboard_tables: Mapping[str, DataFrame],
    display_names: Mapping[str, str],
) -> dict[str, DataFrame]:
    """Reshape the exported dashboard tables into chart datasets and write them as CSV to ``charts/viz_<chart>``."""
    datasets = charts.chart_datasets(dashboard_tables, display_names)
    exported_datasets = warehouse.export_all(
        "charts", {f"viz_{chart}": df for chart, df in datasets.items()}
    )
    return {chart: exported_datasets[f"viz_{chart}"] for chart in datasets}


def build_chart_datasets(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Write one tidy CSV dataset per chart for the champion, or for ``model``, and return all chart data points."""
    warehouse = Warehouse(spark, output)
    dashboard_tables = Dashboards.of(spark, data_dir, model).export(warehouse)
    return charts.union_chart_points(
        export_charts(warehouse, dashboard_tables, load_display_names(spark, data_dir))
    )


def viz_target_story(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for each vintage's default rate under both default definitions."""
    return charts.target_story(
        dashboards.vintage_outcomes(
            dashboards.count_outcomes(ModelingPortfolio(spark, data_dir).loans)
        )
    )


def viz_gini_by_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data comparing the Gini of the champion and of the bureau score alone, by vintage."""
    return charts.gini_by_vintage(reporting.dash_vintage(spark, data_dir))


def viz_score_psi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for score drift (PSI) by vintage."""
    portfolio = ModelingPortfolio(spark, data_dir).scored()
    return charts.score_psi(
        dashboards.vintage_drift(portfolio.histogram, portfolio.psi_by_vintage())
    )


def viz_rank_ordering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the default rate by score band in each labelled sample."""
    return charts.rank_ordering(reporting.dash_score_bands(spark, data_dir))


def viz_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for actual versus predicted default rates in the backtested score bands."""
    return charts.calibration(reporting.dash_score_bands(spark, data_dir))


def viz_csi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for feature drift (CSI) by feature and vintage."""
    portfolio = ModelingPortfolio(spark, data_dir)
    return charts.csi(
        portfolio.scored().csi_by_vintage(), portfolio.catalogue.display_names
    )


def viz_points_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the points range of each feature in the champion scorecard."""
    portfolio = ModelingPortfolio(spark, data_dir)
    return charts.points_range(
        Dashboards(portfolio.scored()).scorecard(), portfolio.catalogue.display_names
    )


def viz_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the champion scorecard, with feature display names, ordered by information value."""
    portfolio = ModelingPortfolio(spark, data_dir)
    return charts.scorecard(
        Dashboards(portfolio.scored()).scorecard(), portfolio.catalogue.display_names
    )


def viz_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for the twenty riskiest states in the development period."""
    return charts.get_riskiest_states(reporting.dash_state(spark, data_dir))
