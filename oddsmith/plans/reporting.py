"""Build and export the six dashboard tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators import dashboards
from oddsmith.plans.books import (
    ModelingPortfolio,
    ScoredPortfolio,
    score_champion_portfolio,
    load_scored_portfolio,
)
from oddsmith.runtime import run_concurrently
from oddsmith.sources.cards import (
    DOCUMENTATION_TABLES,
    read_documentation_tables,
    open_model_store,
)
from oddsmith.sources.progress import CARD_STEPS, require_steps
from oddsmith.sources.warehouse import Warehouse

RESULT_TABLES = (
    *DOCUMENTATION_TABLES,
    "outcome_counts",
    "validation_metrics",
    "score_bands",
    "psi_by_vintage",
    "csi_by_vintage",
    "calibration_bands",
)


class Dashboards:
    """Builds the dashboard tables for a scored portfolio.

    The dashboards depend on the labeling, training, validation and calibration results. Results found in
    ``stored_tables``, keyed by table name, are reused; the rest are computed from the portfolio.
    """

    def __init__(
        self,
        portfolio: ScoredPortfolio,
        stored_tables: Mapping[str, DataFrame] | None = None,
    ):
        self.book = portfolio
        self.stored = stored_tables or {}

    @classmethod
    def of(cls, spark: SparkSession, data_dir: str, model: str | None) -> Dashboards:
        """Create dashboards for the modeling portfolio, using the champion or a saved model and its training tables."""
        portfolio = ModelingPortfolio(spark, data_dir).scored(model)
        return cls(
            portfolio,
            (
                read_documentation_tables(open_model_store(spark, model))
                if model
                else None
            ),
        )

    @classmethod
    def from_results(
        cls, results_store: Warehouse, portfolio: ScoredPortfolio | None = None
    ) -> Dashboards:
        """Create dashboards from a model's stored results. Pass its ``portfolio`` to reuse cached aggregates."""
        require_steps(results_store, *CARD_STEPS)
        tables = run_concurrently(
            results_store.spark,
            *[partial(results_store.read, name) for name in RESULT_TABLES],
        )
        return cls(
            portfolio or load_scored_portfolio(results_store),
            dict(zip(RESULT_TABLES, tables, strict=True)),
        )

    def vintage(self) -> DataFrame:
        """Build the ``dash_vintage`` table."""
        portfolio = self.book
        self._count_together()
        input_dfs = run_concurrently(
            portfolio.scores.sparkSession,
            lambda: self._result("outcome_counts", lambda: portfolio.counts("outcome")),
            lambda: self._result("validation_metrics", portfolio.validation_metrics),
            lambda: self._result("psi_by_vintage", portfolio.psi_by_vintage),
            lambda: portfolio.histogram,
            lambda: portfolio.bureau_histogram,
        )
        return dashboards.dash_vintage(*input_dfs, portfolio.card)

    def score_bands(self) -> DataFrame:
        """Build the ``dash_score_bands`` table."""
        return dashboards.dash_score_bands(
            self._result("score_bands", self.book.score_bands),
            self._result("calibration_bands", self.book.calibration_bands),
        )

    def csi(self) -> DataFrame:
        """Build the ``dash_csi`` table."""
        return dashboards.dash_csi(
            self._result("csi_by_vintage", self.book.csi_by_vintage),
            self._result("feature_iv", self.book.information_values),
        )

    def scorecard(self) -> DataFrame:
        """Build the ``dash_scorecard`` table."""
        return dashboards.dash_scorecard(
            self._result("scorecard", self.book.scorecard),
            self._result("feature_iv", self.book.feature_iv),
            self._result("model_coefficients", self.book.model_coefficients),
        )

    def save(self, store: Warehouse) -> dict[str, DataFrame]:
        """Overwrite all six dashboard tables and return the stored versions."""
        self._count_together("state")
        table_builders = {
            "dash_vintage": self.vintage,
            "dash_score_bands": self.score_bands,
            "dash_score_distribution": lambda: dashboards.dash_score_distribution(
                self.book.histogram
            ),
            "dash_csi": self.csi,
            "dash_scorecard": self.scorecard,
            "dash_state": lambda: dashboards.dash_state(
                self.book.counts("state"), self.book.card
            ),
        }
        return store.replace_all(table_builders)

    def export(self, store: Warehouse) -> dict[str, DataFrame]:
        """Save the tables, export each ``dash_<name>`` as CSV to ``export/<name>`` and read the exports back."""
        return store.export_all(
            "export",
            {name.removeprefix("dash_"): df for name, df in self.save(store).items()},
        )

    def _count_together(self, *extra_groupings: str) -> None:
        outcome_groupings = [] if "outcome_counts" in self.stored else ["outcome"]
        self.book.count_together(
            "score", "bureau_score", *extra_groupings, *outcome_groupings
        )

    def _result(self, table: str, compute: Callable[[], DataFrame]) -> DataFrame:
        return self.stored[table] if table in self.stored else compute()


def build_dashboard_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Build and store the six dashboard tables for the champion or ``model``, and return their row counts."""
    return dashboards.count_table_rows(
        Dashboards.of(spark, data_dir, model).save(Warehouse(spark, output))
    )


def export_dashboard_csv(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Export the dashboard tables as CSV and return control totals computed from the exported files."""
    exported_tables = Dashboards.of(spark, data_dir, model).export(
        Warehouse(spark, output)
    )
    return dashboards.compute_control_totals(exported_tables)


def dash_vintage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outcomes, discrimination, predicted risk and drift by vintage."""
    return Dashboards(score_champion_portfolio(spark, data_dir)).vintage()


def dash_score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rank ordering and calibration traffic-light status by sample and score band."""
    return Dashboards(score_champion_portfolio(spark, data_dir)).score_bands()


def dash_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sample's score distribution in ten-point buckets, with default rates."""
    return dashboards.dash_score_distribution(
        score_champion_portfolio(spark, data_dir).histogram_by("sample_role")
    )


def dash_csi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feature's characteristic stability index (CSI) by vintage, with its information value."""
    return Dashboards(score_champion_portfolio(spark, data_dir)).csi()


def dash_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the champion scorecard by bin, with training statistics, information value, stability and coefficient."""
    return Dashboards(score_champion_portfolio(spark, data_dir)).scorecard()


def dash_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report default rates, scores and predicted risk by state and origination period."""
    portfolio = score_champion_portfolio(spark, data_dir)
    return dashboards.dash_state(portfolio.counts("state"), portfolio.card)
