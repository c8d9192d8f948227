"""End-to-end pipeline from raw records to exported reports. Completed stages are skipped on restart."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from oddsmith.config import (
    DEFAULT_POLICY,
    DEFAULT_TRAINING,
    TARGET,
    LabelPolicy,
    TrainingSettings,
)
from oddsmith.operators import features, labels
from oddsmith.operators.cleaning import CleaningResult, clean_loans, clean_performance
from oddsmith.operators.skew import HotKeys
from oddsmith.plans.books import ScoredPortfolio, load_scored_portfolio
from oddsmith.plans.calibration import store_calibration
from oddsmith.plans.charts import export_charts
from oddsmith.plans.development import train_and_store
from oddsmith.plans.ingest import store_typed_tables
from oddsmith.plans.outcomes import store_model_base, store_outcomes
from oddsmith.plans.quality import store_quality_reports
from oddsmith.plans.reporting import Dashboards
from oddsmith.plans.validation import store_validation
from oddsmith.sources.cards import load_card, load_display_names
from oddsmith.sources.inputs import has_input, input_fingerprint, read_input
from oddsmith.sources.progress import Stage, run_stages
from oddsmith.sources.staging import StagingArea
from oddsmith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

REPORT_DOCUMENT = "refresh_report.json"


@dataclass
class RefreshPipeline:
    """The stages of a full refresh. Stages after ``typing`` read only the stored outputs of upstream stages."""

    store: Warehouse
    data_dir: str
    policy: LabelPolicy
    settings: TrainingSettings
    strict: bool
    display_names: Mapping[str, str]

    def stages(self) -> list[Stage]:
        """Return the stages in execution order. Changing a stage's inputs reruns it and all downstream stages."""
        store = self.store
        sources = ("file_lines",) if self._from_deliveries else ("orig_raw", "perf_raw")
        fingerprint = input_fingerprint(store.spark, self.data_dir, *sources)
        staging_stages = (
            [Stage("staging", self._stage_deliveries, fingerprint)]
            if self._from_deliveries
            else []
        )
        typing_inputs = f"{fingerprint}, strict={self.strict}"
        typed_tables = ("loans", "performance")
        return [
            *staging_stages,
            Stage(
                "typing",
                lambda: store_typed_tables(store, self._cleaned, self.strict),
                typing_inputs,
                typed_tables,
            ),
            Stage(
                "quality",
                lambda: store_quality_reports(store, self._loans, self._performance),
                tables=("dq_rules",),
            ),
            Stage("labels", self._label, repr(self.policy), ("loan_outcomes",)),
            Stage("model_base", self._build_model_base, tables=("model_base",)),
            Stage(
                "training",
                self._train,
                repr(self.settings),
                ("scores", "scorecard", "outcome_counts"),
            ),
            Stage(
                "validation",
                lambda: store_validation(store, self._book),
                tables=("validation_metrics",),
            ),
            Stage(
                "calibration",
                lambda: store_calibration(store, self._book),
                tables=("score_to_pd",),
            ),
            Stage(
                "reports",
                self._report,
                repr(sorted(self.display_names.items())),
                ("dash_vintage",),
            ),
        ]

    def _stage_deliveries(self) -> None:
        self._staging.stage(read_input(self.store.spark, self.data_dir, "file_lines"))

    def _label(self) -> None:
        as_of = labels.latest_month(self._performance)
        outcomes = labels.loan_outcomes(
            self._loans, self._performance, as_of, self.policy, self._hot_ids
        )
        store_outcomes(self.store, outcomes)

    def _build_model_base(self) -> None:
        store_model_base(
            self.store,
            features.model_base(
                self._loans, self.store.read("loan_outcomes"), self._hot_ids
            ),
        )

    def _train(self) -> None:
        loans = features.recode_channel(self.store.read("model_base"))
        train_and_store(
            self.store, loans, self.settings, self.store.read("loan_outcomes")
        )

    def _report(self) -> None:
        # Calibration updates the saved model but not the scores, so the portfolio's cached aggregates remain valid.
        self._book.card = load_card(self.store)
        dashboards = Dashboards.from_results(self.store, self._book)
        export_charts(self.store, dashboards.export(self.store), self.display_names)

    @cached_property
    def _from_deliveries(self) -> bool:
        spark = self.store.spark
        return not has_input(spark, self.data_dir, "orig_raw") and has_input(
            spark, self.data_dir, "file_lines"
        )

    @cached_property
    def _staging(self) -> StagingArea:
        return StagingArea(self.store.spark, self.store.path("staging"))

    def _raw(self, kind: str) -> DataFrame:
        if self._from_deliveries:
            return self._staging.records(kind)
        return read_input(self.store.spark, self.data_dir, f"{kind}_raw")

    @cached_property
    def _cleaned(self) -> dict[str, CleaningResult]:
        return {
            "loans": clean_loans(self._raw("orig")),
            "performance": clean_performance(self._raw("perf")),
        }

    @cached_property
    def _loans(self) -> DataFrame:
        return self.store.read("loans", self._cleaned["loans"].typed.schema)

    @cached_property
    def _performance(self) -> DataFrame:
        return self.store.read("performance", self._cleaned["performance"].typed.schema)

    @cached_property
    def _hot_ids(self) -> HotKeys:
        return HotKeys.find(self._loans, "loan_id")

    @cached_property
    def _book(self) -> ScoredPortfolio:
        return load_scored_portfolio(self.store)


def full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: LabelPolicy = DEFAULT_POLICY,
    settings: TrainingSettings = DEFAULT_TRAINING,
    strict: bool = False,
    display_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the pipeline from raw records to exported dashboards with a new scorecard, and return ``dash_vintage``.

    If ``data_dir`` has no raw tables, its delivered files are loaded instead. Rerunning with the same
    ``output`` resumes after the last completed stage. Changing the training settings reruns training and
    downstream stages, but does not reprocess the performance data. Charts label features with
    ``display_names``, which defaults to the names in the ``feature_bins`` input table.
    """
    if settings.target != TARGET:
        raise ValueError(
            f"The model base holds only the target {TARGET}; use develop_scorecard for another."
        )
    store = Warehouse(spark, output)
    feature_labels = (
        load_display_names(spark, data_dir) if display_names is None else display_names
    )
    run_stages(
        store,
        "full_refresh",
        RefreshPipeline(
            store, data_dir, policy, settings, strict, feature_labels
        ).stages(),
    )
    card = load_card(store)
    store.write_document(
        REPORT_DOCUMENT,
        {
            "has_card": bool(card.features),
            "features": card.features,
            "calibrated": card.calibration is not None,
        },
    )
    if not card.features:
        log.warning(
            "The refresh ended without a card; the dashboards show outcomes only."
        )
    return store.read("dash_vintage")
