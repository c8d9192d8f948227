"""Raw, scored and modelling views of a loan portfolio, used as query inputs. Each step is built lazily and memoized."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from oddsmith.config import (
    CATEGORICAL_CANDIDATES,
    DEFAULT_POLICY,
    NUMERIC_CANDIDATES,
    TRAIN,
    LabelPolicy,
)
from oddsmith.functions.measures import outcome_counts
from oddsmith.model.baseline import Baseline
from oddsmith.model.bins import AssignedBins, Bins
from oddsmith.model.scorecard import Scorecard
from oddsmith.operators import (
    bands,
    calibration,
    discrimination,
    drift,
    evidence,
    features,
    labels,
    scoring,
)
from oddsmith.operators.cleaning import (
    clean_loans,
    clean_performance,
    get_reported_months,
)
from oddsmith.operators.dashboards import OUTCOME_KEYS, STATE_KEYS
from oddsmith.operators.selection import CandidateSet
from oddsmith.operators.skew import HotKeys
from oddsmith.operators.training import select_training_sample
from oddsmith.runtime import (
    computed_once,
    run_concurrently,
    create_local_df,
    materialize,
)
from oddsmith.sources.cards import (
    CHAMPION,
    CardCatalogue,
    load_bins,
    load_card,
    load_catalogue,
    load_monitoring_card,
)
from oddsmith.sources.inputs import read_input
from oddsmith.sources.warehouse import Warehouse

GROUPINGS = {
    "score": (*discrimination.SEGMENT_LEVELS, "score"),
    "bureau_score": (*discrimination.SEGMENT_LEVELS, "credit_score"),
    "state": STATE_KEYS,
    "outcome": OUTCOME_KEYS,
}


class RawPortfolio:
    """Raw origination and performance records, typed and labelled on demand."""

    def __init__(
        self, spark: SparkSession, data_dir: str, policy: LabelPolicy = DEFAULT_POLICY
    ):
        self.spark = spark
        self.data_dir = data_dir
        self.policy = policy

    @cached_property
    def loans(self) -> DataFrame:
        """The cleaned and typed origination records."""
        return clean_loans(read_input(self.spark, self.data_dir, "orig_raw")).typed

    @cached_property
    def performance(self) -> DataFrame:
        """The cleaned and typed monthly performance records."""
        return clean_performance(
            read_input(self.spark, self.data_dir, "perf_raw")
        ).typed

    @cached_property
    def as_of(self) -> Column:
        """The latest reporting month in the performance data."""
        return labels.latest_month(
            get_reported_months(read_input(self.spark, self.data_dir, "perf_raw"))
        )

    @cached_property
    def hot_ids(self) -> HotKeys:
        """The skewed loan IDs that need salting in joins."""
        return HotKeys.find(self.loans, "loan_id")

    @cached_property
    def outcomes(self) -> DataFrame:
        """The loans with their outcome labels."""
        return labels.loan_outcomes(
            self.loans, self.performance, self.as_of, self.policy, self.hot_ids
        )


class ScoredPortfolio:
    """Scored loans and the small aggregates used to build all monitoring reports.

    Each aggregate is checkpointed so that reports can share it. Defaults are counted using the scorecard's target.
    Bands and drift use the scorecard's baseline, falling back to this portfolio's training sample if it has none.
    """

    def __init__(self, scores: DataFrame, card: Scorecard, bins: Sequence[Bins]):
        self.scores = scores
        self.card = card
        self.bins = bins
        self._counted_together: tuple[str, ...] = ()

    def count_together(self, *groupings: str) -> None:
        """Register the ``GROUPINGS`` that will be needed, so that they can be computed in a single scan."""
        self._counted_together = self._counted_together or groupings

    def counts(self, grouping: str) -> DataFrame:
        """Return the ``loans``, ``labeled`` and ``bads`` counts for one of the ``GROUPINGS``."""
        if grouping in self._counted_together:
            return self._shared_counts[grouping]
        return materialize(
            self.scores.groupBy(*GROUPINGS[grouping]).agg(
                *outcome_counts(self.card.target)
            )
        )

    @computed_once
    def _shared_counts(self) -> dict[str, DataFrame]:
        groupings = {name: GROUPINGS[name] for name in self._counted_together}
        return scoring.count_by_grouping_sets(self.scores, groupings, self.card.target)

    def histogram_by(self, *group_cols: str) -> DataFrame:
        """Build a score histogram for one-off use, without checkpointing it."""
        return scoring.build_risk_histogram(
            self.scores, self.card, group_cols, self.card.target
        )

    @computed_once
    def histogram(self) -> DataFrame:
        """Counts by sample role, vintage and score."""
        return self.counts("score").withColumn("pd", scoring.rounded_pd(self.card))

    @computed_once
    def bureau_histogram(self) -> DataFrame:
        """Counts by sample role, vintage and bureau score."""
        return self.counts("bureau_score").withColumnRenamed("credit_score", "score")

    @computed_once
    def bin_counts(self) -> DataFrame:
        """Counts by feature, bin, vintage and ``is_train`` flag."""
        flagged_df = self.scores.withColumn("is_train", col("sample_role") == TRAIN)
        return materialize(
            evidence.count_bins(
                flagged_df, self.bins, ("orig_year", "is_train"), self.card.target
            )
        )

    @computed_once
    def bands(self) -> bands.ScoreBands:
        """The deciles of the training scores."""
        return (
            bands.ScoreBands.of(self.card.baseline)
            if self.card.baseline
            else bands.ScoreBands.fit(self.histogram)
        )

    def baseline(self) -> Baseline:
        """Return the scorecard's baseline, or compute one from this portfolio's training sample if it has none."""
        if self.card.baseline:
            return self.card.baseline
        train_df = self.scores.filter(col("sample_role") == TRAIN)
        counts_df = evidence.count_bins(
            train_df, self.bins, by=(), target=self.card.target
        )
        deciles, bin_loans = run_concurrently(
            train_df.sparkSession,
            lambda: self.bands,
            lambda: drift.collect_bin_counts(counts_df, self.card),
        )
        return Baseline(deciles.cuts, deciles.train_loans, bin_loans)

    def validation_metrics(self) -> DataFrame:
        """Compute discrimination metrics by sample role and by vintage."""
        return discrimination.validation_metrics(self.histogram, self.bureau_histogram)

    def score_bands(self) -> DataFrame:
        """Summarize outcomes by sample role and score band to check rank ordering."""
        return bands.band_outcomes(self.histogram, self.bands)

    def psi_by_vintage(self) -> DataFrame:
        """Compute score drift (population stability index) by vintage."""
        return bands.score_psi(self.histogram, self.bands)

    def csi_by_vintage(self) -> DataFrame:
        """Compute feature drift (characteristic stability index) by vintage."""
        return drift.feature_csi(self.bin_counts, self.card.baseline)

    def shift_attribution(self) -> DataFrame:
        """Attribute each vintage's score shift to individual features, in points."""
        return drift.shift_attribution(
            self.bin_counts, self.points(), self.card.baseline
        )

    def calibration_bands(self) -> DataFrame:
        """Backtest the scorecard's calibration by sample role and score band."""
        return calibration.calibration_bands(self.histogram, self.card, self.bands)

    def woe_table(self) -> DataFrame:
        """Compute the weight of evidence (WoE) of the scorecard's bins on the training sample."""
        return evidence.woe_table(self.bin_counts.filter("is_train"))

    def information_values(self) -> DataFrame:
        """Compute the information value of each scorecard feature."""
        return evidence.information_values(self.woe_table(), self.card.bins)

    def feature_iv(self) -> DataFrame:
        """Compute the information value and yearly stability of each scorecard feature."""
        stability_df = evidence.compute_yearly_stability(
            self.bin_counts.filter("is_train"), self.card.bins
        )
        return self.information_values().join(stability_df, "feature")

    def points(self) -> DataFrame:
        """Return the points for every bin that a loan can be assigned to."""
        rows = [
            (
                characteristic.feature,
                label,
                characteristic.points.get(label, self.card.neutral_points),
            )
            for characteristic in self.card.characteristics
            for label in characteristic.bins.labels
        ]
        return create_local_df(
            self.scores.sparkSession, rows, "feature string, bin string, points bigint"
        )

    def scorecard(self) -> DataFrame:
        """Return the WoE statistics and points for each bin that contains training loans."""
        return self.woe_table().join(self.points(), ["feature", "bin"])

    def model_coefficients(self) -> DataFrame:
        """Return the coefficient of each scorecard feature."""
        terms = [
            (characteristic.feature, characteristic.coefficient)
            for characteristic in self.card.characteristics
        ]
        return create_local_df(
            self.scores.sparkSession, terms, "term string, coef double"
        )


def load_scored_portfolio(warehouse: Warehouse) -> ScoredPortfolio:
    """Load the ``scores`` table and the saved scorecard that produced it."""
    card = load_card(warehouse)
    assigned_bins = [
        AssignedBins(bins.feature, tuple(bins.labels)) for bins in card.bins
    ]
    return ScoredPortfolio(warehouse.read("scores"), card, assigned_bins)


class ModelingPortfolio:
    """The labelled modelling portfolio, with its analyst-maintained bins and scorecards."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark, self.data_dir = spark, data_dir

    @cached_property
    def loans(self) -> DataFrame:
        """All loans, ready for binning."""
        return features.recode_channel(
            read_input(self.spark, self.data_dir, "model_loans")
        )

    @cached_property
    def sample(self) -> DataFrame:
        """The labelled training loans."""
        return select_training_sample(self.loans)

    @cached_property
    def bins(self) -> list[Bins]:
        """The stored bins for each candidate feature."""
        bins_by_feature = load_bins(self.spark, self.data_dir)
        return [
            bins_by_feature[name]
            for name in (*NUMERIC_CANDIDATES, *CATEGORICAL_CANDIDATES)
        ]

    @cached_property
    def catalogue(self) -> CardCatalogue:
        """The catalogue of stored scorecards."""
        return load_catalogue(self.spark, self.data_dir)

    def woe_table(self, bins: Sequence[Bins] | None = None) -> DataFrame:
        """Compute the weight of evidence on the training sample for ``bins``, or for all stored bins by default."""
        return evidence.woe_table(
            evidence.count_bins(self.sample, self.bins if bins is None else bins, by=())
        )

    def encoders(self) -> list[evidence.WoeEncoder]:
        """Build a weight-of-evidence encoder for each candidate feature."""
        return list(evidence.build_woe_encoders(self.woe_table(), self.bins).values())

    def candidates(self) -> CandidateSet:
        """Build the candidate set for feature selection from the stored bins."""
        return CandidateSet(self.sample, self.bins)

    def scored(self, model: str | None = None) -> ScoredPortfolio:
        """Score the portfolio with the scorecard saved in the ``model`` directory, or with the champion by default."""
        card = (
            load_monitoring_card(self.spark, self.data_dir, model)
            if model
            else self.catalogue.cards[CHAMPION]
        )
        return ScoredPortfolio(
            scoring.apply_scorecard(self.loans, card), card, card.bins
        )


def score_champion_portfolio(spark: SparkSession, data_dir: str) -> ScoredPortfolio:
    """Score the modelling portfolio with the champion scorecard."""
    return ModelingPortfolio(spark, data_dir).scored()
