"""Streaming jobs that score incoming loans and monitor score and feature drift."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, lit

from oddsmith.model.baseline import Baseline
from oddsmith.model.scorecard import Scorecard
from oddsmith.operators import scoring, shifts
from oddsmith.operators.bands import ScoreBands
from oddsmith.operators.features import recode_channel
from oddsmith.plans.books import ModelingPortfolio
from oddsmith.runtime import create_local_df
from oddsmith.sources.cards import (
    has_matching_card,
    load_monitoring_card,
    save_card,
    scoring_card,
)
from oddsmith.sources.inputs import read_input, stream_input
from oddsmith.sources.warehouse import Warehouse
from oddsmith.streaming.runner import (
    AVAILABLE_NOW,
    Pace,
    build_append_writer,
    build_snapshot_writer,
    run_streams,
    read_stream_result,
)

BASELINE_DOCUMENT = "drift_baseline.json"
FEATURE_BASELINE_DOCUMENT = "feature_baseline.json"
BASELINE_CARD = "drift_card.json"
SCORING_CARD = "scoring_card.json"


def _scored_stream(
    spark: SparkSession, data_dir: str, card: Scorecard, pace: Pace
) -> DataFrame:
    return scoring.apply_scorecard(
        recode_channel(
            stream_input(spark, data_dir, "model_loans", pace.files_per_batch)
        ),
        card,
    )


def _pin_card(store: Warehouse, card: Scorecard, name: str) -> None:
    """Save the scorecard on a stream's first run and reject a different one on restart. Recalibration is allowed."""
    if not has_matching_card(store, card, name):
        save_card(store, card, name)


def stream_score_loans(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model: str | None = None,
) -> DataFrame:
    """Append the score and default probabilities of every incoming loan to ``streamed_scores``.

    Uses the stored champion scorecard unless ``model`` points to a training job's output directory. Restarting
    with a different scorecard raises an error.
    """
    store = Warehouse(spark, output)
    card = scoring_card(spark, data_dir, model)
    _pin_card(store, card, SCORING_CARD)
    scored_df = _scored_stream(spark, data_dir, card, pace)
    output_df = scored_df.select(
        "loan_id", "orig_year", "sample_role", "score", "pd", "pd_pit"
    )
    run_streams(
        store,
        {"streamed_scores": build_append_writer(store, "streamed_scores", output_df)},
        pace,
    )
    return read_stream_result(store, "streamed_scores", output_df.schema)


def _load_or_create_bands(
    store: Warehouse, data_dir: str, card: Scorecard
) -> ScoreBands:
    """Load the score bands, creating them on the first run, so PSI stays comparable across restarts."""
    if not store.exists(BASELINE_DOCUMENT):
        if card.baseline:
            bands = ScoreBands.of(card.baseline)
        else:
            scored_df = scoring.apply_scorecard(
                recode_channel(read_input(store.spark, data_dir, "model_loans")), card
            )
            bands = ScoreBands.fit(
                scoring.build_score_histogram(scored_df, ["sample_role"])
            )
        store.write_document(BASELINE_DOCUMENT, {"bands": asdict(bands)})
    return ScoreBands(**store.read_document(BASELINE_DOCUMENT)["bands"])


def stream_score_psi(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model: str | None = None,
) -> DataFrame:
    """Maintain ``quarterly_drift``: the PSI of each quarter's scores against the training distribution.

    Uses the stored champion scorecard unless ``model`` points to a training job's output directory, in which case
    that model's own training distribution is the baseline. Restarting with a different scorecard raises an error.
    """
    store = Warehouse(spark, output)
    card = load_monitoring_card(spark, data_dir, model)
    _pin_card(store, card, BASELINE_CARD)
    bands = _load_or_create_bands(store, data_dir, card)
    drift_df = bands.with_psi(
        bands.assign(_scored_stream(spark, data_dir, card, pace))
        .withColumn("loans", lit(1))
        .groupBy("orig_year", "orig_quarter")
        .agg(
            F.sum("loans").alias("loans"),
            avg("score").alias("avg_score"),
            bands.band_loans(),
        )
    )
    run_streams(
        store,
        {"quarterly_drift": build_snapshot_writer(store, "quarterly_drift", drift_df)},
        pace,
    )
    return read_stream_result(store, "quarterly_drift", drift_df.schema)


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    model: str | None = None,
) -> DataFrame:
    """Maintain ``quarterly_feature_drift``: drift tests of each quarter's score and features against the baseline.

    The baseline comes from the scorecard in ``model``, or else from the champion's training loans on the first run.
    Streaming state is one count per quarter and bin. Restarting with a different scorecard raises an error.
    """
    store = Warehouse(spark, output)
    card = load_monitoring_card(spark, data_dir, model)
    _pin_card(store, card, BASELINE_CARD)
    if not store.exists(FEATURE_BASELINE_DOCUMENT):
        initial_baseline = (
            card.baseline or ModelingPortfolio(spark, data_dir).scored().baseline()
        )
        store.write_document(FEATURE_BASELINE_DOCUMENT, asdict(initial_baseline))
    baseline = Baseline(**store.read_document(FEATURE_BASELINE_DOCUMENT))
    group_cols = ["orig_year", "orig_quarter"]

    def build_drift_report(bin_counts_df: DataFrame) -> DataFrame:
        return shifts.compute_drift_significance(
            shifts.compute_bin_drift(bin_counts_df, baseline, group_cols), group_cols
        )

    table_name = "quarterly_feature_drift"
    counts_df = shifts.count_monitored_bins(
        _scored_stream(spark, data_dir, card, pace), card, baseline, group_cols
    )
    run_streams(
        store,
        {
            table_name: build_snapshot_writer(
                store, table_name, counts_df, build_drift_report
            )
        },
        pace,
    )
    return read_stream_result(
        store,
        table_name,
        build_drift_report(create_local_df(spark, [], counts_df.schema)).schema,
    )
