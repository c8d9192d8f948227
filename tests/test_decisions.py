"""Tests for reason codes, cutoffs and swap sets, using synthetic scorecards with hand-computed results."""

from __future__ import annotations

import re
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from oddsmith.config import TARGET
from oddsmith.model.bins import CategoricalBins
from oddsmith.model.scorecard import Calibration, Characteristic, Scorecard
from oddsmith.operators import decisions, scoring
from oddsmith.operators.bands import ScoreBands
from oddsmith.plans import decisions as reports
from oddsmith.plans.books import ScoredPortfolio
from oddsmith.runtime import create_local_df
from tests.builders import make_model_loan, write_inputs
from tests.compare import assert_same_rows, records, run_statement
from tests.workload import measure_workload


def make_graded_characteristic(feature: str, **points: int) -> Characteristic:
    return Characteristic(
        CategoricalBins(feature, {grade: grade for grade in "ABC"}), -1.0, points
    )


def test_reason_codes_are_ordered_by_shortfall_then_feature_name(spark):
    features = (
        make_graded_characteristic("b", A=30, B=20, C=0),
        make_graded_characteristic("Z", A=20, B=10),
        make_graded_characteristic("a", A=5, retired=15),
        make_graded_characteristic("bare"),
    )
    loans = create_local_df(
        spark,
        ["AAAA", "BBAB", ("C", None, "C", None)],
        "b string, Z string, a string, bare string",
    )
    actual = decisions.with_reason_codes(loans, Scorecard(features, neutral_points=18))
    assert actual.select("score", *actual.columns[-8:]).collect() == [
        (73, "a", 10, None, None, None, None, None, None),
        (53, "Z", 10, "a", 10, "b", 10, None, None),
        (54, "b", 30, "Z", 2, None, None, None, None),
    ]
    assert decisions.with_reason_codes(
        loans, Scorecard(features[-1:]), places=1
    ).first()[-2:] == (None, None)


def test_reason_codes_use_single_codegen_stage_without_shuffles_or_python_udfs(
    spark, tiny_dir, capsys
):
    reports.score_reason_codes(spark, tiny_dir).explain("codegen")
    plan = capsys.readouterr().out
    assert "Found 1 WholeStageCodegen" in plan and not re.search(
        "Exchange|Join|Python", plan
    )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan))) < 8000


CARD = Scorecard(
    (make_graded_characteristic("x", A=620, B=600, C=580),),
    calibration=Calibration(0.0, 1.0),
)
LOANS = [
    ("train", 2010, "A", "C", 0),
    ("train", 2010, "B", "A", 0),
    ("train", 2011, "C", "A", 1),
    ("train", 2011, "C", "C", None),
    ("monitor", 2011, "B", "B", None),
]
LOAN_SCHEMA = (
    f"sample_role string, orig_year bigint, x string, y string, {TARGET} bigint"
)


def test_cutoff_strategy_covers_every_portfolio_score_for_each_sample_role(spark):
    scores = scoring.apply_scorecard(create_local_df(spark, LOANS, LOAN_SCHEMA), CARD)
    histogram = scoring.build_risk_histogram(scores, CARD, ["sample_role"])
    low_pd = 0.009901
    mid_pd = 0.019608
    high_pd = 0.038462
    expected = [
        (
            "train",
            580,
            4,
            1.0,
            3,
            1,
            1 / 3,
            (low_pd + mid_pd + 2 * high_pd) / 4,
            0.0,
            0.0,
        ),
        ("train", 600, 2, 0.5, 2, 0, 0.0, (low_pd + mid_pd) / 2, 1.0, 0.0),
        ("train", 620, 1, 0.25, 1, 0, 0.0, low_pd, 1.0, 0.5),
        ("monitor", 580, 1, 1.0, 0, 0, None, mid_pd, None, None),
        ("monitor", 600, 1, 1.0, 0, 0, None, mid_pd, None, None),
        ("monitor", 620, 0, 0.0, 0, 0, None, None, None, None),
    ]
    assert_same_rows(decisions.build_cutoff_strategy(histogram, CARD), expected)
    uncalibrated = decisions.build_cutoff_strategy(
        histogram, replace(CARD, calibration=None)
    )
    assert uncalibrated.select("predicted_bad_rate").distinct().collect() == [(None,)]


def test_max_gap_between_bad_and_good_decline_rates_equals_ks(spark, data_dir):
    max_gap = F.max(F.abs(col("bads_declined_share") - col("goods_declined_share")))
    actual = (
        reports.cutoff_strategy(spark, data_dir)
        .groupBy("sample_role")
        .agg(max_gap)
        .dropna()
    )
    metrics = records(run_statement(data_dir, "validation_metrics"))
    assert_same_rows(
        actual,
        [
            (row["segment"], row["ks"])
            for row in metrics
            if row["level"] == "sample_role"
        ],
    )


@pytest.mark.parametrize("report", [reports.cutoff_strategy, reports.card_swap_sets])
def test_report_scans_portfolio_once(spark, tiny_dir, tmp_path, report):
    loans = [make_model_loan(i, target=i % 2) for i in range(10_000)]
    input_dir = write_inputs(tmp_path, cards_from=tiny_dir, model_loans=loans)
    assert (
        measure_workload(spark, lambda: report(spark, input_dir).collect()).read
        // len(loans)
        == 1
    )


def test_each_scorecard_approves_strictly_above_its_own_decile_cutoff(spark):
    loans = create_local_df(spark, LOANS, LOAN_SCHEMA)
    challenger = Scorecard((make_graded_characteristic("y", A=30, B=20, C=10),))
    actual = decisions.compute_swap_sets(
        decisions.build_joint_histogram(loans, CARD, challenger)
    ).collect()
    expected_at_median = [
        ("train", 5, "both_approve", 590.0, 20.0, 1, 1, 0, 0.0, 0.25),
        ("train", 5, "both_decline", 590.0, 20.0, 1, 0, 0, None, 0.25),
        ("train", 5, "swap_in", 590.0, 20.0, 1, 1, 1, 1.0, 0.25),
        ("train", 5, "swap_out", 590.0, 20.0, 1, 1, 0, 0.0, 0.25),
        ("monitor", 5, "swap_out", 590.0, 20.0, 1, 0, 0, None, 1.0),
        *[
            ("monitor", 5, name, 590.0, 20.0, 0, 0, 0, None, 0.0)
            for name in decisions.SWAP_SETS
            if name != "swap_out"
        ],
    ]
    assert len(actual) == 2 * 9 * 4
    assert_same_rows([row for row in actual if row.decile == 5], expected_at_median)
    monitor_only = decisions.build_joint_histogram(
        loans.filter("sample_role = 'monitor'"), CARD, challenger
    )
    assert decisions.compute_swap_sets(monitor_only).collect() == []


def test_feature_shifts_sum_to_score_shift(spark):
    scorecard = Scorecard(
        (*CARD.characteristics, make_graded_characteristic("y", A=30, C=10)),
        neutral_points=2,
    )
    loans = create_local_df(spark, LOANS, LOAN_SCHEMA)
    expected = [
        (2010, "x", 2, 610.0, 595.0, 15.0, 15.0),
        (2010, "y", 2, 20.0, 20.0, 0.0, 15.0),
        (2011, "x", 3, 1760 / 3, 595.0, -25 / 3, -43 / 3),
        (2011, "y", 3, 14.0, 20.0, -6.0, -43 / 3),
    ]
    assert_same_rows(
        ScoredPortfolio(
            scoring.apply_scorecard(loans, scorecard), scorecard, scorecard.bins
        ).shift_attribution(),
        expected,
    )
    monitor_only = ScoredPortfolio(
        scoring.apply_scorecard(loans.filter("sample_role = 'monitor'"), scorecard),
        scorecard,
        scorecard.bins,
    )
    expected_without_baseline = [
        (2011, "x", 1, 600.0, None, None, None),
        (2011, "y", 1, 2.0, None, None, None),
    ]
    assert_same_rows(monitor_only.shift_attribution(), expected_without_baseline)


def test_decline_reasons_are_aggregated_by_feature(spark):
    scorecard = Scorecard(
        (
            make_graded_characteristic("x", A=30, B=20, C=0),
            make_graded_characteristic("y", A=20, B=5, C=0),
        )
    )
    rows = [(2010, *grades) for grades in ("CB", "CB", "BC", "AC", "BA")] + [
        (2011, "A", "A")
    ]
    loans = create_local_df(spark, rows, "orig_year bigint, x string, y string")
    bands = ScoreBands([20.0, 30.0], [1] * 3)
    expected = [
        (2010, "x", 2, 3, 70 / 3, 4, 0.5, 0.75),
        (2010, "y", 2, 4, 17.5, 4, 0.5, 1.0),
    ]
    assert_same_rows(
        decisions.summarize_reason_codes(loans, scorecard, bands), expected
    )
    all_declined = decisions.summarize_reason_codes(
        loans.withColumn("orig_year", lit(1)), scorecard, bands, 3, places=1
    )
    assert_same_rows(
        all_declined.select("feature", "cited", "declined"), [("x", 3, 6), ("y", 2, 6)]
    )


def test_risk_appetite_cutoffs_and_breaches_require_statistical_significance(spark):
    counts = [
        ("oot", 2016, 620, 5, 5, 0),
        ("oot", 2016, 600, 995, 995, 10),
        ("oot", 2016, 580, 1000, 1000, 100),
        ("later", 2020, 600, 100, 100, 3),
        ("later", 2021, 600, 10_000, 10_000, 300),
        ("later", 2022, 600, 7, 0, 0),
    ]
    schema = "sample_role string, orig_year long, score long, loans long, labeled long, bads long"
    histogram = create_local_df(spark, counts, schema).withColumn(
        "pd", scoring.rounded_pd(CARD)
    )
    strategy = decisions.build_cutoff_strategy(
        histogram.filter("sample_role = 'oot'"), CARD
    )
    cutoffs = decisions.select_appetite_cutoffs(
        strategy, [0.011, 0.02, 0.06, 0.07], confidence=0.95
    )
    assert cutoffs == {0.011: None, 0.02: 600, 0.06: 600, 0.07: 580}
    backtest = decisions.backtest_risk_appetites(histogram, cutoffs, confidence=0.95)
    expected = [
        (2016, 0.5, 0.01, False),
        (2020, 1.0, 0.03, False),
        (2021, 1.0, 0.03, True),
        (2022, 1.0, None, None),
    ]
    actual = backtest.filter("appetite = 0.02").select(
        "orig_year", "approval_rate", "bad_rate", "breached"
    )
    assert_same_rows(actual, expected)
    assert (
        backtest.filter("cutoff IS NULL").select("approved", "breached").collect()
        == [(0, None)] * 4
    )
