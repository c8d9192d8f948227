"""Tests for bin-level drift and its significance, using a synthetic scorecard with hand-calculated results."""

from __future__ import annotations

from dataclasses import replace
from math import log

import numpy as np
import pytest
from pyspark.sql.functions import lit

from oddsmith.config import TARGET
from oddsmith.model.baseline import Baseline
from oddsmith.operators import scoring, shifts
from oddsmith.plans import validation
from oddsmith.plans.books import score_champion_portfolio
from oddsmith.runtime import create_local_df
from oddsmith.sources.cards import save_card
from oddsmith.sources.warehouse import Warehouse
from oddsmith.streaming.scoring import stream_feature_drift
from tests.builders import add_input_file, make_model_loan, write_inputs
from tests.compare import assert_same_rows, records, run_statement
from tests.test_decisions import CARD
from tests.workload import measure_workload

BY = ["orig_year"]
BASELINE = Baseline([590.0], [20, 80], {"x": {"A": 50, "B": 30, "C": 20}})


def compute_bin_shifts(spark, grades: str, baseline: Baseline):
    loans_df = create_local_df(
        spark,
        [(2030, grade, None) for grade in grades],
        f"orig_year long, x string, {TARGET} long",
    )
    return shifts.compute_bin_drift(
        shifts.count_monitored_bins(
            scoring.apply_scorecard(loans_df, CARD), CARD, baseline, BY
        ),
        baseline,
        BY,
    )


def test_empty_bin_is_reported_as_top_drift_contributor(spark):
    empty_bin_contribution = (0.2 - 1e-4) * log(2000)
    expected = [
        (2030, "score", "B01", 20, 0, 0.2, 0.0, empty_bin_contribution),
        (2030, "score", "B02", 80, 100, 0.8, 1.0, 0.2 * log(1.25)),
        (2030, "x", "A", 50, 50, 0.5, 0.5, 0.0),
        (2030, "x", "B", 30, 50, 0.3, 0.5, 0.2 * log(5 / 3)),
        (2030, "x", "C", 20, 0, 0.2, 0.0, empty_bin_contribution),
    ]
    bin_drift_df = compute_bin_shifts(spark, "AB" * 50, BASELINE)
    assert_same_rows(bin_drift_df, expected)
    significance_df = shifts.compute_drift_significance(bin_drift_df, BY).select(
        "feature", "top_bin", "chi_square", "beyond_chance"
    )
    assert_same_rows(
        significance_df, [("score", "B01", 20 + 20 / 9, True), ("x", "C", 25.0, True)]
    )


def test_significance_is_null_for_empty_baseline_or_single_bin(spark):
    for grades, baseline in (
        ("AB", Baseline([], [0], {"x": {}})),
        ("AA", Baseline([], [5], {"x": {"A": 5}})),
    ):
        significance_df = shifts.compute_drift_significance(
            compute_bin_shifts(spark, grades, baseline), BY
        )
        assert significance_df.select("beyond_chance").collect() == [(None,), (None,)]


def test_critical_values_match_chi_square_table(spark):
    critical_values_df = spark.range(1).select(
        *[shifts.chi_square_limit(lit(dof), 0.01) for dof in (1, 4, 9, 19)]
    )
    assert critical_values_df.first() == pytest.approx(
        (6.635, 13.277, 21.666, 36.191), rel=0.01
    )


def test_small_baseline_samples_exceed_psi_threshold_but_are_rarely_significant(spark):
    baseline = Baseline([float(cut) for cut in range(9)], [10_000] * 10, {})
    samples = np.random.default_rng(0).multinomial(50, [0.1] * 10, size=2000)
    rows = [
        (period, "score", f"B{band + 1:02d}", int(loan_count))
        for (period, band), loan_count in np.ndenumerate(samples)
    ]
    counts_df = create_local_df(
        spark, rows, "orig_year long, feature string, bin string, loans long"
    )
    significance_df = shifts.compute_drift_significance(
        shifts.compute_bin_drift(counts_df, baseline, BY), BY
    )
    unstable_rate, false_positive_rate = significance_df.selectExpr(
        "avg(INT(status != 'stable'))", "avg(INT(beyond_chance))"
    ).first()
    assert unstable_rate > 0.75 and 0.003 < false_positive_rate < 0.02


def test_bin_contributions_sum_to_psi_and_csi(spark, tiny_dir):
    expected = [
        (row["orig_year"], "score", row["psi"])
        for row in records(run_statement(tiny_dir, "score_psi"))
    ]
    expected += [
        (row["orig_year"], row["feature"], row["csi"])
        for row in records(run_statement(tiny_dir, "feature_csi"))
    ]
    assert_same_rows(
        validation.drift_significance(spark, tiny_dir).select(
            *BY, "feature", "stability_index"
        ),
        expected,
    )


def test_saved_scorecard_baseline_applies_to_new_portfolio_in_single_scan(
    spark, tiny_dir, tmp_path, output
):
    dev_portfolio = score_champion_portfolio(spark, tiny_dir)
    drift_rows = []
    save_card(
        Warehouse(spark, output),
        replace(dev_portfolio.card, baseline=dev_portfolio.baseline()),
    )
    loans = [
        make_model_loan(i, "monitor", 2030, None, credit_score=400) for i in range(500)
    ]
    input_dir = write_inputs(tmp_path / "inputs", model_loans=loans)
    report_df = validation.drift_significance(spark, input_dir, model=output)
    assert measure_workload(
        spark, lambda: drift_rows.extend(report_df.collect())
    ).read == len(loans)
    assert {row.feature for row in drift_rows if row.beyond_chance} >= {
        "score",
        "credit_score",
    }
    assert_same_rows(
        stream_feature_drift(spark, input_dir, model=output).drop("orig_quarter"),
        drift_rows,
    )


def test_stream_keeps_initial_baseline_after_restart(spark, tiny_dir, tmp_path, output):
    initial_loans = [make_model_loan(i, credit_score=800) for i in range(50)]
    input_dir = write_inputs(
        tmp_path / "inputs", cards_from=tiny_dir, model_loans=initial_loans
    )
    stream_feature_drift(spark, input_dir, output)
    add_input_file(
        input_dir,
        "model_loans",
        [make_model_loan(i, year=2011, credit_score=400) for i in range(50)],
    )
    drift_df = stream_feature_drift(spark, input_dir, output).filter(
        "feature = 'credit_score'"
    )
    assert_same_rows(
        drift_df.select("orig_year", "loans", "chi_square"),
        [(2010, 50, 0.0), (2011, 50, 100.0)],
    )
