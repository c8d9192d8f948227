"""Tests for feature screening, logistic regression fitting and backward elimination."""

from __future__ import annotations

import math

import numpy as np
import pytest

from oddsmith.model.bins import CategoricalBins
from oddsmith.operators import evidence, regression, separation
from oddsmith.operators.regression import DesignMatrix, LogisticFit, Term
from oddsmith.operators.selection import SelectionDecision, run_backward_elimination
from oddsmith.plans import selection
from oddsmith.runtime import create_local_df
from tests import brute_force
from tests.builders import read_input_arrow
from tests.compare import assert_same_rows, records


@pytest.fixture(scope="module")
def expected(data_dir, sample) -> brute_force.ReferenceDevelopment:
    return brute_force.ReferenceDevelopment(
        sample,
        brute_force.stored_binners(records(read_input_arrow(data_dir, "feature_bins"))),
    )


def make_design(spark, pattern_counts: dict[str, tuple[int, int]]) -> DesignMatrix:
    """Build a design matrix from (good, bad) counts per pattern, where character i is the level of feature ``x<i>``."""
    rows = [
        (*pattern, y, count)
        for pattern, class_counts in pattern_counts.items()
        for y, count in enumerate(class_counts)
    ]
    feature_names = [f"x{i}" for i in range(len(rows[0]) - 2)]
    counts_df = create_local_df(
        spark,
        rows,
        ", ".join(
            [*(f"{name} string" for name in feature_names), "y bigint", "size int"]
        ),
    )
    sample_df = counts_df.selectExpr(
        *feature_names, "explode(array_repeat(y, size)) AS y"
    )
    bins = [
        CategoricalBins(name, {level: level for level in "abc"})
        for name in feature_names
    ]
    woe = evidence.woe_table(
        evidence.count_bins(sample_df, bins, by=(), target="y"), min_rows=1
    )
    return DesignMatrix(
        sample_df, list(evidence.build_woe_encoders(woe, bins).values()), "y"
    )


def test_feature_screen(spark, data_dir, expected):
    expected_rows = [
        (
            name,
            expected.features[name].iv,
            rank,
            round(expected.features[name].csi, 3),
            reason == "kept",
            reason,
            correlated_with,
        )
        for rank, (name, (reason, correlated_with)) in enumerate(
            expected.screened.items(), start=1
        )
    ]
    assert {row[5] for row in expected_rows} == {
        "kept",
        "correlated",
        "unstable",
        "low_iv",
    }
    assert_same_rows(selection.feature_screen(spark, data_dir), expected_rows)


def test_variance_inflation(spark, data_dir, expected):
    assert_same_rows(
        selection.variance_inflation(spark, data_dir),
        expected.inflation(expected.ranked).items(),
    )


def test_logistic_fit(spark, data_dir, expected):
    expected_rows = [
        (name, *term) for name, term in expected.fit(expected.shortlist).items()
    ]
    assert_same_rows(
        selection.logistic_fit(spark, data_dir), expected_rows, tolerance=1e-6
    )


def test_backward_elimination(spark, data_dir, expected):
    decisions = {
        name: (reason, None) for name, (reason, _) in expected.screened.items()
    }
    decisions |= dict.fromkeys(expected.selected, ("in_model", None)) | expected.dropped
    expected_rows = [
        (name, rank, name in expected.selected, *decisions[name])
        for rank, name in enumerate(expected.ranked, start=1)
    ]
    assert_same_rows(selection.backward_elimination(spark, data_dir), expected_rows)


def test_model_coefficients(spark, data_dir, expected):
    vif_by_feature = expected.inflation(expected.selected)
    iv_by_feature = {name: feature.iv for name, feature in expected.features.items()}
    expected_rows = [
        (name, *term, iv_by_feature.get(name), vif_by_feature.get(name))
        for name, term in expected.terms.items()
    ]
    assert_same_rows(
        selection.model_coefficients(spark, data_dir), expected_rows, tolerance=1e-6
    )


def test_empty_input_rejects_all_candidates_as_low_iv(spark, empty_dir):
    assert [
        row.reason for row in selection.backward_elimination(spark, empty_dir).collect()
    ] == ["low_iv"] * 18
    assert [
        row.vif for row in selection.variance_inflation(spark, empty_dir).collect()
    ] == [1.0] * 18
    assert selection.logistic_fit(spark, empty_dir).collect() == []


def test_wald_statistic_matches_closed_form_for_two_by_two_table(spark):
    (slope,) = make_design(spark, {"a": (900, 100), "b": (300, 200)}).fit(["x0"]).slopes
    log_odds_ratio = math.log((100 / 900) / (200 / 300))
    assert slope.z == pytest.approx(
        log_odds_ratio / math.sqrt(1 / 900 + 1 / 100 + 1 / 300 + 1 / 200)
    )


@pytest.mark.parametrize(
    "cells",
    [
        pytest.param({"a": (50, 0), "b": (0, 50)}, id="complete separation"),
        pytest.param({"a": (500, 0), "b": (30, 20)}, id="a bin without bads"),
        pytest.param(
            {"aa": (90, 10), "ab": (70, 30), "ba": (40, 0), "bb": (60, 0)},
            id="one feature separates",
        ),
        pytest.param({"a": (500, 0), "b": (30, 0), "c": (3, 0)}, id="no bads"),
        pytest.param({"aa": (90, 10), "bb": (70, 30)}, id="identical features"),
        pytest.param({"aa": (90, 10), "ba": (70, 30)}, id="a constant feature"),
    ],
)
def test_fit_returns_none_without_unique_finite_estimate(spark, cells):
    features = [f"x{i}" for i in range(len(next(iter(cells))))]
    assert make_design(spark, cells).fit(features) is None


def test_slow_convergence_is_not_treated_as_separation(spark):
    design = make_design(spark, {"a": (99, 1), "b": (90, 10)})
    loans_per_pattern = 10**11
    patterns = [
        (1.0, loans_per_pattern, 1),
        (0.0, loans_per_pattern, loans_per_pattern // 10),
    ]
    design.patterns = create_local_df(
        spark, patterns, "woe_x0 double, n long, bads long"
    )
    design.sample_rows = 2 * loans_per_pattern
    intercept, slope = design.fit(["x0"]).terms
    assert (intercept.coef, intercept.coef + slope.coef) == pytest.approx(
        (math.log(1 / 9), -math.log(loans_per_pattern))
    )
    assert slope.std_err == pytest.approx(1, rel=1e-3)


def test_non_convergence_raises_when_estimate_exists(spark, monkeypatch):
    monkeypatch.setattr(regression, "MAX_ITERATIONS", 2)
    with pytest.raises(regression.ConvergenceError):
        make_design(spark, {"a": (900, 1), "b": (300, 200)}).fit(["x0"])


@pytest.mark.parametrize("seed", range(12))
def test_separation_check_matches_brute_force_hyperplane_search(
    spark, monkeypatch, seed
):
    monkeypatch.setattr(separation, "VECTORS_PER_PASS", 2)
    rng = np.random.default_rng(seed)
    points = np.array([(1, x, y) for x in range(3) for y in range(3)])
    bads = np.clip(
        points[:, 1] + points[:, 2] - 1 + rng.choice([-1, 0, 0, 0, 0, 1], 9), 0, 2
    )
    signed_points = np.vstack([points[bads > 0], -points[bads < 2]])
    candidate_margins = [
        signed_points @ np.cross(point_a, point_b)
        for point_a in points
        for point_b in points
    ]
    rows = [
        (float(x), float(y), 2, int(count)) for (_, x, y), count in zip(points, bads)
    ]
    is_separated = separation.is_separated(
        create_local_df(spark, rows, "x double, y double, n long, bads long"),
        ["x", "y"],
    )
    assert is_separated == any(
        margins.min() >= 0 < margins.max() for margins in candidate_margins
    )


@pytest.mark.parametrize("copies", [(300_000, 0), (0, 300_000)], ids=["good", "bad"])
def test_fit_converges_with_many_identical_loans(spark, copies):
    design = make_design(
        spark,
        {
            "aa": copies,
            "ab": (190_000, 10_000),
            "ba": (180_000, 20_000),
            "bb": (170_000, 30_000),
        },
    )
    intercept, coef_x0, coef_x1 = (term.coef for term in design.fit(["x0", "x1"]).terms)
    patterns = design.patterns.collect()
    predicted_bads = sum(
        row.n / (1 + math.exp(-intercept - coef_x0 * row.woe_x0 - coef_x1 * row.woe_x1))
        for row in patterns
    )
    assert predicted_bads == pytest.approx(sum(row.bads for row in patterns))


def test_collinear_features_do_not_inflate_vif_of_other_features(spark):
    pattern_counts = {
        "aaaa": (90, 10),
        "aaba": (60, 20),
        "bbaa": (70, 30),
        "bbba": (20, 30),
    }
    correlations = make_design(spark, pattern_counts).correlations
    vifs = [
        correlations.variance_inflation(name, ["x0", "x1", "x2", "x3"])
        for name in ("x0", "x1", "x2", "x3")
    ]
    assert vifs == pytest.approx(
        [1e12, 1e12, 1 / (1 - correlations.absolute("x0", "x2") ** 2), 1.0]
    )


def test_elimination_drops_wrong_signs_first_then_least_significant():
    z_values = {
        "strong": -9.0,
        "weak": -1.0,
        "perverse": 5.0,
        "weaker": -0.5,
        "also perverse": 7.0,
    }

    def fake_fit(features):
        return LogisticFit(
            Term("const", 0.0, 1.0),
            tuple(Term(name, z_values[name], 1.0) for name in features),
        )

    decisions, final_fit = run_backward_elimination(
        list(z_values), fake_fit, max_p_value=0.05
    )
    assert [term.name for term in final_fit.slopes] == ["strong"]
    assert decisions == {
        "perverse": SelectionDecision("wrong_sign", dropped_in_round=1),
        "also perverse": SelectionDecision("wrong_sign", dropped_in_round=2),
        "weaker": SelectionDecision("not_significant", dropped_in_round=3),
        "weak": SelectionDecision("not_significant", dropped_in_round=4),
        "strong": SelectionDecision("in_model"),
    }
    assert run_backward_elimination(["weak"], fake_fit, 0.05) == (
        {"weak": SelectionDecision("not_significant", dropped_in_round=1)},
        None,
    )
    assert run_backward_elimination(["strong"], lambda _: None, 0.05) == (
        {"strong": SelectionDecision("no_fit", dropped_in_round=1)},
        None,
    )
