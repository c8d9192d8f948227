"""Tests for PD calibration and the underlying score scaling."""

from __future__ import annotations

import json
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from oddsmith.config import TARGET
from oddsmith.model.curve import fit_curve
from oddsmith.model.scaling import Scaling
from oddsmith.model.scorecard import Scorecard
from oddsmith.plans import calibration
from oddsmith.sources.cards import load_card, load_catalogue
from oddsmith.sources.warehouse import Warehouse
from tests import brute_force
from tests.builders import make_model_loan, write_inputs
from tests.compare import assert_same_rows, records, run_statement

SIZES = st.one_of(st.integers(0, 3), st.integers(0, 10**9))


@pytest.fixture(scope="module")
def scored(data_dir) -> list[dict]:
    return records(run_statement(data_dir, "score_loans"))


def test_champion_calibration_matches_brute_force(spark, data_dir, scored, output):
    a, b, *_ = brute_force.calibration(
        brute_force.filter_labelled(scored, sample_role="oot")
    )
    scores = [loan["score"] for loan in scored]
    pd_by_score = {
        score: brute_force.score_to_pd(score)
        for score in range(min(scores), max(scores) + 1)
    }
    expected = [
        (score, pd, brute_force.calibrated(pd, a, b), a, b)
        for score, pd in pd_by_score.items()
    ]
    assert_same_rows(calibration.calibrate_scorecard(spark, data_dir, output), expected)

    warehouse = Warehouse(spark, output)
    champion = load_catalogue(spark, data_dir).cards["champion"]
    saved_card = load_card(warehouse)
    assert (saved_card.calibration.a, saved_card.calibration.b) == pytest.approx((a, b))
    assert (
        replace(saved_card, calibration=champion.calibration, baseline=None) == champion
    )
    bands = run_statement(data_dir, "score_deciles").sort_by("band").to_pydict()
    assert (saved_card.baseline.cuts, saved_card.baseline.band_loans) == (
        bands["upper_cut"][:-1],
        bands["train_loans"],
    )
    oot_summary = (
        warehouse.read("calibration_summary")
        .filter("sample_role = 'oot' AND pd_type = 'pit'")
        .first()
    )
    assert oot_summary.ratio_actual_to_predicted == pytest.approx(1)


@pytest.mark.parametrize(
    ("query", "column"),
    [
        (calibration.calibration_by_vintage, "orig_year"),
        (calibration.calibration_fit, "sample_role"),
    ],
)
def test_segment_calibrations_match_brute_force(spark, data_dir, scored, query, column):
    expected = []
    for segment in {loan[column] for loan in brute_force.filter_labelled(scored)}:
        loans = brute_force.filter_labelled(scored, **{column: segment})
        bad_pds, good_pds = (
            [loan["pd"] for loan in loans if loan[TARGET] == y] for y in (1, 0)
        )
        classes_overlap = (
            bad_pds
            and good_pds
            and min(bad_pds) < max(good_pds)
            and min(good_pds) < max(bad_pds)
        )
        expected.append(
            (
                segment,
                len(loans),
                len(bad_pds),
                *(brute_force.calibration(loans) if classes_overlap else [None] * 4),
            )
        )
    assert any(row[3] is None for row in expected)
    assert_same_rows(query(spark, data_dir), expected)


def test_perfect_separation_returns_uncalibrated_lookup(spark, tmp_path, tiny_dir):
    loans = [
        make_model_loan(1, "oot", target=1, credit_score=600),
        make_model_loan(2, "oot", target=0, credit_score=650),
    ]
    lookup_df = calibration.calibrate_scorecard(
        spark, write_inputs(tmp_path, cards_from=tiny_dir, model_loans=loans)
    )
    assert (
        lookup_df.filter("pd_ttc > 0 AND coalesce(pd_pit, a, b) IS NULL").count()
        == lookup_df.count()
        > 1
    )


@pytest.mark.parametrize(
    "query", [calibration.calibrate_scorecard, calibration.calibration_by_vintage]
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@settings(deadline=None, database=None, max_examples=500, derandomize=True)
@given(
    st.dictionaries(
        st.integers(-390, 390), st.tuples(SIZES, SIZES).filter(sum), max_size=8
    )
)
def test_fitted_curve_reproduces_observed_bad_count(counts_by_score):
    x = np.array(list(counts_by_score), dtype=float) * np.log(2) / 20
    goods, bads = np.array(list(counts_by_score.values()), dtype=float).reshape(-1, 2).T
    curve = fit_curve(x, goods + bads, bads)
    signs = set(np.sign(np.subtract.outer(x[goods > 0], x[bads > 0])).flat)
    assert (curve is not None) == ({-1, 1} <= signs)
    if curve:
        predicted_bads = (goods + bads) @ np.exp(
            -np.logaddexp(0, -curve.a - curve.b * x)
        )
        assert predicted_bads == pytest.approx(bads.sum(), rel=1e-6)


def test_scaling_doubles_odds_every_pdo_points(spark):
    scaling = Scaling(base_score=500, base_odds=19, pdo=40)
    row = (
        spark.range(1)
        .select(*[scaling.probability(lit(score)) for score in (460, 500, 540)])
        .first()
    )
    assert [(1 - probability) / probability for probability in row] == pytest.approx(
        [9.5, 19, 38]
    )
    assert scaling.points(0.0, intercept=-np.log(38), n_features=4) == 135


def test_scorecard_json_round_trip(spark, tiny_dir):
    for card in load_catalogue(spark, tiny_dir).cards.values():
        document = json.loads(json.dumps(card.to_document(), allow_nan=False))
        assert document["characteristics"]["credit_score"]["edges"][-1] is None
        assert Scorecard.from_document(document) == card
