"""Tests for scorecard training and development, checked against a brute-force reference on the same loans."""

from __future__ import annotations

import json
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from oddsmith.config import RAW_TARGET, TARGET, TrainingSettings
from oddsmith.model.bins import MAX_LEVELS_IN_PLAN
from oddsmith.operators import scoring, training
from oddsmith.plans import development
from oddsmith.plans.calibration import calibrate_scorecard
from oddsmith.plans.charts import build_chart_datasets
from oddsmith.plans.scoring import score_loans
from oddsmith.plans.validation import validate_scorecard
from oddsmith.runtime import create_local_df
from oddsmith.sources.cards import load_card, save_card
from oddsmith.sources.warehouse import Warehouse
from oddsmith.streaming.scoring import stream_score_psi
from tests import brute_force
from tests.brute_force import filter_labelled, ks_statistic, pairwise_gini
from tests.builders import read_input_arrow, write_inputs
from tests.compare import assert_same_rows

SMALL_TABLES = (
    "feature_iv",
    "model_coefficients",
    "scorecard",
    "validation_metrics",
    "score_bands",
    "psi_by_vintage",
    "csi_by_vintage",
    "calibration_summary",
    "calibration_bands",
    "score_to_pd",
)


def segments_with_both_classes(scored: list[dict], column: str) -> dict:
    """Group labelled loans by ``column``, keeping only segments that contain both bads and goods."""
    segments = {
        value: filter_labelled(scored, **{column: value})
        for value in {loan[column] for loan in scored}
    }
    return {
        value: loans
        for value, loans in segments.items()
        if len({loan[TARGET] for loan in loans}) == 2
    }


def size(loans: list[dict]) -> tuple[int, int]:
    return len(loans), sum(loan[TARGET] for loan in loans)


def quality(loans: list[dict]) -> tuple:
    return (
        *size(loans),
        fmean(loan["pd"] for loan in loans),
        pairwise_gini(loans, "score"),
        ks_statistic(loans),
    )


def calibrated(loans: list[dict], a: float, b: float) -> tuple:
    return a, b, fmean(brute_force.calibrated(loan["pd"], a, b) for loan in loans)


@pytest.fixture(scope="module")
def expected(sample) -> brute_force.ReferenceDevelopment:
    return brute_force.ReferenceDevelopment(sample)


@pytest.fixture(scope="module")
def developed(spark, data_dir):
    warehouse = Warehouse(spark)
    return warehouse, development.develop_scorecard(spark, data_dir, warehouse.root)


def test_scorecard_matches_brute_force(developed, expected):
    rows = []
    for name in expected.selected:
        feature = expected.features[name]
        bads = Counter(
            label
            for label, outcome in zip(feature.labels, expected.outcomes)
            if outcome
        )
        for label, n in Counter(feature.labels).items():
            shares = (n / len(feature.labels), bads[label] / n)
            rows.append(
                (
                    name,
                    label,
                    n,
                    bads[label],
                    *shares,
                    feature.woe[label],
                    expected.points(name, label),
                )
            )
    warehouse, _ = developed
    assert len(expected.selected) > 5
    assert_same_rows(warehouse.read("scorecard").drop("iv"), rows)
    information_values = [
        (name, feature.iv) for name, feature in expected.features.items()
    ]
    assert_same_rows(
        warehouse.read("feature_iv").select("feature", "iv"), information_values
    )
    selected_ivs = [row for row in information_values if row[0] in expected.selected]
    assert_same_rows(
        warehouse.read("scorecard").groupBy("feature").agg(F.round(F.sum("iv"), 4)),
        selected_ivs,
    )


def test_report_matches_brute_force(developed, expected, book):
    scored = expected.scored(book)
    a, b, *_ = brute_force.calibration(filter_labelled(scored, sample_role="oot"))
    rows = [
        (
            role,
            len(expected.selected),
            *quality(loans),
            pairwise_gini(loans, "credit_score"),
            *calibrated(loans, a, b),
        )
        for role, loans in segments_with_both_classes(scored, "sample_role").items()
    ]
    warehouse, report = developed
    assert_same_rows(report, rows)
    scores = [(loan["loan_id"], loan["score"], loan["pd"]) for loan in scored]
    assert_same_rows(warehouse.read("scores").select("loan_id", "score", "pd"), scores)


def test_scorecard_outperforms_bureau_score_on_holdout_samples(developed):
    by_role = {row.sample_role: row for row in developed[1].collect()}
    assert all(
        by_role[role].gini > by_role[role].gini_credit_score_only
        for role in ("test", "oot")
    )
    assert by_role["oot"].mean_pd_pit == pytest.approx(
        by_role["oot"].bads / by_role["oot"].n
    )


def test_saved_model_reproduces_scores(spark, data_dir, developed):
    warehouse, _ = developed
    assert load_card(warehouse).calibration.window == "oot"
    assert_same_rows(
        score_loans(spark, data_dir, model=warehouse.root), warehouse.read("scores")
    )
    with pytest.raises(ValueError, match="no trained card"):
        score_loans(spark, data_dir, model=warehouse.path("mistyped"))


@pytest.mark.parametrize("name", SMALL_TABLES)
def test_small_tables_are_exported_to_csv(developed, name):
    warehouse, _ = developed
    table = warehouse.read(name)
    assert not table.isEmpty()
    assert_same_rows(
        warehouse.read_csv(f"csv/{name}", table.schema), table, tolerance=0
    )


def test_run_producing_no_scorecard_clears_stale_outputs(
    spark, developed, tiny_dir, tmp_path, output
):
    small_sample_dir = write_inputs(
        tmp_path / "inputs",
        model_loans=read_input_arrow(tiny_dir, "model_loans").slice(0, 400),
    )
    previous_run = developed[0]
    warehouse = Warehouse(spark, output)
    warehouse.replace_all(
        {name: previous_run.read(name) for name in ("scores", *SMALL_TABLES)}
    )
    warehouse.write_document("model.json", previous_run.read_document("model.json"))
    assert (
        development.develop_scorecard(spark, small_sample_dir, output).collect() == []
    )
    assert [
        name for name in ("scores", *SMALL_TABLES) if not warehouse.read(name).isEmpty()
    ] == ["feature_iv"]
    assert json.loads(Path(output, "model.json").read_text())["features"] == []
    assert warehouse.read_document("validation_summary.json")["roles"] == {}


@pytest.mark.parametrize("typos", [20, MAX_LEVELS_IN_PLAN + 1])
def test_scorecard_saves_all_levels_in_same_format_at_any_cardinality(
    spark, output, typos
):
    kind_expr = f"CASE WHEN id < {typos} THEN 'typo ' || id WHEN id % 5 < 3 THEN 'SF' ELSE 'CO' END"
    sample = spark.range(100 * typos).selectExpr(
        f"{kind_expr} AS kind", f"INT(id % IF(kind = 'SF', 19, 4) = 0) AS {TARGET}"
    )
    trained = training.train(
        sample.withColumn("orig_year", lit(2010)),
        TrainingSettings(numeric=(), categorical=("kind",)),
    ).card
    save_card(Warehouse(spark, output), trained)
    entry = json.loads(Path(output, "model.json").read_text())["characteristics"][
        "kind"
    ]
    lines = [
        line
        for part in Path(output).glob("model.levels.json/*.json")
        for line in part.read_text().splitlines()
    ]
    assert (entry["levels"], entry["rare_levels_join"]) == (
        {"CO": "CO", "SF": "SF"},
        "SF",
    )
    assert {json.loads(line)["level"] for line in lines} == {
        f"typo {i}" for i in range(typos)
    }

    points = entry["points"]
    neutral_points = trained.neutral_points
    expected = {
        "CO": points["CO"],
        "SF": points["SF"],
        f"typo {typos - 1}": points["SF"],
        "new": neutral_points,
        None: neutral_points,
    }
    assert len(set(expected.values())) == 3
    new_loans = create_local_df(spark, [(level,) for level in expected], "kind string")
    for scorecard in (trained, load_card(Warehouse(spark, output))):
        assert (
            dict(
                scoring.apply_scorecard(new_loans, scorecard)
                .select("kind", "score")
                .collect()
            )
            == expected
        )


def test_individual_steps_match_end_to_end_development(
    spark, data_dir, developed, output
):
    full_run = developed[0]
    warehouse = Warehouse(spark, output)
    assert_same_rows(
        development.train_scorecard(spark, data_dir, output),
        full_run.read("scorecard"),
        tolerance=1e-6,
    )
    trained_model = warehouse.read_document("model.json")
    with pytest.raises(FileExistsError, match="another card"):
        calibrate_scorecard(spark, data_dir, output)
    assert not warehouse.exists("score_to_pd")
    for step in (validate_scorecard, calibrate_scorecard, build_chart_datasets):
        step(spark, data_dir, output, model=output)
    for name in SMALL_TABLES:
        assert_same_rows(warehouse.read(name), full_run.read(name), tolerance=1e-6)
    calibrated_model = warehouse.read_document("model.json")
    assert (
        calibrated_model["calibration"]
        and calibrated_model | {"calibration": None} == trained_model
    )
    columns = ["feature", "bin", "woe", "points"]
    assert_same_rows(
        warehouse.read("dash_scorecard").select(columns),
        full_run.read("scorecard").select(columns),
    )
    streamed = stream_score_psi(spark, data_dir, model=output).select(
        "orig_year", "orig_quarter", "avg_score"
    )
    assert_same_rows(
        streamed,
        warehouse.read("scores").groupBy("orig_year", "orig_quarter").avg("score"),
    )


def test_unadjusted_scorecard_is_calibrated_on_unadjusted_target(spark, data_dir, book):
    model = brute_force.ReferenceDevelopment(
        filter_labelled(book, RAW_TARGET, sample_role="train"), target=RAW_TARGET
    )
    oot_loans = filter_labelled(model.scored(book), RAW_TARGET, sample_role="oot")
    a, b, *_ = brute_force.calibration(oot_loans, RAW_TARGET)
    report = development.develop_scorecard(
        spark, data_dir, settings=TrainingSettings(target=RAW_TARGET)
    )
    expected = [(a, b, sum(loan[RAW_TARGET] for loan in oot_loans))]
    assert_same_rows(
        report.filter("sample_role = 'oot'").select("a", "b", "bads"), expected
    )


def test_training_on_empty_input_returns_empty_scorecard(spark, empty_dir):
    assert development.train_scorecard(spark, empty_dir).collect() == []


def test_refit_matches_brute_force_for_both_default_definitions(
    spark, data_dir, book, expected
):
    unadjusted = brute_force.ReferenceDevelopment(
        filter_labelled(book, RAW_TARGET, sample_role="train"), target=RAW_TARGET
    )
    rows = []
    for definition, model, target in (
        ("adjusted", expected, TARGET),
        ("unadjusted", unadjusted, RAW_TARGET),
    ):
        scored, features = model.scored(book), ",".join(sorted(model.selected))
        a, b, *_ = brute_force.calibration(
            filter_labelled(scored, target, sample_role="oot"), target
        )
        rows += [
            (
                definition,
                role,
                features,
                *size(loans),
                pairwise_gini(loans, "score"),
                *calibrated(loans, a, b),
            )
            for role, loans in segments_with_both_classes(scored, "sample_role").items()
        ]
    assert_same_rows(development.unadjusted_target_refit(spark, data_dir), rows)


def test_walk_forward_refit_matches_brute_force(spark, data_dir, book):
    rows = []
    for cutoff in (2011, 2015, 2019):
        train_loans = [
            loan for loan in filter_labelled(book) if loan["orig_year"] <= cutoff
        ]
        model = brute_force.ReferenceDevelopment(train_loans)
        oot_loans = model.scored(
            [loan for loan in book if cutoff < loan["orig_year"] <= cutoff + 4]
        )
        rows += [
            (
                cutoff,
                year,
                len(train_loans),
                ",".join(sorted(model.selected)),
                *quality(loans),
            )
            for year, loans in segments_with_both_classes(
                oot_loans, "orig_year"
            ).items()
        ]
    insufficient_data_cutoff = 2004
    assert_same_rows(
        development.walk_forward_refit(
            spark, data_dir, (insufficient_data_cutoff, 2011, 2015, 2019)
        ),
        rows,
    )
