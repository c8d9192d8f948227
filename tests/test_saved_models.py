"""Test saved scorecards on other portfolios, and their published reports, against a brute-force reference."""

from __future__ import annotations

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Callable
from dataclasses import replace
from pathlib import Path
from statistics import fmean, quantiles

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from oddsmith.cli import main
from oddsmith.config import TARGET
from oddsmith.model.bins import CategoricalBins, RareLevels
from oddsmith.model.scorecard import Characteristic, Scorecard
from oddsmith.operators import training
from oddsmith.plans import validation
from oddsmith.plans.calibration import calibrate_scorecard
from oddsmith.plans.reporting import build_dashboard_tables
from oddsmith.plans.saved_models import publish_saved_model, revalidate_saved_model
from oddsmith.runtime import run_concurrently
from oddsmith.sources.cards import load_card, save_card
from oddsmith.sources.files import Folder
from oddsmith.sources.warehouse import Warehouse
from oddsmith.streaming.scoring import stream_score_psi
from tests import brute_force
from tests.brute_force import filter_labelled
from tests.builders import read_input_arrow, write_inputs
from tests.compare import assert_same_rows, records, run_statement
from tests.faults import stopped_at

CHARTS = "target_story gini_by_vintage score_psi rank_ordering calibration csi points_range scorecard state".split()
DASHBOARDS = "vintage score_bands score_distribution csi scorecard state".split()


def reference_stability_index(
    expected: list[dict], actual: list[dict], get_bin: Callable[[dict], object]
) -> float:
    expected_counts, actual_counts = (
        Counter(map(get_bin, loans)) for loans in (expected, actual)
    )
    shares = [
        (
            max(expected_counts[key] / len(expected), 1e-4),
            max(actual_counts[key] / len(actual), 1e-4),
        )
        for key in expected_counts | actual_counts
    ]
    return sum((a - e) * math.log(a / e) for e, a in shares)


def status(stability_index: float) -> str:
    return (
        "stable"
        if stability_index < 0.1
        else "monitor" if stability_index < 0.25 else "significant shift"
    )


def by_year(loans: list[dict]) -> dict[int, list[dict]]:
    years = sorted({loan["orig_year"] for loan in loans})
    return {
        year: [loan for loan in loans if loan["orig_year"] == year] for year in years
    }


def file_mtimes(directory: str) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


class ReferenceCard:
    """Brute-force scorecard that measures drift against the training split of its development portfolio."""

    def __init__(self, sample: list[dict], book: list[dict]):
        self.model = brute_force.ReferenceDevelopment(sample)
        self.scored = self.model.scored(book)
        self.train = [loan for loan in self.scored if loan["sample_role"] == "train"]
        self.cuts = sorted(
            set(
                quantiles(
                    [loan["score"] for loan in self.train], n=10, method="inclusive"
                )
            )
        )
        self._train_points = {
            feature: self._mean_points(self.train, feature)
            for feature in self.model.selected
        }

    def psi(self, loans: list[dict]) -> float:
        return reference_stability_index(
            self.train, loans, lambda loan: bisect_left(self.cuts, loan["score"])
        )

    def csi(self, loans: list[dict], feature: str) -> float:
        return reference_stability_index(
            self.train, loans, lambda loan: self.model.binners[feature](loan[feature])
        )

    def shift(self, loans: list[dict], feature: str) -> float:
        return self._mean_points(loans, feature) - self._train_points[feature]

    def _mean_points(self, loans: list[dict], feature: str) -> float:
        return fmean(
            self.model.points(feature, self.model.binners[feature](loan[feature]))
            for loan in loans
        )


@pytest.fixture(scope="module")
def plain(sample, book) -> ReferenceCard:
    return ReferenceCard(sample, book)


@pytest.fixture(scope="module")
def reviewed(spark, data_dir):
    warehouse = Warehouse(spark)
    return warehouse, revalidate_saved_model(spark, data_dir, warehouse.root).toArrow()


@pytest.fixture(scope="module")
def model(reviewed) -> str:
    return reviewed[0].path("development").removeprefix("file:")


@pytest.fixture
def no_training(monkeypatch, model):
    monkeypatch.delattr(training, "train")


@pytest.fixture(scope="module")
def riskier_dir(tmp_path_factory, data_dir) -> str:
    """Return an input directory holding the non-training loans with credit scores lowered by 150."""
    loans = read_input_arrow(data_dir, "model_loans").filter(
        pc.field("sample_role") != "train"
    )
    lowered_scores = pc.subtract(loans["credit_score"], pa.scalar(150))
    loans = loans.set_column(
        loans.column_names.index("credit_score"), "credit_score", lowered_scores
    )
    return write_inputs(tmp_path_factory.mktemp("riskier"), model_loans=loans)


def test_revalidation_on_new_portfolio_matches_brute_force(data_dir, reviewed, plain):
    scored_loans = plain.model.scored(
        brute_force.prepare_loans(records(run_statement(data_dir, "model_base")))
    )
    old_calibration, new_calibration = (
        brute_force.calibration(filter_labelled(loans, sample_role="oot"))[:2]
        for loans in (plain.scored, scored_loans)
    )
    expected_rows, expected_csi = [], []
    for year, loans in by_year(scored_loans).items():
        labelled_loans, psi = filter_labelled(loans), plain.psi(loans)
        gini = brute_force.pairwise_gini(labelled_loans, "score")
        discrimination_metrics = (
            gini,
            None if gini is None else brute_force.ks_statistic(labelled_loans),
        )
        calibrated_pds = [
            fmean(brute_force.calibrated(loan["pd"], *params) for loan in loans)
            for params in (old_calibration, new_calibration)
        ]
        counts = (
            len(loans),
            len(labelled_loans),
            sum(loan[TARGET] for loan in labelled_loans),
        )
        expected_rows.append(
            (
                year,
                *counts,
                *discrimination_metrics,
                psi,
                status(psi),
                fmean(loan["pd"] for loan in loans),
                *calibrated_pds,
                *new_calibration,
            )
        )
        expected_csi += [
            (feature, year, plain.csi(loans, feature))
            for feature in plain.model.selected
        ]
    warehouse, report = reviewed
    assert_same_rows(report, expected_rows, tolerance=1e-8)
    assert_same_rows(warehouse.read("csi_by_vintage").drop("status"), expected_csi)
    expected_scores = [(loan["loan_id"], loan["score"]) for loan in scored_loans]
    assert_same_rows(
        warehouse.read("scores").select("loan_id", "score"), expected_scores
    )


def test_revalidation_changes_only_calibration(spark, reviewed, model):
    before, after = (
        warehouse.read_document("model.json")
        for warehouse in (Warehouse(spark, model), reviewed[0])
    )
    assert {key for key in before if before[key] != after[key]} == {"calibration"}
    assert after["calibration"]["a"] == reviewed[1]["a"][0].as_py()
    assert (
        reviewed[0].read_document("validation_summary.json")["features"]
        == before["features"]
    )


def test_steps_run_individually_without_modifying_saved_model(
    spark, data_dir, reviewed, model, output, no_training
):
    original_mtimes = file_mtimes(model)
    with pytest.raises(ValueError, match="no current results of: score"):
        revalidate_saved_model(spark, data_dir, output, model, steps=["validate"])
    score_only_report = revalidate_saved_model(
        spark, data_dir, output, model, steps=["score"]
    ).toArrow()
    assert (
        score_only_report["new_pd_pit"].null_count == score_only_report.num_rows
        and not Path(output, "score_bands").exists()
    )
    with pytest.raises(ValueError, match="no current results of: validate, calibrate"):
        publish_saved_model(spark, data_dir, model=output)
    main(
        [
            "revalidate_saved_model",
            "--input",
            "unread",
            "--model",
            model,
            "--output",
            output,
            "--steps",
            "calibrate",
        ]
    )
    assert_same_rows(
        revalidate_saved_model(spark, "unread", output, model, steps=["validate"]),
        reviewed[1],
    )
    publish_saved_model(spark, "unread", output, model=output)
    published_df = (
        Warehouse(spark, output).read("dash_vintage").dropna(subset="orig_year")
    )
    assert_same_rows(
        published_df.select("orig_year", "score_psi"),
        reviewed[1].select(["orig_year", "psi"]),
    )
    with pytest.raises(FileExistsError, match="another output"):
        revalidate_saved_model(spark, data_dir, model, output)
    assert file_mtimes(model) == original_mtimes


def test_drift_uses_development_baseline_when_portfolio_has_no_training_loans(
    spark, riskier_dir, model, plain
):
    vintages = by_year(
        plain.model.scored(
            brute_force.prepare_loans(
                records(read_input_arrow(riskier_dir, "model_loans"))
            )
        )
    )
    warehouse = Warehouse(spark)
    deciles, psi, csi, shifts, streaming_psi, _ = run_concurrently(
        spark,
        lambda: validation.score_deciles(spark, riskier_dir, model)
        .orderBy("band")
        .collect(),
        lambda: validation.score_psi(spark, riskier_dir, model)
        .select("orig_year", "psi", "status")
        .collect(),
        lambda: validation.feature_csi(spark, riskier_dir, model)
        .filter("feature = 'credit_score'")
        .collect(),
        lambda: validation.score_shift_attribution(spark, riskier_dir, model).collect(),
        lambda: stream_score_psi(spark, riskier_dir, model=model).collect(),
        lambda: build_dashboard_tables(spark, riskier_dir, warehouse.root, model),
    )
    assert [row.upper_cut for row in deciles] == [*plain.cuts, None]
    assert sum(row.train_loans for row in deciles) == len(plain.train)
    assert_same_rows(
        psi,
        [
            (year, plain.psi(loans), "significant shift")
            for year, loans in vintages.items()
        ],
    )
    expected_csi = [
        (year, plain.csi(loans, "credit_score")) for year, loans in vintages.items()
    ]
    assert_same_rows([(row.orig_year, row.csi) for row in csi], expected_csi)
    expected_shifts = [
        (
            year,
            feature,
            plain.shift(loans, feature),
            sum(plain.shift(loans, name) for name in plain.model.selected),
        )
        for year, loans in vintages.items()
        for feature in plain.model.selected
    ]
    assert_same_rows([(*row[:2], *row[-2:]) for row in shifts], expected_shifts)
    for row in streaming_psi:
        quarter_loans = [
            loan
            for loan in vintages[row.orig_year]
            if loan["orig_quarter"] == row.orig_quarter
        ]
        assert row.psi == pytest.approx(plain.psi(quarter_loans))
    scorecard_columns = ["feature", "bin", "woe", "pct_pop", "points"]
    saved_scorecard_df = Warehouse(spark, model).read("scorecard")
    assert_same_rows(
        warehouse.read("dash_scorecard").select(scorecard_columns),
        saved_scorecard_df.select(scorecard_columns),
    )


def test_calibrated_champion_retains_baseline_on_new_portfolio(
    spark, data_dir, riskier_dir, output
):
    calibrate_scorecard(spark, data_dir, output)
    band_columns = ["band", "upper_cut", "train_loans"]
    riskier_deciles_df = validation.score_deciles(spark, riskier_dir, output)
    assert_same_rows(
        riskier_deciles_df.select(band_columns),
        run_statement(data_dir, "score_deciles").select(band_columns),
    )


def test_monitoring_rejects_model_without_baseline(spark, data_dir, model, output):
    save_card(
        Warehouse(spark, output),
        replace(load_card(Warehouse(spark, model)), baseline=None),
    )
    for job in (
        validation.validate_scorecard,
        revalidate_saved_model,
        stream_score_psi,
    ):
        with pytest.raises(ValueError, match="without its baseline"):
            job(spark, data_dir, model=output)


def test_fact_sheet_matches_brute_force_with_edge_case_display_names(
    spark, model, plain, output, no_training
):
    reference_model = plain.model
    original_mtimes = file_mtimes(model)
    display_names = dict.fromkeys(
        reference_model.selected[:2], 'Shared, "quoted"\nname'
    ) | {reference_model.selected[2]: ""}
    sorted_ivs = sorted(
        {reference_model.features[name].iv for name in reference_model.selected},
        reverse=True,
    )
    expected_rows = []
    for name in reference_model.selected:
        feature = reference_model.features[name]
        points = [
            reference_model.points(name, label)
            for label in reference_model.features[name].woe
        ]
        csi_by_year = {
            year: plain.csi(loans, name)
            for year, loans in by_year(plain.scored).items()
        }
        importance_stats = (
            sorted_ivs.index(feature.iv) + 1,
            feature.iv,
            reference_model.terms[name][0],
        )
        points_stats = (
            len(points),
            min(points),
            max(points),
            max(points) - min(points),
        )
        csi_stats = (
            round(feature.csi, 3),
            max(csi_by_year.values()),
            max(csi_by_year, key=csi_by_year.get),
        )
        expected_rows.append(
            (
                name,
                display_names.get(name, name),
                *importance_stats,
                *points_stats,
                *csi_stats,
            )
        )
    assert_same_rows(
        publish_saved_model(spark, "unread", output, model, display_names),
        expected_rows,
        tolerance=1e-6,
    )
    assert file_mtimes(model) == original_mtimes
    assert {path.name for path in Path(output, "charts").iterdir()} == {
        f"viz_{chart}" for chart in CHARTS
    }
    assert all(
        Path(output, f"dash_{name}").exists() and Path(output, "export", name).exists()
        for name in DASHBOARDS
    )
    for chart in ("csi", "points_range", "scorecard"):
        assert any(
            "Shared" in part_file.read_text()
            for part_file in Path(output, "charts", f"viz_{chart}").glob("*.csv")
        )


def test_publish_without_model_trains_scorecard_and_applies_display_names(
    spark, tiny_dir, output
):
    display_names = {
        row["feature"]: row["display_name"]
        for row in records(read_input_arrow(tiny_dir, "feature_bins"))
    }
    fact_sheet = publish_saved_model(spark, tiny_dir, output).collect()
    assert fact_sheet and all(
        row.display_name == (display_names[row.feature] or row.feature)
        for row in fact_sheet
    )
    outcome_columns = [
        "orig_year",
        "loans",
        "bad_rate",
        "bad_rate_unadjusted",
        "pct_ever_forbearance",
    ]
    published_df = Warehouse(spark, output).read("dash_vintage")
    assert_same_rows(
        published_df.select(outcome_columns),
        run_statement(tiny_dir, "dash_vintage").select(outcome_columns),
    )


def test_jobs_return_no_rows_without_scorecard(spark, empty_dir):
    jobs = [
        lambda job=job: job(spark, empty_dir).collect()
        for job in (revalidate_saved_model, publish_saved_model)
    ]
    assert run_concurrently(spark, *jobs) == [[], []]


@pytest.mark.parametrize(
    ("owner", "step", "survivor"),
    [(Warehouse, "publish", "old"), (Folder, "move", "new")],
)
def test_scorecard_save_is_atomic_when_interrupted(
    spark, output, owner, step, survivor
):
    def make_scorecard(version: str) -> Scorecard:
        bins = CategoricalBins(
            "kind", {version: version}, RareLevels(version, (f"rare and {version}",))
        )
        return Scorecard((Characteristic(bins, -1.0, {version: 1}),))

    save_card(Warehouse(spark, output), make_scorecard("old"))
    with stopped_at(owner, step):
        save_card(Warehouse(spark, output), make_scorecard("new"))
    assert load_card(Warehouse(spark, output)) == make_scorecard(survivor)
