"""End-to-end tests from raw records to dashboards, on a synthetic portfolio large enough to train a scorecard."""

from __future__ import annotations

import random
from functools import partial
from pathlib import Path
from statistics import fmean

import pytest

from oddsmith.config import RAW_TARGET, TARGET, TrainingSettings
from oddsmith.plans import refresh
from oddsmith.runtime import run_concurrently
from oddsmith.sources.progress import Stage, run_stages
from oddsmith.sources.warehouse import Warehouse
from tests import brute_force, odd_rows
from tests.builders import (
    to_delimited_line,
    make_file_lines,
    monthly,
    make_origination,
    read_input_arrow,
    write_inputs,
)
from tests.compare import (
    assert_matches_statement,
    assert_same_rows,
    records,
    run_statement,
)
from tests.faults import stopped_at

MODEL_COLUMNS = (
    "gini",
    "avg_score",
    "avg_credit_score",
    "predicted_pd_ttc",
    "predicted_pd_pit",
)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    rng = random.Random(5)
    orig_records = list(odd_rows.ORIGINATIONS)
    perf_records = list(odd_rows.PERFORMANCE_RECORDS)
    for i in range(12_000):
        year = rng.choice([2010, 2010, 2011, 2011, 2012, 2017, 2020, 2025])
        loan_id = f"T{year - 2000}Q1{i}"
        credit_score = rng.choice([620, 700, 780])
        dti = rng.choice([20, 45])
        fields = {
            "credit_score": str(credit_score),
            "orig_dti": str(dti),
            "first_payment_date": f"{year}03",
        }
        orig_records.append(
            make_origination(
                loan_id, orig_interest_rate=rng.choice(["4.125", "4.5"]), **fields
            )
        )
        is_default = rng.random() < (800 - credit_score) / 1000 + dti / 500
        perf_records.append(
            monthly(loan_id, f"{year + 1}03", age=13, status="3" if is_default else "0")
        )
    return write_inputs(
        tmp_path_factory.mktemp("refresh"), orig_raw=orig_records, perf_raw=perf_records
    )


@pytest.fixture(scope="module")
def unbroken(spark, folder):
    warehouse = Warehouse(spark)
    return warehouse, refresh.full_refresh(spark, folder, warehouse.root).toArrow()


def test_report_matches_brute_force_reference(folder, unbroken):
    model_base = brute_force.prepare_loans(records(run_statement(folder, "model_base")))
    model = brute_force.ReferenceDevelopment(
        brute_force.filter_labelled(model_base, sample_role="train")
    )
    refresh_report = unbroken[0].read_document("refresh_report.json")
    assert refresh_report == {
        "has_card": True,
        "features": model.selected,
        "calibrated": True,
    }
    scored_loans = model.scored(model_base)
    a, b, *_ = brute_force.calibration(
        brute_force.filter_labelled(scored_loans, sample_role="oot")
    )
    expected = []
    for vintage in records(run_statement(folder, "vintage_default_rates")):
        loans = [
            loan for loan in scored_loans if loan["orig_year"] == vintage["orig_year"]
        ]
        metrics = [None] * len(MODEL_COLUMNS)
        if loans:
            metrics = [
                brute_force.pairwise_gini(loans, "score", TARGET),
                fmean(loan["score"] for loan in loans),
                fmean(
                    loan["credit_score"]
                    for loan in loans
                    if loan["credit_score"] is not None
                ),
                fmean(loan["pd"] for loan in loans),
                fmean(
                    brute_force.calibrated(brute_force.score_to_pd(loan["score"]), a, b)
                    for loan in loans
                ),
            ]
        expected.append(
            (
                vintage["orig_year"],
                vintage["loans"],
                vintage["labeled"],
                vintage["bads"],
                *metrics,
            )
        )
    assert_same_rows(
        unbroken[1].select(
            ["orig_year", "loans", "labeled_loans", "bads", *MODEL_COLUMNS]
        ),
        expected,
    )


def test_every_stage_writes_its_outputs(folder, unbroken):
    warehouse, report = unbroken
    statement_by_table = {"loans": "typed_loans", "dq_rules": "rule_report"}
    for table in (
        "loans",
        "dq_rules",
        "loan_outcomes",
        "vintage_default_rates",
        "model_base",
        "model_base_summary",
    ):
        assert_matches_statement(
            warehouse.read(table), folder, statement_by_table.get(table, table)
        )
    assert (
        warehouse.read("loans_rejected").count()
        == warehouse.read("performance_rejected").count()
        == 1
    )
    assert_same_rows(
        warehouse.read_csv("export/vintage", warehouse.read("dash_vintage").schema),
        report,
        tolerance=0,
    )
    assert (
        warehouse.read("dash_scorecard").dropna().count()
        == warehouse.read("scorecard").count()
        > 0
    )


def test_restart_skips_completed_stages(spark, folder, unbroken, output):
    written_files: set[Path] = set()
    for stage, downstream_table in (
        ("store_outcomes", "model_base"),
        ("store_calibration", "dash_vintage"),
    ):
        with stopped_at(refresh, stage):
            refresh.full_refresh(spark, folder, output)
        assert not Path(output, downstream_table).exists()
        written_files |= set(Path(output).rglob("*.parquet"))
    assert_same_rows(refresh.full_refresh(spark, folder, output), unbroken[1])
    assert all(file.exists() for file in written_files)


def test_delimited_files_and_raw_tables_produce_same_report(spark, folder, tmp_path):
    # Skip the leading edge-case rows: they contain empty strings, which delimited files cannot distinguish from null.
    raw_records = {
        kind: records(read_input_arrow(folder, f"{kind}_raw"))[100:]
        for kind in ("orig", "perf")
    }
    file_lines = [
        make_file_lines(
            1, f"{kind}_all.txt", [to_delimited_line(kind, row) for row in rows]
        )
        for kind, rows in raw_records.items()
    ]
    file_input_dir = write_inputs(
        tmp_path / "delivered", file_lines=file_lines[0] + file_lines[1]
    )
    table_input_dir = write_inputs(
        tmp_path / "tabled", orig_raw=raw_records["orig"], perf_raw=raw_records["perf"]
    )
    reports = run_concurrently(
        spark,
        *[
            partial(refresh.full_refresh, spark, input_dir)
            for input_dir in (file_input_dir, table_input_dir)
        ],
    )
    assert not reports[0].dropna().isEmpty()
    assert_same_rows(*reports)


def test_missing_scorecard_is_reported_and_outcomes_are_preserved(
    spark, tmp_path, output, caplog
):
    small_input_dir = write_inputs(
        tmp_path / "inputs",
        orig_raw=odd_rows.ORIGINATIONS,
        perf_raw=odd_rows.PERFORMANCE_RECORDS,
    )
    report = refresh.full_refresh(spark, small_input_dir, output).toArrow()
    assert (
        sum(report["loans"].to_pylist())
        == run_statement(small_input_dir, "typed_loans").num_rows
    )
    scorecard_columns = report.column_names[report.column_names.index("gini") :]
    assert all(report[name].null_count == report.num_rows for name in scorecard_columns)
    assert (
        Warehouse(spark, output).read_document("refresh_report.json")["has_card"]
        is False
    )
    assert "without a card" in caplog.text


def test_empty_input_produces_empty_report(spark, empty_dir):
    assert refresh.full_refresh(spark, empty_dir).collect() == []


def test_changed_inputs_rerun_affected_and_downstream_stages(spark, output):
    warehouse = Warehouse(spark, output)
    executed_stages = []

    def build_stages(
        settings: str, fit=lambda: executed_stages.append("fit")
    ) -> list[Stage]:
        load_stage, report_stage = (
            Stage(name, partial(executed_stages.append, name))
            for name in ("load", "report")
        )
        return [load_stage, Stage("fit", fit, settings), report_stage]

    run_stages(warehouse, "job", build_stages("old"))
    run_stages(warehouse, "job", build_stages("old"))
    assert executed_stages == ["load", "fit", "report"]
    with pytest.raises(ZeroDivisionError):
        run_stages(warehouse, "job", build_stages("new", fit=lambda: 1 / 0))
    run_stages(warehouse, "job", build_stages("old"))
    assert executed_stages == ["load", "fit", "report", "fit", "report"]


def test_changed_display_names_rebuild_only_reports(spark, folder, unbroken):
    warehouse, _ = unbroken
    score_files = warehouse.read("scores").inputFiles()
    refresh.full_refresh(
        spark, folder, warehouse.root, display_names={"credit_score": "Bureau score"}
    )
    chart_df = spark.read.csv(warehouse.path("charts/viz_points_range"), header=True)
    assert (
        dict(chart_df.select("feature", "display_name").collect())["credit_score"]
        == "Bureau score"
    )
    assert warehouse.read("scores").inputFiles() == score_files


def test_target_missing_from_model_base_fails_fast(spark, folder, output):
    with pytest.raises(ValueError, match="only the target"):
        refresh.full_refresh(
            spark, folder, output, settings=TrainingSettings(target=RAW_TARGET)
        )
    assert not Path(output).exists()


def test_stage_reruns_when_another_job_overwrites_its_table(spark, output):
    warehouse = Warehouse(spark, output)
    stages = [
        Stage(
            "numbers",
            lambda: warehouse.replace("numbers", spark.range(3)),
            tables=("numbers",),
        )
    ]
    run_stages(warehouse, "job", stages)
    warehouse.replace("numbers", spark.range(1))
    run_stages(warehouse, "job", stages)
    assert warehouse.read("numbers").count() == 3
