"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import gzip
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from oddsmith.operators import labels, scoring
from oddsmith.operators.updates import overlay, updated_histories
from oddsmith.plans import (
    binning,
    charts,
    ingest,
    outcomes,
    quality,
    reporting,
    validation,
)
from oddsmith.plans.books import ModelingPortfolio, RawPortfolio
from oddsmith.runtime import MAX_BROADCAST_ROWS, materialize
from oddsmith.sources.warehouse import Warehouse
from oddsmith.streaming.performance import stream_performance_load
from tests.builders import to_delimited_line, make_model_loan, monthly, write_inputs
from tests.workload import measure_workload

# The JVM never JIT-compiles methods above this size, so they always run interpreted.
JIT_LIMIT_BYTES = 8000


@pytest.fixture
def plan(capsys):
    def get_explain_output(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return get_explain_output


def test_scoring_has_no_shuffle_join_or_python_udf(spark, tiny_dir, plan):
    portfolio = ModelingPortfolio(spark, tiny_dir)
    plan_text = plan(
        scoring.build_scores_table(
            portfolio.loans, portfolio.catalogue.cards["champion"]
        )
    )
    assert not re.search("Exchange|Join|Python", plan_text)


def test_generated_methods_stay_below_jit_limit(spark, tiny_dir, plan):
    raw_portfolio = RawPortfolio(spark, tiny_dir)
    modeling_portfolio = ModelingPortfolio(spark, tiny_dir)
    scores_df = scoring.build_scores_table(
        modeling_portfolio.loans, modeling_portfolio.catalogue.cards["champion"]
    )
    for df in (
        raw_portfolio.loans,
        raw_portfolio.performance,
        scores_df,
        binning.assign_bins(spark, tiny_dir),
    ):
        assert (
            max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan(df, "codegen"))))
            < JIT_LIMIT_BYTES
        )


def test_window_events_prunes_columns_and_shuffles_once(spark, tiny_dir, plan):
    plan_text = plan(outcomes.window_events(spark, tiny_dir))
    (read_schema,) = re.findall("ReadSchema: struct<(.*)>", plan_text)
    assert len(read_schema.split(",")) == 8
    assert len(re.findall(r"\(\d+\) Exchange", plan_text)) == 1


def test_loan_age_filter_is_pushed_down(spark, tiny_dir, plan):
    plan_text = plan(
        labels.aggregate_window_events(ingest.typed_performance(spark, tiny_dir))
    )
    assert re.search(r"PushedFilters: .*LessThanOrEqual\(loan_age,24\)", plan_text)


def test_rule_violations_plan_has_no_join(spark, tiny_dir, plan):
    assert "Join" not in plan(quality.rule_violations(spark, tiny_dir))


@pytest.mark.parametrize(
    "query",
    [
        outcomes.model_base_summary,
        outcomes.label_horizon_sweep,
        binning.categorical_bins,
        validation.servicer_backtest,
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_join(spark, tiny_dir, plan, query):
    assert not re.search("Cartesian|NestedLoop", plan(query(spark, tiny_dir)))


def test_aqe_uses_skew_join_when_updates_exceed_broadcast_limit(spark, plan):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 64)
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    performance_df = session.range(0, 90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'hot', STRING(id)) AS loan_id",
        "date_from_unix_date(INT(id % 3)) AS period_month",
        "id",
    )
    merged_df = overlay(
        performance_df,
        materialize(performance_df.filter("id % 3 = 1")),
        MAX_BROADCAST_ROWS + 1,
    )
    assert len(merged_df.collect()) == 90_000
    assert "skew=true" in plan(merged_df)


@pytest.mark.parametrize(
    ("merge", "rows"), [(overlay, 90_001), (updated_histories, 60_001)]
)
def test_duplicate_rows_do_not_skew_partitions_when_updates_exceed_broadcast_limit(
    spark, merge, rows
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    # Use thresholds several times the compressed size of the duplicate rows alone.
    for setting in (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "50k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    performance_df = session.range(0, 90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 'hot', STRING(id)) AS loan_id",
        "date_from_unix_date(INT(id % 3)) AS period_month",
    )
    new_month_df = session.sql("SELECT 'hot', DATE'2020-01-01'")
    updates_df = materialize(
        performance_df.filter("unix_date(period_month) = 1").union(new_month_df)
    )
    merged_df = merge(performance_df, updates_df, MAX_BROADCAST_ROWS + 1)
    partition_sizes = [
        row["count"]
        for row in merged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == rows and max(partition_sizes) < 10_000


def test_skewed_month_partition_is_written_by_multiple_tasks(spark, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    # Use an advisory size several times the compressed size of the duplicate rows alone.
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    performance_df = session.range(0, 90_000, numPartitions=16).selectExpr(
        "IF(id % 3 = 0, 'hot', STRING(id)) AS loan_id",
        "add_months(DATE'2020-01-01', INT(IF(id % 3 = 0, 0, 1 + id % 40))) AS period_month",
    )
    Warehouse(session, output).replace("performance", performance_df)
    skewed_partition, regular_partition = (
        Path(output, "performance", f"period_month=2020-0{month}-01")
        for month in (1, 2)
    )
    rows_per_file = [
        pq.read_metadata(file).num_rows for file in skewed_partition.glob("*.parquet")
    ]
    assert sum(rows_per_file) == 30_000 and max(rows_per_file) < 15_000
    assert len(list(regular_partition.glob("*.parquet"))) == 1


@pytest.mark.parametrize("as_gzip", [False, True], ids=["parquet", "gzip"])
@pytest.mark.parametrize(
    "load", [ingest.typed_performance, stream_performance_load], ids=["batch", "stream"]
)
def test_performance_load_scans_input_once(spark, tmp_path, output, load, as_gzip):
    records = [monthly(f"L10Q1-{i}", f"2011{i % 3 + 1:02d}") for i in range(2000)]
    records.append(monthly("L10Q1", "soon"))
    if as_gzip:
        (tmp_path / "perf_raw.txt").mkdir()
        text = "\n".join(to_delimited_line("perf", record) for record in records)
        (tmp_path / "perf_raw.txt" / "all.txt.gz").write_bytes(
            gzip.compress(text.encode())
        )
    else:
        write_inputs(tmp_path, perf_raw=records)
    assert (
        len(records)
        <= measure_workload(spark, lambda: load(spark, str(tmp_path), output)).read
        < 1.01 * len(records)
    )
    rejected_df = (
        Warehouse(spark, output)
        .read("performance_rejected")
        .select("monthly_reporting_period", "reject_reason")
    )
    assert rejected_df.collect() == [("soon", "unreadable reporting month")]


@pytest.mark.parametrize(
    ("report", "scans"),
    [
        (reporting.build_dashboard_tables, 2),
        (charts.viz_score_psi, 1),
        (validation.state_validation, 1),
    ],
)
def test_reports_avoid_redundant_portfolio_scans(
    spark, tiny_dir, tmp_path, report, scans
):
    loans = [
        make_model_loan(i, target=i % 2, property_state="CA") for i in range(10_000)
    ]
    input_dir = write_inputs(tmp_path, cards_from=tiny_dir, model_loans=loans)
    assert (
        measure_workload(spark, lambda: report(spark, input_dir).collect()).read
        // len(loans)
        == scans
    )
