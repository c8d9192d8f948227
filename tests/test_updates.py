"""Tests for upserting updates into the stored panel and labels across batches and restarts."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from oddsmith.operators.cleaning import clean_updates
from oddsmith.operators.labels import latest_month, loan_outcomes
from oddsmith.plans import updates
from oddsmith.plans.ingest import load_deliveries, typed_performance
from oddsmith.sources.files import Folder
from oddsmith.sources.warehouse import Warehouse
from tests.builders import (
    to_input_df,
    to_delimited_line,
    make_file_lines,
    monthly,
    make_origination,
    update,
    write_inputs,
)
from tests.compare import assert_same_rows
from tests.workload import measure_workload

LOANS = [
    make_origination("L10Q1 cured"),
    make_origination("L10Q1 soured"),
    make_origination("L10Q1 earlier"),
    make_origination("L24Q1 matures", first_payment_date="202405"),
]
PANEL = [
    monthly("L10Q1 cured", "201101", age=11, status="3"),
    monthly("L10Q1 cured", "201101", age=11, status="4"),
    monthly("L10Q1 soured", "201101", age=11),
    monthly("L10Q1 earlier", "201102", age=12, status="4"),
    monthly(None, "201101"),
    monthly("L24Q1 matures", None),
    monthly("L24Q1 matures", "202603", age=23),
]
UPDATES = [
    update(1, 9, monthly("L10Q1 cured", "201101", age=11, status="0")),
    update(5, 3, monthly("L10Q1 soured", "201101", age=11, status="3")),
    update(7, 3, monthly(None, "201101")),
    update(2, 1, monthly("L10Q1 cured", "201101", age=11, status="9")),
    update(4, 3, monthly("L10Q1 soured", "201101", age=11, status="1")),
    update(5, 3, monthly("L10Q1 soured", "201101", age=11, status="3")),
    update(3, 3, monthly("L10Q1 earlier", "201101", age=11, status="3")),
    update(6, 3, monthly("L26Q1 new", "202604")),
    update(8, 3, monthly("L26Q1 new", "April")),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("updates"),
        orig_raw=LOANS,
        perf_raw=PANEL,
        perf_updates=UPDATES,
    )


def test_repeated_upserts_keep_files_compacted_and_sorted(spark, tmp_path, output):
    panel = [monthly(f"L10Q1-{i}", "201101") for i in range(50)]
    typed_performance(spark, write_inputs(tmp_path / "inputs", perf_raw=panel), output)
    for update_id in (30, 20, 10):
        batch_df = to_input_df(
            spark, "perf_updates", [update(update_id, 1, panel[update_id])]
        )
        updates.upsert_performance(
            Warehouse(spark, output), clean_updates(batch_df).typed
        )
    ids_per_file = [
        pq.read_table(file)["loan_id"].to_pylist()
        for file in Path(output).glob("performance/*/*.parquet")
    ]
    assert sorted(map(len, ids_per_file)) == [3, 47] and all(
        ids == sorted(ids) for ids in ids_per_file
    )


def test_relabelling_is_idempotent(spark, folder, output):
    label_changes = updates.relabel_after_updates(spark, folder, output).toArrow()
    files = set(Path(output).glob("loan_outcomes/*.parquet"))
    assert_same_rows(
        updates.relabel_after_updates(spark, folder, output), label_changes
    )
    assert files and set(Path(output).glob("loan_outcomes/*.parquet")) == files


def test_updates_merge_into_panel_loaded_by_another_job(
    spark, folder, tmp_path, output
):
    perf_lines = [
        to_delimited_line("perf", monthly("L10Q1 delivered", month))
        for month in ("201012", "201101")
    ]
    lines = make_file_lines(1, "perf_2010.txt", perf_lines) + make_file_lines(
        1, "orig_2010.txt", [to_delimited_line("orig", LOANS[0])]
    )
    updates.merge_performance_updates(spark, folder, output)
    load_deliveries(
        spark, write_inputs(tmp_path / "delivered", file_lines=lines), output
    )
    metrics = measure_workload(
        spark, lambda: updates.merge_performance_updates(spark, folder, output)
    )
    stored_df = spark.read.parquet(f"{output}/performance")
    assert sorted(row.update_id or 0 for row in stored_df.collect()) == [
        0,
        0,
        1,
        3,
        5,
        6,
    ]
    assert (
        len(
            {
                tuple(pq.read_schema(file).names)
                for file in Path(output).glob("performance/*/*.parquet")
            }
        )
        == 1
    )
    changed_partition_rows, rejected_rows = 5, 2
    assert metrics.written == changed_partition_rows + rejected_rows
