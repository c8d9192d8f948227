"""Tests that streaming results match batch results regardless of input order, batching or interruptions."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from oddsmith.sources import layers
from oddsmith.sources.files import Folder
from oddsmith.sources.layers import LayeredTable
from oddsmith.sources.warehouse import Warehouse
from oddsmith.streaming.performance import stream_performance_load, stream_window_events
from oddsmith.streaming.runner import Pace
from oddsmith.streaming.scoring import (
    stream_feature_drift,
    stream_score_loans,
    stream_score_psi,
)
from oddsmith.streaming.updates import message_table, stream_update_upsert
from tests import odd_rows
from tests.builders import (
    add_input_file,
    to_arrow_table,
    monthly,
    read_input_arrow,
    update,
    write_inputs,
)
from tests.compare import assert_matches_statement, run_statement
from tests.faults import stopped_at
from tests.workload import bytes_read_by_task, measure_workload

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)


def random_three_way_split(input_dir: str, table_name: str) -> list[pa.Table]:
    """Split a table into three random parts. Training loans come first, as the drift baseline needs them."""
    table = to_arrow_table(
        table_name,
        read_input_arrow(input_dir, table_name).to_pylist()
        + odd_rows.TABLES[table_name],
    )
    table = table.take(np.random.default_rng(1).permutation(table.num_rows))
    if table_name == "model_loans":
        is_train = pc.field("sample_role") == "train"
        non_train = table.filter(~is_train)
        return [table.filter(is_train), non_train.slice(0, 500), non_train.slice(500)]
    split_size = table.num_rows // 3
    return [
        table.slice(0, split_size),
        table.slice(split_size, split_size),
        table.slice(2 * split_size),
    ]


def delete_last_commit(output: str) -> None:
    """Delete each checkpoint's last commit to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in Path(output).glob("_checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def test_streamed_panel_matches_typed_performance_after_replay(spark, tmp_path, output):
    input_dir = write_inputs(tmp_path / "inputs", perf_raw=odd_rows.PERFORMANCE_RECORDS)
    warehouse = Warehouse(spark, output)
    stream_performance_load(spark, input_dir, output)
    delete_last_commit(output)
    stream_performance_load(spark, input_dir, output)
    columns = run_statement(input_dir, "typed_performance").column_names
    assert_matches_statement(
        warehouse.read("performance").select(columns), input_dir, "typed_performance"
    )
    assert [
        row.monthly_reporting_period
        for row in warehouse.read("performance_rejected").collect()
    ] == ["201213"]
    assert Path(output, "performance", "period_month=2010-05-01").is_dir()


def test_single_month_partition_is_written_by_multiple_tasks(spark, tmp_path, output):
    for file_index in range(8):
        records = [monthly(f"L26Q1{file_index}-{i}", "202603") for i in range(2000)]
        add_input_file(tmp_path / "inputs", "perf_raw", records)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    stream_performance_load(session, str(tmp_path / "inputs"), output)
    assert (
        len(list(Path(output).glob("performance/period_month=2026-03-01/*.parquet")))
        > 2
    )


def test_no_task_rereads_entire_input_split(spark, tmp_path, output):
    records = [
        monthly(f"L10Q1-{i}", f"{year}01")
        for i in range(500)
        for year in range(1980, 2020)
    ]
    input_dir = write_inputs(tmp_path / "inputs", perf_raw=records)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 64)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "20k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    original_conf = session.conf.getAll
    bytes_per_task = bytes_read_by_task(
        session, lambda: stream_performance_load(session, input_dir, output)
    )
    assert max(bytes_per_task) < sum(bytes_per_task) / 10
    assert session.conf.getAll == original_conf
    assert_matches_statement(
        stream_performance_load(session, input_dir, output),
        input_dir,
        "monthly_quality",
    )


def test_batch_without_relevant_rows_leaves_loan_status_unchanged(spark, tmp_path):
    input_dir = write_inputs(tmp_path / "inputs", perf_raw=odd_rows.PERFORMANCE_RECORDS)
    add_input_file(
        input_dir, "perf_raw", [monthly("L10Q1", "202001", age=120, status="9")]
    )
    assert_matches_statement(
        stream_window_events(spark, input_dir, pace=ONE_FILE_PER_BATCH),
        input_dir,
        "loan_status",
    )


def test_stream_supports_single_file_source(spark, tiny_dir):
    assert_matches_statement(
        stream_score_loans(spark, tiny_dir), tiny_dir, "calibrated_pd"
    )


def test_empty_source_directory_returns_no_rows(spark, tmp_path):
    (tmp_path / "perf_raw.parquet").mkdir()
    assert stream_window_events(spark, str(tmp_path)).collect() == []


def make_restatements(start_id: int, count: int) -> list[dict]:
    """Build update messages in which every third one has the same loan-month key."""
    update_ids = range(start_id, start_id + count)
    return [
        update(update_id, 1, monthly(f"L10Q1-{update_id % 3 and update_id}", "201101"))
        for update_id in update_ids
    ]


@pytest.mark.parametrize(
    ("stream", "table"),
    [(stream_update_upsert, "perf_updates"), (stream_window_events, "perf_raw")],
)
def test_single_row_batch_io_is_independent_of_history_size(
    spark, tmp_path, output, stream, table
):
    input_dir, metrics = str(tmp_path / "inputs"), []
    for history_size in (300, 2700):
        add_input_file(input_dir, table, make_restatements(history_size, history_size))
        stream(spark, input_dir, output)
        add_input_file(input_dir, table, make_restatements(0, 1))
        metrics.append(
            measure_workload(spark, lambda: stream(spark, input_dir, output))
        )
    assert metrics[0] == metrics[1] and metrics[0].read <= 2 and metrics[0].written == 1


def test_hot_key_versions_are_distributed_across_partitions(spark, tmp_path, output):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    latest_df = stream_update_upsert(
        session, write_inputs(tmp_path, perf_updates=make_restatements(0, 3000)), output
    )
    assert latest_df.filter("loan_id = 'L10Q1-0'").select(
        "update_id", "versions"
    ).collect() == [(2997, 1000)]
    partition_counts_df = (
        message_table(Warehouse(session, output))
        .read()
        .groupBy(spark_partition_id())
        .count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 500


def test_compacted_layer_directories_are_reused_only_after_full_cycle(
    spark, output, monkeypatch
):
    monkeypatch.setattr(layers, "LAYERS_PER_LEVEL", 3)
    table = LayeredTable(
        Warehouse(spark, output), "numbers", spark.range(0).schema, DataFrame.distinct
    )
    snapshots = []
    for batch_id in range(11):
        table.add(spark.range(batch_id, batch_id + 2, numPartitions=1))
        snapshots.append(table.read())
        for snapshot_id in {batch_id, max(batch_id - 3, 0)}:
            assert sorted(
                row.id for row in snapshots[snapshot_id].select("id").collect()
            ) == list(range(snapshot_id + 2))
    expected_layer_dirs = (
        4 + 2 + 1
    )  # By level: two directory sets, one set and a single layer
    assert len(list(Path(output).glob("numbers/layer-*"))) == expected_layer_dirs


@pytest.mark.parametrize(
    "stream", [stream_score_loans, stream_score_psi, stream_feature_drift]
)
def test_restart_with_different_scorecard_raises(
    spark, tiny_dir, tmp_path, output, stream
):
    input_dir = write_inputs(
        tmp_path / "inputs", cards_from=tiny_dir, model_loans=odd_rows.MODEL_LOANS
    )
    stream(spark, input_dir, output)
    points = read_input_arrow(input_dir, "card_points")
    modified_points = points.set_column(
        points.column_names.index("points"), "points", pc.add(points["points"], 1)
    )
    pq.write_table(modified_points, f"{input_dir}/card_points.parquet")
    with pytest.raises(FileExistsError, match="another card"):
        stream(spark, input_dir, output)


def test_load_interrupted_during_publish_recovers_without_duplicates(
    spark, tmp_path, output
):
    input_dir = write_inputs(tmp_path / "inputs", perf_raw=odd_rows.PERFORMANCE_RECORDS)
    initial_quality = stream_performance_load(spark, input_dir, output).toArrow()
    add_input_file(input_dir, "perf_raw", odd_rows.PERFORMANCE_RECORDS)
    with stopped_at(Folder, "move", after=2):
        stream_performance_load(spark, input_dir, output)
    assert (
        pq.read_table(f"{output}/monthly_quality").to_pylist()
        == initial_quality.to_pylist()
    )
    assert_matches_statement(
        stream_performance_load(spark, input_dir, output), input_dir, "monthly_quality"
    )
    assert Warehouse(spark, output).read("performance").count() == 2 * (
        len(odd_rows.PERFORMANCE_RECORDS) - 1
    )
