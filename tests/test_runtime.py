"""Tests for storage, the shared directory, bounded collects and the CLI."""

from __future__ import annotations

import re
import time
from pathlib import Path
from unittest.mock import Mock

import pytest

from oddsmith import cli, runtime
from oddsmith.plans.ingest import typed_loans
from oddsmith.sources.inputs import input_fingerprint
from oddsmith.sources.warehouse import Warehouse
from tests.builders import add_input_file, monthly, write_inputs
from tests.compare import assert_same_rows


def mock_session(master: str, shared_dir: str | None) -> Mock:
    spark = Mock()
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.conf.get.return_value = shared_dir
    return spark


def test_cluster_requires_and_uses_configured_shared_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(mock_session("yarn", None))
    spark = mock_session("yarn", "hdfs:///shared")
    runtime.get_shared_dir(spark)
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(runtime.collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(runtime.TooManyRowsError):
        runtime.collect_bounded(spark.range(4), 3, "numbers")


def test_concurrent_readers_share_one_computation(spark):
    class SlowComputation:
        @runtime.computed_once
        def value(self):
            time.sleep(0.2)
            return object()

    computation = SlowComputation()
    assert (
        len(set(runtime.run_concurrently(spark, *[lambda: computation.value] * 4))) == 1
    )


def test_csv_round_trip_preserves_strings_and_float_precision(spark, output):
    strings = [None, "", " ", " padded\t", '"', '""', 'a,"b"', "01: (640, 680]"]
    strings += ["a\nb", "a\r\nb", "a\rb", "\\", '\\"', "#x", "é住"]
    rows = [(text, text, (i + 1) / 3e17, None) for i, text in enumerate(strings)] + [
        (None, None, None, None)
    ]
    df = runtime.create_local_df(
        spark, rows, "first string, second string, fraction double, count bigint"
    )
    exported = Warehouse(spark, output).export_all(
        "export", {"full": df, "empty": df.limit(0)}
    )
    assert_same_rows(exported["full"], rows, tolerance=0)
    assert {row.fraction for row in exported["full"].collect()} == {
        row[2] for row in rows
    }
    assert exported["empty"].collect() == []


def test_rejects_output_dir_with_unmanaged_files(spark, tiny_dir, tmp_path):
    unmanaged_file = tmp_path / "loans" / "precious.txt"
    unmanaged_file.parent.mkdir()
    unmanaged_file.write_text("made up")
    with pytest.raises(FileExistsError):
        typed_loans(spark, tiny_dir, str(tmp_path))
    assert unmanaged_file.exists()


def test_fingerprint_changes_only_when_input_files_change(spark, tmp_path):
    input_dir = write_inputs(tmp_path, perf_raw=[monthly("L10Q1", "201001")])
    original_fingerprint = input_fingerprint(spark, input_dir, "perf_raw")
    assert input_fingerprint(spark, input_dir, "perf_raw") == original_fingerprint
    add_input_file(input_dir, "perf_raw", [monthly("L10Q1", "201002")])
    assert input_fingerprint(spark, input_dir, "perf_raw") != original_fingerprint


@pytest.mark.usefixtures("spark")
def test_cli_runs_job(tiny_dir, output, capsys):
    cli.main(["typed_loans", "--input", tiny_dir, "--output", output, "--show", "1"])
    assert "orig_quarter" in capsys.readouterr().out
    assert Path(output, "loans").is_dir()
    with pytest.raises(SystemExit):
        cli.main(["typed_loans", "--input", tiny_dir])


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert set(cli.discover_queries()) - set(re.findall(r"`(\w+)`", readme)) == set()
