"""Tests for staging and loading delivered files. All files, including the malformed ones, are synthetic."""

from __future__ import annotations

import gzip
from collections import defaultdict
from pathlib import Path

import pytest

from oddsmith.plans import ingest
from oddsmith.sources.inputs import read_input
from oddsmith.sources.schemas import FILE_KINDS
from oddsmith.sources.staging import StagingArea
from oddsmith.sources.warehouse import Warehouse
from oddsmith.streaming.performance import stream_window_events
from tests.builders import (
    to_input_df,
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


def make_archive(
    archive_id: int, loans: int = 3, last_line: str | None = None
) -> list[dict]:
    ids = [f"A10Q1{archive_id}-{i}" for i in range(loans, 0, -1)]
    perf_lines = [
        to_delimited_line(
            "perf", monthly(loan, "201003", servicer_name=' "Söhne", Ltd ')
        )
        for loan in ids
    ]
    return [
        *make_file_lines(
            archive_id,
            "orig_2010.txt",
            [to_delimited_line("orig", make_origination(loan)) for loan in ids],
        ),
        *make_file_lines(
            archive_id,
            "perf_2010.txt",
            perf_lines if last_line is None else [*perf_lines, last_line],
        ),
    ]


def staged_file_mtimes(output: str) -> dict[Path, int]:
    return {
        file: file.stat().st_mtime_ns
        for file in sorted(Path(output).glob("files/kind=*/piece=*/*.gz"))
    }


@pytest.fixture(scope="module")
def accepted(data_dir) -> dict[str, list[dict]]:
    """Return the raw records of archives that pass the layout audit, keyed by file kind and parsed without Spark."""
    valid_archive_ids = {
        row["archive_id"]
        for row in records(run_statement(data_dir, "layout_audit"))
        if row["staged"]
    }
    lines = [
        row
        for row in records(read_input_arrow(data_dir, "file_lines"))
        if row["archive_id"] in valid_archive_ids
    ]
    return {
        kind: [
            {
                field: text or None
                for field, text in zip(fields, row["line"].split("|"), strict=True)
            }
            for row in lines
            if row["file_name"].startswith(f"{kind}_")
        ]
        for kind, fields in FILE_KINDS.items()
    }


@pytest.mark.parametrize(
    ("kind", "scan"),
    [("orig", ingest.scan_origination), ("perf", ingest.scan_performance)],
)
def test_staged_records_round_trip_unchanged(spark, data_dir, accepted, kind, scan):
    assert_same_rows(
        scan(spark, data_dir), [record.values() for record in accepted[kind]]
    )


def test_load_is_idempotent_and_matches_reference_sql_on_accepted_records(
    spark, data_dir, accepted, tmp_path, output
):
    raw_dir = write_inputs(
        tmp_path / "raw", orig_raw=accepted["orig"], perf_raw=accepted["perf"]
    )
    groups = defaultdict(list)
    for loan in records(run_statement(raw_dir, "typed_loans")):
        groups["loans", loan["orig_year"]].append(
            (loan["loan_id"], loan["orig_upb"], loan["first_payment_date"])
        )
    for record in records(run_statement(raw_dir, "typed_performance")):
        month = record["period_month"]
        groups["performance", month and month.year].append(
            (record["loan_id"], record["current_upb"], month)
        )
    expected = []
    for key, rows in groups.items():
        ids, balances, months = (
            [value for value in column if value is not None] for column in zip(*rows)
        )
        month_range = (min(months, default=None), max(months, default=None))
        expected.append(
            (
                *key,
                len(rows),
                len(set(ids)),
                sum(balances) if balances else None,
                *month_range,
            )
        )

    for _run in range(2):
        assert_same_rows(ingest.load_deliveries(spark, data_dir, output), expected)
    warehouse = Warehouse(spark, output)
    assert_matches_statement(warehouse.read("loans"), raw_dir, "typed_loans")
    assert_matches_statement(
        warehouse.read("vintage_sanity"), raw_dir, "vintage_sanity"
    )
    assert_matches_statement(warehouse.read("panel_sanity"), raw_dir, "panel_sanity")
    assert warehouse.read("loans").count() + warehouse.read(
        "loans_rejected"
    ).count() == len(accepted["orig"])


def test_large_file_is_staged_in_chunks_preserving_line_order(spark, output):
    lines = make_archive(1, loans=25)
    StagingArea(spark, output).stage(
        to_input_df(spark, "file_lines", lines[::-1]).repartition(5), lines_per_piece=10
    )
    assert len(staged_file_mtimes(output)) == 6
    text = b"".join(
        gzip.decompress(file.read_bytes()) for file in staged_file_mtimes(output)
    ).decode()
    assert text.splitlines() == [row["line"] for row in lines]


def test_restart_skips_already_staged_files_and_adds_new_ones(spark, output):
    staging_area = StagingArea(spark, output)
    staging_area.stage(to_input_df(spark, "file_lines", make_archive(1)))
    initial_mtimes = staged_file_mtimes(output)
    staging_area.stage(
        to_input_df(spark, "file_lines", make_archive(1) + make_archive(2))
    )
    assert initial_mtimes.items() <= staged_file_mtimes(output).items()
    assert len(staged_file_mtimes(output)) == 4
    assert staging_area.records("orig").count() == 6


def test_loads_only_current_archive_version_if_valid(spark, output):
    staging_area = StagingArea(spark, output)
    staging_area.stage(
        to_input_df(spark, "file_lines", make_archive(1) + make_archive(2))
    )
    staging_area.stage(
        to_input_df(
            spark,
            "file_lines",
            make_archive(1, loans=2) + make_archive(2, last_line="cut|short"),
        )
    )
    assert sorted(
        row.loan_sequence_number for row in staging_area.records("perf").collect()
    ) == ["A10Q11-1", "A10Q11-2"]


def test_rejected_archive_is_not_staged_or_loaded(spark, tmp_path, output):
    input_dir = write_inputs(tmp_path, file_lines=make_archive(1, last_line=""))
    assert ingest.load_deliveries(spark, input_dir, staging=output).count() == 0
    assert not staged_file_mtimes(output)


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    lines = make_archive(1, loans=200) + make_archive(2, last_line="")
    for row in lines:
        path = tmp_path / "deliveries" / str(row["archive_id"]) / row["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        with path.open("a", encoding="utf-8") as file:
            print(row["line"], file=file)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 4000)
    assert_same_rows(
        read_input(session, str(tmp_path), "file_lines"),
        [row.values() for row in lines],
    )


def test_reads_raw_records_from_gzipped_text(spark, tmp_path):
    perf_rows = [
        monthly("L10Q1", "201003", status="3"),
        monthly("L10Q2", "201006", servicer_name='"Quoted"'),
    ]
    (tmp_path / "perf_raw.txt").mkdir()
    text = "".join(to_delimited_line("perf", record) + "\n" for record in perf_rows)
    (tmp_path / "perf_raw.txt" / "perf_2010.txt.gz").write_bytes(
        gzip.compress(text.encode())
    )
    parquet_dir = write_inputs(tmp_path / "parquet", perf_raw=perf_rows)
    assert_matches_statement(
        ingest.typed_performance(spark, str(tmp_path)), parquet_dir, "typed_performance"
    )
    assert_matches_statement(
        stream_window_events(spark, str(tmp_path)), parquet_dir, "loan_status"
    )
