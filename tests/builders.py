"""Builders for small test input tables. All loans, names and files are synthetic."""

from __future__ import annotations

import datetime
import shutil
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from oddsmith.sources.schemas import FILE_KINDS, INPUT_SCHEMAS

CARD_TABLES = ("feature_bins", "card_specs", "card_points")

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}


def make_origination(loan_id: str | None, **fields: str | None) -> dict:
    """Build a raw origination record with typical defaults, overridden by ``fields``."""
    defaults = {
        "credit_score": "720",
        "first_payment_date": "201003",
        "maturity_date": "204002",
        "orig_cltv": "80",
        "orig_ltv": "80",
        "orig_dti": "30",
        "orig_upb": "200000",
        "orig_interest_rate": "4.5",
        "orig_loan_term": "360",
        "channel": "R",
        "property_state": "CA",
    }
    return {"loan_sequence_number": loan_id, **defaults, **fields}


def monthly(
    loan_id: str | None,
    month: str | None,
    age: int | str = 1,
    status: str | None = "0",
    **fields,
) -> dict:
    """Build a raw monthly performance record."""
    return {
        "loan_sequence_number": loan_id,
        "monthly_reporting_period": month,
        "loan_age": str(age),
        "current_loan_delinquency_status": status,
        **fields,
    }


def update(update_id: int, day: int, record: dict) -> dict:
    """Wrap a monthly record in an update message received on the given day of May 2026."""
    return {
        "update_id": update_id,
        "received_at": datetime.datetime(2026, 5, day, tzinfo=datetime.UTC),
        **record,
    }


def make_model_loan(
    loan_number: int,
    role: str = "train",
    year: int = 2010,
    target: int | None = 0,
    **fields,
) -> dict:
    """Build a ``model_loans`` row whose optional features are null unless set in ``fields``."""
    required = {
        "term_bucket": "TERM_OVER_20Y",
        "relief_refi_flag": "N",
        "has_secondary_financing": "N",
    }
    keys = {
        "loan_id": f"M{loan_number:07d}",
        "orig_year": year,
        "orig_quarter": 1,
        "sample_role": role,
    }
    return {
        **keys,
        "target_bad_24m": target,
        "target_bad_24m_raw": target,
        **required,
        **fields,
    }


def to_delimited_line(file_kind: str, record: dict) -> str:
    """Serialise a raw record as a pipe-delimited line of a source file."""
    return "|".join(record.get(field) or "" for field in FILE_KINDS[file_kind])


def make_file_lines(
    archive_id: int, file_name: str, lines: Iterable[str]
) -> list[dict]:
    """Build the ``file_lines`` rows for one file."""
    return [
        {
            "archive_id": archive_id,
            "file_name": file_name,
            "line_no": line_no,
            "line": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]


def to_arrow_table(name: str, rows: Sequence[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the input table ``name``. Missing fields are null."""
    fields = [declaration.split() for declaration in INPUT_SCHEMAS[name].split(",")]
    return pa.Table.from_pylist(
        rows, pa.schema([(field, _ARROW_TYPES[dtype]) for field, dtype in fields])
    )


def to_input_df(spark: SparkSession, name: str, rows: Sequence[dict]) -> DataFrame:
    """Convert rows to a Spark DataFrame via :func:`to_arrow_table`."""
    return spark.createDataFrame(to_arrow_table(name, rows))


def read_input_arrow(input_dir: str | Path, name: str) -> pa.Table:
    """Read an input table with PyArrow, without Spark."""
    return pq.read_table(Path(input_dir) / f"{name}.parquet")


def add_input_file(
    input_dir: str | Path, name: str, rows: Sequence[dict] | pa.Table
) -> None:
    """Append the rows to an input table as a new Parquet part file."""
    table_dir = Path(input_dir) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    table = rows if isinstance(rows, pa.Table) else to_arrow_table(name, rows)
    pq.write_table(
        table, table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    )


def write_inputs(
    input_dir: Path,
    *,
    added_to: Path | None = None,
    cards_from: str | None = None,
    **tables: Sequence[dict] | pa.Table,
) -> str:
    """Write the tables to an input directory and return its path.

    ``cards_from`` copies the scorecard tables from another directory. ``added_to`` does the same and also copies
    that directory's existing rows for each of ``tables``.
    """
    input_dir.mkdir(parents=True, exist_ok=True)
    if source_dir := added_to or cards_from:
        for name in CARD_TABLES:
            shutil.copyfile(
                Path(source_dir) / f"{name}.parquet", input_dir / f"{name}.parquet"
            )
    for name, rows in tables.items():
        if added_to:
            add_input_file(input_dir, name, read_input_arrow(added_to, name))
        add_input_file(input_dir, name, rows)
    return str(input_dir)
