"""Tests for parsing and cleaning raw text fields. The malformed values are synthetic."""

from __future__ import annotations

import random
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from oddsmith.functions import parsing
from oddsmith.operators.cleaning import clean_loans, clean_performance
from oddsmith.plans.ingest import RejectedRowsError, typed_loans, typed_performance
from oddsmith.plans.quality import rejected_rows_report
from oddsmith.runtime import create_local_df
from oddsmith.sources.schemas import ORIGINATION_FIELDS, PERFORMANCE_FIELDS
from tests.builders import to_input_df, monthly, make_origination, update, write_inputs
from tests.compare import assert_matches_statement, assert_same_rows

INTEGER_CASES = {
    "42": 42,
    "+007": 7,
    "-3": -3,
    "\t12\N{NO-BREAK SPACE}": 12,
    "12\N{LINE SEPARATOR}": 12,
    "9223372036854775807": 2**63 - 1,
    **dict.fromkeys(
        ["9223372036854775808", "712.0", "1e3", "1 2", "\x0112", "", "-", "N/A", None]
    ),
}
DECIMAL_CASES = {
    "4.25": Decimal("4.25"),
    " -.5 ": Decimal("-0.5"),
    "7.": Decimal(7),
    "0.0000000005": Decimal("0.000000001"),
    "-0.0000000005": Decimal("-0.000000001"),
    **dict.fromkeys(
        ["1000000000", "999999999.9999999999", "4,25", "1e2", ".", "1.2.3", "NaN", ""]
    ),
}
MONTH_CASES = {
    "202603": date(2026, 3, 1),
    " 199912\t": date(1999, 12, 1),
    **dict.fromkeys(
        ["202613", "202600", "20263", "2026031", "2026-03", "000001", "+20261", ""]
    ),
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("parser", "expected"),
    [
        (parsing.integer, INTEGER_CASES),
        (
            lambda column: parsing.integer(column, not_available="999"),
            {"999": None, " 999": None, "0999": 999},
        ),
        (lambda column: parsing.parse_decimal(column, 18), DECIMAL_CASES),
        (parsing.month, MONTH_CASES),
        (
            parsing.code,
            {
                " 02\t": "02",
                "\N{EM SPACE}": None,
                "é b\N{NO-BREAK SPACE}": "é b",
                "\x1fx": "\x1fx",
            },
        ),
        (
            lambda column: parsing.code(column, not_available="9"),
            {" 9 ": None, " ": "", "09": "09"},
        ),
    ],
)
def test_parsers(spark, parser, expected, ansi):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", ansi)
    raw = create_local_df(session, [(text,) for text in expected], "text string")
    assert dict(raw.select("text", parser("text")).collect()) == expected


def test_out_of_range_credit_scores_are_null(spark):
    raw = to_input_df(
        spark,
        "orig_raw",
        [
            make_origination("L10Q1", credit_score=s)
            for s in ("299", "300", "850", "9999")
        ],
    )
    assert [row.credit_score for row in clean_loans(raw).typed.collect()] == [
        None,
        300,
        850,
        None,
    ]


def test_rejects_only_non_null_loan_ids_without_vintage(spark):
    ids = (" L07Q3 ", None, "", "L07Q", "UNKNOWN")
    cleaned = clean_loans(
        to_input_df(spark, "orig_raw", [make_origination(loan_id) for loan_id in ids])
    )
    assert [row[:3] for row in cleaned.typed.collect()] == [
        ("L07Q3", 2007, 3),
        (None, None, None),
    ]
    assert [row.loan_sequence_number for row in cleaned.rejected.collect()] == [
        "",
        "L07Q",
        "UNKNOWN",
    ]


def test_parses_status_into_months_delinquent_and_reo_flag(spark):
    raw = to_input_df(
        spark,
        "perf_raw",
        [monthly("L", None, status=s) for s in ("03", "RA ", "XX", "ra", None)],
    )
    statuses = (
        clean_performance(raw)
        .typed.select("dq_status_raw", "dq_months", "is_reo")
        .collect()
    )
    assert statuses == [
        ("03", 3, False),
        ("RA", None, True),
        ("XX", None, False),
        ("ra", None, False),
        (None,) * 3,
    ]


def test_panel_is_partitioned_by_month_and_sorted_by_loan_id(spark, tmp_path, output):
    rows = [
        monthly(loan, month)
        for loan in "CAB"
        for month in ("202001", "202002", None, "")
    ]
    assert (
        typed_performance(spark, write_inputs(tmp_path, perf_raw=rows), output).count()
        == 9
    )
    files = sorted(Path(output).glob("performance/period_month=*/*.parquet"))
    assert [pq.ParquetFile(file).read()["loan_id"].to_pylist() for file in files] == [
        ["A", "B", "C"]
    ] * 3
    assert (
        pq.read_table(f"{output}/performance_rejected")[
            "monthly_reporting_period"
        ].to_pylist()
        == [""] * 3
    )


def test_dates_with_mistyped_century_can_be_written(spark, tmp_path):
    input_dir = write_inputs(
        tmp_path,
        orig_raw=[make_origination("L10Q1", first_payment_date="020103")],
        perf_raw=[monthly("L10Q1", "020103", zero_balance_effective_date="101001")],
    )
    assert typed_loans(spark, input_dir).toArrow()[
        "first_payment_date"
    ].to_pylist() == [date(201, 3, 1)]
    (record,) = typed_performance(spark, input_dir).toArrow().to_pylist()
    assert (record["period_month"], record["zero_balance_date"]) == (
        date(201, 3, 1),
        date(1010, 1, 1),
    )


def test_strict_load_fails_before_overwriting_table(spark, tmp_path, output):
    typed_loans(
        spark,
        write_inputs(tmp_path / "sound", orig_raw=[make_origination("L10Q1")]),
        output,
        strict=True,
    )
    invalid_dir = write_inputs(
        tmp_path / "faulty",
        orig_raw=[make_origination("L11Q1"), make_origination("UNKNOWN")],
    )
    with pytest.raises(RejectedRowsError, match="1 rows"):
        typed_loans(spark, invalid_dir, output, strict=True)
    assert pq.read_table(f"{output}/loans")["loan_id"].to_pylist() == ["L10Q1"]
    assert pq.read_table(f"{output}/loans_rejected")[
        "loan_sequence_number"
    ].to_pylist() == ["UNKNOWN"]


def test_parsing_fuzzed_input_matches_reference_sql(spark, tmp_path):
    rng = random.Random(3)
    tokens = [
        *"0123456789+-.eE,~ \t\n\x00\x1c\x7f\x85\xa0",
        "\N{EM SPACE}",
        "à",
        "999",
        "2010",
        "07",
        "RA",
        "L10Q1",
    ]

    def make_fuzzed_record(fields: tuple[str, ...]) -> dict:
        return {
            field: "".join(rng.choices(tokens, k=rng.randrange(4))) for field in fields
        }

    orig_rows = [make_fuzzed_record(ORIGINATION_FIELDS) for _ in range(3000)]
    perf_rows = [make_fuzzed_record(PERFORMANCE_FIELDS) for _ in range(3000)]
    input_dir = write_inputs(
        tmp_path,
        orig_raw=orig_rows
        + [row | {"loan_sequence_number": None} for row in orig_rows],
        perf_raw=perf_rows
        + [row | {"monthly_reporting_period": None} for row in perf_rows],
    )
    assert_matches_statement(typed_loans(spark, input_dir), input_dir, "typed_loans")
    assert_matches_statement(
        typed_performance(spark, input_dir), input_dir, "typed_performance"
    )


def test_rejected_rows_are_counted_once_by_reason_and_raw_value(spark, tmp_path):
    perf_rows = [
        monthly(None, " soon"),
        monthly("A", " soon"),
        monthly("A", ""),
        monthly(None, None),
        monthly("A", None),
    ]
    orig_rows = [
        make_origination(loan_id) for loan_id in ("x1 ", "x1 ", "X1", None, "L10Q1")
    ]
    input_dir = write_inputs(tmp_path, orig_raw=orig_rows, perf_raw=perf_rows)
    bad_periods = [("bad_period", " soon", 2), ("bad_period", "", 1)]
    expected = [
        ("orig_raw", "bad_loan_id", "x1 ", 2),
        ("orig_raw", "bad_loan_id", "X1", 1),
    ]
    expected += [("perf_raw", *row) for row in bad_periods]
    assert_same_rows(rejected_rows_report(spark, input_dir), expected)
    write_inputs(
        tmp_path,
        perf_updates=[update(i, 1, record) for i, record in enumerate(perf_rows)],
    )
    expected += [
        ("perf_updates", *row)
        for row in (*bad_periods, ("null_loan_id", None, 1), ("null_period", None, 1))
    ]
    assert_same_rows(rejected_rows_report(spark, input_dir), expected)
