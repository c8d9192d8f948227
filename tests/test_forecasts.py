"""Tests for losses, early warnings and lifetime PD curves, using a synthetic portfolio with hand-computed results."""

from __future__ import annotations

import math
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from oddsmith.config import LabelPolicy
from oddsmith.operators import forecasts
from oddsmith.plans.forecasts import expected_loss, lifetime_pd_curves
from oddsmith.runtime import create_local_df
from oddsmith.sources.warehouse import Warehouse
from tests.builders import monthly
from tests.compare import assert_same_rows, records, run_statement
from tests.test_histories import FORBORNE, make_panel

NO_TEST_SPLIT_POLICY = LabelPolicy(train_tenths=10)
OLD, AS_OF = date(2010, 3, 1), date(2026, 3, 1)


def book(spark, *loans: tuple[str | None, date | None, float, int, float]) -> DataFrame:
    """Build a portfolio from ``(loan_id, first_payment_date, orig_upb, score, pd_pit)`` tuples."""
    rows = [
        (loan_id, (first_payment or OLD).year, 1, first_payment, *rest)
        for loan_id, first_payment, *rest in loans
    ]
    schema = """loan_id string, orig_year bigint, orig_quarter bigint, first_payment_date date,
        orig_upb double, score bigint, pd_pit double"""
    return forecasts.single_loans(
        create_local_df(spark, rows, schema), lit(AS_OF), NO_TEST_SPLIT_POLICY
    )


def test_severity_uses_latest_loss_of_defaulted_training_loans(spark):
    balances = [
        ("lost", 1000.0),
        ("gain", 500.0),
        ("cured", 500.0),
        ("late", 2000.0),
        ("nothing lent", 0.0),
    ]
    balances += [("twice", 100.0), ("twice", 100.0), (None, 100.0)]
    loans = book(
        spark,
        *[(loan_id, OLD, upb, 600, 0.1) for loan_id, upb in balances],
        ("young", AS_OF, 800.0, 600, 0.5),
    )
    rows = [
        *[
            monthly(loan_id, "201101", status="3")
            for loan_id in ("lost", "gain", "cured", "nothing lent", "twice", None)
        ],
        monthly("lost", "201301", age=35, actual_loss="-900"),
        *[
            monthly("lost", "201302", age=36, actual_loss=amount)
            for amount in ("-400", "-450", "-450")
        ],
        monthly("lost", "201303", age=37),
        monthly("lost", None, actual_loss="-999"),
        monthly("gain", "201102", actual_loss="50"),
        monthly("cured", None, actual_loss="-999"),
        monthly("late", "201501", age=59, status="RA", actual_loss="-700"),
    ]
    losses = forecasts.compute_realized_losses(loans, make_panel(spark, rows))
    assert forecasts.estimate_loss_severity(losses) == pytest.approx((450 - 50) / 2000)
    expected = [
        (2010, 4, 4000.0, 0.2, 80.0, 80.0, 400.0),
        (2026, 1, 800.0, 0.2, 80.0, 0.0, 0.0),
    ]
    assert_same_rows(
        forecasts.summarize_losses_by_vintage(
            forecasts.with_expected_loss(losses, 0.2)
        ),
        expected,
    )
    unseasoned = losses.filter("loan_id = 'young'")
    summary_without_severity = forecasts.summarize_losses_by_vintage(
        forecasts.with_expected_loss(
            unseasoned, forecasts.estimate_loss_severity(unseasoned)
        )
    )
    assert summary_without_severity.collect() == [
        (2026, 1, 800.0, None, None, None, 0.0)
    ]


def test_writes_expected_loss_per_loan(spark, data_dir, output):
    severity = expected_loss(spark, data_dir, output).first().severity
    loans = [
        row
        for row in records(run_statement(data_dir, "single_loans"))
        if (row["orig_upb"] or 0) > 0
    ]
    expected = [
        (
            row["loan_id"],
            row["pd_pit"],
            severity * float(row["orig_upb"]) * row["pd_pit"],
        )
        for row in loans
    ]
    actual = Warehouse(spark, output).read("loan_expected_loss")
    assert_same_rows(actual.select("loan_id", "pd_pit", "expected_loss"), expected)


def test_unseasoned_loans_are_compared_with_age_adjusted_expected_defaults(spark):
    train_default_ages = {"first": 3, "second": 6, "third": 12, "fourth": 24}
    recent_first_payment = date(2025, 10, 1)
    future_first_payment = date(2026, 6, 1)
    unseasoned = [
        (loan_id, recent_first_payment, 1.0, 600, 0.2)
        for loan_id in ("in time", "ahead of its age", "silent")
    ]
    edge_cases = [
        ("unborn", future_first_payment, 1.0, 600, 0.3),
        ("undated", None, 1.0, 600, 0.3),
    ]
    loans = book(
        spark,
        *[(loan_id, OLD, 1.0, 600, 0.1) for loan_id in train_default_ages],
        *unseasoned,
        *edge_cases,
    )
    default_ages = train_default_ages | {
        "in time": 6,
        "ahead of its age": 7,
        "undated": 1,
    }
    panel = make_panel(
        spark,
        [
            monthly(loan_id, "202603", age=age, status="3")
            for loan_id, age in default_ages.items()
        ],
    )
    z = (1 - 0.3) / math.sqrt(3 * 0.1 * 0.9)
    expected = [
        (2025, 1, 3, 1, 0.3, 0.6, z, "green"),
        (2026, 1, 1, 0, 0.0, 0.3, None, "n/a"),
    ]
    assert_same_rows(forecasts.compare_early_defaults(loans, panel), expected)
    assert (
        forecasts.compare_early_defaults(book(spark, *unseasoned), panel).collect()
        == []
    )


def test_lifetime_curves_treat_exits_as_competing_risk_and_censor_open_loans(spark):
    rows = [
        monthly("exit", "201004", age=1, zero_balance_code="01"),
        monthly("exit", "201005", age=2, status="RA"),
        monthly("open", "201002", age=-1, status="RA"),
        monthly("open", "201005", age=2, status="4", **FORBORNE),
        monthly("tie", None, age=30, zero_balance_code="01"),
        monthly("tie", "201209", age=30, status="3"),
        monthly("long", "201406", age=51),
        monthly("no age", "201004", age=""),
    ]
    loan_ids = ("exit", "open", "tie", "long", "no age", "silent")
    actual = forecasts.estimate_lifetime_curves(
        book(spark, *[(loan_id, OLD, 1.0, 600, 0.1) for loan_id in loan_ids]),
        make_panel(spark, rows),
    )
    expected = [
        ("B01", 1, 4, 0, 1, 0, 0.75, 0.0, 0.25),
        ("B01", 2, 3, 0, 0, 1, 0.75, 0.0, 0.25),
        ("B01", 30, 2, 1, 0, 0, 0.375, 0.375, 0.25),
        ("B01", 51, 1, 0, 0, 1, 0.375, 0.375, 0.25),
    ]
    assert_same_rows(actual, expected)


def test_survival_default_and_exit_probabilities_sum_to_one(spark, data_dir):
    rows = lifetime_pd_curves(spark, data_dir).collect()
    assert [
        row.survival + row.cumulative_pd + row.cumulative_exit for row in rows
    ] == pytest.approx([1] * len(rows))
    lifetime_pd = {
        band: max(row.cumulative_pd for row in rows if row.band == band)
        for band in ("B01", "B10")
    }
    assert lifetime_pd["B01"] > lifetime_pd["B10"]
