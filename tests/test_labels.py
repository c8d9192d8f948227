"""Tests for the default definition, sample design and model base table, using hand-built loans."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql.functions import count, spark_partition_id

from oddsmith.config import RAW_TARGET, TARGET, LabelPolicy
from oddsmith.operators import features, labels
from oddsmith.operators.cleaning import clean_loans, clean_performance
from oddsmith.operators.skew import HotKeys
from tests.builders import to_input_df, monthly, make_origination
from tests.compare import assert_same_rows

FORBEARANCE = {"borrower_assistance_status_code": "F"}
DISASTER = {"delinquency_due_to_disaster": "Y"}

# Each case: first payment date, monthly records, and the expected (adjusted, raw) targets as of March 2026.
CASES = {
    "late at the last age": ("201003", [{"age": 24, "status": "3"}], (1, 1)),
    "late outside the window": (
        "201003",
        [{"age": 25, "status": "3"}, {"age": -1, "status": "3"}],
        (0, 0),
    ),
    "two months late": ("201003", [{"status": "2"}], (0, 0)),
    "late in forbearance": ("201003", [{"status": "3", **FORBEARANCE}], (0, 1)),
    "late after a disaster": ("201003", [{"status": "3", **DISASTER}], (0, 1)),
    "still late after the pause": (
        "201003",
        [{"status": "3", **FORBEARANCE}, {"age": 2, "status": "4"}],
        (1, 1),
    ),
    "foreclosed in forbearance": ("201003", [{"status": "RA", **FORBEARANCE}], (1, 1)),
    "sold short in forbearance": (
        "201003",
        [{"zero_balance_code": "03", **FORBEARANCE}],
        (1, 1),
    ),
    "paid off": ("201003", [{"zero_balance_code": "01"}], (0, 0)),
    "never reported": ("201003", [{"status": "XX"}], (0, 0)),
    "no history": ("201003", [], (0, 0)),
    "just mature": ("202404", [{}], (0, 0)),
    "defaulted but immature": ("202405", [{"status": "6"}], (None, None)),
    "defaulted without a start": (None, [{"status": "6"}], (None, None)),
}


def typed(spark, orig_records, perf_records):
    raw_performance_df = to_input_df(
        spark, "perf_raw", [*perf_records, monthly("some other loan", "202603", age=99)]
    )
    performance_df = clean_performance(raw_performance_df).typed
    return (
        clean_loans(to_input_df(spark, "orig_raw", orig_records)).typed,
        performance_df,
        labels.latest_month(performance_df),
    )


@pytest.fixture(scope="module")
def cases(spark):
    orig_records = [
        make_origination(f"L10Q1 {name}", first_payment_date=first_payment)
        for name, (first_payment, _, _) in CASES.items()
    ]
    perf_records = [
        monthly(f"L10Q1 {name}", "201101", **record)
        for name, case in CASES.items()
        for record in case[1]
    ]
    return typed(spark, orig_records, perf_records)


def test_targets_match_default_definition(cases):
    outcomes = {
        row.loan_id.removeprefix("L10Q1 "): row
        for row in labels.loan_outcomes(*cases).collect()
    }
    assert {name: (row[TARGET], row[RAW_TARGET]) for name, row in outcomes.items()} == {
        name: targets for name, (_, _, targets) in CASES.items()
    }
    assert outcomes["still late after the pause"].months_to_default == 2
    assert outcomes["defaulted but immature"].sample_role == "monitor"
    assert (
        outcomes["never reported"].ever_90dpd,
        outcomes["never reported"].ever_reo,
    ) == (None, False)


def test_custom_label_policy_changes_targets_and_sample_roles(cases):
    policy = LabelPolicy(horizon_months=12, months_behind=2, train_tenths=0)
    outcomes = {
        row.loan_id.removeprefix("L10Q1 "): row
        for row in labels.loan_outcomes(*cases, policy).collect()
    }
    assert outcomes["late at the last age"][TARGET] == 0
    assert (
        outcomes["two months late"][TARGET]
        == outcomes["defaulted but immature"][TARGET]
        == 1
    )
    assert {row.sample_role for row in outcomes.values()} == {"test", "monitor"}


def test_rate_spread_rounds_ties_away_from_zero(spark):
    rates = {"L10Q1a": "4.0000", "L10Q1b": "4.0001", "L10Q1c": None, "L10Q2d": "9"}
    loans_df, *_ = typed(
        spark,
        [
            make_origination(loan_id, orig_interest_rate=rate)
            for loan_id, rate in rates.items()
        ],
        [],
    )
    spreads = dict(
        features.build_origination_features(loans_df)
        .select("loan_id", "rate_spread")
        .collect()
    )
    assert spreads == {
        "L10Q1a": Decimal("-0.0001"),
        "L10Q1b": Decimal("0.0001"),
        "L10Q1c": None,
        "L10Q2d": 0,
    }


def test_salting_hot_keys_preserves_results(spark):
    loan_ids = ["L10Q1 hot"] * 40 + [None] * 40 + [f"L10Q1 {i}" for i in range(40)]
    orig_records = [
        make_origination(loan_id, orig_interest_rate=str(i % 7))
        for i, loan_id in enumerate(loan_ids)
    ]
    loans_df, performance_df, as_of = typed(
        spark,
        orig_records,
        [monthly(loan_id, "201101", status="3") for loan_id in ("L10Q1 hot", None)],
    )
    hot_keys = HotKeys.find(loans_df, "loan_id", min_rows=10)
    no_hot_keys = HotKeys("loan_id", {})
    assert hot_keys.counts == {"L10Q1 hot": 40, None: 40}
    outcomes_df = labels.loan_outcomes(
        loans_df, performance_df, as_of, hot_ids=no_hot_keys
    )
    assert_same_rows(
        labels.loan_outcomes(loans_df, performance_df, as_of, hot_ids=hot_keys),
        outcomes_df,
    )
    salted_model_base = features.model_base(loans_df, outcomes_df, hot_keys).toArrow()
    assert salted_model_base.num_rows == 40 * 40 + 40
    assert_same_rows(
        salted_model_base, features.model_base(loans_df, outcomes_df, no_hot_keys)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.shuffle.partitions", 32)
    skewed_df = session.range(0, 60_000, numPartitions=32).selectExpr(
        "IF(id % 3 = 0, 'hot', STRING(id)) AS key"
    )
    joined_df = HotKeys.find(skewed_df, "key").join(
        skewed_df, skewed_df.groupBy("key").count(), "left"
    )
    partition_sizes = (
        joined_df.withColumn("task", spark_partition_id())
        .groupBy("task")
        .agg(count("count"))
        .collect()
    )
    assert sum(row_count for _, row_count in partition_sizes) == 60_000
    assert max(row_count for _, row_count in partition_sizes) < 6_000
