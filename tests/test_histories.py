"""Tests for roll rates and forbearance episodes, using synthetic loan histories with hand-computed results."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import DataFrame

from oddsmith.operators import histories
from oddsmith.operators.cleaning import clean_performance
from oddsmith.plans.histories import delinquency_roll_rates
from tests.builders import to_input_df, monthly
from tests.compare import assert_same_rows
from tests.workload import count_shuffled_rows

FORBORNE = {"borrower_assistance_status_code": "F"}
DISASTER = {"delinquency_due_to_disaster": "Y"}


def make_panel(spark, rows: list[dict]) -> DataFrame:
    return clean_performance(to_input_df(spark, "perf_raw", rows)).typed


def test_transitions_use_worst_monthly_state_and_require_consecutive_months(spark):
    rows = [
        monthly("A", "201011"),
        *[monthly("A", "201012")] * 3,
        monthly("A", "201101", status="1"),
        monthly("A", "201101", status="7", **FORBORNE),
        monthly("A", "201102", status="2", **DISASTER),
        monthly("A", "201102", status="0"),
        monthly("A", "201104", status="9", borrower_assistance_status_code="f"),
        monthly("A", "201105", status="RA", zero_balance_code="01"),
        monthly("A", "201106", status="RA"),
        monthly("A", "201106", status="0", zero_balance_code="09"),
        monthly("B", "201106", age=-4, **FORBORNE),
        monthly("B", "201107", status="-1"),
        monthly("B", "201108", status="XX", zero_balance_code="96"),
        monthly("b", "201109"),
        monthly("B", None),
        monthly(None, "201011"),
        monthly(None, "201012"),
    ]
    expected = [
        ("current", "current", 1, 1 / 3),
        ("current", "1", 1, 1 / 3),
        ("current", "unknown", 1, 1 / 3),
        ("1", "excused", 1, 1.0),
        ("6+", "reo", 1, 1.0),
        ("reo", "credit_exit", 1, 1.0),
        ("unknown", "other_exit", 1, 1.0),
    ]
    assert_same_rows(histories.compute_roll_rates(make_panel(spark, rows)), expected)
    assert_same_rows(
        histories.compute_roll_rates(
            make_panel(spark, rows[::-1] * 500).repartition(5)
        ),
        expected,
    )


def test_roll_rates_shuffle_panel_once_after_partial_aggregation(
    spark, tiny_dir, capsys
):
    delinquency_roll_rates(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(loan_id.*\n.*partial_collect_set", plan
            )
        )
        == 1
    )
    assert (
        plan.count("hashpartitioning(loan_id") == plan.count("FileScan") == 1
        and "Python" not in plan
    )


def test_forbearance_outcomes_are_tracked_for_24_months_after_episode_end(spark):
    rows = [
        # Two episodes separated by a missing month. Default occurs 25 months after the first and 23 after the second.
        monthly("A", "202012", status="1", **FORBORNE),
        monthly("A", "202101", status="4", **DISASTER),
        monthly("A", "202103", status="XX", age="", **FORBORNE),
        monthly("A", "202302", status="3", age=90),
        # A conflicting row in the same month has no forbearance flag, so it still counts as a default.
        monthly("B", "202005", status="2", **FORBORNE),
        monthly("B", "202005", status="5", zero_balance_code="01"),
        # A default before the episode does not affect its outcome, and the follow-up window includes its last month.
        monthly("C", "202004", status="RA"),
        monthly("C", "202005", **FORBORNE),
        monthly("C", "202205", zero_balance_code="01"),
        monthly("D", "202005", **DISASTER),
        monthly("D", "202204"),
        monthly("E", "202005", borrower_assistance_status_code="f"),
        monthly("E", None, **FORBORNE),
        monthly(None, "202005", **FORBORNE),
    ]
    may = date(2020, 5, 1)
    expected = [
        ("A", date(2020, 12, 1), date(2021, 1, 1), 2, 4, None, "survived"),
        (
            "A",
            date(2021, 3, 1),
            date(2021, 3, 1),
            1,
            None,
            date(2023, 2, 1),
            "defaulted",
        ),
        ("B", may, may, 1, 5, may, "defaulted"),
        ("C", may, may, 1, 0, None, "exited"),
        ("D", may, may, 1, 0, None, "open"),
    ]
    assert_same_rows(
        histories.find_forbearance_episodes(make_panel(spark, rows * 2)), expected
    )


def test_non_event_months_are_aggregated_before_shuffle(spark):
    periods = [
        f"{year}{month:02d}" for year in range(2005, 2025) for month in range(1, 13)
    ]
    rows = [monthly(loan, period) for loan in "ABCDEFGH" for period in periods] + [
        monthly("A", "202005", **FORBORNE)
    ]
    episodes = histories.find_forbearance_episodes(make_panel(spark, rows))
    may = date(2020, 5, 1)
    assert count_shuffled_rows(spark, episodes.collect) < len(rows) / 10
    assert_same_rows(episodes, [("A", may, may, 1, 0, None, "survived")])


def test_non_event_rows_affect_delinquency_only_in_their_own_month(spark):
    # 2010-12, 2016-04 and 2021-08 are 64 months apart, so they map to the same bit in different bitmap blocks.
    rows = [
        *[monthly(loan, "201604", status="XX", **FORBORNE) for loan in "ABCD"],
        monthly("A", "201604", status="0"),
        *[
            monthly("B", period, status="0")
            for period in ("201012", "201603", "201605", "202108")
        ],
        monthly("C", "201604", status="2"),
        monthly("D", "201604", status="XX"),
        monthly("D", "201804", status="XX"),
        monthly("E", "201604", status="-1", **FORBORNE),
        monthly("E", "201604", status="0"),
        # This episode spans two bitmap blocks.
        *[
            monthly("F", period, status="-2", **DISASTER)
            for period in ("201512", "201601")
        ],
        monthly("F", "201512", status="0"),
    ]
    april = date(2016, 4, 1)
    expected = [
        ("A", april, april, 1, 0, None, "open"),
        ("B", april, april, 1, None, None, "survived"),
        ("C", april, april, 1, 2, None, "open"),
        ("D", april, april, 1, None, None, "survived"),
        ("E", april, april, 1, 0, None, "open"),
        ("F", date(2015, 12, 1), date(2016, 1, 1), 2, 0, None, "open"),
    ]
    assert_same_rows(
        histories.find_forbearance_episodes(make_panel(spark, rows)), expected
    )
