"""Tests for roll-rate forecasts, using hand-computed cases and histories simulated from a known Markov chain."""

from __future__ import annotations

import re
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from oddsmith.config import LabelPolicy
from oddsmith.operators import chains
from oddsmith.operators.chains import ForecastSettings
from oddsmith.plans.books import RawPortfolio
from tests.builders import monthly
from tests.compare import assert_same_rows
from tests.test_histories import FORBORNE, make_panel

MARCH, MAY = date(2010, 3, 1), date(2010, 5, 1)
TWO_MONTH_OUTLOOK = ForecastSettings(horizon_months=2, lookback_months=2)


def make_histories(*loans: str) -> list[dict]:
    """Build monthly performance records from one state string per loan, starting in January 2010.

    Each character is a month: a digit for months delinquent, ``x`` for payoff, ``f`` for forbearance, ``.`` for a gap.
    """
    special_states = {
        "x": {"zero_balance_code": "01"},
        "f": {"status": "4", **FORBORNE},
    }
    return [
        monthly(
            f"L{i}",
            f"{2010 + month // 12}{month % 12 + 1:02d}",
            **special_states.get(state, {"status": state}),
        )
        for i, states in enumerate(loans)
        for month, state in enumerate(states)
        if state != "."
    ]


# As of March, there are four transitions from ``current`` and two from ``1``. The last loan has already defaulted.
LOAN_HISTORIES = make_histories("00000", "013", "0x", "1.13", ".11..3", "..f", "30000")


@pytest.mark.parametrize(
    "rows",
    [
        LOAN_HISTORIES,
        [*LOAN_HISTORIES[::-1] * 200, monthly(None, "201003"), monthly("L0", None)],
    ],
)
def test_forecast_uses_transitions_observed_by_as_of_date(spark, rows):
    expected = [
        ("current", 1, 4, 1 / 4 * 1 / 2, 1 / 4 + 1 / 2 * 1 / 4, 1 / 8),
        ("1", 2, 2, 1 / 2 + 1 / 2 * 1 / 2, 0.0, 1.5),
        ("excused", 1, 0, None, None, None),
    ]
    forecasts = chains.compute_monthly_forecasts(
        make_panel(spark, rows), TWO_MONTH_OUTLOOK
    )
    assert_same_rows(
        chains.get_current_forecast(forecasts, lit(MARCH)).drop("period_month"),
        expected,
    )


def test_backtest_requires_full_horizon_and_ignores_later_defaults(spark):
    backtest = chains.backtest_forecasts(
        chains.compute_monthly_forecasts(
            make_panel(spark, LOAN_HISTORIES), TWO_MONTH_OUTLOOK
        ),
        lit(MAY),
        TWO_MONTH_OUTLOOK,
    )
    expected = [
        (1, 1, 0, None, "n/a"),
        (2, 2, 1, None, "n/a"),
        (3, 2, 1, -0.5 / 0.375**0.5, "green"),
    ]
    delinquent = backtest.filter("state = '1'").select(
        F.month("period_month"), "loans", "defaults", "z", "light"
    )
    assert_same_rows(delinquent, expected)


def test_forecast_applies_and_validates_settings_and_label_policy(spark):
    short_lookback = chains.compute_monthly_forecasts(
        make_panel(spark, LOAN_HISTORIES), ForecastSettings(2, lookback_months=1)
    )
    strict_default = chains.compute_monthly_forecasts(
        make_panel(spark, LOAN_HISTORIES),
        TWO_MONTH_OUTLOOK,
        LabelPolicy(months_behind=1),
    )
    for forecasts, expected in (
        (short_lookback, (1, 0.0)),
        (strict_default, (4, 3 / 8)),
    ):
        current = chains.get_current_forecast(forecasts, lit(MARCH)).filter(
            "state = 'current'"
        )
        assert_same_rows(current.select("moves", "default_probability"), [expected])
    with pytest.raises(ValueError, match="months behind"):
        chains.compute_monthly_forecasts(
            make_panel(spark, LOAN_HISTORIES), policy=LabelPolicy(months_behind=7)
        )
    with pytest.raises(ValueError, match="at least one month"):
        ForecastSettings(horizon_months=0)


def test_forecast_recovers_known_markov_chain(spark):
    transition_matrix = np.array(
        [
            [0.85, 0.13, 0, 0, 0.02],
            [0.4, 0.3, 0.3, 0, 0],
            [0.1, 0.2, 0.3, 0.4, 0],
            *np.eye(5)[3:],
        ]
    )
    rng = np.random.default_rng(0)
    paths = [np.zeros(2500, int)]
    for _ in range(11):
        paths.append(
            (rng.random((2500, 1)) > transition_matrix[paths[-1]].cumsum(axis=1)).sum(
                axis=1
            )
        )
    rows = make_histories(
        *["".join("0123x"[state] for state in path) for path in zip(*paths)]
    )
    forecast = chains.get_current_forecast(
        chains.compute_monthly_forecasts(make_panel(spark, rows)),
        lit(date(2010, 12, 1)),
    )
    actual = {
        row.state: (row.default_probability, row.exit_probability)
        for row in forecast.collect()
    }
    expected = np.linalg.matrix_power(transition_matrix, 12)[:3, 3:]
    assert np.array(
        [actual[state] for state in ("current", "1", "2")]
    ) == pytest.approx(expected, abs=0.03)


def test_monthly_forecasts_use_single_scan_without_joins_or_python_udfs(
    spark, tiny_dir, capsys
):
    chains.compute_monthly_forecasts(
        RawPortfolio(spark, tiny_dir).performance
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("hashpartitioning(loan_id") == plan.count("FileScan") == 1
    assert not re.search("Join|Python|SinglePartition", plan)
