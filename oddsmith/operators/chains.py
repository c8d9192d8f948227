"""Forecast defaults for open loans with a Markov chain of monthly roll rates.

A scorecard rates a loan once, at origination, whereas these forecasts use its subsequent payment behavior. A loan is
tracked until its first default or exit. Each month's transition matrix is estimated only from transitions observed
by that month, so the same output provides both the current forecast and the backtest of all earlier ones.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    get,
    inline,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from oddsmith.config import DEFAULT_POLICY, LabelPolicy
from oddsmith.functions.literals import sql_literal_list
from oddsmith.functions.measures import total
from oddsmith.functions.risk import PROBABILITY_CLIP, traffic_light
from oddsmith.operators.histories import (
    MAX_DELINQUENCY_BUCKET,
    build_state_histories,
    state_predicates,
)


@dataclass(frozen=True)
class ForecastSettings:
    """The forecast horizon and the lookback window used to estimate transition rates, both in months."""

    horizon_months: int = 12
    lookback_months: int = 36

    def __post_init__(self) -> None:
        if min(self.horizon_months, self.lookback_months) < 1:
            raise ValueError(
                "A forecast must look at least one month ahead and one month back."
            )


DEFAULT_FORECAST_SETTINGS = ForecastSettings()


class _StateSpace:
    """The state ``names``, with the indices of the default states (``defaults``) and non-default ``exits``."""

    def __init__(self, policy: LabelPolicy):
        if not 1 <= policy.months_behind <= MAX_DELINQUENCY_BUCKET:
            raise ValueError(
                f"Roll rates tell only 1 to {MAX_DELINQUENCY_BUCKET} months behind apart."
            )
        default_buckets = [
            f"{MAX_DELINQUENCY_BUCKET}+",
            *map(str, range(policy.months_behind, MAX_DELINQUENCY_BUCKET)),
        ]
        self.names = list(state_predicates(policy))
        self.defaults = [
            self.names.index(name) for name in ("credit_exit", "reo", *default_buckets)
        ]
        self.exits = [self.names.index("other_exit")]


def _count_open_loan_transitions(
    histories: DataFrame, states: _StateSpace, horizon_months: int
) -> DataFrame:
    """Count open ``loans`` and their ``defaults`` within the horizon by ``month``, ``state`` and ``next_state``."""
    num_states = len(states.names)
    terminal_event_sql = f"get(filter(gravest, code -> code % {num_states} IN ({sql_literal_list(states.defaults + states.exits)})), 0)"
    defaulted_sql = f"ending % {num_states} IN ({sql_literal_list(states.defaults)}) AND ending DIV {num_states} <= month + {horizon_months}"
    return (
        histories.withColumn("ending", expr(terminal_event_sql))
        .selectExpr(
            "ending",
            "inline(arrays_zip(gravest, slice(gravest, 2, size(gravest)))) AS (earlier, later)",
        )
        .filter("ending IS NULL OR earlier < ending")
        .selectExpr(
            "ending",
            f"earlier DIV {num_states} AS month",
            f"earlier % {num_states} AS state",
            f"IF(later DIV {num_states} = earlier DIV {num_states} + 1, later % {num_states}, NULL) AS next_state",
        )
        .groupBy("month", "state", "next_state")
        .agg(
            F.count("*").alias("loans"), count_if(expr(defaulted_sql)).alias("defaults")
        )
    )


def _indicator_vector(indices: Collection[int], size: int) -> Column:
    return expr(f"array({sql_literal_list(float(i in indices) for i in range(size))})")


def _target_state_probabilities(
    transition_matrix: Column, target_vector: Column, months: int
) -> Column:
    """Return, for each starting state, the probability of being in a target state after ``months`` steps."""

    def step_backward(probabilities: Column, _month: Column) -> Column:
        def dot_product(rates: Column) -> Column:
            terms = zip_with(
                rates, probabilities, lambda rate, probability: rate * probability
            )
            return aggregate(terms, lit(0.0), lambda acc, term: acc + term)

        return transform(transition_matrix, dot_product)

    return aggregate(sequence(lit(1), lit(months)), target_vector, step_backward)


def compute_monthly_forecasts(
    performance: DataFrame,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute default and exit probabilities within the horizon for open loans, by month and state.

    ``moves`` is the sample size: the transitions from the state in the lookback window. If there are none, the
    probabilities are null and the state is treated as absorbing. ``defaults`` counts the defaults observed so far
    within the horizon. Conflicting rows and gaps are handled as in the roll rates. The panel is scanned and
    shuffled once; after that, data size depends on the number of months rather than the number of loans.
    """
    states, age = _StateSpace(policy), col("age")
    num_states = len(states.names)
    transition_counts = [
        total(when((age > 0) & (col("next_state") == i), col("loans")))
        for i in range(num_states)
    ]
    state_counts = (
        _count_open_loan_transitions(
            build_state_histories(performance, policy), states, settings.horizon_months
        )
        .withColumn("age", explode(sequence(lit(0), lit(settings.lookback_months))))
        .groupBy((col("month") + age).alias("month"), "state")
        .agg(
            *[
                total(when(age == 0, col(count_col))).alias(count_col)
                for count_col in ("loans", "defaults")
            ],
            array(*transition_counts).alias("moves_to"),
            sum(transition_counts).alias("moves"),
        )
    )
    rates = when(
        col("moves") > 0,
        struct("state", transform("moves_to", lambda count: count / col("moves"))),
    )
    transition_matrix = array(
        *[
            coalesce(col("rates")[i], _indicator_vector([i], num_states))
            for i in range(num_states)
        ]
    )
    target_states = {
        "default_probability": states.defaults,
        "exit_probability": states.exits,
    }
    probabilities = {
        name: _target_state_probabilities(
            col("matrix"),
            _indicator_vector(target_states[name], num_states),
            settings.horizon_months,
        )
        for name in target_states
    }
    return (
        state_counts.groupBy("month")
        .agg(
            map_from_entries(collect_list(rates)).alias("rates"),
            collect_list(
                when(col("loans") > 0, struct("state", "loans", "moves", "defaults"))
            ).alias("held"),
        )
        .withColumn("matrix", transition_matrix)
        .withColumns(probabilities)
        .select("month", *target_states, inline("held"))
        .select(
            expr(
                "make_date(INT((month - 1) DIV 12), INT((month - 1) % 12 + 1), 1)"
            ).alias("period_month"),
            get(lit(states.names), "state").alias("state"),
            "loans",
            "moves",
            *[
                when(col("moves") > 0, get(name, "state")).alias(name)
                for name in target_states
            ],
            "defaults",
        )
        .withColumn("expected_defaults", col("loans") * col("default_probability"))
    )


def get_current_forecast(forecasts: DataFrame, as_of: Column) -> DataFrame:
    """Return the forecasts from :func:`compute_monthly_forecasts` for the ``as_of`` month."""
    return forecasts.filter(col("period_month") == as_of).drop("defaults")


def backtest_forecasts(
    forecasts: DataFrame,
    as_of: Column,
    settings: ForecastSettings = DEFAULT_FORECAST_SETTINGS,
) -> DataFrame:
    """Add a z-score and traffic light to each :func:`compute_monthly_forecasts` row whose horizon ends by ``as_of``.

    A loan that stops being reported counts as a non-default, and probabilities of 0 or 1 cannot be tested.
    Adjacent months share most of their loans and horizon, so their results are not independent.
    """
    probability = col("default_probability")
    expected_defaults = col("expected_defaults")
    is_testable = probability.between(PROBABILITY_CLIP, 1 - PROBABILITY_CLIP)
    return (
        forecasts.filter(add_months("period_month", settings.horizon_months) <= as_of)
        .withColumn(
            "z",
            when(
                is_testable,
                (col("defaults") - expected_defaults)
                / sqrt(expected_defaults * (1 - probability)),
            ),
        )
        .withColumn("light", traffic_light(col("z")))
    )
