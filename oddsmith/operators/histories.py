"""Monthly loan histories: delinquency state transitions and forbearance episodes.

Rows with a null loan ID or month are dropped. The rest are pre-aggregated by loan and month before any shuffle,
so the size of a loan's history is bounded by the number of calendar months, regardless of duplicates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bit_or,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    floor,
    get,
    getbit,
    greatest,
    lit,
    when,
    year,
)

from oddsmith.config import DEFAULT_POLICY, LabelPolicy
from oddsmith.operators.labels import MonthlyPredicates

MAX_DELINQUENCY_BUCKET = 6
# Number of months that fit in a bigint bitmask.
_BLOCK_MONTHS = 64


def _with_month_index(performance: DataFrame) -> DataFrame:
    """Drop rows with a null loan ID or month and add ``month``, a sequential calendar month index."""
    month = year("period_month") * 12 + F.month("period_month")
    return performance.dropna(subset=["loan_id", "period_month"]).withColumn(
        "month", month
    )


def state_predicates(policy: LabelPolicy = DEFAULT_POLICY) -> dict[str, Column]:
    """Return the predicate for each monthly state, most severe first. A record takes the first matching state."""
    predicates = MonthlyPredicates(policy)
    dq_months = col("dq_months")
    unexcused_dq_months = when(~predicates.paused, dq_months)
    return {
        "credit_exit": predicates.credit_event,
        "reo": col("is_reo"),
        "other_exit": predicates.exited,
        f"{MAX_DELINQUENCY_BUCKET}+": unexcused_dq_months >= MAX_DELINQUENCY_BUCKET,
        **{
            str(months): unexcused_dq_months == months
            for months in range(MAX_DELINQUENCY_BUCKET - 1, 0, -1)
        },
        "excused": dq_months > 0,
        "current": dq_months == 0,
        "unknown": lit(True),
    }


def build_state_histories(
    performance: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return ``gravest``, a chronological array of each loan's most severe state per month.

    Each (month, state) pair is encoded as the integer ``month * num_states + state_index``. This keeps a history
    to a small sorted array and shuffles the panel only once.
    """
    conditions = state_predicates(policy)
    num_states = len(conditions)
    state_index = coalesce(
        *[when(cond, i) for i, cond in enumerate(conditions.values())]
    )
    histories = (
        _with_month_index(performance)
        .groupBy("loan_id")
        .agg(collect_set(col("month") * num_states + state_index).alias("seen"))
    )
    return histories.selectExpr("sort_array(seen) AS seen").selectExpr(
        f"filter(seen, (code, i) -> i = 0 OR get(seen, i - 1) < code - code % {num_states}) AS gravest"
    )


def compute_roll_rates(
    performance: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count month-to-month state transitions (``moves``) and their share of all transitions from the same state.

    If a loan's rows for a month conflict, the most severe state is used. Transitions never span a missing month.
    """
    conditions = state_predicates(policy)
    num_states = len(conditions)
    state_names = lit(list(conditions))
    transitions = (
        build_state_histories(performance, policy)
        .selectExpr(
            "inline(arrays_zip(gravest, slice(gravest, 2, size(gravest)))) AS (earlier, later)"
        )
        .filter(f"later DIV {num_states} = earlier DIV {num_states} + 1")
    )
    counts = transitions.groupBy(
        *[(col(name) % num_states).alias(name) for name in ("earlier", "later")]
    ).count()
    return counts.select(
        get(state_names, "earlier").alias("from_state"),
        get(state_names, "later").alias("to_state"),
        col("count").alias("moves"),
        (col("count") / F.sum("count").over(Window.partitionBy("earlier"))).alias(
            "roll_rate"
        ),
    )


def find_forbearance_episodes(
    performance: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find each run of consecutive months a loan spent in forbearance or disaster relief, with its outcome.

    Follow-up runs from an episode's start until one outcome window after its end, including any later episodes.
    In order of precedence, ``outcome`` is ``defaulted`` or ``exited`` if that occurs during follow-up, ``survived``
    if the history reaches its end, or ``open``. Conflicting rows all count, and a missing month ends an episode.

    Most rows have no delinquency, payment pause, default or exit. Before any shuffle, these are compacted to one
    row per loan and 64-month block, with a bitmask of the months in which the loan was current.
    """
    predicates = MonthlyPredicates(policy)
    month = col("month")
    dq_months = col("dq_months")
    has_event = (
        predicates.paused | predicates.default | predicates.exited | (dq_months != 0)
    )
    compacted_df = (
        _with_month_index(performance)
        .groupBy(
            "loan_id",
            floor(month / _BLOCK_MONTHS).alias("block"),
            when(has_event, col("period_month")).alias("eventful_month"),
        )
        .agg(
            F.max("period_month").alias("period_month"),
            F.max(month).alias("month"),
            F.max(dq_months).alias("dq_months"),
            bit_or(
                when(dq_months == 0, expr(f"shiftleft(1L, month % {_BLOCK_MONTHS})"))
            ).alias("current_bits"),
            bool_or(predicates.paused).alias("paused"),
            bool_or(predicates.default).alias("defaulted"),
            bool_or(predicates.exited).alias("exited"),
        )
    )
    loan_window = Window.partitionBy("loan_id")
    # Sort descending so that running aggregates cover the current and all later months.
    lookahead_window = loan_window.orderBy(desc("block"), month.desc()).rowsBetween(
        Window.unboundedPreceding, 0
    )
    # A paused month may also have a row with no event, whose zero delinquency must be counted too.
    block_window = loan_window.orderBy(desc("block")).rangeBetween(0, 0)
    has_current_row = (
        getbit(bit_or("current_bits").over(block_window), month % _BLOCK_MONTHS) == 1
    )
    lookahead_df = compacted_df.withColumns(
        {
            "run": month + count_if("paused").over(lookahead_window),
            "next_default": F.min(when(col("defaulted"), col("period_month"))).over(
                lookahead_window
            ),
            "next_exit": F.min(when(col("exited"), col("period_month"))).over(
                lookahead_window
            ),
            "last_reported": F.max("period_month").over(lookahead_window),
        }
    ).withColumn("dq_months", greatest(dq_months, when(has_current_row, 0)))
    follow_up_end = add_months(F.max("period_month"), policy.horizon_months)
    defaulted = F.min("next_default") <= follow_up_end
    outcome = (
        when(defaulted, "defaulted")
        .when(F.min("next_exit") <= follow_up_end, "exited")
        .when(F.max("last_reported") >= follow_up_end, "survived")
        .otherwise("open")
    )
    return (
        lookahead_df.filter("paused")
        .groupBy("loan_id", "run")
        .agg(
            F.min("period_month").alias("start_month"),
            F.max("period_month").alias("end_month"),
            count("*").alias("months"),
            F.max("dq_months").alias("max_dq_months"),
            when(defaulted, F.min("next_default")).alias("default_month"),
            outcome.alias("outcome"),
        )
        .drop("run")
    )
