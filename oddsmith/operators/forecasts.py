"""Forecasts based on probability of default (PD): expected loss, early warnings and lifetime risk.

Each starts from :func:`single_loans` and aggregates the performance panel to one row per loan before joining,
so no join has a hot key.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    desc,
    get,
    lag,
    least,
    lit,
    max_by,
    months_between,
    product,
    when,
)

from oddsmith.config import DEFAULT_POLICY, TARGET, TRAIN, LabelPolicy
from oddsmith.functions.measures import total
from oddsmith.functions.risk import backtest_z, traffic_light
from oddsmith.operators.bands import ScoreBands
from oddsmith.operators.labels import (
    MonthlyPredicates,
    min_age_where,
    sample_role,
    window_complete,
    aggregate_window_events,
)
from oddsmith.runtime import collect_bounded, materialize

LOAN_ATTRIBUTE_COLUMNS = (
    "orig_year",
    "orig_quarter",
    "first_payment_date",
    "orig_upb",
    "score",
    "pd_pit",
)
TERMINAL_EVENT_TYPES = ("defaults", "exits", "censored")


def single_loans(
    scored_df: DataFrame, as_of: Column, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return each loan's ``LOAN_ATTRIBUTE_COLUMNS`` with ``as_of_month``, ``window_complete`` and ``sample_role``.

    Loans with a null or duplicated ID are excluded because they cannot be matched to a unique history.
    """
    return (
        scored_df.dropna(subset="loan_id")
        .groupBy("loan_id")
        .agg(
            F.count("*").alias("records"),
            *[F.max(name).alias(name) for name in LOAN_ATTRIBUTE_COLUMNS],
        )
        .filter(col("records") == 1)
        .select("loan_id", *LOAN_ATTRIBUTE_COLUMNS, as_of.alias("as_of_month"))
        .withColumn(
            "window_complete",
            window_complete(col("as_of_month"), policy.horizon_months),
        )
        .withColumn("sample_role", sample_role(col("window_complete"), policy))
    )


def compute_realized_losses(
    loans: DataFrame, performance: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return loans with a positive original balance, with their target and realised ``loss``.

    Servicers report losses as negative amounts and restate them, so ``loss`` is the latest amount negated. If that
    month's rows conflict, the largest loss is used. It is 0 if none was reported, and negative for a gain.
    """
    predicates = MonthlyPredicates(policy)
    actual_loss = col("actual_loss")
    # Few rows report a loss, so pre-aggregating leaves about one row per loan for the more expensive max_by.
    reports = performance.groupBy(
        "loan_id", when(actual_loss.isNotNull(), col("period_month")).alias("month")
    ).agg(
        F.max(-actual_loss).alias("loss"),
        bool_or(predicates.default & predicates.in_window).alias("defaulted"),
    )
    latest_losses = reports.groupBy("loan_id").agg(
        max_by("loss", "month").cast("double").alias("loss"),
        bool_or("defaulted").alias("defaulted"),
    )
    target = when(
        col("window_complete"), col("defaulted").eqNullSafe(True).cast("bigint")
    )
    funded_loans = loans.filter(col("orig_upb") > 0).join(
        latest_losses, "loan_id", "left"
    )
    loan_cols = ("loan_id", "orig_year", "sample_role", "score", "pd_pit", "orig_upb")
    return funded_loans.select(
        *loan_cols, target.alias(TARGET), coalesce("loss", lit(0.0)).alias("loss")
    )


def estimate_loss_severity(losses: DataFrame) -> float | None:
    """Return total loss divided by total original balance for defaulted training loans, or None if there are none."""
    train_bads = losses.filter((col("sample_role") == TRAIN) & (col(TARGET) == 1))
    return train_bads.agg(F.sum("loss") / F.sum("orig_upb")).first()[0]


def with_expected_loss(loans: DataFrame, severity: float | None) -> DataFrame:
    """Add ``severity`` and ``expected_loss``, the product of PD, original balance and severity."""
    severity_df = loans.withColumn("severity", lit(severity).cast("double"))
    return severity_df.withColumn(
        "expected_loss", col("severity") * col("orig_upb") * col("pd_pit")
    )


def summarize_losses_by_vintage(loans: DataFrame) -> DataFrame:
    """Sum expected and realised losses by vintage. Only ``labeled_expected_loss`` is comparable to realised loss."""
    target = col(TARGET)
    expected_loss = col("expected_loss")
    return loans.groupBy("orig_year").agg(
        F.count("*").alias("loans"),
        F.sum("orig_upb").alias("exposure"),
        F.max("severity").alias("severity"),
        F.sum(expected_loss).alias("expected_loss"),
        F.sum(expected_loss * target.isNotNull().cast("int")).alias(
            "labeled_expected_loss"
        ),
        total(when(target == 1, col("loss"))).alias("realized_loss"),
    )


def compute_emergence_curve(bads: DataFrame, horizon_months: int) -> list[float]:
    """Return the cumulative share of defaults at each age from 0 to the horizon, or an empty list if there are none."""
    by_age = dict(
        collect_bounded(
            bads.groupBy("months_to_default").agg(F.sum("loans")),
            horizon_months + 1,
            "ages",
        )
    )
    cumulative_counts = list(
        accumulate(by_age.get(age, 0) for age in range(horizon_months + 1))
    )
    return (
        [count / cumulative_counts[-1] for count in cumulative_counts] if by_age else []
    )


def compare_early_defaults(
    loans: DataFrame, performance: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compare actual and expected defaults to date by origination quarter, for loans with an incomplete window.

    Each loan's PD is scaled by the share of training defaults that had occurred by its current age. The result
    is empty if there are no training defaults. Loans with a null ``window_complete`` are excluded.
    """
    is_complete = col("window_complete")
    default_age = col("months_to_default")
    age = months_between("as_of_month", "first_payment_date").cast("int") + 1
    counts = materialize(
        loans.join(
            aggregate_window_events(performance, policy).select("loan_id", default_age),
            "loan_id",
            "left",
        )
        .filter(~is_complete | (col("sample_role") == TRAIN) & default_age.isNotNull())
        .groupBy(
            is_complete,
            "orig_year",
            "orig_quarter",
            age.alias("age"),
            default_age,
            "pd_pit",
        )
        .agg(F.count("*").alias("loans"))
    )
    curve = compute_emergence_curve(counts.filter(is_complete), policy.horizon_months)
    emergence_share = coalesce(get(lit(curve).cast("array<double>"), "age"), lit(0.0))
    loan_count = col("loans")
    pd_to_date = col("pd_pit") * emergence_share
    bads = when(default_age <= col("age"), loan_count).otherwise(0)
    return (
        counts.filter(~is_complete & lit(bool(curve)))
        .groupBy("orig_year", "orig_quarter")
        .agg(
            F.sum(loan_count).alias("loans"),
            F.sum(bads).alias("early_bads"),
            F.sum(loan_count * pd_to_date).alias("expected_early_bads"),
            F.sum(loan_count * col("pd_pit")).alias("expected_bads_24m"),
            backtest_z(pd_to_date, loan_count, bads).alias("z"),
        )
        .withColumn("traffic_light", traffic_light(col("z")))
    )


def get_terminal_events(
    performance: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return the ``loan_age`` and type (``ending``, one of ``TERMINAL_EVENT_TYPES``) of each loan's terminal event.

    This is the first default or exit, with default winning ties. Other loans are censored at their maximum age.
    """
    predicates = MonthlyPredicates(policy)
    default_age = min_age_where(predicates.default)
    exit_age = min_age_where(predicates.exited)
    end_age = coalesce(least(default_age, exit_age), F.max("loan_age"))
    event_type = (
        when(default_age == end_age, TERMINAL_EVENT_TYPES[0])
        .when(exit_age == end_age, TERMINAL_EVENT_TYPES[1])
        .otherwise(TERMINAL_EVENT_TYPES[2])
    )
    valid_age_df = performance.filter(col("loan_age") >= 0)
    return valid_age_df.groupBy("loan_id").agg(
        end_age.alias("loan_age"), event_type.alias("ending")
    )


def estimate_lifetime_curves(
    loans: DataFrame, performance: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Estimate cumulative default, exit and survival probabilities per score band at each terminal event age.

    Uses the Aalen-Johansen estimator for competing risks: censored loans stay at risk until last observed, and
    exited loans can no longer default. Bands are the deciles of all training loans, including those with no history.
    """
    events = loans.join(get_terminal_events(performance, policy), "loan_id", "left")
    counts = materialize(
        events.groupBy("sample_role", "score", "loan_age", "ending").agg(
            F.count("*").alias("loans")
        )
    )
    by_age = (
        ScoreBands.fit(counts)
        .assign(counts.dropna(subset="ending"))
        .groupBy("band", "loan_age")
        .agg(
            *[
                total(when(col("ending") == event, col("loans"))).alias(event)
                for event in TERMINAL_EVENT_TYPES
            ]
        )
    )
    band_window = Window.partitionBy("band")
    age_window, (defaults, exits, censored), at_risk = (
        band_window.orderBy("loan_age"),
        map(col, TERMINAL_EVENT_TYPES),
        col("at_risk"),
    )
    survival_df = (
        by_age.withColumn(
            "at_risk",
            F.sum(defaults + exits + censored).over(
                band_window.orderBy(desc("loan_age"))
            ),
        )
        .withColumn(
            "survival", product(1 - (defaults + exits) / at_risk).over(age_window)
        )
        .withColumn("weight", lag("survival", default=1.0).over(age_window) / at_risk)
    )
    return survival_df.select(
        "band",
        "loan_age",
        at_risk,
        *TERMINAL_EVENT_TYPES,
        "survival",
        F.sum(defaults * col("weight")).over(age_window).alias("cumulative_pd"),
        F.sum(exits * col("weight")).over(age_window).alias("cumulative_exit"),
    )
