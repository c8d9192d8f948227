"""Default labels and sample roles.

A loan is bad if, within the outcome window, it becomes three months delinquent outside forbearance or
disaster relief, is foreclosed, or ends in a credit event. It is labelled only once its window is complete:
labelling immature loans would count their defaults but not their survivors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    coalesce,
    col,
    conv,
    lit,
    md5,
    substring,
    when,
)

from oddsmith import config
from oddsmith.config import DEFAULT_POLICY, RAW_TARGET, TARGET, LabelPolicy
from oddsmith.operators.skew import HotKeys

PAID_OFF = "01"
FORBEARANCE = "F"

LOAN_COLUMNS = ("loan_id", "orig_year", "first_payment_date")
EVENT_FLAGS = (
    "ever_90dpd_raw",
    "ever_90dpd",
    "ever_reo",
    "credit_termination",
    "left_pool",
    "prepaid",
    "any_forbearance",
    "dq90_while_in_forbearance",
    "any_disaster_dq",
    "any_modification",
)
EVENT_COLUMNS = ("max_age_observed", *EVENT_FLAGS, "months_to_default")


class MonthlyPredicates:
    """Predicates on a typed monthly record. They use three-valued logic, so null inputs can yield null."""

    COLUMNS = (
        "loan_age",
        "dq_months",
        "is_reo",
        "zero_balance_code",
        "borrower_assistance_code",
        "dq_due_to_disaster",
    )

    def __init__(self, policy: LabelPolicy = DEFAULT_POLICY):
        self.in_window = col("loan_age").between(0, policy.horizon_months)
        self.delinquent = col("dq_months") >= policy.months_behind
        self.forborne = col("borrower_assistance_code") == FORBEARANCE
        self.disaster = col("dq_due_to_disaster") == "Y"
        self.paused = (self.forborne | self.disaster).eqNullSafe(True)
        self.unexcused = self.delinquent & ~self.paused
        self.exited = col("zero_balance_code").isNotNull()
        self.credit_event = col("zero_balance_code").isin(*policy.credit_event_codes)
        reo_or_credit_event = col("is_reo") | self.credit_event
        self.default = self.unexcused | reo_or_credit_event
        self.raw_default = self.delinquent | reo_or_credit_event


def min_age_where(condition: Column) -> Column:
    """Return an aggregate expression for the minimum loan age at which ``condition`` is true."""
    return F.min(when(condition, col("loan_age")))


def aggregate_window_events(
    performance: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Aggregate each loan's outcome window into one row with its event flags and age at default."""
    predicates = MonthlyPredicates(policy)
    exit_code = col("zero_balance_code")
    flag_conditions = {
        "ever_90dpd_raw": predicates.delinquent,
        "ever_90dpd": predicates.unexcused,
        "ever_reo": col("is_reo"),
        "credit_termination": predicates.credit_event,
        "left_pool": exit_code.isNotNull(),
        "prepaid": exit_code == PAID_OFF,
        "any_forbearance": predicates.forborne,
        "dq90_while_in_forbearance": predicates.delinquent & predicates.forborne,
        "any_disaster_dq": predicates.disaster,
        "any_modification": col("modification_flag").isin("Y", "P"),
    }
    return (
        performance.filter(predicates.in_window)
        .groupBy("loan_id")
        .agg(
            F.max("loan_age").alias("max_age_observed"),
            *[bool_or(flag_conditions[flag]).alias(flag) for flag in EVENT_FLAGS],
            min_age_where(predicates.default).alias("months_to_default"),
        )
    )


def latest_month(performance: DataFrame) -> Column:
    """Return the panel's latest reporting month as a scalar subquery."""
    return performance.agg(F.max("period_month")).scalar()


def window_complete(as_of: Column, horizon_months: Column | int) -> Column:
    """Return whether the last scheduled payment in the outcome window was due by ``as_of``."""
    return add_months("first_payment_date", horizon_months - 1) <= as_of


def sample_role(is_complete: Column, policy: LabelPolicy = DEFAULT_POLICY) -> Column:
    """Assign each loan a sample role. The train/test split hashes the loan ID, so it is stable across runs."""
    year = col("orig_year")
    hash_bucket = conv(substring(md5("loan_id"), 1, 8), 16, 10).cast("bigint") % 10
    labeled_role = coalesce(
        when(year.between(*policy.covid_years), config.COVID_HOLDOUT),
        when(year.between(*policy.out_of_time_years), config.OUT_OF_TIME),
        when(year >= policy.first_recent_year, config.RECENT),
        when(hash_bucket < policy.train_tenths, config.TRAIN),
        lit(config.TEST),
    )
    return when(is_complete, labeled_role).otherwise(config.MONITOR)


def apply_labels(
    loan_events: DataFrame,
    as_of: Column,
    policy: LabelPolicy = DEFAULT_POLICY,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add both targets and the sample role, as of a given month, to loans already joined to their window events."""
    is_complete = col("window_complete")
    reo_or_credit_event = col("ever_reo") | col("credit_termination")

    def build_target(delinquency_flag: str) -> Column:
        return when(
            is_complete,
            (col(delinquency_flag) | reo_or_credit_event)
            .eqNullSafe(True)
            .cast("bigint"),
        )

    return (
        loan_events.withColumn("as_of_month", as_of)
        .withColumn(
            "window_complete",
            window_complete(col("as_of_month"), policy.horizon_months),
        )
        .select(
            *LOAN_COLUMNS,
            "max_age_observed",
            "window_complete",
            *EVENT_FLAGS,
            "months_to_default",
            build_target("ever_90dpd").alias(TARGET),
            build_target("ever_90dpd_raw").alias(RAW_TARGET),
            sample_role(is_complete, policy).alias("sample_role"),
            "as_of_month",
            *keep,
        )
    )


def loan_outcomes(
    loans: DataFrame,
    performance: DataFrame,
    as_of: Column,
    policy: LabelPolicy = DEFAULT_POLICY,
    hot_ids: HotKeys | None = None,
) -> DataFrame:
    """Label each loan row as of a given month. The panel is aggregated to one row per loan before the join."""
    hot_ids = hot_ids or HotKeys.find(loans, "loan_id")
    loan_events = hot_ids.join(
        loans.select(*LOAN_COLUMNS),
        aggregate_window_events(performance, policy),
        "left",
    )
    return apply_labels(loan_events, as_of, policy)
