"""Default label reports by vintage and sample, and their sensitivity to the label definition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    posexplode,
    try_divide,
)

from oddsmith.config import DEFAULT_POLICY, RAW_TARGET, TARGET, LabelPolicy
from oddsmith.functions.measures import (
    outcome_counts,
    percent,
    concat_sorted_distinct,
    total,
)
from oddsmith.operators.labels import (
    LOAN_COLUMNS,
    MonthlyPredicates,
    min_age_where,
    window_complete,
)
from oddsmith.operators.skew import HotKeys


def vintage_default_rates(outcomes: DataFrame) -> DataFrame:
    """Compute each vintage's default rate with and without the forbearance adjustment, in percent."""
    return outcomes.groupBy("orig_year").agg(
        concat_sorted_distinct("sample_role").alias("roles"),
        *outcome_counts(TARGET),
        percent(F.sum(RAW_TARGET), count(RAW_TARGET), 3).alias("bad_rate_raw_pct"),
        percent(F.sum(TARGET), count(TARGET), 3).alias("bad_rate_pct"),
        percent(count_if("any_forbearance"), count("*"), 2).alias(
            "pct_ever_forbearance"
        ),
    )


def sample_design_summary(outcomes: DataFrame) -> DataFrame:
    """Summarize the size, default rate and vintage range of each sample."""
    return outcomes.groupBy("sample_role").agg(
        count("*").alias("loans"),
        total(TARGET).alias("bads"),
        percent(F.sum(TARGET), count(TARGET), 3).alias("bad_rate_pct"),
        F.min("orig_year").alias("from_year"),
        F.max("orig_year").alias("to_year"),
    )


def compute_forbearance_impact(outcomes: DataFrame) -> DataFrame:
    """Count, by vintage, raw defaults excused by payment relief and defaults on loans too recent to label."""
    is_excused = col(RAW_TARGET) > col(TARGET)
    excused_count = count_if(is_excused)
    forbearance_count = count_if(is_excused & col("dq90_while_in_forbearance"))
    return outcomes.groupBy("orig_year").agg(
        count(TARGET).alias("labeled"),
        total(RAW_TARGET).alias("raw_bads"),
        total(TARGET).alias("bads"),
        forbearance_count.alias("excused_forbearance"),
        (excused_count - forbearance_count).alias("excused_disaster"),
        try_divide(excused_count, F.sum(RAW_TARGET)).alias("excused_share"),
        count_if(col(TARGET).isNull() & col("months_to_default").isNotNull()).alias(
            "immature_defaults"
        ),
    )


def compute_emergence_curves(
    outcomes: DataFrame, policy: LabelPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Count new and cumulative defaults of labeled loans by vintage and loan age within the outcome window."""
    ages = range(policy.horizon_months + 1)
    defaults_by_age = array(
        *[expr(f"count_if(months_to_default = {age})") for age in ages]
    )
    vintages = (
        outcomes.dropna(subset=["orig_year", TARGET])
        .groupBy("orig_year")
        .agg(count("*").alias("labeled"), defaults_by_age.alias("by_age"))
    )
    cumulative_bads = F.sum("new_bads").over(
        Window.partitionBy("orig_year").orderBy("age")
    )
    return vintages.select(
        "orig_year", "labeled", posexplode("by_age").alias("age", "new_bads")
    ).select(
        "orig_year",
        col("age").cast("bigint").alias("loan_age"),
        "labeled",
        "new_bads",
        cumulative_bads.alias("cumulative_bads"),
        (cumulative_bads / col("labeled")).alias("cumulative_bad_rate"),
    )


def compare_outcome_horizons(
    loans: DataFrame,
    performance: DataFrame,
    as_of: Column,
    horizons: Sequence[int] = (12, 18, 24, 36),
    policy: LabelPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Compute each vintage's default rate for several outcome horizons.

    The age at first default determines the label for every horizon, so the panel is aggregated only once.
    """
    predicates = MonthlyPredicates(replace(policy, horizon_months=max(horizons)))
    first_defaults = (
        performance.filter(predicates.raw_default & predicates.in_window)
        .groupBy("loan_id")
        .agg(
            min_age_where(predicates.default).alias("default_age"),
            F.min("loan_age").alias("raw_default_age"),
        )
    )
    histories = HotKeys.find(loans, "loan_id").join(
        loans.select(*LOAN_COLUMNS), first_defaults, "left"
    )
    horizon_months = col("months")
    is_complete = window_complete(col("as_of_month"), horizon_months)
    return (
        histories.withColumn("as_of_month", as_of)
        .withColumn("months", explode(lit(list(horizons))))
        .groupBy(horizon_months.cast("bigint").alias("horizon"), "orig_year")
        .agg(
            count("*").alias("loans"),
            count_if(is_complete).alias("labeled"),
            count_if(is_complete & (col("default_age") <= horizon_months)).alias(
                "bads"
            ),
            count_if(is_complete & (col("raw_default_age") <= horizon_months)).alias(
                "raw_bads"
            ),
        )
        .withColumn("bad_rate", try_divide("bads", "labeled"))
    )
