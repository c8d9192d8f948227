"""Data profiling for the typed tables. Each profile is a single pass with map-side aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    date_format,
    explode,
    grouping,
    inline,
    lit,
    struct,
    theta_sketch_estimate,
    try_divide,
    try_sum,
    when,
)
from pyspark.sql.types import DecimalType

from oddsmith.functions import sketches
from oddsmith.functions.measures import decimal_mean, percent

LOAN_NUMERIC_FIELDS = (
    "credit_score",
    "vantage_score4",
    "orig_ltv",
    "orig_cltv",
    "orig_dti",
    "orig_upb",
    "orig_interest_rate",
    "mi_pct",
    "num_borrowers",
    "num_units",
    "orig_loan_term",
)
LOAN_CATEGORY_FIELDS = (
    "channel",
    "occupancy_status",
    "loan_purpose",
    "property_type",
    "first_time_homebuyer_flag",
    "special_eligibility_program",
    "relief_refinance_indicator",
    "property_valuation_method",
)
PANEL_NUMERIC_FIELDS = (
    "current_upb",
    "current_interest_rate",
    "estimated_ltv",
    "loan_age",
    "dq_months",
    "actual_loss",
)
PERCENTILES = {"p01": 0.01, "p50": 0.5, "p99": 0.99}


def _round_to_double(mean: Column, decimals: int | None) -> Column:
    """Optionally round a mean, then cast it to double. Rounding first keeps decimal ties exact."""
    return (mean if decimals is None else F.round(mean, decimals)).cast("double")


def vintage_sanity(loans: DataFrame) -> DataFrame:
    """Compute the loan count, mean credit score, mean interest rate and null rates by vintage."""
    row_count = count("*")
    return loans.groupBy("orig_year").agg(
        row_count.alias("loans"),
        _round_to_double(avg("credit_score"), 0).alias("avg_fico"),
        percent(row_count - count("credit_score"), row_count, 2).alias(
            "pct_fico_missing"
        ),
        percent(row_count - count("orig_dti"), row_count, 2).alias("pct_dti_missing"),
        _round_to_double(avg("orig_interest_rate"), 2).alias("avg_rate"),
    )


def panel_sanity(performance: DataFrame) -> DataFrame:
    """Return one row with the panel's row count, exact distinct loan count and month range."""
    return performance.agg(
        count("*").alias("perf_rows"),
        count_distinct("loan_id").alias("loans_with_history"),
        F.min("period_month").alias("first_month"),
        F.max("period_month").alias("latest_month"),
        count_if(col("period_month").isNull()).alias("null_months"),
    )


def compute_load_totals(loans: DataFrame, performance: DataFrame) -> DataFrame:
    """Compute the control totals of a load by table and year."""

    def aggregate_totals(
        table_name: str, df: DataFrame, year: Column, balance_col: str, date_col: str
    ) -> DataFrame:
        return df.groupBy(
            lit(table_name).alias("table_name"), year.cast("bigint").alias("year")
        ).agg(
            count("*").alias("row_count"),
            count_distinct("loan_id").alias("loans"),
            F.sum(balance_col).alias("total_upb"),
            F.min(date_col).alias("first_month"),
            F.max(date_col).alias("last_month"),
        )

    return aggregate_totals(
        "loans", loans, col("orig_year"), "orig_upb", "first_payment_date"
    ).unionByName(
        aggregate_totals(
            "performance",
            performance,
            F.year("period_month"),
            "current_upb",
            "period_month",
        )
    )


def profile_numeric_fields(
    df: DataFrame,
    group_col: str,
    fields: Sequence[str],
    mean_decimals: int | None = None,
) -> DataFrame:
    """Compute the null rate, range, mean and approximate percentiles of each field per group.

    The fields are aggregated in wide format and unpivoted afterwards, which avoids multiplying
    the input rows by the number of fields.
    """

    def build_partial_profile(field: str) -> Column:
        value = col(field).cast("double")
        is_decimal = isinstance(df.schema[field].dataType, DecimalType)
        return struct(
            lit(field).alias("field"),
            count(field).alias("present"),
            F.min(value).alias("low"),
            F.max(value).alias("high"),
            F.sum(value).alias("total"),
            (try_sum(field) if is_decimal else lit(None))
            .cast("decimal(38,9)")
            .alias("decimal_total"),
            sketches.percentile_sketch(value).alias("sketch"),
        )

    partial_aggs = (
        df.select(group_col, *fields, sketches.task_group())
        .groupBy(group_col, "task_group")
        .agg(
            count("*").alias("n"),
            array(*map(build_partial_profile, fields)).alias("fields"),
        )
        .select(group_col, "n", inline("fields"))
    )
    # Average decimals exactly, falling back to double precision if the decimal sum overflows.
    has_exact_sum = count("decimal_total") == count("total")
    exact_mean = when(
        has_exact_sum, decimal_mean(try_sum("decimal_total"), F.sum("present"))
    )
    means = [exact_mean, try_divide(F.sum("total"), F.sum("present"))]
    profile = partial_aggs.groupBy(group_col, "field").agg(
        F.sum("n").alias("n"),
        (F.sum("n") - F.sum("present")).alias("n_missing"),
        F.min("low").alias("min_value"),
        sketches.merge_percentile_sketches(
            col("sketch"), list(PERCENTILES.values())
        ).alias("percentiles"),
        F.max("high").alias("max_value"),
        coalesce(*[_round_to_double(mean, mean_decimals) for mean in means]).alias(
            "mean_value"
        ),
    )
    return profile.select(
        group_col,
        "field",
        "n",
        "n_missing",
        percent("n_missing", "n", 2).alias("pct_missing"),
        "min_value",
        *[col("percentiles")[i].alias(name) for i, name in enumerate(PERCENTILES)],
        "max_value",
        "mean_value",
    )


def profile_categorical_fields(
    df: DataFrame, group_col: str, fields: Sequence[str]
) -> DataFrame:
    """Compute the value distribution of each field per group, reporting nulls as ``<MISSING>``.

    Group sizes are joined rather than computed with a window, which would send all distinct values
    of a free-text field to a single task.
    """
    unpivoted = df.unpivot(group_col, list(fields), "field", "value").fillna(
        {"value": "<MISSING>"}
    )
    value_counts = unpivoted.groupBy(group_col, "field", "value").agg(
        count("*").alias("n")
    )
    group_sizes = df.groupBy(col(group_col).alias("group")).agg(
        count("*").alias("group_rows")
    )
    return value_counts.join(
        group_sizes, col(group_col).eqNullSafe(col("group"))
    ).select(
        group_col, "field", "value", "n", percent("n", "group_rows", 2).alias("pct")
    )


def attribute_missing_dti(
    loans: DataFrame, year_range: tuple[int, int] = (2008, 2016)
) -> DataFrame:
    """Compute the share of missing debt-to-income ratios explained by relief refinances, which did not require one."""
    is_dti_missing = col("orig_dti").isNull()
    return (
        loans.filter(col("orig_year").between(*year_range))
        .groupBy("orig_year")
        .agg(
            count_if(is_dti_missing).alias("dti_missing"),
            count_if(is_dti_missing & (col("relief_refinance_indicator") == "Y")).alias(
                "missing_and_relief_refi"
            ),
        )
        .withColumn(
            "pct_of_missing_explained",
            percent("missing_and_relief_refi", "dti_missing", 1),
        )
    )


def compute_panel_coverage(performance: DataFrame) -> DataFrame:
    """Compute row counts and approximate distinct loan counts overall, by month and by servicer.

    Only sketches are shuffled. The overall sketch is the union of the monthly sketches.
    """
    month = col("period_month")
    servicer = col("servicer_name")
    task_group = col("task_group")
    partial_aggs = (
        performance.select(month, servicer, "loan_id", sketches.task_group())
        .groupingSets(
            [[month, task_group], [servicer, task_group]], month, servicer, task_group
        )
        .agg(
            (grouping(month) == 0).alias("monthly"),
            count("*").alias("perf_rows"),
            sketches.distinct_sketch(col("loan_id")).alias("sketch"),
        )
    )
    merge_exprs = [
        F.sum("perf_rows").alias("perf_rows"),
        sketches.merge_distinct_sketches(col("sketch")).alias("sketch"),
    ]
    segments = when(
        col("monthly"),
        create_map(lit("month"), date_format(month, "yyyy-MM"), lit("all"), lit("all")),
    ).otherwise(create_map(lit("servicer"), servicer))
    return (
        partial_aggs.groupBy("monthly", month, servicer)
        .agg(*merge_exprs)
        .select(explode(segments).alias("level", "segment"), "perf_rows", "sketch")
        .groupBy("level", "segment")
        .agg(*merge_exprs)
        .select(
            "level",
            "segment",
            "perf_rows",
            theta_sketch_estimate("sketch").alias("approx_loans"),
        )
    )
