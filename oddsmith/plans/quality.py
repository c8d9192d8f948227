"""Data profiling and integrity checks for the raw portfolio. Failed checks are reported but never fail the job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddsmith.operators import cleaning, profiling, rules
from oddsmith.plans.books import RawPortfolio
from oddsmith.sources.inputs import has_input, read_input
from oddsmith.sources.warehouse import Warehouse


def _profile_numeric_fields(loans: DataFrame) -> DataFrame:
    return profiling.profile_numeric_fields(
        loans, "orig_year", profiling.LOAN_NUMERIC_FIELDS, mean_decimals=3
    )


def _profile_categorical_fields(loans: DataFrame) -> DataFrame:
    return profiling.profile_categorical_fields(
        loans, "orig_year", profiling.LOAN_CATEGORY_FIELDS
    )


def _load_rule_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    portfolio = RawPortfolio(spark, data_dir)
    return rules.build_rule_counters(portfolio.loans, portfolio.performance)


def store_quality_reports(
    store: Warehouse, loans: DataFrame, performance: DataFrame
) -> DataFrame:
    """Overwrite the three ``dq_`` tables and return the rule report."""
    tables = {
        "dq_rules": rules.rule_report(rules.build_rule_counters(loans, performance)),
        "dq_field_profile": _profile_numeric_fields(loans),
        "dq_category_profile": _profile_categorical_fields(loans),
    }
    return store.replace_all(tables)["dq_rules"]


def data_quality_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Profile the loan fields, check the fourteen integrity rules, store the results and return the rule report."""
    portfolio = RawPortfolio(spark, data_dir)
    return store_quality_reports(
        Warehouse(spark, output), portfolio.loans, portfolio.performance
    )


def vintage_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sanity-check a new load by vintage: loan counts, mean bureau score and interest rate, and null rates."""
    return profiling.vintage_sanity(RawPortfolio(spark, data_dir).loans)


def panel_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the row count, loan count and date range of the monthly performance data."""
    return profiling.panel_sanity(RawPortfolio(spark, data_dir).performance)


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric loan fields by vintage."""
    return _profile_numeric_fields(RawPortfolio(spark, data_dir).loans)


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the value distribution of the categorical loan fields by vintage."""
    return _profile_categorical_fields(RawPortfolio(spark, data_dir).loans)


def missingness_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the missing debt-to-income data is attributable to relief refinances."""
    return profiling.attribute_missing_dti(RawPortfolio(spark, data_dir).loans)


def approx_panel_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct loan counts in the performance data: overall, by month and by servicer."""
    return profiling.compute_panel_coverage(RawPortfolio(spark, data_dir).performance)


def approx_servicer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the numeric performance fields by servicer."""
    performance = RawPortfolio(spark, data_dir).performance
    return profiling.profile_numeric_fields(
        performance, "servicer_name", profiling.PANEL_NUMERIC_FIELDS
    ).drop("pct_missing")


def row_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check only the row-level rules, which is fast because no loan records are shuffled."""
    portfolio = RawPortfolio(spark, data_dir)
    return rules.check_row_rules(portfolio.loans, rules.LOANS).unionByName(
        rules.check_row_rules(portfolio.performance, rules.PERFORMANCE)
    )


def uniqueness_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for duplicate loan IDs and duplicate loan-month records."""
    return rules.rule_report(
        _load_rule_counters(spark, data_dir), rules.UNIQUENESS_RULES
    )


def referential_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity in both directions between loans and performance records."""
    return rules.rule_report(
        _load_rule_counters(spark, data_dir), rules.REFERENTIAL_RULES
    )


def rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the loans that violate each rule so that they can be corrected at the source."""
    return rules.find_rule_violations(_load_rule_counters(spark, data_dir))


def servicer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize performance data quality issues by servicer and year to identify who reports invalid data."""
    portfolio = RawPortfolio(spark, data_dir)
    return rules.summarize_servicer_quality(portfolio.loans, portfolio.performance)


def rejected_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows rejected during type casting by table, reason and invalid value, for reporting to the data provider.

    The ``perf_updates`` input is optional.
    """
    cleaners = {
        "orig_raw": cleaning.clean_loans,
        "perf_raw": cleaning.clean_performance,
    }
    if has_input(spark, data_dir, "perf_updates"):
        cleaners["perf_updates"] = cleaning.clean_updates
    rejected_by_table = {
        table: clean(read_input(spark, data_dir, table)).rejected
        for table, clean in cleaners.items()
    }
    return cleaning.count_rejected_rows(rejected_by_table)
