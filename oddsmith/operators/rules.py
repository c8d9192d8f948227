"""The fourteen data quality rules for the typed tables.

Both tables are reduced to one row of counters per loan ID using a union and an aggregation instead of a
join, so skewed keys are pre-aggregated before the shuffle. Each rule is then a sum over those counters,
and the loans that violate it are the rows that contribute to its failure count.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    when,
    year,
)

from oddsmith.functions.literals import sql_literal_list
from oddsmith.functions.measures import percent, total, totals
from oddsmith.operators.cleaning import FORECLOSED, NOT_YET_REPORTED

LOANS = "loans"
PERFORMANCE = "performance"


@dataclass(frozen=True)
class RowRule:
    """A row-level rule: no row matching ``applies_if`` should satisfy the SQL predicate ``broken_if``."""

    rule_id: str
    table: str
    description: str
    broken_if: str
    applies_if: str | None = None

    @property
    def failing(self) -> str:
        """The name of the column that counts failing rows."""
        return f"failing_{self.rule_id}"

    @property
    def checked(self) -> str:
        """The name of the column that counts checked rows."""
        return f"checked_{self.rule_id}" if self.applies_if else f"{self.table}_rows"


@dataclass(frozen=True)
class KeyRule:
    """A key constraint. ``failing`` and ``checked`` are SQL expressions summed over the per-loan counters."""

    rule_id: str
    table: str
    description: str
    failing: str
    checked: str


UNREPORTED_PREDICATE = f"dq_status_raw = '{NOT_YET_REPORTED}'"
UNPARSED_PREDICATE = (
    f"dq_months IS NULL AND dq_status_raw NOT IN ('{FORECLOSED}', '{NOT_YET_REPORTED}')"
)
NEGATIVE_AGE_PREDICATE = "loan_age < 0"

ROW_RULES = (
    RowRule("L03", LOANS, "No usable bureau score", "credit_score IS NULL"),
    RowRule("L04", LOANS, "No debt-to-income ratio", "orig_dti IS NULL"),
    RowRule(
        "L05",
        LOANS,
        "Debt-to-income ratio over 65",
        "orig_dti > 65",
        "orig_dti IS NOT NULL",
    ),
    RowRule(
        "L06",
        LOANS,
        "All liens together are less than the first lien",
        "orig_cltv < orig_ltv",
        "orig_cltv IS NOT NULL AND orig_ltv IS NOT NULL",
    ),
    RowRule(
        "L07",
        LOANS,
        "Note rate outside (0, 15]",
        "orig_interest_rate <= 0 OR orig_interest_rate > 15",
    ),
    RowRule("L08", LOANS, "No first payment month", "first_payment_date IS NULL"),
    RowRule(
        "L09",
        LOANS,
        "Matures before its first payment",
        "maturity_date < first_payment_date",
    ),
    RowRule("P03", PERFORMANCE, "Status is still to be reported", UNREPORTED_PREDICATE),
    RowRule("P04", PERFORMANCE, "Status is no known code", UNPARSED_PREDICATE),
    RowRule("P05", PERFORMANCE, "Age is below zero", NEGATIVE_AGE_PREDICATE),
)
UNIQUENESS_RULES = (
    KeyRule(
        "L01",
        LOANS,
        "Id is absent or used before",
        "IF(loan_id IS NULL, loans_rows, greatest(loans_rows - 1, 0))",
        "loans_rows",
    ),
    KeyRule(
        "P01",
        PERFORMANCE,
        "A loan's month is reported more than once",
        "repeated_months",
        "performance_rows",
    ),
)
REFERENTIAL_RULES = (
    KeyRule(
        "L02",
        LOANS,
        "Never appears in the monthly panel",
        "IF(loan_id IS NULL OR performance_rows = 0, loans_rows, 0)",
        "loans_rows",
    ),
    KeyRule(
        "P02",
        PERFORMANCE,
        "Id belongs to no known loan",
        "BIGINT(performance_rows > 0 AND (loan_id IS NULL OR loans_rows = 0))",
        "BIGINT(performance_rows > 0)",
    ),
)
ALL_RULES = tuple(
    sorted(
        ROW_RULES + UNIQUENESS_RULES + REFERENTIAL_RULES, key=lambda rule: rule.rule_id
    )
)


def _row_predicates(table: str, rules: Sequence[RowRule]) -> dict[str, str]:
    """Map each of a table's counter columns to the SQL predicate for the rows it counts."""
    predicates = {f"{table}_rows": "true"}
    for rule in rules:
        if rule.table == table:
            predicates |= {
                rule.failing: rule.broken_if,
                rule.checked: rule.applies_if or "true",
            }
    return predicates


def _row_counters(table: str, rules: Sequence[RowRule]) -> list[Column]:
    return [
        expr(f"count_if({predicate}) AS {counter}")
        for counter, predicate in _row_predicates(table, rules).items()
    ]


def _aggregate_by_loan_year(
    performance: DataFrame, extra_keys: Sequence[str], counters: Sequence[Column]
) -> DataFrame:
    """Aggregate the counters per loan and ``report_year``, and count the months with duplicate rows.

    Using one conditional count per month shuffles up to twelve times fewer rows than grouping by
    month. Rows with a null ``period_month`` are treated as a single month of the null year.
    """
    date_parts = {
        "report_year": year("period_month").cast("bigint"),
        "month_no": coalesce(F.month("period_month"), lit(1)),
    }
    duplicate_months_sql = " + ".join(
        f"BIGINT(count_if(month_no = {month}) > 1)" for month in range(1, 13)
    )
    return (
        performance.withColumns(date_parts)
        .groupBy("loan_id", "report_year", *extra_keys)
        .agg(*counters, expr(duplicate_months_sql).alias("repeated_months"))
    )


def build_rule_counters(
    loans: DataFrame, performance: DataFrame, row_rules: Sequence[RowRule] = ROW_RULES
) -> DataFrame:
    """Return one row of rule counters per loan ID in either table, including the null ID."""
    flag_exprs = [
        f"BIGINT({predicate}) AS {counter}"
        for counter, predicate in _row_predicates(LOANS, row_rules).items()
    ]
    yearly_counts = _aggregate_by_loan_year(
        performance, (), _row_counters(PERFORMANCE, row_rules)
    ).drop("report_year")
    combined = loans.selectExpr("loan_id", *flag_exprs).unionByName(
        yearly_counts, allowMissingColumns=True
    )
    return combined.groupBy("loan_id").agg(
        *totals(*[name for name in combined.columns if name != "loan_id"])
    )


def rule_report(
    rule_counters: DataFrame, rules: Sequence[RowRule | KeyRule] = ALL_RULES
) -> DataFrame:
    """Return one row per rule with its failing count, checked count and failure rate."""
    structs_sql = ", ".join(
        f"struct({sql_literal_list([rule.rule_id, rule.table, rule.description])}, "
        f"coalesce(sum({rule.failing}), 0), coalesce(sum({rule.checked}), 0))"
        for rule in rules
    )
    return (
        rule_counters.agg(expr(f"array({structs_sql})").alias("lines"))
        .select(
            inline("lines").alias("rule_id", "table_name", "rule", "failing", "checked")
        )
        .withColumn("pct_failing", percent("failing", "checked", 3))
    )


def check_row_rules(
    df: DataFrame, table: str, rules: Sequence[RowRule] = ROW_RULES
) -> DataFrame:
    """Evaluate only the row-level rules of one table, which avoids a shuffle by loan ID."""
    return rule_report(
        df.agg(*_row_counters(table, rules)),
        [rule for rule in rules if rule.table == table],
    )


def find_rule_violations(
    rule_counters: DataFrame, rules: Sequence[RowRule | KeyRule] = ALL_RULES
) -> DataFrame:
    """Return one row per rule and violating loan ID, with that ID's failure count."""
    failure_counts = rule_counters.selectExpr(
        "loan_id", *[f"{rule.failing} AS {rule.rule_id}" for rule in rules]
    )
    violations = failure_counts.unpivot("loan_id", None, "rule_id", "failing").filter(
        col("failing") > 0
    )
    return violations.select("rule_id", "loan_id", "failing")


def panel_error_aggregates() -> list[Column]:
    """Return the ``perf_rows``, ``unreported``, ``unparsed`` and ``negative_age`` aggregates for panel rows."""
    return [
        count("*").alias("perf_rows"),
        count_if(expr(UNREPORTED_PREDICATE)).alias("unreported"),
        count_if(expr(UNPARSED_PREDICATE)).alias("unparsed"),
        count_if(expr(NEGATIVE_AGE_PREDICATE)).alias("negative_age"),
    ]


def summarize_servicer_quality(loans: DataFrame, performance: DataFrame) -> DataFrame:
    """Summarize the panel's data quality issues by servicer and reporting year."""
    known_ids = loans.select("loan_id").distinct().withColumn("known", lit(True))
    per_loan = _aggregate_by_loan_year(
        performance, ["servicer_name"], panel_error_aggregates()
    ).join(known_ids, "loan_id", "left")
    report = per_loan.groupBy("servicer_name", "report_year").agg(
        total("perf_rows").alias("perf_rows"),
        count("loan_id").alias("loans"),
        *totals("unreported", "unparsed", "negative_age"),
        total(when(col("known").isNull(), col("perf_rows"))).alias("orphan_rows"),
        total("repeated_months").alias("duplicate_months"),
    )
    yearly_row_count = F.sum("perf_rows").over(Window.partitionBy("report_year"))
    return report.withColumn("share_of_year", col("perf_rows") / yearly_row_count)
