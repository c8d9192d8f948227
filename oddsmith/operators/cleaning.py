"""Parse raw origination and performance text into typed tables.

Unparseable values become null. A row is rejected only if it cannot be dated: a loan whose ID has
no parseable vintage, or a monthly record with an invalid reporting month.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    from_json,
    lit,
    struct,
    substring,
    to_json,
    when,
)

from oddsmith.functions.parsing import (
    code,
    parse_decimal,
    trim_to_null,
    integer,
    is_valid_month,
    month,
    trim_whitespace,
)
from oddsmith.functions.text import map_labels

BUREAU_SCORE_RANGE = (300, 850)
FORECLOSED = "RA"
NOT_YET_REPORTED = "XX"

# A loan ID such as L07Q30000412 has a two-digit year at positions 2-3 and the quarter at position 5.
_LOAN_ID_VINTAGE_PATTERN = r"(?s)^.[0-9]{2}.[0-9]"


class RejectionReason(NamedTuple):
    """A reason for rejecting a row: its report ``code``, its ``reject_reason`` text, and the invalid field, if any."""

    code: str
    reason: str
    field: str | None = None


BAD_LOAN_ID = RejectionReason(
    "bad_loan_id", "no vintage in the loan id", "loan_sequence_number"
)
BAD_PERIOD = RejectionReason(
    "bad_period", "unreadable reporting month", "monthly_reporting_period"
)
NULL_LOAN_ID = RejectionReason("null_loan_id", "no loan id")
NULL_PERIOD = RejectionReason("null_period", "no reporting month")
REJECTION_REASONS = (BAD_LOAN_ID, BAD_PERIOD, NULL_LOAN_ID, NULL_PERIOD)


@dataclass(frozen=True)
class CleaningResult:
    """Raw rows, the ``columns`` expressions that parse them, and a ``reject_reason`` that is null for valid rows."""

    raw: DataFrame
    columns: Mapping[str, Column]
    reject_reason: Column

    @cached_property
    def typed(self) -> DataFrame:
        """The valid rows, parsed into typed columns."""
        return (
            self.raw.filter(self.reject_reason.isNull())
            .select(*self.columns.values())
            .toDF(*self.columns)
        )

    @cached_property
    def rejected(self) -> DataFrame:
        """The rejected raw rows, with their ``reject_reason``."""
        return self.raw.withColumn("reject_reason", self.reject_reason).filter(
            col("reject_reason").isNotNull()
        )

    @property
    def routed(self) -> DataFrame:
        """Valid and rejected rows with an ``is_rejected`` flag, so they can be written separately in a single pass.

        A rejected row is serialized as JSON in the ``loan_id`` column; :meth:`unpack` deserializes it.
        """
        is_rejected = self.reject_reason.isNotNull()
        record_json = to_json(
            struct(*self.raw.columns, self.reject_reason.alias("reject_reason"))
        )
        columns = {
            **self.columns,
            "loan_id": when(is_rejected, record_json).otherwise(
                self.columns["loan_id"]
            ),
        }
        return self.raw.select(*columns.values(), is_rejected).toDF(
            *columns, "is_rejected"
        )

    def unpack(self, routed: DataFrame) -> DataFrame:
        """Deserialize the rejected rows of :attr:`routed` into the schema of :attr:`rejected`."""
        return routed.select(
            from_json("loan_id", self.rejected.schema).alias("record")
        ).select("record.*")


def _parse_bureau_score(column: str) -> Column:
    score = integer(column)
    return when(score.between(*BUREAU_SCORE_RANGE), score)


def clean_loans(raw: DataFrame) -> CleaningResult:
    """Parse origination records, replacing each field's not-available sentinel with null."""
    loan_id = trim_whitespace("loan_sequence_number")
    has_invalid_vintage = ~loan_id.rlike(_LOAN_ID_VINTAGE_PATTERN)
    columns = {
        "loan_id": loan_id,
        "orig_year": 2000 + substring(loan_id, 2, 2).try_cast("bigint"),
        "orig_quarter": substring(loan_id, 5, 1).try_cast("bigint"),
        "credit_score": _parse_bureau_score("credit_score"),
        "vantage_score4": _parse_bureau_score("vantage_score4"),
        "first_payment_date": month("first_payment_date"),
        "maturity_date": month("maturity_date"),
        "first_time_homebuyer_flag": code(
            "first_time_homebuyer_flag", not_available="9"
        ),
        "msa": code("msa"),
        "mi_pct": integer("mi_pct", not_available="999"),
        "num_units": integer("num_units", not_available="99"),
        "occupancy_status": code("occupancy_status", not_available="9"),
        "orig_cltv": integer("orig_cltv", not_available="999"),
        "orig_dti": integer("orig_dti", not_available="999"),
        "orig_upb": parse_decimal("orig_upb", 38),
        "orig_ltv": integer("orig_ltv", not_available="999"),
        "orig_interest_rate": parse_decimal("orig_interest_rate", 18),
        "channel": code("channel", not_available="9"),
        "ppm_flag": code("ppm_flag"),
        "amortization_type": code("amortization_type"),
        "property_state": code("property_state"),
        "property_type": code("property_type", not_available="99"),
        "postal_code_3digit": code("postal_code"),
        "loan_purpose": code("loan_purpose", not_available="9"),
        "orig_loan_term": integer("orig_loan_term"),
        "num_borrowers": integer("num_borrowers", not_available="99"),
        "seller_name": trim_to_null("seller_name"),
        "super_conforming_flag": code("super_conforming_flag"),
        "special_eligibility_program": code("special_eligibility_program"),
        "relief_refinance_indicator": code("relief_refinance_indicator"),
        "property_valuation_method": code(
            "property_valuation_method", not_available="7"
        ),
        "interest_only_indicator": code("interest_only_indicator"),
    }
    return CleaningResult(raw, columns, when(has_invalid_vintage, BAD_LOAN_ID.reason))


def clean_performance(raw: DataFrame) -> CleaningResult:
    """Parse monthly performance records.

    The delinquency status is kept as text, and also split into months delinquent and a foreclosure flag.
    """
    is_period_null_or_valid = col("monthly_reporting_period").isNull() | is_valid_month(
        "monthly_reporting_period"
    )
    status = trim_whitespace("current_loan_delinquency_status")
    columns = {
        "loan_id": trim_whitespace("loan_sequence_number"),
        "period_month": month("monthly_reporting_period"),
        "current_upb": parse_decimal("current_actual_upb", 38),
        "dq_status_raw": status,
        "dq_months": integer("current_loan_delinquency_status"),
        "is_reo": status == FORECLOSED,
        "loan_age": integer("loan_age"),
        "remaining_months": integer("remaining_months_to_maturity"),
        "modification_flag": code("modification_flag"),
        "zero_balance_code": code("zero_balance_code"),
        "zero_balance_date": month("zero_balance_effective_date"),
        "current_interest_rate": parse_decimal("current_interest_rate", 18),
        "estimated_ltv": integer("estimated_ltv", not_available="999"),
        "payment_deferral": code("payment_deferral"),
        "dq_due_to_disaster": code("delinquency_due_to_disaster"),
        "borrower_assistance_code": code("borrower_assistance_status_code"),
        "actual_loss": parse_decimal("actual_loss", 38),
        "mi_cancellation_indicator": code(
            "mi_cancellation_indicator", not_available="7"
        ),
        "servicer_name": trim_to_null("servicer_name"),
    }
    return CleaningResult(
        raw, columns, when(~is_period_null_or_valid, BAD_PERIOD.reason)
    )


def get_reported_months(raw: DataFrame) -> DataFrame:
    """Return the ``period_month`` values of raw monthly records, parsing each distinct string only once."""
    distinct_periods = raw.select("monthly_reporting_period").distinct()
    return distinct_periods.select(
        month("monthly_reporting_period").alias("period_month")
    )


def clean_updates(raw: DataFrame) -> CleaningResult:
    """Parse late-arriving and restated monthly records, also rejecting those with a null loan ID or month."""
    performance = clean_performance(raw)
    columns = {
        **performance.columns,
        "update_id": col("update_id"),
        "received_at": col("received_at"),
    }
    reject_reason = coalesce(
        performance.reject_reason,
        when(col("loan_sequence_number").isNull(), NULL_LOAN_ID.reason),
        when(col("monthly_reporting_period").isNull(), NULL_PERIOD.reason),
    )
    return CleaningResult(raw, columns, reject_reason)


def count_rejected_rows(rejected_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Count rejected rows by table, rejection reason and raw invalid value."""

    def select_rejection_details(table_name: str, df: DataFrame) -> DataFrame:
        reject_reason = col("reject_reason")
        invalid_values = [
            when(reject_reason == rejection.reason, col(rejection.field))
            for rejection in REJECTION_REASONS
            if rejection.field in df.columns
        ]
        return df.select(
            lit(table_name).alias("table_name"),
            map_labels(
                "reject_reason",
                {rejection.reason: rejection.code for rejection in REJECTION_REASONS},
                reject_reason,
            ).alias("reason"),
            coalesce(*invalid_values).alias("offending_text"),
        )

    rejections = reduce(
        DataFrame.union,
        [
            select_rejection_details(table_name, df)
            for table_name, df in rejected_by_table.items()
        ],
    )
    return rejections.groupBy(*rejections.columns).agg(
        count("*").alias("rejected_rows")
    )
