"""Schemas of the input tables and the delivered text files."""

from __future__ import annotations

from collections.abc import Iterable

# The 31 fields of an origination record, in file order.
ORIGINATION_FIELDS = (
    "credit_score",
    "first_payment_date",
    "first_time_homebuyer_flag",
    "maturity_date",
    "msa",
    "mi_pct",
    "num_units",
    "occupancy_status",
    "orig_cltv",
    "orig_dti",
    "orig_upb",
    "orig_ltv",
    "orig_interest_rate",
    "channel",
    "ppm_flag",
    "amortization_type",
    "property_state",
    "property_type",
    "postal_code",
    "loan_sequence_number",
    "loan_purpose",
    "orig_loan_term",
    "num_borrowers",
    "seller_name",
    "super_conforming_flag",
    "pre_relief_loan_sequence_number",
    "special_eligibility_program",
    "relief_refinance_indicator",
    "property_valuation_method",
    "interest_only_indicator",
    "vantage_score4",
)

# The 35 fields of a monthly performance record, in file order.
PERFORMANCE_FIELDS = (
    "loan_sequence_number",
    "monthly_reporting_period",
    "current_actual_upb",
    "current_loan_delinquency_status",
    "loan_age",
    "remaining_months_to_maturity",
    "defect_settlement_date",
    "modification_flag",
    "zero_balance_code",
    "zero_balance_effective_date",
    "current_interest_rate",
    "current_non_interest_bearing_upb",
    "ddlpi",
    "mi_recoveries",
    "net_sale_proceeds",
    "non_mi_recoveries",
    "total_expenses",
    "legal_costs",
    "maintenance_preservation_costs",
    "taxes_insurance",
    "misc_expenses",
    "actual_loss",
    "cumulative_modification_cost",
    "interest_rate_step_indicator",
    "payment_deferral",
    "estimated_ltv",
    "zero_balance_removal_upb",
    "delinquent_accrued_interest",
    "delinquency_due_to_disaster",
    "borrower_assistance_status_code",
    "current_month_modification_cost",
    "interest_bearing_upb",
    "mi_cancellation_indicator",
    "servicer_name",
    "bankruptcy_cramdown_costs",
)

FIELD_SEPARATOR = "|"

# Fields by file kind. Delivered file names are prefixed with the kind and an underscore.
FILE_KINDS = {"orig": ORIGINATION_FIELDS, "perf": PERFORMANCE_FIELDS}


def text_schema(fields: Iterable[str]) -> str:
    """Return a DDL schema that reads every field as a string, so malformed values cannot fail a load."""
    return ", ".join(f"{field} string" for field in fields)


INPUT_SCHEMAS = {
    "orig_raw": text_schema(ORIGINATION_FIELDS),
    "perf_raw": text_schema(PERFORMANCE_FIELDS),
    "perf_updates": "update_id bigint, received_at timestamp, "
    + text_schema(PERFORMANCE_FIELDS),
    "file_lines": "archive_id bigint, file_name string, line_no bigint, line string",
    "model_loans": """
        loan_id string, orig_year bigint, orig_quarter bigint, sample_role string, target_bad_24m bigint,
        credit_score bigint, orig_ltv bigint, orig_cltv bigint, orig_dti bigint, orig_interest_rate double,
        rate_spread double, orig_upb double, num_borrowers bigint, mi_pct bigint, occupancy_status string,
        loan_purpose string, channel string, property_type string, first_time_homebuyer_flag string,
        term_bucket string, num_units string, relief_refi_flag string, has_secondary_financing string,
        vantage_score4 bigint, property_state string, target_bad_24m_raw bigint, any_forbearance boolean""",
    "feature_bins": """
        feature string, kind string, edges array<double>,
        levels array<struct<level: string, bin: string>>, display_name string""",
    "card_specs": """
        card string, base_score bigint, base_odds bigint, pdo bigint, intercept double,
        coefficients array<struct<feature: string, coef: double>>,
        neutral_points bigint, cal_a double, cal_b double""",
    "card_points": "card string, feature string, bin string, points bigint",
}
