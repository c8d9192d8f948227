"""Modelling configuration: column names, sample roles, the definition of default and training thresholds."""

from __future__ import annotations

from dataclasses import dataclass

from oddsmith.model.scaling import Scaling

TARGET = "target_bad_24m"
RAW_TARGET = "target_bad_24m_raw"

TRAIN = "train"
TEST = "test"
OUT_OF_TIME = "oot"
COVID_HOLDOUT = "covid_holdout"
RECENT = "oot_recent"
MONITOR = "monitor"
ROLES = (TRAIN, TEST, OUT_OF_TIME, COVID_HOLDOUT, RECENT, MONITOR)
BACKTEST_ROLES = (OUT_OF_TIME, COVID_HOLDOUT, RECENT)

# Candidate scorecard features, all known at origination.
NUMERIC_CANDIDATES = (
    "credit_score",
    "orig_ltv",
    "orig_cltv",
    "orig_dti",
    "orig_interest_rate",
    "rate_spread",
    "orig_upb",
    "num_borrowers",
    "mi_pct",
)
CATEGORICAL_CANDIDATES = (
    "occupancy_status",
    "loan_purpose",
    "channel",
    "property_type",
    "first_time_homebuyer_flag",
    "term_bucket",
    "num_units",
    "relief_refi_flag",
    "has_secondary_financing",
)


@dataclass(frozen=True)
class LabelPolicy:
    """The definition of default and the assignment of vintages to samples."""

    horizon_months: int = 24
    months_behind: int = 3
    # Zero-balance codes for a third-party sale, a short sale, a foreclosure and a note sale.
    credit_event_codes: tuple[str, ...] = ("02", "03", "09", "15")
    out_of_time_years: tuple[int, int] = (2016, 2019)
    covid_years: tuple[int, int] = (2020, 2021)
    first_recent_year: int = 2022
    train_tenths: int = 7


@dataclass(frozen=True)
class TrainingSettings:
    """Candidate features, binning and feature selection thresholds, and score scaling."""

    target: str = TARGET
    numeric: tuple[str, ...] = NUMERIC_CANDIDATES
    categorical: tuple[str, ...] = CATEGORICAL_CANDIDATES
    fine_bins: int = 20
    min_bin_share: float = 0.05
    min_level_share: float = 0.02
    min_woe_rows: int = 500
    min_iv: float = 0.02
    max_yearly_csi: float = 1.0
    max_correlation: float = 0.70
    max_p_value: float = 0.05
    scaling: Scaling = Scaling()


DEFAULT_POLICY = LabelPolicy()
DEFAULT_TRAINING = TrainingSettings()
