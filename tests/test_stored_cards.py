"""Tests that scoring and reporting stay correct for stored scorecards with plausible misconfigurations."""

from __future__ import annotations

import pyarrow as pa
import pytest

from oddsmith.plans import (
    binning,
    calibration,
    decisions,
    reporting,
    scoring,
    selection,
    validation,
)
from tests.builders import read_input_arrow, write_inputs
from tests.compare import assert_matches_statement, records

BIN_CHANGES = {
    "orig_dti": {"edges": []},
    "orig_upb": {"edges": [1e-7, 123456.7, 123456.8, 2.5e6]},
    "loan_purpose": {"levels": []},
    "channel": {
        "levels": [
            {"level": "RETAIL", "bin": "it's \\ retail"},
            {"level": "MISSING", "bin": "__UNSEEN__"},
        ]
    },
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory, tiny_dir) -> str:
    """Write inputs with a low base score and PDO, so that scores go negative and probabilities round to 0 and 1."""
    overrides_by_table = {
        "feature_bins": lambda row: BIN_CHANGES.get(row["feature"], {}),
        "card_specs": lambda _: {
            "base_score": 5,
            "base_odds": 3,
            "pdo": 2,
            "neutral_points": -1,
            "cal_b": -0.2,
        },
        "card_points": lambda row: {"points": row["points"] - 64},
        "model_loans": lambda _: {},
    }
    tables = {}
    for name, get_overrides in overrides_by_table.items():
        source_table = read_input_arrow(tiny_dir, name)
        tables[name] = pa.Table.from_pylist(
            [row | get_overrides(row) for row in records(source_table)],
            source_table.schema,
        )
    return write_inputs(tmp_path_factory.mktemp("cards"), **tables)


@pytest.mark.parametrize(
    "query",
    [
        binning.assign_bins,
        selection.scorecard_points,
        scoring.score_loans,
        scoring.score_summary,
        validation.score_deciles,
        validation.score_shift_attribution,
        decisions.score_reason_codes,
        decisions.cutoff_strategy,
        decisions.card_swap_sets,
        calibration.calibration_summary,
        calibration.score_to_pd,
        reporting.dash_score_distribution,
        reporting.dash_scorecard,
        reporting.dash_vintage,
    ],
)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_statement(query(spark, folder), folder, query.__name__)
