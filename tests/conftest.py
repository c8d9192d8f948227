"""Shared fixtures for the Spark session and input directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from oddsmith.session import build_session, single_machine_settings
from tests import brute_force, odd_rows
from tests.builders import read_input_arrow, write_inputs


@pytest.fixture(scope="session")
def spark():
    session = build_session("tests", single_machine_settings(cores=8))
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Path to the smallest test dataset (sf0.001)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Path to a copy of the small test dataset (sf0.01) with edge-case rows appended."""
    base_dir = Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"
    return write_inputs(
        tmp_path_factory.mktemp("inputs"), added_to=base_dir, **odd_rows.TABLES
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory, tiny_dir) -> str:
    """Path to a dataset with the stored bins and scorecards but no loans."""
    return write_inputs(
        tmp_path_factory.mktemp("empty"),
        cards_from=tiny_dir,
        **dict.fromkeys(odd_rows.TABLES, []),
    )


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def book(data_dir) -> list[dict]:
    """The ``model_loans`` rows of ``data_dir``, prepared for the brute-force checks."""
    return brute_force.prepare_loans(
        read_input_arrow(data_dir, "model_loans").to_pylist()
    )


@pytest.fixture(scope="session")
def sample(book) -> list[dict]:
    """The labelled training loans of ``book``."""
    return brute_force.filter_labelled(book, sample_role="train")
