"""Checkpoint completed job stages so a restart can skip them, and track which scorecard results are up to date."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from oddsmith.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SCORE, VALIDATE, CALIBRATE = CARD_STEPS = ("score", "validate", "calibrate")
_STEPS_DOCUMENT = "_progress/card_steps.json"


class Stage(NamedTuple):
    """One stage of a job. ``inputs`` is a fingerprint of the data and settings that this stage introduces.

    The stage reruns if the fingerprint changes or another job has since overwritten one of its output ``tables``.
    """

    name: str
    run: Callable[[], object]
    inputs: str = ""
    tables: tuple[str, ...] = ()


def run_stages(store: Warehouse, job_name: str, stages: Sequence[Stage]) -> None:
    """Run the stages in order, resuming from the first one that has not completed with its current inputs.

    A failed stage aborts the run and is retried first on restart.
    """
    store.finish_publishing()
    progress_file = f"_progress/{job_name}.json"
    completed = (
        store.read_document(progress_file)["finished"]
        if store.exists(progress_file)
        else []
    )
    for index, stage in enumerate(stages):
        entry = {"stage": stage.name, "inputs": stage.inputs}
        if completed[index : index + 1] == [entry] and all(
            store.builder(table) == job_name for table in stage.tables
        ):
            log.info("%s: keeping the stored results of stage %s", job_name, stage.name)
            continue
        if completed[index:]:
            # Invalidate this stage and all later ones before overwriting any table.
            completed = completed[:index]
            store.write_document(progress_file, {"finished": completed})
        log.info("%s: running stage %s", job_name, stage.name)
        stage.run()
        for table in stage.tables:
            store.set_builder(table, job_name)
        completed.append(entry)
        store.write_document(progress_file, {"finished": completed})


def _finished_steps(store: Warehouse) -> set[str]:
    return (
        set(store.read_document(_STEPS_DOCUMENT)["finished"])
        if store.exists(_STEPS_DOCUMENT)
        else set()
    )


def reset_finished_steps(store: Warehouse) -> None:
    """Invalidate all scorecard steps. Call this before overwriting the scores that their results depend on."""
    if _finished_steps(store):
        store.write_document(_STEPS_DOCUMENT, {"finished": []})


@contextmanager
def card_step(store: Warehouse, step: str) -> Iterator[None]:
    """Wrap the writes of one of the ``CARD_STEPS`` and mark it complete. Rescoring invalidates the other two."""
    valid_steps = set() if step == SCORE else _finished_steps(store) - {step}
    store.write_document(_STEPS_DOCUMENT, {"finished": sorted(valid_steps)})
    yield
    store.write_document(_STEPS_DOCUMENT, {"finished": sorted({*valid_steps, step})})


def require_steps(store: Warehouse, *steps: str) -> None:
    """Raise ``ValueError`` if any step's results are missing, partially written, or older than the stored scores."""
    completed = _finished_steps(store)
    if missing := [step for step in steps if step not in completed]:
        raise ValueError(
            f"{store.root} has no current results of: {', '.join(missing)}. Run these steps first."
        )
