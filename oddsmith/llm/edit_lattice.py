"""Lattice layers for the edits that make a conversation match ``(system? (user assistant)+)?``.

A state is the role of the last turn in the repaired conversation, and each layer consumes one input turn. Turns
are represented only by a two-character *signature*: the role's initial followed by a condition code.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass
from itertools import product

from oddsmith.llm.auction import Arc, Layer

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Every arc in the final layer leads to this state.
END = START

ROLE_INITIALS, OTHER_ROLE = ("s", "u", "a"), "?"
SOUND, TRUNCATED, UNUSABLE = CONDITIONS = ("-", "t", "x")
END_SIGNATURE = "$$"
_ROLE_BY_STATE = {AFTER_USER: "user", AFTER_ASSISTANT: "assistant"}


@dataclass(frozen=True)
class Costs:
    """The cost of each edit, plus a penalty for retaining a truncated turn. Keeping a turn is otherwise free."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if (
            not all(isinstance(cost, int) and cost >= 0 for cost in astuple(self))
            or not self.insert
        ):
            raise ValueError(
                "Costs must be whole numbers from 0, and inserting must cost something."
            )


def _next_state(state: int) -> int:
    return AFTER_ASSISTANT if state == AFTER_USER else AFTER_USER


def _insertion_arcs(state: int, costs: Costs) -> Iterator[Arc]:
    """Yield arcs that insert zero, one or two turns. Inserting three would reach the same state as inserting one."""
    for count in range(3):
        yield Arc("I" * count, count * costs.insert, state)
        state = _next_state(state)


def _turn_edit_arcs(state: int, signature: str, costs: Costs) -> Iterator[Arc]:
    role_initial, condition = signature
    if signature == END_SIGNATURE:
        if state in (START, AFTER_ASSISTANT):
            yield Arc("", 0, END)
        return
    yield Arc("D", costs.delete, state)
    if condition != UNUSABLE:
        penalty = costs.truncated * (condition == TRUNCATED)
        yield Arc("R", costs.rerole + penalty, _next_state(state))
        if role_initial == _ROLE_BY_STATE[_next_state(state)][0]:
            yield Arc("K", penalty, _next_state(state))
        elif role_initial == "s" and state == START:
            yield Arc("K", penalty, AFTER_SYSTEM)


def build_layers_by_signature(costs: Costs) -> dict[str, Layer]:
    """Build a layer for each turn signature and for ``END_SIGNATURE``.

    Each arc is the lowest-cost edit script between its two states.
    """

    def build_arcs(state: int, signature: str) -> list[Arc]:
        edit_scripts = [
            Arc(insertion.label + edit.label, insertion.cost + edit.cost, edit.state)
            for insertion in _insertion_arcs(state, costs)
            for edit in _turn_edit_arcs(insertion.state, signature, costs)
        ]
        by_cost_desc = sorted(
            edit_scripts, key=lambda arc: (arc.cost, arc.label), reverse=True
        )
        return sorted({arc.state: arc for arc in by_cost_desc}.values())

    signatures = [
        *map("".join, product([*ROLE_INITIALS, OTHER_ROLE], CONDITIONS)),
        END_SIGNATURE,
    ]
    return {
        signature: [build_arcs(state, signature) for state in STATES]
        for signature in signatures
    }


def decode_edit_path(
    path: Sequence[Arc], state: int
) -> Iterator[tuple[int | None, str | None]]:
    """Yield each output turn's original index (None if inserted) and new role (None if unchanged)."""
    for turn_index, arc in enumerate(path):
        for _ in range(arc.label.count("I")):
            state = _next_state(state)
            yield None, _ROLE_BY_STATE[state]
        state = arc.state
        if arc.label.endswith(("K", "R")):
            yield turn_index, _ROLE_BY_STATE[state] if arc.label.endswith("R") else None
