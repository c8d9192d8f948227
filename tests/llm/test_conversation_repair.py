"""Tests for conversation repair against a brute-force search over edit scripts. All chat turns are synthetic."""

from __future__ import annotations

import heapq
import random
import re
from collections import defaultdict
from itertools import pairwise, product
from math import inf

import pytest
from pyspark.sql.functions import spark_partition_id

from oddsmith.llm import auction, conversation_repair, edit_lattice
from oddsmith.llm.edit_lattice import Costs
from oddsmith.llm.ordering import with_group_positions
from tests.llm.corpus import EDGE_CASE_TEXTS, make_conversations_df, sha256

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def find_min_cost_edits(
    turns: list[tuple], costs: Costs, forget: bool = True
) -> tuple[int, str, tuple]:
    """Find the minimum-cost edit script for (role, text, defect) turns by best-first search.

    With ``forget``, search states are deduplicated by position and last role instead of by the full script.
    """
    queue, visited = [(0, "", 0, "", ())], set()
    while True:
        cost, script, position, roles, repaired = heapq.heappop(queue)
        if (state := (position, roles[-1:] if forget else script)) in visited:
            continue
        visited.add(state)
        if position == len(turns) and VALID_ROLE_SEQUENCE.fullmatch(roles):
            return cost, script, repaired
        candidates = [
            ("I", costs.insert, 0, new_role, "") for new_role in ("user", "assistant")
        ]
        if position < len(turns):
            role, text, defect = turns[position]
            heapq.heappush(
                queue,
                (cost + costs.delete, script + "D", position + 1, roles, repaired),
            )
            if defect not in ("blank", "duplicate"):
                penalty = costs.truncated * (defect == "truncated")
                candidates += [
                    ("R", costs.rerole + penalty, 1, new_role, text)
                    for new_role in ("user", "assistant")
                ]
                candidates += [("K", penalty, 1, role, text)] * bool(role)
        for edit, edit_cost, consumed, role, text in candidates:
            if VALID_ROLE_PREFIX.fullmatch(next_roles := roles + role[0]):
                heapq.heappush(
                    queue,
                    (
                        cost + edit_cost,
                        script + edit,
                        position + consumed,
                        next_roles,
                        (*repaired, (role, text)),
                    ),
                )


def reference_repairs(rows, costs: Costs = Costs()) -> tuple[list[tuple], list[tuple]]:
    """Return the expected report rows and repaired turns."""
    conversations = defaultdict(list)
    report = []
    repaired_rows = []
    for conv_id, turn, role, text in (row for row in rows if row[0] is not None):
        conversations[conv_id].append(
            (-inf if turn is None else turn, role or "", text or "")
        )
    for conv_id, raw_turns in sorted(conversations.items()):
        turns, turn_numbers = [], {turn for turn, _, _ in raw_turns} - {-inf}
        for _, role, text in sorted(raw_turns):
            non_whitespace = re.sub(r"[\x20\x09-\x0D]", "", text)
            defect_flags = {
                "blank": not non_whitespace,
                "duplicate": (role, text) in [turn[:2] for turn in turns],
                "truncated": not non_whitespace.endswith((".", "!", "?")),
            }
            turns.append(
                (
                    role,
                    text,
                    next(
                        (name for name, flagged in defect_flags.items() if flagged),
                        None,
                    ),
                )
            )
        cost, script, repaired = find_min_cost_edits(turns, costs)
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        defect_counts = [
            sum(turn[2] == name for turn in turns)
            for name in conversation_repair.DEFECT_TYPES
        ]
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        report.append(
            (
                conv_id,
                gaps,
                *defect_counts,
                invalid_transitions,
                cost,
                script,
                sha256("\n".join(map(":".join, repaired))),
            )
        )
        repaired_rows += [
            (conv_id, turn_number, *turn) for turn_number, turn in enumerate(repaired)
        ]
    return report, repaired_rows


def edge_case_conversations() -> list[tuple]:
    rng, rows = random.Random(0), []
    for conv_id, length in enumerate(
        [*(rng.randrange(1, 12) for _ in range(150)), 70, 300], start=-5
    ):
        for turn in range(length):
            role = rng.choice(
                [("user", "assistant")[turn % 2]] * 12
                + ["user", "system", "agent", "User", "", None]
            )
            text = rng.choice(
                [f"Turn {turn}."] * 8
                + [f"Turn {turn}", "Again? \n", "Again", "Wide. ", " ", None]
            )
            turn_number = rng.choice([turn] * 12 + [turn - 1, 3 * turn, None])
            rows += [(conv_id, turn_number, role, text)] * rng.choice([1] * 9 + [2])
    rows += [
        (500, turn, ("user", "assistant")[turn % 2], text and f"{text}.")
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return (
        rows
        + [(501, None, None, None)] * 20
        + [(502, 0, "system", "Alone."), (None, 0, "user", "Nobody's.")]
    )


@pytest.mark.parametrize(
    "costs", [Costs(), Costs(1, 1, 1, 0), Costs(9, 7, 2, 3), Costs(0, 0, 1, 1)], ids=str
)
def test_auction_finds_first_min_cost_script_for_all_short_conversations(costs):
    layers = edit_lattice.build_layers_by_signature(costs)
    defects = {"-": None, "t": "truncated", "x": "blank"}
    signature_options = ("s-", "u-", "a-", "?-", "ut", "ax")
    for signatures in (
        sequence
        for length in range(5)
        for sequence in product(signature_options, repeat=length)
    ):
        lattice = [
            layers[signature] for signature in (*signatures, edit_lattice.END_SIGNATURE)
        ]
        path = auction.shortest_path(lattice, edit_lattice.START, edit_lattice.END)
        expected = find_min_cost_edits(
            [(role, "", defects[code]) for role, code in signatures],
            costs,
            forget=False,
        )
        assert (
            sum(arc.cost for arc in path),
            "".join(arc.label for arc in path),
        ) == expected[:2]


def test_auction_prices_satisfy_shortest_path_optimality_conditions():
    layers = edit_lattice.build_layers_by_signature(Costs())
    end_layer = layers.pop(edit_lattice.END_SIGNATURE)
    lattice = [*random.Random(1).choices(list(layers.values()), k=5000), end_layer]
    prices = auction.compute_prices(lattice, edit_lattice.END)
    for layer, layer_prices, next_prices in zip(lattice, prices, prices[1:]):
        assert all(
            price <= arc.cost + next_prices[arc.state]
            for price, arcs in zip(layer_prices, layer)
            for arc in arcs
        )
    assert (
        sum(arc.cost for arc in auction.trace_path(lattice, prices, edit_lattice.START))
        == prices[0][edit_lattice.START]
    )


def test_repair_matches_hand_computed_example(spark):
    turns = [
        (0, "system", "Be brief."),
        *[(1, "user", "Hello?")] * 2,
        (4, "user", "Hi!"),
        (5, "a", "So"),
    ]
    repairs_df = conversation_repair.repair_conversations(
        make_conversations_df(spark, [(7, *turn) for turn in turns])
    )
    expected_turns = [
        ("system", "Be brief.", 0),
        ("user", "Hello?", 1),
        ("assistant", "Hi!", 4),
    ]
    assert repairs_df.collect() == [
        (7, 0, 2, 0, 1, 1, 2, 5, "KKDRD", expected_turns, True)
    ]


@pytest.mark.parametrize(
    ("segment_turns", "costs"),
    [(1000, Costs()), (4, Costs()), (7, Costs(9, 7, 2, 3))],
    ids=str,
)
def test_repairs_match_brute_force_for_any_segment_size(spark, segment_turns, costs):
    rows = edge_case_conversations()
    repairs_df = conversation_repair.repair_conversations(
        make_conversations_df(spark, rows), costs, segment_turns
    )
    expected_report, expected_turns = reference_repairs(rows, costs)
    assert (
        sorted(conversation_repair.build_repair_report(repairs_df).collect())
        == expected_report
    )
    assert (
        sorted(
            conversation_repair.explode_repaired_turns(repairs_df)
            .drop("source_turn")
            .collect()
        )
        == expected_turns
    )


def test_skewed_conversation_of_identical_rows_is_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    turns_df = session.range(0, 30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS conv_id", "0 AS turn"
    )
    hot_key_df = with_group_positions(turns_df, "conv_id", ["turn"], limit=100).filter(
        "conv_id = 0"
    )
    positions, partition_ids = zip(
        *hot_key_df.select("position", spark_partition_id()).collect()
    )
    assert (
        sorted(positions) == list(range(10_000))
        and max(map(partition_ids.count, set(partition_ids))) < 5_000
    )


def test_empty_input_returns_no_rows_and_invalid_costs_raise(spark):
    repairs_df = conversation_repair.repair_conversations(
        make_conversations_df(spark, [])
    )
    assert conversation_repair.build_repair_report(repairs_df).collect() == []
    with pytest.raises(ValueError, match="inserting must cost"):
        Costs(insert=0)
