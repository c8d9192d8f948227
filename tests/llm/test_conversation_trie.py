"""Tests for the prefix trie against a dictionary-based reference implementation. All chat turns are synthetic."""

from __future__ import annotations

import random
from collections import defaultdict
from math import inf

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from oddsmith import runtime
from oddsmith.llm import conversation_trie
from oddsmith.llm.sparse_table import SparseTable
from oddsmith.runtime import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_conversations_df, sha256

EMPTY_CONVERSATION_IDS = (-90, 9000, 10_000)


def sequences(rows) -> dict[int, tuple]:
    """Return each conversation's ordered (role, text) turns, keyed by conversation ID."""
    turns_by_id = defaultdict(list)
    for conv_id, turn, role, text in (row for row in rows if row[0] is not None):
        role, text = role or "", text or ""
        turns_by_id[conv_id].append(
            (
                -inf if turn is None else turn,
                sha256(f"{len(role.encode())} {role} {text}"),
                role,
                text,
            )
        )
    return {
        conv_id: tuple(turn[2:] for turn in sorted(turns))
        for conv_id, turns in turns_by_id.items()
    }


def reference_trie(conversations: dict[int, tuple]) -> list[tuple]:
    ids_by_node = defaultdict(list)
    children = defaultdict(list)
    leaf_counts = {}
    saved_tokens = {}
    rows = []
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_node[turns[:depth]].append(conv_id)
    for node in sorted(ids_by_node, key=len, reverse=True):
        conv_ids, child_nodes = ids_by_node[node], children[node]
        leaf_counts[node] = sum(leaf_counts[child] for child in child_nodes) or 1
        saved_tokens[node] = sum(saved_tokens[child] for child in child_nodes) + (
            len(conv_ids) - 1
        ) * len(node[-1][1] if node else "")
        ends_digest = sha256(
            ",".join(
                str(conv_id)
                for conv_id in conv_ids
                if len(conversations[conv_id]) == len(node)
            )
        )
        parent_id = ids_by_node[node[:-1]][0] if node else None
        rows.append(
            (
                conv_ids[0],
                len(node),
                parent_id,
                len(conv_ids),
                len(child_nodes),
                leaf_counts[node],
                saved_tokens[node],
                ends_digest,
            )
        )
        children[node[:-1]].append(node)
    return rows


def edge_case_conversations() -> list[tuple]:
    rng, rows = random.Random(0), []
    contents = [("user", "Yes.")] * 9 + [
        ("user", "😀 No"),
        ("agent", "Yes."),
        ("us", "erYes."),
        ("", ""),
        (None, None),
    ]
    for conv_id in rng.sample(range(-50, 2000), 300):
        for turn in range(rng.randrange(1, 11)):
            rows.append(
                (
                    conv_id,
                    rng.choice([5 * turn] * 10 + [0, None]),
                    *rng.choice(contents),
                )
            )
    rows += [
        (conv_id, turn, "user", f"Copied {turn}")
        for conv_id in range(3000, 3150)
        for turn in range(3)
    ]
    rows += [
        (conv_id, turn, "user", f"Long {turn}")
        for conv_id, length in ((4000, 40), (4001, 30))
        for turn in range(length)
    ]
    rows += [
        (conv_id, turn, "user", text)
        for conv_id in (5000, 5001)
        for turn, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return rows + rows[:5] + [(None, 0, "user", "Nobody's.")]


@given(st.lists(st.integers(-1, 3), max_size=40), st.integers(0, 3))
def test_sparse_table_queries_match_linear_scan(values, bound):
    table = SparseTable(np.array(values, np.int64))
    positions = np.arange(len(values) + 1)
    below_bound = [position for position, value in enumerate(values) if value < bound]
    expected_right = [
        min((i for i in below_bound if i >= position), default=len(values))
        for position in positions
    ]
    expected_left = [
        max((i + 1 for i in below_bound if i < position), default=0)
        for position in positions
    ]
    assert (
        table.reach_left(positions, bound).tolist(),
        table.reach_right(positions, bound).tolist(),
    ) == (expected_left, expected_right)
    starts, ends = np.triu_indices(len(values))
    assert table.minimum(starts, ends).tolist() == [
        min(values[start : end + 1]) for start, end in zip(starts, ends)
    ]


def test_trie_matches_hand_computed_example(spark):
    texts_by_id = {
        10: ["Hello", "Hi"],
        9: ["Hello", "Hi"],
        8: ["Hello"],
        11: ["Hello", "Hey", "Bye"],
        2: ["Other"],
    }
    rows = [
        (conv_id, turn, "user", text)
        for conv_id, texts in texts_by_id.items()
        for turn, text in enumerate(texts)
    ]
    expected = [
        (2, 0, None, 5, 2, 3, 17, sha256("")),
        (2, 1, 2, 1, 0, 1, 0, sha256("2")),
        (8, 1, 2, 4, 2, 2, 17, sha256("8")),
        (9, 2, 8, 2, 0, 1, 2, sha256("9,10")),
        (11, 2, 8, 1, 1, 1, 0, sha256("")),
        (11, 3, 11, 1, 0, 1, 0, sha256("11")),
    ]
    trie = conversation_trie.build_trie(make_conversations_df(spark, rows))
    assert_same_rows(conversation_trie.build_trie_report(trie), expected)


@pytest.mark.parametrize(
    ("tier_turns", "block_pieces"), [(256, 2048), (256, 7), (3, 2048), (3, 5), (1, 1)]
)
def test_nodes_match_brute_force_for_any_tier_and_block_size(
    spark, tier_turns, block_pieces
):
    rows = edge_case_conversations()
    ids_df = create_local_df(
        spark,
        [
            (conv_id,)
            for conv_id in (
                *EMPTY_CONVERSATION_IDS,
                *EMPTY_CONVERSATION_IDS,
                4000,
                None,
            )
        ],
        "conv_id long",
    )
    trie = conversation_trie.build_trie(
        make_conversations_df(spark, rows), ids_df, tier_turns, block_pieces
    )
    assert_same_rows(
        conversation_trie.build_trie_report(trie),
        reference_trie(sequences(rows) | dict.fromkeys(EMPTY_CONVERSATION_IDS, ())),
    )
    assert max(len(row.ends) for row in trie.ends.collect()) <= block_pieces


def test_conversations_round_trip_through_trie(spark):
    rows = edge_case_conversations()
    trie = conversation_trie.build_trie(
        make_conversations_df(spark, rows), tier_turns=4, block_pieces=50
    )
    node_rows = conversation_trie.with_last_turns(
        trie, make_conversations_df(spark, rows)
    ).collect()
    nodes = {(node.conv_id, node.depth): node for node in node_rows}

    def reconstruct_turns(conv_id: int, depth: int) -> tuple:
        node = nodes[conv_id, depth]
        return (
            (*reconstruct_turns(node.parent_conv_id, depth - 1), (node.role, node.text))
            if depth
            else ()
        )

    assert {
        conv_id: reconstruct_turns(row.conv_id, row.depth)
        for row in trie.ends.collect()
        for conv_id in row.ends
    } == sequences(rows)
    input_size = sum(
        len(text) for turns in sequences(rows).values() for _, text in turns
    )
    assert input_size - sum(len(node.text or "") for node in node_rows) == max(
        node.saved_tokens for node in node_rows
    )


def test_leaf_conversations_exclude_duplicates_and_prefixes(spark, monkeypatch):
    rows = edge_case_conversations()
    conversations_df = make_conversations_df(spark, rows).selectExpr(
        "*", "2 AS ballast"
    )
    turns_by_id = sequences(rows)
    redundant_ids = {
        conv_id
        for conv_id, turns in turns_by_id.items()
        for other_id, other_turns in turns_by_id.items()
        if other_turns[: len(turns)] == turns
        and (other_turns != turns or other_id < conv_id)
    }
    expected = [
        row
        for row in conversations_df.collect()
        if row.conv_id in turns_by_id.keys() - redundant_ids
    ]
    assert {3001, 4001, 5001} <= redundant_ids and not {
        3000,
        4000,
        5000,
    } & redundant_ids
    trie = conversation_trie.build_trie(conversations_df)
    assert_same_rows(
        conversation_trie.select_leaf_conversations(trie, conversations_df), expected
    )
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(
        conversation_trie.select_leaf_conversations(trie, conversations_df), expected
    )


@pytest.mark.parametrize("turnless", [(), EMPTY_CONVERSATION_IDS])
def test_trie_without_turns_has_at_most_a_root_node(spark, turnless):
    ids_df = create_local_df(
        spark, [(conv_id,) for conv_id in turnless], "conv_id long"
    )
    trie = conversation_trie.build_trie(make_conversations_df(spark, []), ids_df)
    assert conversation_trie.build_trie_report(trie).collect() == reference_trie(
        dict.fromkeys(turnless, ())
    )
