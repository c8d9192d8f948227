"""Build a trie of shared conversation prefixes from their sort order, without a stack.

When conversations are sorted turn by turn, those that share a prefix form an interval in which every adjacent
pair has at least that prefix in common. Each prefix's interval is therefore found with two binary searches in a
sparse table of adjacent longest common prefixes (LCPs), and its subtree statistics are sums over that interval.

Turns are compared by a 128-bit hash, so no text is shuffled. Two levels of partitioning bound the work per task:

* The sort order is split into *blocks*. A node whose interval spans blocks is merged from partial aggregates.
* A long conversation is split into *tiers*, one *piece* per tier. Each piece is sorted under its *anchor*, the
  node at which it starts, and propagates the totals of the deeper pieces up to its own nodes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_position,
    bit_xor,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    get,
    greatest,
    lag,
    lead,
    length,
    lit,
    size,
    struct,
    try_add,
    xxhash64,
    zeroifnull,
    zip_with,
)

from oddsmith.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from oddsmith.llm.frames import stored
from oddsmith.llm.ordering import (
    EMPTY_SHA256,
    ordered_sha256,
    with_group_positions,
    with_global_rank,
)
from oddsmith.llm.sparse_table import SparseTable
from oddsmith.llm.turns import (
    TURNS_PER_SEGMENT,
    content_digest,
    collect_ordered,
    normalize_turns,
)
from oddsmith.operators.skew import filter_by_keys
from oddsmith.runtime import materialize

SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
KEY_FIELDS = ("high", "low")
_KEY_SCHEMA = "struct<high: long, low: long>"
_PARTIAL_NODE_SCHEMA = f"""block long, key {_KEY_SCHEMA}, parent_key {_KEY_SCHEMA}, partial boolean, conv_id long, depth long, parent_conv_id long,
    {", ".join(f"{name} long" for name in SUM_COLUMNS)}, ends array<long>"""


@dataclass(frozen=True)
class Trie:
    """A prefix trie whose nodes are identified by ``depth`` and the smallest ``conv_id`` with that prefix.

    ``nodes`` also has ``parent_conv_id`` and the ``SUM_COLUMNS``, which count the conversations with that prefix, the
    node's children, the leaves in its subtree, and the code points saved by deduplicating shared turns in that
    subtree. ``ends`` lists the conversations that end at each node, in ascending order, as arrays of bounded size.
    ``turns`` has each turn's ``position`` in its conversation and its ``content`` hash.
    """

    nodes: DataFrame
    ends: DataFrame
    turns: DataFrame


def _split_into_tiers(
    turns: DataFrame, empty_conv_ids: DataFrame, tier_turns: int
) -> DataFrame:
    """Return one row per conversation tier with its ``path``, turn lengths (``chars``) and ``continues`` flag.

    A path is the anchor's key followed by a hash of each turn and its position. A node's key is the XOR
    of all such hashes from the root to that node.
    """
    hashed_turns = turns.withColumns(
        {field: xxhash64(lit(field), "position", "content") for field in KEY_FIELDS}
    )
    tiers = hashed_turns.groupBy(
        "conv_id", expr(f"position DIV {tier_turns}").alias("tier")
    ).agg(
        collect_ordered("position", struct(*KEY_FIELDS)).alias("path"),
        collect_ordered("position", col("chars")).alias("chars"),
        (F.max("position") + 1 < F.max("group_size")).alias("continues"),
        *[bit_xor(field).alias(field) for field in KEY_FIELDS],
    )
    empty_tiers = empty_conv_ids.selectExpr(
        "conv_id",
        "0L AS tier",
        "array() AS path",
        "array() AS chars",
        "false AS continues",
    )
    preceding_tiers = (
        Window.partitionBy("conv_id")
        .orderBy("tier")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    anchor = struct(
        *[
            zeroifnull(bit_xor(field).over(preceding_tiers)).alias(field)
            for field in KEY_FIELDS
        ]
    )
    pieces = tiers.unionByName(empty_tiers, allowMissingColumns=True)
    return pieces.withColumn("path", concat(array(anchor), "path")).drop(*KEY_FIELDS)


def _common_prefix_length(path: Column, other_path: Column) -> Column:
    """Count the leading turns two pieces share. Return -1 if their anchors differ or ``other_path`` is null."""
    matches = array_append(
        zip_with(path, other_path, lambda x, y: x.eqNullSafe(y)), False
    )
    return coalesce(array_position(matches, False) - 2, lit(-1))


def _sort_into_blocks(pieces: DataFrame, block_pieces: int) -> DataFrame:
    """Add ``rank``, ``block``, the LCPs with both neighbours, and ``leaves`` and savings for this and deeper tiers."""
    ranked = with_global_rank(pieces, "path", "continues", "conv_id")
    rank = col("rank")
    # Replicate boundary pieces into the adjacent blocks so that every piece can be compared with both neighbours.
    block_ids = array_distinct(
        array(*[expr(f"(rank + {offset}) DIV {block_pieces}") for offset in (-1, 0, 1)])
    )
    block_window = Window.partitionBy("block").orderBy(rank)
    with_lcps = (
        ranked.withColumn("block", explode(block_ids))
        .withColumn(
            "lcp", _common_prefix_length(col("path"), lag("path").over(block_window))
        )
        .withColumn("next_lcp", lead("lcp", default=-1).over(block_window))
        .filter(f"rank DIV {block_pieces} = block")
    )
    saved_chars = aggregate(
        F.slice("chars", 1, greatest("lcp", lit(0)).cast("int")),
        lit(0).cast("long"),
        try_add,
    )
    is_leaf = ~col("continues") & (col("next_lcp") < size("chars"))
    tier_window = Window.partitionBy("conv_id").orderBy(desc("tier"))
    return with_lcps.withColumn("saved", saved_chars).withColumns(
        {
            "leaves": count_if(is_leaf).over(tier_window),
            "saved_below": F.sum("saved").over(tier_window) - col("saved"),
        }
    )


def _build_partial_nodes(pieces: pa.Table, tier_turns: int) -> pa.Table:
    """Return a ``_PARTIAL_NODE_SCHEMA`` row for every node whose interval overlaps this block."""
    pieces = pieces.sort_by("rank")
    conv_ids, tier, lcp = (
        pieces[name].to_numpy() for name in ("conv_id", "tier", "lcp")
    )
    offsets = lengths_to_offsets(pc.list_value_length(pieces["path"]).to_numpy())
    piece_index = offsets_to_parent_indices(offsets)
    depth = np.arange(offsets[-1]) - offsets[piece_index]

    # Every prefix of every piece is a candidate node. The first piece in each interval represents the node.
    lcp_table = SparseTable(lcp[1:])
    left, right = lcp_table.reach_left(piece_index, depth), lcp_table.reach_right(
        piece_index, depth
    )
    nodes = np.flatnonzero(left == piece_index)
    prefix_to_node = np.searchsorted(nodes, offsets[left] + depth)
    left, right, depth, parent = (
        left[nodes],
        right[nodes],
        depth[nodes],
        prefix_to_node[nodes - 1],
    )

    def sum_over_intervals(column: str) -> np.ndarray:
        prefix_sums = lengths_to_offsets(pieces[column].to_numpy())
        return prefix_sums[right + 1] - prefix_sums[left]

    def compute_key_field(field: str) -> np.ndarray:
        prefix_xor = np.bitwise_xor.accumulate(
            np.append(0, pc.struct_field(pc.list_flatten(pieces["path"]), field))
        )
        return prefix_xor[nodes + 1] ^ prefix_xor[offsets[left]]

    starts_before_block = lcp[left] >= depth
    ends_after_block = (right == len(conv_ids) - 1) & (
        pieces["next_lcp"][-1].as_py() >= depth
    )
    # An anchor belongs to the previous tier, which already accounts for everything except its children.
    is_anchor = (depth == 0) & (tier[left] > 0)
    # Every piece but the first in a node's interval saves the prefix shared with its predecessor, minus ancestor turns.
    char_offsets = lengths_to_offsets(pc.list_flatten(pieces["chars"]).to_numpy())
    first_turn = offsets[left] - left
    ancestor_chars = (
        char_offsets[first_turn + np.maximum(depth - 1, 0)] - char_offsets[first_turn]
    )
    saved_chars = (
        sum_over_intervals("saved")
        - pieces["saved"].to_numpy()[left] * ~starts_before_block
        - (right - left + starts_before_block) * ancestor_chars
    )
    min_conv_ids = SparseTable(conv_ids).minimum(left, right)
    keys = pa.StructArray.from_arrays(
        list(map(compute_key_field, KEY_FIELDS)), KEY_FIELDS
    )
    is_last_tier = ~pieces["continues"].to_numpy()
    end_counts = np.bincount(
        prefix_to_node[offsets[1:] - 1][is_last_tier], minlength=len(nodes)
    )
    return pa.table(
        {
            "block": pa.repeat(pieces["block"][0], len(nodes)),
            "key": keys,
            "parent_key": keys.take(pa.array(parent, mask=depth == 0)),
            "partial": starts_before_block
            | ends_after_block
            | is_anchor
            | (depth == tier_turns),
            "conv_id": min_conv_ids,
            "depth": tier[left] * tier_turns + depth,
            "parent_conv_id": pa.array(min_conv_ids[parent], mask=depth == 0),
            "n_convs": (right - left + 1) * ~is_anchor,
            "n_children": np.bincount(
                parent[(depth > 0) & ~starts_before_block], minlength=len(nodes)
            ),
            "n_leaves": sum_over_intervals("leaves") * ~is_anchor,
            "saved_tokens": (saved_chars + sum_over_intervals("saved_below"))
            * ~is_anchor,
            "ends": pa.ListArray.from_arrays(
                lengths_to_offsets(end_counts).astype(np.int32), conv_ids[is_last_tier]
            ),
        }
    )


def _merge_partial_nodes(block_nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge the per-block partial nodes into the trie's ``nodes`` and ``ends``."""
    partial_nodes = block_nodes.filter("partial")
    parent_ref = F.max(struct("parent_key", "block", "parent_conv_id")).alias("placed")
    sums = [F.sum(name).alias(name) for name in SUM_COLUMNS]
    aggregated = materialize(
        partial_nodes.groupBy("key", "depth").agg(
            F.min("conv_id").alias("conv_id"), parent_ref, *sums
        )
    )
    # Give each block its own copy of the node IDs it needs, so that not even the root becomes a hot join key.
    node_ids = materialize(
        partial_nodes.select("block", "key")
        .distinct()
        .join(aggregated, "key")
        .select("block", "key", "conv_id")
    )

    def resolve_ids(df: DataFrame, key_col: str, id_col: str) -> DataFrame:
        joined = df.join(
            node_ids.toDF("block", key_col, "smallest"), ["block", key_col], "left"
        )
        return joined.withColumn(id_col, coalesce("smallest", id_col))

    columns = ["conv_id", "depth", "parent_conv_id", *SUM_COLUMNS]
    complete_nodes = block_nodes.filter("NOT partial")
    merged_nodes = aggregated.select("*", "placed.*")
    nodes = complete_nodes.select(*columns, "block", "parent_key").union(
        merged_nodes.select(*columns, "block", "parent_key")
    )
    ends = resolve_ids(block_nodes.filter(size("ends") > 0), "key", "conv_id").select(
        "conv_id", "depth", "ends"
    )
    return resolve_ids(nodes, "parent_key", "parent_conv_id").select(columns), ends


def build_trie(
    conversations: DataFrame,
    ids: DataFrame | None = None,
    tier_turns: int = TURNS_PER_SEGMENT,
    block_pieces: int = 2048,
) -> Trie:
    """Build a trie with one node per distinct prefix of turns, compared by role and text, and the root at depth 0.

    A ``conv_id`` in ``ids`` that has no turns is a conversation that ends at the root. ``tier_turns`` and
    ``block_pieces`` bound the work per task and do not affect the result.

    Turns are ordered by ``turn``, nulls first, then by content hash; duplicate rows count as separate turns.
    A null role or text is treated as empty, and texts are never truncated. Rows without a ``conv_id`` and
    all other columns are ignored. Empty input produces no nodes, not even a root.
    """
    metadata_cols = content_digest().alias("content"), length("text").cast(
        "long"
    ).alias("chars")
    metadata = stored(
        normalize_turns(conversations).select("conv_id", "turn", *metadata_cols)
    )
    turns = with_group_positions(metadata, "conv_id", ("turn", "content"))
    requested_ids = (
        (metadata.limit(0) if ids is None else ids)
        .select(col("conv_id").cast("long"))
        .dropna()
    )
    empty_conv_ids = requested_ids.distinct().join(
        metadata.select("conv_id").distinct(), "conv_id", "left_anti"
    )
    blocks = _sort_into_blocks(
        _split_into_tiers(turns, empty_conv_ids, tier_turns), block_pieces
    ).groupBy("block")
    block_nodes = stored(
        blocks.applyInArrow(
            lambda pieces: _build_partial_nodes(pieces, tier_turns),
            _PARTIAL_NODE_SCHEMA,
        )
    )
    return Trie(
        *_merge_partial_nodes(block_nodes),
        turns.select("conv_id", "position", "content"),
    )


def with_last_turns(trie: Trie, conversations: DataFrame) -> DataFrame:
    """Add the ``role`` and ``text`` of each node's last turn, null at the root. Each shared turn appears once."""
    contents = normalize_turns(conversations).select(
        "conv_id", content_digest().alias("content"), "role", "text"
    )
    last_turns = trie.turns.select(
        "conv_id", (col("position") + 1).alias("depth"), "content"
    )
    nodes_with_hash = trie.nodes.join(last_turns, ["conv_id", "depth"], "left")
    nodes_with_text = nodes_with_hash.join(
        materialize(contents.distinct()), ["conv_id", "content"], "left"
    )
    return nodes_with_text.select(*trie.nodes.columns, "role", "text")


def select_leaf_conversations(trie: Trie, conversations: DataFrame) -> DataFrame:
    """Return the rows, with all columns, of the smallest set of conversations that covers every trie node.

    A log that snapshots a chat after every turn repeats its prefix many times. This drops conversations that are a
    prefix of another and keeps the smallest ``conv_id`` among exact duplicates. Rows without a ``conv_id`` are dropped.
    """
    leaf_ids = materialize(trie.nodes.filter("n_children = 0").select("conv_id"))
    keyed_rows = conversations.select(
        col("conv_id").cast("long"), struct("*").alias("row")
    )
    return filter_by_keys(keyed_rows, leaf_ids, leaf_ids.count(), "left_semi").select(
        "row.*"
    )


def build_trie_report(trie: Trie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-separated IDs that end at each node."""
    ids_csv = array_join(col("ends").cast("array<string>"), ",")
    digests = ordered_sha256(
        trie.ends, ["conv_id", "depth"], get("ends", 0), ids_csv, ","
    )
    digest = coalesce("sha256", lit(EMPTY_SHA256)).alias("ends_sha256")
    return trie.nodes.join(digests, ["conv_id", "depth"], "left").select(
        *trie.nodes.columns, digest
    )
