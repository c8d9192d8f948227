"""Repair the role order of conversations with minimum-cost edits: Keep, Rerole, Delete and Insert.

Spark orders the turns, detects their defects and applies the edits. Only two characters per turn are sent to
Python, where an auction algorithm finds the shortest path through the edit lattice.

A long conversation is never collected in one task. It is split into segments, each condensed into one layer of a
coarser lattice, recursively until a single task can solve the remainder. The boundary states are then propagated
back down and the segments are repaired in parallel, with the same result as repairing the whole conversation.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    greatest,
    lag,
    lit,
    posexplode,
    right,
    rtrim,
    sha2,
    size,
    struct,
    substring,
    transform,
    try_subtract,
    try_sum,
    when,
)

from oddsmith.llm import edit_lattice as lattice
from oddsmith.llm.auction import Arc, Layer, condense_layers, shortest_path
from oddsmith.llm.batches import make_arrow_udf
from oddsmith.llm.edit_lattice import Costs
from oddsmith.llm.frames import stored
from oddsmith.llm.ordering import (
    EMPTY_SHA256,
    ordered_sha256,
    split_by_group_size,
    with_group_positions,
)
from oddsmith.llm.turns import (
    TURNS_PER_SEGMENT,
    content_digest,
    collect_ordered,
    normalize_turns,
)
from oddsmith.llm.words import WHITESPACE_BYTES
from oddsmith.operators.skew import HotKeys
from oddsmith.runtime import materialize

DEFECT_TYPES = ("blank", "duplicate", "truncated")
COUNT_COLUMNS = ("gaps", *DEFECT_TYPES, "illegal", "cost")
VALID_ROLE_TRANSITIONS = ("su", "ua", "au")

_LAYER_SCHEMA = "array<array<struct<label: string, cost: long, state: int>>>"
_BOUNDARY_STATES_SCHEMA = "array<struct<origin: int, goal: int>>"
_SOLUTION_SCHEMA = (
    "struct<cost: long, audit: string, steps: array<struct<source: int, role: string>>>"
)


def _last_char() -> Column:
    return right(rtrim("text", lit(WHITESPACE_BYTES.decode())), lit(1))


def _annotate_short_conversations(turns: DataFrame) -> DataFrame:
    """Add ``ending`` (last character), ``before`` (previous turn) and ``first_seen`` (content's first position)."""
    return turns.withColumns(
        {
            "ending": _last_char(),
            "before": lag(struct("turn", "role")).over(
                Window.partitionBy("conv_id").orderBy("position")
            ),
            "first_seen": F.min("position").over(
                Window.partitionBy("conv_id", "role", "text")
            ),
        }
    )


def _annotate_long_conversations(turns: DataFrame) -> DataFrame:
    """Add the same columns as :func:`_annotate_short_conversations`, using joins that do not shuffle the text."""
    content_key = concat_ws(" ", "conv_id", content_digest())
    metadata = materialize(
        turns.withColumns({"ending": _last_char(), "content": content_key}).drop("text")
    )
    first_seen = metadata.groupBy("content").agg(F.min("position").alias("first_seen"))
    previous_turns = metadata.selectExpr(
        "conv_id", "position + 1 AS position", "struct(turn, role) AS before"
    )
    return (
        HotKeys.find(metadata, "content")
        .join(metadata, first_seen, "inner")
        .join(previous_turns, ["conv_id", "position"], "left")
    )


def _defect_aggregates() -> list[Column]:
    """Return aggregate expressions over annotated turns: defect counts and the lattice layer ``signatures``."""
    last_char = col("ending")
    role_initial = substring("role", 1, 1)
    defect = (
        when(last_char == "", "blank")
        .when(col("first_seen") < col("position"), "duplicate")
        .when(~last_char.isin(".", "!", "?"), "truncated")
    )
    signature = concat(
        when(role_initial.isin(*lattice.ROLE_INITIALS), role_initial).otherwise(
            lattice.OTHER_ROLE
        ),
        when(defect.isNull(), lattice.SOUND)
        .when(defect == "truncated", lattice.TRUNCATED)
        .otherwise(lattice.UNUSABLE),
        when(col("position") == col("group_size") - 1, lattice.END_SIGNATURE).otherwise(
            ""
        ),
    )
    return [
        try_sum(greatest(try_subtract("turn", "before.turn") - 1, lit(0))).alias(
            "gaps"
        ),
        *[count_if(defect == name).alias(name) for name in DEFECT_TYPES],
        count_if(
            ~concat(substring("before.role", 1, 1), role_initial).isin(
                *VALID_ROLE_TRANSITIONS
            )
        ).alias("illegal"),
        array_join(collect_ordered("position", signature), "").alias("signatures"),
    ]


def _make_layer_decoder(costs: Costs) -> Callable[[str], list[Layer]]:
    layers_by_signature = lattice.build_layers_by_signature(costs)
    return lambda signatures: [
        layers_by_signature[signatures[i : i + 2]] for i in range(0, len(signatures), 2)
    ]


def _parse_layers(condensed: list) -> list[Layer]:
    return [[[Arc(**arc) for arc in arcs] for arcs in layer] for layer in condensed]


def _boundary_states(condensed: list, origin: int, goal: int) -> list[tuple[int, int]]:
    states = [
        arc.state for arc in shortest_path(_parse_layers(condensed), origin, goal)
    ]
    return list(zip([origin, *states], states))


def _with_terminal_states(df: DataFrame) -> DataFrame:
    return df.withColumns({"origin": lit(lattice.START), "goal": lit(lattice.END)})


def _resolve_segment_boundaries(layers: DataFrame, fan_in: int) -> DataFrame:
    """Return each ``segment``'s ``origin`` and ``goal`` states on the shortest path, given its condensed ``layer``."""
    parent_segment = expr(f"segment DIV {fan_in}").alias("segment")
    parents = materialize(
        layers.groupBy("conv_id", parent_segment).agg(
            collect_ordered("segment", col("layer")).alias("layers")
        )
    )
    if parents.filter("segment > 0").isEmpty():
        parents = _with_terminal_states(parents)
    else:
        layer = make_arrow_udf(
            lambda condensed: condense_layers(_parse_layers(condensed)), _LAYER_SCHEMA
        )("layers")
        parents = parents.join(
            _resolve_segment_boundaries(parents.withColumn("layer", layer), fan_in),
            ["conv_id", "segment"],
        )
    boundaries = parents.select(
        "conv_id",
        "segment",
        posexplode(
            make_arrow_udf(_boundary_states, _BOUNDARY_STATES_SCHEMA)(
                "layers", "origin", "goal"
            )
        ),
    )
    return boundaries.select(
        "conv_id", (col("segment") * fan_in + col("pos")).alias("segment"), "col.*"
    )


def _repair_segments(segments: DataFrame, costs: Costs) -> DataFrame:
    """Compute and apply the edits for segments with known ``origin`` and ``goal`` states."""
    decode_layers = _make_layer_decoder(costs)

    def solve(signatures: str, origin: int, goal: int) -> tuple:
        path = shortest_path(decode_layers(signatures), origin, goal)
        audit = "".join(arc.label for arc in path)
        return (
            sum(arc.cost for arc in path),
            audit,
            list(lattice.decode_edit_path(path, origin)),
        )

    def apply_edit(step: Column) -> Column:
        source = get("turns", step.source)
        role = coalesce(step.role, source.role)
        text = coalesce(source.text, lit(""))
        return struct(
            role.alias("role"), text.alias("text"), source.turn.alias("source_turn")
        )

    solution = make_arrow_udf(solve, _SOLUTION_SCHEMA, repetitive=True)(
        "signatures", "origin", "goal"
    )
    solved = segments.withColumn("solution", solution)
    repaired = transform("solution.steps", apply_edit).alias("repaired")
    return solved.select(
        "conv_id",
        "segment",
        *COUNT_COLUMNS[:-1],
        "solution.cost",
        "solution.audit",
        repaired,
    )


def repair_conversations(
    conversations: DataFrame,
    costs: Costs = Costs(),
    segment_turns: int = TURNS_PER_SEGMENT,
) -> DataFrame:
    """Return one row per conversation ``segment`` with its ``COUNT_COLUMNS``, ``audit`` and ``repaired`` turns.

    A conversation of at most ``segment_turns`` turns is a single segment, flagged ``whole``. The segment size does
    not affect the edits.

    A turn's defect is the first that applies: ``blank`` if it has only ASCII whitespace, ``duplicate`` if its role
    and text occurred earlier, ``truncated`` if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate turns
    must be deleted. ``gaps`` counts skipped turn numbers, and ``illegal`` counts invalid role transitions between
    adjacent turns. Roles are compared by their first letter. ``audit`` encodes the edit sequence; ties in cost are
    broken by ASCII order.

    Turns are ordered by ``turn``, nulls first, then by role and text, so a repeated row is a duplicate. A null role
    or text is treated as empty, and texts are never truncated. Rows without a ``conv_id`` and all other columns
    are ignored. Empty input returns no rows.
    """
    if segment_turns < 2:
        raise ValueError("A segment must hold at least two turns.")
    short_df, long_df = split_by_group_size(
        normalize_turns(conversations),
        "conv_id",
        ("turn", "role", "text"),
        segment_turns,
    )
    group_keys = "conv_id", expr(f"position DIV {segment_turns}").alias("segment")
    turns = collect_ordered("position", struct("turn", "role", "text")).alias("turns")
    short_segments = _with_terminal_states(
        _annotate_short_conversations(short_df)
        .groupBy(*group_keys)
        .agg(*_defect_aggregates(), turns)
    )
    repairs = _repair_segments(short_segments, costs).withColumn("whole", lit(True))
    if long_df is None:
        return repairs
    defects = materialize(
        _annotate_long_conversations(long_df)
        .groupBy(*group_keys)
        .agg(*_defect_aggregates())
    )
    decode_layers = _make_layer_decoder(costs)
    layer = make_arrow_udf(
        lambda signatures: condense_layers(decode_layers(signatures)), _LAYER_SCHEMA
    )("signatures")
    join_keys = ["conv_id", "segment"]
    boundaries = _resolve_segment_boundaries(
        defects.withColumn("layer", layer), segment_turns
    )
    long_segments = (
        long_df.groupBy(*group_keys)
        .agg(turns)
        .join(defects, join_keys)
        .join(boundaries, join_keys)
    )
    return repairs.unionByName(
        stored(_repair_segments(long_segments, costs)).withColumn("whole", lit(False))
    )


def explode_repaired_turns(repairs: DataFrame) -> DataFrame:
    """Return one row per repaired turn: ``conv_id``, 0-based ``turn``, ``role``, ``text`` and any ``source_turn``."""
    exploded = stored(
        repairs.select("conv_id", "whole", "segment", posexplode("repaired"))
    )
    short_turns = exploded.filter("whole").select(
        "conv_id", col("pos").cast("long").alias("turn"), "col.*"
    )
    long_turns = with_group_positions(
        exploded.filter("NOT whole"), "conv_id", ("segment", "pos")
    )
    return short_turns.union(long_turns.select("conv_id", "position", "col.*"))


def build_repair_report(repairs: DataFrame) -> DataFrame:
    """Return one row per conversation: ``COUNT_COLUMNS``, ``audit`` and a SHA-256 of its ``role:text`` lines."""
    lines = array_join(
        transform("repaired", lambda turn: concat(turn.role, lit(":"), turn.text)), "\n"
    )
    short_report = repairs.filter("whole").select(
        "conv_id", *COUNT_COLUMNS, "audit", sha2(lines, 256).alias("repaired_sha256")
    )
    long_segments = repairs.filter("NOT whole")
    totals = long_segments.groupBy("conv_id").agg(
        *map(try_sum, COUNT_COLUMNS),
        array_join(collect_ordered("segment", col("audit")), ""),
    )
    digests = ordered_sha256(
        long_segments.filter(size("repaired") > 0),
        ["conv_id"],
        col("segment"),
        lines,
        "\n",
    )
    return short_report.union(
        totals.toDF(*short_report.columns[:-1])
        .join(digests, "conv_id", "left")
        .fillna({"sha256": EMPTY_SHA256})
    )
