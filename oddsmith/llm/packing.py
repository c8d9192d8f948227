"""Pack document pieces into training windows using the minimum bin slack heuristic.

Packing depends only on lengths, so the plan is built from a histogram with at most one row per length
up to the window capacity, regardless of corpus size. Pieces are then assigned to slots by their rank
among pieces of the same length. (Gupta and Ho 1999; longest piece first as in Fleszar and Hindi 2002.)
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    when,
    xxhash64,
)

from oddsmith.llm.frames import passthrough_columns, get_shuffle_partitions, stored
from oddsmith.runtime import collect_bounded, create_local_df

SLICES_PER_TASK = 4


def find_best_fill(
    remaining: Mapping[int, int], lengths: Sequence[int], capacity: int
) -> Counter[int]:
    """Return the piece counts by length that best fill a window containing one of the longest remaining pieces.

    ``lengths`` lists the remaining lengths in ascending order. ``reachable`` is a subset-sum bitset: bit ``s`` is
    set if a subset of the pieces seen so far sums to ``s``. Long pieces are tried first to save short ones for
    later gaps.
    """
    longest = lengths[-1]
    free_space = capacity - longest
    sum_mask = (2 << free_space) - 1
    reachable = 1
    history = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        history.append((length, reachable))
        available = min(remaining[length] - (length == longest), free_space // length)
        step = 1
        while available > 0:
            reachable |= (reachable << length * min(step, available)) & sum_mask
            available, step = available - step, 2 * step
        if reachable >> free_space:
            break
    pattern = Counter({longest: 1})
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        while not prev_reachable >> total & 1:
            pattern[length] += 1
            total -= length
    return pattern


def plan_windows(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield ``(pattern, num_windows)`` pairs that together pack every piece in the histogram."""
    remaining = dict(histogram)
    lengths = sorted(histogram)
    while lengths:
        pattern = find_best_fill(remaining, lengths, capacity)
        num_windows = min(
            remaining[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            remaining[length] -= count * num_windows
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, num_windows


def _plan_placements(
    histogram: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    """For each length in each pattern, yield its rank range, count per window, and first sequence ID and offset."""
    next_rank, sequence_id = Counter(), 0
    for pattern, num_windows in plan_windows(histogram, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_windows, count, sequence_id, offset
            next_rank[length] += count * num_windows
            offset += count * length
        sequence_id += num_windows


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Frequent lengths are salted into slices and ranked in parallel."""
    rows_per_slice = (
        sum(histogram.values()) // (SLICES_PER_TASK * get_shuffle_partitions(pieces))
        + 1
    )
    slice_counts = [
        (length, -(-count // rows_per_slice)) for length, count in histogram.items()
    ]
    slice_counts_df = broadcast(
        create_local_df(pieces.sparkSession, slice_counts, "length long, slices long")
    )
    salted_df = pieces.join(slice_counts_df, "length").withColumn(
        "slice", pmod("lot", "slices")
    )
    slice_sizes_df = salted_df.groupBy("length", "slice").count()
    slice_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("slice")
    ) - col("count")
    # Small enough to broadcast: at most one row per length, plus SLICES_PER_TASK rows per task.
    offsets_df = broadcast(
        slice_sizes_df.select("length", "slice", slice_offset.alias("earlier"))
    )
    local_rank = (
        row_number().over(Window.partitionBy("length", "slice").orderBy("lot")) - 1
    )
    return salted_df.join(offsets_df, ["length", "slice"]).select(
        "piece", "length", (col("earlier") + local_rank).alias("rank")
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, filling sequences as tightly as possible.

    ``pieces`` must have a ``length`` from 1 to ``capacity``; any other value raises ``ValueError``. All columns
    are passed through. Sequence IDs start at 0, and pieces are contiguous within a sequence. Duplicate rows are
    separate pieces, and empty input yields no sequences. The pieces are materialized once with their pseudorandom
    sort keys, so a retried task reproduces the same placement.
    """
    piece = struct(
        *passthrough_columns(pieces.columns, ["sequence_id", "offset"])
    ).alias("piece")
    sort_key = xxhash64(monotonically_increasing_id()).alias("lot")
    keyed_df = stored(pieces.select(piece, col("length").cast("long"), sort_key))
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(
        collect_bounded(
            keyed_df.groupBy(valid_length).count(), capacity + 1, "piece lengths"
        )
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]:,} pieces do not have a length from 1 to {capacity}."
        )
    schema = "size long, from_rank long, to_rank long, per_window long, first_sequence long, first_offset long"
    placements_df = broadcast(
        create_local_df(
            pieces.sparkSession, _plan_placements(histogram, capacity), schema
        )
    )
    relative_rank = col("rank") - col("from_rank")
    join_condition = (
        (col("length") == col("size"))
        & (relative_rank >= 0)
        & (col("rank") < col("to_rank"))
    )
    sequence_id = col("first_sequence") + call_function(
        "div", relative_rank, col("per_window")
    )
    offset = col("first_offset") + relative_rank % col("per_window") * col("size")
    assigned_df = _rank_within_length(keyed_df, histogram).join(
        placements_df, join_condition
    )
    return assigned_df.select(
        "piece.*", sequence_id.alias("sequence_id"), offset.alias("offset")
    )


def assemble_sequences(
    packed_df: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``n_tokens``, ``boundaries`` and ``ids``.

    ``boundaries`` holds the start offset of each piece. The token IDs are padded to ``capacity`` unless
    ``n_tokens`` is a power of two.
    """
    pieces = sort_array(collect_list(struct("offset", "ids"))).alias("pieces")
    sequences_df = packed_df.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), pieces
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_ids = rpad(ids, 4 * capacity, lit(pad_id.to_bytes(4, "little")))
    output_ids = when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids)
    return sequences_df.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("boundaries"),
        output_ids.alias("ids"),
    )
