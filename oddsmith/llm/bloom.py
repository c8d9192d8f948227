"""A log-frequency Bloom filter: approximate counts in a few bits each (Talbot and Osborne 2007).

Each count is quantised to a level on a logarithmic scale, and the key is inserted once for each level up to
its own. A lookup probes successive levels until one is absent. A level is never underestimated, and is
overestimated by ``d`` with probability equal to the false-positive rate to the power ``d``.

The filter is sized to its keys and split into bounded segments that tasks build independently. The segments
are broadcast or, if there are too many, the lookup keys are shuffled to them. Within a segment, a key is identified
by a 32-bit fingerprint, which halves the shuffle size and causes a collision for about one key in ten thousand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from oddsmith.llm.batches import lengths_to_offsets, pack_binary, unpack
from oddsmith.llm.bundles import (
    choose_bucket_count,
    bundle_records,
    bundle_schema,
    unbundle_records,
)
from oddsmith.llm.frames import materialize_and_release, get_shuffle_partitions
from oddsmith.llm.words import chain

COUNT_FIELDS = {"key": np.uint64, "count": np.int64}
LOOKUP_FIELDS = {"fingerprint": np.uint32}
LOOKUP_RESULT_SCHEMA = "block long, bucket long, levels binary"

# Minimum count for each level, starting at level 1: every count up to 4, then growing by a factor of about 1.4.
LEVEL_LOWER_BOUNDS = np.unique(np.ceil(1.4 ** np.arange(120)).astype(np.int64))
# Estimated count for each level, starting at level 0: the midpoint of its range.
LEVEL_COUNTS = np.concatenate(
    [
        [0],
        (LEVEL_LOWER_BOUNDS[:-1] + LEVEL_LOWER_BOUNDS[1:] - 1) / 2,
        LEVEL_LOWER_BOUNDS[-1:],
    ]
)

# Together these give about one false positive in 150 probes.
BITS_PER_INSERTION = 14
NUM_HASHES = 5

MAX_SEGMENT_BYTES = 1 << 20
FETCH_BYTES = 16 << 20


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Map each count to its level. A count of 0 maps to level 0."""
    return np.searchsorted(LEVEL_LOWER_BOUNDS, counts, side="right")


def compute_fingerprints(keys: np.ndarray) -> np.ndarray:
    """Return the upper 32 bits of each key, which identify it within its segment."""
    return (keys >> np.uint64(32)).astype(np.uint32)


def _bit_positions(
    keys: np.ndarray, level: int, segment_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in its segment and 64-bit mask at ``level``, so a probe is one memory access."""
    hashes = chain(compute_fingerprints(keys), np.uint64(level))
    masks = np.zeros(len(keys), np.uint64)
    # Each hash uses its own bit range of the word. Hashes that set the same bit would raise the false-positive rate.
    for lane in range(NUM_HASHES):
        masks |= (
            np.uint64(1)
            << (64 * lane + (hashes >> np.uint64(6 * lane) & np.uint64(63)))
            // NUM_HASHES
        )
    return (hashes >> np.uint64(32)).view(np.int64) * segment_words >> 32, masks


def lookup_levels(segments: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's level, or 0 if absent. ``segments`` holds all segments, or only the one for these keys."""
    (num_segments, segment_words), words = segments.shape, segments.ravel()
    levels = np.zeros(len(keys), np.uint8)
    active = np.arange(len(keys))
    segment_offsets = (keys % np.uint64(num_segments)).view(np.int64) * segment_words
    for level in range(1, len(LEVEL_LOWER_BOUNDS) + 1):
        if not len(active):
            break
        word_indices, masks = _bit_positions(keys[active], level, segment_words)
        active = active[words[segment_offsets[active] + word_indices] & masks == masks]
        levels[active] = level
    return levels


@dataclass(frozen=True)
class CountFilter:
    """A materialized filter with one (``segment``, ``bits``) row per non-empty segment."""

    table: DataFrame
    segments: int
    segment_words: int

    @classmethod
    def build(cls, counts_df: DataFrame) -> CountFilter:
        """Size and populate a filter from bundles of ``COUNT_FIELDS`` records."""

        def count_insertions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield pa.record_batch(
                    {
                        "insertions": [
                            int(
                                quantise_counts(
                                    unbundle_records(batch, COUNT_FIELDS)["count"]
                                ).sum()
                            )
                        ]
                    }
                )

        insertions = (
            counts_df.mapInArrow(count_insertions, "insertions long")
            .agg(F.sum("insertions"))
            .first()[0]
            or 0
        )
        size_bytes = insertions * BITS_PER_INSERTION / 8
        num_segments = choose_bucket_count(
            size_bytes, MAX_SEGMENT_BYTES, get_shuffle_partitions(counts_df)
        )
        segment_words = max(math.ceil(size_bytes / num_segments / 8), 128)

        def bucket_by_segment(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                records = unbundle_records(batch, COUNT_FIELDS)
                yield bundle_records(records, records["key"] % np.uint64(num_segments))

        def build_segment(segment_key: tuple[pa.Scalar], bundles: pa.Table) -> pa.Table:
            records = unbundle_records(bundles, COUNT_FIELDS)
            words = np.zeros(segment_words, np.uint64)
            keys = records["key"]
            levels = quantise_counts(records["count"])
            for level in range(1, levels.max() + 1):
                keys = keys[levels >= level]
                levels = levels[levels >= level]
                np.bitwise_or.at(words, *_bit_positions(keys, level, len(words)))
            return pa.table({"segment": segment_key, "bits": [words.tobytes()]})

        grouped = counts_df.mapInArrow(
            bucket_by_segment, bundle_schema(COUNT_FIELDS)
        ).groupBy("bucket")
        table = materialize_and_release(
            grouped.applyInArrow(build_segment, "segment long, bits binary")
        )
        return cls(table, num_segments, segment_words)

    @property
    def size(self) -> int:
        """Size in bytes of the array returned by :meth:`fetch`."""
        return self.segments * self.segment_words * 8

    def fetch(self) -> np.ndarray:
        """Collect all segments, one per row, for broadcasting. They are fetched in batches to limit memory use."""
        segments = np.zeros((self.segments, self.segment_words), np.uint64)
        for segment_ids in batched(
            range(self.segments), FETCH_BYTES // (8 * self.segment_words)
        ):
            for segment, bits in self.table.filter(
                col("segment").between(segment_ids[0], segment_ids[-1])
            ).collect():
                segments[segment] = np.frombuffer(bits, np.uint64)
        return segments

    def answer(self, lookups_df: DataFrame, copies: int) -> DataFrame:
        """Look up levels by cogrouping the requests with the segments, each replicated ``copies`` times.

        ``lookups_df`` holds bundles of ``LOOKUP_FIELDS`` records, bucketed by segment, with the requesting ``block``.
        Each bundle is returned with ``levels`` in place of its fingerprints: one byte each, in the same order.
        """

        def probe_segment(lookups: pa.Table, segment: pa.Table) -> pa.Table:
            fingerprints = unbundle_records(lookups, LOOKUP_FIELDS)["fingerprint"]
            bits = (
                unpack(segment["bits"], np.uint64)
                if segment.num_rows
                else np.zeros(1, np.uint64)
            )
            offsets = lengths_to_offsets(
                pc.binary_length(lookups["fingerprint"]).to_numpy()
                // fingerprints.itemsize
            )
            levels = lookup_levels(
                bits[None], fingerprints.astype(np.uint64) << np.uint64(32)
            )
            return lookups.select(["block", "bucket"]).append_column(
                "levels", pack_binary(levels, offsets)
            )

        salted_lookups = lookups_df.withColumn(
            "copy", pmod(F.hash("block"), lit(copies))
        ).groupBy("bucket", "copy")
        replicas = self.table.withColumn(
            "copy", explode(sequence(lit(0), lit(copies - 1)))
        )
        return salted_lookups.cogroup(replicas.groupBy("segment", "copy")).applyInArrow(
            probe_segment, LOOKUP_RESULT_SCHEMA
        )
