"""Pack many small records into a few rows to reduce shuffle overhead.

A bundle is one row holding all the records that an input block sends to one ``bucket``, with each field stored
as a packed array. Spark then shuffles raw bytes instead of sorting and hashing every record.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa

from oddsmith.llm.batches import pack_binary, unpack

Records = dict[str, np.ndarray]


def bundle_schema(fields: Mapping[str, type]) -> str:
    """Return the DDL schema for bundles with the given fields."""
    return ", ".join(["bucket long", *(f"{name} binary" for name in fields)])


def choose_bucket_count(
    total_size: float, bucket_capacity: float, num_tasks: int
) -> int:
    """Return enough buckets for ``total_size``, with a few per task unless that would leave bundles nearly empty."""
    return max(
        math.ceil(total_size / bucket_capacity),
        min(4 * num_tasks, int(8 * total_size / bucket_capacity)),
        1,
    )


def find_run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.append(True, sorted_values[1:] != sorted_values[:-1])[: len(sorted_values)]
    )


def bucket_sort_order(buckets: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort records by bucket, the order used by :func:`bundle_records`."""
    return np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )


def bundle_records(records: Records, buckets: np.ndarray) -> pa.RecordBatch:
    """Pack records into one row per non-empty bucket, preserving their order within each bucket."""
    order = bucket_sort_order(buckets)
    starts = find_run_starts(buckets[order])
    packed = {
        name: pack_binary(values[order], np.append(starts, len(order)))
        for name, values in records.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **packed}
    )


def unbundle_records(
    bundles: pa.Table | pa.RecordBatch, fields: Mapping[str, type]
) -> Records:
    """Unpack the records of all bundles into one array per field."""
    return {name: unpack(bundles[name], dtype) for name, dtype in fields.items()}


def sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one matching record and the sum of values for each distinct key, in ascending key order."""
    order = np.argsort(keys)
    starts = find_run_starts(keys[order])
    return order[starts], np.add.reduceat(values[order], starts, dtype=np.int64)
