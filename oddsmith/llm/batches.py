"""Helpers for running NumPy code over a DataFrame's text column in Arrow batches of a few megabytes."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from oddsmith.llm.frames import passthrough_columns

BLOCK_BYTES = 2 << 20
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the session's Arrow batch size at about two blocks, unless a limit is already configured.

    Spark otherwise sends 10,000 texts per batch, and both the JVM and the Python worker hold several copies of them.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, 2 * BLOCK_BYTES)


def select_with_text_last(
    documents: DataFrame, keep: Iterable[str], result_columns: Iterable[str] = ()
) -> DataFrame:
    """Select the passthrough columns, then ``text`` with nulls as empty strings and invalid UTF-8 as U+FFFD."""
    text = make_valid_utf8(coalesce(col("text"), lit("")))
    return documents.select(
        *passthrough_columns(keep, result_columns), text.alias("text")
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches so that the last column of each slice holds about ``target_bytes``. Texts are never split."""
    for batch in batches:
        block_ids = (
            np.cumsum(pc.binary_length(batch.columns[-1]).to_numpy(), dtype=np.int64)
            // target_bytes
        )
        boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)), batch.num_rows]
        for start, end in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, end - start)


def map_text_blocks(
    documents: DataFrame,
    keep: Iterable[str],
    result_ddl: str,
    compute: Callable[[pa.Array], Sequence[Any]],
) -> DataFrame:
    """Apply ``compute`` to each block of texts and append its outputs as the columns declared in ``result_ddl``."""
    result_schema = StructType.fromDDL(result_ddl)
    input_df = select_with_text_last(documents, keep, result_schema.names)
    output_schema = StructType(input_df.schema.fields[:-1] + result_schema.fields)
    arrow_types = to_arrow_schema(result_schema).types

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in split_batches(batches):
            *passthrough, texts = block.columns
            results = [
                pa.array(values, dtype)
                for values, dtype in zip(compute(texts), arrow_types, strict=True)
            ]
            yield pa.record_batch(passthrough + results, names=output_schema.names)

    # Rename the columns by position, since a passthrough column can have any name, including "text".
    return input_df.toDF(*map(str, range(len(input_df.columns)))).mapInArrow(
        process_batches, output_schema
    )


def make_arrow_udf(
    function: Callable[..., Any], return_type: str, repetitive: bool = False
) -> Callable[..., Column]:
    """Wrap a scalar Python function as an Arrow UDF. ``return_type`` is a DDL type string.

    If ``repetitive`` is set, results are memoised so the function runs once per distinct argument tuple in a batch.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        compute = cache(function) if repetitive else function
        return pa.array(
            list(map(compute, *[column.to_pylist() for column in columns])), arrow_type
        )

    return arrow_udf(process_batch, return_type)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, for segments delimited by ``offsets``."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the segments delimited by ``offsets`` into binary values, which Spark transfers much faster than arrays."""
    byte_offsets = pa.array(np.asarray(offsets) * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets.buffers()[1], data]
    )


def unpack(column: pa.Array | pa.ChunkedArray, dtype: Any) -> np.ndarray:
    """Decode a column created by :func:`pack_binary` into one flat NumPy array."""
    return np.frombuffer(b"".join(column.to_numpy(zero_copy_only=False)), dtype)
