"""Validate the field count of every line in delivered text files.

The input has one row per line: ``archive_id``, ``file_name``, ``line_no`` (1-based) and ``line``. Files
are processed in chunks of consecutive lines so that a very large file is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_xor,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    octet_length,
    replace,
    struct,
    when,
    xxhash64,
)

from oddsmith.functions.measures import total
from oddsmith.sources.schemas import FIELD_SEPARATOR, FILE_KINDS

LINES_PER_CHUNK = 1_000_000
CHUNK_KEY = ["archive_id", "file_name", "piece_no"]


def with_chunk_numbers(
    lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK
) -> DataFrame:
    """Add ``piece_no``, the zero-based chunk index within each file."""
    return lines.withColumn("piece_no", expr(f"(line_no - 1) DIV {lines_per_chunk:d}"))


def _value_by_file_kind(values: dict[str, str | int]) -> Column:
    file_name = col("file_name")
    return coalesce(
        *[
            when(file_name.startswith(f"{kind}_"), value)
            for kind, value in values.items()
        ]
    )


def compute_chunk_stats(chunked_lines: DataFrame) -> DataFrame:
    """Return each chunk's ``kind`` (null for unrecognised files), field count statistics and checksum."""
    field_count = (
        octet_length("line") - octet_length(replace("line", lit(FIELD_SEPARATOR))) + 1
    )
    expected_field_count = _value_by_file_kind(
        {kind: len(fields) for kind, fields in FILE_KINDS.items()}
    )
    return (
        chunked_lines.withColumn("width", field_count.cast("bigint"))
        .groupBy(CHUNK_KEY)
        .agg(
            count("*").alias("line_count"),
            F.min("width").alias("min_width"),
            F.max("width").alias("max_width"),
            count_if(col("width") != expected_field_count).alias("bad_lines"),
            bit_xor(xxhash64("file_name", "line_no", "line")).alias("digest"),
        )
        .withColumn("kind", _value_by_file_kind({kind: kind for kind in FILE_KINDS}))
    )


def validate_archives(chunk_stats: DataFrame) -> DataFrame:
    """Return one row per archive and file kind. An archive is ``staged`` only if both kinds pass validation."""

    def summarize_kind(kind: str) -> Column:
        def col_for_kind(column: str) -> Column:
            return when(col("kind") == kind, col(column))

        line_count = total(col_for_kind("line_count"))
        bad_lines = total(col_for_kind("bad_lines"))
        return struct(
            lit(kind).alias("kind"),
            line_count.alias("line_count"),
            F.min(col_for_kind("min_width")).alias("min_width"),
            F.max(col_for_kind("max_width")).alias("max_width"),
            bad_lines.alias("bad_lines"),
            ((line_count > 0) & (bad_lines == 0)).alias("file_ok"),
        )

    archives = chunk_stats.groupBy("archive_id").agg(
        array(*map(summarize_kind, FILE_KINDS)).alias("files")
    )
    return archives.select(
        "archive_id", inline("files"), array_min("files.file_ok").alias("staged")
    )
