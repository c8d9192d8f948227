"""Readers for the input tables in a data directory.

Each table is stored as ``<name>.parquet``, either a file or a directory. If that is missing, raw records fall back
to pipe-delimited text in ``orig_raw.txt`` and ``perf_raw.txt``, and delivered files to the ``deliveries`` directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64

from oddsmith.sources import files
from oddsmith.sources.schemas import INPUT_SCHEMAS
from oddsmith.sources.text import RECORD_FORMAT, read_delivered_lines

_TEXT_ENTRIES = {
    "orig_raw": "orig_raw.txt",
    "perf_raw": "perf_raw.txt",
    "file_lines": "deliveries",
}


def _resolve_entry_name(spark: SparkSession, folder: str, name: str) -> str:
    """Return the table's file or directory name, preferring Parquet over text."""
    parquet_entry = f"{name}.parquet"
    text_entry = _TEXT_ENTRIES.get(name)
    if (
        text_entry
        and not files.exists(spark, f"{folder}/{parquet_entry}")
        and files.exists(spark, f"{folder}/{text_entry}")
    ):
        return text_entry
    return parquet_entry


def _reader_options(entry: str) -> dict[str, str]:
    return {"format": "parquet"} if entry.endswith(".parquet") else RECORD_FORMAT


def has_input(spark: SparkSession, folder: str, name: str) -> bool:
    """Return whether the input table exists in any supported format."""
    return files.exists(spark, f"{folder}/{_resolve_entry_name(spark, folder, name)}")


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    entry = _resolve_entry_name(spark, folder, name)
    if entry == _TEXT_ENTRIES["file_lines"]:
        return read_delivered_lines(spark, f"{folder}/{entry}")
    return spark.read.load(
        f"{folder}/{entry}", schema=INPUT_SCHEMAS[name], **_reader_options(entry)
    )


def stream_input(
    spark: SparkSession, folder: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an input table as a stream that ingests each file once, including files added later."""
    entry = _resolve_entry_name(spark, folder, name)
    # The streaming file source accepts only directories and globs, so pass a single file as a glob.
    path = (
        f"{folder}/{entry}"
        if files.is_folder(spark, f"{folder}/{entry}")
        else f"{folder}/{{{entry}}}"
    )
    return spark.readStream.load(
        path,
        schema=INPUT_SCHEMAS[name],
        maxFilesPerTrigger=files_per_batch,
        **_reader_options(entry),
    )


def input_fingerprint(spark: SparkSession, folder: str, *names: str) -> str:
    """Return a fingerprint that changes when any file in these tables is added, removed or rewritten."""
    files_df = files.list_data_files(
        spark,
        *[f"{folder}/{_resolve_entry_name(spark, folder, name)}" for name in names],
    )
    file_count, digest = files_df.agg(
        count("*"), bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()
    return f"{file_count} files, digest {digest}"
