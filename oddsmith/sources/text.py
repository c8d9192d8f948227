"""Readers for headerless, unquoted, pipe-delimited text files, plain or compressed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from oddsmith.runtime import materialize
from oddsmith.sources.schemas import FIELD_SEPARATOR, FILE_KINDS, text_schema

# A line can never contain a carriage return, so using it as the quote character disables quoting.
RECORD_FORMAT = {"format": "csv", "sep": FIELD_SEPARATOR, "quote": "\r"}


def read_records(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read files of one kind into string columns, matched by position. Empty fields become null."""
    return spark.read.load(path, schema=text_schema(FILE_KINDS[kind]), **RECORD_FORMAT)


def read_delivered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the files ``<input_dir>/<archive number>/<file name>`` into one numbered row per line.

    A large file is read as multiple splits. Each task numbers its own lines, which are then offset by the
    line counts of the preceding splits. Checkpointing keeps the split boundaries stable.
    """
    lines_df = materialize(
        spark.read.text(f"{input_dir}/*").selectExpr(
            "BIGINT(split_part(_metadata.file_path, '/', -2)) AS archive_id",
            "_metadata.file_name",
            "_metadata.file_block_start",
            "monotonically_increasing_id() AS row_id",
            "value AS line",
        )
    )
    split_key = ["archive_id", "file_name", "file_block_start"]
    last_line_no = F.sum(count("*")).over(
        Window.partitionBy("archive_id", "file_name").orderBy("file_block_start")
    )
    offsets_df = lines_df.groupBy(split_key).agg(
        (last_line_no - F.max("row_id")).alias("shift")
    )
    return lines_df.join(offsets_df, split_key).selectExpr(
        "archive_id", "file_name", "row_id + shift AS line_no", "line"
    )
