"""The staging area: accepted deliveries stored as gzipped text, plus a manifest of the chunks to load.

Each file chunk has its own partition directory, ``files/kind=<kind>/piece=<archive>.<file>.<number>.<digest>``.
Its single data file appears only once fully written, and the directory name includes a content hash. A restart
can therefore skip existing chunks, and a corrected delivery never mixes with the one it replaces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, regexp_extract, regexp_replace

from oddsmith.operators.deliveries import (
    LINES_PER_CHUNK,
    CHUNK_KEY,
    validate_archives,
    compute_chunk_stats,
    with_chunk_numbers,
)
from oddsmith.runtime import broadcast_if_small, create_local_df, materialize
from oddsmith.sources import files
from oddsmith.sources.schemas import FILE_KINDS, text_schema
from oddsmith.sources.text import read_records
from oddsmith.sources.warehouse import Warehouse

MANIFEST = "manifest"


class StagingArea:
    """A directory of staged deliveries."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.store = Warehouse(spark, root)

    def stage(
        self, lines_df: DataFrame, lines_per_piece: int = LINES_PER_CHUNK
    ) -> DataFrame:
        """Validate all delivered lines, stage the valid archives and return the stored audit table."""
        chunked_df = with_chunk_numbers(lines_df, lines_per_piece)
        chunk_stats_df = materialize(compute_chunk_stats(chunked_df))
        audit_df = self.store.replace("audit", validate_archives(chunk_stats_df))
        chunk_id = format_string(
            "%d.%s.%06d.%016x",
            "archive_id",
            regexp_replace("file_name", r"[^\w.-]", "_"),
            "piece_no",
            "digest",
        )
        manifest_df = (
            chunk_stats_df.filter(col("kind").isNotNull())
            .join(audit_df.filter("staged"), "archive_id", "left_semi")
            .select(*CHUNK_KEY, "kind", chunk_id.alias("piece"))
        )
        self._write_pieces(
            chunked_df,
            materialize(
                manifest_df.join(self._finished_pieces(), "piece", "left_anti")
            ),
        )
        self.store.replace(MANIFEST, manifest_df)
        return audit_df

    def records(self, kind: str) -> DataFrame:
        """Read the raw records of one file kind from the chunks listed in the manifest."""
        kind_dir = f"files/kind={kind}"
        if not self.store.exists(kind_dir):
            return create_local_df(self.spark, [], text_schema(FILE_KINDS[kind]))
        staged_df = read_records(self.spark, self.store.path(kind_dir), kind)
        manifest_df = self.store.read(MANIFEST).filter(col("kind") == kind)
        return staged_df.join(manifest_df, "piece", "left_semi").drop("piece")

    def _finished_pieces(self) -> DataFrame:
        if not any(self.store.exists(f"files/kind={kind}") for kind in FILE_KINDS):
            return create_local_df(self.spark, [], "piece string")
        files_df = files.list_data_files(self.spark, self.store.path("files"))
        return files_df.select(
            regexp_extract("path", "/piece=([^/]+)/[^/]+$", 1).alias("piece")
        )

    def _write_pieces(
        self, chunked_df: DataFrame, pending_chunks_df: DataFrame
    ) -> None:
        chunk_count = pending_chunks_df.count()
        if not chunk_count:
            return
        sorted_df = (
            chunked_df.join(
                broadcast_if_small(pending_chunks_df, chunk_count), CHUNK_KEY
            )
            .repartition("piece")
            .sortWithinPartitions("kind", "piece", "line_no")
            .select("kind", "piece", "line")
        )
        # The v2 committer publishes each task's files on task commit, so they survive an interrupted run.
        writer = sorted_df.write.mode("append").option(
            "mapreduce.fileoutputcommitter.algorithm.version", 2
        )
        writer.partitionBy("kind", "piece").text(
            self.store.path("files"), compression="gzip"
        )
