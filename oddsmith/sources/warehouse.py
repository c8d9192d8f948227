"""An output directory of named Parquet tables, CSV datasets and JSON documents."""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddsmith.functions.literals import sql_literal_list, quote_identifier
from oddsmith.runtime import (
    collect_bounded,
    run_concurrently,
    new_scratch_dir,
    clone_session,
)
from oddsmith.sources import files
from oddsmith.sources.layouts import TableLayout, get_layout

OWNER_MARKER = "_oddsmith"
DRAFTS_DIR = "_drafts"
SUPERSEDED_DIR = "_superseded"
JOURNAL_FILE = "_journal.json"
LIVE_FILE = "current.parquet"
# Publish modes: overwrite the table, overwrite only the draft's partitions, append, or swap the table's single file.
REPLACE = "replace"
REWRITE = "rewrite"
APPEND = "append"
EXCHANGE = "exchange"
# Tables are partitioned by month or year, so the number of months in all four-digit years is an upper bound.
MAX_PARTITIONS = 120_000
# Parquet expands roughly 20x when decoded, so keep splits small enough for a task to sort without spilling.
_SORT_SPLIT_SETTINGS = {"spark.sql.files.maxPartitionBytes": "16m"}

# RFC 4180 quoting, with whitespace preserved on both write and read.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# The reader maps an empty field to this sentinel and the sentinel to null. With the default nullValue
# (an empty string), quoted empty strings would become null too.
_CSV_NULL = "\0null\0"


class TableChange(NamedTuple):
    """A pending change: the draft (unpublished output), its target table, and the publish mode ``how``."""

    draft: str
    table: str
    how: str


def filter_partitions(
    df: DataFrame, table: str, partition_values: Sequence[Any]
) -> DataFrame:
    """Filter rows to the given partitions of a table. Partition values must not be null."""
    return df.filter(
        f"{quote_identifier(get_layout(table).partition_by)} IN ({sql_literal_list(partition_values)})"
        if partition_values
        else "false"
    )


class Warehouse:
    """Storage for the outputs of a run. All writes are idempotent."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open ``root``, or a new scratch directory on the cluster's shared storage.

        A non-empty directory without the owner marker is rejected, so unrelated files are never overwritten.
        """
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_dir(spark)
        self._folder = files.Folder(spark, self.root)
        self._publishing = threading.RLock()
        if not self.exists(OWNER_MARKER):
            if not files.is_missing_or_empty(spark, self.root):
                raise FileExistsError(
                    f"{self.root} is neither empty nor the output of an earlier job."
                )
            files.touch(spark, self.path(OWNER_MARKER))

    def path(self, name: str) -> str:
        """Return the path of a table, dataset or document."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether anything has been written under this name."""
        return self._folder.has(name)

    def read(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table. Pass ``schema`` for a partitioned table, which has no files to infer it from when empty."""
        if schema is None:
            return self.spark.read.parquet(self.path(name))
        return (
            self.spark.read.schema(schema)
            .parquet(self.path(name))
            .select(*schema.names)
        )

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite an entire table and return it read back from storage."""
        self.finish_publishing()
        self.set_builder(name, None)
        self._write(name, df, get_layout(name))
        return self.read(name, df.schema)

    def draft(
        self,
        table: str,
        df: DataFrame,
        *outer_partition_cols: str,
        shuffle: bool = True,
    ) -> str:
        """Write an unpublished draft using the table's layout and return the draft's name.

        Pass ``shuffle=False`` if ``df`` has already been repartitioned by the layout's ``spread``.
        """
        self.finish_publishing()
        self._write(
            f"{DRAFTS_DIR}/{table}",
            df,
            get_layout(table),
            *outer_partition_cols,
            shuffle=shuffle,
        )
        return f"{DRAFTS_DIR}/{table}"

    def live_draft(self, table: str, df: DataFrame) -> TableChange:
        """Write a single-file draft of a small table with concurrent readers. Publishing swaps it in atomically."""
        self.finish_publishing()
        self._write(f"{DRAFTS_DIR}/{table}", df.repartition(1), TableLayout())
        return TableChange(f"{DRAFTS_DIR}/{table}", table, EXCHANGE)

    def json_draft(self, dataset: str, df: DataFrame) -> TableChange:
        """Write a draft that replaces a JSON Lines dataset when published."""
        self.finish_publishing()
        df.write.mode("overwrite").json(self.path(f"{DRAFTS_DIR}/{dataset}"))
        return TableChange(f"{DRAFTS_DIR}/{dataset}", dataset, REPLACE)

    def publish(
        self,
        changes: Sequence[TableChange],
        documents: Mapping[str, Mapping[str, Any]] | None = None,
    ) -> None:
        """Move drafts into their target tables without rewriting any data, then write ``documents``.

        The changes are journalled first, so :meth:`finish_publishing` can complete an interrupted publish.
        Replaced tables and partitions are backed up in ``_superseded``.
        """
        journal = {
            "changes": changes,
            "documents": documents or {},
            "attic": f"{SUPERSEDED_DIR}/{uuid.uuid4().hex}",
        }
        with self._publishing:
            self.finish_publishing()
            self.write_document(JOURNAL_FILE, journal)
            self.finish_publishing()

    def finish_publishing(self) -> None:
        """Apply any changes still pending in the journal."""
        with self._publishing:
            if self.exists(JOURNAL_FILE) and (
                journal := self.read_document(JOURNAL_FILE)
            ):
                for change in journal["changes"]:
                    self._move_in(TableChange(*change), journal["attic"])
                for name, document in journal["documents"].items():
                    self.write_document(name, document)
                self.write_document(JOURNAL_FILE, {})

    def builder(self, name: str) -> str | None:
        """Return the job that built a table. Replacing the table clears this record; rewriting partitions does not."""
        return (
            self.read_document(f"_builders/{name}.json")["job"]
            if self.exists(f"_builders/{name}.json")
            else None
        )

    def set_builder(self, name: str, job_name: str | None) -> None:
        """Record which job built a table."""
        if job_name or self.builder(name):
            self.write_document(f"_builders/{name}.json", {"job": job_name})

    def rewrite(
        self, name: str, df: DataFrame, retained_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in ``df`` or ``retained_df``, which may derive from the table itself.

        An unpartitioned table counts as one partition. Each is written once, and an interruption loses no data.
        ``retained_df`` comes from :meth:`read_for_rewrite`. Its rows are already co-located, so it is not shuffled.
        """
        output_df = get_layout(name).spread(df)
        if retained_df is not None:
            output_df = output_df.unionByName(retained_df, allowMissingColumns=True)
        self.publish(
            [TableChange(self.draft(name, output_df, shuffle=False), name, REWRITE)]
        )

    def read_for_rewrite(self, name: str, schema: StructType) -> DataFrame:
        """Read like :meth:`read_for_update`, in splits small enough for each task to sort and write back."""
        self.finish_publishing()
        return Warehouse(
            clone_session(self.spark, _SORT_SPLIT_SETTINGS), self.root
        ).read(name, schema)

    def read_for_update(self, name: str, schema: StructType | None = None) -> DataFrame:
        """Read a table after completing any interrupted publish."""
        self.finish_publishing()
        return self.read(name, schema)

    def read_touched(self, name: str, changes_df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in ``changes_df``. Partition values must not be null."""
        existing_df = self.read_for_update(name, changes_df.schema)
        partition_col = get_layout(name).partition_by
        if partition_col is None:
            return existing_df
        affected_partitions = collect_bounded(
            changes_df.select(partition_col).distinct(),
            MAX_PARTITIONS,
            f"values of {partition_col}",
        )
        return filter_partitions(
            existing_df, name, [row[0] for row in affected_partitions]
        )

    def merge(
        self,
        name: str,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``changes_df`` with ``merge_fn(existing_df, changes_df)``.

        A table that does not exist yet is created from ``changes_df``. ``merge_fn`` must be idempotent,
        because a restart applies the same changes again.
        """
        self.finish_publishing()
        self.rewrite(
            name,
            (
                merge_fn(self.read_touched(name, changes_df), changes_df)
                if self.exists(name)
                else changes_df
            ),
        )

    def replace_all(
        self,
        tables: Mapping[str, DataFrame | Callable[[], DataFrame]],
        *,
        csv_copies: bool = False,
    ) -> dict[str, DataFrame]:
        """Overwrite several tables concurrently, optionally exporting a copy of each under ``csv/``.

        Tables passed as callables are also built concurrently.
        """

        def write_table(name: str) -> DataFrame:
            source = tables[name]
            stored_df = self.replace(
                name, source if isinstance(source, DataFrame) else source()
            )
            if csv_copies:
                self.export_csv(f"csv/{name}", stored_df)
            return stored_df

        results = run_concurrently(
            self.spark, *[partial(write_table, name) for name in tables]
        )
        return dict(zip(tables, results, strict=True))

    def export_csv(self, name: str, df: DataFrame) -> None:
        """Overwrite a CSV dataset. Nulls are written as empty fields, and empty strings as a pair of quotes."""
        df.write.mode("overwrite").options(**_CSV_DIALECT).csv(self.path(name))

    def export_all(
        self, export_dir: str, datasets: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several CSV datasets in ``export_dir`` concurrently and return them read back from storage."""

        def export_dataset(name: str) -> DataFrame:
            self.export_csv(f"{export_dir}/{name}", datasets[name])
            return self.read_csv(f"{export_dir}/{name}", datasets[name].schema)

        results = run_concurrently(
            self.spark, *[partial(export_dataset, name) for name in datasets]
        )
        return dict(zip(datasets, results, strict=True))

    def read_csv(self, name: str, schema: StructType) -> DataFrame:
        """Read a dataset written by :meth:`export_csv`, failing on any value that does not match the schema."""
        reader = self.spark.read.schema(schema).options(**_CSV_DIALECT)
        return reader.csv(
            self.path(name), multiLine=True, nullValue=_CSV_NULL, mode="FAILFAST"
        )

    def write_document(self, name: str, document: Mapping[str, Any]) -> None:
        """Atomically overwrite a JSON document."""
        files.write_text(
            self.spark,
            self.path(name),
            json.dumps(document, indent=2, allow_nan=False) + "\n",
        )

    def read_document(self, name: str) -> dict[str, Any]:
        """Read a JSON document."""
        return json.loads(files.read_text(self.spark, self.path(name)))

    def _write(
        self,
        name: str,
        df: DataFrame,
        layout: TableLayout,
        *outer_partition_cols: str,
        shuffle: bool = True,
    ) -> None:
        partitioned_df = layout.spread(df) if shuffle else df
        writer = layout.arrange(partitioned_df, *outer_partition_cols).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.partitionBy(*outer_partition_cols, *layout.partition_columns).parquet(
            self.path(name), mode="overwrite"
        )

    def _move_in(self, change: TableChange, backup_dir: str) -> None:
        """Move a draft into its target table, skipping anything an earlier attempt already moved."""
        folder, (draft, table, mode) = self._folder, change
        if mode == EXCHANGE:
            for file in folder.entries(draft):
                files.replace_file(
                    self.spark,
                    self.path(f"{draft}/{file}"),
                    self.path(f"{table}/{LIVE_FILE}"),
                )
            return
        if mode != REWRITE:
            self.set_builder(table, None)
        by_partition = (
            mode != REPLACE and get_layout(table).partition_by and folder.has(table)
        )
        subpaths = (
            [f"/{entry}" for entry in folder.entries(draft)]
            if by_partition
            else [""] * folder.has(draft)
        )
        for subpath in subpaths:
            target_exists = folder.has(table + subpath)
            if target_exists and mode == APPEND:
                for file in folder.entries(draft + subpath):
                    folder.move(f"{draft}{subpath}/{file}", f"{table}{subpath}/{file}")
                continue
            if target_exists:
                folder.move(table + subpath, f"{backup_dir}/{table}{subpath}")
            folder.move(draft + subpath, table + subpath)
