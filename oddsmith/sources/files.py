"""Helpers for listing, moving, reading and writing files through Spark's Hadoop file system."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory. The path must exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def is_missing_or_empty(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is missing or an empty directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return (
        not file_system.exists(hadoop_path)
        or len(file_system.listStatus(hadoop_path)) == 0
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.createNewFile(hadoop_path)


def list_data_files(spark: SparkSession, *paths: str) -> DataFrame:
    """Recursively list each data file's ``path``, ``length`` and ``modificationTime`` without reading its content."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(list(paths))
        .drop("content")
    )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 text file."""
    file_system, hadoop_path = _resolve_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 text file atomically, so readers never see a partial write."""
    file_system, temp_path = _resolve_path(spark, f"{path}.draft")
    stream = file_system.create(temp_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    replace_file(spark, f"{path}.draft", path)


def replace_file(spark: SparkSession, source: str, path: str) -> None:
    """Atomically rename ``source`` to ``path``, overwriting any existing file."""
    hadoop = spark._jvm.org.apache.hadoop.fs
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path.getParent())
    options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(
        file_system.getUri(), file_system.getConf()
    )
    file_context.rename(hadoop.Path(source), hadoop_path, options)


class Folder:
    """A directory handle for repeated list and move operations on paths relative to its root."""

    def __init__(self, spark: SparkSession, root: str):
        self._file_system, self._root = _resolve_path(spark, root)
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._file_system.exists(self._path_type(self._root, name))

    def entries(self, name: str) -> list[str]:
        """List a directory's immediate children, skipping hidden and metadata entries. Empty if it does not exist."""
        statuses = (
            self._file_system.listStatus(self._path_type(self._root, name))
            if self.has(name)
            else ()
        )
        return [
            entry
            for status in statuses
            if not (entry := status.getPath().getName()).startswith(("_", "."))
        ]

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory. The destination must not already exist."""
        source = self._path_type(self._root, name)
        target = self._path_type(self._root, new_name)
        self._file_system.mkdirs(target.getParent())
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise OSError(f"Cannot move {source} to {target}.")
