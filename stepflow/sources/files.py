"""Helpers for small files on any file system supported by Spark's Hadoop client."""

import json
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the path qualified with its scheme and authority, as Spark's readers report it."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def count_files_and_bytes(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the number of files at or under ``path`` and their total size in bytes."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_visible_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names visible to Spark's readers, or ``[]`` if the folder is missing."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    statuses = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    names = (status.getPath().getName() for status in statuses)
    return sorted(name for name in names if not name.startswith(("_", ".")))


def list_hidden_entries(spark: SparkSession, folder: str) -> dict[str, int]:
    """Map each relative path under ``folder`` that Spark's readers ignore to its size in bytes."""
    root = qualify_path(spark, folder).rstrip("/")
    sizes_by_path, parent_glob = {}, root

    def glob(pattern: str) -> Any:
        fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
        return fs.globStatus(hadoop_path) or []

    while glob(parent_glob):
        for entry in (status.getPath() for status in glob(f"{parent_glob}/[_.]*")):
            # Spark treats a name containing "=" as a partition, even with a leading underscore.
            if entry.getName().startswith(".") or "=" not in entry.getName():
                sizes_by_path[entry.toString()[len(root) + 1 :]] = (
                    count_files_and_bytes(spark, entry.toString())[1]
                )
        parent_glob += "/[^_.]*"
    return sizes_by_path


def unique_path(parent: str, label: str) -> str:
    """Generate a unique path under ``parent``."""
    return f"{parent.rstrip('/')}/{label}-{uuid4().hex}"


def make_session_folder(spark: SparkSession, parent: str, label: str) -> str:
    """Create a uniquely named folder that is deleted when the application exits."""
    path = unique_path(parent, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return path


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Create a uniquely named folder that is deleted when the context exits."""
    path = unique_path(parent, label)
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def put_in_place(spark: SparkSession, staged: str, path: str) -> None:
    """Rename a staged file to overwrite ``path``, atomically if the file system supports it."""
    (_, source), (fs, target) = _resolve_hadoop_path(
        spark, staged
    ), _resolve_hadoop_path(spark, path)
    fs.mkdirs(target.getParent())
    hadoop = spark._jvm.org.apache.hadoop.fs
    rename_options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    rename_options[0] = hadoop.Options.Rename.OVERWRITE
    file_context = hadoop.FileContext.getFileContext(fs.getUri(), fs.getConf())
    file_context.rename(
        fs.makeQualified(source), fs.makeQualified(target), rename_options
    )


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write bytes to a small file, overwriting it if it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a JSON document to a file, overwriting it if it exists."""
    write_bytes(
        spark, path, json.dumps(document, ensure_ascii=False, indent=1).encode()
    )


def read_json(spark: SparkSession, path: str) -> Any:
    """Read a JSON document from a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    finally:
        stream.close()


def create_json_atomically(spark: SparkSession, path: str, document: Any) -> None:
    """Create a JSON file atomically, raising ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.pending")
    write_json(spark, temp_path.toString(), document)
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(path)
