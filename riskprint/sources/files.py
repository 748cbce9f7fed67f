"""Small-file I/O and directory operations on any Hadoop-compatible file system."""

from __future__ import annotations

import json
import posixpath
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

join = posixpath.join

# Py4J encodes bytes as text when passing them to the JVM, so large files are transferred in chunks.
_CHUNK_BYTES = 1 << 20


class DiskUsage(NamedTuple):
    """File count and total size in bytes under a path."""

    files: int
    size: int


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted names directly under ``directory``, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def get_disk_usage(spark: SparkSession, path: str) -> DiskUsage:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return DiskUsage(0, 0)
    summary = fs.getContentSummary(hadoop_path)
    return DiskUsage(summary.getFileCount(), summary.getLength())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return b"".join(iter(lambda: stream.readNBytes(_CHUNK_BYTES), b""))
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a single file, creating parent directories as needed."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.getUri().getScheme() == "file":
        # Skip the .crc sidecar file, which would make reads fail after a manual edit.
        fs = fs.getRawFileSystem()
    stream = fs.create(hadoop_path)
    try:
        for start in range(0, len(content), _CHUNK_BYTES):
            stream.write(content[start : start + _CHUNK_BYTES])
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any:
    """Parse a JSON file, returning ``None`` if it is missing or invalid (e.g. truncated by an interrupted write)."""
    try:
        return json.loads(read_bytes(spark, path))
    except (FileNotFoundError, json.JSONDecodeError):
        return None


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    write_bytes(spark, path, json.dumps(value, indent=2).encode())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory, creating parent directories as needed. ``target`` must not exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, source
    ), _get_fs_and_path(spark, target)
    is_target_ready = not fs.exists(target_path) and fs.mkdirs(target_path.getParent())
    if not (is_target_ready and fs.rename(source_path, target_path)):
        raise OSError(f"could not move {source} to {target}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete ``path``. Use only on paths that the caller created in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)
