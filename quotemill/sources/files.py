"""Lightweight metadata operations on any Hadoop-compatible file system."""

import json
import re
import uuid
from contextlib import closing, suppress
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def validate_folder_name(name: str) -> str:
    """Return ``name`` if it is a single, non-hidden folder name. Prevents path traversal."""
    if not re.fullmatch(r"[^\W_][-.\w]*", name):
        raise ValueError(
            f"{name!r} must be letters and digits, with - . or _ after the first"
        )
    return name


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a folder. The path must exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def absolute_uri(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, defaulting to Spark's scheme and authority."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def get_disk_usage(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return the recursive file count and total size in bytes of ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def list_partition_values(spark: SparkSession, path: str, column: str) -> list[str]:
    """List the values of a table's first partition column as they appear in its folder names."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return [name.partition("=")[2] for name in names if name.startswith(f"{column}=")]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.mkdirs(hadoop_path):
        raise OSError(f"cannot create {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder, failing if ``target`` already exists."""
    fs, source_path = _resolve_hadoop_path(spark, source)
    _, target_path = _resolve_hadoop_path(spark, target)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot move {source} to {target}")


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a folder if it exists. Intended for folders created by this run."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.delete(hadoop_path, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file without running a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file without running a Spark job."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_if_absent(spark: SparkSession, path: str, text: str) -> str:
    """Atomically write ``text`` if ``path`` does not exist, and return the file's contents."""
    if exists(spark, path):
        return read_text(spark, path)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    write_text(spark, temp_path, text)
    move(spark, temp_path, path)
    return text


class AtomicPointer:
    """A small JSON value stored in a folder, with atomic, crash-safe updates.

    Writes alternate between two files. Reads use the latest version that was fully written.
    """

    def __init__(self, spark: SparkSession, folder: str, initial: Any):
        self._spark = spark
        self._paths = [f"{folder}/_current-{slot}.json" for slot in (0, 1)]
        self._initial = initial

    def get(self) -> Any:
        """Return the last committed value, or the initial value if there is none."""
        return self._latest()["value"]

    def set(self, value: Any) -> None:
        """Replace the value."""
        next_version = self._latest()["number"] + 1
        text = json.dumps({"number": next_version, "value": value})
        write_text(self._spark, self._paths[next_version % 2], text)

    def _latest(self) -> dict[str, Any]:
        versions = [{"number": 0, "value": self._initial}]
        for path in self._paths:
            if exists(self._spark, path):
                with suppress(json.JSONDecodeError):
                    versions.append(json.loads(read_text(self._spark, path)))
        return max(versions, key=lambda version: version["number"])
