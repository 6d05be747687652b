"""Metadata helpers for any file system accessible through the session's Hadoop configuration."""

import itertools
import re
from collections.abc import Iterator
from datetime import datetime, timezone

from pyspark.sql import SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as an absolute path with its scheme and authority."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` that match a glob, or ``[]`` if it does not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        status.getPath().getName() for status in fs.listStatus(hadoop_path, glob_filter)
    )


def find_hidden_files(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Yield glob-matching files under ``folder`` with a path segment starting with ``_`` or ``.``.

    Each level is listed inside the JVM, and only hidden entries are returned to Python.
    """
    fs, _ = _resolve_filesystem(spark, folder)
    hadoop = spark._jvm.org.apache.hadoop.fs
    glob_filter = hadoop.GlobFilter(pattern)
    escaped_root = re.sub(r"[][{}*?\\]", r"\\\g<0>", folder)

    def list_entries(depth: int, name_pattern: str):
        return (
            fs.globStatus(hadoop.Path(f"{escaped_root}{'/*' * depth}/{name_pattern}"))
            or ()
        )

    for depth in itertools.takewhile(
        lambda depth: len(list_entries(depth, "*")), itertools.count()
    ):
        for hidden_entry in list_entries(depth, "{_,.}*"):
            files = fs.listFiles(hidden_entry.getPath(), True)
            while files.hasNext():
                if glob_filter.accept(path := files.next().getPath()):
                    yield path.toString()


def get_modification_time(spark: SparkSession, path: str) -> datetime:
    """Return a file's modification time in UTC."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    epoch_seconds = fs.getFileStatus(hadoop_path).getModificationTime() / 1000
    return datetime.fromtimestamp(epoch_seconds, timezone.utc)


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a file or folder to ``new_path``, which must not already exist."""
    (fs, source), (_, target) = _resolve_filesystem(spark, path), _resolve_filesystem(
        spark, new_path
    )
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"Cannot move {path} to {new_path}")


def write_text_file(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small text file, by default an empty marker."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """Read a file written by :func:`write_text_file`, or return an empty string if missing."""
    fs, hadoop_path = _resolve_filesystem(spark, path)
    if not fs.exists(hadoop_path):
        return ""
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _resolve_filesystem(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
