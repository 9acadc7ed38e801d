"""Lightweight metadata operations on any file system Spark supports (HDFS, object stores, local disks)."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """Metadata for a file or folder, identified by its fully qualified path."""

    path: str
    length: int
    is_folder: bool


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_source(spark: SparkSession, pattern: str) -> None:
    """Raise ``FileNotFoundError`` unless the path or glob matches at least one file or folder."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    if not fs.globStatus(hadoop_path):
        raise FileNotFoundError(f"No source found at {pattern}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def get_entry(spark: SparkSession, path: str) -> FileEntry:
    """Return the metadata of an existing file or folder."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return _entry_from_status(fs.getFileStatus(hadoop_path))


def list_entries(spark: SparkSession, folder: str) -> Iterator[FileEntry]:
    """Yield a folder's direct children without loading the full listing into memory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    statuses = fs.listStatusIterator(hadoop_path)
    while statuses.hasNext():
        yield _entry_from_status(statuses.next())


def _entry_from_status(status: JavaObject) -> FileEntry:
    return FileEntry(status.getPath().toString(), status.getLen(), status.isDirectory())


def expand_glob(spark: SparkSession, glob: str) -> list[str]:
    """Expand brace alternatives that span folders, so each result can be matched one path segment at a time."""
    return list(getattr(spark._jvm, "org.apache.hadoop.fs.GlobExpander").expand(glob))


def glob_to_regex(spark: SparkSession, glob: str) -> str:
    """Convert one path segment of a glob to an anchored regular expression."""
    return rf"(?s)\A(?:{getattr(spark._jvm, 'org.apache.hadoop.fs.GlobPattern').compile(glob).pattern()})\z"


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create a folder and any missing parents."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 file, creating any missing parent folders. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named folder created by this run. The library never deletes anything else."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex[:12]}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._location, True)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        self._system.deleteOnExit(self._location)
