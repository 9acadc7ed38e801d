"""Atomic publishing of versioned output.

Overwriting a folder deletes the old data before the new data exists, and renaming is a slow copy on object stores.
Each target therefore holds numbered version folders. A version is committed by writing an empty marker file last,
and readers use the latest committed version. Readers of older versions are unaffected; `list_superseded_folders`
lists the versions that a retention policy may delete.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rarelens import filesystem
from rarelens.execution import materialize_parquet

OVERWRITE_LABEL = "full"
APPEND_LABEL = "added"

_COMMIT_MARKER = "_COMMITTED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{10})-(\w+)-\w+")

# Versions committed by `overwrite_table` in this run, keyed by target. These are the only ones it may delete.
_owned_folders_by_target: dict[str, list[filesystem.ManagedFolder]] = defaultdict(list)


class Version(NamedTuple):
    """A committed version: its folder path and a label for its write mode, such as overwrite or append."""

    path: str
    label: str


def next_version_number(spark: SparkSession, target: str) -> int:
    """Return the next version number for ``target``."""
    return (
        max((int(match[1]) for match in _match_version_names(spark, target)), default=0)
        + 1
    )


@contextmanager
def new_version(
    spark: SparkSession,
    target: str,
    label: str = OVERWRITE_LABEL,
    number: int | None = None,
) -> Iterator[filesystem.ManagedFolder]:
    """Yield a new version folder, committing it if the block succeeds and deleting it on failure.

    Assumes one writer per target. Increment ``number`` from `next_version_number` to avoid a listing per version.
    """
    number = number or next_version_number(spark, target)
    folder = filesystem.ManagedFolder(spark, target, f"v{number:010d}-{label}")
    try:
        yield folder
        filesystem.write_text(spark, f"{folder.path}/{_COMMIT_MARKER}", "")
    except BaseException:
        folder.remove()
        raise


def iter_versions_newest_first(spark: SparkSession, target: str) -> Iterator[Version]:
    """Yield the committed versions of ``target``, newest first."""
    for match in reversed(_match_version_names(spark, target)):
        if filesystem.exists(spark, f"{target}/{match[0]}/{_COMMIT_MARKER}"):
            yield Version(f"{target}/{match[0]}", match[2])


def list_active_versions(spark: SparkSession, target: str) -> list[Version]:
    """List the versions in the current snapshot, newest first, back to and including the latest overwrite."""
    active_versions = []
    for version in iter_versions_newest_first(spark, target):
        active_versions.append(version)
        if version.label == OVERWRITE_LABEL:
            break
    return active_versions


def list_superseded_folders(spark: SparkSession, target: str) -> list[str]:
    """List the folders that new readers do not use: overwritten versions and orphans from killed runs.

    Folders newer than the latest committed version are excluded because their writes may still be in progress.
    """
    active_paths = [version.path for version in list_active_versions(spark, target)]
    folders = (
        f"{target}/{match[0]}"
        for match in reversed(_match_version_names(spark, target))
    )
    return [
        folder
        for folder in folders
        if active_paths and folder < active_paths[0] and folder not in active_paths
    ]


def current_version(spark: SparkSession, target: str) -> str:
    """Return the path of the latest committed version."""
    latest_version = next(iter_versions_newest_first(spark, target), None)
    if latest_version is None:
        raise FileNotFoundError(f"Nothing has been published at {target}")
    return latest_version.path


def overwrite_table(
    df: DataFrame, target: str, discard_replaced: bool = False
) -> DataFrame:
    """Overwrite the table at ``target`` and return the stored data. A failed write raises and changes nothing.

    With ``discard_replaced``, tables that this run previously wrote there are deleted after the commit, even if they
    are still being read. Output from other runs is never deleted; use `list_superseded_folders` to find it.
    """
    with new_version(df.sparkSession, target) as folder:
        stored_df = materialize_parquet(df, f"{folder.path}/rows")
    while discard_replaced and _owned_folders_by_target[target]:
        _owned_folders_by_target[target].pop().remove()
    _owned_folders_by_target[target].append(folder)
    return stored_df


def write_partitions(
    df: DataFrame, folder: str, column: str, partition_values: Sequence[str]
) -> None:
    """Write a new version's tables in one pass as ``<column>=<value>`` partitions. Empty partitions have no files."""
    df.write.partitionBy(column).parquet(folder, mode="append")
    for value in partition_values:
        filesystem.make_folder(df.sparkSession, f"{folder}/{column}={value}")


def read_published(spark: SparkSession, target: str, name: str = "rows") -> DataFrame:
    """Read a Parquet table from the current version. Defaults to the table written by `overwrite_table`."""
    return spark.read.parquet(f"{current_version(spark, target)}/{name}")


def _match_version_names(spark: SparkSession, target: str) -> list[re.Match]:
    return [
        match
        for match in map(
            _VERSION_NAME_PATTERN.fullmatch, filesystem.list_names(spark, target)
        )
        if match
    ]
