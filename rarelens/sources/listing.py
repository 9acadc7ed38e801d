"""Distributed listing of a source's files into a DataFrame.

Spark's built-in listing skips hidden files, so it cannot detect files that a reader missed. This module runs one
Spark job per directory level, listing folders on the executors with Arrow file systems. Stores that only Hadoop
supports fall back to Hadoop listing on the driver, in batches of bounded size.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rarelens import filesystem
from rarelens.execution import (
    create_local_dataframe,
    materialize,
    get_shuffle_partitions,
    union_all,
)

LISTING_BATCH_SIZE = 100_000

_ENTRY_SCHEMA = pa.schema(
    {"path": pa.string(), "length": pa.int64(), "is_folder": pa.bool_()}
)


def list_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``path`` and ``length`` of every source file, including hidden files, without opening them."""
    filesystem.require_source(spark, source)
    level_dfs = (
        level_df
        for glob in filesystem.expand_glob(spark, source)
        for level_df in _walk(spark, glob)
    )
    return union_all(level_dfs).where("not is_folder").drop("is_folder")


def split_glob(glob: str) -> tuple[str, str]:
    """Split a glob into its wildcard-free base folder and the remaining pattern, which is empty for a plain path."""
    wildcard = re.search(r"[^/]*[*?\[{\\]", glob)
    return (
        (glob[: wildcard.start()] or ".", glob[wildcard.start() :])
        if wildcard
        else (glob, "")
    )


def _walk(spark: SparkSession, glob: str) -> Iterator[DataFrame]:
    """Yield the entries matching a path or glob, then their descendants breadth-first, one DataFrame per level."""
    base_path, pattern = split_glob(glob)
    roots = (
        [filesystem.get_entry(spark, base_path)]
        if filesystem.exists(spark, base_path)
        else []
    )
    list_children = (
        _list_children_with_arrow
        if all(_arrow_reaches(root.path) for root in roots)
        else _list_children_with_hadoop
    )

    level_df = create_local_dataframe(spark, roots, from_arrow_schema(_ENTRY_SCHEMA))
    for segment in filter(None, pattern.split("/")):
        matches_segment = F.substring_index("path", "/", -1).rlike(
            filesystem.glob_to_regex(spark, segment)
        )
        level_df = list_children(level_df.where("is_folder")).where(matches_segment)
    yield level_df
    while not (folders := level_df.where("is_folder")).isEmpty():
        yield (level_df := list_children(folders))


def _resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def _arrow_reaches(path: str) -> bool:
    try:
        arrow_fs, fs_path = _resolve_arrow_path(path)
        return arrow_fs.get_file_info(fs_path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def _list_children_with_arrow(folders: DataFrame) -> DataFrame:
    def iter_entries(folder: str) -> Iterator[dict]:
        arrow_fs, fs_path = _resolve_arrow_path(folder)
        for info in arrow_fs.get_file_info(
            fs.FileSelector(fs_path, allow_not_found=True)
        ):
            if info.type != fs.FileType.NotFound:
                is_folder = info.type == fs.FileType.Directory
                yield {
                    "path": f"{folder.rstrip('/')}/{info.base_name}",
                    "length": info.size,
                    "is_folder": is_folder,
                }

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry
            for batch in batches
            for folder in batch["path"].to_pylist()
            for entry in iter_entries(folder)
        )
        return (
            pa.RecordBatch.from_pylist(list(chunk), _ENTRY_SCHEMA)
            for chunk in batched(entries, LISTING_BATCH_SIZE)
        )

    repartitioned_df = folders.repartition(
        min(folders.count() or 1, get_shuffle_partitions(folders.sparkSession))
    )
    return materialize(repartitioned_df.mapInArrow(list_folders, folders.schema))


def _list_children_with_hadoop(folders: DataFrame) -> DataFrame:
    spark = folders.sparkSession
    entries = (
        entry
        for folder in folders.toLocalIterator()
        for entry in filesystem.list_entries(spark, folder.path)
    )
    dfs = [
        materialize(create_local_dataframe(spark, chunk, folders.schema))
        for chunk in batched(entries, LISTING_BATCH_SIZE)
    ]
    return union_all([folders.limit(0), *dfs])
