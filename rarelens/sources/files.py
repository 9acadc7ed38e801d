"""List and read input files on any file system that Spark supports.

A source is a file, a directory (searched recursively) or a glob. Spark's readers silently skip empty files and any
file or directory whose name starts with ``_`` or ``.``. To prevent silent data loss, each source is also listed in
full, and every unread file is reported with a reason. Only Hadoop's marker files, ``_SUCCESS`` and ``.<name>.crc``,
are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F

from rarelens.filesystem import require_source
from rarelens.sources.listing import list_files

EMPTY_FILE = "empty file"
HIDDEN_NAME = "hidden name: rename the file or its folder"
TOO_LARGE = "file too large to be read whole"

# Optional column holding the reason a file has no ``content``.
UNREAD = "unread"

_MARKER_FILE_PATTERN = r"/(_SUCCESS|\.[^/]+\.crc)\z"
_HIDDEN_PATH_PATTERN = r"/(_[^/=]*|\.[^/]*|[^/]*\._COPYING_)(/|\z)"


def create_source_reader(spark: SparkSession, source: str) -> DataFrameReader:
    """Create a recursive file reader. Raises ``FileNotFoundError`` if the source does not exist."""
    require_source(spark, source)
    return spark.read.option("recursiveFileLookup", True)


def decode_file_uri(uri_column: str = "_metadata.file_path") -> Column:
    """Decode a percent-encoded file URI into a ``path`` column."""
    return F.expr(
        f"if(contains({uri_column}, '%'), url_decode(replace({uri_column}, '+', '%2B')), {uri_column}) as path"
    )


def list_source_files(spark: SparkSession, source: str) -> DataFrame:
    """List the ``path`` and ``length`` of all non-marker source files. Call before reading so no file is missed."""
    return list_files(spark, source).filter(~F.col("path").rlike(_MARKER_FILE_PATTERN))


def find_unread_files(
    listing_df: DataFrame, read_paths_df: DataFrame, max_bytes: int | None = None
) -> DataFrame:
    """Return the listed files whose ``path`` was not read, with the reason from `with_unread_reason`."""
    return with_unread_reason(
        listing_df.join(read_paths_df, "path", "left_anti"), max_bytes
    )


def with_unread_reason(unread_df: DataFrame, max_bytes: int | None = None) -> DataFrame:
    """Return the ``path`` and ``unread`` reason for each listed file that a reader skipped."""
    length = F.col("length")
    reason = (
        F.when(length == 0, EMPTY_FILE)
        .when(length > max_bytes, TOO_LARGE)
        .otherwise(HIDDEN_NAME)
    )
    return unread_df.select("path", reason.alias(UNREAD))


def is_read_by_spark(source_dir: str) -> Column:
    """Return whether Spark would read a listed file. ``source_dir`` must match the path prefix in the listing."""
    return (F.col("length") > 0) & ~F.substr("path", F.lit(len(source_dir) + 1)).rlike(
        _HIDDEN_PATH_PATTERN
    )


def read_files(spark: SparkSession, source: str) -> DataFrame:
    """Return the ``path`` of every source file, with its ``content`` or its ``unread`` reason.

    File size is limited to ``spark.sql.sources.binaryFile.maxLength`` bytes, which is 2 GB unless configured lower.
    """
    listing_df = list_source_files(spark, source)
    max_bytes = int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    files_df = (
        create_source_reader(spark, source)
        .format("binaryFile")
        .load(source)
        .filter(F.col("length") <= max_bytes)
    )
    unread_df = find_unread_files(
        listing_df, files_df.select(decode_file_uri()), max_bytes
    )
    return files_df.select(decode_file_uri(), "content").unionByName(
        unread_df, allowMissingColumns=True
    )


def get_file_key_columns(files_df: DataFrame) -> list[str]:
    """Return the key columns of a DataFrame with one row per file."""
    return files_df.drop("content", UNREAD).columns


def unread_reason(files_df: DataFrame) -> Column:
    """Return the ``unread`` reason column, or a null column if it is absent, as in a delivery log."""
    return (
        F.col(UNREAD)
        if UNREAD in files_df.columns
        else F.lit(None).cast("string").alias(UNREAD)
    )
