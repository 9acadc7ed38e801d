"""Landing zone storage: typed rows, quarantined records and a file manifest, committed together atomically."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarelens import filesystem
from rarelens.execution import union_all
from rarelens.operators.joins import join_lookup
from rarelens.schema import DEFAULT_CONTRACT, Contract
from rarelens.sources.csv_files import parse_lines
from rarelens.sources.versions import (
    OVERWRITE_LABEL,
    Version,
    list_active_versions,
    new_version,
    write_partitions,
)

_PARTS = ("rows", "rejects", "files")
_SCHEMA_FILE = "_schema.json"

# Label for a version that includes tombstones for the earlier files it replaces.
_AMENDMENT_LABEL = "amends"


@dataclass(frozen=True)
class LandingSnapshot:
    """A point-in-time view of a landing zone, excluding files replaced by a later version."""

    spark: SparkSession
    versions: Sequence[str]
    schema: StructType
    amendments: Sequence[str] = ()

    @property
    def rows(self) -> DataFrame:
        """The well-formed records, with the file key columns followed by the schema contract's columns."""
        return self.read_part("rows").drop("line", "reason")

    @property
    def manifest(self) -> DataFrame:
        """One row per processed file, with a ``reason`` if it was rejected.

        Retried deliveries are deduplicated, keeping the accepted attempt if any, otherwise the latest rejection.
        """
        version = F.regexp_extract(
            "_metadata.file_path", r"([^/]+)/part=files/[^/]+$", 1
        )
        files_df = self.read_part("files", version.alias("version"))
        if len(self.versions) > 1:
            priority = F.struct(F.col("reason").isNull(), "version")
            attempt_rank = F.rank().over(
                Window.partitionBy(*self._file_columns).orderBy(priority.desc())
            )
            files_df = files_df.withColumn("standing", attempt_rank).filter(
                "standing = 1"
            )
        return files_df.select(*self._file_columns, "reason")

    @property
    def deliveries(self) -> DataFrame:
        """The `manifest`, excluding archive members."""
        return (
            self.manifest.filter("member is null").drop("member")
            if "member" in self.schema.names
            else self.manifest
        )

    @property
    def quarantine(self) -> DataFrame:
        """Every rejected ``line`` with its ``reason``. A null line means the whole file was rejected."""
        rejected_df = self.read_part("rejects").select(
            *self._file_columns, "reason", "line"
        )
        return rejected_df.unionByName(
            self.manifest.filter("reason is not null"), allowMissingColumns=True
        )

    def totals(self, *group_columns: str) -> DataFrame:
        """Aggregate the landed rows into ``n_rows``, ``n_frauds`` and ``total_amount`` per group."""
        return self.rows.groupBy(*group_columns).agg(
            F.expr("count(*) as n_rows"),
            F.expr("count_if(class = 1) as n_frauds"),
            F.expr("sum(coalesce(amount, 0)) as total_amount"),
        )

    def read_part(self, part: str, *extra_columns: Column) -> DataFrame:
        """Read the rows, rejects or files partition across versions, with all stored columns plus ``extra_columns``."""
        paths = (f"{version}/part={part}" for version in self.versions)
        df = (
            self.spark.read.schema(self.schema)
            .parquet(*paths)
            .select("*", *extra_columns)
        )
        if not self.amendments:
            return df
        replaced_df = self.spark.read.parquet(
            *(f"{version}/replaced" for version in self.amendments)
        )
        return join_lookup(
            df,
            replaced_df,
            replaced_df.columns,
            "left_anti",
            n_lookup=replaced_df.count(),
        )[df.columns]

    @property
    def _file_columns(self) -> list[str]:
        return self.schema.names[: self.schema.names.index("id")]


def find_landing(spark: SparkSession, target: str) -> LandingSnapshot | None:
    """Open the landing zone at ``target``, or return None if it has no committed versions."""
    versions = list_active_versions(spark, target)
    return open_landing_versions(spark, versions) if versions else None


def open_landing_versions(
    spark: SparkSession, versions: Sequence[Version]
) -> LandingSnapshot:
    """Open a snapshot of the given landing zone versions, which must be ordered newest first."""
    schema = StructType.fromJson(
        json.loads(filesystem.read_text(spark, f"{versions[0].path}/{_SCHEMA_FILE}"))
    )
    amendments = [
        version.path for version in versions if version.label == _AMENDMENT_LABEL
    ]
    return LandingSnapshot(
        spark, [version.path for version in versions], schema, amendments
    )


def open_landing(spark: SparkSession, target: str) -> LandingSnapshot:
    """Open the landing zone at ``target``. Raises ``FileNotFoundError`` if it has no committed versions."""
    landing = find_landing(spark, target)
    if landing is None:
        raise FileNotFoundError(f"Nothing has been landed at {target}")
    return landing


def land_lines(
    lines_df: DataFrame,
    target: str,
    contract: Contract = DEFAULT_CONTRACT,
    label: str = OVERWRITE_LABEL,
    number: int | None = None,
) -> Version:
    """Parse the lines and commit them as one version in a single pass. Each line is landed or rejected, never both.

    The default label overwrites the target; any other label appends to it. ``number`` is passed to `new_version`.
    """
    with new_version(lines_df.sparkSession, target, label, number) as folder:
        _write_landing_parts(_parse_and_route_lines(lines_df, contract), folder.path)
    return Version(folder.path, label)


def replace_files(
    lines_df: DataFrame,
    replaced_df: DataFrame,
    target: str,
    contract: Contract = DEFAULT_CONTRACT,
) -> None:
    """Append the lines and soft-delete the files whose keys are in ``replaced_df``, in a single commit."""
    with new_version(lines_df.sparkSession, target, _AMENDMENT_LABEL) as folder:
        _write_landing_parts(_parse_and_route_lines(lines_df, contract), folder.path)
        replaced_df.write.parquet(f"{folder.path}/replaced")


def compact_landing(spark: SparkSession, target: str) -> LandingSnapshot:
    """Compact a landing zone into one version, dropping replaced files. Not safe with concurrent writers."""
    landing = open_landing(spark, target)
    part_dfs = (
        landing.read_part("rows"),
        landing.read_part("rejects"),
        landing.manifest,
    )
    combined_df = union_all(
        df.withColumn("part", F.lit(part))
        for part, df in zip(_PARTS, part_dfs, strict=True)
    )
    with new_version(spark, target) as folder:
        _write_landing_parts(combined_df, folder.path)
    return open_landing(spark, target)


def _parse_and_route_lines(lines_df: DataFrame, contract: Contract) -> DataFrame:
    routing_columns = {
        "part": F.expr(
            "case when line is null then 'files' when reason is null then 'rows' else 'rejects' end"
        ),
        "line": F.expr("if(reason is null, null, line)"),
    }
    return parse_lines(lines_df, contract).withColumns(routing_columns)


def _write_landing_parts(df: DataFrame, folder: str) -> None:
    write_partitions(df, folder, "part", _PARTS)
    filesystem.write_text(
        df.sparkSession, f"{folder}/{_SCHEMA_FILE}", df.drop("part").schema.json()
    )
