"""Helpers for materializing intermediate results, creating and collecting small DataFrames, and running concurrent jobs."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache, partial, reduce, wraps
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rarelens.filesystem import ManagedFolder

MAX_SUMMARY_ROWS = 200_000
CONCURRENT_JOBS = 8

_scratch_folders: ContextVar[list[ManagedFolder]] = ContextVar("scratch")

Item = TypeVar("Item")
Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return _create_temp_folder()


@cache
def _create_temp_folder() -> str:
    return "file:" + tempfile.mkdtemp(prefix="rarelens-")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def resolve_output_folder(spark: SparkSession, chosen: str | None, job: str) -> str:
    """Return ``chosen`` if set; otherwise create an output folder for the job under the shared folder."""
    return (
        chosen
        or ManagedFolder(spark, f"{shared_folder(spark)}/rarelens/output", job).path
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame so that multiple passes can reuse it.

    Writing it as Parquet to the shared folder protects against executor loss, truncates the lineage and allows
    column pruning in each pass. The table is deleted when the enclosing `scratch_scope` or the application exits.
    """
    return materialize_parquet(rows, f"{create_scratch_folder(rows.sparkSession)}/rows")


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = ManagedFolder(spark, f"{shared_folder(spark)}/rarelens/scratch", "table")
    scope_folders = _scratch_folders.get(None)
    if scope_folders is None:
        folder.remove_on_exit()
    else:
        scope_folders.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the tables created by `materialize` within a block or decorated function when it exits.

    Results must be written out or collected before then, so that they no longer depend on those tables.
    """
    folders: list[ManagedFolder] = []
    token = _scratch_folders.set(folders)
    try:
        yield
    finally:
        _scratch_folders.reset(token)
        for folder in folders:
            folder.remove()


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to materialize its result and delete its scratch tables. Intended for comparatively small results."""

    @wraps(job)
    def wrapper(*args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, job(*args, **kwargs))

    return wrapper


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value within a block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def materialize_parquet(rows: DataFrame, path: str) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_summary(summary_df: DataFrame) -> list[Row]:
    """Collect summary statistics to the driver, raising ``ValueError`` if they exceed ``MAX_SUMMARY_ROWS`` rows."""
    rows = summary_df.limit(MAX_SUMMARY_ROWS + 1).collect()
    if len(rows) > MAX_SUMMARY_ROWS:
        raise ValueError(
            f"The summary has more than {MAX_SUMMARY_ROWS} rows; group by fewer or coarser columns"
        )
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run independent Spark jobs concurrently, so that one job's short stages don't leave the cluster idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a job for each item with `run_concurrently`."""
    return run_concurrently(spark, *(partial(job, item) for item in items))
