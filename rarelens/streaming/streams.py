"""Helpers for reading file streams and starting resumable streaming queries."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from rarelens.filesystem import ManagedFolder, require_source
from rarelens.sources.tables import SCHEMAS
from rarelens.sources.versions import new_version

# Deduplication state outgrows the heap, so use the RocksDB state store unless the session overrides it.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Number of its own output versions that a running query retains for in-flight readers.
KEPT_VERSIONS = 20


@dataclass(frozen=True)
class TriggerConfig:
    """Micro-batch trigger settings. With an ``interval`` such as "1 minute", the query runs until stopped."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = TriggerConfig()


def create_inbox_reader(
    spark: SparkSession, inbox: str, pace: TriggerConfig
) -> DataStreamReader:
    """Create a stream reader with recursive file lookup. Raises ``FileNotFoundError`` if ``inbox`` is missing."""
    require_source(spark, inbox)
    rate_limit_options = (
        {"maxFilesPerTrigger": pace.files_per_batch} if pace.files_per_batch else {}
    )
    return spark.readStream.options(recursiveFileLookup=True, **rate_limit_options)


def read_table_stream(
    spark: SparkSession, inbox: str, name: str, pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Stream Parquet files from ``inbox`` using the declared schema of the named table."""
    return create_inbox_reader(spark, inbox, pace).schema(SCHEMAS[name]).parquet(inbox)


def start(
    spark: SparkSession, writer: DataStreamWriter, target: str, pace: TriggerConfig
) -> StreamingQuery:
    """Start or resume a query from the checkpoint under ``target``, leaving the session configuration unchanged."""
    trigger_options = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    missing_conf = {
        key: value
        for key, value in STATE_STORE_DEFAULTS.items()
        if spark.conf.get(key, None) is None
    }
    for key, value in missing_conf.items():
        spark.conf.set(key, value)
    try:
        return writer.trigger(**trigger_options).start(
            checkpointLocation=f"{target}/checkpoint"
        )
    finally:
        for key in missing_conf:
            spark.conf.unset(key)


def publish_streaming_aggregate(
    agg_df: DataFrame,
    transform_fn: Callable[[DataFrame], DataFrame],
    target: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    """After each batch, apply ``transform_fn`` to a small streaming aggregate and publish it to ``target``.

    Each version is a full snapshot, so late rows update the day they belong to and batch replay is idempotent.
    """
    published_versions: deque[ManagedFolder] = deque()

    def publish_batch(batch_df: DataFrame, _: int) -> None:
        with new_version(batch_df.sparkSession, target) as version_dir:
            transform_fn(batch_df).write.parquet(f"{version_dir.path}/rows")
        published_versions.append(version_dir)
        if len(published_versions) > KEPT_VERSIONS:
            published_versions.popleft().remove()

    return start(
        agg_df.sparkSession,
        agg_df.writeStream.outputMode("complete").foreachBatch(publish_batch),
        target,
        pace,
    )
