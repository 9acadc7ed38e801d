"""Incremental, exactly-once ingestion of CSV files."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rarelens import filesystem
from rarelens.execution import scratch_scope
from rarelens.schema import DEFAULT_CONTRACT, Contract
from rarelens.sources.csv_files import (
    validate_text_lines,
    reject_unread_files,
    text_source_columns,
)
from rarelens.sources.files import (
    is_read_by_spark,
    list_source_files,
    with_unread_reason,
)
from rarelens.sources.landing import land_lines, open_landing_versions
from rarelens.sources.listing import split_glob
from rarelens.sources.versions import (
    Version,
    iter_versions_newest_first,
    next_version_number,
)
from rarelens.streaming.streams import (
    AVAILABLE_NOW,
    TriggerConfig,
    create_inbox_reader,
    start,
)

MAX_BATCHES_BETWEEN_SWEEPS = 64

_BATCH, _SWEEP = "batch", "sweep"


def ingest_incremental(
    spark: SparkSession,
    inbox: str,
    target: str,
    contract: Contract = DEFAULT_CONTRACT,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Ingest new CSV files from ``inbox`` into the landing zone at ``target``; read it with `open_landing`.

    Files are tracked by path, so a file modified in place is not reprocessed. Each batch is committed as one version
    labelled with its batch id, which makes replay after a failure idempotent. A batch reads only its own files,
    regardless of how long the stream has run.

    Spark skips empty and hidden files, so separate inbox sweeps quarantine them. A sweep runs at every startup and,
    with a processing-time trigger, after batches 1, 2, 4 and so on, backing off to once every 64 batches.
    """
    lines_df = (
        create_inbox_reader(spark, inbox, pace)
        .text(inbox, lineSep="\n")
        .select(*text_source_columns())
    )
    version_numbers, batch_counter = count(next_version_number(spark, target)), count(1)
    last_batch, last_sweep = (
        _find_latest_version(spark, target, prefix) for prefix in (_BATCH, _SWEEP)
    )

    @scratch_scope()
    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_sweep
        if last_batch is None or last_batch.label != f"{_BATCH}{batch_id}":
            land_lines(
                validate_text_lines(batch_df, contract),
                target,
                contract,
                f"{_BATCH}{batch_id}",
                next(version_numbers),
            )
        n_batches = next(batch_counter)
        if pace.interval and (
            n_batches.bit_count() == 1 or n_batches % MAX_BATCHES_BETWEEN_SWEEPS == 0
        ):
            last_sweep = _sweep_skipped_files(
                spark, inbox, target, contract, last_sweep, version_numbers
            )

    last_sweep = _sweep_skipped_files(
        spark, inbox, target, contract, last_sweep, version_numbers
    )
    return start(spark, lines_df.writeStream.foreachBatch(ingest_batch), target, pace)


def _find_latest_version(
    spark: SparkSession, target: str, prefix: str
) -> Version | None:
    return next(
        (
            version
            for version in iter_versions_newest_first(spark, target)
            if version.label.startswith(prefix)
        ),
        None,
    )


@scratch_scope()
def _sweep_skipped_files(
    spark: SparkSession,
    inbox: str,
    target: str,
    contract: Contract,
    last: Version | None,
    numbers: Iterator[int],
) -> Version:
    """Quarantine files that Spark skips, unless the last sweep recorded them all. Return the latest sweep version.

    The first sweep is committed even if empty, so readers can open the landing zone before any file arrives.
    """
    is_readable = is_read_by_spark(filesystem.qualify_path(spark, split_glob(inbox)[0]))
    rejected_df = reject_unread_files(
        with_unread_reason(list_source_files(spark, inbox).filter(~is_readable))
    )
    if (
        last
        and rejected_df.join(
            open_landing_versions(spark, [last]).manifest, "path", "left_anti"
        ).isEmpty()
    ):
        return last
    return land_lines(rejected_df, target, contract, _SWEEP, next(numbers))
