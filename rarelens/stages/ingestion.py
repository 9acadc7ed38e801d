"""Ingestion stage: load delivered CSV files and ZIP archives into one typed landing table.

Deliveries arrive as files or as a delivery log: a table with one whole file per row in its ``content`` column.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import map_concurrently, materialize, scratch_scope, union_all
from rarelens.filesystem import require_source
from rarelens.operators.joins import join_lookup
from rarelens.schema import DEFAULT_CONTRACT, Contract
from rarelens.sources.archives import check_archives, read_archive_lines
from rarelens.sources.csv_files import split_content_lines, read_file_lines
from rarelens.sources.files import get_file_key_columns, read_files
from rarelens.sources.landing import (
    LandingSnapshot,
    find_landing,
    land_lines,
    open_landing,
    replace_files,
)
from rarelens.sources.versions import APPEND_LABEL

logger = logging.getLogger(__name__)

SOURCE_KINDS = ("csv", "zip")

_ARCHIVE_KEYS = ["source_id", "file_path"]
_LANDED_FILE_KEYS = ["source_id", "file_name"]


@scratch_scope()
def ingest(
    spark: SparkSession,
    kind: str,
    source: str,
    target: str,
    contract: Contract = DEFAULT_CONTRACT,
    senders: DataFrame | None = None,
) -> LandingSnapshot:
    """Ingest a source into ``target`` using the reader for its ``kind``, and return the landing zone snapshot.

    The source is a file, folder or glob, or a delivery log whose path ends in .parquet and whose first column
    is the delivery key. For a log, ``senders`` filters the deliveries to the ``source_id`` values in that table.

    A ``csv`` source overwrites the target. A ``zip`` source appends the archives that have not been ingested yet.
    Invalid files and lines are quarantined. Raises ``ValueError`` for an unknown kind and ``FileNotFoundError`` for
    a missing source.
    """
    if kind not in SOURCE_KINDS:
        raise ValueError(
            f"Unsupported source kind {kind!r}; choose from {', '.join(SOURCE_KINDS)}"
        )
    require_source(spark, source)
    log = (
        _read_delivery_log(spark, source, senders)
        if source.rstrip("/").endswith(".parquet")
        else None
    )
    if kind == "zip":
        land_new_archives(
            read_files(spark, source) if log is None else log, target, contract
        )
    else:
        lines_df = (
            read_file_lines(spark, source, contract)
            if log is None
            else split_content_lines(log, contract)
        )
        land_lines(lines_df, target, contract)
    landing = open_landing(spark, target)
    if n_rejected := landing.manifest.filter("reason is not null").count():
        logger.error(
            "The quarantine at %s holds %d refused files, each with its reason",
            target,
            n_rejected,
        )
    return landing


def _read_delivery_log(
    spark: SparkSession, source: str, senders: DataFrame | None
) -> DataFrame:
    log = spark.read.parquet(source)
    if senders is None:
        return log.select(log.columns[0], "content")
    deliveries_df = log.select("source_id", log.columns[0], "content")
    return join_lookup(
        deliveries_df, senders.select("source_id"), ["source_id"], "left_semi"
    )


def ingest_sources(
    sources_df: DataFrame,
    log_paths: Mapping[str, str],
    target: str,
    contract: Contract = DEFAULT_CONTRACT,
) -> DataFrame:
    """Ingest multiple sources with one `ingest` call per ``kind``, and return a status row per ``source_id``.

    ``log_paths`` maps each kind to its delivery log, whose rows land at ``<target>/<kind>`` tagged with their source.
    ``status`` is done, unsupported or missing, and ``error`` explains the last two. One source cannot fail the others.
    """
    spark = sources_df.sparkSession

    def ingest_kind(kind: str) -> DataFrame:
        landing = ingest(
            spark,
            kind,
            log_paths[kind],
            f"{target}/{kind}",
            contract,
            sources_df.filter(F.col("kind") == kind),
        )
        delivery_counts_df = landing.deliveries.groupBy("source_id").agg(
            F.expr("count(*) as n_deliveries"), F.expr("count(reason) as n_refused")
        )
        return delivery_counts_df.join(landing.totals("source_id"), "source_id", "left")

    count_columns = ["n_deliveries", "n_refused", "n_rows", "n_frauds"]
    counts_df = sources_df.join(
        union_all(map_concurrently(spark, ingest_kind, SOURCE_KINDS)),
        "source_id",
        "left",
    ).fillna(0, count_columns)
    is_unsupported = F.col("kind").isNull() | ~F.col("kind").isin(*SOURCE_KINDS)
    is_missing = F.col("n_deliveries") == 0
    status = (
        F.when(is_unsupported, "unsupported")
        .when(is_missing, "missing")
        .otherwise("done")
    )
    message = F.when(is_unsupported, "Unsupported source kind").when(
        is_missing, "No delivery of kind"
    )
    error = F.concat(message, F.format_string(" '%s'", "kind"))
    return counts_df.select(
        "source_id", status.alias("status"), *count_columns, error.alias("error")
    )


def land_new_archives(
    archives_df: DataFrame, target: str, contract: Contract = DEFAULT_CONTRACT
) -> LandingSnapshot:
    """Append archives not yet ingested into ``target``. Unreadable ones are quarantined and retried on later runs."""
    return _append_archives(
        _filter_pending_archives(
            archives_df, target, get_file_key_columns(archives_df)
        ),
        target,
        contract,
    )


@scratch_scope()
def resume_archives(
    log: DataFrame, target: str, contract: Contract = DEFAULT_CONTRACT
) -> LandingSnapshot:
    """Ingest each archive in a delivery log exactly once, from its first readable delivery.

    Archives are keyed by ``source_id`` and ``file_path``, and their deliveries are ordered by ``delivered_at`` and
    ``archive_id``. Ingested archives are not extracted again. An archive's rows and its manifest entry are
    committed atomically, so an interrupted run neither loses nor duplicates data.
    """
    checked_df = materialize(
        check_archives(_filter_pending_archives(log, target, _ARCHIVE_KEYS))
    )
    sort_key = F.struct("delivered_at", "archive_id")
    first_readable_df = (
        checked_df.filter("error is null")
        .groupBy(_ARCHIVE_KEYS)
        .agg(F.min(sort_key).alias("last_turn"))
    )
    pending_df = join_lookup(
        checked_df, first_readable_df, _ARCHIVE_KEYS, "left"
    ).filter(sort_key <= F.coalesce("last_turn", sort_key))
    return _append_archives(
        join_lookup(log, pending_df.select("archive_id"), ["archive_id"], "left_semi"),
        target,
        contract,
    )


def archive_outcomes(log: DataFrame, landing: LandingSnapshot) -> DataFrame:
    """Return the ``outcome`` of `resume_archives` for each delivery: landed, corrupt or skipped."""
    attempts_by_archive = landing.deliveries.groupBy("archive_id")
    outcomes_df = attempts_by_archive.agg(
        F.expr("if(bool_or(reason is null), 'landed', 'corrupt') as outcome")
    )
    processed_df = outcomes_df.join(
        landing.totals("archive_id").drop("total_amount"), "archive_id", "left"
    )
    deliveries_df = log.select("archive_id").join(processed_df, "archive_id", "left")
    return deliveries_df.fillna({"outcome": "skipped", "n_rows": 0, "n_frauds": 0})


def _filter_pending_archives(
    archives_df: DataFrame, target: str, join_keys: list[str]
) -> DataFrame:
    landing = find_landing(archives_df.sparkSession, target)
    if landing is None:
        return archives_df
    ingested_df = landing.deliveries.filter("reason is null").select(join_keys)
    return join_lookup(archives_df, ingested_df, join_keys, "left_anti")


def _append_archives(
    archives_df: DataFrame, target: str, contract: Contract
) -> LandingSnapshot:
    spark = archives_df.sparkSession
    landing = find_landing(spark, target)
    if landing is not None and archives_df.isEmpty():
        logger.info("Nothing new to land at %s", target)
        return landing
    land_lines(
        read_archive_lines(archives_df, contract), target, contract, APPEND_LABEL
    )
    return open_landing(spark, target)


@scratch_scope()
def upsert_csv_files(
    log: DataFrame, target: str, contract: Contract = DEFAULT_CONTRACT
) -> LandingSnapshot:
    """Upsert CSV deliveries by source and file name. Each replaces the matching landed file regardless of content.

    Keeps the latest ``delivered_at``, breaking ties by highest ``file_id``, so out-of-order and duplicate deliveries
    are safe. Only inserts and updates are parsed and written, so cost scales with the deliveries, not the table size.
    Rows of replaced files are hidden from readers, and `compact_landing` rewrites the table without them.
    """
    file_name = F.substring_index("file_path", "/", -1).alias("file_name")
    deliveries_df = log.select(
        "source_id", file_name, "file_id", "delivered_at", "content"
    )
    candidates_df = deliveries_df.drop("content").withColumn("is_landed", F.lit(False))
    landing = find_landing(log.sparkSession, target)
    if landing is not None:
        candidates_df = candidates_df.unionByName(
            landing.manifest.drop("reason").withColumn("is_landed", F.lit(True))
        )
    latest = F.max(F.struct("delivered_at", "file_id", "is_landed")).alias("latest")
    latest_df = candidates_df.groupBy(_LANDED_FILE_KEYS).agg(
        latest, F.expr("max(if(is_landed, file_id, null)) as landed_id")
    )
    changes_df = materialize(
        latest_df.filter("not latest.is_landed").select("latest.file_id", "landed_id")
    )
    n_changes = changes_df.count()
    if landing is None or n_changes:
        upserts_df = join_lookup(
            deliveries_df, changes_df, ["file_id"], "left_semi", n_lookup=n_changes
        ).select(deliveries_df.columns)
        replaced_df = changes_df.select(F.col("landed_id").alias("file_id")).dropna()
        replace_files(
            split_content_lines(upserts_df, contract), replaced_df, target, contract
        )
    return open_landing(log.sparkSession, target)
