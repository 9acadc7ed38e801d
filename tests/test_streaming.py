"""Streams deduplicate rows, handle late data and recover from restarts. All test data is synthetic."""

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.types import StructType

from rarelens.execution import create_local_dataframe
from rarelens.operators.outliers import Fences
from rarelens.operators.profiling import Quartiles
from rarelens.sources.landing import compact_landing, open_landing
from rarelens.sources.tables import SCHEMAS
from rarelens.sources.versions import iter_versions_newest_first, read_published
from rarelens.streaming import monitors, streams
from rarelens.streaming.alerts import raise_alerts, read_alerts
from rarelens.streaming.ingestion import ingest_incremental
from tests.awkward_tables import CSV_CONTENTS
from tests.deliveries import csv_text, is_accepted, record, records_of
from tests.helpers import (
    assert_same_rows,
    write_source_files,
    write_files_with_edge_case_names,
)

JANUARY = datetime(2025, 1, 1, 23, 59)
JUNE = datetime(2025, 6, 1)


def make_table(spark, table_name, *rows):
    """Build a DataFrame with the named table's schema. Omitted doubles default to 0 and other columns to null."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    defaults = {
        field.name: 0.0 if field.dataType.typeName() == "double" else None
        for field in schema
    }
    return create_local_dataframe(
        spark, [(defaults | row).values() for row in rows], schema
    ).coalesce(1)


def delete_last_checkpoint_commit(target):
    """Simulate a crash between writing a micro-batch and committing it, so the batch is replayed on restart."""
    last_commit = max(Path(target, "checkpoint", "commits").glob("[0-9]*"))
    for path in last_commit.parent.glob(f"*{last_commit.name}*"):
        path.unlink()


@pytest.fixture
def feed(spark, tmp_path, target):
    """Return a function that streams batches one at a time, simulating a crash after all but the last."""

    def run_batches(table_name, start_query, *batches):
        for batch_index, rows in enumerate(batches):
            if batch_index:
                delete_last_checkpoint_commit(target)
            make_table(spark, table_name, *rows).write.parquet(
                f"{tmp_path}/in/{batch_index}"
            )
            start_query(
                streams.read_table_stream(spark, f"{tmp_path}/in", table_name)
            ).awaitTermination()

    return run_batches


def test_csv_ingestion_is_exactly_once_across_restarts_replays_and_compaction(
    spark, tmp_path, target
):
    input_dir = tmp_path / "in"
    contents = write_source_files(input_dir, CSV_CONTENTS[:4], ".csv")
    ingest_incremental(
        spark, str(input_dir), target, pace=streams.TriggerConfig(files_per_batch=3)
    ).awaitTermination()
    delete_last_checkpoint_commit(target)
    compact_landing(spark, target)
    contents |= write_source_files(input_dir, CSV_CONTENTS, ".csv", start=4)
    for _ in range(2):
        ingest_incremental(spark, str(input_dir), target).awaitTermination()

    landing = open_landing(spark, target)
    assert_same_rows(
        landing.rows.collect(),
        [(path, *row) for path, text in contents.items() for row in records_of(text)],
    )
    file_statuses = landing.manifest.selectExpr("path", "reason is null").collect()
    assert_same_rows(
        file_statuses, [(path, is_accepted(text)) for path, text in contents.items()]
    )


def test_files_skipped_by_stream_source_are_quarantined_once(spark, tmp_path, target):
    expected = write_files_with_edge_case_names(
        tmp_path / "_in", csv_text(record(1)), "csv"
    )
    for _ in range(2):
        ingest_incremental(spark, str(tmp_path / "_in"), target).awaitTermination()
    landing = open_landing(spark, target)
    assert_same_rows(landing.manifest.collect(), expected.items())
    assert (landing.rows.count(), len(landing.versions)) == (3, 2)


def test_running_stream_quarantines_hidden_and_empty_files(spark, tmp_path, target):
    (tmp_path / "in").mkdir()
    query = ingest_incremental(
        spark, str(tmp_path / "in"), target, pace=streams.TriggerConfig("1 second")
    )
    (tmp_path / "in" / "_hidden.csv").write_text("x")
    (tmp_path / "in" / "empty.csv").touch()
    query.processAllAvailable()
    query.stop()
    assert open_landing(spark, target).quarantine.count() == 2


def test_alerts_are_raised_exactly_once(spark, feed, target):
    models = make_table(
        spark, "saved_models", {"model": "m", "intercept": -1.0, "w_v1": 1.0}
    )
    at_threshold = {"id": 1, "v1": 1.0}
    below_threshold = {"id": 2}
    incomplete = {"id": 3, "v1": 9.0, "v2": None}
    batches = [at_threshold, at_threshold, below_threshold], [
        at_threshold,
        incomplete,
        {"id": 4, "v1": 800.0},
    ]
    feed("incoming", lambda df: raise_alerts(df, models, target), *batches)
    assert sorted(read_alerts(spark, target).select("id", "score").collect()) == [
        (1, 0.5),
        (4, 1.0),
    ]


def test_quality_counts_include_late_rows_and_drop_late_duplicates(spark, feed, target):
    fraud = {"id": 1, "class": 1, "landed_at": JANUARY}
    late_rows = [
        {"id": 3, "class": 0, "landed_at": JANUARY},
        {"id": 4, "class": 9, "v1": None, "landed_at": JANUARY},
    ]
    batches = [fraud, {"id": 2, "class": 0, "landed_at": JUNE}], [fraud, *late_rows]
    feed("transactions", lambda df: monitors.monitor_quality(df, target), *batches)
    assert sorted(read_published(spark, target).collect()) == [
        (JANUARY.date(), 3, 1, 1, 1, 0.5, False),
        (JUNE.date(), 1, 0, 0, 0, 0.0, True),
    ]


def test_late_score_updates_all_seven_sliding_windows(spark, feed, target):
    false_positive = {
        "id": 1,
        "model": "m",
        "score": 0.5,
        "class": 0,
        "scored_at": datetime(2025, 1, 9),
    }
    false_negative = false_positive | {
        "id": 2,
        "score": 0.1,
        "class": 1,
        "amount": Decimal(10),
        "scored_at": datetime(2025, 1, 7, 23),
    }
    batches = [false_positive], [
        false_positive,
        false_negative,
        false_negative | {"id": 3, "score": 1.5},
    ]
    feed("model_scores", lambda df: monitors.monitor_cost(df, target), *batches)
    costs = dict(read_published(spark, target).select("window_start", "cost").collect())
    assert costs == {
        date(2025, 1, day): 10 * (day <= 7) + 3 * (day >= 3) for day in range(1, 10)
    }


def test_outliers_are_counted_by_event_date(spark, feed, target):
    fences = Fences({"v1": Quartiles(0, 1, 2), "v2": None})
    outlier = {"id": 1, "v1": 5.1, "v2": 1e9, "occurred_at": JANUARY}
    batches = [outlier, {"id": 2, "v1": 99.0}], [
        outlier,
        {"id": 3, "v1": float("inf"), "occurred_at": JANUARY},
    ]
    feed("incoming", lambda df: monitors.monitor_outliers(df, fences, target), *batches)
    assert sorted(read_published(spark, target).collect()) == [
        (JANUARY.date(), "v1", 1, 1, 1, 1.0),
        (JANUARY.date(), "v2", 2, 0, 0, 0.0),
    ]


def test_running_stream_updates_results_and_prunes_old_versions(
    spark, tmp_path, target, monkeypatch
):
    monkeypatch.setattr(streams, "KEPT_VERSIONS", 2)
    (tmp_path / "in").mkdir()
    stream_df = streams.read_table_stream(spark, f"{tmp_path}/in", "transactions")
    query = monitors.monitor_quality(
        stream_df, target, pace=streams.TriggerConfig(interval="100 milliseconds")
    )
    try:
        for batch_no in range(1, 4):
            make_table(
                spark, "transactions", {"id": batch_no, "landed_at": JUNE}
            ).write.parquet(f"{tmp_path}/in/{batch_no}")
            query.processAllAvailable()
            assert read_published(spark, target).first().n_rows == batch_no
    finally:
        query.stop()
    assert len(list(iter_versions_newest_first(spark, target))) == 2
    assert not any(spark.conf.get(key, None) for key in streams.STATE_STORE_DEFAULTS)
