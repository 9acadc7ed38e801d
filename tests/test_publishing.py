"""Test that tables and JSON are published atomically and round-trip without data loss."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rarelens.sources import json_files, versions
from rarelens.sources.tables import read_table
from tests.awkward_tables import REPORTS
from tests.helpers import assert_same_rows, read_json_lines


def test_overwrite_replaces_table_and_preserves_values(spark, awkward_dir, target):
    df = read_table(spark, awkward_dir, "transactions")
    previous_df = versions.overwrite_table(spark.range(3), target)
    for _ in range(2):
        versions.overwrite_table(df, target)
        assert_same_rows(versions.read_published(spark, target).collect(), df.collect())
    assert previous_df.count() == 3
    assert len(versions.list_superseded_folders(spark, target)) == 2
    assert versions.current_version(
        spark, target
    ) not in versions.list_superseded_folders(spark, target)


def test_discard_replaced_deletes_versions_from_this_run_and_only_lists_others(
    spark, target
):
    orphaned_dir = Path(target, "v0000000001-full-killed")
    orphaned_dir.mkdir(parents=True)
    versions.overwrite_table(spark.range(5), target)
    versions.overwrite_table(spark.range(3), target, discard_replaced=True)
    assert spark.read.parquet(target, recursiveFileLookup=True).count() == 3
    assert orphaned_dir.exists() and versions.list_superseded_folders(
        spark, target
    ) == [str(orphaned_dir)]


@pytest.mark.parametrize(
    "tail", ['],"x":[', '],"whole":true}', "]}", ",{}", '],"reports":[{}']
)
def test_report_with_trailing_text_is_rejected(spark, tail):
    files_df = spark.createDataFrame(
        [("a.json", '{"run": "r"}' + tail)], "path string, content string"
    )
    assert (
        json_files.parse_reports(files_df).first().error == "not a complete JSON report"
    )


def test_failed_write_raises_and_rolls_back(spark, target):
    versions.overwrite_table(spark.range(3), target)
    paths_before = set(Path(target).rglob("*"))
    failing_df = spark.range(0, 100, 1, 1).select(
        F.when(F.col("id") < 90, F.col("id")).otherwise(F.raise_error("midway"))
    )
    with pytest.raises(Exception, match="midway"):
        versions.overwrite_table(failing_df.toDF("id"), target)
    assert versions.read_published(spark, target).count() == 3
    assert set(Path(target).rglob("*")) == paths_before


def test_version_is_not_visible_until_committed(spark, target):
    with versions.new_version(spark, target) as folder:
        spark.range(3).write.parquet(f"{folder.path}/rows")
        with pytest.raises(FileNotFoundError, match="published"):
            versions.read_published(spark, target)
    assert versions.read_published(spark, target).count() == 3


def test_publishing_preserves_unrelated_files_in_target(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    versions.overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_export_writes_strict_json_with_all_keys_and_replaces_previous_export(
    spark, awkward_dir, target
):
    scores_df = read_table(spark, awkward_dir, "model_scores")
    json_files.export_json(spark.range(3), target)
    export_dir = json_files.export_json(scores_df, target)
    assert export_dir.startswith(versions.current_version(spark, target))
    assert [list(line) for line in read_json_lines(export_dir)] == [
        scores_df.columns
    ] * scores_df.count()


def test_read_json_accepts_multiline_and_rejects_malformed_documents(spark, tmp_path):
    (tmp_path / "good.json").write_text('{\n    "n": 1\n}')
    (tmp_path / "bad.json").write_text('{"n": 1}\n{"n": ')
    assert json_files.read_json(
        spark, str(tmp_path / "good.json"), "n int", multiline=True
    ).collect() == [(1,)]
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        json_files.read_json(spark, str(tmp_path / "bad.json"), "n int").collect()


def test_malformed_reports_are_recorded_and_produce_no_metrics(spark, tmp_path, target):
    (tmp_path / "in").mkdir()
    for name, content in REPORTS:
        (tmp_path / "in" / name).write_text(content or "")
    metrics = (
        json_files.load_reports(spark, str(tmp_path / "in"), target)
        .drop("path")
        .collect()
    )
    assert_same_rows(
        metrics,
        [
            ("r1", "eda", "rows", "table", 3.0, False),
            (None, None, "rows", 'a "NaN" é', None, False),
        ]
        * 2
        + [("r1", "eda", None, "Table", None, None)],
    )
    errors = (
        versions.read_published(spark, target).filter("error is not null").collect()
    )
    assert sorted(Path(row.path).name for row in errors) == [
        name for name, _ in REPORTS[2:]
    ]
