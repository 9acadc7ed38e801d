"""Test each ingestion path against a line-by-line Python reference parser. All files are synthetic."""

import hashlib
import zipfile
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from rarelens.plans import ingestion as jobs
from rarelens.plans.ingestion_sql import INGEST_CSV_UPSERT
from rarelens.schema import Contract
from rarelens.sources import archives, landing, listing
from rarelens.sources.files import TOO_LARGE, read_files
from rarelens.sources.tables import read_table, table_path
from rarelens.sources.versions import list_active_versions, read_published
from rarelens.stages import ingestion
from tests.awkward_tables import ARCHIVES, CSV_CONTENTS
from tests.deliveries import (
    archive_records,
    csv_text,
    is_accepted,
    split_csv_lines,
    read_zip_members,
    record,
    records_of,
    zip_bytes,
)
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    write_source_files,
    write_files_with_edge_case_names,
    read_table_rows,
)


def assert_csv_files_landed(zone, contents):
    """Assert that each line after a valid header is landed or quarantined, and rejected files are fully quarantined."""
    assert_same_rows(
        zone.rows.collect(),
        [(key, *row) for key, text in contents.items() for row in records_of(text)],
    )
    assert {key: reason is None for key, reason in zone.manifest.collect()} == {
        key: is_accepted(text) for key, text in contents.items()
    }
    rejected_counts = {
        key: len(split_csv_lines(text)) - is_accepted(text) - len(records_of(text))
        for key, text in contents.items()
    }
    assert Counter(
        row[0] for row in zone.quarantine.collect() if row.line and row.reason
    ) == Counter(rejected_counts)


def test_ingests_csv_files_from_directory(spark, tmp_path, target):
    contents = write_source_files(tmp_path / "in box é+%", CSV_CONTENTS, ".csv")
    assert_csv_files_landed(
        ingestion.ingest(spark, "csv", str(tmp_path / "in box é+%"), target), contents
    )


def test_ingests_csv_files_from_delivery_log(spark, any_dir, target):
    contents = {
        row["file_id"]: row["content"] for row in read_table_rows(any_dir, "csv_files")
    }
    assert_csv_files_landed(
        ingestion.ingest(spark, "csv", table_path(any_dir, "csv_files"), target),
        contents,
    )


def test_file_split_across_partitions_is_validated_by_its_header(
    spark, tmp_path, target
):
    lines = [record(record_id) for record_id in range(400)]
    valid_csv = "\n" * 9000 + csv_text(*lines) * 2
    invalid_csv = csv_text(*lines, header="x") + csv_text()
    contents = write_source_files(tmp_path / "in", [valid_csv, invalid_csv], ".csv")
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 8000)
    assert_csv_files_landed(
        ingestion.ingest(session, "csv", str(tmp_path / "in"), target), contents
    )


def test_quarantine_records_rejection_reasons(spark, tmp_path, target):
    write_source_files(
        tmp_path / "in",
        [csv_text("1,2", record(2, v1="x"), record(2**63)) + csv_text(), "a,b", ""],
        ".csv",
    )
    quarantine = ingestion.ingest(spark, "csv", str(tmp_path / "in"), target).quarantine
    assert {row.reason for row in quarantine.collect()} == {
        "wrong number of fields",
        "unusable value",
        "value out of range",
        "repeated header",
        "unexpected header",
        "empty file",
    }


def test_custom_contract_maps_to_standard_column_names(spark, tmp_path, target):
    contract = Contract(
        id_column="key",
        pca_prefix="pc.",
        pca_count=2,
        amount_column="EUR",
        target_column="is fraud",
    )
    write_source_files(
        tmp_path / "in", ["key,pc.1,pc.2,EUR,is fraud\n7,1,2,3.5,1\n"], ".csv"
    )
    df = ingestion.ingest(
        spark, "csv", str(tmp_path / "in"), target, contract
    ).rows.drop("path")
    assert [row.asDict() for row in df.collect()] == [
        {"id": 7, "v1": 1, "v2": 2, "amount": 3.5, "class": 1}
    ]


@pytest.mark.parametrize(
    ("kind", "content"),
    [("csv", csv_text(record(1))), ("zip", ARCHIVES[6])],
    ids=["csv", "zip"],
)
def test_rerun_does_not_duplicate_rows(spark, tmp_path, target, kind, content):
    write_source_files(tmp_path / "in", [content], f".{kind}")
    for _ in range(2):
        assert (
            ingestion.ingest(
                spark, kind, f"{tmp_path}/in/*.{kind}", target
            ).rows.count()
            == 1
        )


@pytest.mark.parametrize("kind", ["csv", "zip"])
def test_missing_source_error_includes_path(spark, tmp_path, target, kind):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        ingestion.ingest(spark, kind, str(tmp_path / "nowhere"), target)


def test_unsupported_source_error_includes_kind(spark, tmp_path, target):
    with pytest.raises(ValueError, match="'bucket'"):
        ingestion.ingest(spark, "bucket", str(tmp_path), target)


def test_archives_are_fully_ingested_or_quarantined(spark, tmp_path, target):
    large_zip = zip_bytes(
        ("large.csv", csv_text(*map(record, range(2000)), end="\r\n"))
    )
    contents = write_source_files(tmp_path / "in", [*ARCHIVES, large_zip], ".zip")
    zone = ingestion.ingest(spark, "zip", str(tmp_path / "in"), target)
    expected = [
        (path, *row)
        for path, content in contents.items()
        for row in archive_records(content)
    ]
    assert_same_rows(zone.rows.collect(), expected)
    rejected_files = zone.quarantine.filter("line is null").collect()
    assert {row.path for row in rejected_files if not row.member} == {
        k for k, v in contents.items() if read_zip_members(v) is None
    }
    assert {row.member for row in rejected_files if row.member} == {
        "empty.csv",
        "old.csv",
    }


def test_truncated_archive_is_not_mistaken_for_nested_archive(spark):
    inner = zip_bytes(("inner.csv", csv_text(record(1))))
    outer = zip_bytes(("inner.zip", inner), compression=zipfile.ZIP_STORED)
    truncated = outer[: outer.index(inner) + len(inner)]
    checked_df = archives.check_archives(
        spark.createDataFrame([(1, outer), (2, truncated)], "n int, content binary")
    )
    assert {row.n: row.error is None for row in checked_df.collect()} == {
        1: True,
        2: False,
    }


def test_extraction_is_lossless_and_skips_unreadable_archives(spark, tmp_path, target):
    contents = write_source_files(
        tmp_path / "in",
        [*ARCHIVES, zip_bytes(("large.bin", bytes(range(256)) * 999))],
        ".zip",
    )
    members = [
        (path, name, data)
        for path, content in contents.items()
        for name, data in read_zip_members(content) or []
    ]
    unreadable = [
        (path, None, None, None, False)
        for path, content in contents.items()
        if read_zip_members(content) is None
    ]

    manifest = archives.extract_archives(
        read_files(spark, str(tmp_path / "in")), target
    ).collect()
    expected = [
        (path, name, len(data), hashlib.sha256(data).hexdigest(), True)
        for path, name, data in members
    ]
    assert_same_rows([row[:-1] for row in manifest], expected + unreadable)
    assert all(bool(row.error) != row.ok for row in manifest)

    stored_bytes = {}
    for row in (
        read_published(spark, target)
        .filter("piece is not null")
        .orderBy("piece_no")
        .collect()
    ):
        stored_bytes.setdefault(
            (row.path, row.member, row.member_no), bytearray()
        ).extend(row.piece)
    assert sorted(
        (path, name, data) for (path, name, _), data in stored_bytes.items()
    ) == sorted(members)
    assert {path.name for path in tmp_path.iterdir()} == {"in", "published"}


def test_ingest_dataset_dispatches_by_source_kind(spark, any_dir, target):
    handlers = {
        "csv": (read_table_rows(any_dir, "csv_files"), is_accepted, records_of),
        "zip": (
            read_table_rows(any_dir, "zip_archives"),
            lambda data: read_zip_members(data) is not None,
            archive_records,
        ),
    }
    expected = []
    for source in read_table_rows(any_dir, "sources"):
        delivery_log, is_valid, parse_records = handlers.get(
            source["kind"], ([], None, None)
        )
        contents = [
            row["content"]
            for row in delivery_log
            if row["source_id"] == source["source_id"]
        ]
        labels = [row[-1] for content in contents for row in parse_records(content)]
        status = (
            "done"
            if contents
            else "missing" if source["kind"] in handlers else "unsupported"
        )
        n_rejected = sum(not is_valid(content) for content in contents)
        expected.append(
            (
                source["source_id"],
                status,
                len(contents),
                n_rejected,
                len(labels),
                labels.count(1),
            )
        )
    assert_same_rows(jobs.ingest_dataset(spark, any_dir, target).collect(), expected)
    outcomes = read_published(spark, f"{target}/outcomes").collect()
    assert all(bool(row.error) == (row.status != "done") for row in outcomes)


def expected_single_run_outcomes(data_dir):
    ingested_keys, outcomes = set(), []
    for row in sorted(
        read_table_rows(data_dir, "zip_archives"),
        key=lambda row: (row["delivered_at"], row["archive_id"]),
    ):
        archive_key = (row["source_id"], row["file_path"])
        labels = [fields[-1] for fields in archive_records(row["content"])]
        if archive_key in ingested_keys or read_zip_members(row["content"]) is None:
            outcomes.append(
                (
                    row["archive_id"],
                    "skipped" if archive_key in ingested_keys else "corrupt",
                    0,
                    0,
                )
            )
        else:
            ingested_keys.add(archive_key)
            outcomes.append((row["archive_id"], "landed", len(labels), labels.count(1)))
    return outcomes


def test_archive_ingestion_is_idempotent(spark, any_dir, target):
    for _ in range(2):
        outcomes = jobs.ingest_zip_resume(spark, any_dir, target)
        assert_same_rows(outcomes.collect(), expected_single_run_outcomes(any_dir))


def test_uncommitted_run_is_ignored(spark, awkward_dir, target):
    delivery_log = read_table(spark, awkward_dir, "zip_archives")
    version_dir = ingestion.resume_archives(delivery_log, target).versions[0]
    Path(version_dir, "_COMMITTED").unlink()
    assert landing.find_landing(spark, target) is None
    outcomes = ingestion.archive_outcomes(
        delivery_log, ingestion.resume_archives(delivery_log, target)
    )
    assert_same_rows(outcomes.collect(), expected_single_run_outcomes(awkward_dir))


def test_rerun_skips_ingested_archives_and_retries_failed_ones(spark, tmp_path, target):
    first_zip, second_zip = (
        zip_bytes(("rows.csv", csv_text(record(record_id)))) for record_id in (1, 2)
    )
    write_source_files(tmp_path / "in", [first_zip, second_zip[:-5]], ".zip")
    zone = ingestion.ingest(spark, "zip", str(tmp_path / "in"), target)
    assert [Path(row.path).name for row in zone.quarantine.collect()] == ["1.zip"]
    write_source_files(
        tmp_path / "in", [b"would be refused if it were read", second_zip], ".zip"
    )
    zone = ingestion.ingest(spark, "zip", str(tmp_path / "in"), target)
    assert sorted(row.id for row in zone.rows.collect()) == [1, 2]
    assert zone.quarantine.isEmpty() and zone.deliveries.count() == 2


def test_reruns_count_corrupt_archive_once(spark, awkward_dir, target):
    def run_ingestion():
        outcomes = sorted(jobs.ingest_dataset(spark, awkward_dir, target).collect())
        return outcomes, Counter(
            landing.open_landing(spark, f"{target}/landing/zip").quarantine.collect()
        )

    first_result = run_ingestion()
    assert any(
        row.reason.startswith(archives.UNREADABLE_ARCHIVE) for row in first_result[1]
    )
    assert run_ingestion() == run_ingestion() == first_result


@pytest.mark.parametrize("by_arrow", [True, False])
@pytest.mark.parametrize(
    ("kind", "content"),
    [("csv", csv_text(record(1))), ("zip", ARCHIVES[6])],
    ids=["csv", "zip"],
)
def test_files_with_edge_case_names_are_not_silently_dropped(
    spark, tmp_path, target, monkeypatch, kind, content, by_arrow
):
    if not by_arrow:
        monkeypatch.setattr(listing, "_arrow_reaches", lambda path: False)
    expected = write_files_with_edge_case_names(tmp_path / "in", content, kind)
    zone = ingestion.ingest(spark, kind, str(tmp_path / "in"), target)
    assert_same_rows(zone.deliveries.collect(), expected.items())
    assert zone.rows.count() == list(expected.values()).count(None)


@pytest.mark.parametrize(
    ("glob", "names"),
    [
        ("*.csv", ["a", "_b", ".c", "e"]),
        ("{_late,deep/er}/?.csv", ["d", "f"]),
        ("de*", ["f"]),
        ("_b.csv", ["_b"]),
    ],
)
def test_glob_includes_hidden_files(spark, tmp_path, glob, names):
    write_files_with_edge_case_names(tmp_path, "x", "csv")
    assert sorted(
        Path(row.path).stem for row in read_files(spark, f"{tmp_path}/{glob}").collect()
    ) == sorted(names)


def test_oversized_archive_is_quarantined(spark, tmp_path, target):
    small_zip, large_zip = (
        zip_bytes(("rows.csv", csv_text(*map(record, range(n))))) for n in (1, 500)
    )
    write_source_files(tmp_path / "in", [small_zip, large_zip], ".zip")
    session = spark.newSession()
    session.conf.set("spark.sql.sources.binaryFile.maxLength", len(small_zip))
    zone = ingestion.ingest(session, "zip", str(tmp_path / "in"), target)
    assert zone.rows.count() == 1 and [
        row.reason for row in zone.quarantine.collect()
    ] == [TOO_LARGE]


def test_upserts_are_order_independent_and_idempotent(spark, awkward_dir, target):
    delivery_log = read_table(spark, awkward_dir, "csv_files")
    for batch in (2, 0, 1):
        ingestion.upsert_csv_files(
            delivery_log.filter(F.pmod("file_id", F.lit(3)) == batch), target
        )
    versions_before = list_active_versions(spark, target)
    ingestion.upsert_csv_files(delivery_log, target)
    assert_matches_sql(
        landing.open_landing(spark, target).rows.drop("delivered_at"),
        INGEST_CSV_UPSERT,
        awkward_dir,
    )
    assert list_active_versions(spark, target) == versions_before


def test_compaction_keeps_current_files_and_drops_superseded_ones(
    spark, awkward_dir, target
):
    def count_stored_rows(zone):
        return replace(zone, amendments=()).rows.count()

    delivery_log = read_table(spark, awkward_dir, "csv_files")
    for batch in range(3):
        upserted = ingestion.upsert_csv_files(
            delivery_log.filter(F.pmod("file_id", F.lit(3)) == batch), target
        )
    compacted = landing.compact_landing(spark, target)
    assert len(compacted.versions) == 1 and count_stored_rows(
        compacted
    ) == upserted.rows.count() < count_stored_rows(upserted)
    assert_matches_sql(
        compacted.rows.drop("delivered_at"), INGEST_CSV_UPSERT, awkward_dir
    )
    assert (
        ingestion.upsert_csv_files(read_table(spark, awkward_dir, "csv_files"), target)
        == compacted
    )
