"""Assertion helpers and brute-force reference implementations."""

import json
import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rarelens.schema import FEATURES
from rarelens.sources.files import EMPTY_FILE, HIDDEN_NAME
from rarelens.sources.tables import SCHEMAS, table_path
from rarelens.sources.versions import current_version


def assert_same_rows(actual, expected):
    """Assert that two multisets of rows are equal, within a floating-point tolerance."""
    actual = sorted(map(tuple, actual), key=_sort_key)
    expected = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} != {expected_row}"


def _sort_key(row):
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), np.nan_to_num(value))
        for value in row
        if isinstance(value, float)
    ]


def _values_match(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-8) or (
            math.isnan(a) and math.isnan(b)
        )
    return type(a) is type(b) and a == b


def run_sql(sql, folder):
    """Run a DuckDB query over the tables in a data folder and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(folder, name)}'"
            )
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def assert_matches_sql(df, sql, folder):
    columns, rows = run_sql(sql, folder)
    assert df.columns == columns
    assert_same_rows(df.collect(), rows)


def read_table_rows(folder, name):
    return pq.read_table(table_path(folder, name)).to_pylist()


def get_published_folder(spark, target):
    """Return the local path of a target's current version."""
    return Path(current_version(spark, target))


def read_labelled_frame(folder):
    pdf = pd.read_parquet(table_path(folder, "transactions")).drop_duplicates("id")
    return (
        pdf[pdf["class"].isin([0, 1])]
        .astype({"class": int})
        .set_index("id")
        .sort_index()
    )


def read_modelling_frame(folder):
    pdf = read_labelled_frame(folder)
    return pdf[np.isfinite(pdf[list(FEATURES)]).all(axis=1)]


def percent_of_half_up(count, percent):
    return (count * percent + 50) // 100


def average_precision(labels, scores):
    labels, scores = np.asarray(labels), np.asarray(scores)
    return float(
        np.mean([labels[scores >= score].mean() for score in scores[labels == 1]])
    )


def pairwise_distances(points, stddevs):
    """Return the standardized Euclidean distance matrix, indexed by id, with infinity on the diagonal."""
    nonzero_stddevs = stddevs[stddevs > 1e-12]
    values = points[nonzero_stddevs.index].to_numpy()
    matrix = np.array(
        [
            np.sqrt(
                (((values - row) * (1 / nonzero_stddevs.to_numpy())) ** 2).sum(axis=1)
            )
            for row in values
        ]
    )
    np.fill_diagonal(matrix, np.inf)
    return pd.DataFrame(matrix, points.index, points.index)


def read_report(spark, target, name):
    """Read a JSON report from the current version. Fail on NaN and Infinity literals, as strict parsers would."""
    return json.loads(
        (get_published_folder(spark, target) / name).read_text(),
        parse_constant=pytest.fail,
    )


def read_json_lines(folder):
    lines = [
        line
        for file in Path(folder).glob("part-*")
        for line in file.read_text().splitlines()
    ]
    return [json.loads(line, parse_constant=pytest.fail) for line in lines]


def make_synthetic_transactions(n_genuine, n_frauds, features=FEATURES, seed=0):
    """Generate labelled transactions with no missing values. Frauds have a higher mean in the first two features."""
    rng = np.random.default_rng(seed)
    labels = np.repeat(np.array([0, 1], dtype=np.int32), [n_genuine, n_frauds])
    pdf = pd.DataFrame(
        rng.normal(size=(len(labels), len(features))), columns=list(features)
    )
    pdf.iloc[:, :2] += 2.0 * labels[:, None]
    return pdf.assign(id=rng.permutation(len(labels)), **{"class": labels})[
        ["id", *features, "class"]
    ]


def write_transactions_folder(folder, pdf):
    """Write a data folder that contains only the given transactions."""
    pq.write_table(
        pa.Table.from_pandas(pdf, preserve_index=False),
        table_path(folder, "transactions"),
    )
    return str(folder)


def to_spark(spark, pdf):
    return spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))


def write_source_files(folder, contents, suffix, start=0):
    """Write contents to numbered files and return them keyed by the file URI that the library reports."""
    folder.mkdir(exist_ok=True)
    content_by_path = {
        folder / f"{i}{suffix}": content for i, content in enumerate(contents, start)
    }
    for path, content in content_by_path.items():
        path.write_bytes(
            content.encode() if isinstance(content, str) else content or b""
        )
    return {f"file:{path}": content for path, content in content_by_path.items()}


def write_files_with_edge_case_names(folder, content, suffix):
    """Write files Spark reads, files it skips, and marker files. Return the expected rejection reason by file URI."""
    reasons = dict.fromkeys(["a", "deep/er/f", "_day=1/g"]) | dict.fromkeys(
        ["_b", ".c", "_late/d"], HIDDEN_NAME
    )
    reason_by_path = {
        folder / f"{name}.{suffix}": reason
        for name, reason in (reasons | {"e": EMPTY_FILE}).items()
    }
    for path, reason in reason_by_path.items():
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(
            b""
            if reason == EMPTY_FILE
            else content.encode() if isinstance(content, str) else content
        )
    for marker in ("_SUCCESS", ".gone.crc"):
        (folder / marker).touch()
    return {f"file:{path}": reason for path, reason in reason_by_path.items()}


@contextmanager
def shuffled_rows(spark):
    """Yield a list that is filled on exit with the shuffle write record count of each stage run in the block."""
    sc, record_counts = spark.sparkContext, []
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    yield record_counts
    jvm_sc.listenerBus().waitUntilEmpty()
    job_ids = set(tracker.getJobIdsForGroup()) - previous_job_ids
    stage_ids = {
        stage
        for job in job_ids
        for stage in tracker.getJobInfo(job).stageIds
        if tracker.getStageInfo(stage)
    }
    record_counts.extend(
        jvm_sc.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stage_ids
    )
