"""Validation stage: check an ingested table against the schema contract, and its splits for balance and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from rarelens.execution import (
    collect_summary,
    create_local_dataframe,
    run_concurrently,
    union_all,
)
from rarelens.operators.checks import (
    check_split_balance,
    check_split_drift,
    check_table,
    with_violations,
)
from rarelens.operators.rows import ClassCounts, filter_labelled
from rarelens.operators.sampling import (
    Split,
    stratified_split,
    three_way_split_fractions,
)
from rarelens.settings import DEFAULTS, Settings
from rarelens.sources.versions import new_version, write_partitions
from rarelens.stages.reports import write_report

SCHEMA_CHECKS = ("min_rows", "label_domain", "missing_values")

_CHECK_COLUMNS = {
    "check_name": "string",
    "subject": "string",
    "observed": "double",
    "expected": "double",
    "distance": "double",
    "critical": "double",
    "passed": "boolean",
}


def validate(
    df: DataFrame,
    target: str,
    settings: Settings = DEFAULTS,
    deduplicated_df: DataFrame | None = None,
) -> DataFrame:
    """Run every data check, and publish ``validation_report.json`` beside the ``split`` that was checked.

    The schema checks cover ``rows`` as they are. The split needs one row per id; where ``rows`` has more, pass the
    table to split as ``records``. The result has one row per check, each with the overall ``verdict``.
    """
    spark = df.sparkSession
    split = build_trial_split(
        df if deduplicated_df is None else deduplicated_df, settings
    )
    with new_version(spark, target) as version_dir:
        checks, _ = run_concurrently(
            spark,
            lambda: run_checks(df, split, settings),
            lambda: split.rows.select("id", "class", "split").write.parquet(
                f"{version_dir.path}/split"
            ),
        )
        all_passed = all(check.passed for check in checks)
        write_report(
            spark,
            version_dir.path,
            "validation",
            [_to_report_entry(check) for check in checks],
            verdict=all_passed,
            imbalance_ratio=imbalance_ratio(split.overall_counts()),
            absent_columns=[
                column
                for column in settings.contract.column_types
                if column not in df.columns
            ],
        )
    schema = ", ".join(
        f"{name} {sql_type}" for name, sql_type in _CHECK_COLUMNS.items()
    )
    return create_local_dataframe(spark, checks, schema).withColumn(
        "verdict", F.lit(all_passed)
    )


def imbalance_ratio(counts: ClassCounts) -> float | None:
    """Return the majority-to-minority class ratio, or None if the minority class is empty."""
    n_minority, n_majority = sorted(counts.values())
    return n_majority / n_minority if n_minority else None


def quarantine(df: DataFrame, target: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Publish rows partitioned by whether they satisfy the schema contract, and return the quarantined rows.

    Writes ``status=valid`` and ``status=quarantined`` in a single pass. Values are unchanged, and ``bad_columns``
    lists each row's violations.
    """
    spark = df.sparkSession
    checked_df = with_violations(df, settings.contract).withColumn(
        "status", F.expr("if(n_bad = 0, 'valid', 'quarantined')")
    )
    with new_version(spark, target) as version_dir:
        write_partitions(
            checked_df, version_dir.path, "status", ["valid", "quarantined"]
        )
    return spark.read.schema(checked_df.drop("status").schema).parquet(
        f"{version_dir.path}/status=quarantined"
    )


def build_trial_split(df: DataFrame, settings: Settings) -> Split:
    """Split labelled rows into train, val and test. Missing columns are added as nulls so their checks can fail."""
    column_types = settings.contract.column_types
    missing_cols = {
        name: F.lit(None).cast(sql_type)
        for name, sql_type in column_types.items()
        if name not in df.columns
    }
    labelled_df = filter_labelled(df.withColumns(missing_cols)).filter("id is not null")
    return stratified_split(
        labelled_df,
        three_way_split_fractions(settings.train_size, settings.val_size),
        settings.seed,
    )


def run_checks(df: DataFrame, split: Split, settings: Settings) -> list[Row]:
    """Check row count, labels and missing values in ``df``, and balance and train-to-test drift in ``split``."""
    fractions = three_way_split_fractions(settings.train_size, settings.val_size)
    check_dfs = [
        check_table(df, settings.contract),
        check_split_balance(split.rows, fractions, settings.split_tolerance),
        check_split_drift(split.rows, settings.features, settings.drift_alpha),
    ]
    return collect_summary(union_all(check_dfs).select(*_CHECK_COLUMNS))


def _to_report_entry(check: Row) -> dict:
    value, threshold = (
        (check.distance, check.critical)
        if check.check_name == "drift"
        else (check.observed, check.expected)
    )
    result = {"value": value, "against": threshold, "passed": check.passed}
    return {"name": check.check_name, "subject": check.subject, **result}
