"""Jobs that test incoming transactions for drift against the history. Transactions are deduplicated first."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import materialize, releases_scratch
from rarelens.functions.values import feature_name
from rarelens.operators import drift
from rarelens.plans.inputs import read_distinct_features
from rarelens.schema import FEATURES

_SAMPLE_SIZE_COLUMNS = ("n_left as n_history", "n_right as n_incoming")
_DRIFT_RESULT_COLUMNS = ("distance", "critical", "drifted")


@releases_scratch
def ks_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Kolmogorov-Smirnov (KS) drift test on each feature, comparing historical and incoming transactions."""
    drift_df = drift.ks_drift(
        read_distinct_features(spark, data_dir, "transactions"),
        read_distinct_features(spark, data_dir, "incoming"),
    )
    return drift_df.selectExpr(
        "feature", *_SAMPLE_SIZE_COLUMNS, *_DRIFT_RESULT_COLUMNS, "drifted_corrected"
    )


@releases_scratch
def ks_drift_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a conservative approximate KS test that only flags drift the exact test would also flag."""
    incoming_df = materialize(read_distinct_features(spark, data_dir, "incoming"))
    drift_df = drift.ks_drift(
        read_distinct_features(spark, data_dir, "transactions"),
        incoming_df,
        exact=False,
    )
    return drift_df.selectExpr("feature", *_SAMPLE_SIZE_COLUMNS, *_DRIFT_RESULT_COLUMNS)


@releases_scratch
def ks_drift_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each week of incoming transactions against the full history to show when drift began."""
    incoming_df = read_distinct_features(spark, data_dir, "incoming", "occurred_at")
    weekly_df = incoming_df.withColumn(
        "week_start", F.trunc(F.to_date("occurred_at"), "week")
    )
    distances_df = drift.compute_baseline_ks_distances(
        read_distinct_features(spark, data_dir, "transactions"), weekly_df, "week_start"
    )
    return _apply_drift_test(distances_df).selectExpr(
        "week_start",
        "feature",
        "n_left as n_history",
        "n_right as n_week",
        *_DRIFT_RESULT_COLUMNS,
    )


@releases_scratch
def ks_drift_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test each source's incoming transactions for drift against that source's history."""
    history_df, incoming_df = (
        read_distinct_features(spark, data_dir, table, "source_id")
        for table in ("transactions", "incoming")
    )
    samples_df = materialize(
        drift.union_samples(history_df, incoming_df, ["source_id", *FEATURES])
    )
    distances_df = drift.ks_distances(samples_df, by=["source_id"])
    return _apply_drift_test(distances_df).selectExpr(
        "source_id", "feature", *_SAMPLE_SIZE_COLUMNS, *_DRIFT_RESULT_COLUMNS
    )


def _apply_drift_test(distances_df: DataFrame) -> DataFrame:
    return drift.with_drift_flag(
        distances_df.filter("distance is not null")
    ).withColumn("feature", feature_name(FEATURES))
