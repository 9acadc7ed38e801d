"""Validation jobs for the transaction history. Duplicate transactions are counted once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import materialize, resolve_output_folder, scratch_scope
from rarelens.operators import checks
from rarelens.operators.rows import deduplicate_rows, filter_labelled
from rarelens.operators.sampling import three_way_split_fractions, time_split_counts
from rarelens.schema import DEFAULT_CONTRACT
from rarelens.sources.tables import read_stored_columns, read_table
from rarelens.stages.model_validation import validate_model
from rarelens.stages.validation import quarantine, validate


@scratch_scope()
def validation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check row count, labels, missing values, split balance and train/test drift, and report an overall result."""
    return validate(
        _materialize_distinct_transactions(spark, data_dir),
        resolve_output_folder(spark, output, "validation_report"),
    )


@scratch_scope()
def model_validation_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the data checks and all model validation studies on the full table, and write one JSON report."""
    return validate_model(
        _materialize_distinct_transactions(spark, data_dir),
        resolve_output_folder(spark, output, "model_validation_report"),
    )


def _materialize_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    df = read_stored_columns(spark, data_dir, "transactions").drop(
        "source_id", "landed_at"
    )
    return materialize(deduplicate_rows(df) if "id" in df.columns else df.distinct())


def check_min_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the number of distinct transactions meets the minimum row count."""
    return checks.check_min_rows(
        read_table(spark, data_dir, "transactions").select("id").distinct()
    )


def check_label_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every transaction is labelled genuine or fraud."""
    return checks.check_label_domain(
        read_table(spark, data_dir, "transactions").select("id", "class").distinct()
    )


def check_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source's row count, labels and feature completeness, and report its class imbalance ratio."""
    counts_df = checks.quality_counts(
        read_table(spark, data_dir, "transactions"), ["source_id"]
    )
    sources_df = (
        read_table(spark, data_dir, "sources")
        .join(counts_df, "source_id", "full")
        .fillna(0, counts_df.columns[1:])
    )
    return sources_df.withColumn(
        "enough_rows", F.col("n_rows") >= DEFAULT_CONTRACT.min_expected_rows
    ).selectExpr(
        "source_id",
        "source_name",
        "n_rows",
        "n_bad_labels",
        "n_incomplete",
        "try_divide(greatest(n_genuine, n_frauds), least(n_genuine, n_frauds)) as imbalance_ratio",
        "enough_rows",
        "enough_rows and n_bad_labels = 0 and n_incomplete = 0 as passed",
    )


def quarantine_invalid_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine transactions that violate the schema contract, and return the invalid columns for each."""
    df = read_table(spark, data_dir, "transactions").distinct()
    invalid_df = quarantine(
        df, resolve_output_folder(spark, output, "quarantine_invalid_rows")
    )
    return invalid_df.select("id", "source_id", "n_bad", "bad_columns")


def check_split_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a three-way split by ingestion time keeps split sizes and fraud rates within tolerance."""
    labelled_df = (
        filter_labelled(read_table(spark, data_dir, "transactions"))
        .select("id", "class", "landed_at")
        .distinct()
    )
    fractions = three_way_split_fractions()
    return checks.split_balance(
        time_split_counts(labelled_df, "landed_at", fractions), fractions
    )
