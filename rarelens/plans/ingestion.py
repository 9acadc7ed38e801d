"""Jobs that ingest delivered files, standalone or as the first stage of a pipeline run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import resolve_output_folder
from rarelens.settings import RunConfig
from rarelens.sources import csv_files
from rarelens.sources.tables import read_table, table_path
from rarelens.sources.versions import overwrite_table
from rarelens.stages import ingestion, workflow
from rarelens.stages.validation import SCHEMA_CHECKS


def ingest_dataset(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each source's files according to its source type, and report the outcome per source."""
    output_dir = resolve_output_folder(spark, output, "ingest_dataset")
    log_paths = {
        "csv": table_path(data_dir, "csv_files"),
        "zip": table_path(data_dir, "zip_archives"),
    }
    outcomes_df = ingestion.ingest_sources(
        read_table(spark, data_dir, "sources"), log_paths, f"{output_dir}/landing"
    )
    return overwrite_table(outcomes_df, f"{output_dir}/outcomes").drop("error")


def ingest_csv_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert CSV files into the landing table, keeping the latest delivery per source and file name."""
    output_dir = resolve_output_folder(spark, output, "ingest_csv_upsert")
    return ingestion.upsert_csv_files(
        read_table(spark, data_dir, "csv_files"), output_dir
    ).rows.drop("delivered_at")


def ingest_zip_resume(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest each archive once, from its first readable delivery, and return the status of every delivery."""
    output_dir = resolve_output_folder(spark, output, "ingest_zip_resume")
    delivery_log_df = read_table(spark, data_dir, "zip_archives")
    return ingestion.archive_outcomes(
        delivery_log_df, ingestion.resume_archives(delivery_log_df, output_dir)
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project delivered files of any layout onto the contract's columns and types; unusable values become null."""
    return csv_files.select_features(
        read_table(spark, data_dir, "csv_files").select("file_id", "content")
    )


def check_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check before ingestion that each CSV file has all required columns and that their values are valid."""
    return csv_files.check_schema(
        read_table(spark, data_dir, "csv_files").select("file_id", "content")
    )


def ingest_and_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the archives and validate the landing table; return the schema checks and their overall result."""
    config = RunConfig(
        "zip",
        table_path(data_dir, "zip_archives"),
        resolve_output_folder(spark, output, "ingest_and_validate"),
    )
    return (
        workflow.ingest_and_validate(spark, config)
        .filter(F.col("check_name").isin(*SCHEMA_CHECKS))
        .selectExpr(
            "check_name",
            "subject",
            "bigint(observed) as observed",
            "bigint(expected) as expected",
            "passed",
            "bool_and(passed) over () as verdict",
        )
    )


def run_all_stages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all six stages, from archive ingestion to a saved model with a minimum-cost threshold."""
    config = RunConfig(
        "zip",
        table_path(data_dir, "zip_archives"),
        resolve_output_folder(spark, output, "run_all_stages"),
    )
    return workflow.run_all_stages(spark, config)


def run_tracked_experiment(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all six stages with every model family and two rebalancing methods, log each trial, and save the best model."""
    output_dir = resolve_output_folder(spark, output, "run_tracked_experiment")
    return workflow.run_experiment(
        spark, RunConfig("zip", table_path(data_dir, "zip_archives"), output_dir)
    )
