"""Schemas and readers for the tables in a data directory. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarelens.schema import FEATURES

_FEATURE_FIELDS = ", ".join(f"{feature} double" for feature in FEATURES)
_WEIGHT_FIELDS = ", ".join(f"w_{feature} double" for feature in FEATURES)
_SOURCE_FIELDS = "source_id bigint, file_path string"

SCHEMAS = {
    # Labelled historical transactions, not yet validated. Rows with the same id are exact duplicates.
    "transactions": f"id bigint, {_FEATURE_FIELDS}, class int, source_id bigint, landed_at timestamp_ntz",
    # Newer, unlabelled transactions. Rows with the same id are exact duplicates.
    "incoming": f"id bigint, {_FEATURE_FIELDS}, source_id bigint, occurred_at timestamp_ntz, landed_at timestamp_ntz",
    # Model scores for held-out transactions. Rows with the same id and model are exact duplicates.
    "model_scores": "id bigint, model string, score double, amount decimal(12,2), class int, scored_at timestamp_ntz",
    # Logs of delivered files and earlier reports, with one whole file per row.
    "csv_files": f"file_id bigint, {_SOURCE_FIELDS}, delivered_at timestamp_ntz, content string",
    "zip_archives": f"archive_id bigint, {_SOURCE_FIELDS}, delivered_at timestamp_ntz, content binary",
    "report_files": f"report_id bigint, {_SOURCE_FIELDS}, written_at timestamp_ntz, content string",
    # Data providers and their delivery formats.
    "sources": "source_id bigint, source_name string, kind string",
    # Linear model coefficients, in log-odds over the unscaled features.
    "saved_models": f"model string, intercept double, {_WEIGHT_FIELDS}",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema. Columns missing from the files are read as null."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stored_columns(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like `read_table`, but drop columns missing from the files so that validation can report them."""
    stored_columns = {
        column.lower()
        for column in spark.read.parquet(table_path(data_dir, name)).columns
    }
    df = read_table(spark, data_dir, name)
    return df.drop(*(column for column in df.columns if column not in stored_columns))
