"""Jobs that export and import results as JSON."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import resolve_output_folder
from rarelens.sources.json_files import (
    export_json,
    parse_reports,
    read_json,
    report_metrics,
)
from rarelens.sources.tables import read_table


def export_scores_json(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the score log as strict JSON Lines for downstream tools, then read back and return the exported rows."""
    scores_df = read_table(spark, data_dir, "model_scores")
    return read_json(
        spark,
        export_json(
            scores_df, resolve_output_folder(spark, output, "export_scores_json")
        ),
        scores_df.schema,
    )


def report_metric_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate past run reports per source and metric: value statistics, failure count and last failure date."""
    metrics_df = report_metrics(
        parse_reports(read_table(spark, data_dir, "report_files"), "file_path")
    )
    metric_keys = ["stage", "name", "subject"]
    return (
        metrics_df.fillna("", metric_keys)
        .groupBy("source_id", *metric_keys)
        .agg(
            F.expr("count(*) as n_entries"),
            F.expr("count_if(not passed) as n_failed"),
            F.expr("avg(value) as mean_value"),
            F.expr("min(value) as min_value"),
            F.expr("max(value) as max_value"),
            F.expr("max(if(not passed, date(written_at), null)) as last_failed_on"),
        )
    )
