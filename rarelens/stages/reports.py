"""Stage reports: lists of metrics whose size is bounded regardless of data volume."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rarelens.execution import collect_summary
from rarelens.sources.json_files import write_json_document

REPORT_METRIC_SCHEMA = (
    "section string, subject string, metric string, value double, passed boolean"
)


class ReportMetric(NamedTuple):
    """A single report metric. ``passed`` is None for informational metrics."""

    section: str
    subject: str
    metric: str
    value: float | None
    passed: bool | None = None

    def entry(self) -> dict[str, Any]:
        """Return this metric as an entry for a report's ``metrics`` list."""
        name = f"{self.section}.{self.metric}"
        return {
            "name": name,
            "subject": self.subject,
            "value": self.value,
            "passed": self.passed,
        }


def collect_report_metrics(
    summary: DataFrame | Iterable[Mapping[str, Any]],
    section: str,
    subject_template: str,
    metric_cols: Sequence[str],
) -> list[ReportMetric]:
    """Return one metric per summary row and metric column, formatting ``subject_template`` with the row's values."""
    rows = (
        [row.asDict() for row in collect_summary(summary)]
        if isinstance(summary, DataFrame)
        else summary
    )
    return [
        ReportMetric(
            section,
            subject_template.format_map(row),
            metric,
            None if row[metric] is None else float(row[metric]),
        )
        for row in rows
        for metric in metric_cols
    ]


def write_report(
    spark: SparkSession,
    output_dir: str,
    stage: str,
    metrics: Sequence[Mapping[str, Any]],
    **details: Any,
) -> None:
    """Write ``<stage>_report.json`` in the format expected by `parse_reports`."""
    report = {
        "run": spark.sparkContext.applicationId,
        "stage": stage,
        **details,
        "metrics": metrics,
    }
    write_json_document(spark, f"{output_dir}/{stage}_report.json", report)
