"""Exploration stage: build an EDA report of class balance, column profiles, outliers and correlations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain, groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens import filesystem
from rarelens.execution import collect_summary, create_local_dataframe, run_concurrently
from rarelens.functions.values import finite_or_null
from rarelens.operators.correlation import correlated_pairs, pearson
from rarelens.operators.outliers import Fences
from rarelens.operators.profiling import Quartiles, moment_aggregates
from rarelens.operators.rows import count_classes, unpivot_features, reindex_by_feature
from rarelens.settings import DEFAULTS, Settings
from rarelens.sources.versions import new_version
from rarelens.stages.reports import (
    REPORT_METRIC_SCHEMA,
    ReportMetric,
    collect_report_metrics,
    write_report,
)

_PROFILE_METRICS = (
    "count",
    "missing",
    "mean",
    "stddev",
    "min",
    "q1",
    "median",
    "q3",
    "max",
)


def explore(df: DataFrame, target: str, settings: Settings = DEFAULTS) -> DataFrame:
    """Describe a landed table, and publish the description as ``eda_report.json`` and ``eda_report.txt``.

    The result has one row per ``section``, ``subject`` and ``metric``. The sections are balance, profile, outliers,
    target (each feature's correlation with the label) and pairs (features that are strongly correlated).
    """
    metrics = compute_eda_metrics(df, settings)
    publish_eda_report(df.sparkSession, metrics, target)
    return create_local_dataframe(df.sparkSession, metrics, REPORT_METRIC_SCHEMA).drop(
        "passed"
    )


def compute_eda_metrics(
    df: DataFrame, settings: Settings = DEFAULTS
) -> list[ReportMetric]:
    """Compute the metrics for all report sections."""
    tasks = (
        lambda: _compute_class_balance_metrics(df),
        lambda: _compute_feature_metrics(df, settings.features),
        lambda: _compute_correlation_metrics(df, settings),
    )
    return list(chain(*run_concurrently(df.sparkSession, *tasks)))


def publish_eda_report(
    spark: SparkSession, metrics: Sequence[ReportMetric], target: str
) -> None:
    """Publish the metrics as JSON and plain text."""
    with new_version(spark, target) as folder:
        write_report(spark, folder.path, "eda", [metric.entry() for metric in metrics])
        filesystem.write_text(
            spark, f"{folder.path}/eda_report.txt", _format_text_report(metrics)
        )


def _compute_class_balance_metrics(df: DataFrame) -> list[ReportMetric]:
    class_counts = count_classes(df)
    total = sum(class_counts.values())
    rows = [
        {"class": label, "count": n, "share": n / total if total else None}
        for label, n in class_counts.items()
    ]
    return collect_report_metrics(rows, "balance", "{class}", ["count", "share"])


def _compute_feature_metrics(
    df: DataFrame, features: Sequence[str]
) -> list[ReportMetric]:
    """Compute the per-feature profile, outliers and target sections in one scan, after computing the quartiles."""
    fences = Fences.fit(df, features)
    unpivoted_df = (
        unpivot_features(df, features, ["class"])
        .withColumn("value", finite_or_null("value"))
        .selectExpr(
            "*",
            "if(class in (0, 1), value, null) as labelled_value",
            "if(class in (0, 1) and value is not null, class, null) as label",
        )
    )
    stats_df = unpivoted_df.groupBy("position").agg(
        *moment_aggregates(),
        F.count_if(fences.is_outlying_value()).alias("n_outliers"),
        pearson("labelled_value", "label").alias("pearson"),
        *(F.expr(fences.quartile_sql(name)).alias(name) for name in Quartiles._fields),
    )
    profile_df = reindex_by_feature(
        stats_df, features, ["n_values", "n_missing", "n_outliers"]
    ).withColumnsRenamed(
        {
            "n_values": "count",
            "n_missing": "missing",
            "min_value": "min",
            "max_value": "max",
        }
    )
    rows = [row.asDict() for row in collect_summary(profile_df.orderBy("position"))]
    return [
        *collect_report_metrics(rows, "profile", "{feature}", _PROFILE_METRICS),
        *collect_report_metrics(
            [row | {"count": row["n_outliers"]} for row in rows],
            "outliers",
            "{feature}",
            ["count"],
        ),
        *collect_report_metrics(rows, "target", "{feature}", ["pearson"]),
    ]


def _compute_correlation_metrics(
    df: DataFrame, settings: Settings
) -> list[ReportMetric]:
    pairs_df = correlated_pairs(df, settings.features, settings.correlation_threshold)
    return collect_report_metrics(
        pairs_df.orderBy(F.abs("pearson").desc()),
        "pairs",
        "{feature_a}:{feature_b}",
        ["pearson"],
    )


def _format_text_report(metrics: Sequence[ReportMetric]) -> str:
    """Format each section as a text table with one row per subject and one column per metric."""
    tables = []
    for section, section_metrics in groupby(metrics, lambda metric: metric.section):
        groups = [
            list(subject_metrics)
            for _, subject_metrics in groupby(
                section_metrics, lambda metric: metric.subject
            )
        ]
        cells = [[section.upper(), *(metric.metric for metric in groups[0])]]
        cells += [
            [group[0].subject, *(_format_number(metric.value) for metric in group)]
            for group in groups
        ]
        tables.append(
            "".join(
                row[0].ljust(16) + "".join(cell.rjust(16) for cell in row[1:]) + "\n"
                for row in cells
            )
        )
    return "\n".join(tables)


def _format_number(value: float | None) -> str:
    if value is None:
        return "-"
    return f"{value:.14g}" if value.is_integer() else f"{value:.6g}"
