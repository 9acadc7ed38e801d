"""Run exploration or validation as a standalone stage on raw CSV files, without ingestion.

Both stages return the columns ``stage``, ``subject``, ``metric``, ``value`` and ``passed``. Results and reports refer
to input columns by their source file names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarelens.execution import collect_summary, create_local_dataframe, scratch_scope
from rarelens.operators.checks import check_table
from rarelens.operators.rows import count_classes
from rarelens.schema import FRAUD, GENUINE
from rarelens.settings import RunConfig, Settings
from rarelens.sources.raw_csv import RawTable, read_raw_csv
from rarelens.sources.versions import new_version
from rarelens.stages.exploration import compute_eda_metrics, publish_eda_report
from rarelens.stages.reports import ReportMetric, write_report
from rarelens.stages.validation import imbalance_ratio

_RESULT_SCHEMA = (
    "stage string, subject string, metric string, value double, passed boolean"
)
_PROFILE_METRICS = ("mean", "stddev", "q1", "median", "q3")


def _explore(raw: RawTable, target: str, settings: Settings) -> list[ReportMetric]:
    source_names = settings.contract.spellings
    label_col = settings.contract.target_column
    metrics = [
        metric._replace(
            subject=":".join(
                source_names.get(name, name) for name in metric.subject.split(":")
            )
        )
        for metric in compute_eda_metrics(raw.records, settings)
    ]
    publish_eda_report(raw.records.sparkSession, metrics, target)

    values = {metric[:3]: metric.value for metric in metrics}
    features = [source_names[feature] for feature in settings.features]
    return [
        *(
            ReportMetric("explore", name, metric, values["profile", name, metric])
            for name in features
            for metric in _PROFILE_METRICS
        ),
        *(
            ReportMetric("explore", name, "outliers", values["outliers", name, "count"])
            for name in features
        ),
        ReportMetric(
            "explore", label_col, "n_genuine", values["balance", str(GENUINE), "count"]
        ),
        ReportMetric(
            "explore", label_col, "n_frauds", values["balance", str(FRAUD), "count"]
        ),
    ]


def _validate(raw: RawTable, target: str, settings: Settings) -> list[ReportMetric]:
    spark = raw.records.sparkSession
    source_names = settings.contract.spellings
    metrics = [
        ReportMetric(
            "validate",
            source_names.get(row.subject, row.subject),
            row.check_name,
            float(row.observed),
            row.passed,
        )
        for row in collect_summary(check_table(raw.records, settings.contract))
    ]
    missing_counts = (
        (name, n_files) for name, n_files in raw.files_lacking.items() if name != "id"
    )
    metrics += [
        ReportMetric("validate", source_names[name], "missing_column", float(n), n == 0)
        for name, n in missing_counts
    ]

    all_passed = all(metric.passed for metric in metrics)
    ratio = imbalance_ratio(count_classes(raw.records))
    entries = [metric.entry() | {"name": metric.metric} for metric in metrics]
    with new_version(spark, target) as version_dir:
        write_report(
            spark,
            version_dir.path,
            "validation",
            entries,
            verdict=all_passed,
            imbalance_ratio=ratio,
        )
    return metrics


STAGES = {"explore": _explore, "validate": _validate}


@scratch_scope()
def run_single_stage(spark: SparkSession, config: RunConfig, stage: str) -> DataFrame:
    """Run ``explore`` or ``validate`` on its configured input, and publish its reports.

    Duplicate and malformed records are included. Raises ``ValueError`` for an unknown or unconfigured stage, and
    ``FileNotFoundError`` if the input is missing.
    """
    if stage not in STAGES:
        raise ValueError(f"Unknown stage {stage!r}; choose from {', '.join(STAGES)}")
    if stage not in config.stages:
        raise ValueError(
            f"The configuration has no table [stages.{stage}] with its input and reports"
        )
    paths = config.stages[stage]
    settings = config.settings
    raw = read_raw_csv(spark, paths.input, settings.contract)
    return create_local_dataframe(
        spark, STAGES[stage](raw, paths.reports, settings), _RESULT_SCHEMA
    )
