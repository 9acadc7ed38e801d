"""Evaluation stage: compute precision, recall, PR-AUC and business cost, and tune the decision threshold."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarelens.execution import materialize_parquet
from rarelens.functions.outcomes import CONFUSION_CELLS, money
from rarelens.operators.curves import (
    min_cost_threshold,
    summarise_curve,
    threshold_curve,
)
from rarelens.operators.sampling import Split
from rarelens.operators.training import FraudModel
from rarelens.settings import DEFAULTS, Settings
from rarelens.sources.json_files import write_json_lines
from rarelens.sources.models import write_model
from rarelens.sources.versions import new_version
from rarelens.stages.reports import collect_report_metrics, write_report

SPLIT_METRICS_SCHEMA = "split string, n_rows bigint, n_frauds bigint, threshold double, tp bigint, fp bigint, cost double, pr_auc double"


def evaluate_scores(
    scores_df: DataFrame, target: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate each ``model`` in a score log at the decision threshold, and find its minimum-cost threshold.

    Publishes the threshold ``curves`` and the ``summary`` as Parquet, and ``metrics`` and ``thresholds`` as JSON Lines.
    """
    with new_version(scores_df.sparkSession, target) as folder:
        curves_df = materialize_parquet(
            threshold_curve(scores_df, ["model"], settings.fp_cost_eur),
            f"{folder.path}/curves",
        )
        metrics_df = summarise_curve(
            curves_df, ["model"], settings.decision_threshold, settings.fp_cost_eur
        )
        threshold_metrics = [
            *CONFUSION_CELLS,
            "precision",
            "recall",
            "f1",
            money("cost"),
        ]
        report_df = metrics_df.select(
            "model", *threshold_metrics, "pr_auc", "best_threshold", money("best_cost")
        )
        summary_df = materialize_parquet(report_df, f"{folder.path}/summary")
        write_json_lines(summary_df, f"{folder.path}/metrics")
        write_json_lines(
            summary_df.select("model", "best_threshold", "best_cost"),
            f"{folder.path}/thresholds",
        )
    return summary_df


def tune_and_evaluate(
    model: FraudModel, split: Split, target: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune the model's threshold to minimise cost on ``val``, and evaluate every split at that threshold.

    The tuned model is published together with all ``scores``, their ``curves`` and ``evaluation_report.json``.
    """
    spark = split.rows.sparkSession
    with new_version(spark, target) as folder:
        predictions_df = model.score(split.rows).select(
            "id", "split", "class", "amount", "score"
        )
        scores_df = materialize_parquet(predictions_df, f"{folder.path}/scores")
        curves_df = materialize_parquet(
            threshold_curve(scores_df, ["split"], settings.fp_cost_eur),
            f"{folder.path}/curves",
        )
        threshold = min_cost_threshold(curves_df.filter("split = 'val'"))
        metrics_df = summarise_curve(
            curves_df, ["split"], threshold, settings.fp_cost_eur
        )
        summary_df = materialize_parquet(
            metrics_df.withColumn("threshold", F.lit(threshold)),
            f"{folder.path}/summary",
        )
        metric_names = [
            "n_rows",
            "n_frauds",
            *CONFUSION_CELLS,
            "precision",
            "recall",
            "f1",
            "cost",
            "pr_auc",
        ]
        metrics = collect_report_metrics(
            summary_df.orderBy("split"), "evaluation", "{split}", metric_names
        )
        write_report(
            spark,
            folder.path,
            "evaluation",
            [metric.entry() for metric in metrics],
            threshold=threshold,
        )
        write_model(spark, replace(model, threshold=threshold), folder.path)
    return summary_df.select(StructType.fromDDL(SPLIT_METRICS_SCHEMA).names)
