"""Experiment stage: compare model families and class imbalance treatments, and persist every trial's results."""

from __future__ import annotations

import json
from dataclasses import replace
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import (
    create_local_dataframe,
    map_concurrently,
    materialize,
    union_all,
    materialize_parquet,
)
from rarelens.functions.outcomes import CONFUSION_CELLS
from rarelens.operators.curves import (
    min_cost_threshold,
    summarise_curve,
    threshold_curve,
)
from rarelens.operators.sampling import Split
from rarelens.operators.training import FraudModel, get_model_family
from rarelens.settings import DEFAULTS, Settings
from rarelens.sources.versions import (
    APPEND_LABEL,
    current_version,
    list_active_versions,
    new_version,
)
from rarelens.stages.training import train_on_processed
from rarelens.stages.transformation import ProcessedSets

TRIAL_METRICS_SCHEMA = (
    "family string, treatment string, n_train bigint, val_pr_auc double, test_pr_auc double, threshold double, "
    "tp bigint, fp bigint, fn bigint, tn bigint, cost double, chosen boolean"
)

# Round PR-AUC to this many decimals when ranking trials, so floating-point summation order cannot break a tie.
RANKING_DECIMALS = 12


def run_trials(
    datasets: ProcessedSets, split: Split, target: str, settings: Settings = DEFAULTS
) -> tuple[DataFrame, FraudModel]:
    """Fit each configured model family with each treatment; return one metrics row per trial and the best model.

    Each trial's threshold minimises cost on ``val``; its confusion counts and cost are measured on ``test``. The first
    trial with the highest ``val`` PR-AUC is selected. Trials and scores are appended to the history at ``target``.
    """
    spark = split.rows.sparkSession
    fp_cost = settings.fp_cost_eur
    trials = [
        replace(settings, family=f, treatment=t)
        for f, t in product(settings.families, settings.treatments)
    ]
    models = map_concurrently(
        spark, lambda trial: train_on_processed(datasets, trial), trials
    )
    predictions_df = union_all(
        model.score(split.only("val", "test")).select(
            *_trial_key_columns(trial), "split", "id", "class", "amount", "score"
        )
        for trial, model in zip(trials, models, strict=True)
    )

    with new_version(spark, target, APPEND_LABEL) as folder:
        run_id = F.lit(folder.path.rpartition("/")[2]).alias("run")
        scores_df = materialize_parquet(
            predictions_df.select(run_id, "*"), f"{folder.path}/scores"
        )
        curves_df = materialize(
            threshold_curve(scores_df, ["family", "treatment", "split"], fp_cost)
        )

        def evaluate_trial(trial: Settings) -> dict:
            trial_df = curves_df.filter(
                (F.col("family") == trial.family)
                & (F.col("treatment") == trial.treatment)
            )
            threshold = min_cost_threshold(trial_df.filter("split = 'val'"))
            test_metrics, val_metrics = sorted(
                summarise_curve(trial_df, ["split"], threshold, fp_cost).collect()
            )
            return {
                "family": trial.family,
                "treatment": trial.treatment,
                "n_train": datasets.treated(trial.treatment).count(),
                "val_pr_auc": val_metrics.pr_auc,
                "test_pr_auc": test_metrics.pr_auc,
                "threshold": threshold,
                **{name: test_metrics[name] for name in CONFUSION_CELLS},
                "cost": float(test_metrics.cost),
            }

        metrics = map_concurrently(spark, evaluate_trial, trials)
        best_index = max(
            range(len(trials)),
            key=lambda i: round(metrics[i]["val_pr_auc"], RANKING_DECIMALS),
        )
        rows = [
            (*metrics[i].values(), i == best_index, _serialize_parameters(trial))
            for i, trial in enumerate(trials)
        ]
        results_df = create_local_dataframe(
            spark, rows, f"{TRIAL_METRICS_SCHEMA}, parameters string"
        )
        results_df.select(run_id, "*").write.parquet(f"{folder.path}/trials")
    return results_df.drop("parameters"), models[best_index]


def read_experiment_history(
    spark: SparkSession, target: str, table: str = "trials"
) -> DataFrame:
    """Read the ``trials`` or ``scores`` table across all runs. The ``run`` values sort chronologically."""
    current_version(spark, target)
    return spark.read.parquet(
        *(f"{version.path}/{table}" for version in list_active_versions(spark, target))
    )


def _trial_key_columns(trial: Settings) -> list[Column]:
    return [
        F.lit(trial.family).alias("family"),
        F.lit(trial.treatment).alias("treatment"),
    ]


def _serialize_parameters(trial: Settings) -> str:
    shared_params = {
        name: getattr(trial, name)
        for name in ("seed", "train_size", "val_size", "smote_search", "fp_cost_eur")
    }
    return json.dumps(get_model_family(trial.family).parameters | shared_params)
