"""Training stage: fit models on the training split, select the best one and save it."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import (
    collect_summary,
    create_local_dataframe,
    map_concurrently,
    union_all,
    materialize_parquet,
)
from rarelens.operators.curves import pr_auc
from rarelens.operators.sampling import Split
from rarelens.operators.training import (
    MODEL_FAMILIES,
    FraudModel,
    get_model_family,
    fit_classifier,
    fit_model,
)
from rarelens.settings import DEFAULTS, Settings
from rarelens.sources.models import save_model, write_model
from rarelens.sources.versions import new_version
from rarelens.stages.reports import collect_report_metrics, write_report
from rarelens.stages.transformation import ProcessedSets

_COMPARISON_SCHEMA = "family string, n_train bigint, n_val bigint, n_test bigint, val_pr_auc double, test_pr_auc double, chosen boolean"


def train_and_score(
    split: Split, family: str, target: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save a class-weighted model on ``train``, then score all rows. Empty if ``train`` lacks a class."""
    get_model_family(family)
    spark = split.rows.sparkSession
    if not split.has_both_classes("train"):
        return create_local_dataframe(
            spark, [], "id bigint, class int, split string, score double"
        )
    model = _fit(split, family, settings)
    save_model(spark, model, target)
    return model.score(split.rows).select("id", "class", "split", "score")


def train_and_select(
    split: Split,
    target: str,
    families: Sequence[str] = tuple(MODEL_FAMILIES),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit each model family on ``train`` and select the best by PR-AUC on ``val``. Ties go to the first listed.

    Publishes the selected model, the val and test ``scores`` of every family, and ``training_report.json``. Returns
    one row per family, or an empty DataFrame if any split lacks a class.
    """
    for family in families:
        get_model_family(family)
    spark = split.rows.sparkSession
    if not split.has_both_classes("train", "val", "test"):
        return create_local_dataframe(spark, [], _COMPARISON_SCHEMA)

    models = map_concurrently(
        spark, lambda family: _fit(split, family, settings), families
    )
    holdout_df = split.only("val", "test")
    scores_df = union_all(
        model.score(holdout_df).select(
            F.lit(model.family).alias("family"), "split", "id", "class", "score"
        )
        for model in models
    )
    with new_version(spark, target) as version_dir:
        pr_auc_df = pr_auc(
            materialize_parquet(scores_df, f"{version_dir.path}/scores"),
            ["family", "split"],
        )
        pr_aucs = {
            (row.family, row["split"]): row.pr_auc for row in collect_summary(pr_auc_df)
        }
        best_model = max(models, key=lambda model: pr_aucs[model.family, "val"])
        sizes = [split.size(name) for name in ("train", "val", "test")]
        rows = [
            (
                name,
                *sizes,
                pr_aucs[name, "val"],
                pr_aucs[name, "test"],
                name == best_model.family,
            )
            for name in families
        ]
        comparison_df = create_local_dataframe(spark, rows, _COMPARISON_SCHEMA)
        metrics = collect_report_metrics(
            comparison_df, "selection", "{family}", ["val_pr_auc", "test_pr_auc"]
        )
        write_report(
            spark,
            version_dir.path,
            "training",
            [metric.entry() for metric in metrics],
            chosen=best_model.family,
        )
        write_model(spark, best_model, version_dir.path)
    return comparison_df


def train_on_processed(
    datasets: ProcessedSets, settings: Settings = DEFAULTS
) -> FraudModel:
    """Fit the configured model family on the training set for the configured imbalance treatment."""
    train_df = datasets.treated(settings.treatment)
    weighted = settings.treatment == "class_weights"
    classifier = fit_classifier(
        train_df,
        settings.family,
        settings.features,
        weighted=weighted,
        seed=settings.seed,
    )
    return FraudModel(
        settings.family, datasets.scaling, classifier, settings.decision_threshold
    )


def _fit(split: Split, family: str, settings: Settings) -> FraudModel:
    model = fit_model(
        split.only("train"),
        family,
        settings.features,
        split.counts["train"],
        seed=settings.seed,
    )
    return replace(model, threshold=settings.decision_threshold)
