"""Jobs that train models and study them, on the labelled transactions that miss no feature."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarelens.execution import (
    create_local_dataframe,
    resolve_output_folder,
    releases_scratch,
    scratch_scope,
)
from rarelens.operators import studies, training
from rarelens.operators.rows import count_classes
from rarelens.operators.sampling import holdout_split, three_way_split
from rarelens.plans.inputs import materialize_modelling_rows
from rarelens.settings import DEFAULTS
from rarelens.sources.models import load_model, save_model
from rarelens.sources.versions import overwrite_table, new_version
from rarelens.stages.reports import collect_report_metrics, write_report
from rarelens.stages.training import train_and_score, train_and_select


def train_logistic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a class-weighted logistic regression, and score the training and holdout sets."""
    return _train_model_family(spark, data_dir, "logistic", output)


def train_forest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save a class-weighted random forest, and score the training and holdout sets."""
    return _train_model_family(spark, data_dir, "forest", output)


def train_boosted(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save class-weighted gradient-boosted trees, and score the training and holdout sets."""
    return _train_model_family(spark, data_dir, "boosted", output)


def _train_model_family(
    spark: SparkSession, data_dir: str, family: str, output: str | None
) -> DataFrame:
    split = holdout_split(materialize_modelling_rows(spark, data_dir))
    return train_and_score(
        split, family, resolve_output_folder(spark, output, f"train_{family}")
    )


@scratch_scope()
def train_and_select_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit logistic, forest and boosted models, and save the one with the best validation PR-AUC."""
    split = three_way_split(materialize_modelling_rows(spark, data_dir))
    return train_and_select(
        split, resolve_output_folder(spark, output, "train_and_select_model")
    )


@scratch_scope()
def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the class-weighted logistic model on all rows to convergence, and return its coefficients."""
    return training.fit_logistic_coefficients(
        materialize_modelling_rows(spark, data_dir)
    )


def save_reload_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit, save and reload a model, then score every row with both the original and the reloaded model."""
    df = materialize_modelling_rows(spark, data_dir)
    class_counts = count_classes(df)
    if not all(class_counts.values()):
        return create_local_dataframe(
            spark, [], "id bigint, class int, score double, reloaded_score double"
        )
    model_path = resolve_output_folder(spark, output, "save_reload_model")
    model = training.fit_model(df, counts=class_counts)
    save_model(spark, model, model_path)
    reloaded_scores_df = (
        load_model(spark, model_path)
        .score(df)
        .withColumnRenamed("score", "reloaded_score")
    )
    return model.score(reloaded_scores_df).select(
        "id", "class", "score", "reloaded_score"
    )


@releases_scratch
def cross_validate(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run stratified five-fold cross-validation, write the out-of-fold scores and return per-fold metrics."""
    with scratch_scope():
        scores_df = studies.score_out_of_fold(
            materialize_modelling_rows(spark, data_dir)
        )
        saved_scores_df = overwrite_table(
            scores_df, resolve_output_folder(spark, output, "cross_validate")
        )
    return studies.compute_fold_metrics(saved_scores_df).drop("repeat_no")


@scratch_scope()
def model_stability(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Summarize metric variation over three cross-validation repeats, and write the per-fold metrics."""
    scores_df = studies.score_out_of_fold(
        materialize_modelling_rows(spark, data_dir), DEFAULTS.n_repeats
    )
    return studies.summarize_metric_stability(
        overwrite_table(
            studies.compute_fold_metrics(scores_df),
            resolve_output_folder(spark, output, "model_stability"),
        )
    )


@scratch_scope()
def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute holdout PR-AUC at increasing training set sizes to show whether more data would help."""
    return studies.learning_curve(materialize_modelling_rows(spark, data_dir))


@scratch_scope()
def feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank features by importance in a 50-tree random forest, and write the ranking as a report."""
    importance_df = studies.compute_feature_importance(
        materialize_modelling_rows(spark, data_dir)
    )
    metrics = collect_report_metrics(
        importance_df, "importance", "{feature}", ["importance", "feature_rank"]
    )
    with new_version(
        spark, resolve_output_folder(spark, output, "feature_importance")
    ) as version:
        write_report(
            spark, version.path, "importance", [metric.entry() for metric in metrics]
        )
    return importance_df


@releases_scratch
def compare_imbalance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare no rebalancing, class weights, downsampling and SMOTE on one holdout set, and write the test scores."""
    with scratch_scope():
        scores_df = studies.score_treatments(
            holdout_split(materialize_modelling_rows(spark, data_dir))
        )
        saved_scores_df = overwrite_table(
            scores_df, resolve_output_folder(spark, output, "compare_imbalance")
        )
    return studies.compare_treatments(saved_scores_df)
