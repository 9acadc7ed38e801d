"""Model validation suite: data quality checks and studies of model performance and robustness."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe, materialize, run_concurrently
from rarelens.functions.outcomes import CONFUSION_CELLS
from rarelens.functions.values import is_complete
from rarelens.operators import studies
from rarelens.operators.curves import score_summary, threshold_at_recall
from rarelens.operators.decisions import calibration
from rarelens.operators.many_fits import FitSpec, fit_models
from rarelens.operators.noise import noise_robustness
from rarelens.operators.rows import filter_labelled
from rarelens.operators.sampling import draw_capped_samples, holdout_split
from rarelens.operators.scaling import Scaling
from rarelens.settings import DEFAULTS, Settings
from rarelens.sources.versions import new_version
from rarelens.stages.reports import (
    REPORT_METRIC_SCHEMA,
    ReportMetric,
    collect_report_metrics,
    write_report,
)
from rarelens.stages.validation import run_checks, build_trial_split


def validate_model(
    df: DataFrame, target: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the suite on a stored table with one row per id, and publish ``model_validation_report.json``.

    The result has one row per ``section``, ``subject`` and ``metric``. Data checks pass or fail and make the report's
    verdict; the studies only inform. A study that the table has too few frauds for is left out.
    """
    spark = df.sparkSession
    valid_df = filter_labelled(df).filter(is_complete(settings.features))
    sections = run_concurrently(
        spark,
        lambda: _compute_data_check_metrics(df, settings),
        lambda: _compute_cross_validation_metrics(valid_df, settings),
        lambda: _compute_holdout_metrics(valid_df, settings),
        lambda: _compute_learning_curve_metrics(valid_df, settings),
        lambda: _compute_importance_metrics(valid_df, settings),
    )
    metrics = list(chain(*sections))
    all_passed = all(metric.passed is not False for metric in metrics)
    with new_version(spark, target) as version_dir:
        entries = [metric.entry() for metric in metrics]
        write_report(
            spark,
            version_dir.path,
            "model_validation",
            entries,
            verdict=all_passed,
            family=settings.family,
        )
    return create_local_dataframe(spark, metrics, REPORT_METRIC_SCHEMA)


def _compute_data_check_metrics(
    df: DataFrame, settings: Settings
) -> list[ReportMetric]:
    return [
        ReportMetric(
            "data",
            row.subject,
            row.check_name,
            row.distance if row.observed is None else row.observed,
            row.passed,
        )
        for row in run_checks(df, build_trial_split(df, settings), settings)
    ]


def _sample_for_study(study: str, df: DataFrame, settings: Settings) -> DataFrame:
    if not settings.cap_studies:
        return df
    return materialize(
        draw_capped_samples(
            df, {study: settings.study_caps[study]}, settings.seed
        ).drop("study")
    )


def _compute_cross_validation_metrics(
    df: DataFrame, settings: Settings
) -> list[ReportMetric]:
    """Compute cross-validation and stability metrics. Without sample caps, CV reuses the first stability repeat."""

    def cross_validate(study: str, n_repeats: int) -> DataFrame:
        scores_df = studies.score_out_of_fold(
            _sample_for_study(study, df, settings), n_repeats, settings
        )
        return materialize(
            studies.compute_fold_metrics(scores_df, settings.decision_threshold)
        )

    repeated_cv_df = cross_validate("stability", settings.n_repeats)
    cv_df = (
        cross_validate("cv", 1)
        if settings.cap_studies
        else repeated_cv_df.filter("repeat_no = 0")
    )
    stability_df = studies.summarize_metric_stability(repeated_cv_df).orderBy("metric")
    return [
        *collect_report_metrics(
            cv_df.orderBy("fold"),
            "cross_validation",
            "fold {fold}",
            ["n_rows", *studies.FOLD_METRICS],
        ),
        *collect_report_metrics(
            stability_df,
            "stability",
            "{metric}",
            ["n_fits", "mean", "stddev", "min_value", "max_value"],
        ),
    ]


def _compute_holdout_metrics(df: DataFrame, settings: Settings) -> list[ReportMetric]:
    """Evaluate one model on a holdout set: cost, threshold at target recall, calibration and noise robustness."""
    split = holdout_split(df, settings.test_size, settings.seed)
    if not split.has_both_classes("train", "test"):
        return []
    train_df = split.only("train")
    test_df = split.only("test")
    score_fn = fit_models(
        train_df, [FitSpec(F.lit(True), split.counts["train"], F.lit(True))], settings
    )
    scores_df = materialize(score_fn(test_df).select("class", "amount", "score"))
    summary_df = score_summary(
        scores_df, (), settings.decision_threshold, settings.fp_cost_eur
    )
    recall_target_df = threshold_at_recall(scores_df, (), settings.target_recall)
    bins_df = materialize(calibration(scores_df, (), settings.calibration_bins))
    noise_df = noise_robustness(
        test_df,
        score_fn,
        Scaling.fit(train_df, settings.features),
        settings.noise_sigmas,
        settings.seed,
    )
    holdout_cols = [
        *CONFUSION_CELLS,
        *studies.FOLD_METRICS,
        "cost",
        "best_threshold",
        "best_cost",
    ]
    operating_point_cols = ["threshold", "fp", "precision", "recall"]
    calibration_cols = ["calibration_error", "brier"]
    return [
        *collect_report_metrics(summary_df, "holdout", "test", holdout_cols),
        *collect_report_metrics(
            recall_target_df,
            "recall_target",
            str(settings.target_recall),
            operating_point_cols,
        ),
        *collect_report_metrics(
            bins_df.orderBy("bin"),
            "calibration",
            "bin {bin}",
            ["n_rows", "mean_score", "fraud_rate"],
        ),
        *collect_report_metrics(
            bins_df.select(calibration_cols).distinct(),
            "calibration",
            "all",
            calibration_cols,
        ),
        *collect_report_metrics(
            noise_df.orderBy("sigma"),
            "noise",
            "sigma {sigma}",
            ["noisy_pr_auc", "pr_auc_drop"],
        ),
    ]


def _compute_learning_curve_metrics(
    df: DataFrame, settings: Settings
) -> list[ReportMetric]:
    curve_df = studies.learning_curve(df, settings).orderBy("train_pct")
    return collect_report_metrics(
        curve_df, "learning_curve", "{train_pct}%", ["n_train", "pr_auc"]
    )


def _compute_importance_metrics(
    df: DataFrame, settings: Settings
) -> list[ReportMetric]:
    importance_df = studies.compute_feature_importance(
        _sample_for_study("importance", df, settings), settings
    )
    return collect_report_metrics(
        importance_df, "importance", "{feature}", ["importance", "feature_rank"]
    )
