"""Model study metrics match the underlying scores and meet the expected quality thresholds."""

import numpy as np
import pandas as pd
import pytest
from rarelens.plans import training
from rarelens.schema import FEATURES
from rarelens.sources.versions import read_published
from tests.helpers import (
    average_precision,
    write_transactions_folder,
    percent_of_half_up,
    make_synthetic_transactions,
    read_modelling_frame,
    read_report,
)

COLUMNS = list(FEATURES)


def count_flagged_by_class(scores):
    """Return the true positive and false positive counts at a threshold of 0.5."""
    flagged = scores.loc[scores.score >= 0.5, "class"]
    return flagged.sum(), len(flagged) - flagged.sum()


def test_cross_validation_metrics_match_out_of_fold_scores(spark, data_dir, target):
    folds = (
        training.cross_validate(spark, data_dir, target).toPandas().set_index("fold")
    )
    scores = read_published(spark, target).toPandas()
    assert sorted(scores.id) == list(read_modelling_frame(data_dir).index)
    assert sorted(folds.index) == [0, 1, 2, 3, 4]
    for fold, group in scores.groupby("fold"):
        (tp, fp), n_frauds = count_flagged_by_class(group), group["class"].sum()
        precision_recall_f1 = (
            tp / (tp + fp),
            tp / n_frauds,
            2 * tp / (tp + fp + n_frauds),
        )
        expected = [
            len(group),
            n_frauds,
            tp,
            fp,
            *precision_recall_f1,
            average_precision(group["class"], group.score),
        ]
        assert list(folds.loc[fold]) == pytest.approx(expected)
    assert folds.pr_auc.mean() >= 0.4 and folds.recall.mean() >= 0.6


def test_cross_validation_pr_auc_is_low_for_random_labels(spark, tmp_path):
    pdf = make_synthetic_transactions(45, 15).assign(v1=0.0, v2=0.0)
    assert (
        training.cross_validate(spark, write_transactions_folder(tmp_path, pdf))
        .toPandas()
        .pr_auc.mean()
        < 0.7
    )


def test_stability_summary_matches_published_fold_metrics(spark, data_dir, target):
    summary = (
        training.model_stability(spark, data_dir, target).toPandas().set_index("metric")
    )
    fold_metrics = read_published(spark, target).toPandas()
    assert len(fold_metrics.groupby(["repeat_no", "fold"])) == 15
    for metric in ("precision", "recall", "f1", "pr_auc"):
        expected = [
            len(read_modelling_frame(data_dir)),
            15,
            *fold_metrics[metric].agg(["mean", "std", "min", "max"]),
        ]
        assert list(summary.loc[metric]) == pytest.approx(expected)
    assert (
        summary.at["pr_auc", "mean"] >= 0.4 and 0 < summary.at["pr_auc", "stddev"] < 0.2
    )


def test_learning_curve_samples_have_exact_sizes(spark, any_dir, data_dir):
    class_counts = np.bincount(read_modelling_frame(any_dir)["class"], minlength=2)
    curve = training.learning_curve(spark, any_dir).orderBy("train_pct").collect()
    assert [row.train_pct for row in curve] == [5, 10, 20, 40, 60, 80, 100]
    for row in curve:
        test_counts = percent_of_half_up(class_counts, 20)
        train_counts = percent_of_half_up(class_counts - test_counts, row.train_pct)
        assert (row.n_train, row.n_train_frauds, row.n_test) == (
            train_counts.sum(),
            train_counts[1],
            test_counts.sum(),
        )
        assert (row.pr_auc is not None) == (train_counts.all() and test_counts.all())
    if any_dir == data_dir:
        assert curve[-1].pr_auc >= max(0.4, curve[0].pr_auc)


def test_learning_curve_pr_auc_is_null_for_samples_without_frauds(spark, tmp_path):
    curve = training.learning_curve(
        spark, write_transactions_folder(tmp_path, make_synthetic_transactions(100, 5))
    )
    assert sorted(row.train_pct for row in curve.collect() if row.pr_auc is None) == [
        5,
        10,
    ]


def test_features_correlated_with_fraud_rank_high_in_importance(
    spark, data_dir, target
):
    pdf = read_modelling_frame(data_dir)
    ranking = training.feature_importance(spark, data_dir, target).toPandas()
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.sort_values("feature_rank").importance.is_monotonic_decreasing
    most_correlated = pdf[COLUMNS].corrwith(pdf["class"]).abs().nlargest(3).index
    assert ranking.set_index("feature").feature_rank[most_correlated].max() <= 7
    assert len(
        read_report(spark, target, "importance_report.json")["metrics"]
    ) == 2 * len(COLUMNS)


def test_constant_feature_has_zero_importance(spark, awkward_dir):
    assert (
        training.feature_importance(spark, awkward_dir)
        .where("feature = 'v3'")
        .first()
        .importance
        == 0
    )


def test_imbalance_treatments_share_same_unmodified_holdout(spark, data_dir, target):
    results = (
        training.compare_imbalance(spark, data_dir, target)
        .toPandas()
        .set_index("treatment")
    )
    pdf = read_modelling_frame(data_dir)
    n_genuine, n_frauds = (
        size - percent_of_half_up(size, 20) for size in np.bincount(pdf["class"])
    )
    assert results[["n_train", "n_train_frauds"]].T.to_dict("list") == {
        "none": [n_genuine + n_frauds, n_frauds],
        "class_weights": [n_genuine + n_frauds, n_frauds],
        "downsample": [2 * n_frauds, n_frauds],
        "smote": [2 * n_genuine, n_genuine],
    }
    scores = read_published(spark, target).toPandas()
    assert set(scores.id.value_counts()) == {4}
    for treatment, group in scores.groupby("treatment"):
        (tp, fp), missed_amount = (
            count_flagged_by_class(group),
            pdf.amount[group.id[(group["class"] == 1) & (group.score < 0.5)]].sum(),
        )
        pr_auc = average_precision(group["class"], group.score)
        expected = [
            len(pdf) - n_genuine - n_frauds,
            tp,
            fp,
            3 * fp + missed_amount,
            pr_auc,
        ]
        assert list(results.loc[treatment, "n_test":]) == pytest.approx(expected)
    assert (results.pr_auc >= 0.3).all() and results.tp.idxmin() == "none"
