"""Models meet holdout quality thresholds, fit on training rows only, and round-trip through save and load."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from rarelens.operators.sampling import Split, holdout_split, three_way_split
from rarelens.operators.training import (
    MODEL_FAMILIES,
    NotConvergedError,
    fit_model,
    fit_logistic_coefficients,
)
from rarelens.plans import training
from rarelens.schema import FEATURES
from rarelens.sources.models import load_model, save_model, score_saved_model
from rarelens.stages.training import train_and_score, train_and_select
from tests.helpers import (
    assert_same_rows,
    average_precision,
    write_transactions_folder,
    percent_of_half_up,
    make_synthetic_transactions,
    read_modelling_frame,
    get_published_folder,
    read_report,
    to_spark,
)

COLUMNS = list(FEATURES)


@pytest.mark.parametrize("family", ["logistic", "forest", "boosted"])
def test_each_family_meets_min_holdout_pr_auc_and_is_saved(
    spark, data_dir, target, family
):
    pdf = read_modelling_frame(data_dir)
    scores = (
        getattr(training, f"train_{family}")(spark, data_dir, target)
        .toPandas()
        .set_index("id")
        .sort_index()
    )
    test = scores[scores.split == "test"]
    assert list(scores.index) == list(pdf.index)
    assert (
        test["class"].value_counts().to_dict()
        == percent_of_half_up(pdf["class"].value_counts(), 20).to_dict()
    )
    assert scores.score.between(0, 1).all()
    assert average_precision(test["class"], test.score) >= 0.4

    reloaded_scores = (
        load_model(spark, target)
        .score(to_spark(spark, pdf[COLUMNS].reset_index()))
        .orderBy("id")
    )
    np.testing.assert_allclose(
        reloaded_scores.select("score").toPandas().score,
        scores.score,
        rtol=0,
        atol=1e-12,
    )


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path):
    split = holdout_split(to_spark(spark, make_synthetic_transactions(200, 40)))
    original_pdf = split.rows.toPandas()
    perturbed_pdf = original_pdf.copy()
    perturbed_pdf.loc[perturbed_pdf.split == "test", COLUMNS] = 1e6
    original_scores, perturbed_scores = (
        train_and_score(
            Split(to_spark(spark, pdf), split.counts), "logistic", str(tmp_path)
        ).where("split = 'train'")
        for pdf in (original_pdf, perturbed_pdf)
    )
    assert_same_rows(perturbed_scores.collect(), original_scores.collect())


@pytest.mark.parametrize("family", ["forest", "boosted"])
def test_tree_models_train_on_all_rows_with_bounded_partition_size(
    spark, monkeypatch, family
):
    monkeypatch.setattr("rarelens.operators.training.TREE_ROWS_PER_TASK", 100)
    monkeypatch.setattr(MODEL_FAMILIES[family].estimator, "fit", lambda _, df: df)
    train_df = fit_model(
        to_spark(spark, make_synthetic_transactions(2000, 50)).coalesce(1), family
    ).classifier
    partition_sizes = (
        train_df.selectExpr("spark_partition_id() as task")
        .toPandas()
        .task.value_counts()
    )
    assert partition_sizes.sum() == 2050 and partition_sizes.max() <= 100


def newton_minimiser(pdf):
    """Return the coefficients that minimise the class-weighted, L2-regularised log loss, with the intercept last."""
    scaled = (pdf[COLUMNS] - pdf[COLUMNS].mean()) / pdf[COLUMNS].std().round(
        12
    ).replace(0, np.inf)
    design = scaled.assign(intercept=1.0).to_numpy()
    labels = pdf["class"].to_numpy()
    weights = 0.5 / np.bincount(labels)[labels]
    ridge = np.diag([0.001] * len(COLUMNS) + [0])
    coefficients = np.zeros(design.shape[1])
    for _ in range(100):
        probs = 1 / (1 + np.exp(-design @ coefficients))
        gradient = design.T @ (weights * (probs - labels)) + ridge @ coefficients
        coefficients -= (
            np.linalg.solve(
                design.T * (weights * probs * (1 - probs)) @ design + ridge, gradient
            )
            / 2
        )
    return coefficients


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_coefficients_match_newtons_method(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pdf = read_modelling_frame(folder)
    terms = training.logistic_coefficients(spark, folder).toPandas()
    assert list(terms.term) == [*COLUMNS, "intercept"]
    assert set(terms.n_rows) == {len(pdf)}
    np.testing.assert_allclose(
        terms[["center", "scale"]][:-1], pdf[COLUMNS].agg(["mean", "std"]).T, atol=1e-9
    )
    np.testing.assert_allclose(terms.coefficient, newton_minimiser(pdf), atol=2e-4)


def test_fit_raises_when_not_converged(spark):
    with pytest.raises(NotConvergedError):
        fit_logistic_coefficients(
            to_spark(spark, make_synthetic_transactions(200, 40)), max_iterations=2
        )


def test_family_with_best_validation_pr_auc_is_saved(spark, data_dir, target):
    comparison = (
        training.train_and_select_model(spark, data_dir, target)
        .toPandas()
        .set_index("family")
    )
    assert list(comparison.index) == ["logistic", "forest", "boosted"]
    assert set(comparison.n_train + comparison.n_val + comparison.n_test) == {
        len(read_modelling_frame(data_dir))
    }
    assert (comparison.test_pr_auc >= 0.3).all()
    for (family, split), group in pd.read_parquet(
        get_published_folder(spark, target) / "scores"
    ).groupby(["family", "split"]):
        assert comparison.at[family, f"n_{split}"] == len(group)
        assert comparison.at[family, f"{split}_pr_auc"] == pytest.approx(
            average_precision(group["class"], group.score)
        )
    best = comparison.val_pr_auc.idxmax()
    assert list(comparison[comparison.chosen].index) == [best]
    assert (
        load_model(spark, target).family
        == read_report(spark, target, "training_report.json")["chosen"]
        == best
    )


def test_model_selection_does_not_cache_large_tables_for_tree_models(
    spark, monkeypatch, target
):
    for family, limit in (
        ("forest", "MAX_CACHED_FOREST_ROWS"),
        ("boosted", "MAX_CACHED_BOOSTING_ROWS"),
    ):
        monkeypatch.setattr(f"rarelens.operators.training.{limit}", 100)
        monkeypatch.setattr(
            MODEL_FAMILIES[family].estimator,
            "fit",
            lambda *_: pytest.fail("The table would be cached"),
        )
    # A single split separates the classes in this synthetic data, so every tree stops growing early.
    pdf = make_synthetic_transactions(300, 100)
    pdf[COLUMNS] = pdf[["class"] * len(COLUMNS)].to_numpy(float)
    comparison = train_and_select(
        three_way_split(to_spark(spark, pdf).coalesce(1)), target, ["boosted", "forest"]
    )
    assert comparison.collect() == [
        ("boosted", 280, 60, 60, 1, 1, True),
        ("forest", 280, 60, 60, 1, 1, False),
    ]
    assert load_model(spark, target).classifier.treeWeights == [1] + [0.25] * 24


def test_model_selection_fails_fast_on_unknown_family(spark, target):
    with pytest.raises(ValueError, match="'neural'"):
        train_and_select(Split(spark.range(1), {}), target, ["logistic", "neural"])


def test_reloaded_model_produces_identical_scores(spark, data_dir):
    scores = training.save_reload_model(spark, data_dir).toPandas()
    assert sorted(scores.id) == list(read_modelling_frame(data_dir).index)
    np.testing.assert_array_equal(scores.score, scores.reloaded_score)
    assert average_precision(scores["class"], scores.reloaded_score) >= 0.4


def test_load_model_returns_latest_save_and_raises_if_missing(spark, target):
    with pytest.raises(FileNotFoundError, match=target):
        load_model(spark, target)
    for seed in (1, 2):
        model = fit_model(
            to_spark(spark, make_synthetic_transactions(50, 10, seed=seed))
        )
        save_model(spark, model, target)
        assert load_model(spark, target).scaling == model.scaling


def test_score_is_null_for_missing_or_infinite_feature(spark):
    pdf = make_synthetic_transactions(50, 10)
    scored_df = fit_model(to_spark(spark, pdf)).score(
        to_spark(spark, pdf.head(3).assign(v9=[1, None, np.inf]))
    )
    assert [row.score is None for row in scored_df.collect()] == [False, True, True]


def test_saved_model_flags_rows_using_stored_threshold(spark, target):
    df = to_spark(spark, make_synthetic_transactions(50, 10))
    model = fit_model(df)
    third_highest = sorted(row.score for row in model.score(df).collect())[-3]
    save_model(spark, replace(model, threshold=third_highest), target)
    assert score_saved_model(df, target).where("flagged").count() == 3


@pytest.mark.parametrize("family", ["logistic", "forest", "boosted"])
def test_constant_features_produce_constant_score(spark, family):
    df = to_spark(
        spark, make_synthetic_transactions(40, 10).assign(**dict.fromkeys(COLUMNS, 0.1))
    )
    (score,) = {row.score for row in fit_model(df, family).score(df).collect()}
    assert score == pytest.approx(0.5, abs=0.1)


@pytest.mark.parametrize(
    ("job", "n_frauds"),
    [
        (training.train_logistic, 0),
        (training.logistic_coefficients, 0),
        (training.save_reload_model, 0),
        (training.feature_importance, 0),
        (training.train_and_select_model, 3),
        (training.cross_validate, 4),
        (training.model_stability, 4),
        (training.compare_imbalance, 4),
    ],
)
def test_job_returns_empty_result_with_too_few_frauds(spark, tmp_path, job, n_frauds):
    assert job(
        spark,
        write_transactions_folder(tmp_path, make_synthetic_transactions(40, n_frauds)),
    ).isEmpty()
