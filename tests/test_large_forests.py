"""Compare random forests trained on binned blocks with Spark ML. All transactions are synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import RandomForestClassifier

from rarelens.operators.studies import compute_feature_importance
from rarelens.operators.training import fit_model
from rarelens.schema import FEATURES
from rarelens.sources.models import load_trees, save_model
from tests.helpers import average_precision, make_synthetic_transactions, to_spark


def force_large_table_path(monkeypatch):
    monkeypatch.setattr("rarelens.operators.training.MAX_CACHED_FOREST_ROWS", 0)
    monkeypatch.setattr(
        RandomForestClassifier,
        "fit",
        lambda *_: pytest.fail("Spark ML would cache the whole table"),
    )


def collect_scores(model, df):
    return model.score(df).select("id", "class", "score").toPandas().sort_values("id")


@pytest.mark.parametrize("weighted", [True, False])
def test_tree_matches_spark_ml_without_random_sampling(spark, monkeypatch, weighted):
    # Round the features so that each distinct value gets its own bin.
    df = to_spark(spark, make_synthetic_transactions(3000, 700).round())
    options = {
        "weighted": weighted,
        "numTrees": 1,
        "bootstrap": False,
        "maxDepth": 5,
        "minInstancesPerNode": 25,
    }
    expected = fit_model(df, "forest", **options)
    force_large_table_path(monkeypatch)
    actual = fit_model(df.repartition(3), "forest", **options)
    assert actual.classifier.totalNumNodes == expected.classifier.totalNumNodes > 10
    np.testing.assert_allclose(
        *(model.classifier.featureImportances.toArray() for model in (actual, expected))
    )
    np.testing.assert_allclose(
        collect_scores(actual, df).score, collect_scores(expected, df).score, atol=1e-9
    )


def test_large_forest_samples_from_all_rows_and_matches_spark_ml_average_precision(
    spark, monkeypatch, target
):
    train_df, test_df = (
        to_spark(spark, make_synthetic_transactions(6000, 400, seed=seed))
        for seed in (1, 2)
    )
    expected = collect_scores(fit_model(train_df, "forest"), test_df)
    force_large_table_path(monkeypatch)
    monkeypatch.setattr("rarelens.operators.large_forests.INSPECTED_PER_CLASS", 1000)
    save_model(spark, fit_model(train_df.repartition(3), "forest"), target)
    model, trees = load_trees(spark, target)
    actual = collect_scores(model, test_df)
    assert len({frozenset(tree.values()) for tree in trees}) == 50
    assert np.mean([tree[0].weight for tree in trees]) == pytest.approx(6400, rel=0.02)
    assert max(tree.depth for tree in model.classifier.trees) == 8
    assert np.corrcoef(actual.score, expected.score)[0, 1] > 0.95
    actual_ap, expected_ap = (
        average_precision(scores["class"], scores.score)
        for scores in (actual, expected)
    )
    assert actual_ap == pytest.approx(expected_ap, abs=0.04)


def test_large_forest_importances_are_deterministic_and_zero_for_constant_feature(
    spark, monkeypatch
):
    force_large_table_path(monkeypatch)
    df = to_spark(spark, make_synthetic_transactions(500, 100).assign(v3=7.0))
    ranking, rerun_ranking = (
        compute_feature_importance(df).toPandas().set_index("feature") for _ in range(2)
    )
    assert ranking.equals(rerun_ranking) and set(ranking.index[:2]) == {"v1", "v2"}
    assert (
        ranking.importance.sum() == pytest.approx(1) and ranking.importance["v3"] == 0
    )


def test_large_forest_ignores_constant_features_and_rejects_missing_values(
    spark, monkeypatch
):
    force_large_table_path(monkeypatch)
    pdf = make_synthetic_transactions(40, 10).assign(**dict.fromkeys(FEATURES, 0.1))
    assert (
        fit_model(to_spark(spark, pdf), "forest", maxDepth=2).classifier.totalNumNodes
        == 50
    )
    with pytest.raises(Exception, match="miss no feature"):
        fit_model(to_spark(spark, pdf.assign(v9=np.inf)), "forest")


@pytest.mark.parametrize("parameters", [{"impurity": "entropy"}, {"maxDepth": 20}])
def test_unsupported_forest_parameters_fall_back_to_spark_ml(
    spark, monkeypatch, parameters
):
    force_large_table_path(monkeypatch)
    monkeypatch.setattr(RandomForestClassifier, "fit", lambda *_: "by Spark ML")
    assert (
        fit_model(
            to_spark(spark, make_synthetic_transactions(40, 10)), "forest", **parameters
        ).classifier
        == "by Spark ML"
    )
