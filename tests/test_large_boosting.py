"""Compare gradient-boosted trees trained on binned blocks with Spark ML. All transactions are synthetic."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier

from rarelens.operators.training import fit_model
from rarelens.schema import FEATURES
from rarelens.sources.models import load_trees, save_model
from tests.helpers import make_synthetic_transactions, to_spark


def force_large_table_path(monkeypatch):
    monkeypatch.setattr("rarelens.operators.training.MAX_CACHED_BOOSTING_ROWS", 0)
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("Spark ML would cache the whole table"),
    )


def collect_scores(model, df):
    return model.score(df).select("id", "score").toPandas().sort_values("id").score


@pytest.mark.parametrize(
    ("weighted", "features"), [(True, FEATURES), (False, FEATURES[:4])]
)
def test_trees_match_spark_ml_with_identical_bins(
    spark, monkeypatch, target, weighted, features
):
    # Round the features so that each distinct value gets its own bin.
    df = to_spark(spark, make_synthetic_transactions(3000, 700).round())
    options = {
        "features": features,
        "weighted": weighted,
        "maxIter": 4,
        "minInstancesPerNode": 60,
    }
    save_model(spark, fit_model(df, "boosted", **options), target)
    expected, expected_trees = load_trees(spark, target)
    force_large_table_path(monkeypatch)
    save_model(spark, fit_model(df.repartition(3), "boosted", **options), target)
    actual, actual_trees = load_trees(spark, target)
    assert actual.classifier.totalNumNodes == expected.classifier.totalNumNodes > 60
    nodes = (
        [
            (node.weight, node.output)
            for tree in trees
            for _, node in sorted(tree.items())
        ]
        for trees in (actual_trees, expected_trees)
    )
    np.testing.assert_allclose(*nodes, atol=1e-9)
    np.testing.assert_allclose(
        *(model.classifier.featureImportances.toArray() for model in (actual, expected))
    )
    np.testing.assert_allclose(
        collect_scores(actual, df), collect_scores(expected, df), rtol=0, atol=1e-9
    )


def test_large_boosting_trains_on_all_rows_without_caching_table(
    spark, monkeypatch, target
):
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *_: pytest.fail("Spark ML would cache the whole table"),
    )
    df = spark.range(450_000).selectExpr(
        "id", "double(id % 10) as v1", "int(id % 10 = 9) as class"
    )
    save_model(spark, fit_model(df, "boosted", ["v1"], maxIter=2), target)
    model, trees = load_trees(spark, target)
    for tree in trees:
        assert [node.weight for _, node in sorted(tree.items())] == pytest.approx(
            [450_000, 225_000, 225_000]
        )
    assert len(trees) == 2 and list(
        collect_scores(model, df.where("id < 10")) > 0.5
    ) == [False] * 9 + [True]


def test_large_boosting_ignores_constant_features_and_rejects_missing_values(
    spark, monkeypatch
):
    force_large_table_path(monkeypatch)
    pdf = make_synthetic_transactions(40, 10).assign(**dict.fromkeys(FEATURES, 0.1))
    model = fit_model(to_spark(spark, pdf), "boosted", maxIter=3)
    assert model.classifier.totalNumNodes == 3
    np.testing.assert_allclose(collect_scores(model, to_spark(spark, pdf)), 0.5)
    with pytest.raises(Exception, match="miss no feature"):
        fit_model(to_spark(spark, pdf.assign(v9=np.inf)), "boosted")


@pytest.mark.parametrize("parameters", [{"subsamplingRate": 0.5}, {"maxDepth": 8}])
def test_unsupported_boosting_parameters_fall_back_to_spark_ml(
    spark, monkeypatch, parameters
):
    force_large_table_path(monkeypatch)
    monkeypatch.setattr(GBTClassifier, "fit", lambda *_: "by Spark ML")
    assert (
        fit_model(
            to_spark(spark, make_synthetic_transactions(40, 10)),
            "boosted",
            **parameters,
        ).classifier
        == "by Spark ML"
    )
