"""Tree explanations match exact Shapley values and sum to the Spark ML prediction."""

import math
from itertools import permutations

import numpy as np
import pytest

from rarelens.operators.training import fit_model
from rarelens.operators.tree_explanations import explain_with_trees
from rarelens.sources.models import load_trees, save_model
from rarelens.sources.tables import read_table
from tests.helpers import make_synthetic_transactions, to_spark

FEATURE_SUBSET = ["v1", "v2", "v3", "amount"]


def expected_output(tree, node_id, values, coalition):
    """Return a tree's expected output given the features in `coalition`, marginalising the rest by training weight."""
    node = tree[node_id]
    if node.left is None:
        return node.output
    if node.feature in coalition:
        return expected_output(
            tree,
            node.left if values[node.feature] <= node.threshold else node.right,
            values,
            coalition,
        )
    children = (node.left, node.right)
    return sum(
        tree[child].weight
        / node.weight
        * expected_output(tree, child, values, coalition)
        for child in children
    )


def shapley_values(trees, values):
    contributions = np.zeros(len(values))
    for order in permutations(range(len(values))):
        coalition_outputs = [
            sum(expected_output(tree, 0, values, order[:n]) for tree in trees)
            for n in range(len(values) + 1)
        ]
        contributions[list(order)] += np.diff(coalition_outputs)
    return contributions / math.factorial(len(values))


@pytest.mark.parametrize(
    ("family", "size"), [("forest", {"numTrees": 4}), ("boosted", {"maxIter": 4})]
)
def test_contributions_match_brute_force_shapley_values(spark, target, family, size):
    pdf = make_synthetic_transactions(400, 100, FEATURE_SUBSET)
    save_model(
        spark, fit_model(to_spark(spark, pdf), family, FEATURE_SUBSET, **size), target
    )
    model, trees = load_trees(spark, target)
    sample_df = to_spark(spark, pdf.sample(12, random_state=0))

    explanations = (
        explain_with_trees(sample_df, trees, model.scaling)
        .toPandas()
        .set_index(["id", "feature"])
        .sort_index()
    )
    for row in model.scaling.apply(model.score(sample_df)).collect():
        explanation = explanations.loc[row.id].loc[FEATURE_SUBSET]
        np.testing.assert_allclose(
            explanation.contribution,
            shapley_values(trees, [row[name] for name in FEATURE_SUBSET]),
            atol=1e-12,
        )
        probability = (
            explanation.output
            if family == "forest"
            else 1 / (1 + np.exp(-explanation.output))
        )
        np.testing.assert_allclose(probability, row.score, atol=1e-9)


def test_load_trees_rejects_non_tree_model(spark, target):
    save_model(
        spark,
        fit_model(
            to_spark(spark, make_synthetic_transactions(40, 10, FEATURE_SUBSET)),
            "logistic",
            FEATURE_SUBSET,
        ),
        target,
    )
    with pytest.raises(ValueError, match="no trees"):
        load_trees(spark, target)
