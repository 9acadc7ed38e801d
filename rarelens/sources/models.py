"""Saving and loading fitted models and scaling statistics.

A saved model is a folder containing the classifier in Spark ML's native format and a JSON metadata file with its
family, threshold and scaling statistics. Nothing is pickled, so loading a model executes no stored code.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import collect_summary
from rarelens.operators.scaling import Scaling
from rarelens.operators.training import FraudModel, get_model_family
from rarelens.operators.tree_explanations import Node, Tree
from rarelens.sources.json_files import read_json_document, write_json_document
from rarelens.sources.versions import current_version, new_version


def write_scaling(spark: SparkSession, scaling: Scaling, folder: str) -> None:
    """Write scaling statistics to an uncommitted version folder."""
    write_json_document(spark, f"{folder}/scaling.json", asdict(scaling))


def save_scaling(spark: SparkSession, scaling: Scaling, target: str) -> None:
    """Overwrite the scaling statistics at ``target``."""
    with new_version(spark, target) as folder:
        write_scaling(spark, scaling, folder.path)


def load_scaling(spark: SparkSession, target: str) -> Scaling:
    """Load the scaling statistics from the current version of ``target``."""
    return Scaling(
        **read_json_document(spark, f"{current_version(spark, target)}/scaling.json")
    )


def write_model(spark: SparkSession, model: FraudModel, folder: str) -> None:
    """Write a model to an uncommitted version folder, so it is committed together with that version's results."""
    model.classifier.save(f"{folder}/classifier")
    metadata = {
        "family": model.family,
        "threshold": model.threshold,
        "scaling": asdict(model.scaling),
    }
    write_json_document(spark, f"{folder}/model.json", metadata)


def save_model(spark: SparkSession, model: FraudModel, target: str) -> None:
    """Atomically overwrite the model at ``target``, creating any missing folders."""
    with new_version(spark, target) as folder:
        write_model(spark, model, folder.path)


def load_model(spark: SparkSession, target: str) -> FraudModel:
    """Load the model from the current version of ``target``. Raises ``FileNotFoundError`` if there is none."""
    return _read_model(spark, current_version(spark, target))


def score_saved_model(df: DataFrame, target: str) -> DataFrame:
    """Add a ``score`` from the model at ``target``, and ``flagged`` for scores at or above its threshold.

    Both columns are null for rows with a missing feature. Supports streaming DataFrames.
    """
    model = load_model(df.sparkSession, target)
    return model.score(df).withColumn("flagged", F.col("score") >= model.threshold)


def load_trees(spark: SparkSession, target: str) -> tuple[FraudModel, list[Tree]]:
    """Load a random forest or gradient-boosted model together with its trees.

    A row's leaf outputs sum to its fraud probability for a forest, and to its log-odds for a boosted model.
    """
    folder = current_version(spark, target)
    model = _read_model(spark, folder)
    if not get_model_family(model.family).has_trees:
        raise ValueError(
            f"The model at {target} is of family {model.family!r}, which has no trees"
        )
    tree_weights = model.classifier.treeWeights
    trees: list[dict[int, Node]] = [{} for _ in tree_weights]
    for tree_id, node in collect_summary(
        spark.read.parquet(f"{folder}/classifier/data").select("treeID", "nodeData")
    ):
        if model.family == "forest":
            weight = sum(node.impurityStats)
            trees[tree_id][node.id] = _build_node(
                node, weight, node.impurityStats[1] / weight / len(tree_weights)
            )
        else:
            trees[tree_id][node.id] = _build_node(
                node, node.impurityStats[0], 2 * tree_weights[tree_id] * node.prediction
            )
    return model, trees


def _read_model(spark: SparkSession, folder: str) -> FraudModel:
    metadata = read_json_document(spark, f"{folder}/model.json")
    classifier = get_model_family(metadata["family"]).model.load(f"{folder}/classifier")
    return FraudModel(
        metadata["family"],
        Scaling(**metadata["scaling"]),
        classifier,
        metadata["threshold"],
    )


def _build_node(node_data: Row, weight: float, output: float) -> Node:
    if node_data.leftChild < 0:
        return Node(weight, output)
    split = node_data["split"]
    (threshold,) = split.leftCategoriesOrThreshold
    return Node(
        weight,
        output,
        split.featureIndex,
        threshold,
        node_data.leftChild,
        node_data.rightChild,
    )
