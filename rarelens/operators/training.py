"""Training and scoring of class-weighted classifiers with Spark ML."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe
from rarelens.functions.values import feature_array, is_complete
from rarelens.operators.large_boosting import boost_trees, supports_boosting
from rarelens.operators.large_forests import supports_forest, grow_forest
from rarelens.operators.rebalancing import class_weight
from rarelens.operators.rows import ClassCounts, count_classes
from rarelens.operators.scaling import Scaling
from rarelens.schema import FEATURES
from rarelens.settings import DEFAULTS

# Spark ML caches a tree model's training rows at several times their stored size, and rescans them for every level.
TREE_ROWS_PER_TASK = 400_000

# Above these row counts, forests and boosted trees are trained from materialized binned features instead.
MAX_CACHED_FOREST_ROWS = 400_000
MAX_CACHED_BOOSTING_ROWS = 400_000


@dataclass(frozen=True)
class ModelFamily:
    """A classifier type and its default hyperparameters."""

    estimator: type[Estimator]
    model: type[Model]
    parameters: dict[str, Any]

    @property
    def has_trees(self) -> bool:
        """Whether the model is tree-based. Trees only compare values, so they need no feature scaling."""
        return hasattr(self.model, "trees")


MODEL_FAMILIES = {
    "logistic": ModelFamily(
        LogisticRegression, LogisticRegressionModel, {"regParam": 0.001, "tol": 1e-4}
    ),
    "forest": ModelFamily(
        RandomForestClassifier,
        RandomForestClassificationModel,
        {"numTrees": 50, "maxDepth": 8, "minInstancesPerNode": 10},
    ),
    "boosted": ModelFamily(
        GBTClassifier,
        GBTClassificationModel,
        {"maxIter": 25, "maxDepth": 4, "stepSize": 0.25, "minInstancesPerNode": 20},
    ),
}


class NotConvergedError(RuntimeError):
    """Raised when training reaches the iteration limit before converging."""


@dataclass(frozen=True)
class FraudModel:
    """A fitted classifier with its feature scaling and decision threshold. Rows with score >= threshold are flagged."""

    family: str
    scaling: Scaling
    classifier: Model
    threshold: float = DEFAULTS.decision_threshold

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, the fraud probability, to unscaled rows. The score is null when a feature is missing."""
        n_features = len(self.scaling.features)
        checked_df = df.withColumn("_complete", is_complete(self.scaling.features))
        placeholder = F.array_repeat(F.lit(0.0), n_features)
        scaled_features = F.when(
            F.col("_complete"), self.scaling.scaled_array()
        ).otherwise(placeholder)
        predictions_df = self.classifier.transform(
            checked_df.select("*", _to_feature_vector(scaled_features, n_features))
        )
        score = F.when(F.col("_complete"), vector_to_array("probability")[1])
        return predictions_df.select(*df.columns, score.alias("score"))


def get_model_family(name: str) -> ModelFamily:
    """Look up a model family by name, raising ``ValueError`` if it is unknown."""
    if name not in MODEL_FAMILIES:
        raise ValueError(
            f"Unknown model family {name!r}; choose from {', '.join(MODEL_FAMILIES)}"
        )
    return MODEL_FAMILIES[name]


def fit_model(
    df: DataFrame,
    family: str = DEFAULTS.family,
    features: Sequence[str] = FEATURES,
    counts: ClassCounts | None = None,
    weighted: bool = True,
    seed: int = DEFAULTS.seed,
    **parameters: Any,
) -> FraudModel:
    """Learn scaling, class weights and a classifier from labelled rows that miss no feature, and from them alone.

    ``parameters`` go to the Spark ML estimator in place of the family's defaults.
    """
    scaling = (
        Scaling.identity(features)
        if get_model_family(family).has_trees
        else Scaling.fit(df, features)
    )
    scaled_df = scaling.apply(df, complete=True)
    return FraudModel(
        family,
        scaling,
        fit_classifier(
            scaled_df, family, features, counts, weighted, seed, **parameters
        ),
    )


def fit_classifier(
    df: DataFrame,
    family: str,
    features: Sequence[str],
    counts: ClassCounts | None = None,
    weighted: bool = True,
    seed: int = DEFAULTS.seed,
    **parameters: Any,
) -> Model:
    """Fit a classifier without scaling the features. If ``weighted``, both classes get the same total weight."""
    model_family = get_model_family(family)
    counts = counts or count_classes(df)
    if not all(counts.values()):
        raise ValueError(
            f"Training needs rows of both classes, but their counts are {counts}"
        )
    estimator = model_family.estimator(
        weightCol="weight", **(model_family.parameters | parameters)
    )
    if estimator.hasParam("seed"):
        estimator.setSeed(seed)
    if (
        family == "forest"
        and sum(counts.values()) > MAX_CACHED_FOREST_ROWS
        and supports_forest(estimator, len(features))
    ):
        return grow_forest(df, features, counts, weighted, estimator)
    if (
        family == "boosted"
        and sum(counts.values()) > MAX_CACHED_BOOSTING_ROWS
        and supports_boosting(estimator)
    ):
        return boost_trees(df, features, counts, weighted, estimator)
    if model_family.has_trees:
        df = _repartition_for_training(
            df.select(*features, "class"), sum(counts.values())
        )
    # Declaring the number of classes and features in the metadata saves Spark ML two scans to infer them.
    train_df = df.select(
        _to_feature_vector(feature_array(features), len(features)),
        F.col("class")
        .cast("double")
        .alias("label", metadata={"ml_attr": {"type": "nominal", "num_vals": 2}}),
        (class_weight(counts) if weighted else F.lit(1.0)).alias("weight"),
    )
    return estimator.fit(train_df)


def _repartition_for_training(df: DataFrame, n_rows: int) -> DataFrame:
    """Repartition large inputs into even partitions of bounded size.

    The partition count is a multiple of the core count, because every training pass waits for its last task.
    """
    if n_rows <= TREE_ROWS_PER_TASK:
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores * math.ceil(n_rows / (n_cores * TREE_ROWS_PER_TASK)))


def _to_feature_vector(values: Column, n_features: int) -> Column:
    return array_to_vector(values).alias(
        "features", metadata={"ml_attr": {"num_attrs": n_features}}
    )


def fit_logistic_coefficients(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    penalty: float = 0.0005,
    max_iterations: int = 1000,
) -> DataFrame:
    """Fit a class-weighted logistic regression to convergence and return its terms, or no rows if a class is absent.

    The objective is the average of the two per-class mean log losses, plus ``penalty`` times the squared L2 norm of
    the standardised coefficients. Raises `NotConvergedError` rather than returning inaccurate coefficients.
    """
    schema = (
        "term string, n_rows bigint, center double, scale double, coefficient double"
    )
    counts = count_classes(df)
    if not all(counts.values()):
        return create_local_dataframe(df.sparkSession, [], schema)
    # Spark ML halves the L2 penalty, and by default applies it after rescaling by class-weighted standard deviations.
    penalty_params = {"regParam": 2 * penalty, "standardization": False}
    model = fit_model(
        df,
        "logistic",
        features,
        counts,
        **penalty_params,
        tol=1e-10,
        maxIter=max_iterations,
    )
    if model.classifier.summary.totalIterations >= max_iterations:
        raise NotConvergedError(
            f"The logistic regression did not converge within {max_iterations} iterations"
        )
    n_rows = sum(counts.values())
    scaling = model.scaling
    terms = [
        (feature, n_rows, scaling.means[feature], scaling.stddevs[feature], coefficient)
        for feature, coefficient in zip(
            features, model.classifier.coefficients.toArray(), strict=True
        )
    ]
    terms.append(("intercept", n_rows, None, None, model.classifier.intercept))
    return create_local_dataframe(df.sparkSession, terms, schema)
