"""Growing a random forest on a large table, from sums over its binned rows.

Spark ML caches about 500 bytes a row for a forest of 50 trees, and visits each row tree by tree for every level. With
two classes and one weight for each, a level needs only counts. So the table is stored once at a byte per value, tasks
count whole blocks of it, and a shuffle by tree adds the counts up and chooses the splits.

The method is Spark ML's: Poisson bootstraps of all rows, 32 quantile bins, the square root of the features at each
node, Gini gain, and no split between leaves of the same class. Only the random draws are others. The result is a
Spark ML model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarelens.execution import (
    create_local_dataframe,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from rarelens.operators.rows import ClassCounts
from rarelens.schema import CLASSES

N_BINS = 32

# About so many rows of each class are inspected to place the borders of the bins. All rows are then counted.
INSPECTED_PER_CLASS = 10_000

BATCHES_PER_BLOCK = 3
ROWS_PER_FILE = 400_000

# A task holds at most so many counts, of 8 bytes each.
MAX_HISTOGRAM_SIZE = 2**23

_SUPPORTED_PARAMETERS = {
    "weightCol",
    "seed",
    "numTrees",
    "maxDepth",
    "minInstancesPerNode",
    "bootstrap",
}

# How often a bootstrap draws a row, for each value of 16 random bits.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(times) for times in range(10)]),
    np.arange(2**16) + 0.5,
).astype(np.uint8)

_SPLIT_SCHEMA = "tree long, node long, feature long, last_bin long, gain double, counts array<double>, left array<double>"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, impurityStats: array<double>, "
    "rawCount: long, gain: double, leftChild: int, rightChild: int, "
    "split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)

Batches = Iterator[pa.RecordBatch]


@dataclass(frozen=True)
class _Tree:
    """Arrays by node. The root is 1, and n has the children 2n, for bins up to ``last_bin``, and 2n + 1.

    A node without ``gain`` is a leaf. ``counts`` are the draws of each class that reach a node.
    """

    feature: np.ndarray
    last_bin: np.ndarray
    gain: np.ndarray
    counts: np.ndarray

    @classmethod
    def empty(cls, depth: int) -> _Tree:
        size = 2 << depth
        return cls(
            np.zeros(size, np.intp),
            np.full(size, N_BINS, np.uint8),
            np.zeros(size),
            np.zeros((size, 2)),
        )

    def histograms(
        self, bins: np.ndarray, labels: np.ndarray, draws: np.ndarray, tried: np.ndarray
    ) -> np.ndarray:
        """Count a block's draws by place in ``tried``, node, class and bin. ``tried`` has a column per lowest node."""
        rows = np.flatnonzero(draws > 0)
        n_nodes = tried.shape[1]
        starts, nodes, times = (
            rows * bins.shape[1],
            np.ones(len(rows), np.intp),
            take_unchecked(draws, rows).astype(float),
        )

        def bins_of(features: np.ndarray) -> np.ndarray:
            places = take_unchecked(features, nodes)
            places += starts
            return take_unchecked(bins.ravel(), places)

        for _ in range(n_nodes.bit_length() - 1):
            goes_right = bins_of(self.feature) > take_unchecked(self.last_bin, nodes)
            nodes += nodes
            nodes += goes_right
        nodes -= n_nodes
        cells = (2 * nodes + take_unchecked(labels, rows)) * N_BINS
        size = n_nodes * 2 * N_BINS
        return np.array(
            [np.bincount(cells + bins_of(each), times, size) for each in tried]
        )


def take_unchecked(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The values at places of the last axis that are known to exist, which spares numpy's slow check of each."""
    return values.take(places, axis=-1, mode="wrap")


def supports_forest(estimator: RandomForestClassifier, n_features: int) -> bool:
    """Whether `grow_forest` follows every parameter that is set, and the counts of a level fit into a task."""
    known = all(
        parameter.name in _SUPPORTED_PARAMETERS
        for parameter in estimator.params
        if estimator.isSet(parameter)
    )
    n_trees = estimator.getNumTrees()
    depth = estimator.getMaxDepth()
    n_counts = n_trees * _feature_subset_size(n_trees, n_features) * 2**depth * N_BINS
    return (
        known
        and min(n_trees, depth, estimator.getMinInstancesPerNode()) > 0
        and n_counts <= MAX_HISTOGRAM_SIZE
    )


@scratch_scope()
def grow_forest(
    rows: DataFrame,
    features: Sequence[str],
    counts: ClassCounts,
    weighted: bool,
    estimator: RandomForestClassifier,
) -> RandomForestClassificationModel:
    """Fit the forest that an estimator describes to all rows, with one scan of their bins for each level."""
    weights = compute_class_weights(counts, weighted)
    borders, blocks = materialize_bins(
        rows, features, counts, weights, estimator.getSeed()
    )

    trees = [
        _Tree.empty(estimator.getMaxDepth()) for _ in range(estimator.getNumTrees())
    ]
    random = np.random.default_rng(estimator.getSeed() % 2**64)
    for level in range(estimator.getMaxDepth()):
        shuffled = random.random((len(trees), len(features), 1 << level)).argsort(
            axis=1
        )
        tried = np.sort(
            shuffled[:, : _feature_subset_size(len(trees), len(features))], axis=1
        )
        for split in _find_best_splits(
            blocks, trees, tried, weights, estimator
        ).collect():
            tree, node = trees[split.tree], split.node
            tree.counts[node] = split.counts
            if split.gain > 0 and (node == 1 or tree.gain[node // 2] > 0):
                tree.feature[node], tree.last_bin[node], tree.gain[node] = (
                    split.feature,
                    split.last_bin,
                    split.gain,
                )
                tree.counts[2 * node], tree.counts[2 * node + 1] = (
                    split.left,
                    tree.counts[node] - split.left,
                )
    stored = [_serialize_nodes(tree, borders, weights) for tree in trees]
    votes = [1.0] * len(trees)
    member = "classification.DecisionTreeClassificationModel"
    return to_spark_model(
        rows.sparkSession,
        RandomForestClassificationModel,
        member,
        stored,
        votes,
        len(features),
        estimator,
    )


def compute_class_weights(counts: ClassCounts, weighted: bool) -> np.ndarray:
    """The weight of a row of each class: 1, or when ``weighted`` what gives both classes the same total."""
    sizes = np.array([counts[label] for label in CLASSES])
    return sizes.sum() / (2 * sizes) if weighted else np.ones(2)


def materialize_bins(
    rows: DataFrame,
    features: Sequence[str],
    counts: ClassCounts,
    weights: np.ndarray,
    seed: int,
    by_feature: bool = False,
) -> tuple[list[np.ndarray], DataFrame]:
    """The borders of each feature's bins, and all rows as stored blocks of bins: row by row, or else ``by_feature``."""
    sizes = np.array([counts[label] for label in CLASSES])
    examples = rows.select(*(F.col(name).cast("double") for name in features), "class")
    borders = _compute_bin_edges(examples, sizes, weights, seed)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_files = n_cores * math.ceil(sizes.sum() / (n_cores * ROWS_PER_FILE))
    return borders, materialize(
        _build_binned_blocks(examples, borders, by_feature).repartition(n_files)
    )


def _feature_subset_size(n_trees: int, n_features: int) -> int:
    return n_features if n_trees == 1 else math.ceil(math.sqrt(n_features))


def _compute_bin_edges(
    examples: DataFrame, sizes: np.ndarray, weights: np.ndarray, seed: int
) -> list[np.ndarray]:
    """For each feature, the midpoints between values that cut it into bins of about equal weight."""
    shares = np.minimum(INSPECTED_PER_CLASS / sizes, 1)
    inspected = examples.sampleBy(
        "class", dict(zip(CLASSES, shares.tolist(), strict=True)), seed
    ).toArrow()
    *columns, labels = (column.to_numpy() for column in inspected.columns)
    borders = []
    for column in columns:
        values, places = np.unique(column, return_inverse=True)
        gaps = np.arange(len(values) - 1)
        if len(values) > N_BINS:
            below = np.bincount(places, (weights / shares)[labels.astype(int)]).cumsum()
            gaps = np.unique(
                [
                    np.abs(below[:-1] - below[-1] * n / N_BINS).argmin()
                    for n in range(1, N_BINS)
                ]
            )
        borders.append(values[gaps] / 2 + values[gaps + 1] / 2)
    return borders


def _build_binned_blocks(
    examples: DataFrame, borders: Sequence[np.ndarray], by_feature: bool
) -> DataFrame:
    """One row per numbered ``block`` of rows, with the raw bytes of their ``bins`` and ``labels``."""

    def pack(batches: Batches) -> Batches:
        for some in batched(batches, BATCHES_PER_BLOCK):
            *columns, labels = (
                column.to_numpy() for column in pa.Table.from_batches(some).columns
            )
            if not (
                np.isin(labels, CLASSES).all()
                and all(np.isfinite(column).all() for column in columns)
            ):
                raise ValueError(
                    "Trees learn only from labelled rows that miss no feature"
                )
            bins = [
                cuts.searchsorted(column).astype(np.uint8)
                for cuts, column in zip(borders, columns, strict=True)
            ]
            packed = {
                "bins": np.stack(bins, axis=0 if by_feature else 1),
                "labels": labels.astype(np.uint8),
            }
            yield pa.record_batch(
                {name: [values.tobytes()] for name, values in packed.items()}
            )

    return examples.mapInArrow(pack, "bins binary, labels binary").withColumn(
        "block", F.monotonically_increasing_id()
    )


def _find_best_splits(
    blocks: DataFrame,
    trees: Sequence[_Tree],
    tried: np.ndarray,
    weights: np.ndarray,
    estimator: RandomForestClassifier,
) -> DataFrame:
    """The best split of each node of one level. ``tried`` holds the features to try, by tree, place and node."""
    seed = estimator.getSeed()
    bootstrap = estimator.getBootstrap()
    min_rows = estimator.getMinInstancesPerNode()
    _, n_tried, n_nodes = tried.shape

    def draws(block: int, tree: int, n_rows: int) -> np.ndarray:
        if not bootstrap:
            return np.ones(n_rows, np.uint8)
        random = np.random.default_rng(
            np.random.SeedSequence(seed % 2**64, spawn_key=(tree, block))
        )
        return take_unchecked(
            _POISSON_LOOKUP, random.integers(2**16, size=n_rows, dtype=np.uint16)
        )

    def count(batches: Batches) -> Batches:
        totals = np.zeros((len(trees), n_tried, n_nodes * 2 * N_BINS))
        for block in (
            row.as_py() for batch in batches for row in batch.to_struct_array()
        ):
            labels = np.frombuffer(block["labels"], np.uint8)
            bins = np.frombuffer(block["bins"], np.uint8).reshape(len(labels), -1)
            for number, tree in enumerate(trees):
                drawn = draws(block["block"], number, len(labels))
                totals[number] += tree.histograms(bins, labels, drawn, tried[number])
        for number, total in enumerate(totals):
            yield pa.record_batch({"tree": [number], "counts": [total.tobytes()]})

    def choose(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        number, nodes = key[0].as_py(), np.arange(n_nodes)
        total = sum(
            np.frombuffer(counts.as_py())
            for batch in batches
            for counts in batch["counts"]
        )
        left = (
            total.reshape(n_tried, n_nodes, 2, N_BINS)
            .transpose(1, 0, 3, 2)
            .cumsum(axis=2)
        )
        gains = _compute_split_gains(left, left[:, :, -1:] - left, weights, min_rows)
        place, last_bin = np.divmod(gains.reshape(n_nodes, -1).argmax(axis=1), N_BINS)
        yield pa.record_batch(
            {
                "tree": np.full(n_nodes, number),
                "node": n_nodes + nodes,
                "feature": tried[number, place, nodes],
                "last_bin": last_bin,
                "gain": gains[nodes, place, last_bin],
                "counts": left[:, 0, -1].tolist(),
                "left": left[nodes, place, last_bin].tolist(),
            }
        )

    return (
        blocks.mapInArrow(count, "tree long, counts binary")
        .groupBy("tree")
        .applyInArrow(choose, _SPLIT_SCHEMA)
    )


def _compute_split_gains(
    left: np.ndarray, right: np.ndarray, weights: np.ndarray, min_rows: int
) -> np.ndarray:
    """How far splits lower the impurity, or 0 where a side has too few draws. The last axis holds the classes."""
    allowed = np.minimum(left.sum(axis=-1), right.sum(axis=-1)) >= min_rows
    gains = np.zeros(allowed.shape)
    left = left[allowed] * weights
    right = right[allowed] * weights
    share = left.sum(axis=-1) / (left + right).sum(axis=-1)
    gains[allowed] = (
        _gini(left + right) - share * _gini(left) - (1 - share) * _gini(right)
    )
    return gains


def _gini(class_weights: np.ndarray) -> np.ndarray:
    return 2 * class_weights.prod(axis=-1) / class_weights.sum(axis=-1) ** 2


def _serialize_nodes(
    tree: _Tree,
    borders: Sequence[np.ndarray],
    weights: np.ndarray,
    node: int = 1,
    number: int = 0,
) -> list[tuple]:
    """A subtree as Spark ML saves it, numbered parents first. Sibling leaves of the same class become one."""
    totals = tree.counts[node] * weights
    own = (
        number,
        float(totals.argmax()),
        _gini(totals),
        totals.tolist(),
        int(tree.counts[node].sum()),
    )
    if tree.gain[node] > 0:
        left = _serialize_nodes(tree, borders, weights, 2 * node, number + 1)
        right = _serialize_nodes(
            tree, borders, weights, 2 * node + 1, number + 1 + len(left)
        )
        if len(left + right) > 2 or left[0][1] != right[0][1]:
            split = (
                int(tree.feature[node]),
                [borders[tree.feature[node]][tree.last_bin[node]]],
                -1,
            )
            return [
                (*own, tree.gain[node], number + 1, number + 1 + len(left), split),
                *left,
                *right,
            ]
    return [(*own, -1.0, -1, -1, (-1, [], -1))]


def to_spark_model(
    spark: SparkSession,
    model: type[Model],
    member: str,
    trees: Sequence[list[tuple]],
    tree_weights: Sequence[float],
    n_features: int,
    estimator: Estimator,
) -> Model:
    """Spark ML takes finished trees only from a saved model, so they are written in its format and loaded."""

    def described(kind: str, parameters: dict, **sizes: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.{kind}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(
            header
            | {"uid": estimator.uid, "paramMap": parameters, "defaultParamMap": {}}
            | sizes
        )

    parameters = {
        parameter.name: value
        for parameter, value in estimator.extractParamMap().items()
    }
    sizes = {
        "numFeatures": n_features,
        "numClasses": len(CLASSES),
        "numTrees": len(trees),
    }
    ensemble = described(f"classification.{model.__name__}", parameters, **sizes)
    members = (
        (number, described(member, {}), weight)
        for number, weight in enumerate(tree_weights)
    )
    nodes = ((number, node) for number, tree in enumerate(trees) for node in tree)
    folder = create_scratch_folder(spark)
    for name, kind, rows, schema in (
        ("metadata", "text", [(ensemble,)], "value string"),
        (
            "treesMetadata",
            "parquet",
            members,
            "treeID int, metadata string, weights double",
        ),
        ("data", "parquet", nodes, _NODE_SCHEMA),
    ):
        create_local_dataframe(spark, rows, schema).coalesce(1).write.save(
            f"{folder}/{name}", kind
        )
    return model.load(folder)
