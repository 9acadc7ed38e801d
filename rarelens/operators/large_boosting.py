"""Histogram-based training of gradient-boosted trees on large tables.

Spark ML caches about 550 bytes per row for boosting and scans them all for every level of every tree. This module
materializes the table once at one byte per value, as in `large_forests`. Tasks aggregate residuals by node and bin over
whole blocks, and a shuffle merges the partial histograms. Only the smaller of two sibling nodes is aggregated; the
other's histogram is derived by subtraction from the parent's.

The algorithm matches Spark ML: the first regression tree fits the labels -1 and 1, and each later tree fits the
negative log-loss gradient. All trees use every row and feature, with 32 quantile bins and variance gain. Only the rows
sampled to compute the bin edges differ. The result is a Spark ML model.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.sql import DataFrame

from rarelens.execution import scratch_scope
from rarelens.operators.large_forests import (
    N_BINS,
    Batches,
    to_spark_model,
    take_unchecked,
    materialize_bins,
    compute_class_weights,
)
from rarelens.operators.rows import ClassCounts

# Maximum depth at which node IDs fit in one byte.
MAX_DEPTH = 7

# Minimum number of rows a task buffers before aggregating, since small arrays have higher per-row overhead.
ROWS_PER_BATCH = 25_000

_SUPPORTED_PARAMETERS = {
    "weightCol",
    "seed",
    "maxIter",
    "maxDepth",
    "stepSize",
    "minInstancesPerNode",
}

# Statistics per bin: the row count of each class and the weighted sums of residuals and squared residuals.
_HISTOGRAM_STATS = ("genuine", "frauds", "residuals", "squares")


@dataclass(frozen=True)
class _Tree:
    """A regression tree in which the root is node 1 and node n has children 2n and 2n + 1.

    The tree adds ``step`` times the leaf mean to a row's margin. ``splits`` maps each internal node to its feature,
    last left bin and gain; ``sums`` maps each node to the aggregated statistics of its rows.
    """

    step: float
    means: np.ndarray
    splits: dict[int, tuple[int, int, float]] = field(default_factory=dict)
    sums: dict[int, np.ndarray] = field(default_factory=dict)

    def leaves(self, bins: np.ndarray, node: int = 1) -> np.ndarray:
        """Return each row's leaf ID. ``bins`` is feature-major, as vectorizing is faster than per-row traversal."""
        if node not in self.splits:
            return np.full(bins.shape[1], node, np.uint8)
        feature, last_bin, _ = self.splits[node]
        goes_right = (bins[feature] > last_bin).view(np.uint8)
        if 2 * node not in self.splits and 2 * node + 1 not in self.splits:
            goes_right += 2 * node
            return goes_right
        left_leaf_ids = self.leaves(bins, 2 * node)
        leaf_ids = self.leaves(bins, 2 * node + 1)
        leaf_ids -= left_leaf_ids
        leaf_ids *= goes_right
        leaf_ids += left_leaf_ids
        return leaf_ids


def supports_boosting(estimator: GBTClassifier) -> bool:
    """Return whether `boost_trees` supports every parameter set on the estimator."""
    supported = all(
        param.name in _SUPPORTED_PARAMETERS
        for param in estimator.params
        if estimator.isSet(param)
    )
    n_trees = estimator.getMaxIter()
    depth = estimator.getMaxDepth()
    min_rows = estimator.getMinInstancesPerNode()
    return (
        supported
        and min(n_trees, depth, min_rows) > 0
        and depth <= MAX_DEPTH
        and 0 < estimator.getStepSize() <= 1
    )


@scratch_scope()
def boost_trees(
    rows: DataFrame,
    features: Sequence[str],
    counts: ClassCounts,
    weighted: bool,
    estimator: GBTClassifier,
) -> GBTClassificationModel:
    """Fit boosted trees on all rows with the estimator's parameters, scanning the bins once per level of each tree."""
    weights = compute_class_weights(counts, weighted)
    bin_edges, blocks_df = materialize_bins(
        rows, features, counts, weights, estimator.getSeed(), by_feature=True
    )
    depth, trees = estimator.getMaxDepth(), []
    for iteration in range(estimator.getMaxIter()):
        tree, histograms, smaller_nodes = (
            _Tree(estimator.getStepSize() if iteration else 1.0, np.zeros(2 << depth)),
            {},
            [1],
        )
        while smaller_nodes and smaller_nodes[0] < 1 << depth:
            computed = dict(
                zip(
                    smaller_nodes,
                    _compute_histograms(
                        blocks_df, trees, tree, smaller_nodes, weights, len(features)
                    ),
                    strict=True,
                )
            )
            histograms = computed | {
                node ^ 1: _subtract_histogram(histograms[node // 2], computed[node])
                for node in smaller_nodes
                if node > 1
            }
            for node, histogram in histograms.items():
                _split_node(
                    tree, node, histogram, weights, estimator.getMinInstancesPerNode()
                )
            siblings = (
                (2 * node, 2 * node + 1) for node in histograms if node in tree.splits
            )
            smaller_nodes = [
                pair[np.argmin([_row_count(tree.sums[node]) for node in pair])]
                for pair in siblings
            ]
        trees.append(tree)
    serialized = [_serialize_nodes(tree, bin_edges, weights) for tree in trees]
    steps = [tree.step for tree in trees]
    tree_class = "regression.DecisionTreeRegressionModel"
    return to_spark_model(
        rows.sparkSession,
        GBTClassificationModel,
        tree_class,
        serialized,
        steps,
        len(features),
        estimator,
    )


def _compute_histograms(
    blocks_df: DataFrame,
    fitted_trees: Sequence[_Tree],
    tree: _Tree,
    nodes: Sequence[int],
    weights: np.ndarray,
    n_features: int,
) -> np.ndarray:
    """Compute histograms for the given leaves of ``tree``, indexed by position in ``nodes``, feature and bin."""
    shape = (len(nodes), n_features, N_BINS, len(_HISTOGRAM_STATS))

    def aggregate_partition(batches: Batches) -> Batches:
        # Aggregate two features at once in a joint histogram. A leftover feature is paired with itself.
        totals = np.zeros(((n_features + 1) // 2, 3, len(nodes) * 2 * N_BINS**2))
        for bins, labels, node_indices in _iter_leaf_rows(batches, tree, nodes):
            residuals = _compute_residuals(fitted_trees, bins, labels)
            offsets = (2 * node_indices + labels).astype(np.intp) * N_BINS**2
            row_stats = (None, residuals, residuals**2)
            for pair_totals, pair in zip(totals, batched(bins, 2), strict=True):
                flat_indices = offsets + (pair[0].astype(np.uint16) * N_BINS + pair[-1])
                for sums, values in zip(pair_totals, row_stats, strict=True):
                    sums += np.bincount(flat_indices, values, len(sums))
        bin_stats = _marginalize_pair_histograms(totals, weights)[
            :, :n_features
        ].reshape(-1, len(_HISTOGRAM_STATS))
        yield pa.record_batch(
            {
                "cell": np.arange(len(bin_stats)),
                **dict(zip(_HISTOGRAM_STATS, bin_stats.T, strict=True)),
            }
        )

    schema = ", ".join(["cell long", *(f"{name} double" for name in _HISTOGRAM_STATS)])
    merged = (
        blocks_df.mapInArrow(aggregate_partition, schema)
        .groupBy("cell")
        .sum(*_HISTOGRAM_STATS)
        .toArrow()
        .sort_by("cell")
    )
    return np.column_stack(
        [column.to_numpy() for column in merged.columns[1:]]
    ).reshape(shape)


def _iter_leaf_rows(
    batches: Batches, tree: _Tree, nodes: Sequence[int]
) -> Iterator[Sequence[np.ndarray]]:
    """Yield the bins and labels of rows in the given leaves, with the index of each row's leaf in ``nodes``."""
    buffer = []
    for block in (row for batch in batches for row in batch.to_struct_array()):
        labels = np.frombuffer(block["labels"].as_buffer(), np.uint8)
        bins = np.frombuffer(block["bins"].as_buffer(), np.uint8).reshape(
            -1, len(labels)
        )
        if not tree.splits:
            yield bins, labels, np.zeros_like(labels)
            continue
        leaf_ids = tree.leaves(bins)
        for node_index, node in enumerate(nodes):
            rows = np.flatnonzero(leaf_ids == node)
            buffer.append(
                (
                    take_unchecked(bins, rows),
                    take_unchecked(labels, rows),
                    np.full(len(rows), node_index, np.uint8),
                )
            )
        if sum(len(node_indices) for *_, node_indices in buffer) >= ROWS_PER_BATCH:
            yield [np.hstack(chunks) for chunks in zip(*buffer, strict=True)]
            buffer = []
    if buffer:
        yield [np.hstack(chunks) for chunks in zip(*buffer, strict=True)]


def _compute_residuals(
    trees: Sequence[_Tree], bins: np.ndarray, labels: np.ndarray
) -> np.ndarray:
    """Compute the next tree's targets: -1/1 labels for the first tree, then the negative gradient of the log loss."""
    signed_labels = 2.0 * labels - 1
    if not trees:
        return signed_labels
    margins = np.zeros(len(labels))
    for tree in trees:
        margins += take_unchecked(tree.step * tree.means, tree.leaves(bins))
    return 4 * signed_labels / (1 + np.exp(2 * signed_labels * margins))


def _marginalize_pair_histograms(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Reduce joint histograms indexed by (feature pair, statistic, node, class, bin, bin) to (node, feature, bin)."""
    joint = totals.reshape(len(totals), 3, -1, 2, N_BINS, N_BINS)
    marginals = np.stack([joint.sum(axis=-1), joint.sum(axis=-2)], axis=1).reshape(
        2 * len(totals), 3, -1, 2, N_BINS
    )
    by_class = marginals.transpose(2, 0, 4, 1, 3)
    return np.concatenate(
        [by_class[..., 0, :], by_class[..., 1:, :] @ weights], axis=-1
    )


def _subtract_histogram(parent: np.ndarray, child: np.ndarray) -> np.ndarray:
    """Derive the sibling's histogram. Empty bins are set to exactly 0 so that rounding errors cannot break a tie."""
    sibling = parent - child
    return np.where(_row_count(sibling)[..., None] > 0, sibling, 0)


def _split_node(
    tree: _Tree, node: int, histogram: np.ndarray, weights: np.ndarray, min_rows: int
) -> None:
    """Apply the split that most reduces the node's residual variance, if any does. Ties go to the first candidate."""
    left = histogram.cumsum(axis=1)
    right, parent = left[:, -1:] - left, left[0, -1]
    is_valid = np.minimum(_row_count(left), _row_count(right)) >= min_rows
    gains = np.zeros(is_valid.shape)
    node_stats = {node: parent}
    left_frac = _total_weight(left[is_valid], weights) / _total_weight(parent, weights)
    gains[is_valid] = (
        left_frac
        * (1 - left_frac)
        * (
            _mean_residual(left[is_valid], weights)
            - _mean_residual(right[is_valid], weights)
        )
        ** 2
    )
    # Use tolerances so that floating-point summation order cannot break a tie or split rows with equal residuals.
    feature, last_bin = divmod(
        int(np.isclose(gains, gains.max(), rtol=1e-10, atol=0).argmax()), N_BINS
    )
    if gains[feature, last_bin] > np.finfo(float).eps:
        tree.splits[node] = (feature, last_bin, gains[feature, last_bin])
        node_stats |= {
            2 * node: left[feature, last_bin],
            2 * node + 1: right[feature, last_bin],
        }
    for node_id, stats in node_stats.items():
        tree.sums[node_id], tree.means[node_id] = stats.copy(), _mean_residual(
            stats, weights
        )


def _row_count(stats: np.ndarray) -> np.ndarray:
    return stats[..., :2].sum(axis=-1)


def _total_weight(stats: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return stats[..., :2] @ weights


def _mean_residual(stats: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return stats[..., 2] / _total_weight(stats, weights)


def _serialize_nodes(
    tree: _Tree,
    bin_edges: Sequence[np.ndarray],
    weights: np.ndarray,
    node: int = 1,
    preorder_id: int = 0,
) -> list[tuple]:
    """Serialize a subtree to Spark ML's node format, assigning IDs in preorder."""
    stats, mean = tree.sums[node], tree.means[node]
    weight = _total_weight(stats, weights)
    node_data = (
        preorder_id,
        mean,
        max(stats[3] / weight - mean**2, 0.0),
        [weight, *stats[2:]],
        int(_row_count(stats)),
    )
    if node not in tree.splits:
        return [(*node_data, -1.0, -1, -1, (-1, [], -1))]
    feature, last_bin, gain = tree.splits[node]
    left = _serialize_nodes(tree, bin_edges, weights, 2 * node, preorder_id + 1)
    right = _serialize_nodes(
        tree, bin_edges, weights, 2 * node + 1, preorder_id + 1 + len(left)
    )
    split = (feature, [bin_edges[feature][last_bin]], -1)
    return [
        (*node_data, gain, preorder_id + 1, preorder_id + 1 + len(left), split),
        *left,
        *right,
    ]
