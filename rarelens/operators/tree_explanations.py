"""Exact Shapley values for random forests and boosted trees, using path-dependent TreeSHAP (Lundberg et al., 2020).

An excluded feature follows both branches, weighted by the fraction of training rows in each. A leaf's contribution
therefore depends only on which of its few path conditions a row satisfies, so Shapley values are precomputed per leaf
for each bitmask of satisfied conditions and then looked up per row.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.values import feature_array
from rarelens.operators.reasons import rank_top_contributions
from rarelens.operators.scaling import Scaling

# Bounds the size of each leaf's lookup table, which covers all 2 ** depth bitmasks.
MAX_DEPTH = 12


class Node(NamedTuple):
    """A tree node with its training weight and either an output value (leaf) or a split (internal node)."""

    weight: float
    output: float
    feature: int | None = None
    threshold: float | None = None
    left: int | None = None
    right: int | None = None


Tree = Mapping[int, Node]


class _PathCondition(NamedTuple):
    """A path's bounds on one feature, ``above < value <= at_most``, and the fraction of training rows within them."""

    above: float = -math.inf
    at_most: float = math.inf
    share: float = 1.0


@dataclass(frozen=True)
class _Leaf:
    output: float
    conditions: dict[int, _PathCondition]

    def shapley_table(self) -> np.ndarray:
        """Compute the Shapley value of each path feature (rows) for each bitmask of satisfied conditions (columns).

        Each value is an integral of the game's multilinear extension along the diagonal (Owen, 1972). The integrand
        is a polynomial, so Gauss-Legendre quadrature is exact.
        """
        depth = len(self.conditions)
        cover_fractions = np.array(
            [condition.share for condition in self.conditions.values()]
        )[:, None]
        marginal_gains = (
            (np.arange(1 << depth) >> np.arange(depth)[:, None]) & 1
        ) - cover_fractions
        quadrature_points, weights = np.polynomial.legendre.leggauss(depth // 2 + 1)
        factors = (
            cover_fractions
            + (quadrature_points[:, None, None] + 1) / 2 * marginal_gains
        )
        leave_one_out_products = factors.prod(axis=1, keepdims=True) / factors
        return (
            self.output
            * marginal_gains
            * np.tensordot(weights / 2, leave_one_out_products, axes=1)
        )


def explain_with_trees(
    df: DataFrame, trees: Sequence[Tree], scaling: Scaling
) -> DataFrame:
    """Return the ``value``, SHAP ``contribution`` and ``reason_rank`` (by magnitude) per ``id`` and ``feature``.

    The input must have no missing features. ``base_value`` is the ensemble's mean output on the training data, and
    adding a row's contributions to it gives that row's ``output``. Each tree's root is node 0.
    """
    features = scaling.features
    leaves = [leaf for tree in trees for leaf in _iter_leaves(tree, 0, {})]
    if any(len(leaf.conditions) > MAX_DEPTH for leaf in leaves):
        raise ValueError(
            f"Cannot explain paths that test more than {MAX_DEPTH} features"
        )
    base_value = sum(
        leaf.output
        * math.prod(condition.share for condition in leaf.conditions.values())
        for leaf in leaves
    )

    def explain_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapley_tables = [leaf.shapley_table() for leaf in leaves]
        for batch in batches:
            feature_matrix = (
                batch["scaled"].flatten().to_numpy().reshape(-1, len(features))
            )
            contributions = pa.FixedSizeListArray.from_arrays(
                _compute_contributions(feature_matrix, leaves, shapley_tables).ravel(),
                len(features),
            )
            yield batch.drop_columns("scaled").append_column(
                "contributions", contributions.cast(pa.list_(pa.float64()))
            )

    scaled_features = scaling.scaled_array().alias("scaled")
    contributions_df = df.select(
        "id", feature_array(features).alias("values"), scaled_features
    ).mapInArrow(
        explain_batches, "id bigint, values array<double>, contributions array<double>"
    )
    output_columns = {
        "base_value": F.lit(base_value),
        "output": F.aggregate("contributions", F.lit(base_value), operator.add),
    }
    return rank_top_contributions(
        contributions_df.withColumns(output_columns), features, len(features)
    )


def _iter_leaves(
    tree: Tree, node_id: int, conditions: dict[int, _PathCondition]
) -> Iterator[_Leaf]:
    node = tree[node_id]
    if node.left is None:
        yield _Leaf(node.output, conditions)
        return
    lower, upper, cover_fraction = conditions.get(node.feature, _PathCondition())
    left = _PathCondition(
        lower,
        min(upper, node.threshold),
        cover_fraction * tree[node.left].weight / node.weight,
    )
    right = _PathCondition(
        max(lower, node.threshold),
        upper,
        cover_fraction * tree[node.right].weight / node.weight,
    )
    yield from _iter_leaves(tree, node.left, conditions | {node.feature: left})
    yield from _iter_leaves(tree, node.right, conditions | {node.feature: right})


def _compute_contributions(
    feature_matrix: np.ndarray,
    leaves: Sequence[_Leaf],
    shapley_tables: Sequence[np.ndarray],
) -> np.ndarray:
    columns = np.ascontiguousarray(feature_matrix.T)
    contributions = np.zeros_like(columns)
    for leaf, table in zip(leaves, shapley_tables, strict=True):
        bitmasks = np.zeros(len(feature_matrix), dtype=np.intp)
        for bit, (feature, condition) in enumerate(leaf.conditions.items()):
            bitmasks += (
                (columns[feature] > condition.above)
                & (columns[feature] <= condition.at_most)
            ) << bit
        for feature, shapley_values in zip(leaf.conditions, table, strict=True):
            contributions[feature] += shapley_values[bitmasks]
    return contributions.T
