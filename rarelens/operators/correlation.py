"""Pearson correlations between the features, and between each feature and the label."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe
from rarelens.functions.values import feature_name, is_complete, sample_stddev
from rarelens.operators.rows import (
    reindex_by_feature,
    filter_labelled,
    unpivot_non_missing_features,
)
from rarelens.schema import FEATURES
from rarelens.settings import DEFAULTS

_CO_MOMENTS_SCHEMA = "a int, b int, n bigint, mean_a double, mean_b double, aa double, bb double, ab double"


def correlation_matrix(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    correlation_threshold: float = DEFAULTS.correlation_threshold,
) -> DataFrame:
    """Compute pairwise feature correlations over the rows with no missing features, in one scan.

    ``pearson`` is null when a feature is constant. ``strong`` marks pairs whose absolute correlation strictly exceeds
    the threshold. Each partition is reduced to its co-moments, and these are merged with the usual correction for
    differing means, so features with a large offset or a tiny scale lose no precision.
    """
    complete_df = df.filter(is_complete(features)).selectExpr(
        *(f"double(`{name}`) as `{name}`" for name in features)
    )
    moments_df = complete_df.mapInArrow(_co_moments, _CO_MOMENTS_SCHEMA)
    shifted_df = moments_df.withColumns(
        {f"shift_{side}": _shift_from_overall_mean(f"mean_{side}") for side in "ab"}
    )
    norm_a, norm_b = (
        f"sqrt(sum({side}{side} + n * shift_{side} * shift_{side}))" for side in "ab"
    )
    correlations_df = shifted_df.groupBy("a", "b").agg(
        F.expr("sum(n) as n_rows"),
        F.expr(
            f"try_divide(sum(ab + n * shift_a * shift_b), {norm_a} * {norm_b}) as pearson"
        ),
    )
    pairs_df = create_local_dataframe(
        df.sparkSession,
        zip(*np.triu_indices(len(features), 1), strict=True),
        "a int, b int",
    )
    return pairs_df.join(F.broadcast(correlations_df), ["a", "b"], "left").select(
        feature_name(features, "a").alias("feature_a"),
        feature_name(features, "b").alias("feature_b"),
        F.expr("coalesce(n_rows, 0) as n_rows"),
        "pearson",
        F.coalesce(F.abs("pearson") > correlation_threshold, F.lit(False)).alias(
            "strong"
        ),
    )


def correlated_pairs(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    correlation_threshold: float = DEFAULTS.correlation_threshold,
) -> DataFrame:
    """Return the feature pairs that are correlated strongly enough for one of them to be redundant."""
    return (
        correlation_matrix(df, features, correlation_threshold)
        .filter("strong")
        .drop("strong")
    )


def target_correlation(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Rank the features by their absolute correlation with the label, ignoring each feature's missing values."""
    by_feature = unpivot_non_missing_features(
        filter_labelled(df), features, ["class"]
    ).groupBy("position")
    correlations_df = by_feature.agg(
        F.count("*").alias("n_values"), pearson("value", "class").alias("pearson")
    )
    # The unpartitioned window runs in a single task, but there is only one row per feature.
    rank_window = Window.orderBy(F.abs("pearson").desc_nulls_last(), "position")
    return reindex_by_feature(correlations_df, features, ["n_values"]).select(
        "feature",
        "n_values",
        "pearson",
        F.row_number().over(rank_window).alias("feature_rank"),
    )


def pearson(left: str, right: str) -> Column:
    """Build the correlation aggregate for two columns that are null in the same rows. Null when either is constant."""
    return F.try_divide(
        F.covar_samp(left, right), sample_stddev(left) * sample_stddev(right)
    )


def _shift_from_overall_mean(mean: str) -> Column:
    """Return the partition mean minus the overall mean, or exactly 0 when all partition means are equal."""
    window = "over (partition by a, b)"
    return F.expr(
        f"if(min({mean}) {window} < max({mean}) {window}, {mean} - sum(n * {mean}) {window} / sum(n) {window}, 0)"
    )


def _co_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to one row of count, means and co-moments per column pair."""
    n = 0
    origin = None
    sums = 0.0
    cross_products = 0.0
    for batch in batches:
        matrix = np.column_stack([column.to_numpy() for column in batch.columns])
        if origin is None:
            origin = np.median(matrix, axis=0)
        matrix -= origin
        n = n + len(matrix)
        sums = sums + matrix.sum(axis=0)
        cross_products = cross_products + matrix.T @ matrix
    if n:
        means = origin + sums / n
        co_moments = cross_products - np.outer(sums, sums) / n
        a, b = (index.astype(np.int32) for index in np.triu_indices(len(means), 1))
        pair_stats = {
            "a": a,
            "b": b,
            "n": np.full(len(a), n),
            "mean_a": means[a],
            "mean_b": means[b],
        }
        yield pa.record_batch(
            pair_stats
            | {"aa": co_moments[a, a], "bb": co_moments[b, b], "ab": co_moments[a, b]}
        )
