"""Data profiling: class balance, column profiles, percentiles and histograms. Missing values are skipped."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rarelens.execution import create_local_dataframe
from rarelens.functions.values import (
    double_array_sql,
    feature_name,
    finite_or_null,
    sample_stddev,
)
from rarelens.operators.order_statistics import RankSelection, select_ranks
from rarelens.operators.rows import unpivot_features, unpivot_non_missing_features
from rarelens.schema import FEATURES

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# KLL sketch size. The rank error is typically 1 in 10,000 and very rarely reaches 5 in 10,000.
SKETCH_SIZE = 8192

# Sketches are merged in two stages; this is the number of partitions combined by each first-stage merge.
SKETCHES_PER_MERGE = 1024


class Quartiles(NamedTuple):
    """Exact quartiles, interpolated linearly at position p * (n - 1) of the sorted values."""

    q1: float
    median: float
    q3: float


def class_balance(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_rows``, ``share`` and ``imbalance_ratio`` (largest class size / class size) per group and class."""
    return with_class_shares(
        df.groupBy(*by, "class").agg(F.count("*").alias("n_rows")), by
    )


def with_class_shares(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``share`` and ``imbalance_ratio`` to a table with ``n_rows`` for each group and class."""
    window = Window.partitionBy(*by)
    n_rows = F.col("n_rows")
    return counts_df.withColumns(
        {
            "share": n_rows / F.sum(n_rows).over(window),
            "imbalance_ratio": F.max(n_rows).over(window) / n_rows,
        }
    )


def compute_moments(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Compute non-missing and missing counts, mean, stddev, min and max per group and feature in one scan."""
    values_df = unpivot_features(df, features, by).withColumn(
        "value", finite_or_null("value")
    )
    stats_df = values_df.groupBy(*by, "position").agg(*moment_aggregates())
    return stats_df.withColumn("feature", feature_name(features))


def moment_aggregates() -> list[Column]:
    """Return the aggregates used by `compute_moments`, over a ``value`` column in which missing values are null."""
    return [
        F.expr("count(value) as n_values"),
        F.expr("count(*) - count(value) as n_missing"),
        F.expr("avg(value) as mean"),
        sample_stddev("value").alias("stddev"),
        F.expr("min(value) as min_value"),
        F.expr("max(value) as max_value"),
    ]


def quartiles(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> dict[tuple, Quartiles]:
    """Return exact quartiles keyed by ``(*group, feature position)``. Features with no values are omitted."""
    selections = select_ranks(
        unpivot_non_missing_features(df, features, by),
        [*by, "position"],
        _ranks_around_quartiles,
    )
    return {
        key: _interpolate_quartiles(selection) for key, selection in selections.items()
    }


def _ranks_around_quartiles(size: Column) -> list[Column]:
    return [
        round_fn((size - 1) * (quartile / 4)) + 1
        for quartile in (1, 2, 3)
        for round_fn in (F.floor, F.ceil)
    ]


def _interpolate_quartiles(selection: RankSelection) -> Quartiles:
    weights = [(selection.size - 1) * quartile % 4 / 4 for quartile in (1, 2, 3)]
    intervals = zip(selection.values[::2], selection.values[1::2], weights, strict=True)
    return Quartiles(
        *(lower + weight * (upper - lower) for lower, upper, weight in intervals)
    )


def profile_columns(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Return the `compute_moments` statistics and exact quartiles per feature and group."""
    stats_df = compute_moments(df, features, by).withColumn(
        "_key", F.struct(*by, "position")
    )
    schema = StructType(
        [
            stats_df.schema["_key"],
            *StructType.fromDDL("q1 double, median double, q3 double"),
        ]
    )
    quartile_rows = (
        (key, *values) for key, values in quartiles(df, features, by).items()
    )
    profile_df = stats_df.join(
        F.broadcast(create_local_dataframe(df.sparkSession, quartile_rows, schema)),
        "_key",
        "left",
    )
    return profile_df.select(
        "feature",
        *by,
        "n_values",
        "n_missing",
        "mean",
        "stddev",
        "min_value",
        *Quartiles._fields,
        "max_value",
    )


def sketch_quantiles(
    df: DataFrame,
    features: Sequence[str],
    by: Sequence[str],
    probabilities: Iterable[float],
) -> DataFrame:
    """Compute the exact ``n_values`` and an array of approximate ``quantiles`` per group and feature ``position``.

    Each group is one row with a sketch per feature, which avoids exploding the input and, with few groups, sorting it.
    """
    sketches = (
        F.kll_sketch_agg_double(finite_or_null(feature), SKETCH_SIZE).alias(feature)
        for feature in features
    )
    bucketed_df = df.withColumn(
        "_lane", F.expr(f"spark_partition_id() div {SKETCHES_PER_MERGE}")
    )
    partial_sketches_df = bucketed_df.groupBy(*by, "_lane").agg(*sketches)
    feature_sketches_df = partial_sketches_df.select(
        *by, F.posexplode(F.array(*features)).alias("position", "sketch")
    )
    non_empty_df = feature_sketches_df.filter(F.kll_sketch_get_n_double("sketch") > 0)
    return (
        non_empty_df.groupBy(*by, "position")
        .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
        .selectExpr(
            *by,
            "position",
            "kll_sketch_get_n_double(sketch) as n_values",
            f"kll_sketch_get_quantile_double(sketch, {double_array_sql(probabilities)}) as quantiles",
        )
    )


def approximate_percentiles(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    percents: Sequence[int] = PERCENTS,
) -> DataFrame:
    """Estimate percentiles per feature, group and ``pct`` in one scan, using a mergeable sketch."""
    quantiles_df = sketch_quantiles(
        df, features, by, (percent / 100 for percent in percents)
    )
    percentile_cols = F.explode(
        F.map_from_arrays(F.lit(list(percents)), "quantiles")
    ).alias("pct", "value")
    return quantiles_df.select("*", percentile_cols).select(
        feature_name(features).alias("feature"), *by, "pct", "n_values", "value"
    )


def histograms(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    by: Sequence[str] = (),
    bins: int = 20,
) -> DataFrame:
    """Return the count and its share of the group for each feature, group and non-empty bin.

    All groups use the same equal-width bins for a feature, spanning its minimum ``lo`` to its maximum ``hi``.
    """
    values_df = unpivot_non_missing_features(df, features, by)
    feature_ranges_df = values_df.groupBy("position").agg(
        F.min("value").alias("lo"), F.max("value").alias("hi")
    )
    bin_idx = F.expr(
        f"int(least(floor({bins} * coalesce(try_divide(value - lo, hi - lo), 0)), {bins - 1})) as bin"
    )
    binned = values_df.join(F.broadcast(feature_ranges_df), "position").groupBy(
        "position", *by, bin_idx, "lo", "hi"
    )
    share = F.col("n_values") / F.sum("n_values").over(
        Window.partitionBy("position", *by)
    )
    return binned.agg(F.count("*").alias("n_values")).select(
        feature_name(features).alias("feature"),
        *by,
        "bin",
        "lo",
        "hi",
        "n_values",
        share.alias("share"),
    )
