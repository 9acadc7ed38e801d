"""Compute the exact maximum gap between two empirical CDFs using bucket pruning instead of a full sort.

The first pass counts both samples in fine-grained buckets, giving the gap at every bucket boundary and an upper bound
on the gap within each bucket. Only buckets whose bound exceeds the largest boundary gap can contain the maximum, so the
second pass sorts just their values. Identical distributions have a gap of about ``1 / sqrt(n)``, so the bucket count is
proportional to ``sqrt(n)``, which leaves a few percent of the values to sort at any data size.

Each group's bucket count scales with its size, and rows are repartitioned by group before counting. Otherwise partial
aggregation would be ineffective: a task would see most buckets only once and emit a row for nearly every value.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.execution import (
    create_local_dataframe,
    materialize,
    get_shuffle_partitions,
)
from rarelens.operators.binning import with_bin_index
from rarelens.operators.joins import unpack_group_key, pack_group_key, join_lookup
from rarelens.operators.rows import unpivot_non_missing_features
from rarelens.operators.running_totals import running_totals

# Buckets are equal-width steps between the quantiles of a small sample. They affect performance, never the result.
N_SEGMENTS = 62
GRID_SAMPLE_ROWS = 4_000
SQRT_BUCKET_FACTOR = 8

# Approximate number of a group's rows aggregated by one task.
ROWS_PER_SLICE = 250_000

_GAP_AT = "abs(try_divide(left_through, n_left) - right_through / n_right)"
_GAP_BELOW = "abs(try_divide(left_through - left_here, n_left) - (right_through - right_here) / n_right)"
_GAP = f"greatest({_GAP_AT}, {_GAP_BELOW})"


def compute_max_cdf_gaps(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the maximum CDF gap per group between rows with a null ``sample`` (left) and each other sample (right).

    Returns one row per group, feature ``position`` and ``sample``, with ``n_left``, ``n_right`` and ``distance``. The
    left side also gets a row, with a null distance. ``df`` is scanned several times, so pass a materialized DataFrame.
    """
    df = df.select(pack_group_key(by), "sample", *features)
    comparison_keys = ["key", "position", "sample"]
    group_sizes_df = materialize(df.groupBy("key").agg(*_side_count_aggregates()))
    n_groups, n_rows = group_sizes_df.selectExpr(
        "count(*)", "coalesce(sum(left_here + right_here), 0)"
    ).first()
    # Every value carries its group key, and a numeric surrogate key is much cheaper to group and join on than a struct.
    groups_df = materialize(
        group_sizes_df.select(
            "key",
            F.monotonically_increasing_id().alias("number"),
            F.ceil(
                SQRT_BUCKET_FACTOR
                * F.sqrt(F.least("left_here", "right_here"))
                / N_SEGMENTS
            ).alias("n_steps"),
            F.ceil(F.expr("left_here + right_here") / ROWS_PER_SLICE).alias("n_slices"),
        )
    )
    keyed_df = join_lookup(df, groups_df, ["key"], n_lookup=n_groups).withColumn(
        "key", F.col("number")
    )
    partitioned_df = (
        _repartition_by_group(keyed_df, features, n_rows) if n_groups > 1 else keyed_df
    )
    partitioned_values, values = (
        unpivot_non_missing_features(wide_df, features, ["key", "sample", "n_steps"])
        for wide_df in (partitioned_df, keyed_df)
    )
    grid = _build_bucket_grid(df, features, n_rows)
    buckets_df = materialize(
        _compute_bucket_gap_bounds(_with_buckets(partitioned_values, grid))
    )
    exact_gaps_df = _compute_exact_gaps(values, grid, buckets_df.filter("undecided"))
    gaps_df = buckets_df.select(
        *comparison_keys, "n_left", "n_right", "gap"
    ).unionByName(exact_gaps_df)
    distances_df = gaps_df.groupBy(*comparison_keys, "n_left", "n_right").agg(
        F.max("gap").alias("distance")
    )
    result_df = join_lookup(
        distances_df.withColumnRenamed("key", "number"),
        groups_df,
        ["number"],
        n_lookup=n_groups,
    )
    return result_df.select(*unpack_group_key(by), *distances_df.drop("key").columns)


def _repartition_by_group(
    df: DataFrame, features: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition by group key, salted with ``n_slices`` values so that large groups are still spread across tasks."""
    n_partitions = max(
        get_shuffle_partitions(df.sparkSession), n_rows // ROWS_PER_SLICE
    )
    return df.repartition(
        n_partitions, "key", F.pmod(F.xxhash64(*features), "n_slices")
    )


def _build_bucket_grid(
    df: DataFrame, features: Sequence[str], n_rows: int
) -> DataFrame:
    """Build the quantile ``cuts`` and segment lower bounds (``starts``) for each feature ``position``."""
    sample = (
        df.select(*features)
        .sample(GRID_SAMPLE_ROWS / max(n_rows, GRID_SAMPLE_ROWS), seed=0)
        .toArrow()
    )

    def compute_cuts(feature: str) -> list[float]:
        values = sample[feature].to_numpy().astype(float)
        finite_values = (
            values[np.isfinite(values)] if np.isfinite(values).any() else [0.0]
        )
        return np.unique(
            np.quantile(
                finite_values, np.linspace(0, 1, N_SEGMENTS + 1), method="nearest"
            )
        ).tolist()

    grid = [
        (position, cuts, [None, *cuts])
        for position, cuts in enumerate(map(compute_cuts, features))
    ]
    return create_local_dataframe(
        df.sparkSession, grid, "position int, cuts array<double>, starts array<double>"
    )


def _with_buckets(values: DataFrame, grid: DataFrame) -> DataFrame:
    """Add each value's ``bucket``, one of ``n_steps`` in its segment. IDs are non-decreasing in the feature value."""
    start = "get(starts, passed) / 2"
    end = "get(cuts, passed) / 2"
    # A value at a cut point may have many duplicates, so it gets its own bucket.
    step = f"ceil(n_steps * coalesce(try_divide(value / 2 - {start}, {end} - {start}), sign(value / 2 - {start}), 0))"
    binned_df = with_bin_index(
        values.join(F.broadcast(grid), "position"), "value", N_SEGMENTS + 1
    )
    # Make the bucket non-nullable so that joining on it does not push a null filter down through the bin search.
    return binned_df.selectExpr(
        *values.columns,
        f"coalesce(shiftleft(bigint(passed), 32) | {step}, 0) as bucket",
    )


def _side_count_aggregates() -> list[Column]:
    return [
        F.expr("count_if(sample is null) as left_here"),
        F.expr("count(sample) as right_here"),
    ]


def _compute_bucket_gap_bounds(values: DataFrame) -> DataFrame:
    """Compute the counts, cumulative counts and boundary ``gap`` for each bucket and sample.

    ``undecided`` flags candidate buckets that could contain a gap larger than any boundary gap.
    """
    counts_df = values.groupBy("key", "position", "bucket", "sample").agg(
        *_side_count_aggregates(),
        F.min("value").alias("least"),
        F.max("value").alias("greatest"),
    )
    feature_window = Window.partitionBy("key", "position")
    sample_window = Window.partitionBy("key", "position", "sample")
    bucket_window = feature_window.orderBy("bucket").rangeBetween(
        Window.currentRow, Window.currentRow
    )
    buckets_df = counts_df.withColumns(
        {
            "left_here": F.sum("left_here").over(bucket_window),
            "left_through": F.sum("left_here").over(feature_window.orderBy("bucket")),
            "n_left": F.sum("left_here").over(feature_window),
            "least": F.min("least").over(bucket_window),
            "greatest": F.max("greatest").over(bucket_window),
            "right_through": F.sum("right_here").over(sample_window.orderBy("bucket")),
            "n_right": F.sum("right_here").over(sample_window),
        }
    ).withColumn("gap", F.expr(f"if(n_right > 0, {_GAP}, null)"))
    # In the worst case, all of one side's values in the bucket sort before all of the other's.
    upper_bound = F.expr(
        "greatest(try_divide(left_through, n_left) - try_divide(right_through - right_here, n_right),"
        " try_divide(right_through, n_right) - try_divide(left_through - left_here, n_left))"
    )
    is_mixed = F.expr("least < greatest and left_here > 0")
    return buckets_df.withColumn(
        "undecided", is_mixed & (upper_bound > F.max("gap").over(sample_window))
    )


def _compute_exact_gaps(
    values: DataFrame, grid: DataFrame, undecided_df: DataFrame
) -> DataFrame:
    """Compute the CDF gap at every distinct value in the candidate buckets."""
    bucket_keys = ["key", "position", "bucket", "compared"]
    count_cols = ["n_left", "n_right", "left_below", "right_below"]
    candidates_df = undecided_df.withColumnRenamed("sample", "compared").withColumns(
        {
            f"{side}_below": F.expr(f"{side}_through - {side}_here")
            for side in ("left", "right")
        }
    )
    # Candidate buckets for a group and feature tend to cluster, so a range filter leaves few values to re-bucket.
    range_aggs = (
        F.min("least").alias("least"),
        F.max("greatest").alias("greatest"),
        F.count("*").alias("n"),
    )
    ranges_df = materialize(undecided_df.groupBy("key", "position").agg(*range_aggs))
    n_ranges, n_candidates = ranges_df.selectExpr(
        "count(*)", "coalesce(sum(n), 0)"
    ).first()
    with_ranges_df = join_lookup(
        values, ranges_df, ["key", "position"], n_lookup=n_ranges
    )
    in_range_df = with_ranges_df.filter("value between least and greatest").select(
        values.columns
    )
    matched_df = join_lookup(
        _with_buckets(in_range_df, grid),
        candidates_df.select(*bucket_keys, *count_cols),
        bucket_keys[:-1],
        n_lookup=n_candidates,
    )
    counts_df = (
        matched_df.filter("sample is null or sample = compared")
        .groupBy(*bucket_keys, *count_cols, "value")
        .agg(*_side_count_aggregates())
    )
    gap_sql = "abs((left_below + running_left_here) / n_left - (right_below + running_right_here) / n_right) as gap"
    totals_df = running_totals(
        counts_df, bucket_keys, "value", ["left_here", "right_here"]
    )
    return totals_df.selectExpr(
        "key", "position", "compared as sample", "n_left", "n_right", gap_sql
    )
