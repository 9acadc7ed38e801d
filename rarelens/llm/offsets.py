"""Distributed prefix sums over groups of any size, using only DataFrame operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rarelens.execution import get_shuffle_partitions


def exclusive_prefix_sum(size: Column | str, window: WindowSpec) -> Column:
    """Sum ``size`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.coalesce(
        F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def with_cumulative_offset(
    df: DataFrame,
    output_col: str,
    keys: Sequence[str],
    size: Column,
    id_cols: Sequence[str],
    first: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, the sum of ``size`` over the preceding rows in each group.

    Rows are ordered by ``first``, then by a hash of ``id_cols[0]``, then by all ``id_cols``. The hash range is split
    into buckets that are summed independently, which spreads a large group across all tasks. The result does not
    depend on the partition count. ``keys`` must be non-null. ``df`` is scanned twice.
    """
    bucket_col = f"_{output_col}_lane"
    start_col = f"_{output_col}_start"
    id_hash = F.xxhash64(id_cols[0])
    bucket_bits = get_shuffle_partitions(df.sparkSession).bit_length() + 1
    leading_key = F.lit(0) if first is None else first
    bucketed = df.withColumn(
        bucket_col,
        F.struct(
            leading_key.alias("first"),
            F.shiftright(id_hash, 64 - bucket_bits).alias("draw"),
        ),
    )

    bucket_totals = bucketed.groupBy(*keys, bucket_col).agg(
        F.sum(size).alias(start_col)
    )
    bucket_offsets = bucket_totals.withColumn(
        start_col,
        exclusive_prefix_sum(start_col, Window.partitionBy(*keys).orderBy(bucket_col)),
    )
    bucket_window = Window.partitionBy(*keys, bucket_col).orderBy(id_hash, *id_cols)
    return (
        bucketed.join(bucket_offsets, [*keys, bucket_col])
        .withColumn(
            output_col, F.col(start_col) + exclusive_prefix_sum(size, bucket_window)
        )
        .drop(bucket_col, start_col)
    )
