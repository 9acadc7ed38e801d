"""Broadcast and skew-aware joins between a large table and a smaller lookup of unknown size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.execution import materialize

MAX_BROADCAST_ROWS = 500_000


def broadcast_if_small(
    df: DataFrame, n_rows: int, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if the DataFrame's known row count is at most ``max_rows``."""
    return F.broadcast(df) if n_rows <= max_rows else df


def pack_group_key(by: Sequence[str]) -> Column:
    """Pack zero or more grouping columns into a single null-safe join column named ``key``."""
    return (F.struct(*by) if by else F.lit(0)).alias("key")


def unpack_group_key(by: Sequence[str]) -> list[Column]:
    """Extract the grouping columns packed by `pack_group_key`."""
    return [F.col("key")[name].alias(name) for name in by]


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_rows: int = MAX_BROADCAST_ROWS,
    n_lookup: int | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with unique join keys, avoiding skew from hot keys.

    A lookup of at most ``max_rows`` rows is broadcast. For a larger one, only the hot keys' entries are broadcast;
    the remaining keys are too infrequent to cause skew and use a shuffle join. ``how`` is inner, left, left_semi or
    left_anti. The lookup is materialized and counted first, unless ``n_lookup`` provides its row count.
    """
    keys = list(on)
    if n_lookup is None:
        lookup_df = materialize(lookup_df)
        n_lookup = lookup_df.count()
    if n_lookup <= max_rows:
        return df.join(F.broadcast(lookup_df), keys, how)

    key_counts_df = materialize(df.groupBy(keys).count())
    n_rows = key_counts_df.agg(F.sum("count")).first()[0] or 0
    frequent_keys_df = key_counts_df.filter(F.col("count") > n_rows // max_rows).select(
        keys
    )
    hot_keys_df = F.broadcast(frequent_keys_df)
    hot_df = df.join(hot_keys_df, keys, "left_semi").join(
        F.broadcast(lookup_df.join(hot_keys_df, keys, "left_semi")), keys, how
    )
    return hot_df.unionByName(
        df.join(hot_keys_df, keys, "left_anti").join(lookup_df, keys, how)
    )
