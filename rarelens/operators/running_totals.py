"""Exact running totals over groups of any size.

A plain window sorts a whole group in one task. This module instead buckets the sort column into ranges of roughly equal
size and sums each range independently. One extra offset row per range supplies the totals of the preceding ranges.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rarelens.execution import materialize, get_shuffle_partitions

RANGES_PER_PARTITION = 4
MAX_RANGES = 50_000

# Rows sampled per range to estimate the boundaries. Boundaries affect only partition balance, never the result.
SAMPLES_PER_RANGE = 40


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    measures: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Add ``running_<measure>``, ``tied_<measure>`` and ``total_<measure>`` for every measure.

    Within each group, these are the cumulative sum, the sum over rows tied with the current row, and the group total.
    ``order_by`` must be numeric and non-null. Tied rows get the same running total. They are also processed by the
    same task, so pre-aggregate heavily tied values to avoid skew.
    """
    df = materialize(df)
    bucketed_df = _with_range_ids(df, order_by)
    sort_order = F.desc_nulls_first if descending else F.asc_nulls_first

    def build_window_columns(
        template: str, window: WindowSpec, prefix: str
    ) -> list[Column]:
        return [
            F.expr(template.format(name)).over(window).alias(prefix + name)
            for name in measures
        ]

    group_window = Window.partitionBy(*keys)
    preceding_window = group_window.orderBy(sort_order("_range")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_totals_df = bucketed_df.groupBy(*keys, "_range").agg(
        *(F.expr(f"sum({name}) as {name}") for name in measures)
    )
    offsets_df = range_totals_df.select(
        *keys,
        "_range",
        *build_window_columns("sum({})", preceding_window, ""),
        *build_window_columns("sum({})", group_window, "total_"),
    )

    # The offset row has a null sort key, so it sorts first in its range.
    running_window = Window.partitionBy(*keys, "_range").orderBy(sort_order(order_by))
    totals_df = bucketed_df.unionByName(offsets_df, allowMissingColumns=True).select(
        *df.columns,
        *build_window_columns("sum({})", running_window, "running_"),
        *build_window_columns(
            "sum({})",
            running_window.rangeBetween(Window.currentRow, Window.currentRow),
            "tied_",
        ),
        *build_window_columns("first(total_{})", running_window, "total_"),
    )
    return totals_df.filter(F.col(order_by).isNotNull())


def _with_range_ids(df: DataFrame, order_by: str) -> DataFrame:
    """Bucket rows by the sort column and add the bucket index as ``_range``."""
    # Adding zero normalises -0.0 to 0.0; Bucketizer would treat them as different values.
    keyed_df = df.withColumn("_place", F.expr(f"double(`{order_by}`) + 0"))
    bucketizer = Bucketizer(
        splits=_compute_range_boundaries(keyed_df.select("_place")),
        inputCol="_place",
        outputCol="_range",
    )
    return (
        bucketizer.setHandleInvalid("keep")
        .transform(keyed_df)
        .withColumn("_range", F.expr("int(_range)"))
    )


def _compute_range_boundaries(sort_keys_df: DataFrame) -> list[float]:
    """Estimate boundaries that split a column into ranges of roughly equal size, a few per shuffle partition."""
    n_ranges = min(
        RANGES_PER_PARTITION * get_shuffle_partitions(sort_keys_df.sparkSession),
        MAX_RANGES,
    )
    sample_size = n_ranges * SAMPLES_PER_RANGE
    sample_df = sort_keys_df.sample(
        sample_size / max(sort_keys_df.count(), sample_size), seed=0
    )
    inner_boundaries = np.sort(sample_df.toArrow()[0])[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]
    # Bucketizer requires at least two buckets, so 0 is always a boundary.
    return sorted(
        {
            -math.inf,
            0.0,
            *inner_boundaries[np.isfinite(inner_boundaries)].tolist(),
            math.inf,
        }
    )
