"""Bin values using per-group cut points, which Spark ML's Bucketizer does not support."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.functions.values import double_array_sql


def quantile_cuts(value_col: str, n_bins: int) -> Column:
    """Build the aggregate ``cuts``: evenly spaced approximate quantiles, including the group's minimum and maximum.

    The fraction of values strictly between two adjacent cut points is less than ``1.5 / n_bins``.
    """
    probabilities_sql = double_array_sql(i / n_bins for i in range(n_bins + 1))
    return F.expr(
        f"percentile_approx({value_col}, {probabilities_sql}, {5 * n_bins}) as cuts"
    )


def with_bin_index(df: DataFrame, value_col: str, max_cuts: int) -> DataFrame:
    """Add the bin index ``passed``: the number of entries in the row's sorted ``cuts`` array at or below its value.

    This is a binary search with one projection per step, so it stays within whole-stage codegen. Group by the result
    before filtering on it: otherwise the predicate would be pushed down through every projection.
    """
    df = df.withColumn("passed", F.lit(0))
    for bit in reversed(range(max_cuts.bit_length())):
        step = 1 << bit
        # The lower bits are still 0, so bitwise OR acts as addition without an overflow check.
        df = df.withColumn(
            "passed",
            F.expr(
                f"passed | if(get(cuts, passed | {step - 1}) <= {value_col}, {step}, 0)"
            ),
        )
    return df
