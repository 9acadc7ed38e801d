"""Convert each row's per-feature contributions into ranked reason codes, for any model type."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.functions.values import feature_name


def rank_top_contributions(
    contributions_df: DataFrame, features: Sequence[str], top_k: int
) -> DataFrame:
    """Explode the ``values`` and ``contributions`` arrays into each row's ``top_k`` contributions.

    ``reason_rank`` starts at 1 and is ordered by descending absolute contribution, with ties broken by feature order.
    """
    sorted_positions = "sort_array(transform(contributions, (part, position) -> struct(-abs(part), position))).position"
    top_df = contributions_df.selectExpr(
        "*", f"posexplode(slice({sorted_positions}, 1, {top_k})) as (place, position)"
    )
    return top_df.select(
        *contributions_df.drop("values", "contributions").columns,
        F.expr("place + 1 as reason_rank"),
        feature_name(features).alias("feature"),
        F.expr("`values`[position] as value"),
        # Adding zero normalizes the -0.0 produced by a zero weight to 0.0.
        F.expr("contributions[position] + 0 as contribution"),
    )
