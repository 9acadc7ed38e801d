"""Find the exact k-th smallest value of each group without sorting or shuffling the values.

The first scan counts values in buckets about 2% of their magnitude wide, which locates the bucket containing each
requested rank. Later scans filter to those buckets and subdivide them until each contains a single distinct value.
Only bucket counts are shuffled. Two scans are enough for millions of values per group and three for hundreds of
billions, unless the values are tightly clustered far from zero.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarelens.execution import collect_summary, create_local_dataframe

# Maximum number of buckets per search range, which bounds the rows that a single task has to sort.
MAX_PARTS = 200_000

# Veltkamp splitting: rounds a number to its six leading bits in three operations and preserves ordering.
_CLAMPED_VALUE_SQL = "greatest(least(double(value), 1e290), -1e290)"
_SCALED_VALUE_SQL = f"({_CLAMPED_VALUE_SQL} * {2**47 + 1}d)"
_LEADING_BITS_SQL = (
    f"{_SCALED_VALUE_SQL} - ({_SCALED_VALUE_SQL} - {_CLAMPED_VALUE_SQL})"
)

RankFunction = Callable[[Column], Sequence[Column]]


@dataclass(frozen=True)
class RankSelection:
    """A group's size, the requested ranks, and the value at each rank (None if the rank is out of range)."""

    size: int
    ranks: list[int]
    values: list


def select_ranks(
    values_df: DataFrame,
    keys: Sequence[str],
    rank_fn: RankFunction,
    max_parts: int = MAX_PARTS,
) -> dict[tuple, RankSelection]:
    """Find values by rank in each group of ``keys``. Intended for a moderate number of groups.

    ``values_df`` must have a finite numeric column ``value``. ``rank_fn`` maps the group size column to the requested
    1-based ranks; it may also reference the key columns.
    """
    histogram_df = _build_histogram(values_df, keys, F.expr(_LEADING_BITS_SQL))
    with_totals_df = histogram_df.withColumn(
        "n", F.sum("size").over(Window.partitionBy(*keys))
    )
    requested_df = with_totals_df.select(
        "*",
        F.posexplode(F.array(*rank_fn(F.col("n"))).cast("array<bigint>")).alias(
            "slot", "asked"
        ),
    )
    searches_df = _locate_ranks(
        requested_df.withColumn("rank", F.expr("least(greatest(asked, 1), n)")), keys
    )

    resolved = []
    while True:
        searches = collect_summary(searches_df)
        resolved += [search for search in searches if search.low == search.high]
        pending = [search for search in searches if search.low != search.high]
        if not pending:
            break
        searches_df = _refine_search_ranges(
            values_df,
            create_local_dataframe(values_df.sparkSession, pending, searches_df.schema),
            keys,
            max_parts,
        )

    selections: dict[tuple, RankSelection] = {}
    for search in sorted(resolved, key=lambda search: search.slot):
        selection = selections.setdefault(
            tuple(search[key] for key in keys), RankSelection(search.n, [], [])
        )
        selection.ranks.append(search.asked)
        selection.values.append(search.low if 1 <= search.asked <= search.n else None)
    return selections


def _build_histogram(
    values_df: DataFrame, keys: Sequence[str], bucket: Column
) -> DataFrame:
    """Compute each bucket's ``size``, ``low`` and ``high`` values, and the count ``before`` it within its group."""
    buckets_df = values_df.groupBy(*keys, bucket.alias("part")).agg(
        F.expr("count(*) as size"),
        F.expr("min(value) as low"),
        F.expr("max(value) as high"),
    )
    cumulative_window = Window.partitionBy(*keys).orderBy("part")
    return buckets_df.withColumn(
        "before", F.sum("size").over(cumulative_window) - F.col("size")
    )


def _locate_ranks(buckets_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the bucket containing each requested rank and make the rank relative to the start of that bucket."""
    matched_df = buckets_df.filter("rank > before and rank <= before + size")
    return matched_df.select(
        *keys,
        "n",
        "slot",
        "asked",
        F.expr("rank - before as rank"),
        "size",
        "low",
        "high",
    )


def _refine_search_ranges(
    values_df: DataFrame, searches_df: DataFrame, keys: Sequence[str], max_parts: int
) -> DataFrame:
    """Narrow each search range, bucketing by distinct value if it has few rows and by equal width otherwise.

    The searches have already been through `collect_summary`, which bounds the size of the broadcast.
    """
    key_conditions = [values_df[key].eqNullSafe(searches_df[key]) for key in keys]
    in_range_df = values_df.join(
        F.broadcast(searches_df),
        [*key_conditions, F.expr("value >= low and value <= high")],
    )
    bucket = F.expr(
        f"if(size <= {max_parts}, value, floor((value - low) / (high - low) * {max_parts}))"
    )
    histogram_df = _build_histogram(
        in_range_df.select(searches_df["*"], "value"),
        [*keys, "n", "slot", "asked", "rank"],
        bucket,
    )
    return _locate_ranks(histogram_df, keys)
