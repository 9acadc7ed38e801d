"""Class-stratified splits, folds and samples of exact size.

A seeded hash defines a reproducible random order within each class, which is split at given ranks. Only the hashes at
those ranks are looked up; each row is then assigned to a part by comparing its hash with these boundaries. The rows
are never sorted or shuffled, and a class of any size is distributed across all tasks.

The input has one row per ``id``, with ``class`` 0 or 1. It is scanned several times, so pass a materialized DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.functions.draws import as_fraction, seeded_hash, fraction_to_count
from rarelens.operators.order_statistics import (
    RankFunction,
    RankSelection,
    select_ranks,
)
from rarelens.operators.rows import ClassCounts, count_classes
from rarelens.operators.running_totals import running_totals
from rarelens.schema import CLASSES, FRAUD
from rarelens.settings import DEFAULTS


@dataclass(frozen=True)
class StratifiedBoundaries:
    """Boundaries that divide a random ordering of each class into consecutive parts, indexed from 0."""

    order: Column
    n_parts: int
    by_class: dict[int, RankSelection]

    def part(self) -> Column:
        """Return an expression for each row's part index."""
        part = F.lit(None).cast("int")
        for label, boundaries in self.by_class.items():
            empty_leading_parts = F.lit(sum(rank < 1 for rank in boundaries.ranks))
            exceeds_boundary = (
                (self.order > boundary).cast("int")
                for boundary in boundaries.values
                if boundary is not None
            )
            part = F.when(
                F.col("class") == label, sum(exceeds_boundary, empty_leading_parts)
            ).otherwise(part)
        return part

    def counts(self) -> list[ClassCounts]:
        """Return the class counts of each part."""
        counts_by_part = [dict.fromkeys(CLASSES, 0) for _ in range(self.n_parts)]
        for label, boundaries in self.by_class.items():
            offsets = [
                0,
                *(min(rank, boundaries.size) for rank in boundaries.ranks),
                boundaries.size,
            ]
            for part_counts, (start, end) in zip(
                counts_by_part, pairwise(offsets), strict=True
            ):
                part_counts[label] = end - start
        return counts_by_part


@dataclass(frozen=True)
class Split:
    """A DataFrame with a ``split`` column, and the class counts of each split."""

    rows: DataFrame
    counts: dict[str, ClassCounts]

    def only(self, *names: str) -> DataFrame:
        """Return the rows in the named splits."""
        return self.rows.filter(F.col("split").isin(*names))

    def size(self, name: str) -> int:
        """Return the row count of a split."""
        return sum(self.counts[name].values())

    def overall_counts(self) -> ClassCounts:
        """Return the class counts summed across all splits."""
        return sum_class_counts(list(self.counts.values()))

    def has_both_classes(self, *names: str) -> bool:
        """Return whether every named split contains both genuine and fraudulent rows."""
        return all(min(self.counts[name].values()) > 0 for name in names)


def sum_class_counts(counts_by_part: Sequence[ClassCounts]) -> ClassCounts:
    """Sum the class counts of several parts."""
    return {label: sum(counts[label] for counts in counts_by_part) for label in CLASSES}


def compute_stratified_boundaries(
    df: DataFrame,
    salts: Sequence[str],
    rank_fn: RankFunction,
    seed: int = DEFAULTS.seed,
) -> list[StratifiedBoundaries]:
    """Compute boundaries that split each class after the given ranks, in an independent random order per hash salt.

    ``rank_fn`` takes the class size column and returns ascending ranks. It may also reference the ``class`` column,
    and ``purpose``, which is an index into ``salts``.
    """
    sort_keys = [seeded_hash(salt, seed) for salt in salts]
    hashes_df = df.select(
        "class", F.posexplode(F.array(*sort_keys)).alias("purpose", "value")
    )
    selections = select_ranks(hashes_df, ["purpose", "class"], rank_fn)
    n_parts = len(rank_fn(F.lit(0))) + 1
    return [
        StratifiedBoundaries(
            sort_key,
            n_parts,
            {
                label: selections[index, label]
                for label in CLASSES
                if (index, label) in selections
            },
        )
        for index, sort_key in enumerate(sort_keys)
    ]


def stratified_split(
    df: DataFrame, fractions: Mapping[str, float], seed: int = DEFAULTS.seed
) -> Split:
    """Split each class by the named fractions. Boundaries are rounded half up; the last split takes the remainder."""
    cumulative_fractions = list(accumulate(fractions.values()))[:-1]
    (boundaries,) = compute_stratified_boundaries(
        df,
        ["split"],
        lambda size: [
            fraction_to_count(size, fraction) for fraction in cumulative_fractions
        ],
        seed,
    )
    split_df = df.withColumn("split", F.get(F.lit(list(fractions)), boundaries.part()))
    return Split(split_df, dict(zip(fractions, boundaries.counts(), strict=True)))


def holdout_split(
    df: DataFrame, test_size: float = DEFAULTS.test_size, seed: int = DEFAULTS.seed
) -> Split:
    """Split into ``train`` and ``test``."""
    return stratified_split(df, {"test": test_size, "train": 1 - test_size}, seed)


def three_way_split_fractions(
    train_size: float = DEFAULTS.train_size, val_size: float = DEFAULTS.val_size
) -> dict[str, float]:
    """Return the ``train``, ``val`` and ``test`` fractions, where ``test`` takes the remainder."""
    return {
        "train": train_size,
        "val": val_size,
        "test": float(1 - as_fraction(train_size) - as_fraction(val_size)),
    }


def three_way_split(
    df: DataFrame,
    train_size: float = DEFAULTS.train_size,
    val_size: float = DEFAULTS.val_size,
    seed: int = DEFAULTS.seed,
) -> Split:
    """Split into ``train``, ``val`` and ``test``."""
    return stratified_split(df, three_way_split_fractions(train_size, val_size), seed)


def compute_fold_boundaries(
    df: DataFrame, n_splits: int, n_repeats: int, seed: int = DEFAULTS.seed
) -> list[StratifiedBoundaries]:
    """Compute evenly spaced fold boundaries per class and repeat. Lower-numbered folds take the extra rows."""

    def compute_fold_end_ranks(size: Column) -> list[Column]:
        fold_size = F.call_function("div", size, F.lit(n_splits))
        remainder = size % n_splits
        return [
            fold_size * fold + F.least(F.lit(fold), remainder)
            for fold in range(1, n_splits)
        ]

    return compute_stratified_boundaries(
        df,
        [f"fold{repeat}" for repeat in range(n_repeats)],
        compute_fold_end_ranks,
        seed,
    )


def assign_folds(
    df: DataFrame,
    n_splits: int = DEFAULTS.n_splits,
    n_repeats: int = DEFAULTS.n_repeats,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Explode each row into one row per ``repeat_no``, with its ``fold`` for that repeat."""
    folds = [
        boundaries.part()
        for boundaries in compute_fold_boundaries(df, n_splits, n_repeats, seed)
    ]
    return df.select("*", F.posexplode(F.array(*folds)).alias("repeat_no", "fold"))


def draw_capped_samples(
    df: DataFrame, caps: Mapping[str, int], seed: int = DEFAULTS.seed
) -> DataFrame:
    """Draw one stratified sample per ``study`` of exactly min(cap, row count) rows, preserving the fraud rate."""
    counts = count_classes(df)
    total = max(sum(counts.values()), 1)
    sample_sizes = [min(cap, total) for cap in caps.values()]
    fraud_counts = [
        (2 * size * counts[FRAUD] + total) // (2 * total) for size in sample_sizes
    ]
    target_counts = F.lit(
        [
            [size - n_frauds, n_frauds]
            for size, n_frauds in zip(sample_sizes, fraud_counts, strict=True)
        ]
    )
    target_count = F.get(F.get(target_counts, "purpose"), "class")
    sample_boundaries = compute_stratified_boundaries(
        df, [f"cap:{study}" for study in caps], lambda _: [target_count], seed
    )
    study_labels = [
        F.when(boundaries.part() == 0, study)
        for study, boundaries in zip(caps, sample_boundaries, strict=True)
    ]
    return df.select(F.explode(F.array(*study_labels)).alias("study"), "*").filter(
        "study is not null"
    )


def time_split_counts(
    df: DataFrame, time_column: str, fractions: Mapping[str, float]
) -> DataFrame:
    """Count ``n_rows`` and ``n_frauds`` per ``split`` for a chronological split on a timestamp without time zone.

    A row is assigned to the first split whose cumulative fraction exceeds the fraction of strictly earlier rows, so
    rows with the same timestamp stay in the same split.
    """
    epoch_minutes_sql = f"(bigint(unix_date(date({time_column}))) * 24 + hour({time_column})) * 60 + minute({time_column})"
    epoch_micros = F.expr(
        f"({epoch_minutes_sql}) * 60000000 + bigint(extract(second from {time_column}) * 1000000) as moment"
    )
    counts_df = df.groupBy(epoch_micros).agg(
        F.expr("count(*) as n_rows"), F.expr("count_if(class = 1) as n_frauds")
    )
    when_clauses = (
        f"when (running_n_rows - n_rows) * {boundary.denominator} < total_n_rows * {boundary.numerator} then '{name}'"
        for name, boundary in zip(
            fractions, accumulate(map(as_fraction, fractions.values())), strict=True
        )
    )
    split = F.expr(f"case {' '.join(when_clauses)} end as split")
    totals_df = running_totals(counts_df, [], "moment", ["n_rows"])
    return totals_df.groupBy(split).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_frauds").alias("n_frauds")
    )
