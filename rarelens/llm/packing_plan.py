"""Bin packing of sequences using linear grouping (Fernandez de la Vega and Lueker, 1981).

The plan is built from a histogram of piece lengths and represents sequences with identical contents as one group. Its
size and cost therefore depend on the sequence capacity, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict, deque
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

# Column generation stops once no new configuration could reduce the sequence count by more than this fraction.
TOLERANCE = 1e-4
MAX_PRICING_ROUNDS = 200

# The (length, piece count) pairs of a length group, longest first.
LengthQueue = deque[tuple[int, int]]


class SequenceGroup(NamedTuple):
    """Sequences with the same remaining capacity (``room``) and ``contents``, given as (length, count) pairs."""

    room: int
    n_sequences: int
    contents: tuple[tuple[int, int], ...] = ()

    def adding(
        self, length: int, n_per_sequence: int, n_sequences: int
    ) -> SequenceGroup:
        """Return a group of ``n_sequences`` of these sequences, each with ``n_per_sequence`` more ``length`` pieces."""
        return SequenceGroup(
            self.room - length * n_per_sequence,
            n_sequences,
            (*self.contents, (length, n_per_sequence)),
        )


def plan_packing(
    counts: Mapping[int, int],
    capacity: int,
    n_groups: int = 256,
    large_fraction: float = 0.25,
) -> list[SequenceGroup]:
    """Build a packing plan from ``counts``, the number of pieces of each length from 1 to ``capacity``.

    Pieces longer than ``large_fraction`` of the capacity are split into ``n_groups`` equal-count groups and rounded
    up to their group's maximum length. A linear program chooses how often to use each configuration of the rounded
    sizes, then the actual lengths are substituted back. Remaining pieces are packed with best-fit decreasing.
    """
    if not all(1 <= length <= capacity for length in counts):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    full_groups = (
        [SequenceGroup(0, counts[capacity], ((capacity, 1),))]
        if counts.get(capacity)
        else []
    )
    large_counts = {
        length: n
        for length, n in counts.items()
        if large_fraction * capacity < length < capacity
    }
    queues = linear_groups(large_counts, n_groups)
    sizes = sorted(queues)
    demands = [sum(n for _, n in queues[size]) for size in sizes]

    groups = []
    for configuration, n_sequences in solve_cutting_stock(sizes, demands, capacity):
        filled = [SequenceGroup(capacity, n_sequences)]
        for size in configuration:
            filled = [
                subgroup
                for group in filled
                for subgroup in _fill_from_group(group, queues[size])
            ]
        groups += [group for group in filled if group.contents]

    remaining = Counter(
        {
            length: n
            for length, n in counts.items()
            if length < capacity and length not in large_counts
        }
    )
    for queue in queues.values():
        for length, n in queue:
            remaining[length] += n
    return full_groups + best_fit_decreasing(groups, remaining, capacity)


def linear_groups(counts: Mapping[int, int], n_groups: int) -> dict[int, LengthQueue]:
    """Split pieces, longest first, into equal-count groups keyed by maximum length, merging groups with equal keys."""
    per_group = -(-sum(counts.values()) // n_groups)
    queues = defaultdict(deque)
    size = 0
    free_slots = 0
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            if free_slots == 0:
                size, free_slots = length, per_group
            n_assigned = min(n, free_slots)
            queues[size].append((length, n_assigned))
            n = n - n_assigned
            free_slots = free_slots - n_assigned
    return queues


def solve_cutting_stock(
    sizes: list[int], demands: list[int], capacity: int
) -> list[tuple[list[int], int]]:
    """Return (configuration, usage count) pairs that meet the demands with the fewest sequences.

    A configuration is a list of sizes that fit in one sequence. Uses the simplex method with column generation and
    knapsack pricing (Gilmore and Gomory, 1961). Counts are rounded down, so a few pieces may remain unassigned.
    """
    if not sizes:
        return []
    widths = np.array(sizes)
    basis = np.diag(capacity // widths).astype(float)
    # Equal demands cause ties at every pivot, so perturb them slightly to prevent cycling.
    perturbed_demands = np.array(demands) * (
        1 + 1e-7 * np.sqrt(np.arange(1, len(sizes) + 1) / len(sizes))
    )
    for _ in range(MAX_PRICING_ROUNDS):
        inverse = np.linalg.inv(basis)
        candidates = _price_configurations(widths, inverse.sum(axis=0), capacity)
        if not _pivot(basis, inverse, perturbed_demands, candidates):
            break
    usage_counts = np.floor(np.linalg.solve(basis, demands) + 1e-6).astype(int).tolist()
    solution = zip(basis.T.astype(int), usage_counts, strict=True)
    return [
        (np.repeat(widths, column)[::-1].tolist(), n) for column, n in solution if n > 0
    ]


def best_fit_decreasing(
    groups: list[SequenceGroup], counts: Mapping[int, int], capacity: int
) -> list[SequenceGroup]:
    """Assign each piece, longest first, to the fullest sequence that fits it, opening a new sequence if none does."""
    groups = sorted(groups)
    for length, n in sorted(counts.items(), reverse=True):
        while n:
            best_index = bisect_left(groups, length, key=lambda group: group.room)
            group = (
                groups.pop(best_index)
                if best_index < len(groups)
                else SequenceGroup(capacity, n)
            )
            n_per_sequence = min(group.room // length, n)
            n_used = min(group.n_sequences, n // n_per_sequence)
            insort(groups, group.adding(length, n_per_sequence, n_used))
            if group.contents and n_used < group.n_sequences:
                insort(groups, group._replace(n_sequences=group.n_sequences - n_used))
            n -= n_per_sequence * n_used
    return groups


def _fill_from_group(
    group: SequenceGroup, queue: LengthQueue
) -> Iterator[SequenceGroup]:
    """Move one piece from ``queue`` into each sequence until the queue is empty, yielding the resulting subgroups."""
    n_remaining = group.n_sequences
    while n_remaining and queue:
        length, n = queue.popleft()
        n_assigned = min(n, n_remaining)
        if n_assigned < n:
            queue.appendleft((length, n - n_assigned))
        n_remaining -= n_assigned
        yield group.adding(length, 1, n_assigned)
    if n_remaining:
        yield group._replace(n_sequences=n_remaining)


def _pivot(
    basis: np.ndarray, inverse: np.ndarray, demands: np.ndarray, candidates: np.ndarray
) -> bool:
    """Pivot candidates into the basis in place while they reduce the sequence count. Return whether any entered."""
    for n_pivots in range(len(candidates)):
        values = candidates @ inverse.sum(axis=0)
        if values.max() <= 1 + TOLERANCE:
            return n_pivots > 0
        entering = candidates[values.argmax()]
        direction = inverse @ entering
        ratios = np.divide(
            inverse @ demands,
            direction,
            out=np.full(len(demands), np.inf),
            where=direction > 1e-7,
        )
        leaving = ratios.argmin()
        pivot_row = inverse[leaving] / direction[leaving]
        inverse -= np.outer(direction, pivot_row)
        inverse[leaving], basis[:, leaving] = pivot_row, entering
    return True


def _price_configurations(
    sizes: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """For each size, return the highest-value configuration containing it, as a row of counts per size."""
    best_value = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    stride = sizes.min()
    for start in range(stride, capacity - stride + 1, stride):
        capacities = np.arange(start, min(start + stride, capacity - stride + 1))
        remaining = capacities[:, None] - sizes
        candidate_values = np.where(remaining >= 0, best_value[remaining] + prices, 0)
        best_value[capacities] = np.maximum(candidate_values.max(axis=1), 0)
        last_item[capacities] = np.where(
            best_value[capacities] > 0, candidate_values.argmax(axis=1), -1
        )

    configurations = np.eye(len(sizes))
    capacities = capacity - sizes
    while len(active_rows := np.flatnonzero(last_item[capacities] >= 0)):
        items = last_item[capacities[active_rows]]
        configurations[active_rows, items] += 1
        capacities[active_rows] -= sizes[items]
    return configurations
