"""A BM25 inverted index of short entries, using block-max WAND to find all entries that reach a score threshold.

Blocks are entry id ranges shared by all posting lists (Dimopoulos et al., 2013). This allows block upper bounds to be
computed for thousands of queries at once, so cursors (Ding and Suel, 2011) traverse only the few blocks whose bound
reaches the threshold. Neither pruning step drops an entry that exhaustive scoring would find.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np

from rarelens.llm.tokens import Tokens, counts_to_offsets, concat_ranges

K1, B = 1.2, 0.75

# A block's upper bound sums per-term maxima across all its entries, so pruning quickly degrades as blocks grow.
BLOCK_ENTRIES = 4

# Block upper bounds assume that an entry's lowest-impact terms, up to this fraction of the threshold, always match.
# These are the most frequent terms, whose posting lists would otherwise dominate the search cost.
LOW_IMPACT_FRACTION = 0.35

FILTER_BITS = 22

# Tolerance for comparing upper bounds with the threshold, so floating-point summation order never affects a match.
EPSILON = 1e-9

Postings = list[tuple[int, float]]


class CollectionStats(NamedTuple):
    """A collection's entry count, total length and per-term document frequencies."""

    n_entries: int
    length: int
    holders: dict[int, int]


def compute_collection_stats(entries: Sequence[np.ndarray]) -> CollectionStats:
    """Compute collection statistics from the given entries only."""
    doc_freqs = Counter(term for entry in entries for term in set(entry.tolist()))
    return CollectionStats(len(entries), sum(map(len, entries)), doc_freqs)


def compute_impacts(
    entries: Sequence[np.ndarray], stats: CollectionStats | None = None
) -> list[dict[int, float]]:
    """Compute each entry's BM25 term weights, normalized so that a query containing all its terms scores 1.

    If the entries are a subset of a collection, pass the full collection's ``stats``.
    """
    n_entries, total_length, doc_freqs = stats or compute_collection_stats(entries)
    entry_term_freqs = [Counter(entry.tolist()) for entry in entries]
    idf = {
        term: math.log(1 + (n_entries - n + 0.5) / (n + 0.5))
        for term, n in doc_freqs.items()
    }
    mean_length = total_length / max(n_entries, 1)

    impacts = []
    for term_freqs in entry_term_freqs:
        length_norm = K1 * (1 - B + B * term_freqs.total() / mean_length)
        weights = {
            term: idf[term] * tf * (K1 + 1) / (tf + length_norm)
            for term, tf in term_freqs.items()
        }
        total_weight = sum(weights.values())
        impacts.append(
            {term: weight / total_weight for term, weight in weights.items()}
        )
    return impacts


class BlockMaxIndex:
    """Index of non-empty term hash arrays. A query's score sums its distinct terms' weights from `compute_impacts`."""

    def __init__(
        self,
        entries: Sequence[np.ndarray],
        threshold: float,
        stats: CollectionStats | None = None,
    ) -> None:
        self._threshold = threshold
        self._least_bound = threshold - EPSILON
        n_blocks = max(-(-len(entries) // BLOCK_ENTRIES), 1)
        self._blocks: list[dict[int, Postings]] = [
            defaultdict(list) for _ in range(n_blocks)
        ]
        self._light = np.zeros(n_blocks)
        max_impacts: dict[tuple[int, int], float] = defaultdict(float)
        for entry_id, weights in enumerate(compute_impacts(entries, stats)):
            block_id, cumulative_impact = entry_id // BLOCK_ENTRIES, 0.0
            for term, impact in sorted(weights.items(), key=lambda pair: pair[1]):
                self._blocks[block_id][term].append((entry_id, impact))
                cumulative_impact += impact
                if cumulative_impact <= LOW_IMPACT_FRACTION * threshold:
                    self._light[block_id] = max(
                        self._light[block_id], cumulative_impact
                    )
                else:
                    max_impacts[term, block_id] = max(
                        max_impacts[term, block_id], impact
                    )

        keys = sorted(max_impacts)
        self._terms, self._n_blocks = np.unique(
            np.array([term for term, _ in keys], np.uint64), return_counts=True
        )
        self._first = counts_to_offsets(self._n_blocks)
        self._block_of = np.array([block_id for _, block_id in keys], np.int64)
        self._maximum_of = np.array([max_impacts[key] for key in keys])
        self._may_be_term = np.zeros(1 << FILTER_BITS, bool)
        self._may_be_term[filter_slots(self._terms)] = True

    def search(self, queries: Tokens) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query_id, entry_id, score)`` for every match at or above the threshold, in query order."""
        for query_id, block_id in zip(*self._live_blocks(queries), strict=True):
            posting_lists = self._blocks[block_id]
            for entry_id, score in self._wand(
                [
                    posting_lists[term]
                    for term in posting_lists.keys() & queries.of(query_id).tolist()
                ]
            ):
                yield query_id, entry_id, score

    def score(self, query: np.ndarray, entry_id: int) -> float:
        """Score one query against one entry, ignoring the threshold."""
        posting_lists = self._blocks[entry_id // BLOCK_ENTRIES]
        return math.fsum(
            dict(posting_lists[term]).get(entry_id, 0.0)
            for term in posting_lists.keys() & query.tolist()
        )

    def _live_blocks(self, queries: Tokens) -> tuple[list[int], list[int]]:
        """Return parallel lists of query ids and block ids for pairs whose upper bound reaches the threshold."""
        positions = np.flatnonzero(self._may_be_term[filter_slots(queries.hashes)])
        if len(positions) == 0:
            return [], []
        candidate_term_ids = np.searchsorted(
            self._terms[:-1], queries.hashes[positions]
        )
        is_indexed = self._terms[candidate_term_ids] == queries.hashes[positions]
        query_term_keys = np.sort(
            queries.owners[positions[is_indexed]] * len(self._terms)
            + candidate_term_ids[is_indexed]
        )
        query_ids, term_ids = np.divmod(
            query_term_keys[np.diff(query_term_keys, prepend=-1) > 0], len(self._terms)
        )

        posting_indices = concat_ranges(self._first[term_ids], self._n_blocks[term_ids])
        query_block_keys = (
            np.repeat(query_ids, self._n_blocks[term_ids]) * len(self._blocks)
            + self._block_of[posting_indices]
        )
        unique_keys, inverse = np.unique(query_block_keys, return_inverse=True)
        query_ids, block_ids = np.divmod(unique_keys, len(self._blocks))
        is_live = (
            np.bincount(inverse, self._maximum_of[posting_indices], len(unique_keys))
            + self._light[block_ids]
            >= self._least_bound
        )
        return query_ids[is_live].tolist(), block_ids[is_live].tolist()

    def _wand(self, posting_lists: list[Postings]) -> Iterator[tuple[int, float]]:
        """Run WAND over one block's posting lists, scoring only entries whose upper bound reaches the threshold."""
        cursors = [
            (postings[::-1], max(impact for _, impact in postings))
            for postings in posting_lists
        ]
        while cursors := sorted(
            (cursor for cursor in cursors if cursor[0]),
            key=lambda cursor: cursor[0][-1],
        ):
            bounds = zip(
                cursors,
                accumulate(max_impact for _, max_impact in cursors),
                strict=True,
            )
            pivot = next(
                (
                    remaining[-1][0]
                    for (remaining, _), bound in bounds
                    if bound >= self._least_bound
                ),
                None,
            )
            if pivot is None:
                return
            pivot_impacts = []
            for remaining, _ in cursors:
                while remaining and remaining[-1][0] <= pivot:
                    entry_id, impact = remaining.pop()
                    pivot_impacts.append(impact if entry_id == pivot else 0.0)
            if (score := math.fsum(pivot_impacts)) >= self._threshold:
                yield pivot, score


def filter_slots(hashes: np.ndarray) -> np.ndarray:
    """Map hashes to slots in a prefilter of ``2 ** FILTER_BITS`` flags, which rejects most before the exact lookup."""
    return (hashes >> np.uint64(64 - FILTER_BITS)).view(np.int64)
