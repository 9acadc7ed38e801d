"""Benchmark decontamination: detect documents that contain benchmark items.

Each passage of each document is queried against a BM25 index of the items. Candidates are then verified by the exact
n-gram overlap of their question and answer with the document. Long verbatim matches use an n-gram hash lookup, so they
are detected regardless of BM25 score. The search only scans the corpus, once per index.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import materialize, union_all
from rarelens.llm.batches import Batches, Annotator, map_chunks, annotation_struct
from rarelens.llm.bm25_index import (
    FILTER_BITS,
    BlockMaxIndex,
    CollectionStats,
    filter_slots,
    compute_collection_stats,
)
from rarelens.llm.corpus import or_empty, text_digest, unique_column_name
from rarelens.llm.offsets import with_cumulative_offset
from rarelens.llm.tokens import (
    Tokens,
    ngrams,
    counts_to_offsets,
    concat_ranges,
    tokenize,
)
from rarelens.operators.joins import join_lookup

# Maximum words per indexed item segment. Passages are twice as long and overlap by half, so any segment that
# occurs in a document is fully contained in one passage.
SEGMENT_WORDS = 32

# Number of (passage, segment) pairs per batch when computing score upper bounds.
PAIR_BATCH_SIZE = 2**22

_LEAKS_SCHEMA = "leaks array<struct<item_id long, bm25 double, question_overlap double, answer_overlap double>>"


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for detecting a benchmark item in a document. Matching ignores case, punctuation and whitespace.

    An item is a candidate if a passage scores at least ``min_bm25`` times the self-score of one of its segments. A word
    in the item is *covered* if it is part of a ``run_words``-gram that also occurs in the document, or of a shorter
    question or answer that occurs in full. A candidate has leaked if coverage reaches ``min_overlap`` for the whole
    item, or for a question or answer of at least ``telling_words`` words. An item has also leaked, regardless of score
    and overlap, if the document contains ``telling_words`` consecutive words from it. Items shorter than ``run_words``
    words are never flagged, because their matches are indistinguishable from chance.

    Each index holds about ``index_bytes`` of items; larger benchmarks are sharded, with one corpus scan per shard.
    All shards use term weights from the full benchmark, so sharding does not affect scores.
    """

    min_bm25: float = 0.4
    min_overlap: float = 0.5
    run_words: int = 4
    telling_words: int = 16
    index_bytes: int = 4 * 2**20


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add ``leaks``, the items found in each document with their scores and overlaps, and a ``contaminated`` flag.

    ``items`` has ``item_id``, ``question`` and ``answer`` columns. A null question or answer is treated as empty and
    has null overlap. Items are deduplicated, and null item IDs are reported as null. Null and empty texts are never
    flagged, and nothing is flagged if ``items`` is empty. Results depend only on the text, which may be any length, so
    duplicate rows get the same result. Other columns pass through unless they share a name with an output column.
    Empty input gives empty output.
    """
    return _with_leaks(docs, "leaks", items, rules).withColumn(
        "contaminated", F.size("leaks") > 0
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Drop the rows flagged by `find_leaks`, leaving the rest unchanged."""
    leaks_col = unique_column_name(docs, "leaks")
    return (
        _with_leaks(docs, leaks_col, items, rules)
        .filter(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def split_off_answers(items: DataFrame) -> DataFrame:
    """Split ``text`` into ``question`` and ``answer``. If it has several sentences or lines, the last is the answer."""
    prefix = F.regexp_extract(or_empty(), r"(?s)^(.*(?:[.?!]\s|\n))(?=\s*+\S)", 1)
    answer = F.when(prefix != "", F.substr(or_empty(), F.length(prefix) + 1))
    question = F.when(prefix != "", prefix).otherwise(or_empty())
    return items.select("item_id", question.alias("question"), answer.alias("answer"))


class LeakFinder:
    """Searches texts for the items in one index. A sharded benchmark requires global ``statistics``."""

    def __init__(
        self,
        items: pa.Table,
        rules: LeakRules,
        statistics: CollectionStats | None = None,
    ) -> None:
        self._rules = rules
        self._ids = items["item_id"].to_pylist()
        self._sides = _sides(items)
        segments = list(_iter_item_segments(self._sides, rules))
        self._item_of = [item_idx for item_idx, _ in segments]
        self._index = BlockMaxIndex(
            [segment for _, segment in segments], rules.min_bm25, statistics
        )
        self._quotes = _NgramIndex(
            self._sides, max(rules.telling_words, rules.run_words)
        )

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's leaks as (item ID, best BM25 score, question overlap, answer overlap) tuples."""
        words = tokenize(texts)
        result = [[] for _ in range(len(texts))]
        ngram_hits = self._quotes.search(words)
        bm25_hits = defaultdict(dict)
        for text_idx, item_idx, score in self._retrieve(words):
            bm25_hits[text_idx][item_idx] = max(
                score, bm25_hits[text_idx].get(item_idx, 0.0)
            )
        for text_idx in bm25_hits.keys() | ngram_hits.keys():
            get_text_ngrams = cache(partial(_ngram_set, words.of(text_idx)))
            for item_idx in sorted(bm25_hits[text_idx].keys() | ngram_hits[text_idx]):
                fields = [field.of(item_idx) for field in self._sides]
                coverage = [
                    (self._n_covered(field, get_text_ngrams), len(field))
                    for field in fields
                ]
                eligible = [
                    np.sum(coverage, axis=0),
                    *(
                        counts
                        for counts in coverage
                        if counts[1] >= self._rules.telling_words
                    ),
                ]
                if item_idx in ngram_hits[text_idx] or any(
                    n >= self._rules.min_overlap * n_words for n, n_words in eligible
                ):
                    score = bm25_hits[text_idx].get(item_idx) or self._best_score(
                        words.of(text_idx), item_idx
                    )
                    overlaps = (
                        n_covered / n_words if n_words else None
                        for n_covered, n_words in coverage
                    )
                    result[text_idx].append((self._ids[item_idx], score, *overlaps))
        return result

    def _best_score(self, words: np.ndarray, item_idx: int) -> float:
        entries = range(
            bisect_left(self._item_of, item_idx), bisect_right(self._item_of, item_idx)
        )
        passages = (
            words[start : start + 2 * SEGMENT_WORDS]
            for start in range(0, len(words), SEGMENT_WORDS)
        )
        return max(
            self._index.score(passage, entry)
            for passage in passages
            for entry in entries
        )

    def _retrieve(self, words: Tokens) -> Iterator[tuple[int, int, float]]:
        """Yield (text index, item index, BM25 score) for every passage hit, in text order."""
        n_passages = np.maximum((words.counts - 1) // SEGMENT_WORDS, 1)
        text_indices = np.repeat(np.arange(len(n_passages)), n_passages)
        starts = words.offsets[text_indices] + SEGMENT_WORDS * concat_ranges(
            0, n_passages
        )
        lengths = np.minimum(
            words.offsets[text_indices + 1] - starts, 2 * SEGMENT_WORDS
        )
        batch_size = max(PAIR_BATCH_SIZE // max(len(self._item_of), 256), 1)
        for batch_start in range(0, len(text_indices), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            passages = Tokens(
                words.hashes[concat_ranges(starts[batch], lengths[batch])],
                counts_to_offsets(lengths[batch]),
            )
            for passage_idx, entry, score in self._index.search(passages):
                yield int(text_indices[batch_start + passage_idx]), self._item_of[
                    entry
                ], score

    def _n_covered(
        self, field: np.ndarray, get_text_ngrams: Callable[[int], set[int]]
    ) -> int:
        n = min(self._rules.run_words, len(field))
        if n == 0:
            return 0
        match_mask = [ngram in get_text_ngrams(n) for ngram in _runs(field, n)]
        return np.count_nonzero(np.convolve(match_mask, np.ones(n)))


class _NgramIndex:
    """Index of all ``n_words``-grams in the items, including those that span the question-answer boundary."""

    def __init__(self, fields: list[Tokens], n_words: int) -> None:
        order = np.argsort(
            np.concatenate([field.owners for field in fields]), kind="stable"
        )
        item_tokens = Tokens(
            np.concatenate([field.hashes for field in fields])[order],
            sum(field.offsets for field in fields),
        )
        item_ngrams = ngrams(item_tokens, n_words)
        order = np.argsort(item_ngrams.hashes)
        self._n_words = n_words
        self._runs = item_ngrams.hashes[order]
        self._item_of = item_ngrams.owners[order]
        self._may_be_run = np.zeros(1 << FILTER_BITS, bool)
        self._may_be_run[filter_slots(self._runs)] = True

    def search(self, words: Tokens) -> defaultdict[int, set[int]]:
        """Map each text index to the indices of the items that share an n-gram with it."""
        text_ngrams = ngrams(words, self._n_words)
        matches = defaultdict(set)
        positions = np.flatnonzero(self._may_be_run[filter_slots(text_ngrams.hashes)])
        starts, stops = (
            np.searchsorted(self._runs, text_ngrams.hashes[positions], side)
            for side in ("left", "right")
        )
        text_indices = np.searchsorted(text_ngrams.offsets, positions, "right") - 1
        for text_idx, start, stop in np.column_stack([text_indices, starts, stops])[
            starts < stops
        ].tolist():
            matches[text_idx].update(self._item_of[start:stop].tolist())
        return matches


def _sides(items: pa.Table) -> list[Tokens]:
    return [tokenize(items[field].combine_chunks()) for field in ("question", "answer")]


def _iter_item_segments(
    field_tokens: list[Tokens], rules: LeakRules
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (item index, word hashes) for each segment to index, in item order."""
    for item_idx in range(len(field_tokens[0].counts)):
        fields = [field.of(item_idx) for field in field_tokens]
        if min(map(len, fields)) < max(rules.telling_words, rules.run_words):
            fields = [np.concatenate(fields)]
        for field in fields:
            if len(field) >= rules.run_words:
                yield from (
                    (item_idx, segment)
                    for segment in np.array_split(
                        field, -(-len(field) // SEGMENT_WORDS)
                    )
                )


def _runs(words: np.ndarray, n: int) -> list[int]:
    return ngrams(Tokens(words, np.array([0, len(words)])), n).hashes.tolist()


def _ngram_set(words: np.ndarray, n: int) -> set[int]:
    return set(_runs(words, n))


def _make_leak_annotator(
    items: pa.Table, statistics: CollectionStats | None, rules: LeakRules
) -> Annotator:
    finder = LeakFinder(items, rules, statistics)
    return lambda texts: [finder.leaks(texts)]


def _with_leaks(
    docs: DataFrame, name: str, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Add the leaks from all index shards as the column ``name``.

    To keep only one index in memory per task, each shard after the first runs in a separate scan. Only its matches are
    materialized, keyed by text digest, and all of them are joined back in a single join.
    """
    shards = _index_shards(items, rules)
    leak_exprs = (
        annotation_struct(
            docs.sparkSession,
            _LEAKS_SCHEMA,
            partial(_make_leak_annotator, *shard, rules),
        )["leaks"]
        for shard in shards
    )
    first_expr = next(leak_exprs)
    digest_col = unique_column_name(docs, "digest")
    extra_col = unique_column_name(docs, "further")
    shard_matches = [
        materialize(
            docs.select(
                text_digest().alias(digest_col), F.explode(leak_expr).alias(extra_col)
            ).distinct()
        )
        for leak_expr in leak_exprs
    ]
    if not shard_matches:
        return docs.withColumn(name, first_expr)
    leaks_by_digest = (
        union_all(shard_matches)
        .groupBy(digest_col)
        .agg(F.collect_list(extra_col).alias(extra_col))
    )
    joined = join_lookup(
        docs.withColumn(digest_col, text_digest()),
        leaks_by_digest,
        [digest_col],
        "left",
    )
    return joined.withColumn(
        name, F.sort_array(F.concat(first_expr, F.coalesce(extra_col, F.array())))
    ).drop(digest_col, extra_col)


def _index_shards(
    items: DataFrame, rules: LeakRules
) -> Iterator[tuple[pa.Table, CollectionStats | None]]:
    """Yield the distinct items in one or more shards of about ``index_bytes``, sized before any item is collected.

    If there are multiple shards, each comes with the global statistics for the terms it contains.
    """
    text_cols = (
        F.make_valid_utf8(or_empty(field)).alias(field)
        for field in ("question", "answer")
    )
    items = items.select(F.col("item_id").cast("long"), *text_cols).distinct()
    sort_keys = [(name, "ascending") for name in items.columns]
    item_bytes = F.octet_length("question") + F.octet_length("answer") + 1
    n_shards = -(-(items.agg(F.sum(item_bytes)).first()[0] or 0) // rules.index_bytes)
    if n_shards <= 1:
        yield items.toArrow().sort_by(sort_keys), None
        return
    sharded = materialize(
        with_cumulative_offset(
            items, "place", [], item_bytes, ["question", "answer", "item_id"]
        )
    )
    sharded = sharded.withColumn("shard", F.floor(F.col("place") / rules.index_bytes))
    partial_stats = materialize(_count_terms(sharded, rules))
    n_segments, total_length = partial_stats.agg(
        F.sum("n_parts"), F.sum("length")
    ).first()
    terms = partial_stats.select("shard", F.inline(F.arrays_zip("term", "n")))
    doc_freqs = materialize(
        terms.groupBy("term").agg(
            F.sum("n").alias("n"), F.collect_set("shard").alias("shards")
        )
    )
    for shard in range(n_shards):
        shard_terms = (
            doc_freqs.filter(F.array_contains("shards", shard))
            .select("term", "n")
            .toArrow()
        )
        freq_by_term = dict(
            zip(
                shard_terms["term"].to_numpy().view(np.uint64).tolist(),
                shard_terms["n"].to_pylist(),
                strict=True,
            )
        )
        yield sharded.filter(F.col("shard") == shard).toArrow().sort_by(
            sort_keys
        ), CollectionStats(n_segments, total_length, freq_by_term)


def _count_terms(items: DataFrame, rules: LeakRules) -> DataFrame:
    """Compute partial collection statistics over item segments, with one row per batch and ``shard``."""

    def compute_batch_stats(batches: Batches) -> Batches:
        for batch in batches:
            shards = batch["shard"].to_numpy()
            for shard in np.unique(shards).tolist():
                fields = _sides(pa.table(batch.filter(shards == shard)))
                n_segments, total_length, doc_freqs = compute_collection_stats(
                    [segment for _, segment in _iter_item_segments(fields, rules)]
                )
                terms = np.fromiter(doc_freqs, np.uint64).view(np.int64)
                freqs = np.fromiter(doc_freqs.values(), np.int64)
                row = {
                    "shard": shard,
                    "n_parts": n_segments,
                    "length": total_length,
                    "term": terms,
                    "n": freqs,
                }
                yield pa.RecordBatch.from_pylist([row])

    texts = items.select(
        "shard", "question", "answer", F.concat("question", "answer").alias("text")
    )
    return map_chunks(
        texts,
        compute_batch_stats,
        "shard long, n_parts long, length long, term array<long>, n array<long>",
    )
