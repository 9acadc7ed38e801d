"""Compute exact TF-IDF weights for every word shingle in a corpus.

Postings, one per (document, shingle) pair, are shuffled into buckets by shingle to compute document frequencies, and
then into buckets by document. They are packed into one row per batch and bucket for the shuffle, because one row per
posting would be several times the size of the corpus.

Most shingles occur in only one document. They can never match, so they are dropped before the second shuffle, and the
document gets their total weight as one *private* feature instead. This preserves all weighted Jaccard similarities.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import get_shuffle_partitions
from rarelens.llm.batches import BATCH_BYTES, Batches, map_chunks, split_batch
from rarelens.llm.tokens import Tokens, mix64, ngrams, counts_to_offsets, tokenize

TEXT_BYTES_PER_BUCKET = 4 * 2**20
MAX_HOT_SHINGLES = 1_000_000

# Postings are packed per batch to keep rows full, but built from smaller chunks of text to limit memory use.
HASH_CHUNK_BYTES = 2**19

# Expected number of sampled documents containing a shingle whose frequency is right at the hot threshold.
EXPECTED_SAMPLE_HITS = 32

_PACKED_TYPES = {
    "shingle": np.uint64,
    "doc": np.int64,
    "count": np.int32,
    "idf": np.float32,
}
_POSTINGS_SCHEMA = "bucket int, shingle binary, doc binary, count binary"

Postings = dict[str, np.ndarray]


@dataclass(frozen=True)
class WeightingConfig:
    """Settings for converting texts to weighted shingle sets.

    A shingle is ``shingle_words`` consecutive lower-cased words, or all words of a shorter text. Its weight is its
    term frequency times the IDF, ``1 + ln((1 + documents) / (1 + document frequency))``. The IDF is at least
    ``idf_floor`` times that of a unique shingle; without a floor, text shared by thousands of near-duplicates would
    have negligible weight compared with their typos.

    Shingles in more than about ``hot_documents`` documents are counted in advance, which does not affect the weights.
    """

    shingle_words: int = 5
    idf_floor: float = 0.5
    hot_documents: int = 5_000

    def idf(self, frequency: np.ndarray | int, n_documents: int) -> np.ndarray:
        """Return the IDF for the given document frequency, with ``idf_floor`` applied."""
        unique_idf = 1 + math.log((1 + n_documents) / 2)
        return np.maximum(
            1 + np.log((1 + n_documents) / (1 + frequency)), self.idf_floor * unique_idf
        )

    def shingles(self, texts: pa.Array) -> Tokens:
        """Return all shingles of each text, including duplicates."""
        return ngrams(tokenize(texts), self.shingle_words, keep_short=True)


class ShingleVector(NamedTuple):
    """The shingles a document shares with others, their weights, and the total weight of its remaining shingles.

    ``counts`` and ``n_private`` correspond to ``weights`` and ``private`` without the IDF factor.
    """

    doc_id: int
    shingles: np.ndarray
    weights: np.ndarray
    private: float
    counts: np.ndarray
    n_private: int


class _HotShingles(NamedTuple):
    """Sorted lookup table of hot shingles and their exact document frequencies."""

    shingles: np.ndarray
    frequencies: np.ndarray

    def find(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hot shingles in the input, and their positions in this table."""
        positions = np.searchsorted(self.shingles, shingles)
        in_bounds = np.flatnonzero(positions < len(self.shingles))
        hot_indices = in_bounds[
            self.shingles[positions[in_bounds]] == shingles[in_bounds]
        ]
        return hot_indices, positions[hot_indices]


def map_vectors(
    texts: DataFrame,
    skipped: DataFrame,
    corpus_size: tuple[int, int],
    weighting: WeightingConfig,
    callback: Callable[[Iterator[ShingleVector]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``callback`` to each bucket of document vectors and return the resulting rows.

    ``texts`` has a unique ``doc_id`` and a ``text``; ``corpus_size`` is its row count and total text bytes. Documents
    without words, and those whose ``doc_id`` is in ``skipped``, contribute to the weights but get no vector.
    """
    n_documents, n_bytes = corpus_size
    n_buckets = max(
        2 * get_shuffle_partitions(texts.sparkSession), n_bytes // TEXT_BYTES_PER_BUCKET
    )
    hot_shingles = _find_hot_shingles(texts, weighting)
    # Ids often have a regular stride, so use a prime number of buckets to avoid skew.
    n_doc_buckets = _next_prime(n_buckets)

    def emit_postings(batches: Batches) -> Batches:
        for batch in batches:
            parts = [
                part
                for chunk in split_batch(batch, HASH_CHUNK_BYTES)
                for part in _build_batch_postings(chunk, weighting)
            ]
            postings = {
                name: np.concatenate([part.pop(name) for part in parts])
                for name in list(parts[0])
            }
            # Hot shingles are already counted, so partition their postings by document to avoid skew.
            partition_keys, (hot_indices, _) = postings[
                "shingle"
            ].copy(), hot_shingles.find(postings["shingle"])
            partition_keys[hot_indices] = mix64(postings["doc"][hot_indices])
            yield _pack_postings(
                (partition_keys >> np.uint64(32)) * np.uint64(n_buckets)
                >> np.uint64(32),
                postings,
            )

    def add_idf(bucket: pa.Table) -> pa.Table:
        postings = _unpack_postings(bucket)
        _, inverse, counts = np.unique(
            postings["shingle"], return_inverse=True, return_counts=True
        )
        doc_frequency, (hot_indices, positions) = counts[inverse], hot_shingles.find(
            postings["shingle"]
        )
        doc_frequency[hot_indices] = hot_shingles.frequencies[positions]
        keep_mask = (doc_frequency > 1) | (postings["count"] < 0)
        shared = _take(postings, keep_mask) | {
            "idf": weighting.idf(doc_frequency[keep_mask], n_documents)
        }
        return pa.Table.from_batches(
            [_pack_postings(shared["doc"] % n_doc_buckets, shared)]
        )

    def process_doc_bucket(bucket: pa.Table, skipped_docs: pa.Table) -> pa.Table:
        postings = _unpack_postings(bucket)
        filtered_postings = _take(
            postings, ~np.isin(postings["doc"], skipped_docs["doc_id"].to_numpy())
        )
        return callback(
            _iter_vectors(filtered_postings, float(weighting.idf(1, n_documents)))
        )

    packed_postings = map_chunks(texts, emit_postings, _POSTINGS_SCHEMA, BATCH_BYTES)
    weighted_postings = packed_postings.groupBy("bucket").applyInArrow(
        add_idf, f"{_POSTINGS_SCHEMA}, idf binary"
    )
    skipped = skipped.select(
        F.pmod("doc_id", F.lit(n_doc_buckets)).cast("int").alias("bucket"), "doc_id"
    )
    return (
        weighted_postings.groupBy("bucket")
        .cogroup(skipped.groupBy("bucket"))
        .applyInArrow(process_doc_bucket, schema)
    )


def _find_hot_shingles(texts: DataFrame, weighting: WeightingConfig) -> _HotShingles:
    """Detect hot shingles in a sample, then compute their exact document frequencies over the full corpus."""

    def compute_frequencies(
        docs: DataFrame, restrict_to: _HotShingles | None
    ) -> DataFrame:
        def count_shingles(batches: Batches) -> Batches:
            for batch in batches:
                shingles = weighting.shingles(batch["text"])
                if restrict_to is not None:
                    hot_indices, _ = restrict_to.find(shingles.hashes)
                    shingles = Tokens(
                        shingles.hashes[hot_indices],
                        np.searchsorted(hot_indices, shingles.offsets),
                    )
                hashes = _build_postings(batch["doc_id"].to_numpy(), shingles)[
                    "shingle"
                ].view(np.int64)
                yield pa.record_batch(
                    list(np.unique(hashes, return_counts=True)), ["shingle", "n"]
                )

        return (
            map_chunks(docs, count_shingles, "shingle long, n long")
            .groupBy("shingle")
            .agg(F.sum("n").alias("n"))
        )

    def collect_frequencies(counts: DataFrame) -> _HotShingles:
        table = counts.toArrow()
        shingles = table["shingle"].to_numpy().view(np.uint64)
        order = np.argsort(shingles)
        return _HotShingles(shingles[order], table["n"].to_numpy()[order])

    expected_hits = min(EXPECTED_SAMPLE_HITS, weighting.hot_documents)
    sample_counts = compute_frequencies(
        texts.sample(expected_hits / weighting.hot_documents, seed=0), None
    ).filter(F.col("n") > expected_hits)
    candidates = collect_frequencies(
        sample_counts.orderBy(F.desc("n"), "shingle").limit(MAX_HOT_SHINGLES)
    )
    return (
        collect_frequencies(compute_frequencies(texts, candidates))
        if len(candidates.shingles)
        else candidates
    )


def _build_batch_postings(
    batch: pa.RecordBatch, weighting: WeightingConfig
) -> tuple[Postings, Postings]:
    """Return the shingle postings, plus one sentinel posting per document with its negated total shingle count."""
    ids = batch["doc_id"].to_numpy()
    shingles = weighting.shingles(batch["text"])
    totals = {
        "shingle": mix64(ids),
        "doc": ids,
        "count": -shingles.counts.astype(np.int32),
    }
    return _build_postings(ids, shingles), _take(totals, shingles.counts > 0)


def _build_postings(ids: np.ndarray, shingles: Tokens) -> Postings:
    """Return each document's distinct shingles with counts, contiguous by document so that the ids compress well."""
    docs = np.repeat(ids, shingles.counts)
    pair_hashes = shingles.hashes + np.repeat(mix64(ids), shingles.counts)
    order = np.argsort(pair_hashes)
    starts = _run_starts(pair_hashes[order])
    counts = np.zeros(len(pair_hashes), np.int32)
    counts[order[starts]] = np.diff(starts, append=len(pair_hashes))
    return _take({"shingle": shingles.hashes, "doc": docs, "count": counts}, counts > 0)


def _iter_vectors(postings: Postings, unique_idf: float) -> Iterator[ShingleVector]:
    order = np.argsort(postings["doc"])
    for indices in np.split(order, _run_starts(postings["doc"][order]))[1:]:
        doc_postings = _take(
            postings, indices[np.argsort(postings["shingle"][indices])]
        )
        shared = _take(doc_postings, doc_postings["count"] > 0)
        counts = shared["count"].astype(np.float32)
        n_private = -int(doc_postings["count"].sum())
        weights = (shared["count"] * shared["idf"]).astype(np.float32)
        yield ShingleVector(
            int(doc_postings["doc"][0]),
            shared["shingle"],
            weights,
            n_private * unique_idf,
            counts,
            n_private,
        )


def _pack_postings(buckets: np.ndarray, postings: Postings) -> pa.RecordBatch:
    """Pack postings into one row per bucket, storing each column's values as raw bytes."""
    order = np.argsort(
        buckets.astype(np.min_scalar_type(buckets.max(initial=0))), kind="stable"
    )
    starts = _run_starts(buckets[order])
    offsets = counts_to_offsets(np.diff(starts, append=len(order)))
    columns = {"bucket": pa.array(buckets[order[starts]].astype(np.int32))}
    for name, values in postings.items():
        packed = values[order].astype(_PACKED_TYPES[name], copy=False)
        buffers = [
            None,
            pa.py_buffer((offsets * packed.itemsize).astype(np.int32)),
            pa.py_buffer(packed),
        ]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(columns)


def _unpack_postings(table: pa.Table) -> Postings:
    packed_columns = (name for name in table.column_names if name in _PACKED_TYPES)
    return {
        name: np.frombuffer(b"".join(table[name].to_pylist()), _PACKED_TYPES[name])
        for name in packed_columns
    }


def _take(postings: Postings, indexer: np.ndarray) -> Postings:
    return {name: values[indexer] for name, values in postings.items()}


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def _next_prime(number: int) -> int:
    while any(number % divisor == 0 for divisor in range(2, math.isqrt(number) + 1)):
        number += 1
    return number
