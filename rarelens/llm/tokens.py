"""Vectorised tokenisation and n-gram extraction, with tokens stored as 64-bit hashes in flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAP, _WORD, _PUNCTUATION = 0, 1, 2
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The tokens of text ``i`` are ``hashes[offsets[i]:offsets[i + 1]]``. ``endings`` are their last two bytes."""

    hashes: np.ndarray
    offsets: np.ndarray
    endings: np.ndarray | None = None

    @property
    def counts(self) -> np.ndarray:
        """The number of tokens in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts)

    def of(self, text_index: int) -> np.ndarray:
        """Return the token hashes of one text."""
        return self.hashes[self.offsets[text_index] : self.offsets[text_index + 1]]

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-token values for each text."""
        return np.bincount(self.owners, values, len(self.offsets) - 1).astype(
            np.float64
        )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash of 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def tokenize(texts: pa.Array, punctuation: bool = False) -> Tokens:
    """Split texts into hashed, lower-cased alphanumeric tokens, optionally including runs of ASCII punctuation."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), r"[^\p{L}\p{N}\p{M}\x00-\x7f]", " "
    )
    # Pad each text with spaces so that tokens cannot span adjacent texts.
    padded = pc.binary_join_element_wise("", normalised.cast(pa.string()), "", " ")
    text_offsets = counts_to_offsets(pc.binary_length(padded).to_numpy())
    data = np.pad(
        np.frombuffer(padded.buffers()[2] or b"", np.uint8, text_offsets[-1]), (0, 8)
    )

    byte_classes = _byte_class_table(punctuation).take(data)
    boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
    token_runs = np.flatnonzero(byte_classes[boundaries] != _GAP)
    starts = boundaries[token_runs]
    ends = boundaries[token_runs + 1]
    endings = (data[ends - 2] * (ends - starts > 1)).astype(np.uint16) << 8 | data[
        ends - 1
    ]
    return Tokens(
        _hash_runs(data, starts, ends), np.searchsorted(starts, text_offsets), endings
    )


def ngrams(tokens: Tokens, n: int, keep_short: bool = False) -> Tokens:
    """Hash each text's n-grams. With ``keep_short``, a non-empty text under ``n`` tokens yields one padded n-gram."""
    counts = tokens.counts
    starts = tokens.offsets[:-1] + (n - 1) * np.arange(len(counts))
    length = len(tokens.hashes) + (n - 1) * len(counts)
    padded = np.zeros(length + n, np.uint64)
    padded[concat_ranges(starts, counts)] = tokens.hashes

    rolling_hashes = np.zeros(length, np.uint64)
    for offset in range(n):
        rolling_hashes *= _ODD_MULTIPLIER
        rolling_hashes += padded[offset : offset + length]
    ngram_counts = np.maximum(counts - n + 1, np.sign(counts) if keep_short else 0)
    return Tokens(
        mix64(rolling_hashes[concat_ranges(starts, ngram_counts)]),
        counts_to_offsets(ngram_counts),
    )


def _byte_class_table(punctuation: bool) -> np.ndarray:
    byte_classes = np.full(256, _GAP, np.uint8)
    if punctuation:
        byte_classes[ord("!") : ord("~") + 1] = _PUNCTUATION
    byte_classes[[byte for byte in range(256) if byte > 127 or chr(byte).isalnum()]] = (
        _WORD
    )
    return byte_classes


def _hash_runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash variable-length byte runs in 8-byte chunks."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    masks = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

    def hash_chunk(start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix64(uint64_view[start] & masks[np.minimum(end - start, 8)])

    hashes = hash_chunk(starts, ends)
    long_runs = np.flatnonzero(ends - starts > 8)
    n_extra_chunks = (ends[long_runs] - starts[long_runs] - 1) // 8
    run_idx = np.repeat(long_runs, n_extra_chunks)
    chunk_idx = concat_ranges(1, n_extra_chunks)
    np.add.at(
        hashes,
        run_idx,
        mix64(
            hash_chunk(starts[run_idx] + 8 * chunk_idx, ends[run_idx])
            + chunk_idx.astype(np.uint64)
        ),
    )
    return hashes
