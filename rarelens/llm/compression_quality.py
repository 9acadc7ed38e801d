"""Classify text quality by comparing compressed sizes under Zstandard dictionaries trained on good and bad text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe, scratch_scope
from rarelens.llm.batches import Annotator, annotate
from rarelens.llm.calibration import Calibration, calibrate
from rarelens.llm.corpus import LABELS, label_counts, labelled_sample

# Compress chunks independently; otherwise back-references within a long text would mask the dictionary's effect.
SAMPLE_CHUNK_BYTES = 256
LEVEL = 3
N_FOLDS = 4

# Minimum ratio of training bytes to dictionary size. With less data, the dictionary shrinks, down to the minimum size.
TRAINING_RATIO = 3
MIN_DICTIONARY_BYTES = 1024


@dataclass(frozen=True)
class Dictionaries:
    """Compression dictionaries trained on bad and good text. An empty value means no dictionary is used."""

    bad: bytes
    good: bytes

    def compressors(self) -> list[zstandard.ZstdCompressor]:
        """Return one compressor per dictionary (bad, then good), configured for minimal frame overhead."""
        return [
            zstandard.ZstdCompressor(
                LEVEL,
                zstandard.ZstdCompressionDict(content) if content else None,
                write_content_size=False,
                write_dict_id=False,
            )
            for content in (self.bad, self.good)
        ]


@dataclass(frozen=True)
class CompressionClassifier:
    """Trained dictionaries and a calibration that maps compression advantage to the probability that a text is good."""

    dictionaries: Dictionaries
    calibration: Calibration


def fit_compression_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 2_000,
    max_bytes_per_label: int = 4 * 2**20,
    dictionary_bytes: int = 32 * 2**10,
) -> CompressionClassifier:
    """Train both dictionaries and calibrate on out-of-fold scores.

    ``labels`` has ``doc_id`` and ``label`` columns, where 1 means good. Training uses a sample of distinct, untruncated
    texts, capped per label at ``max_per_label`` rows and ``max_bytes_per_label`` bytes. If either class has no
    examples, every text's score is the smoothed positive rate.
    """
    texts, targets = _collect_training_sample(
        docs, labels, max_per_label, max_bytes_per_label
    )
    min_class_bytes = min(sum(map(len, texts[targets == label])) for label in LABELS)
    dict_size = max(
        min(dictionary_bytes, min_class_bytes // TRAINING_RATIO), MIN_DICTIONARY_BYTES
    )

    def train_dictionaries(mask: np.ndarray) -> Dictionaries:
        return Dictionaries(
            *(
                _train_dictionary(texts[mask & (targets == label)], dict_size)
                for label in LABELS
            )
        )

    folds = np.arange(len(texts)) % N_FOLDS
    oof_scores = np.zeros(len(texts))
    for fold in range(N_FOLDS):
        oof_scores[folds == fold] = compute_compression_advantages(
            texts[folds == fold], train_dictionaries(folds != fold).compressors()
        )
    return CompressionClassifier(
        train_dictionaries(folds >= 0),
        calibrate(oof_scores, targets, label_counts(labels)),
    )


def score_quality(docs: DataFrame, classifier: CompressionClassifier) -> DataFrame:
    """Add the compression ``advantage`` and ``score``, the probability that the text is good.

    The advantage is the difference between the full text's two compressed sizes divided by its uncompressed size, or 0
    for null or empty text. Scores depend only on the text, so duplicate rows score the same. Other columns pass through
    unless they share a name with an output column. Empty input gives empty output.
    """

    def make_scorer() -> Annotator:
        compressors = classifier.dictionaries.compressors()

        def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            advantages = compute_compression_advantages(
                texts.cast(pa.binary()).to_pylist(), compressors
            )
            return advantages, classifier.calibration.probability(advantages)

        return score_batch

    return annotate(docs, "advantage double, score double", make_scorer)


def compute_compression_advantages(
    texts: Sequence[bytes], compressors: Sequence[zstandard.ZstdCompressor]
) -> np.ndarray:
    """Return, for each text, the bytes saved per input byte by the second compressor relative to the first."""
    advantages = np.zeros(len(texts))
    for i, text in enumerate(texts):
        chunks = _chunk_text(text)
        bad_size, good_size = (
            sum(map(len, map(compressor.compress, chunks)))
            for compressor in compressors
        )
        advantages[i] = (bad_size - good_size) / max(len(text), 1)
    return advantages


@scratch_scope()
def _collect_training_sample(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collect the sample's encoded texts and labels, sorted by label and then by text hash.

    The byte limit is applied before any text is collected to the driver.
    """
    sample = labelled_sample(docs, labels, max_rows)
    remaining_bytes = dict.fromkeys(LABELS, max_bytes)
    selected_hashes = []
    for text_hash, label, size in sorted(
        sample.select("draw", "label", F.octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_hashes.append((text_hash,))
    join_keys = F.broadcast(
        create_local_dataframe(docs.sparkSession, selected_hashes, "draw long")
    )
    rows = sorted(
        sample.join(join_keys, "draw", "left_semi")
        .select("label", "draw", "text")
        .collect()
    )
    return np.array([row.text.encode() for row in rows], object), np.array(
        [row.label for row in rows], int
    )


def _train_dictionary(texts: Sequence[bytes], dict_size: int) -> bytes:
    chunks = [chunk for text in texts for chunk in _chunk_text(text)]
    if not chunks:
        return b""
    # The Zstandard trainer rejects very small inputs, so repeat the samples until there is enough data.
    n_repeats = -(-TRAINING_RATIO * MIN_DICTIONARY_BYTES // sum(map(len, chunks)))
    return zstandard.train_dictionary(
        dict_size, chunks * n_repeats, k=200, d=6, level=LEVEL
    ).as_bytes()


def _chunk_text(text: bytes) -> list[bytes]:
    return [
        text[start : start + SAMPLE_CHUNK_BYTES]
        for start in range(0, len(text), SAMPLE_CHUNK_BYTES)
    ]
