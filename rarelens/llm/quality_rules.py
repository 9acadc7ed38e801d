"""Quality filtering using heuristic text statistics and the likelihood ratio of trusted text to the full corpus.

The likelihoods come from two multinomial models over hashed unigrams and bigrams (Xie et al., 2023).
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import materialize, scratch_scope
from rarelens.llm.batches import Batches, annotate, map_chunks
from rarelens.llm.corpus import sanitized_text
from rarelens.llm.tokens import Tokens, ngrams, tokenize
from rarelens.operators.joins import broadcast_if_small

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Smoothing prior: corpus-distributed n-grams added to the target, per bucket. With a weaker prior, sampling gaps in
# a small target would penalize every text outside it.
PRIOR_NGRAMS = 5

_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


@scratch_scope()
def fit_log_ratios(
    docs: DataFrame, trusted: DataFrame, n_buckets: int = 10_000
) -> np.ndarray:
    """Return the log ratio of each n-gram bucket's probability in trusted documents to that in all documents.

    ``trusted`` holds the ``doc_id`` values of the target set. All n-grams are counted in a single pass, and each task
    emits at most ``n_buckets`` rows. The target distribution is smoothed towards the corpus, so all log ratios are 0
    when there is no trusted text.
    """

    def count_ngrams(batches: Batches) -> Batches:
        corpus_counts, target_counts = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            is_trusted = batch["trusted"].is_valid().to_numpy(zero_copy_only=False)
            for grams, buckets in _hashed_ngrams(batch["text"], n_buckets):
                corpus_counts += np.bincount(buckets, minlength=n_buckets)
                target_counts += np.bincount(
                    buckets[np.repeat(is_trusted, grams.counts)], minlength=n_buckets
                )
        bucket_ids = np.flatnonzero(corpus_counts)
        yield pa.record_batch(
            {
                "bucket": bucket_ids,
                "raw": corpus_counts[bucket_ids],
                "target": target_counts[bucket_ids],
            }
        )

    trusted_ids = materialize(
        trusted.select("doc_id", F.lit(True).alias("trusted")).distinct()
    )
    texts = docs.select("doc_id", sanitized_text())
    labeled = texts.join(
        broadcast_if_small(trusted_ids, trusted_ids.count()), "doc_id", "left"
    ).drop("doc_id")
    bucket_totals = (
        map_chunks(labeled, count_ngrams, "bucket long, raw long, target long")
        .groupBy("bucket")
        .sum("raw", "target")
    )
    bucket_ids, *counts = (
        column.to_numpy() for column in bucket_totals.toArrow().columns
    )
    corpus_counts, target_counts = (
        np.bincount(bucket_ids, weights, n_buckets) for weights in counts
    )

    corpus_probs = (corpus_counts + 1) / (corpus_counts.sum() + n_buckets)
    target_probs = (target_counts + PRIOR_NGRAMS * n_buckets * corpus_probs) / (
        target_counts.sum() + PRIOR_NGRAMS * n_buckets
    )
    return np.log(target_probs / corpus_probs)


def apply_quality_rules(
    docs: DataFrame, log_ratios: np.ndarray, min_log_ratio: float = -0.1
) -> DataFrame:
    """Add the statistics from `base_counts`, plus ``base_failed``, ``kept`` and ``log_ratio``.

    A text fails the base rules if it has fewer than 10 words or over 20% of them are in repeated windows. ``log_ratio``
    is the mean over its n-grams, or 0 if it has none. A text is kept if it passes the base rules and that mean is at
    least ``min_log_ratio``. The default rejects n-grams averaging about 10% rarer in trusted text than in the corpus.

    Null and empty texts have zero counts and fail. Results depend only on the text, which is never truncated, so
    duplicate rows get the same result. Other columns are preserved unless they share a name with an output column.
    Empty input produces empty output.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        counts = np.array([base_counts(text) for text in texts.to_pylist()], np.int64).T
        n_words, n_repeat_words = counts[0], counts[-1]
        failed = (n_words < MIN_WORDS) | (
            100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words
        )
        hashed = list(_hashed_ngrams(texts, len(log_ratios)))
        total = sum(grams.sum_by_text(log_ratios[buckets]) for grams, buckets in hashed)
        mean = total / np.maximum(sum(grams.counts for grams, _ in hashed), 1)
        return *counts, failed, ~failed & (mean >= min_log_ratio), mean

    return annotate(docs, _SCHEMA, lambda: score_batch)


def base_counts(text: str) -> tuple[int, int, int, int, int]:
    """Count ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    In order, these count words delimited by ASCII whitespace, code points in those words, characters in `SYMBOLS`,
    non-blank lines that duplicate an earlier line, and words covered by any repeated five-word window.
    """
    # bytes.split() splits only on ASCII whitespace, whereas str.split() also splits on Unicode whitespace.
    data = text.encode()
    words = data.split()
    n_spaces = len(data) - sum(map(len, words))
    lines = [line for line in data.split(b"\n") if line.strip()]
    n_symbols = len(data) - len(data.translate(None, SYMBOLS))
    return (
        len(words),
        len(text) - n_spaces,
        n_symbols,
        len(lines) - len(set(lines)),
        _n_repeat_words(words),
    )


def _n_repeat_words(words: list[bytes]) -> int:
    windows = list(
        zip(*(words[offset:] for offset in range(WINDOW_WORDS)), strict=False)
    )
    if len(set(windows)) == len(windows):
        return 0
    occurrences = Counter(windows)
    repeated = np.fromiter(map(occurrences.get, windows), int, len(windows)) > 1
    return np.count_nonzero(np.convolve(repeated, np.ones(WINDOW_WORDS)))


def _hashed_ngrams(
    texts: pa.Array, n_buckets: int
) -> Iterator[tuple[Tokens, np.ndarray]]:
    """Yield the unigrams, then the bigrams, of word and punctuation tokens along with their hash buckets."""
    tokens = tokenize(texts, punctuation=True)
    for grams in (tokens, ngrams(tokens, 2)):
        yield grams, (grams.hashes % np.uint64(n_buckets)).view(np.int64)
