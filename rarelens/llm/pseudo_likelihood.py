"""Score documents by masked pseudo-likelihood (Salazar et al., 2020), using a model trained on the corpus itself.

Each token is masked in turn and predicted from its left and right context. A document's score is the sum of those
log-probabilities. Spark builds the vocabulary from all documents and trains by iterative parameter mixing (McDonald
et al., 2010): in each epoch, every task trains a replica of the network on its partition and the replicas are averaged.

For a rare word, the network predicts its suffix class. Multiplying by the word's relative frequency in that class,
from exact corpus counts, gives the probability of the word itself (Brown et al., 1992).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import materialize
from rarelens.llm.batches import Batches, map_chunks, annotation_struct
from rarelens.llm.corpus import (
    sanitized_text,
    text_digest,
    unique_column_name,
    expand_struct,
)
from rarelens.llm.tokens import Tokens, mix64, concat_ranges, tokenize
from rarelens.llm.window_network import WindowNetwork
from rarelens.operators.joins import join_lookup

SCORING_BATCH_SIZE = 16_384

# Parameters are averaged in slices of this length, so that no task receives every replica in full.
SLICE_LENGTH = 512

# Maximum number of top word counts kept in memory per task. The rest are looked up by join, with the same result.
HELD_WORDS = 500_000

# Pseudocount for words not seen during training.
UNSEEN_COUNT = 0.5


@dataclass(frozen=True)
class Training:
    """AdaGrad settings. Each of the ``n_passes`` epochs reads every document and masks ``mask_share`` of the tokens."""

    n_passes: int = 2
    mask_share: float = 0.05
    batch_size: int = 1024
    learning_rate: float = 0.15
    seed: int = 0


@dataclass(frozen=True)
class Vocabulary:
    """Maps the most frequent words to their own token ids and all others to ``n_endings`` hashed suffix classes."""

    words: np.ndarray
    n_endings: int

    def encode(
        self, tokens: Tokens, network: WindowNetwork
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids with padding around each text, and the positions of the tokens in it."""
        vocab_ids = pd.Index(self.words).get_indexer(tokens.hashes)
        rare_indices = np.flatnonzero(vocab_ids < 0)
        vocab_ids[rare_indices] = len(self.words) + _ending_classes(
            tokens.endings[rare_indices], self.n_endings
        )
        n_texts = len(tokens.counts)
        positions = concat_ranges(
            tokens.offsets[:-1] + network.reach * np.arange(1, n_texts + 1),
            tokens.counts,
        )
        length = len(positions) + network.reach * (n_texts + 1)
        token_ids = np.full(
            length, network.n_tokens, np.min_scalar_type(network.n_tokens)
        )
        token_ids[positions] = vocab_ids
        return token_ids, positions


@dataclass(frozen=True)
class MaskedModel:
    """A trained network, its token counts, and a DataFrame of every ``word`` with its count ``n``.

    Only that DataFrame grows with the corpus. It is stored by `materialize`, and the model is valid only while that
    data exists.
    """

    vocabulary: Vocabulary
    network: WindowNetwork
    parameters: np.ndarray
    token_counts: np.ndarray
    word_counts: DataFrame


def train_masked_model(
    docs: DataFrame,
    network: WindowNetwork = WindowNetwork(),
    training: Training = Training(),
) -> MaskedModel:
    """Train on all texts, including duplicates. A corpus with no tokens yields a uniform token distribution.

    Tokens are lowercased words and runs of punctuation. The model varies slightly with the input partitioning.
    """
    texts = docs.select(sanitized_text())
    word_counts = materialize(_count_words(texts, network.n_tokens // 4))
    vocabulary, counts = _build_vocabulary(
        word_counts, network.n_tokens, network.n_tokens // 4
    )
    model = MaskedModel(
        vocabulary,
        network,
        network.initial_parameters(counts, training.seed),
        counts,
        word_counts,
    )
    for epoch in range(training.n_passes if counts.any() else 0):
        model = replace(
            model,
            parameters=_train_averaged_epoch(
                texts, model, replace(training, seed=training.seed + epoch)
            ),
        )
    return model


def score_pseudo_likelihood(docs: DataFrame, model: MaskedModel) -> DataFrame:
    """Add ``n_tokens``, ``log_likelihood`` (summed over all tokens, in nats) and ``pseudo_perplexity``.

    Null texts and texts without tokens get a log-likelihood of 0 and a null perplexity. Scores depend only on the text,
    which is never truncated, so duplicate rows score the same. Other columns are preserved unless they share a name
    with an output column. Empty input produces empty output.
    """
    vocabulary = model.vocabulary
    network = model.network
    parameters = model.parameters
    top_words, top_counts = _collect_top_words(model.word_counts)
    # Words missing from top_words get index -1, which selects the trailing 0. Their counts come from the join.
    log_counts = np.append(np.log(top_counts), 0.0)
    log_totals = np.log(np.maximum(model.token_counts, UNSEEN_COUNT))

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        tokens = tokenize(texts, punctuation=True)
        token_ids, positions = vocabulary.encode(tokens, network)
        word_indices = top_words.get_indexer(tokens.hashes)
        log_probs = log_counts[word_indices] - log_totals[token_ids[positions]]
        for start in range(0, len(positions), SCORING_BATCH_SIZE):
            batch_slice = slice(start, start + SCORING_BATCH_SIZE)
            log_probs[batch_slice] += network.log_probabilities(
                parameters, token_ids, positions[batch_slice]
            )
        return (
            tokens.counts,
            tokens.sum_by_text(log_probs),
            tokens.sum_by_text(word_indices < 0),
        )

    digest_col, sums_col, mean_col = (
        unique_column_name(docs, name) for name in ("digest", "sums", "mean")
    )
    partial_sums = annotation_struct(
        docs.sparkSession,
        "n_tokens long, total double, n_joined double",
        lambda: score_batch,
    )
    means = _mean_log_counts(docs, model.word_counts, top_words).toDF(
        digest_col, mean_col
    )
    joined = join_lookup(
        docs.withColumns({digest_col: text_digest(), sums_col: partial_sums}),
        means,
        [digest_col],
        "left",
    )

    n_tokens = F.col(sums_col)["n_tokens"]
    total = F.col(sums_col)["total"] + F.col(sums_col)["n_joined"] * F.coalesce(
        mean_col, F.lit(0.0)
    )
    perplexity = F.exp(F.try_divide(-total, n_tokens))
    scores = F.struct(
        n_tokens.alias("n_tokens"),
        total.alias("log_likelihood"),
        perplexity.alias("pseudo_perplexity"),
    )
    return expand_struct(joined, scores).drop(digest_col, sums_col, mean_col)


def _count_words(texts: DataFrame, n_suffix_classes: int) -> DataFrame:
    """Return each distinct ``word`` with its suffix class (``ending``) and exact count ``n``."""

    def count_batch_words(batches: Batches) -> Batches:
        for batch in batches:
            tokens = tokenize(batch["text"], punctuation=True)
            codes, words = pd.factorize(tokens.hashes.view(np.int64))
            suffixes = np.empty(len(words), np.uint16)
            counts = np.bincount(codes, minlength=len(words))
            suffixes[codes] = tokens.endings
            yield pa.record_batch(
                {
                    "word": words,
                    "ending": _ending_classes(suffixes, n_suffix_classes),
                    "n": counts,
                }
            )

    grouped_counts = map_chunks(
        texts, count_batch_words, "word long, ending long, n long"
    ).groupBy("word")
    return grouped_counts.agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


def _build_vocabulary(
    word_counts: DataFrame, n_tokens: int, n_suffix_classes: int
) -> tuple[Vocabulary, np.ndarray]:
    """Build a vocabulary from the most frequent words and return it with the count of each token."""
    # ``collect`` would fetch the top rows of every partition rather than just the global top rows.
    top_words = (
        word_counts.orderBy(F.desc("n"), "word")
        .limit(n_tokens - n_suffix_classes)
        .toArrow()
    )
    words, suffix_classes, n = (
        top_words[name].to_numpy() for name in ("word", "ending", "n")
    )
    counts = np.zeros(n_tokens, np.int64)
    counts[: len(words)] = n
    for suffix_class, total in word_counts.groupBy("ending").sum("n").collect():
        counts[len(words) + suffix_class] = total
    np.subtract.at(counts, len(words) + suffix_classes, n)
    return Vocabulary(words.view(np.uint64), n_suffix_classes), counts


def _collect_top_words(word_counts: DataFrame) -> tuple[pd.Index, np.ndarray]:
    """Collect up to `HELD_WORDS` top words with their counts. These include all hot keys that would skew a join."""
    histogram = (
        word_counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    )
    excluded_counts = histogram["n"].to_numpy()[
        np.cumsum(histogram["count"].to_numpy()) > HELD_WORDS
    ]
    top_words = (
        word_counts.where(F.col("n") > int(excluded_counts.max(initial=0)))
        .select("word", "n")
        .toArrow()
    )
    return (
        pd.Index(top_words["word"].to_numpy().view(np.uint64)),
        top_words["n"].to_numpy(),
    )


def _mean_log_counts(
    docs: DataFrame, word_counts: DataFrame, top_words: pd.Index
) -> DataFrame:
    """Return the mean log-count of words not in ``top_words`` per text digest. Duplicate texts do not affect it."""

    def count_rare_words(batches: Batches) -> Batches:
        for batch in batches:
            tokens = tokenize(batch["text"], punctuation=True)
            rare_indices = np.flatnonzero(top_words.get_indexer(tokens.hashes) < 0)
            codes, words = pd.factorize(tokens.hashes[rare_indices].view(np.int64))
            pairs, counts = np.unique(
                tokens.owners[rare_indices] * len(words) + codes, return_counts=True
            )
            rows, codes = np.divmod(pairs, len(words))
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(rows),
                    "word": words[codes],
                    "times": counts,
                }
            )

    texts = docs.select(text_digest().alias("digest"), sanitized_text())
    term_frequencies = map_chunks(
        texts, count_rare_words, "digest binary, word long, times long"
    )
    joined = term_frequencies.join(
        word_counts.select("word", "n").hint("merge"), "word", "left"
    )
    log_count = F.log(F.coalesce("n", F.lit(UNSEEN_COUNT)))
    return joined.groupBy("digest").agg(
        (F.sum(F.col("times") * log_count) / F.sum("times")).alias("mean")
    )


def _train_averaged_epoch(
    texts: DataFrame, model: MaskedModel, training: Training
) -> np.ndarray:
    """Train one replica per task and average the parameters, weighted by each replica's number of masked tokens."""
    vocabulary = model.vocabulary
    network = model.network
    initial_parameters = model.parameters

    def train_partition(batches: Batches) -> Batches:
        parameters = initial_parameters.copy()
        squared_grad_sum = np.ones_like(initial_parameters)
        n_masked = 0
        for batch in batches:
            token_ids, positions = vocabulary.encode(
                tokenize(batch["text"], punctuation=True), network
            )
            rng = np.random.default_rng([training.seed, len(positions)])
            masked = rng.choice(
                positions,
                int(np.ceil(training.mask_share * len(positions))),
                replace=False,
            )
            n_masked += len(masked)
            for start in range(0, len(masked), training.batch_size):
                gradient = network.gradient(
                    parameters, token_ids, masked[start : start + training.batch_size]
                )
                squared_grad_sum += gradient * gradient
                parameters -= (
                    training.learning_rate * gradient / np.sqrt(squared_grad_sum)
                )
        if n_masked:
            starts = np.arange(0, len(parameters), SLICE_LENGTH, dtype=np.int32)
            slices = pa.ListArray.from_arrays(
                np.append(starts, np.int32(len(parameters))), parameters
            )
            yield pa.record_batch(
                {
                    "start": starts,
                    "weight": np.full(len(starts), float(n_masked)),
                    "slice": slices,
                }
            )

    replicas = map_chunks(
        texts, train_partition, "start int, weight double, slice array<float>"
    )
    means = (
        replicas.groupBy("start")
        .agg(Summarizer.mean(array_to_vector(F.col("slice")), F.col("weight")))
        .collect()
    )
    return np.concatenate(
        [mean.toArray() for _, mean in sorted(means, key=lambda row: row.start)],
        dtype=np.float32,
    )


def _ending_classes(suffixes: np.ndarray, n_classes: int) -> np.ndarray:
    return (mix64(suffixes) % np.uint64(n_classes)).view(np.int64)
