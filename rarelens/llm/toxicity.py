"""Score toxicity by the density of weighted lexicon terms, and learn a lexicon from labelled documents."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarelens.execution import scratch_scope
from rarelens.llm.batches import Batches, Annotator, annotate, filter_texts, map_chunks
from rarelens.llm.calibration import (
    Calibration,
    base_rate_calibration,
    calibrate,
    sigmoid,
)
from rarelens.llm.corpus import LABELS, label_counts, labelled_sample
from rarelens.llm.lexicon import TermMatcher, fold

# Benign English phrases containing words that are offensive in other contexts.
ALLOWED_PHRASES = (
    "dumb luck",
    "garbage collect*",
    "idiot proof",
    "jerk chicken",
    "maine coon",
    "soap scum",
    "trash can",
)

# Smoothing added to every text's word count, so that a single match cannot dominate a very short text.
PADDING_WORDS = 200

STEM_LENGTHS = range(4, 9)
MIN_TOXIC_TEXTS = 3
MIN_LIFT = 4

# Each Newton step adds up to TERMS_PER_STEP terms to the active set and is solved with INNER_STEPS gradient steps. The
# fit converges when the loss gradient is within FIT_TOLERANCE for every term, active or not.
TERMS_PER_STEP = 100
INNER_STEPS = 150
FIT_TOLERANCE = 1e-3

# Terms below this weight barely affect any score, and are pruned to keep the lexicon small.
MIN_WEIGHT = 0.25


@dataclass(frozen=True)
class Lexicon:
    """Term weights, allowlisted phrases, and the calibration that maps density to a score.

    Terms and phrases use the `TermMatcher` syntax. The default calibration suits hand-written weights around 1: a
    100-word text with a total weight of 1.5 scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    calibration: Calibration = Calibration(800.0, -4.0)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``n_matches``, ``density`` (total match weight per word) and ``score``, the probability of being toxic.

    Null or empty texts have no matches and get the lowest score. The score depends only on the full text, so duplicate
    rows score the same. Other columns pass through unless they share a name with an added column. Empty input produces
    empty output.
    """
    return annotate(
        docs,
        "n_matches long, density double, score double",
        lambda: _make_scorer(lexicon),
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = 0.3) -> DataFrame:
    """Drop the rows that `score_toxicity` scores at or above the threshold, and keep the others unchanged.

    Texts with no matches are always kept, so that an empty lexicon's base rate cannot reject a whole corpus.
    """

    def make_predicate() -> Callable[[pa.Array], np.ndarray]:
        scorer = _make_scorer(lexicon)

        def is_clean(texts: pa.Array) -> np.ndarray:
            n_matches, _, score = scorer(texts)
            return (n_matches == 0) | (score < threshold)

        return is_clean

    return filter_texts(docs, make_predicate)


@scratch_scope()
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = ALLOWED_PHRASES,
    max_per_label: int = 5_000,
    penalty: float = 0.25,
) -> Lexicon:
    """Learn a weighted lexicon of the words and stems that predict toxicity, in any language.

    ``labels`` has a ``doc_id`` and a ``label``, 1 for toxic. Training uses the full, deduplicated texts of at most
    ``max_per_label`` documents per label. Candidate terms must occur in several toxic texts and have high lift. A
    logistic regression with non-negative weights and an L1 ``penalty`` then selects the terms needed to explain the
    labels, dropping those that merely co-occur with them. If either label has no examples, the lexicon is empty and
    every text scores the smoothed base rate of toxic labels.
    """
    population_counts = label_counts(labels)
    sample_df = labelled_sample(docs, labels, max_per_label)
    sample_counts = label_counts(sample_df)
    terms = _candidate_terms(sample_df, sample_counts) if all(sample_counts) else []
    if not terms:
        return Lexicon({}, exceptions, base_rate_calibration(population_counts))

    def make_featuriser() -> Annotator:
        matcher = TermMatcher(terms, exceptions)

        def featurise(texts: pa.Array) -> tuple[list, list]:
            doc_counts = [
                (Counter(matcher.find(words)), len(words))
                for words in map(fold, texts.to_pylist())
            ]
            densities = [
                [count / (n + PADDING_WORDS) for count in matches.values()]
                for matches, n in doc_counts
            ]
            return [list(matches) for matches, _ in doc_counts], densities

        return featurise

    features_df = annotate(
        sample_df, "terms array<int>, densities array<float>", make_featuriser
    )
    table = features_df.drop("text").toArrow().sort_by("draw")
    targets = table["label"].to_numpy().astype(int)
    rows = pc.list_parent_indices(table["terms"]).to_numpy()
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("terms", "densities")
    )

    weights = _fit_sparse_logistic(
        rows, columns, values * 2 * PADDING_WORDS, targets, len(terms), penalty
    )
    weights[weights < MIN_WEIGHT] = 0
    densities = np.bincount(rows, values * weights[columns], len(targets))
    term_weights = {
        terms[index]: float(weights[index]) for index in np.flatnonzero(weights)
    }
    return Lexicon(
        term_weights, exceptions, calibrate(densities, targets, population_counts)
    )


def _make_scorer(lexicon: Lexicon) -> Annotator:
    matcher = TermMatcher(list(lexicon.weights), lexicon.exceptions)
    weights = list(lexicon.weights.values())

    def score_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_matches = np.zeros(len(texts), np.int64)
        density = np.zeros(len(texts))
        for row, words in enumerate(map(fold, texts.to_pylist())):
            matches = matcher.find(words)
            n_matches[row] = len(matches)
            density[row] = sum(weights[term] for term in matches) / (
                len(words) + PADDING_WORDS
            )
        return n_matches, density, lexicon.calibration.probability(density)

    return score_texts


def _candidate_terms(sample_df: DataFrame, sample_counts: Sequence[int]) -> list[str]:
    """Return the words and stems that meet the minimum toxic document frequency and the minimum lift."""

    def count_doc_freqs(batches: Batches) -> Batches:
        for batch in batches:
            doc_freqs = {label: Counter() for label in LABELS}
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist(), strict=True
            ):
                words = set(fold(text))
                stems = {
                    word[:n] + "*"
                    for n in STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                }
                doc_freqs[label].update(words | stems)
            terms = list(doc_freqs[0].keys() | doc_freqs[1].keys())
            counts = [
                pa.array([doc_freqs[label][term] for term in terms], pa.int64())
                for label in LABELS
            ]
            yield pa.record_batch(
                [pa.array(terms, pa.string()), *counts], ["term", "clean", "toxic"]
            )

    by_term = map_chunks(
        sample_df, count_doc_freqs, "term string, clean long, toxic long"
    ).groupBy("term")
    lift = (F.sum("toxic") / sample_counts[1]) / (
        (F.sum("clean") + 1) / (sample_counts[0] + 1)
    )
    candidates_df = by_term.agg(F.sum("toxic").alias("toxic"), lift.alias("lift"))
    candidates_df = candidates_df.filter(
        (F.col("toxic") >= MIN_TOXIC_TEXTS) & (F.col("lift") >= MIN_LIFT)
    )
    toxic_freqs = dict(
        zip(
            *candidates_df.select("term", "toxic").toArrow().to_pydict().values(),
            strict=True,
        )
    )
    # A stem that matches no more toxic texts than one of its longer forms can only add false positives.
    redundant = {
        (term[:n] + "*", freq)
        for term, freq in toxic_freqs.items()
        for n in STEM_LENGTHS
        if term[n:] != "*"
    }
    return sorted(term for term, _ in toxic_freqs.items() - redundant)


def _fit_sparse_logistic(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    n_columns: int,
    penalty: float,
) -> np.ndarray:
    """Fit the non-negative weights of an L1-regularised logistic regression with the proximal Newton method.

    Each step updates an active set: the columns with a positive weight, plus those with the most negative gradients.
    All columns are rechecked after every step, so thousands of co-occurring terms neither slow the steps nor block
    other columns from being selected.
    """
    # Append the intercept as an extra column, which is neither penalised nor bounded.
    rows = np.concatenate([rows, np.arange(len(labels))])
    columns = np.concatenate([columns, np.full(len(labels), n_columns)])
    values = np.concatenate([values, np.ones(len(labels))])
    penalties = np.append(np.full(n_columns, penalty), 0)

    def loss(weights: np.ndarray, margins: np.ndarray) -> float:
        return np.sum(np.logaddexp(0, margins) - labels * margins) + np.sum(
            penalties * weights
        )

    weights, margins = np.zeros(n_columns + 1), np.zeros(len(labels))
    while True:
        probs = sigmoid(margins)
        gradient = np.bincount(columns, values * (probs - labels)[rows]) + penalties
        active = np.append(weights[:-1] > 0, True)
        kkt_violators = np.flatnonzero(~active & (gradient < -FIT_TOLERANCE))
        if len(kkt_violators) == 0 and np.abs(gradient[active]).max() <= FIT_TOLERANCE:
            return weights[:-1]
        active[
            kkt_violators[
                np.argsort(gradient[kkt_violators], kind="stable")[:TERMS_PER_STEP]
            ]
        ] = True

        mask = active[columns]
        step = np.zeros(n_columns + 1)
        matrix = rows[mask], (np.cumsum(active) - 1)[columns[mask]], values[mask]
        step[active] = _newton_step(
            *matrix,
            np.maximum(probs * (1 - probs), 1e-9),
            gradient[active],
            weights[active],
        )
        margin_delta = np.bincount(rows[mask], values[mask] * step[columns[mask]])
        old_loss = loss(weights, margins)
        while (new_loss := loss(weights + step, margins + margin_delta)) > old_loss:
            step, margin_delta = step / 2, margin_delta / 2
        if new_loss == old_loss:
            return weights[:-1]
        weights, margins = weights + step, margins + margin_delta


def _newton_step(
    rows: np.ndarray,
    columns: np.ndarray,
    values: np.ndarray,
    curvatures: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Minimise the quadratic approximation of the loss by accelerated projected gradient descent.

    Only the last weight, the intercept, may become negative.
    """
    # Per-weight step sizes come from a diagonal upper bound on the Hessian.
    step_sizes = 1 / np.bincount(
        columns, values * (curvatures * np.bincount(rows, values))[rows]
    )
    min_step = np.append(-weights[:-1], -np.inf)
    step = lookahead = np.zeros(len(weights))
    for iteration in range(INNER_STEPS):
        residual_delta = curvatures * np.bincount(rows, values * lookahead[columns])
        next_step = np.maximum(
            lookahead
            - step_sizes
            * (gradient + np.bincount(columns, values * residual_delta[rows])),
            min_step,
        )
        step, lookahead = next_step, next_step + iteration / (iteration + 3) * (
            next_step - step
        )
    return step
