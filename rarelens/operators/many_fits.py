"""Fit multiple models on different subsets of one table and use them to score other subsets.

Spark ML fits one model at a time, and each fit scans and caches its own copy of the training rows. For the fifteen
fits of a stability study that is fifteen copies of the table. Logistic regression can avoid this: a Newton step needs
only a few aggregates over the rows, so one scan computes them for all fits at once, and the fits usually converge in
five to ten scans with no caching. On a large table they are warm-started from the optimum of a bounded sample and then
converge in two or three scans. Other model families are trained concurrently with `fit_model`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarelens.execution import create_local_dataframe, map_concurrently, union_all
from rarelens.operators.linear_models import margin
from rarelens.operators.rows import ClassCounts
from rarelens.operators.training import (
    MODEL_FAMILIES,
    FraudModel,
    NotConvergedError,
    fit_model,
)
from rarelens.schema import CLASSES
from rarelens.settings import DEFAULTS, Settings

# Use the same objective as a standalone logistic regression fit.
L2_PENALTY = MODEL_FAMILIES["logistic"].parameters["regParam"]

# A fit has converged after a step that is expected to reduce the mean loss by less than this.
TOLERANCE = 1e-5
MAX_ITERATIONS = 50

# Row count above which fits are warm-started, and the approximate sample size per class for the warm start.
MAX_ROWS_WITHOUT_GUESS = 200_000
GUESS_ROWS_PER_CLASS = 30_000

Scorer = Callable[[DataFrame], DataFrame]


class FitSpec(NamedTuple):
    """A model's training filter, training class counts and scoring filter. Both classes must be present."""

    learns_from: Column
    counts: ClassCounts
    scores: Column
    weighted: bool = True


def fit_models(
    rows: DataFrame, fits: Sequence[FitSpec], settings: Settings = DEFAULTS
) -> Scorer:
    """Fit one model of the configured family per spec and return a scoring function.

    The function emits a row once for each fit that scores it, adding the fit's index as ``fit`` and its ``score``.
    """
    features = settings.features
    if settings.family == "logistic" or not fits:
        return partial(
            _score_with_linear_models,
            fits,
            _fit_logistic_models(rows, fits, features),
            features,
        )

    def fit_one(fit: FitSpec) -> FraudModel:
        train_df = rows.filter(fit.learns_from)
        return fit_model(
            train_df, settings.family, features, fit.counts, fit.weighted, settings.seed
        )

    return partial(
        _score_with_each_model, fits, map_concurrently(rows.sparkSession, fit_one, fits)
    )


def fit_and_score(
    rows: DataFrame, fits: Sequence[FitSpec], settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and score with `fit_models` on a table that contains both the training rows and the rows to score."""
    return fit_models(rows, fits, settings)(rows)


def _score_with_each_model(
    fits: Sequence[FitSpec], models: Sequence[FraudModel], rows: DataFrame
) -> DataFrame:
    return union_all(
        model.score(rows.filter(fit.scores).withColumn("fit", F.lit(fit_idx)))
        for fit_idx, (fit, model) in enumerate(zip(fits, models, strict=True))
    )


def _score_with_linear_models(
    fits: Sequence[FitSpec],
    one_row_per_fit: DataFrame,
    features: Sequence[str],
    rows: DataFrame,
) -> DataFrame:
    scoring_fits = F.array(
        *(F.when(fit.scores, fit_idx) for fit_idx, fit in enumerate(fits))
    ).cast("array<int>")
    joined_df = rows.withColumn("fit", F.explode(scoring_fits)).join(
        F.broadcast(one_row_per_fit), "fit"
    )
    scored_df = joined_df.withColumn("score", 1 / (1 + F.exp(-margin(features))))
    return scored_df.drop(*one_row_per_fit.drop("fit").columns)


def _fit_logistic_models(
    rows: DataFrame, fits: Sequence[FitSpec], features: Sequence[str]
) -> DataFrame:
    """Fit one logistic regression per spec and return a table of coefficients keyed by ``fit``."""
    # Centre the features on a sample median for numerical stability. This does not change the fitted models.
    sample_rows = rows.select(*features).head(101)
    origin = np.median(sample_rows, axis=0) if sample_rows else np.zeros(len(features))
    examples = _select_training_examples(rows, fits, features)
    initial_coefs = _initialize_coefficients(rows, fits, features, origin)
    solvers = [
        _NewtonSolver(_normalized_class_weights(fit), coefs)
        for fit, coefs in zip(fits, initial_coefs, strict=True)
    ]
    for _ in range(MAX_ITERATIONS):
        active_solvers = {
            fit_idx: solver
            for fit_idx, solver in enumerate(solvers)
            if not solver.finished
        }
        if not active_solvers:
            break
        for solver, sums in zip(
            active_solvers.values(),
            _scan(examples, origin, active_solvers),
            strict=True,
        ):
            solver.advance(sums)
    else:
        raise NotConvergedError(
            f"Some logistic regressions did not converge within {MAX_ITERATIONS} scans"
        )

    models = (
        (i, solver.terms[0] - solver.terms[1:] @ origin, *solver.terms[1:])
        for i, solver in enumerate(solvers)
    )
    weights_ddl = ", ".join(f"`w_{feature}` double" for feature in features)
    return create_local_dataframe(
        rows.sparkSession, models, f"fit int, intercept double, {weights_ddl}"
    )


def _select_training_examples(
    rows: DataFrame, fits: Sequence[FitSpec], features: Sequence[str]
) -> DataFrame:
    return rows.select(
        *features, "class", F.array(*(fit.learns_from for fit in fits)).alias("members")
    )


def _to_training_arrays(
    examples: pa.RecordBatch, origin: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch from `_select_training_examples` to a design matrix, labels and a per-fit membership mask."""
    *values, labels = (
        column.to_numpy() for column in examples.drop_columns("members").columns
    )
    design = np.column_stack([np.ones(len(examples)), np.column_stack(values) - origin])
    return (
        design,
        labels,
        examples["members"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(examples), -1),
    )


def _initialize_coefficients(
    rows: DataFrame,
    fits: Sequence[FitSpec],
    features: Sequence[str],
    origin: np.ndarray,
) -> np.ndarray:
    """Return the initial coefficients of each fit. They affect the number of scans, but not the optimum."""
    initial_coefs = np.zeros((len(fits), 1 + len(features)))
    if all(sum(fit.counts.values()) <= MAX_ROWS_WITHOUT_GUESS for fit in fits):
        return initial_coefs
    fractions = {
        label: min(GUESS_ROWS_PER_CLASS / max(fit.counts[label] for fit in fits), 1.0)
        for label in CLASSES
    }
    sample_df = _select_training_examples(
        rows.sampleBy("class", fractions, 0), fits, features
    ).filter("array_contains(members, true)")
    for batch in sample_df.toArrow().combine_chunks().to_batches():
        design, labels, membership = _to_training_arrays(batch, origin)
        for fit_idx, (fit, mask) in enumerate(zip(fits, membership.T, strict=True)):
            initial_coefs[fit_idx] = _fit_on_sample(fit, design[mask], labels[mask])
    return initial_coefs


def _fit_on_sample(fit: FitSpec, design: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit coefficients on a sample, preserving each class's total weight. Return zeros if a class is absent."""
    sample_counts = np.bincount(labels, minlength=len(CLASSES))
    class_totals = _normalized_class_weights(fit) * [
        fit.counts[label] for label in CLASSES
    ]
    solver = _NewtonSolver(
        class_totals / np.maximum(sample_counts, 1),
        np.zeros(design.shape[1]),
        finished=not sample_counts.all(),
    )
    for _ in range(MAX_ITERATIONS):
        if not solver.finished:
            solver.advance(solver.sums(design, labels))
    return solver.terms


@dataclass
class _NewtonSolver:
    """Newton's method for one fit. ``terms`` holds the intercept followed by one coefficient per feature."""

    row_weights: np.ndarray
    terms: np.ndarray
    finished: bool = False
    scales: np.ndarray | None = None
    last_step: np.ndarray | None = None
    last_loss: float = np.inf

    def sums(self, design: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return a batch's contribution to the loss, gradient and Hessian at the current coefficients, as one vector.

        The vector ends with the batch's weighted first and second moments, or zeros once the feature scales are known.
        """
        weights = self.row_weights[labels]
        margins = design @ self.terms
        softplus = np.logaddexp(0, margins)
        probs = np.exp(margins - softplus)
        weighted_design = design * np.sqrt(weights * probs * (1 - probs))[:, None]
        loss = weights @ (softplus - labels * margins)
        gradient = (weights * (probs - labels)) @ design
        moments = (
            [weights @ design, weights @ design**2]
            if self.scales is None
            else np.zeros((2, len(self.terms)))
        )
        return np.r_[
            loss, gradient, (weighted_design.T @ weighted_design).ravel(), *moments
        ]

    def advance(self, sums: np.ndarray) -> None:
        """Take a Newton step using the `sums` over all training rows, or halve the last step if the loss increased."""
        n_coefs = len(self.terms)
        loss = sums[0]
        coef_sums = sums[1:].reshape(-1, n_coefs)
        gradient, hessian = coef_sums[0], coef_sums[1:-2]
        if self.scales is None:
            self.scales = _compute_feature_scales(*coef_sums[-2:])
        ridge = L2_PENALTY * np.r_[0, self.scales[1:] ** 2]
        loss += ridge @ self.terms**2 / 2
        # Outliers missed by the sample can make the warm start worse than all-zero coefficients, whose loss is log 2.
        if self.last_step is None and self.terms.any() and loss > np.log(2):
            self.terms = np.zeros(n_coefs)
            return
        if loss > self.last_loss:
            self.last_step /= 2
            self.terms += self.last_step
            return

        gradient = gradient + ridge * self.terms
        hessian = hessian + np.diag(ridge)
        active_idx = np.flatnonzero(self.scales)
        scales = self.scales[active_idx]
        step = np.zeros(n_coefs)
        scaled_hessian = hessian[np.ix_(active_idx, active_idx)] / np.outer(
            scales, scales
        )
        step[active_idx] = (
            np.linalg.solve(scaled_hessian, gradient[active_idx] / scales) / scales
        )
        self.terms, self.last_step, self.last_loss = self.terms - step, step, loss
        self.finished = gradient @ step / 2 < TOLERANCE


def _compute_feature_scales(
    first_moments: np.ndarray, second_moments: np.ndarray
) -> np.ndarray:
    """Return 1 for the intercept, then each feature's weighted standard deviation in the fit (0 if constant)."""
    means = first_moments[1:] / first_moments[0]
    mean_squares = second_moments[1:] / first_moments[0]
    variances = mean_squares - means**2
    return np.sqrt(np.r_[1, np.where(variances > 1e-12 * mean_squares, variances, 0)])


def _scan(
    examples: DataFrame, origin: np.ndarray, solvers: Mapping[int, _NewtonSolver]
) -> np.ndarray:
    """Aggregate every solver's loss, gradient and Hessian in one scan. Each task emits one partial sum per entry."""

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(solvers), 1 + (len(origin) + 1) * (len(origin) + 4)))
        for batch in batches:
            design, labels, membership = _to_training_arrays(batch, origin)
            for total, (fit_idx, solver) in zip(totals, solvers.items(), strict=True):
                total += solver.sums(
                    design[membership[:, fit_idx]], labels[membership[:, fit_idx]]
                )
        yield pa.record_batch(
            {"entry": np.arange(totals.size), "total": totals.ravel()}
        )

    partial_sums_df = examples.mapInArrow(
        aggregate_partition, "entry bigint, total double"
    )
    entries = (
        partial_sums_df.groupBy("entry")
        .agg(F.sum("total").alias("total"))
        .toArrow()
        .sort_by("entry")
    )
    return entries["total"].to_numpy().reshape(len(solvers), -1)


def _normalized_class_weights(fit: FitSpec) -> np.ndarray:
    """Return the per-row weight of each class, normalized to sum to 1 over the fit's training rows."""
    counts = np.array([fit.counts[label] for label in CLASSES])
    return (
        1 / (len(counts) * counts)
        if fit.weighted
        else np.full(len(counts), 1 / counts.sum())
    )
