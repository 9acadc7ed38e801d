"""Probability calibration for raw classifier scores."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

MAX_NEWTON_STEPS = 100


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def sampling_weights(
    labels: np.ndarray, population_counts: Sequence[int]
) -> np.ndarray:
    """Compute weights with mean 1 that reweight a stratified sample to the population's class distribution."""
    weights = (
        np.asarray(population_counts) / np.maximum(np.bincount(labels, minlength=2), 1)
    )[labels]
    return weights * len(weights) / max(weights.sum(), 1)


@dataclass(frozen=True)
class Calibration:
    """Logistic calibration: the probability of label 1 is ``sigmoid(slope * score + intercept)``."""

    slope: float
    intercept: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores + self.intercept)


def base_rate_calibration(population_counts: Sequence[int]) -> Calibration:
    """Return a calibration that always predicts the smoothed base rate of label 1, or 0.5 if there are no labels."""
    return Calibration(
        0.0, float(np.log((population_counts[1] + 1) / (population_counts[0] + 1)))
    )


def calibrate(
    scores: np.ndarray, labels: np.ndarray, population_counts: Sequence[int]
) -> Calibration:
    """Fit Platt scaling (Platt, 1999). Smoothed targets keep the slope finite when the classes are separable.

    ``population_counts`` holds the row count per label in the population that the sample was drawn from.
    """
    class_counts = np.bincount(labels, minlength=2)
    if class_counts.min() == 0 or np.ptp(scores) == 0:
        return base_rate_calibration(population_counts)
    targets = np.where(
        labels == 1,
        (class_counts[1] + 1) / (class_counts[1] + 2),
        1 / (class_counts[0] + 2),
    )
    weights = sampling_weights(labels, population_counts)
    design_matrix = np.column_stack([scores / scores.std(), np.ones(len(scores))])

    def log_loss(coefs: np.ndarray) -> float:
        return weights @ (
            np.logaddexp(0, design_matrix @ coefs) - targets * (design_matrix @ coefs)
        )

    coefs = np.zeros(2)
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(design_matrix @ coefs)
        hessian = (
            design_matrix.T * (weights * probs * (1 - probs))
        ) @ design_matrix + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, design_matrix.T @ (weights * (targets - probs)))
        while log_loss(coefs + step) > log_loss(coefs):
            step /= 2
        coefs += step
        if np.abs(step).max() < 1e-9:
            break
    return Calibration(float(coefs[0] / scores.std()), float(coefs[1]))
