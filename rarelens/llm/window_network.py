"""A small neural network that predicts a token from its left and right context.

The embeddings of the context window pass through one hidden layer. The output is a hierarchical softmax (Morin and
Bengio, 2005) that predicts the token ID digit by digit: every probability is exactly normalised, and costs a few dozen
exponentials instead of one for each word of the vocabulary.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

BRANCHING_FACTOR = 16

# Logits are clipped to this magnitude, so that their exponentials stay finite in single precision.
MAX_LOGIT = 40.0


class Layers(NamedTuple):
    """Per-layer views into a flat parameter or gradient vector."""

    embeddings: np.ndarray
    hidden_weights: np.ndarray
    hidden_bias: np.ndarray
    node_weights: np.ndarray
    node_bias: np.ndarray


class _TreeLevel(NamedTuple):
    """One softmax level: each example's branch probabilities and target branch, and each node's row slice."""

    chances: np.ndarray
    branches: np.ndarray
    rows_at: list[tuple[int, slice]]


@dataclass(frozen=True)
class WindowNetwork:
    """A network architecture with ``reach`` context tokens on either side and a vocabulary size of ``16 ** depth``."""

    reach: int = 2
    embedding_size: int = 12
    hidden_size: int = 24
    depth: int = 3

    @property
    def n_tokens(self) -> int:
        """The vocabulary size, which is also the padding token ID for positions beyond either end of a text."""
        return BRANCHING_FACTOR**self.depth

    def initial_parameters(self, token_counts: np.ndarray, seed: int) -> np.ndarray:
        """Return parameters initialised to predict the smoothed unigram distribution."""
        rng = np.random.default_rng(seed)
        parameters = np.zeros(sum(map(math.prod, self._shapes())), np.float32)
        layers = self.layers(parameters)
        layers.embeddings[:] = rng.normal(0, 0.3, layers.embeddings.shape)
        scale = math.sqrt(2 / len(layers.hidden_weights))
        layers.hidden_weights[:] = rng.normal(0, scale, layers.hidden_weights.shape)
        layers.hidden_bias[:] = 0.1
        subtree_counts = [
            (token_counts + 1)
            .reshape(BRANCHING_FACTOR**level, BRANCHING_FACTOR, -1)
            .sum(axis=2)
            for level in range(self.depth)
        ]
        layers.node_bias[:] = np.concatenate(
            [
                np.log(counts / counts.sum(axis=1, keepdims=True))
                for counts in subtree_counts
            ]
        )
        return parameters

    def layers(self, parameters: np.ndarray) -> Layers:
        """Split a flat vector into per-layer views."""
        parts = np.split(
            parameters, np.cumsum([math.prod(shape) for shape in self._shapes()])[:-1]
        )
        return Layers(
            *(
                part.reshape(shape)
                for part, shape in zip(parts, self._shapes(), strict=True)
            )
        )

    def log_probabilities(
        self, parameters: np.ndarray, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Return the log-probability of the token at each position given its window, which must be in bounds."""
        layers = self.layers(parameters)
        order = np.argsort(tokens[positions], kind="stable")
        _, hidden = self._encode(layers, self._windows(tokens, positions[order]))
        path_probs = np.ones(len(positions))
        for probs, branches, _ in self._levels(
            layers, hidden, tokens[positions[order]]
        ):
            path_probs *= probs[np.arange(len(positions)), branches]
        log_probs = np.empty(len(positions))
        log_probs[order] = np.log(path_probs)
        return log_probs

    def gradient(
        self, parameters: np.ndarray, tokens: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the summed negative `log_probabilities` by backpropagation."""
        positions = positions[np.argsort(tokens[positions], kind="stable")]
        gradient = np.zeros_like(parameters)
        windows = self._windows(tokens, positions)
        layers = self.layers(parameters)
        grads = self.layers(gradient)
        inputs, hidden = self._encode(layers, windows)

        hidden_grad = np.zeros_like(hidden)
        for errors, branches, node_slices in self._levels(
            layers, hidden, tokens[positions]
        ):
            errors[np.arange(len(positions)), branches] -= 1
            for node, rows in node_slices:
                np.dot(hidden[rows].T, errors[rows], out=grads.node_weights[node])
                hidden_grad[rows] += np.dot(errors[rows], layers.node_weights[node].T)
            nodes = [node for node, _ in node_slices]
            starts = [rows.start for _, rows in node_slices]
            grads.node_bias[nodes] = np.add.reduceat(errors, starts)

        hidden_grad *= hidden > 0
        grads.hidden_weights[:], grads.hidden_bias[:] = (
            inputs.T @ hidden_grad,
            hidden_grad.sum(axis=0),
        )
        flat_indices = windows.astype(np.int64).reshape(
            -1, 1
        ) * self.embedding_size + np.arange(self.embedding_size)
        np.add.at(
            grads.embeddings.reshape(-1),
            flat_indices.ravel(),
            (hidden_grad @ layers.hidden_weights.T).ravel(),
        )
        return gradient

    def _shapes(self) -> list[tuple[int, ...]]:
        n_nodes = _first_node(self.depth)
        return [
            (self.n_tokens + 1, self.embedding_size),
            (2 * self.reach * self.embedding_size, self.hidden_size),
            (self.hidden_size,),
            (n_nodes, self.hidden_size, BRANCHING_FACTOR),
            (n_nodes, BRANCHING_FACTOR),
        ]

    def _windows(self, tokens: np.ndarray, positions: np.ndarray) -> np.ndarray:
        return tokens[
            positions[:, None]
            + [offset for offset in range(-self.reach, self.reach + 1) if offset]
        ]

    @staticmethod
    def _encode(layers: Layers, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = layers.embeddings.take(windows.ravel(), axis=0).reshape(
            len(windows), -1
        )
        hidden = inputs @ layers.hidden_weights
        hidden += layers.hidden_bias
        return inputs, np.maximum(hidden, 0, out=hidden)

    def _levels(
        self, layers: Layers, hidden: np.ndarray, targets: np.ndarray
    ) -> Iterator[_TreeLevel]:
        """Yield the levels from the root down. Targets are sorted, so each node needs one slice and matrix product."""
        for level in range(self.depth):
            prefixes, branches = np.divmod(
                targets.astype(np.int32)
                // BRANCHING_FACTOR ** (self.depth - level - 1),
                BRANCHING_FACTOR,
            )
            nodes = _first_node(level) + prefixes
            starts = np.flatnonzero(np.diff(nodes, prepend=-1)).tolist()
            node_slices = list(
                zip(
                    nodes[starts].tolist(),
                    map(slice, starts, [*starts[1:], len(nodes)]),
                    strict=True,
                )
            )
            logits = np.empty((len(targets), BRANCHING_FACTOR), hidden.dtype)
            for node, rows in node_slices:
                np.dot(hidden[rows], layers.node_weights[node], out=logits[rows])
            logits += layers.node_bias.take(nodes, axis=0)
            probs = np.exp(
                np.clip(logits, -MAX_LOGIT, MAX_LOGIT, out=logits), out=logits
            )
            probs *= 1 / (probs @ np.ones((BRANCHING_FACTOR, 1), hidden.dtype))
            yield _TreeLevel(probs, branches, node_slices)


def _first_node(level: int) -> int:
    return (BRANCHING_FACTOR**level - 1) // (BRANCHING_FACTOR - 1)
