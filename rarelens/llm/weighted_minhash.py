"""Weighted MinHash using improved consistent weighted sampling (Ioffe, 2010).

The samples of two weighted sets collide with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import numpy as np

from rarelens.llm.tokens import mix64

# Index width of the lookup tables. Each of a feature's three random variables uses a separate bit slice of its hash.
TABLE_BITS = 14
FEATURE_BATCH_SIZE = 1024


class WeightedSampler:
    """Draws ``n_samples`` independent samples from sets of 64-bit feature hashes with positive weights."""

    def __init__(self, n_samples: int, seed: int = 0) -> None:
        rng = np.random.default_rng(seed)
        shape = (1 << TABLE_BITS, n_samples)

        def sample_gamma() -> np.ndarray:
            return rng.standard_exponential(
                shape, np.float32
            ) + rng.standard_exponential(shape, np.float32)

        self._step = sample_gamma()
        self._log_scale = np.log(sample_gamma())
        self._phase = rng.random(shape, np.float32)
        self._samples = np.arange(n_samples)

    def signature(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the MinHash signature: for each sample, a hash of the selected feature and its quantised weight."""
        min_keys = np.full(len(self._samples), np.inf, np.float32)
        hashes = np.zeros(len(self._samples), np.uint64)
        for start in range(0, len(features), FEATURE_BATCH_SIZE):
            batch = slice(start, start + FEATURE_BATCH_SIZE)
            batch_keys, batch_hashes = self._draw(features[batch], weights[batch])
            hashes = np.where(batch_keys < min_keys, batch_hashes, hashes)
            min_keys = np.minimum(batch_keys, min_keys)
        return hashes

    def band_keys(
        self, features: np.ndarray, weights: np.ndarray, n_bands: int
    ) -> np.ndarray:
        """Return one LSH bucket key per band. Two sets share a key if all their samples in that band match."""
        salted_hashes = mix64(
            mix64(self.signature(features, weights)) + self._samples.astype(np.uint64)
        )
        return (
            salted_hashes.reshape(n_bands, -1)
            .sum(axis=1, dtype=np.uint64)
            .view(np.int64)
        )

    def _draw(
        self, features: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        indices = [
            (features.view(np.int64) >> (i * TABLE_BITS)) & (len(self._step) - 1)
            for i in range(3)
        ]
        step = self._step[indices[0]]
        log_scale = self._log_scale[indices[1]]
        phase = self._phase[indices[2]]
        levels = np.floor(np.log(weights, dtype=np.float32)[:, None] / step + phase)
        keys = log_scale - step * (levels - phase + 1)
        best = keys.argmin(axis=0)
        return keys[best, self._samples], features[best] + levels[
            best, self._samples
        ].astype(np.int64).view(np.uint64)
