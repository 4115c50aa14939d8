"""A second-order factorization machine with a logistic loss (Rendle, "Factorization machines", 2010).

Each feature has a linear weight and a small vector of latent factors. Each feature pair adds the dot product of its
vectors to the score, so the model learns pairwise interactions without a parameter for every pair.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np

from firmlake.llm.arrays import offsets, concat_ranges

_INIT_SCALE = 0.05


@dataclass(frozen=True)
class SparseRows:
    """Examples in a CSR-like layout: the entry count per row, plus flattened feature indices and values."""

    counts: np.ndarray
    features: np.ndarray
    values: np.ndarray

    def take(self, indices: np.ndarray) -> SparseRows:
        """Return the rows at the given indices."""
        entry_indices = concat_ranges(
            offsets(self.counts)[indices], self.counts[indices]
        )
        return SparseRows(
            self.counts[indices],
            self.features[entry_indices],
            self.values[entry_indices],
        )

    def sums(self, entry_values: np.ndarray) -> np.ndarray:
        """Sum each row's entries along the last axis."""
        non_empty = self.counts > 0
        sums = np.zeros(
            (*entry_values.shape[:-1], len(non_empty)), dtype=entry_values.dtype
        )
        sums[..., non_empty] = np.add.reduceat(
            entry_values, offsets(self.counts)[:-1][non_empty], axis=-1
        )
        return sums


@dataclass(frozen=True)
class FactorizationMachine:
    """A model with one ``parameters`` column per feature: row 0 is its weight, the rest are its latent factors."""

    bias: float
    parameters: np.ndarray

    @classmethod
    def untrained(
        cls, n_features: int, n_factors: int, bias: float, seed: int
    ) -> FactorizationMachine:
        """Initialise a model with zero weights and small random factors. Zero factors would get no gradient."""
        parameters = np.random.default_rng(seed).normal(
            0, _INIT_SCALE, (1 + n_factors, n_features)
        )
        parameters[0] = 0
        return cls(bias, parameters.astype(np.float32))

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries = self.parameters.take(rows.features, axis=1) * rows.values
        sums = rows.sums(entries)
        interactions = (
            (sums[1:] ** 2).sum(axis=0) - rows.sums((entries[1:] ** 2).sum(axis=0))
        ) / 2
        log_odds = self.bias + sums[0].astype(np.float64) + interactions
        return (1 + np.tanh(log_odds / 2)) / 2, entries, sums

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return each example's predicted probability of label 1."""
        return self._forward(rows)[0]

    def _step(
        self, rows: SparseRows, labels: np.ndarray, lr: float, scale: float
    ) -> tuple[float, np.ndarray]:
        """Compute the bias update and per-entry parameter updates, with the parameters scaled by ``scale``."""
        predictions, entries, sums = self._forward(
            replace(rows, values=rows.values * np.float32(scale))
        )
        gradients = (np.repeat(sums, rows.counts, axis=1) - entries) * rows.values
        gradients[0] = rows.values
        # Dividing by the squared gradient norm moves all scores at a similar rate, so long texts can't dominate.
        step_sizes = (
            lr
            * (labels - predictions)
            / np.maximum(rows.sums((gradients**2).sum(axis=0)), 1)
        )
        return step_sizes.mean(), gradients * np.repeat(
            step_sizes.astype(np.float32), rows.counts
        )

    def trained(
        self,
        rows: SparseRows,
        labels: np.ndarray,
        n_steps: int,
        batch_size: int,
        lr: float,
        decay: float,
        seed: int,
    ) -> FactorizationMachine:
        """Return a new model trained for ``n_steps`` SGD steps, applying weight ``decay`` at each step.

        Each step samples ``batch_size`` examples per label to correct for class imbalance. Weight decay is accumulated
        in one scale factor and applied at the end, so a step's cost depends only on the features in its batch.
        """
        bias = self.bias
        parameters = self.parameters.copy()
        scale = 1.0
        rng = np.random.default_rng(seed)
        samples = [
            rng.choice(np.flatnonzero(labels == label), (n_steps, batch_size))
            for label in np.unique(labels)
        ]
        for indices in np.hstack(samples):
            batch = rows.take(indices)
            bias_update, updates = FactorizationMachine(bias, parameters)._step(
                batch, labels[indices], lr, scale
            )
            bias = bias + bias_update
            scale = scale * (1 - decay)
            for parameter_row, row_updates in zip(
                parameters, updates / np.float32(scale)
            ):
                np.add.at(parameter_row, batch.features, row_updates)
        return FactorizationMachine(bias, parameters * np.float32(scale))
