"""A factorization machine (Rendle, 2010) with logistic loss for sparse features."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from firmwatch.llm.arrays import Ragged


class SparseRows(NamedTuple):
    """A CSR-style matrix of feature indices (``columns``) and ``values``. No row may be empty."""

    columns: Ragged
    values: np.ndarray

    def row_sums(self, terms: np.ndarray) -> np.ndarray:
        """Sum ``terms`` per row along the last axis, which has one entry per stored value."""
        return np.add.reduceat(terms, self.columns.offsets[:-1], axis=-1)


@dataclass(frozen=True)
class FactorizationMachine:
    """A logistic model whose pairwise feature interactions are dot products of latent factors.

    Row 0 of ``parameters`` holds the linear weights, and the remaining rows hold the factors.
    """

    parameters: np.ndarray

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        terms = self.parameters.take(rows.columns.values, axis=1) * rows.values
        sums = rows.row_sums(terms)
        # Twice the sum over all pairs equals the square of the sum minus the sum of squares.
        interactions = (sums[1:] ** 2).sum(axis=0) - rows.row_sums(
            (terms[1:] ** 2).sum(axis=0)
        )
        return sums[0] + interactions / 2, terms, sums

    def logits(self, rows: SparseRows) -> np.ndarray:
        """Compute the log-odds of each row, in time linear in its number of stored values."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss."""
        logits, terms, sums = self._forward(rows)
        row_indices = rows.columns.owners
        grads = sums.take(row_indices, axis=1) - terms
        grads[0] = 1
        grads *= ((sigmoid(logits) - labels) / len(labels))[row_indices] * rows.values
        num_features = self.parameters.shape[1]
        return np.stack(
            [np.bincount(rows.columns.values, grad, num_features) for grad in grads]
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(logits / 2)) / 2


def fit_factorization_machine(
    get_rows: Callable[[np.ndarray], SparseRows],
    labels: np.ndarray,
    l2_penalties: np.ndarray,
    *,
    factors: int,
    steps: int = 500,
    batch_size: int = 128,
    learning_rate: float = 0.1,
    seed: int = 0,
) -> FactorizationMachine:
    """Fit the model with mini-batch AdaGrad and a per-feature L2 penalty.

    ``get_rows`` returns the rows at the given indices. The fitted parameters are averaged over the
    second half of the steps. If ``labels`` is empty, all parameters are zero.
    """
    avg_parameters = np.zeros((1 + factors, len(l2_penalties)))
    if not len(labels):
        return FactorizationMachine(avg_parameters)
    rng = np.random.default_rng(seed)
    parameters = rng.normal(0, 0.01, avg_parameters.shape)
    squared_grad_sum = np.full(avg_parameters.shape, 1e-4)
    for step in range(steps):
        indices = rng.choice(len(labels), min(batch_size, len(labels)), replace=False)
        gradient = FactorizationMachine(parameters).gradient(
            get_rows(indices), labels[indices]
        )
        gradient += l2_penalties * parameters
        squared_grad_sum += gradient**2
        parameters -= learning_rate * gradient / np.sqrt(squared_grad_sum)
        if step >= steps // 2:
            avg_parameters += parameters / (steps - steps // 2)
    return FactorizationMachine(avg_parameters)
