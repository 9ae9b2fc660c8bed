"""A factorization machine for binary features (Rendle, "Factorization Machines", 2010).

    logit = bias + sum of w[i] + (sum over pairs i < j of v[i] . v[j]) / (number of features)

The sums run over a row's active features. The number of pairs grows quadratically, so without
normalization the interaction term would dominate for long texts.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class SparseRows:
    """A binary CSR matrix. Row `r` has active features `features[offsets[r]:offsets[r + 1]]`."""

    offsets: np.ndarray
    features: np.ndarray

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> "SparseRows":
        sizes = self.sizes[row_indices]
        offsets = np.concatenate([[0], np.cumsum(sizes)])
        positions = np.arange(offsets[-1]) + np.repeat(
            self.offsets[row_indices] - offsets[:-1], sizes
        )
        return SparseRows(offsets, self.features[positions])

    def sum_by_row(self, per_feature: np.ndarray) -> np.ndarray:
        """Compute `X @ per_feature`, where X is this sparse matrix."""
        sums = np.zeros((len(self.sizes), per_feature.shape[1]))
        non_empty = self.sizes > 0
        sums[non_empty] = np.add.reduceat(
            per_feature[self.features], self.offsets[:-1][non_empty]
        )
        return sums

    def sum_by_feature(self, per_row: np.ndarray, n_features: int) -> np.ndarray:
        """Compute `X.T @ per_row`, where X is this sparse matrix."""
        expanded = (np.repeat(column, self.sizes) for column in per_row.T)
        return np.column_stack(
            [np.bincount(self.features, c, n_features) for c in expanded]
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for mini-batch gradient descent with momentum on the logistic loss.

    Rare features appear in few batches, so the learning rate of the linear weights is multiplied
    by `weight_speed`.
    """

    factors: int = 8
    steps: int = 800
    batch_rows: int = 128
    rate: float = 0.5
    weight_speed: float = 4.0
    momentum: float = 0.9
    factor_decay: float = 1e-3
    seed: int = 1


@dataclass(frozen=True)
class FactorizationMachine:
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def predict(self, rows: SparseRows) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls,
        rows: SparseRows,
        labels: np.ndarray,
        lr_scale: np.ndarray,
        config: TrainingConfig,
    ) -> "FactorizationMachine":
        """Fit to 0/1 labels. `lr_scale`, in [0, 1], scales each linear weight's learning rate."""
        rng = np.random.default_rng(config.seed)
        odds = (labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)
        factors = rng.normal(0, 0.05, (len(lr_scale), config.factors))
        model = cls(np.log([odds]), np.zeros(len(lr_scale)), factors)
        parameters = (model.bias, model.weights, model.factors)
        velocities = [np.zeros_like(param) for param in parameters]
        lr_scale = lr_scale * config.weight_speed
        for step in range(config.steps if len(lr_scale) else 0):
            batch = rng.integers(len(labels), size=config.batch_rows)
            bias_grad, weight_grad, factor_grad = model._gradients(
                rows.take(batch), labels[batch]
            )
            gradients = (
                bias_grad,
                weight_grad * lr_scale,
                factor_grad + config.factor_decay * factors,
            )
            for param, velocity, gradient in zip(parameters, velocities, gradients):
                velocity *= config.momentum
                velocity += gradient
                param -= config.rate * (1 - step / config.steps) * velocity
        return model

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray]:
        """Return probabilities and per-row factor sums, which give interactions in linear time."""
        squared_norms = np.square(self.factors).sum(axis=1)
        sums = rows.sum_by_row(
            np.column_stack([self.weights, squared_norms, self.factors])
        )
        linear = sums[:, 0]
        sum_of_squares = sums[:, 1]
        factor_sums = sums[:, 2:]
        interactions = (np.square(factor_sums).sum(axis=1) - sum_of_squares) / 2
        logits = self.bias + linear + interactions / np.maximum(rows.sizes, 1)
        return (1 + np.tanh(logits / 2)) / 2, factor_sums

    def _gradients(
        self, rows: SparseRows, labels: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        probabilities, factor_sums = self._forward(rows)
        errors = (probabilities - labels) / len(labels)
        scaled_errors = errors / np.maximum(rows.sizes, 1)
        per_row = np.column_stack(
            [errors, scaled_errors, scaled_errors[:, None] * factor_sums]
        )
        sums = rows.sum_by_feature(per_row, len(self.weights))
        return errors.sum(), sums[:, 0], sums[:, 2:] - sums[:, 1:2] * self.factors
