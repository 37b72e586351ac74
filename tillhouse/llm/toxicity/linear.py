"""Sparse logistic regression over count features and a few dense inputs."""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_ITERATIONS = 300
_LEARNING_RATE = 0.3
_MOMENTUM = 0.9
# The loss is summed over documents, so regularization weakens as the labelled sample grows.
_L1 = 0.5
_L2 = 0.01

_PREFILTER_SLOTS = 1 << 20


class SparseFeatureMatrix(NamedTuple):
    """Feature values in COO format, with one row per text and one column per vocabulary entry."""

    rows: np.ndarray
    columns: np.ndarray
    strengths: np.ndarray
    n_rows: int


class Vocabulary:
    """Sorted feature hashes, with a bitmap prefilter that cheaply rejects most unknown hashes."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = hashes
        self._screen = np.zeros(_PREFILTER_SLOTS, bool)
        self._screen[hashes & _PREFILTER_SLOTS - 1] = True

    def find(self, hashes: np.ndarray, offsets: np.ndarray) -> SparseFeatureMatrix:
        candidates = np.flatnonzero(self._screen[hashes & _PREFILTER_SLOTS - 1])
        columns = np.searchsorted(self.hashes[:-1], hashes[candidates])
        rows = np.searchsorted(offsets, candidates, "right") - 1
        hits = (rows << 32 | columns)[self.hashes[columns] == hashes[candidates]]
        cells, counts = np.unique(hits, return_counts=True)
        return SparseFeatureMatrix(
            cells >> 32, cells & 0xFFFFFFFF, 1 + np.log2(counts), len(offsets) - 1
        )


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    chain_weights: np.ndarray
    bias: float

    def predict(
        self, feature_matrix: SparseFeatureMatrix, chain_probs: np.ndarray
    ) -> np.ndarray:
        """Return the probability for each text, given the probabilities of earlier categories."""
        rows, columns, values, n_rows = feature_matrix
        feature_scores = np.bincount(rows, self.weights[columns] * values, n_rows)
        return (
            1
            + np.tanh(
                (feature_scores + chain_probs @ self.chain_weights + self.bias) / 2
            )
        ) / 2


def fit_linear(
    feature_matrix: SparseFeatureMatrix,
    chain_probs: np.ndarray,
    labels: np.ndarray,
    feature_mask: np.ndarray,
) -> LinearModel:
    """Fit on rows with a non-NaN label, using the vocabulary entries selected by ``feature_mask``.

    Feature weights are non-negative, so adding benign text cannot mask toxic content. One negative
    pseudo-example with no features makes the model predict negative when there are no labels.
    """
    is_labelled = ~np.isnan(labels)
    cell_mask = is_labelled[feature_matrix.rows] & feature_mask[feature_matrix.columns]
    rows, columns, values = (array[cell_mask] for array in feature_matrix[:3])
    feature_matrix = SparseFeatureMatrix(rows, columns, values, feature_matrix.n_rows)

    def build_model(params: np.ndarray) -> LinearModel:
        return LinearModel(
            params[: len(feature_mask)],
            params[len(feature_mask) : -1],
            float(params[-1]),
        )

    def compute_gradient(params: np.ndarray) -> np.ndarray:
        errors = np.where(
            is_labelled,
            build_model(params).predict(feature_matrix, chain_probs) - labels,
            0,
        )
        weight_grad = (
            np.bincount(columns, errors[rows] * values, len(feature_mask)) + _L1
        )
        bias_grad = errors.sum() + (1 + np.tanh(params[-1] / 2)) / 2
        return (
            np.concatenate([weight_grad, errors @ chain_probs, [bias_grad]])
            + _L2 * params
        )

    # Adam with linear learning rate decay, projected to keep the feature weights non-negative.
    params, first_moment, second_moment = np.zeros(
        (3, len(feature_mask) + chain_probs.shape[1] + 1)
    )
    for learning_rate in np.linspace(_LEARNING_RATE, 0, _ITERATIONS, endpoint=False):
        grad = compute_gradient(params)
        first_moment += (1 - _MOMENTUM) * (grad - first_moment)
        second_moment += (1 - _MOMENTUM) * (grad**2 - second_moment)
        params -= learning_rate * first_moment / (np.sqrt(second_moment) + 1e-8)
        params[: len(feature_mask)] = np.maximum(params[: len(feature_mask)], 0)
    return build_model(params)
