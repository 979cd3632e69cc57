"""Sparse logistic regression for a bounded training sample."""

from dataclasses import dataclass

import numpy as np

_ITERATIONS = 300
# Pseudocount for smoothing odds ratios, as if each feature also appeared in this many uninformative examples.
_PRIOR_EXAMPLES = 10


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix with `count` rows, in coordinate (COO) format."""

    count: int
    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def rows(self, mask: np.ndarray) -> "SparseRows":
        """Select the rows where `mask` is true."""
        selected = mask[self.row]
        new_index = np.cumsum(mask, dtype=np.int32) - 1
        return SparseRows(
            int(mask.sum()),
            new_index[self.row[selected]],
            self.column[selected],
            self.value[selected],
        )

    def columns(self, indices: np.ndarray) -> "SparseRows":
        """Select the columns in the sorted array `indices` and reindex them from 0."""
        selected = np.isin(self.column, indices, kind="table")
        return SparseRows(
            self.count,
            self.row[selected],
            indices.searchsorted(self.column[selected]),
            self.value[selected],
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with `weights`."""
        return np.bincount(self.row, self.value * weights[self.column], self.count)


@dataclass(frozen=True)
class LinearModel:
    """Weights for the selected sparse feature `columns`, and for each dense feature followed by the intercept."""

    columns: np.ndarray
    weights: np.ndarray
    dense_weights: np.ndarray

    def predict(self, sparse: SparseRows, dense: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row."""
        margins = (
            sparse.columns(self.columns).times(self.weights)
            + dense @ self.dense_weights[:-1]
        )
        return sigmoid(margins + self.dense_weights[-1])


def fit_logistic(
    sparse: SparseRows,
    dense: np.ndarray,
    labels: np.ndarray,
    max_features: int,
    l1_penalty: float,
    l2_penalty: float,
) -> LinearModel:
    """Fit a logistic regression to 0/1 labels with accelerated proximal gradient descent (FISTA).

    The `max_features` sparse columns most associated with the label are used, each scaled by its log odds ratio
    (Wang and Manning, 2012), so that a discriminative word is penalized little even if it is rare. Regularization
    keeps all weights finite, even with a single class; with no examples every probability is 1/2.
    """
    columns, scales = _select_features(sparse, labels, max_features)
    selected = sparse.columns(columns)
    dense_with_intercept = np.column_stack([dense, np.ones(sparse.count)])
    dense_row, dense_column = np.indices(dense_with_intercept.shape).reshape(2, -1)
    matrix = SparseRows(
        sparse.count,
        np.concatenate([selected.row, dense_row]),
        np.concatenate([selected.column, len(columns) + dense_column]),
        np.concatenate(
            [selected.value * scales[selected.column], dense_with_intercept.ravel()]
        ),
    )
    n_features = len(columns) + dense_with_intercept.shape[1]

    def transpose_matvec(vector: np.ndarray) -> np.ndarray:
        return np.bincount(matrix.column, matrix.value * vector[matrix.row], n_features)

    # All entries are positive, so the row sums of the Hessian's upper bound give a safe step size per weight.
    step_size = 1 / (
        transpose_matvec(matrix.times(np.ones(n_features))) / 4 + l2_penalty
    )
    shrinkage = step_size * l1_penalty * (np.arange(n_features) < len(columns))
    weights = lookahead = np.zeros(n_features)
    for iteration in range(_ITERATIONS):
        updated = lookahead - step_size * (
            transpose_matvec(sigmoid(matrix.times(lookahead)) - labels)
            + l2_penalty * lookahead
        )
        prev_weights = weights
        weights = updated - np.clip(updated, -shrinkage, shrinkage)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    nonzero = np.flatnonzero(weights[: len(columns)])
    return LinearModel(
        columns[nonzero], weights[nonzero] * scales[nonzero], weights[len(columns) :]
    )


def _select_features(
    sparse: SparseRows, labels: np.ndarray, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top columns by chi-square between presence and label, and their absolute smoothed log odds ratios."""
    counts = np.bincount(sparse.column)
    columns = np.flatnonzero(counts > 1)
    positive_counts = np.bincount(
        sparse.column[(labels == 1)[sparse.row]], minlength=len(counts)
    )[columns]
    counts = counts[columns]
    base_rate = (labels.sum() + 1) / (len(labels) + 2)
    chi_square = (positive_counts - base_rate * counts) ** 2 / (
        counts * (1 - counts / (len(labels) + 1))
    )
    top_indices = np.sort(np.argsort(-chi_square, kind="stable")[:max_features])
    odds_ratios = (positive_counts / base_rate + _PRIOR_EXAMPLES) / (
        (counts - positive_counts) / (1 - base_rate) + _PRIOR_EXAMPLES
    )
    return columns[top_indices], np.abs(np.log(odds_ratios[top_indices]))
