"""Dense reference implementations of the sparse linear models."""

import numpy as np

from legwork.llm.linear import FEATURES, Ftrl, SparseRows


def to_dense(sparse: SparseRows) -> np.ndarray:
    dense = np.zeros((len(sparse.offsets) - 1, FEATURES))
    dense[sparse.per_entry(np.arange(len(dense))), sparse.columns] = sparse.values
    return dense


def fit_dense_ftrl(
    features: np.ndarray, labels: np.ndarray, classes: int, params: Ftrl
) -> np.ndarray:
    """Fit FTRL-Proximal weights on a sample that fits in a single mini-batch."""
    assert len(labels) <= params.batch_rows
    weights, z, n = np.zeros((3, classes, features.shape[1]))
    for _ in range(params.least_steps):
        exp_logits = np.exp(features @ weights.T)
        gradient = (
            exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(classes)[labels]
        ).T @ features
        z = (
            z
            + gradient
            - (np.sqrt(n + gradient**2) - np.sqrt(n)) / params.rate * weights
        )
        n = n + gradient**2
        regularized = -(z - np.sign(z) * params.l1) / (
            (params.smoothing + np.sqrt(n)) / params.rate + params.l2
        )
        weights = np.where(np.abs(z) <= params.l1, 0, regularized)
    return weights
