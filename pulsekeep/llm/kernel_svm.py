"""Fit a string-kernel support vector machine, approximated with a small set of landmark strings."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from pulsekeep.llm.string_kernel import KernelExpansion, kernel_matrix

_NEWTON_STEPS = 50
_MIN_EIGENVALUE = 1e-4
_INTERCEPT_PENALTY = 1e-3


@dataclass(frozen=True)
class KernelSvm:
    expansion: KernelExpansion
    intercept: float

    def margins(self, words: pa.Array) -> np.ndarray:
        return self.expansion(words)[:, 0] + self.intercept


def fit_kernel_svm(
    words: pa.Array,
    is_positive: np.ndarray,
    sample_weights: np.ndarray,
    landmarks: pa.Array,
) -> KernelSvm:
    """Minimise the squared hinge loss on Nyström features (Williams and Seeger, NIPS 2000).

    A word's features are its kernel values with the landmarks, whitened by the inverse square
    root of the landmark kernel matrix.
    """
    eigenvalues, eigenvectors = np.linalg.eigh(kernel_matrix(landmarks, landmarks))
    is_significant = eigenvalues > _MIN_EIGENVALUE
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    weights = _fit_linear_svm(
        kernel_matrix(words, landmarks) @ whitening, is_positive, sample_weights
    )
    return KernelSvm(
        KernelExpansion(landmarks, whitening @ weights[:-1, None]), float(weights[-1])
    )


def fit_logistic(features: np.ndarray, is_positive: np.ndarray) -> np.ndarray:
    """Fit Platt scaling from decision values to log odds. Return the weights, intercept last."""
    design, penalty = _with_intercept(features)
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    targets = np.where(
        is_positive, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = penalty + (design.T * (probs * (1 - probs))) @ design
        weights -= np.linalg.solve(
            hessian, penalty @ weights + design.T @ (probs - targets)
        )
    return weights


def _fit_linear_svm(
    features: np.ndarray, is_positive: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM with Newton's method in the primal.

    Each step solves least squares on the support vectors, until that set stops changing.
    """
    design, penalty = _with_intercept(features)
    signs = np.where(is_positive, 1.0, -1.0)
    support = np.ones(len(design), bool)
    for _ in range(_NEWTON_STEPS):
        weighted = design[support].T * (2 * sample_weights[support])
        weights = np.linalg.solve(
            penalty + weighted @ design[support], weighted @ signs[support]
        )
        previous_support = support
        support = signs * (design @ weights) < 1
        if np.array_equal(previous_support, support):
            break
    return weights


def _with_intercept(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Append an intercept column, and return a ridge penalty that only weakly regularises it."""
    penalty = np.diag([1.0] * features.shape[1] + [_INTERCEPT_PENALTY])
    return np.column_stack([features, np.ones(len(features))]), penalty
