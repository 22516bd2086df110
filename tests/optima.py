"""Exact reference solutions for the linear models, computed by Newton's method on small inputs."""

from collections.abc import Callable

import numpy as np

from matchlake.features.form import FORM_FEATURES

Predictor = Callable[[list[dict]], np.ndarray]


def _build_design_matrix(rows: list[dict]) -> np.ndarray:
    return np.array([[1.0, *(row[name] for name in FORM_FEATURES)] for row in rows])


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def fit_logistic_regression(examples: list[dict]) -> Predictor:
    """Minimise the summed log loss plus an L2 penalty of 0.5 * ||w||^2, excluding the intercepts."""
    inputs = _build_design_matrix(examples)
    targets = np.eye(3)[[row["label"] for row in examples]]
    penalty = np.diag(np.repeat([0.0] + [1.0] * len(FORM_FEATURES), 3))
    weights = np.zeros(len(penalty))
    for _ in range(25):
        probs = _softmax(inputs @ weights.reshape(-1, 3))
        gradient = (inputs.T @ (probs - targets)).ravel() + penalty @ weights
        jacobian = probs[:, :, None] * (np.eye(3) - probs[:, None, :])
        hessian = np.einsum("ni,nj,nkl->ikjl", inputs, inputs, jacobian).reshape(
            penalty.shape
        )
        weights -= np.linalg.lstsq(hessian + penalty, gradient, rcond=1e-12)[0]
    return lambda rows: _softmax(_build_design_matrix(rows) @ weights.reshape(-1, 3))


def poisson(examples: list[dict], target_col: str) -> Predictor:
    """Fit a maximum-likelihood Poisson regression on non-null, non-negative ``target_col`` rows."""
    valid_rows = [
        row for row in examples if row[target_col] is not None and row[target_col] >= 0
    ]
    inputs = _build_design_matrix(valid_rows)
    counts = np.array([row[target_col] for row in valid_rows])
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        means = np.exp(inputs @ weights)
        weights += np.linalg.solve(
            inputs.T * means @ inputs, inputs.T @ (counts - means)
        )
    return lambda rows: np.exp(_build_design_matrix(rows) @ weights)
