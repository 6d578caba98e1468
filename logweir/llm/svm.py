"""Train a linear support vector machine on a bounded set of examples."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

# An example's feature indices and values. Dense examples use ``slice(None)`` as the indices.
Example = tuple[np.ndarray | slice, np.ndarray]

# Number of passes over just the support vectors after each full pass.
_INNER_PASSES = 4


def fit_svm(
    examples: Sequence[Example],
    is_positive: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.05,
    max_passes: int = 12,
) -> tuple[np.ndarray, float]:
    """Fit weights and bias with squared hinge loss by dual coordinate descent (Hsieh et al., 2008).

    Training is deterministic given the same examples in the same order.
    """
    signs, ridge = np.where(is_positive, 1.0, -1.0).tolist(), 0.5 / cost
    hessian_diag = [float(values @ values) + 1 + ridge for _, values in examples]
    weights, bias, duals = np.zeros(n_features), 0.0, [0.0] * len(examples)
    rng = np.random.default_rng(0)

    def run_pass(active_set: int | np.ndarray) -> float:
        nonlocal bias
        max_gradient = 0.0
        for row in rng.permutation(active_set).tolist():
            (indices, values), sign = examples[row], signs[row]
            gradient = (
                sign * (float(weights[indices] @ values) + bias)
                - 1
                + ridge * duals[row]
            )
            if step := max(-gradient / hessian_diag[row], -duals[row]):
                duals[row] += step
                weights[indices] += step * sign * values
                bias += step * sign
                max_gradient = max(max_gradient, abs(gradient))
        return max_gradient

    for _ in range(max_passes):
        if run_pass(len(examples)) < tolerance:
            break
        for _ in range(_INNER_PASSES):
            run_pass(np.flatnonzero(duals))
    return weights, bias


def probability(margins: np.ndarray) -> np.ndarray:
    """Estimate the positive-class probability from squared hinge loss margins (Zhang, 2004)."""
    return (1 + np.clip(margins, -1, 1)) / 2
