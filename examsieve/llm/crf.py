"""A linear-chain conditional random field with binary labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class LinearChainCRF(NamedTuple):
    """Scores a label sequence as the sum of ``features @ weights`` wherever the label is 1, plus
    ``transitions[a, b]`` wherever label a is followed by label b.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def viterbi(self, features: np.ndarray) -> list[bool]:
        """Return the most likely labels, given one feature row per position. Ties resolve to 1."""
        emissions = (features @ self.weights).tolist()
        if not emissions:
            return []
        (t00, t01), (t10, t11) = self.transitions.tolist()
        best0, best1, backpointers = 0.0, emissions[0], []
        for emission in emissions[1:]:
            backpointers.append(
                (best1 + t10 >= best0 + t00, best1 + t11 >= best0 + t01)
            )
            best0, best1 = (
                max(best1 + t10, best0 + t00),
                max(best1 + t11, best0 + t01) + emission,
            )
        labels = [best1 >= best0]
        for pointers in reversed(backpointers):
            labels.append(pointers[labels[-1]])
        return labels[::-1]

    def fitted(
        self, features: np.ndarray, labels: np.ndarray, penalty: float = 1.0
    ) -> LinearChainCRF:
        """Fit a MAP model to equal-length sequences, with this model as the Gaussian prior mean.

        ``features`` has shape (sequence, position, feature) and ``labels`` (sequence, position).
        """
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        transition_counts = np.bincount(
            (2 * labels[:, :-1] + labels[:, 1:]).ravel(), minlength=4
        )
        observed = np.concatenate(
            [np.tensordot(labels, features, 2), transition_counts]
        )

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_z, expected = _model_from_vector(params).expectations(features)
            delta = params - prior
            value = log_z - observed @ params + penalty * (delta @ delta) / 2
            return value, expected - observed + penalty * delta

        return _model_from_vector(_minimise_bfgs(loss, prior))

    def expectations(self, features: np.ndarray) -> tuple[float, np.ndarray]:
        """Compute the summed log partition function and its gradient using forward-backward."""
        emissions = (features @ self.weights)[..., None] * [0, 1]
        alpha = emissions.copy()
        beta = np.zeros_like(emissions)
        for step in range(1, emissions.shape[1]):
            incoming = alpha[:, step - 1, :, None] + self.transitions
            alpha[:, step] += np.logaddexp(incoming[:, 0], incoming[:, 1])
            outgoing = (beta[:, -step] + emissions[:, -step])[
                :, None
            ] + self.transitions
            beta[:, -step - 1] = np.logaddexp(outgoing[..., 0], outgoing[..., 1])
        log_z = np.logaddexp(alpha[:, -1, 0], alpha[:, -1, 1])
        alpha -= log_z[:, None, None]
        marginals = np.exp(alpha + beta)[..., 1]
        pair_marginals = np.exp(
            alpha[:, :-1, :, None] + self.transitions + (beta + emissions)[:, 1:, None]
        )
        gradient = [
            np.tensordot(marginals, features, 2),
            pair_marginals.sum(axis=(0, 1)).ravel(),
        ]
        return log_z.sum(), np.concatenate(gradient)


def _model_from_vector(params: np.ndarray) -> LinearChainCRF:
    return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))


def _minimise_bfgs(
    loss: Callable, params: np.ndarray, tolerance: float = 1e-6
) -> np.ndarray:
    """Run BFGS with backtracking on a strictly convex ``loss`` that returns (value, gradient)."""
    value, gradient = loss(params)
    inv_hessian = identity = np.eye(len(params))
    step = -gradient / max(1.0, np.linalg.norm(gradient))
    while (expected_decrease := -(gradient @ step)) > tolerance:
        new_value, new_gradient = loss(params + step)
        if new_value > value - 1e-4 * expected_decrease:
            step = step / 4
            continue
        grad_delta = new_gradient - gradient
        update = identity - np.outer(step, grad_delta) / (step @ grad_delta)
        inv_hessian = update @ inv_hessian @ update.T + np.outer(step, step) / (
            step @ grad_delta
        )
        params = params + step
        value = new_value
        gradient = new_gradient
        step = -inv_hessian @ gradient
    return params
