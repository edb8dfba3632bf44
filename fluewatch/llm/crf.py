"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) with binary labels 0 and 1.

Sequences are concatenated, with `offsets` marking their boundaries, and must be non-empty. Each position has a fixed
number of active features, given as weight indices. The forward and backward passes are products of 2 x 2 matrices,
computed for all sequences at once with a parallel prefix scan, so a million positions take twenty steps.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Logits beyond this magnitude are effectively saturated and would cause underflow in the matrix products.
_SATURATION_LOGIT = 100.0


class InferenceResult(NamedTuple):
    """Per-position marginal probabilities of label 1, expected transition counts, and log Z summed over sequences."""

    marginals: np.ndarray
    transitions: np.ndarray
    log_partition: float


class LinearChainCRF(NamedTuple):
    """CRF parameters: `weights` are feature weights for label 1, and `transitions[a, b]` scores label b following a."""

    weights: np.ndarray
    transitions: np.ndarray

    def infer(self, features: np.ndarray, offsets: np.ndarray) -> InferenceResult:
        """Run the forward-backward algorithm."""
        logits = np.clip(
            sum(self.weights[column] for column in features.T),
            -_SATURATION_LOGIT,
            _SATURATION_LOGIT,
        )
        emissions = np.exp(np.outer([0, 1], logits))
        lengths = np.diff(offsets)
        positions = np.arange(len(features)) - np.repeat(offsets[:-1], lengths)
        potentials = (
            np.where(positions > 0, np.exp(self.transitions)[:, :, None], 1) * emissions
        )
        forward, log_scale = _scaled_prefix_products(potentials, positions)
        # In the backward pass, each position uses the next position's potential matrix.
        n_remaining = np.repeat(lengths, lengths) - 1 - positions
        next_potentials = np.where(
            n_remaining > 0, np.roll(potentials, -1, axis=2), 1
        ).transpose(1, 0, 2)
        alpha = forward[0]
        beta = _scaled_prefix_products(next_potentials[:, :, ::-1], n_remaining[::-1])[
            0
        ][0, :, ::-1]
        joint = (np.roll(alpha, 1, axis=1)[:, None] * potentials * beta)[
            :, :, positions > 0
        ]
        last_idx = offsets[1:] - 1
        return InferenceResult(
            alpha[1] * beta[1] / (alpha * beta).sum(axis=0),
            (joint / joint.sum(axis=(0, 1))).sum(axis=2),
            float((log_scale[last_idx] + np.log(alpha[:, last_idx].sum(axis=0))).sum()),
        )


def _scaled_prefix_products(
    matrices: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the prefix products of each sequence's matrices, normalized to sum to 1, and the log scale factors."""
    products = matrices.copy()
    log_scale = np.zeros(len(positions))
    stride = 1
    while len(active := np.flatnonzero(positions >= stride)):
        left = products.take(active - stride, axis=2)
        right = products.take(active, axis=2)
        combined = left[:, :1] * right[:1] + left[:, 1:] * right[1:]
        scale = combined.sum(axis=(0, 1))
        products[:, :, active] = combined / scale
        log_scale[active] += log_scale[active - stride] + np.log(scale)
        stride *= 2
    return products, log_scale


def fit_chains(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_weights: int,
    l2_penalty: float = 1.0,
) -> LinearChainCRF:
    """Fit a CRF by L2-regularized maximum likelihood. All weights are 0 if there are no sequences."""

    def build_model(params: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(params[:-4], params[-4:].reshape(2, 2))

    def count_features(
        positive_probs: np.ndarray, transitions: np.ndarray
    ) -> np.ndarray:
        return np.append(
            sum(
                np.bincount(column, positive_probs, n_weights) for column in features.T
            ),
            transitions,
        )

    def loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        result = build_model(params).infer(features, offsets)
        loss = (
            result.log_partition
            - params @ observed_counts
            + l2_penalty / 2 * params @ params
        )
        return (
            loss,
            count_features(result.marginals, result.transitions)
            - observed_counts
            + l2_penalty * params,
        )

    transition_ids = np.delete(2 * np.roll(labels, 1) + labels, offsets[:-1])
    features, observed_counts = np.asfortranarray(features, np.intp), count_features(
        labels, np.bincount(transition_ids, minlength=4)
    )
    return build_model(_minimize_lbfgs(loss_and_grad, np.zeros(n_weights + 4)))


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    params: np.ndarray,
    max_iter: int = 150,
) -> np.ndarray:
    """Minimize a strictly convex loss using L-BFGS with backtracking line search. `loss_fn` returns (loss, gradient)."""
    (loss, gradient), history = loss_fn(params), deque(maxlen=20)
    for _ in range(max_iter):
        if np.linalg.norm(gradient) < 1e-3 * (1 + loss):
            break
        direction, alphas = gradient.copy(), []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction -= alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction *= step @ grad_diff / (grad_diff @ grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        step = -direction / max(1, np.abs(direction).max() / 5)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if trial[0] >= loss:
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params
