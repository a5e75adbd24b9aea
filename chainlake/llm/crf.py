"""A linear-chain conditional random field with binary tags (Lafferty et al., 2001).

The score of a tag sequence is the sum of the feature weights of tokens tagged 1, plus a transition
weight for each adjacent pair tagged 1. With two tags, a full transition matrix adds nothing beyond
this weight and the features. Multiple texts are concatenated into one chain, with the transition
disabled at the first token of each text.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

# Scores are clipped to this magnitude so that products of their exponentials do not overflow.
_MAX_SCORE = 40.0

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


class Posterior(NamedTuple):
    """Per-token marginals of tag 1, the expected number of 1-to-1 transitions, and log Z."""

    marginals: np.ndarray
    pairs: float
    log_partition: float


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Compute x[t] = (a[t] x[t-1] + b[t]) / (c[t] x[t-1] + 1) for all t, starting from 0.

    Two consecutive steps compose into one of the same form, so the chain is halved recursively
    with vectorized operations instead of a per-token loop.
    """
    if len(a) <= 1:
        return b
    even = slice(0, len(a) - 1, 2)
    odd = slice(1, None, 2)
    scale = 1 / (c[odd] * b[even] + 1)
    values = np.empty_like(b)
    values[odd] = _solve_recurrence(
        (a[odd] * a[even] + b[odd] * c[even]) * scale,
        (a[odd] * b[even] + b[odd]) * scale,
        (c[odd] * a[even] + c[even]) * scale,
    )
    previous = np.concatenate(([0.0], values[1:-1:2]))
    values[::2] = (a[::2] * previous + b[::2]) / (c[::2] * previous + 1)
    return values


def forward_backward(
    scores: np.ndarray, transition_weight: float, is_first: np.ndarray
) -> Posterior:
    """Run exact inference. Each pass computes the odds of tag 1 given all tokens on one side."""
    emissions = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE, dtype=np.float64))
    transitions = np.where(
        is_first, 1.0, np.exp(np.clip(transition_weight, -_MAX_SCORE, _MAX_SCORE))
    )
    ones = np.ones_like(emissions)
    forward = _solve_recurrence(emissions * transitions, emissions, ones)
    backward = _solve_recurrence(
        (emissions * np.roll(transitions, -1))[::-1], emissions[::-1], ones
    )[::-1]
    odds = forward * backward / emissions
    pair_weights = forward[:-1] * transitions[1:] * backward[1:]
    expected_pairs = (pair_weights / (1 + forward[:-1] + backward[1:] + pair_weights))[
        ~is_first[1:]
    ].sum()
    return Posterior(odds / (1 + odds), expected_pairs, np.log1p(forward).sum())


def minimize(objective: Objective, x0: np.ndarray, iterations: int) -> np.ndarray:
    """Minimize a convex ``objective``, which returns its value and gradient, using L-BFGS."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=6)
    for _ in range(iterations):
        if np.abs(gradient).max() < 1e-4:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ grad_diff)
        else:
            direction /= np.linalg.norm(gradient)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        while (trial := objective(x + direction))[
            0
        ] > value + 1e-4 * gradient @ direction:
            direction /= 2
        if value - trial[0] <= 1e-9 * abs(value):
            break
        history.append((direction, trial[1] - gradient))
        x, (value, gradient) = x + direction, trial
    return x


def fit_linear_chain_crf(
    features: np.ndarray,
    tags: np.ndarray,
    is_first: np.ndarray,
    penalty: float,
    iterations: int,
) -> tuple[np.ndarray, float, float]:
    """Fit the feature weights, bias and transition weight to ``tags`` by maximum likelihood.

    ``features`` has one row per template, with a feature index for each token. ``penalty`` is the
    L2 regularization strength; the bias is only minimally regularized.
    """
    num_features = int(features.max(initial=0)) + 1
    observed_pairs = (tags[:-1] & tags[1:] & ~is_first[1:]).sum()
    penalties = np.r_[np.full(num_features, penalty), 1e-3, penalty]

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        bias, transition_weight = params[num_features:]
        scores = np.clip(
            sum(params[row] for row in features) + bias, -_MAX_SCORE, _MAX_SCORE
        )
        posterior = forward_backward(scores, transition_weight, is_first)
        loss = (
            posterior.log_partition
            - scores[tags].sum()
            - transition_weight * observed_pairs
        )
        errors = posterior.marginals - tags
        feature_gradient = sum(
            np.bincount(row, errors, num_features) for row in features
        )
        gradient = np.r_[
            feature_gradient, errors.sum(), posterior.pairs - observed_pairs
        ]
        return loss + penalties @ params**2 / 2, gradient + penalties * params

    prior_log_odds = np.log((tags.sum() + 0.5) / ((~tags).sum() + 0.5))
    fitted = minimize(
        objective, np.r_[np.zeros(num_features), prior_log_odds, 0], iterations
    )
    return (
        fitted[:num_features],
        float(fitted[num_features]),
        float(fitted[num_features + 1]),
    )
