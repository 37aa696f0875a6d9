"""Cumulative-link (proportional odds) regression on sparse binary features.

A single score ``s = w . x`` is compared with increasing thresholds: ``P(level > k) = sigmoid(s - threshold[k])``
(McCullagh, "Regression models for ordinal data", 1980).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_NUM_ITERATIONS = 400
_LEARNING_RATE = 0.3
# Adam decay rates (beta1, beta2) for the moving averages of the gradient and the squared gradient.
_MOMENTUM, _SQUARE_MOMENTUM = 0.8, 0.9
_MIN_THRESHOLD_GAP = 1e-3


@dataclass(frozen=True)
class TrainingExamples:
    """Example ``i`` has label ``levels[i]``, row count ``copies[i]`` and active features ``features[owners == i]``."""

    levels: np.ndarray
    copies: np.ndarray
    owners: np.ndarray
    features: np.ndarray


def exceedance_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return the probability of exceeding each threshold, for every score."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    examples: TrainingExamples, feature_count: int, penalty: float | np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and the thresholds by maximum likelihood, with an L1 ``penalty`` on the weights.

    The penalty is a scalar or a per-feature array. Levels must be contiguous from 0. Uses Adam with a
    learning rate that decays to zero, projecting onto the constraints after each step.
    """
    level_cdf = (
        np.cumsum(np.bincount(examples.levels, examples.copies))[:-1]
        / examples.copies.sum()
    )
    parameters = np.concatenate(
        [np.zeros(feature_count), np.log(level_cdf / (1 - level_cdf))]
    )
    weights, thresholds = np.split(parameters, [feature_count])
    gaps = _MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    exp_avg = np.zeros_like(parameters)
    exp_avg_sq = np.zeros_like(parameters)
    for step in range(1, _NUM_ITERATIONS + 1):
        weight_grad, threshold_grad = loss_gradient(examples, weights, thresholds)
        gradient = np.concatenate([weight_grad + penalty, threshold_grad])
        exp_avg += (1 - _MOMENTUM) * (gradient - exp_avg)
        exp_avg_sq += (1 - _SQUARE_MOMENTUM) * (gradient**2 - exp_avg_sq)
        direction = (
            exp_avg
            / (1 - _MOMENTUM**step)
            / (np.sqrt(exp_avg_sq / (1 - _SQUARE_MOMENTUM**step)) + 1e-8)
        )
        parameters -= _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction
        np.maximum(weights, 0, out=weights)
        thresholds[:] = np.maximum.accumulate(thresholds - gaps) + gaps
    return weights, thresholds


def loss_gradient(
    examples: TrainingExamples, weights: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the weights and the thresholds."""
    levels = examples.levels
    sample_weights = examples.copies
    scores = np.bincount(examples.owners, weights[examples.features], len(levels))
    edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
    p_below = _sigmoid(edges[levels] - scores)
    p_above = _sigmoid(scores - edges[levels + 1])
    # Factoring the likelihood as (1 - p_below) * (1 - p_above) * (1 - exp(-width)) keeps extreme tails finite.
    exp_neg_width = np.exp(-np.diff(edges))
    width_term = (exp_neg_width / (1 - exp_neg_width))[levels]
    upper_edge_term = np.bincount(
        levels, sample_weights * (p_above + width_term), len(edges) - 1
    )[:-1]
    lower_edge_term = np.bincount(
        levels, sample_weights * (p_below + width_term), len(edges) - 1
    )[1:]
    score_grad = sample_weights * (p_above - p_below)
    return (
        np.bincount(examples.features, score_grad[examples.owners], len(weights)),
        lower_edge_term - upper_edge_term,
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
