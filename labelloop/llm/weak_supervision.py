"""Weak supervision: estimate labeler reliabilities by EM and fit a classifier on the soft labels.

The label model is the one-coin form of Dawid and Skene (1979), used as in data programming (Ratner
et al., 2016): each labeler has its own probability of being correct when it does not abstain.
"""

import numpy as np

# Pseudocounts for the prior on each labeler's accuracy: 8 correct votes out of 10.
_PRIOR_RIGHT, _PRIOR_VOTES = 8, 10
_MAX_RELIABILITY = 0.999


def soft_labels(
    votes: np.ndarray, reliabilities: np.ndarray, prior: float
) -> np.ndarray:
    """Return the positive-class probability for each row of votes (1, -1, or 0 to abstain)."""
    return _sigmoid(_logit(prior) + votes @ _logit(reliabilities))


def estimate_reliabilities(
    patterns: np.ndarray, counts: np.ndarray, prior: float
) -> np.ndarray:
    """Estimate each labeler's accuracy from the frequency of each vote pattern.

    Only patterns with at least two votes are used, since a single vote would reinforce itself.
    """
    counts = counts * (np.count_nonzero(patterns, axis=1) > 1)
    n_votes = counts @ (patterns != 0) + _PRIOR_VOTES
    reliabilities = np.full(patterns.shape[1], _PRIOR_RIGHT / _PRIOR_VOTES)
    for _ in range(500):
        p_positive = soft_labels(patterns, reliabilities, prior)[:, None]
        n_correct = counts @ (
            (patterns > 0) * p_positive + (patterns < 0) * (1 - p_positive)
        )
        updated = np.clip((n_correct + _PRIOR_RIGHT) / n_votes, 0.5, _MAX_RELIABILITY)
        if np.allclose(updated, reliabilities, rtol=0, atol=1e-9):
            break
        reliabilities = updated
    return reliabilities


def fit_classifier(
    feature_indices: np.ndarray, targets: np.ndarray, n_features: int
) -> np.ndarray:
    """Fit logistic regression weights with AdaGrad on rows of feature indices and soft targets."""
    weights = np.zeros(n_features)
    squared_grad_sum = np.full(n_features, 1.0)
    for _ in range(300):
        errors = _sigmoid(weights[feature_indices].sum(axis=1)) - targets
        gradient = np.bincount(
            feature_indices.ravel(), errors.repeat(feature_indices.shape[1]), n_features
        )
        gradient = gradient + 0.1 * weights
        squared_grad_sum += gradient**2
        weights -= 0.5 * gradient / np.sqrt(squared_grad_sum)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: np.ndarray | float) -> np.ndarray:
    return np.log(probability / (1 - probability))
