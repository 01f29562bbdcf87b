"""Combine votes from noisy labelers into soft labels and train a classifier on them.

Both models are fitted on bounded-size summaries of the corpus computed in Spark.
"""

import numpy as np

PRIOR_PSEUDO_COUNT = 50
"""Weight of a labeler's prior accuracy, as an equivalent number of observed votes."""

_TOLERANCE = 1e-7
_EPOCHS, _LEARNING_RATE, _PENALTY = 150, 0.3, 0.05


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray, priors: np.ndarray
) -> np.ndarray:
    """Estimate each labeler's accuracy when it does not abstain, using expectation-maximization.

    `votes` has one row per distinct vote pattern, observed `counts` times. Labeler errors are
    assumed independent (Dawid and Skene, 1979). The class prior is uniform, so a pattern with a
    single vote carries no information about its labeler; the accuracy `priors` fill such gaps.
    """
    has_overlap = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_overlap]
    counts = counts[has_overlap]
    accuracies = priors
    while True:
        p_positive = compute_soft_labels(votes, accuracies)[:, None]
        expected_correct = counts @ (
            (votes > 0) * p_positive + (votes < 0) * (1 - p_positive)
        )
        updated = (expected_correct + PRIOR_PSEUDO_COUNT * priors) / (
            counts @ (votes != 0) + PRIOR_PSEUDO_COUNT
        )
        if np.abs(updated - accuracies).max() < _TOLERANCE:
            return updated
        accuracies = updated


def compute_soft_labels(votes: np.ndarray, accuracies: np.ndarray) -> np.ndarray:
    """Return the posterior probability of the positive class for each row of votes."""
    return _sigmoid(votes @ np.log(accuracies / (1 - accuracies)))


def fit_logistic(
    features: np.ndarray, labels: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Fit logistic regression with AdaGrad on bucket indices and soft labels, one weight per bucket."""
    weights = np.zeros(n_buckets)
    squared_gradient_sums = np.full(n_buckets, 1e-8)
    for _ in range(_EPOCHS):
        errors = _sigmoid(weights[features].sum(axis=1)) - labels
        gradients = np.bincount(
            features.ravel(), np.repeat(errors, features.shape[1]), n_buckets
        )
        gradients = gradients + _PENALTY * weights
        squared_gradient_sums += gradients**2
        weights -= _LEARNING_RATE * gradients / np.sqrt(squared_gradient_sums)
    return weights


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
