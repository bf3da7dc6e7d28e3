"""Train a classifier from labeling function votes (Dawid and Skene, 1979; Ratner et al., 2016).

No ground-truth labels are needed. Both models are fitted on one row per distinct pattern of votes
and features, weighted by its count in the corpus. Spark computes the counts, and the number of
patterns does not grow with the data.
"""

from typing import NamedTuple

import numpy as np

# Prior accuracy of a labeling function, and the weight of that prior as a pseudocount of votes.
_ASSUMED_ACCURACY, _ASSUMED_VOTES = 0.85, 20

# Votes only reveal agreement, not correctness. These bounds make the model identifiable: labeling
# functions are better than chance, and a candidate with no votes is more likely negative.
_ACCURACY_RANGE = (0.6, 0.99)
_PRIOR_RANGE = (0.2, 0.45)

_TOLERANCE = 1e-9
_MAX_ITERATIONS = 10_000


class LabelModel(NamedTuple):
    """Each labeling function's accuracy when it votes, and the positive class prior per kind."""

    accuracies: np.ndarray
    priors: np.ndarray

    def probabilities(self, kinds: np.ndarray, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of the positive class for each pattern."""
        return _sigmoid(logit(self.priors)[kinds] + votes @ logit(self.accuracies))


def logit(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to log odds."""
    return np.log(probabilities / (1 - probabilities))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def fit_label_model(
    kinds: np.ndarray, votes: np.ndarray, counts: np.ndarray, n_kinds: int
) -> LabelModel:
    """Fit by expectation-maximization on votes of 1 (positive), -1 (negative) and 0 (abstain)."""
    initial_prior = _PRIOR_RANGE[1]
    model = LabelModel(
        np.full(votes.shape[1], _ASSUMED_ACCURACY), np.full(n_kinds, initial_prior)
    )
    for _ in range(_MAX_ITERATIONS):
        positive_counts = counts * model.probabilities(kinds, votes)
        correct_votes = positive_counts @ (votes > 0) + (counts - positive_counts) @ (
            votes < 0
        )
        accuracies = _smooth_rate(
            correct_votes, counts @ (votes != 0), _ASSUMED_ACCURACY
        )
        counts_by_kind = [
            np.bincount(kinds, weights, n_kinds)
            for weights in (positive_counts, counts)
        ]
        priors = _smooth_rate(*counts_by_kind, initial_prior)
        previous_params = np.concatenate(model)
        model = LabelModel(
            accuracies.clip(*_ACCURACY_RANGE), priors.clip(*_PRIOR_RANGE)
        )
        if np.abs(np.concatenate(model) - previous_params).max() < _TOLERANCE:
            break
    return model


def _smooth_rate(
    successes: np.ndarray, trials: np.ndarray, prior_rate: float
) -> np.ndarray:
    return (successes + _ASSUMED_VOTES * prior_rate) / (trials + _ASSUMED_VOTES)


def fit_classifier(
    features: np.ndarray, labels: np.ndarray, counts: np.ndarray, prior_mean: np.ndarray
) -> np.ndarray:
    """Fit logistic regression weights to soft labels using damped Newton steps.

    A unit Gaussian prior centered on ``prior_mean`` determines the weights of unobserved features.
    """

    def loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return (
            counts @ (np.logaddexp(0, logits) - labels * logits)
            + np.sum((weights - prior_mean) ** 2) / 2
        )

    weights = prior_mean
    for _ in range(_MAX_ITERATIONS):
        predicted = _sigmoid(features @ weights)
        gradient = features.T @ (counts * (predicted - labels)) + weights - prior_mean
        hessian = (features.T * (counts * predicted * (1 - predicted))) @ features
        step = np.linalg.solve(hessian + np.eye(len(weights)), gradient)
        while np.abs(step).max() >= _TOLERANCE and loss(weights - step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() < _TOLERANCE:
            break
        weights = weights - step
    return weights
