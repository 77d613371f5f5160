"""A linear classifier trained by positive-unlabelled (PU) learning.

The unlabelled examples are a mixture of positives and negatives; the positive fraction is the class
prior. Their loss when labelled negative, minus the contribution of the positives among them, is an
unbiased estimate of the loss on true negatives. A model can overfit by driving that estimate below
zero, so it is clamped at zero (Kiryo, Niu, du Plessis and Sugiyama, 2017).
"""

from dataclasses import dataclass

import numpy as np

STEPS = 300
INITIAL_LEARNING_RATE = 0.1
# L2 strength is PENALTY / number of positives + PENALTY_PER_VARIANCE * total feature variance.
# The second term accounts for higher-variance features adding more noise to the score.
PENALTY = 0.5
PENALTY_PER_VARIANCE = 6e-5
# Floor on the standard deviation, so standardization does not over-amplify near-constant features.
MIN_SPREAD = 0.05
# Shrink the estimated prior by this factor, since an overestimate under-penalizes false positives.
PRIOR_MARGIN = 0.97


@dataclass(frozen=True)
class LinearModel:
    weights: np.ndarray
    intercept: float
    prior: float

    def score(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability. Equal rows score the same in any batch."""
        return _sigmoid((features * self.weights).sum(axis=1) + self.intercept)


def fit(positives: np.ndarray, unlabelled: np.ndarray) -> LinearModel:
    """Estimate the class prior and minimize the risk under it; each set needs two rows or more."""
    prior = estimate_prior(positives, unlabelled)
    return minimize_risk(positives, unlabelled, PRIOR_MARGIN * prior)


def estimate_prior(positives: np.ndarray, unlabelled: np.ndarray) -> float:
    """Estimate the unlabelled set's positive fraction by best-bin estimation (Garg et al., 2021).

    Only positives score above a high enough threshold, so the ratio of the two sets' fractions
    above it equals the prior. The threshold with the lowest upper confidence bound is used.
    Scores are out-of-fold: each half of the examples is scored by a model trained on the other.
    """
    scores = [], []
    for fold in (0, 1):
        model = minimize_risk(positives[fold::2], unlabelled[fold::2], 0.5)
        for set_scores, features in zip(scores, (positives, unlabelled), strict=True):
            set_scores.extend(model.score(features[1 - fold :: 2]))
    thresholds = np.sort(scores[0])
    pos_rate, unl_rate = (
        1 - np.searchsorted(np.sort(s), thresholds) / len(s) for s in scores
    )
    error = len(positives) ** -0.5 + len(unlabelled) ** -0.5
    best_idx = np.argmin((unl_rate + error) / pos_rate)
    return float(np.clip(unl_rate[best_idx] / pos_rate[best_idx], 0.01, 1))


def minimize_risk(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float
) -> LinearModel:
    """Minimize the non-negative PU risk with logistic loss, using full-batch Adam.

    The examples are copied only once and keep their original dtype.
    """
    mean = unlabelled.mean(axis=0)
    std = unlabelled.std(axis=0)
    clipped_std = np.maximum(std, MIN_SPREAD)

    def standardize(features: np.ndarray) -> np.ndarray:
        with_intercept = np.ones((len(features), len(mean) + 1), features.dtype)
        np.subtract(features, mean, out=with_intercept[:, :-1])
        with_intercept[:, :-1] /= clipped_std
        return with_intercept

    pos_features = standardize(positives)
    unl_features = standardize(unlabelled)
    l2_strength = (
        PENALTY / len(pos_features)
        + PENALTY_PER_VARIANCE * ((std / clipped_std) ** 2).sum()
    )
    penalty = np.append(np.full(len(mean), l2_strength), 0)
    weights, momentum, variance = np.zeros((3, len(penalty)))
    for step in range(1, STEPS + 1):
        gradient = _compute_risk_gradient(
            pos_features, unl_features, prior, weights.astype(pos_features.dtype)
        )
        gradient = gradient + penalty * weights
        momentum += 0.1 * (gradient - momentum)
        variance += 0.01 * (gradient**2 - variance)
        scale = np.sqrt(variance / (1 - 0.99**step)) + 1e-8
        weights -= INITIAL_LEARNING_RATE * (1 - step / STEPS) * momentum / scale
    coefficients = weights[:-1] / clipped_std
    return LinearModel(coefficients, float(weights[-1] - coefficients @ mean), prior)


def _compute_risk_gradient(
    positives: np.ndarray, unlabelled: np.ndarray, prior: float, weights: np.ndarray
) -> np.ndarray:
    """Return the risk gradient, or a corrective one if the negative-class risk is below zero."""
    pos_logits = positives @ weights
    unl_logits = unlabelled @ weights
    negative_class_risk = np.logaddexp(0, unl_logits).mean()
    negative_class_risk -= prior * np.logaddexp(0, pos_logits).mean()
    unl_gradient = _sigmoid(unl_logits) @ unlabelled / len(unlabelled)
    if negative_class_risk < 0:
        return prior * _sigmoid(pos_logits) @ positives / len(positives) - unl_gradient
    # For logistic loss, loss(label=positive) - loss(label=negative) simplifies to -logit.
    return unl_gradient - prior * positives.mean(axis=0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
