"""Noisy-OR multiple-instance logistic regression: only bags are labelled, and a bag is positive if any instance is.

Probabilities are combined as hazards, -log(1 - p), which are additive. An instance's hazard is measured relative to an
instance with no features, so size alone cannot make a bag positive. One leak term per bag accounts for positives that
no feature explains.
"""

from dataclasses import dataclass

import numpy as np

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_MOMENTUM, _SCALE_MEMORY = 0.8, 0.99

# Weights with gradients far below this update slowly, so features that explain many bags converge before rare ones.
_DAMPING = 1.0


@dataclass(frozen=True)
class Bags:
    """Sparse instances grouped into bags. Instance `instances[i]` has feature `features[i]`; instance j is in `bag_of[j]`."""

    count: int
    bag_of: np.ndarray
    instances: np.ndarray
    features: np.ndarray

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        """Return each instance's logit: `bias` plus the sum of its feature weights."""
        return bias + np.bincount(
            self.instances, weights[self.features], len(self.bag_of)
        )

    def totals(self, instance_values: np.ndarray) -> np.ndarray:
        """Sum the instance values within each bag."""
        return np.bincount(self.bag_of, instance_values, self.count)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def compute_hazards(logits: np.ndarray, bias: float) -> np.ndarray:
    """Return each instance's hazard, which is 0 for an instance with no features."""
    return np.logaddexp(0, logits) - np.logaddexp(0, bias)


def chance(hazard: np.ndarray) -> np.ndarray:
    """Convert hazards to probabilities. A sum of hazards gives the noisy-OR of the individual probabilities."""
    return -np.expm1(-hazard.astype(np.float64))


def compute_gradient(
    bags: Bags, labels: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    """Return the gradient of the negative log-likelihood. `parameters` holds the weights, the bias and log(leak)."""
    weights = parameters[:-2]
    bias = parameters[-2]
    leak = np.exp(parameters[-1])
    logits = bags.logits(weights, bias)
    hazard_grad = 1 - labels / np.maximum(
        chance(leak + bags.totals(compute_hazards(logits, bias))), 1e-12
    )
    logit_grad = hazard_grad[bags.bag_of] * sigmoid(logits)
    bias_grad = logit_grad.sum() - hazard_grad[bags.bag_of].sum() * sigmoid(bias)
    weight_grad = np.bincount(bags.features, logit_grad[bags.instances], len(weights))
    return np.append(weight_grad, [bias_grad, hazard_grad.sum() * leak])


def fit(
    bags: Bags,
    labels: np.ndarray,
    feature_count: int,
    l1_penalty: float,
    initial_bias: float,
) -> tuple[np.ndarray, float, float]:
    """Return the weights, bias and leak that maximize the L1-regularized log-likelihood of the bag labels.

    Instances with no features may be omitted. Weights are constrained to be non-negative so that benign features cannot
    cancel out predictive ones. Uses gradient descent with momentum and a per-parameter adaptive step size.
    """
    parameters = np.append(np.zeros(feature_count), [initial_bias, initial_bias])
    penalties = np.append(np.full(feature_count, l1_penalty), [0, 0])
    velocity, second_moment = np.zeros((2, len(parameters)))
    for step in range(1, _TRAINING_STEPS + 1):
        gradient = compute_gradient(bags, labels, parameters) + penalties
        velocity += (1 - _MOMENTUM) * (gradient - velocity)
        second_moment += (1 - _SCALE_MEMORY) * (gradient**2 - second_moment)
        parameters -= (
            _LEARNING_RATE
            * velocity
            / (np.sqrt(second_moment / (1 - _SCALE_MEMORY**step)) + _DAMPING)
        )
        np.maximum(parameters[:-2], 0, out=parameters[:-2])
    return parameters[:-2], float(parameters[-2]), float(np.exp(parameters[-1]))
