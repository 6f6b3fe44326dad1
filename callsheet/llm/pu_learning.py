"""Positive-unlabelled (PU) learning of a linear classifier.

Follows Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017.
"""

import numpy as np


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def compute_risk_gradients(
    logits: np.ndarray, is_positive: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative logistic risk with respect to each example's logit.

    The negative-class risk is estimated as the risk of treating all unlabelled examples as
    negative, minus the ``prior``-weighted contribution of the positives among them. An estimate
    below zero indicates overfitting, so the returned gradient then serves to increase it instead.
    """
    num_positive = max(is_positive.sum(), 1)
    num_unlabelled = max((~is_positive).sum(), 1)
    sample_weights = np.where(is_positive, -prior / num_positive, 1 / num_unlabelled)
    negative_risk_grads = sample_weights * sigmoid(logits)
    if sample_weights @ np.logaddexp(0, logits) < 0:
        return -negative_risk_grads
    return negative_risk_grads + is_positive * sample_weights * sigmoid(-logits)


def fit(
    features: np.ndarray,
    is_positive: np.ndarray,
    prior: float,
    steps: int = 200,
    learning_rate: float = 0.2,
) -> tuple[np.ndarray, float]:
    """Fit with Adam and return the weights and bias. Weights are constrained to be non-negative."""
    design = np.column_stack([features, np.ones(len(features), features.dtype)])
    # Apply stronger L2 regularisation when there are fewer positives.
    weight_decay = 0.1 / max(is_positive.sum(), 1)
    is_weight = np.arange(design.shape[1]) < features.shape[1]
    params = np.where(is_weight, 0, np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, steps + 1):
        logit_grads = compute_risk_gradients(
            design @ params.astype(design.dtype), is_positive, prior
        )
        gradient = (
            logit_grads.astype(design.dtype) @ design
            + weight_decay * params * is_weight
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        update = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        params -= learning_rate * (1 - step / steps) * update
        params[is_weight] = np.maximum(params[is_weight], 0)
    return params[:-1], float(params[-1])
