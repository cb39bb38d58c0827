"""Dense reference solvers that find the global minimum of small logistic regression problems."""

import numpy as np


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def fit_l2(features, labels):
    """Return L2-regularised weights and the intercept, fitted by Newton's method in the row space of the features."""
    u, singular_values, vt = np.linalg.svd(features, full_matrices=False)
    design = np.column_stack([u * singular_values, np.ones(len(labels))])
    penalty_mask = np.append(np.ones(len(singular_values)), 0)
    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probs = sigmoid(design @ weights)
        hessian = design.T @ (design * (probs * (1 - probs))[:, None]) + np.diag(
            penalty_mask
        )
        weights -= np.linalg.solve(
            hessian, design.T @ (probs - labels) + penalty_mask * weights
        )
    return vt.T @ weights[:-1], weights[-1]


def fit_l1(features, labels, loss_weight):
    """Return L1-regularised weights and the intercept, fitted by accelerated proximal gradient descent (FISTA)."""
    design = np.column_stack([features, np.ones(len(labels))])
    step_size = 4 / (loss_weight * np.linalg.norm(design, 2) ** 2)
    weights = lookahead = np.zeros(design.shape[1])
    for k in range(20_000):
        new_weights = lookahead - step_size * loss_weight * design.T @ (
            sigmoid(design @ lookahead) - labels
        )
        new_weights[:-1] = np.sign(new_weights[:-1]) * np.maximum(
            np.abs(new_weights[:-1]) - step_size, 0
        )
        weights, lookahead = new_weights, new_weights + k / (k + 3) * (
            new_weights - weights
        )
    return weights[:-1], weights[-1]


def softmax(logits):
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def fit_multinomial(features, one_hot_labels):
    """Return one weight column and one intercept per class, fitted by gradient descent."""
    step_size = 1 / (1 + (np.linalg.norm(features, 2) ** 2 + len(features)) / 2)
    weights = np.zeros((features.shape[1], one_hot_labels.shape[1]))
    intercepts = np.zeros(one_hot_labels.shape[1])
    for _ in range(5000):
        errors = softmax(features @ weights + intercepts) - one_hot_labels
        weights -= step_size * (features.T @ errors + weights)
        intercepts -= step_size * errors.sum(axis=0)
    return weights, intercepts
