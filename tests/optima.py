"""Objective functions and reference solvers for the linear models, for small dense matrices."""

import numpy as np

from mailsieve.models.linear import INTERCEPT


def logistic_objective(features, labels, weights, intercept):
    return (
        np.logaddexp(0, -labels * (features @ weights + intercept)).sum()
        + weights @ weights / 2
    )


def minimize_logistic_objective(features, labels):
    """Return the minimum objective, using damped Newton steps in the row space, which contains the optimum."""
    left_vectors, singular_values, _ = np.linalg.svd(features, full_matrices=False)
    reduced = np.column_stack([left_vectors * singular_values, np.ones(len(labels))])
    penalty = np.append(np.ones(len(singular_values)), 0)
    params = np.zeros(len(singular_values) + 1)
    for _ in range(100):
        error_probs = np.exp(-np.logaddexp(0, labels * (reduced @ params)))
        hessian = reduced.T * (error_probs * (1 - error_probs)) @ reduced + np.diag(
            penalty
        )
        params -= 0.5 * np.linalg.solve(
            hessian, penalty * params - reduced.T @ (labels * error_probs)
        )
    return logistic_objective(reduced[:, :-1], labels, params[:-1], params[-1])


def hinge_objective(features, labels, weights, intercept):
    return (
        np.maximum(0, 1 - labels * (features @ weights + intercept)).sum()
        + weights @ weights / 2
    )


def hinge_lower_bound(features, labels):
    """Return the dual objective after pairwise coordinate ascent (SMO), a lower bound on the hinge objective."""
    kernel = features @ features.T
    dual_coefs = np.zeros(len(labels))
    for _ in range(20_000):
        gradient = labels - kernel @ dual_coefs
        max_increase = np.maximum(labels, 0) - dual_coefs
        max_decrease = dual_coefs - np.minimum(labels, 0)
        i = np.where(max_increase > 0, gradient, -np.inf).argmax()
        j = np.where(max_decrease > 0, gradient, np.inf).argmin()
        curvature = max(kernel[i, i] + kernel[j, j] - 2 * kernel[i, j], 1e-12)
        step = min(
            max(gradient[i] - gradient[j], 0) / curvature,
            max_increase[i],
            max_decrease[j],
        )
        dual_coefs[i] += step
        dual_coefs[j] -= step
    return labels @ dual_coefs - dual_coefs @ kernel @ dual_coefs / 2


def extract_weights(weights_df, terms):
    weight_by_term = dict(weights_df.collect())
    assert weight_by_term.keys() == {*terms, INTERCEPT}
    return np.array([weight_by_term[term] for term in terms]), weight_by_term[INTERCEPT]
