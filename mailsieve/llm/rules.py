"""Sparse rule ensembles, based on Friedman and Popescu, "Predictive learning via rule ensembles" (2008).

Each path in a sequence of shallow boosted trees is a candidate rule. Lasso logistic regression selects a sparse
subset, which is compiled into a single Spark column expression.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

_LEARNING_RATE = 0.1
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class RuleTrainingConfig:
    """Training hyperparameters. ``max_rows`` caps the labelled sample; ``penalty`` is the per-row L1 penalty.

    Each tree is grown on a new bootstrap sample of at most ``rows_per_tree`` rows. The lasso is fitted on all rows.
    """

    max_rows: int = 20_000
    rows_per_tree: int = 4000
    n_trees: int = 40
    max_depth: int = 3
    min_leaf: int = 2
    penalty: float = 5e-4
    seed: int = 0


class Condition(NamedTuple):
    """A threshold test on one feature: ``>`` if ``is_above``, otherwise ``<=``."""

    statistic: str
    is_above: bool
    threshold: float

    def holds(self, features):
        """Evaluate the condition on either a struct column or a mapping of NumPy arrays."""
        value = features[self.statistic]
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A binary classifier whose log-odds of label 1 are the intercept plus the weights of all matching rules."""

    intercept: float
    weights: dict[Rule, float]

    def probability(self, features: Column) -> Column:
        """Return the probability of label 1 as a native Spark expression over a struct of features."""
        terms = [
            when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        ]
        return 1 / (1 + exp(-_balanced_sum([lit(self.intercept), *terms])))

    def __str__(self) -> str:
        rules = [
            f"{weight:+.3f} if {' and '.join(map(str, rule))}"
            for rule, weight in self.weights.items()
        ]
        return "\n".join([f"{self.intercept:+.3f}", *rules])


def fit_rule_ensemble(
    features: dict[str, np.ndarray], labels: np.ndarray, config: RuleTrainingConfig
) -> RuleEnsemble:
    """Generate rules and fit their weights. With fewer than two classes, return only the smoothed prior log-odds."""
    n_positive = int(labels.sum())
    if n_positive in (0, len(labels)):
        return RuleEnsemble(
            float(np.log((n_positive + 0.5) / (len(labels) - n_positive + 0.5))), {}
        )
    # Deduplicate rules that match identical or complementary sets of rows, keeping the shortest.
    rules_by_mask: dict[bytes, Rule] = {}
    for rule in sorted(_generate_rules(features, labels, config), key=len):
        mask = _evaluate_rule(rule, features)
        rules_by_mask.setdefault(np.packbits(mask ^ mask[0]).tobytes(), rule)
    rules = list(rules_by_mask.values())
    design = np.stack(
        [
            np.ones(len(labels), bool),
            *(_evaluate_rule(rule, features) for rule in rules),
        ],
        axis=1,
    )
    intercept, *weights = fit_lasso_logistic(design, labels, config.penalty).tolist()
    return RuleEnsemble(
        intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
    )


def fit_lasso_logistic(
    design: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Minimise the mean log loss plus ``penalty`` times the L1 norm of the weights, using proximal Newton steps.

    ``design`` is a boolean design matrix. Its first column is the intercept, which is not penalised.
    """
    packed = np.packbits(np.column_stack([design, labels > 0]), axis=1)
    _, unique_indices, counts = np.unique(
        packed.view(f"V{packed.shape[1]}").ravel(),
        return_index=True,
        return_counts=True,
    )
    rows = design[unique_indices].astype(float)
    targets = labels[unique_indices]
    sample_weights = counts / len(labels)
    penalties = np.append(0, np.full(design.shape[1] - 1, penalty))

    def objective(weights: np.ndarray) -> float:
        return sample_weights @ np.logaddexp(
            0, (1 - 2 * targets) * (rows @ weights)
        ) + penalties @ np.abs(weights)

    weights, improvement = np.zeros(design.shape[1]), np.inf
    while improvement > _TOLERANCE:
        probabilities = 0.5 + 0.5 * np.tanh(rows @ weights / 2)
        hessian = (
            rows.T
            * (sample_weights * np.maximum(probabilities * (1 - probabilities), 1e-6))
            @ rows
        )
        step = (
            _coordinate_descent(
                weights,
                rows.T @ (sample_weights * (probabilities - targets)),
                hessian,
                penalties,
            )
            - weights
        )
        while (
            improvement := objective(weights) - objective(weights + step)
        ) < -_TOLERANCE:
            step /= 2
        weights = weights + step
    return weights


def _coordinate_descent(
    initial_weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by greedily updating the coordinate with the largest improvement."""
    weights = initial_weights.copy()
    diagonal = hessian.diagonal()
    while True:
        unpenalised = weights - gradient / diagonal
        updates = (
            np.sign(unpenalised)
            * np.maximum(np.abs(unpenalised) - penalties / diagonal, 0)
            - weights
        )
        best = np.argmax(diagonal * updates**2)
        if diagonal[best] * updates[best] ** 2 < _TOLERANCE / 100:
            return weights
        weights[best] += updates[best]
        gradient = gradient + hessian[best] * updates[best]


def _evaluate_rule(rule: Rule, features):
    return reduce(and_, (condition.holds(features) for condition in rule))


def _balanced_sum(terms: Sequence[Column]) -> Column:
    """Sum the terms as a balanced tree to limit its depth, because Spark traverses expressions recursively."""
    half = len(terms) // 2
    return (
        _balanced_sum(terms[:half]) + _balanced_sum(terms[half:]) if half else terms[0]
    )


def _generate_rules(
    features: dict[str, np.ndarray], labels: np.ndarray, config: RuleTrainingConfig
) -> Iterator[Rule]:
    """Boost least-squares trees on randomly sampled rows and features, and yield the path to every node."""
    rng = np.random.default_rng(config.seed)
    residuals = labels - labels.mean()

    def grow_tree(path: Rule, row_indices: np.ndarray) -> Iterator[Rule]:
        feature_names = rng.permutation(list(features))[
            : len(features) // 2 + 1
        ].tolist()
        if len(path) < config.max_depth and len(row_indices) >= 2 * config.min_leaf:
            splits = [
                _find_best_split(
                    features[name][row_indices], residuals[row_indices], config.min_leaf
                )
                for name in feature_names
            ]
            (gain, threshold), name = max(zip(splits, feature_names))
            if gain > _TOLERANCE:
                for condition in (
                    Condition(name, False, threshold),
                    Condition(name, True, threshold),
                ):
                    yield (*path, condition)
                    yield from grow_tree(
                        (*path, condition),
                        row_indices[condition.holds(features)[row_indices]],
                    )
                return
        if path:
            residuals[_evaluate_rule(path, features)] -= (
                _LEARNING_RATE * residuals[row_indices].mean()
            )

    for _ in range(config.n_trees):
        yield from grow_tree(
            (), rng.integers(len(labels), size=min(len(labels), config.rows_per_tree))
        )


def _find_best_split(
    values: np.ndarray, residuals: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the largest reduction in squared error and its threshold, the midpoint of two adjacent values."""
    order = values.argsort()
    values, n_below = values[order], np.arange(1, len(values))
    midpoints = (values[:-1] + values[1:]) / 2
    gains = (
        (residuals[order] - residuals.mean()).cumsum()[:-1] ** 2
        * len(values)
        / (n_below * n_below[::-1])
    )
    gains *= (midpoints < values[1:]) & (np.minimum(n_below, n_below[::-1]) >= min_leaf)
    return float(gains.max()), float(midpoints[gains.argmax()])
