"""A sparse rule ensemble classifier, based on RuleFit (Friedman and Popescu).

Candidate rules come from shallow gradient-boosted trees: the path to each node is a conjunction of
threshold conditions. L1-regularised (lasso) logistic regression then selects a small subset. The
model is fitted on a bounded sample and compiled into a single Spark expression.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import exp, lit, when

from tablecraft.functions.columns import all_of, column

Examples = Mapping[str, np.ndarray]

_MAX_THRESHOLDS = 63
_LEARNING_RATE = 0.1
_MIN_LEAF_ROWS = 5
_MAX_LASSO_STEPS = 50
_MAX_SWEEPS = 20
_TOLERANCE = 1e-4


@dataclass(frozen=True, order=True)
class Condition:
    """A threshold test (``>`` or ``<=``) on a single feature."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, value):
        """Evaluate the condition on feature values, given as a NumPy array or a Spark column."""
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are ``intercept`` plus the ``weights`` of matching rules."""

    intercept: float
    weights: Mapping[Rule, float]

    @classmethod
    def fit(
        cls,
        features: Examples,
        labels: np.ndarray,
        num_trees: int = 40,
        depth: int = 3,
        sparsity: float = 0.15,
        seed: int = 0,
    ) -> RuleEnsemble:
        """Fit the model on non-null features and binary (0 or 1) labels.

        The L1 penalty is ``sparsity / sqrt(n)`` for ``n`` examples, so it shrinks with the sampling
        noise. With fewer than two classes, the model has no rules and its intercept is the log odds
        of the smoothed base rate.
        """
        intercept = math.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        if len(np.unique(labels)) < 2:
            return cls(intercept, {})
        rules_by_coverage: dict[bytes, Rule] = {}
        for rule in sorted(
            _generate_candidate_rules(
                features, labels, intercept, num_trees, depth, seed
            ),
            key=len,
        ):
            covered = _evaluate_rule(rule, features)
            rules_by_coverage.setdefault(
                np.packbits(covered ^ covered[0]).tobytes(), rule
            )
        rules = list(rules_by_coverage.values())
        coverage = (_evaluate_rule(rule, features) for rule in rules)
        design_matrix = np.column_stack([np.ones(len(labels), bool), *coverage])
        intercept, *weights = _fit_logistic_lasso(
            design_matrix, labels, intercept, sparsity / math.sqrt(len(labels))
        )
        return cls(
            intercept, {rule: weight for rule, weight in zip(rules, weights) if weight}
        )

    def probability(self) -> Column:
        """Return the probability of label 1, computed from columns named after the features."""
        log_odds = lit(self.intercept)
        for rule, weight in self.weights.items():
            matches = all_of(
                condition.holds(column(condition.statistic)) for condition in rule
            )
            log_odds += when(matches, weight).otherwise(0.0)
        return 1 / (1 + exp(-log_odds))

    def __str__(self) -> str:
        ranked_rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        rule_lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}"
            for rule, weight in ranked_rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *rule_lines])


def _evaluate_rule(rule: Rule, features: Examples) -> np.ndarray:
    return np.logical_and.reduce(
        [condition.holds(features[condition.statistic]) for condition in rule]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _generate_candidate_rules(
    features: Examples,
    labels: np.ndarray,
    intercept: float,
    num_trees: int,
    depth: int,
    seed: int,
) -> Iterator[Rule]:
    """Fit boosted trees, each on a random half of the rows and features, and yield every node's path."""
    thresholds = {
        name: _candidate_thresholds(values) for name, values in features.items()
    }
    bins = {
        name: np.searchsorted(thresholds[name], values)
        for name, values in features.items()
    }
    rng = np.random.default_rng(seed)
    log_odds = np.full(len(labels), intercept)
    for _ in range(num_trees):
        probabilities = _sigmoid(log_odds)
        residuals, sample_mask = labels - probabilities, rng.random(len(labels)) < 0.5
        feature_names = rng.permutation(list(features))[
            : math.ceil(len(features) / 2)
        ].tolist()
        nodes: list[tuple[Rule, np.ndarray]] = [((), np.arange(len(labels)))]
        for level in range(depth + 1):
            parents, nodes = nodes, []
            for path, node_rows in parents:
                sampled_rows = node_rows[sample_mask[node_rows]]
                splits = (
                    (
                        *_find_best_split(
                            bins[name][sampled_rows], residuals[sampled_rows]
                        ),
                        name,
                    )
                    for name in feature_names
                )
                gain, split_bin, name = max(splits) if level < depth else (0, 0, "")
                if gain <= 0:
                    hessian = (
                        probabilities[sampled_rows] * (1 - probabilities[sampled_rows])
                    ).sum()
                    log_odds[node_rows] += (
                        _LEARNING_RATE * residuals[sampled_rows].sum() / (hessian + 1)
                    )
                    continue
                for above in (False, True):
                    condition = Condition(
                        name, above, float(thresholds[name][split_bin])
                    )
                    inherited_conditions = (
                        c for c in path if (c.statistic, c.above) != (name, above)
                    )
                    rule = tuple(sorted([*inherited_conditions, condition]))
                    nodes.append(
                        (rule, node_rows[condition.holds(features[name][node_rows])])
                    )
                    yield rule


def _candidate_thresholds(values: np.ndarray) -> np.ndarray:
    """Return midpoints between adjacent distinct values, at the quantiles and the widest gaps."""
    distinct_values = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct_values, np.quantile(values, np.linspace(0, 1, _MAX_THRESHOLDS))
    )
    lower_indices = np.union1d(
        quantile_indices, np.argsort(np.diff(distinct_values))[-_MAX_THRESHOLDS // 8 :]
    )
    lower_indices = lower_indices[lower_indices < len(distinct_values) - 1]
    return (distinct_values[lower_indices] + distinct_values[lower_indices + 1]) / 2


def _find_best_split(bins: np.ndarray, residuals: np.ndarray) -> tuple[float, int]:
    """Return the best split's reduction in squared error and the last bin on its left side."""
    cum_counts = np.cumsum(np.bincount(bins))
    cum_sums = np.cumsum(np.bincount(bins, residuals))
    valid_bins = np.flatnonzero(
        (cum_counts >= _MIN_LEAF_ROWS) & (len(bins) - cum_counts >= _MIN_LEAF_ROWS)
    )
    if not len(valid_bins):
        return 0.0, 0
    left_sums = cum_sums[valid_bins]
    total = cum_sums[-1]
    gains = left_sums**2 / cum_counts[valid_bins] + (total - left_sums) ** 2 / (
        len(bins) - cum_counts[valid_bins]
    )
    best_bins = valid_bins[gains == gains.max()]
    return gains.max() - total**2 / len(bins), best_bins[len(best_bins) // 2]


def _fit_logistic_lasso(
    design_matrix: np.ndarray, labels: np.ndarray, intercept: float, penalty: float
) -> list[float]:
    """Fit L1-regularised logistic regression by proximal Newton steps.

    The first weight is the intercept and is not penalised.
    """
    # Collapse examples that match the same rules into a single weighted row.
    packed, inverse = np.unique(
        np.packbits(design_matrix, axis=1), axis=0, return_inverse=True
    )
    patterns = np.unpackbits(packed, axis=1, count=design_matrix.shape[1]).astype(
        np.float32
    )
    pattern_freq, positive_freq = (
        np.bincount(inverse, bin_weights) / len(labels)
        for bin_weights in (None, labels)
    )
    penalties = np.append(0, np.full(design_matrix.shape[1] - 1, penalty))

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = patterns @ weights.astype(np.float32)
        return (
            pattern_freq @ np.logaddexp(0, log_odds)
            - positive_freq @ log_odds
            + penalties @ abs(weights)
        )

    weights = np.append(intercept, np.zeros(design_matrix.shape[1] - 1))
    for _ in range(_MAX_LASSO_STEPS):
        probabilities = _sigmoid(patterns @ weights.astype(np.float32))
        gradient = (pattern_freq * probabilities - positive_freq).astype(
            np.float32
        ) @ patterns
        active_set = np.flatnonzero((weights != 0) | (abs(gradient) >= penalties))
        scaled = (
            patterns[:, active_set]
            * np.sqrt(pattern_freq * probabilities * (1 - probabilities), dtype="f4")[
                :, None
            ]
        )
        step = np.zeros_like(weights)
        step[active_set] = _newton_step(
            scaled.T @ scaled,
            gradient[active_set],
            weights[active_set],
            penalties[active_set],
        )
        previous_loss = compute_loss(weights)
        while (new_loss := compute_loss(weights + step)) > previous_loss and abs(
            step
        ).max() > _TOLERANCE:
            step /= 2
        weights += step
        if previous_loss - new_loss < _TOLERANCE**2:
            break
    return weights.tolist()


def _newton_step(
    hessian: np.ndarray,
    gradient: np.ndarray,
    weights: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    """Minimise an L1-penalised quadratic by coordinate descent, which can set weights to exactly zero."""
    new_weights = weights.copy()
    gradient = gradient.astype(float)
    for _ in range(_MAX_SWEEPS):
        for index, curvature in enumerate(np.diagonal(hessian) + _TOLERANCE**2):
            linear_term = new_weights[index] * curvature - gradient[index]
            weight = (
                math.copysign(max(abs(linear_term) - penalties[index], 0), linear_term)
                / curvature
            )
            gradient += (weight - new_weights[index]) * hessian[index]
            new_weights[index] = weight
    return new_weights - weights
