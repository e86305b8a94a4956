"""Decision lists learned by sequential covering, and their Spark expressions.

Rules are grown by FOIL gain on two thirds of the examples and pruned on the rest, as in
incremental reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995).
"""

import math
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

type Statistics = Mapping[str, np.ndarray]

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


class Condition(NamedTuple):
    """A predicate that compares one feature with a threshold."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, features: Statistics | Column):
        """Evaluate the condition on feature arrays, or build its expression for a struct column."""
        return _COMPARISONS[self.comparison](features[self.statistic], self.threshold)


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: Sequence[Condition]

    def holds(self, features: Statistics | Column):
        """Evaluate the rule on feature arrays, or build its expression for a struct column."""
        return reduce(
            operator.and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(
            " ".join(map(str, condition)) for condition in self.conditions
        )


def first_match(rules: Sequence[Rule], features: Column) -> Column:
    """Build a ``CASE`` expression that returns the first matching rule as a string, or null."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Statistics,
    labels: np.ndarray,
    min_support: int = 2,
    min_precision: float = 0.8,
) -> list[Rule]:
    """Learn rules for the positive class, fitting each on the examples not yet covered.

    A rule must cover at least ``min_support`` positives and reach ``min_precision``. If its
    precision is too low, its positives are discarded as noise so that they do not mask a smaller,
    more precise pattern.
    """
    rules = []
    uncovered = np.ones(len(labels), bool)
    while (uncovered & labels).sum() >= min_support:
        prune_mask = _select_every_third(uncovered & labels) | _select_every_third(
            uncovered & ~labels
        )
        conditions = _grow_rule(features, labels, uncovered & ~prune_mask)
        if not conditions:
            break
        rule = _prune_rule(conditions, features, labels, prune_mask)
        covered = rule.holds(features) & uncovered
        if labels[covered].sum() < min_support:
            break
        if labels[covered].mean() >= min_precision:
            rules.append(rule)
            uncovered &= ~covered
        else:
            uncovered &= ~(covered & labels)
    return rules


def _select_every_third(mask: np.ndarray) -> np.ndarray:
    return mask & (mask.cumsum() % 3 == 0)


def _grow_rule(
    features: Statistics, labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    conditions = []
    while not labels[covered].all():
        splits = [
            _best_split(name, comparison, values[covered], labels[covered])
            for name, values in features.items()
            for comparison in _COMPARISONS
            if np.ptp(values[covered]) > 0
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= 0:
            break
        conditions.append(condition)
        covered = covered & condition.holds(features)
    return conditions


def _best_split(
    name: str, comparison: str, values: np.ndarray, labels: np.ndarray
) -> tuple[float, float, Condition]:
    """Return the FOIL gain, normalized margin and condition of the best split on a feature."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    n_positive, n_covered = (
        np.bincount(inverse, weights).cumsum()[:-1] for weights in (labels, None)
    )
    if comparison == ">":
        n_positive = labels.sum() - n_positive
        n_covered = len(labels) - n_covered
    gains = n_positive * np.log2(np.maximum(n_positive, 1) / n_covered / labels.mean())
    best_idx = gains.argmax()
    lower, upper = unique_values[best_idx : best_idx + 2].tolist()
    # Split at the midpoint, rounded to a precision that matches the width of the gap.
    threshold = round((lower + upper) / 2, 1 - math.floor(math.log10(upper - lower)))
    condition = Condition(
        name, comparison, threshold if lower <= threshold < upper else lower
    )
    return gains[best_idx], (upper - lower) / values.std(), condition


def _prune_rule(
    conditions: list[Condition],
    features: Statistics,
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Prune a rule to its shortest prefix with the best score on the held-out examples."""

    def score(rule: Rule) -> int:
        covered_labels = labels[rule.holds(features) & prune_mask]
        return 2 * covered_labels.sum() - len(covered_labels)

    return max(
        (Rule(tuple(conditions[:n])) for n in range(1, len(conditions) + 1)), key=score
    )
