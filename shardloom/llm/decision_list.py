"""Ordered threshold rules, learned by sequential covering (Fürnkranz and Widmer, 1994).

Each rule is grown one condition at a time on two thirds of the examples, and pruned on the other
third. The examples it covers are then removed, and the next rule is learned from the rest.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Threshold(NamedTuple):
    """A condition of the form ``feature > value`` or ``feature <= value``."""

    feature: str
    above: bool
    value: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.value!r}"

    def holds(self, features: np.ndarray | Column) -> np.ndarray | Column:
        """Evaluate the condition on a NumPy structured array or a Spark struct column."""
        feature_values = features[self.feature]
        return (
            feature_values > self.value if self.above else feature_values <= self.value
        )


Rule = tuple[Threshold, ...]


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    @classmethod
    def learn(
        cls,
        examples: np.ndarray,
        is_positive: np.ndarray,
        min_precision: float = 0.75,
        min_support: int = 3,
    ) -> DecisionList:
        """Learn rules for the positive class from a shuffled structured array of numeric features.

        Learning stops at the first rule that covers fewer than ``min_support`` positive examples,
        or whose precision on the held-out examples is below ``min_precision``.
        """
        rules = []
        while is_positive.any():
            held_out = (
                np.where(is_positive, is_positive.cumsum(), (~is_positive).cumsum()) % 3
                == 0
            )
            unpruned_rule = _grow_rule(examples[~held_out], is_positive[~held_out])
            if not unpruned_rule:
                break
            rule = _prune_rule(unpruned_rule, examples[held_out], is_positive[held_out])
            covered = _coverage_mask(rule, examples)
            held_out_labels = is_positive[covered & held_out]
            if not len(held_out_labels) or held_out_labels.mean() < min_precision:
                break
            if is_positive[covered].sum() < min_support:
                break
            rules.append(rule)
            examples = examples[~covered]
            is_positive = is_positive[~covered]
        return cls(tuple(rules))

    def first_match(self, features: Column) -> Column:
        """Build a CASE expression returning the text of the first rule a feature struct matches."""
        case_expr = when(lit(False), lit(""))
        for rule in self.rules:
            predicate = lit(True)
            for condition in rule:
                predicate &= condition.holds(features)
            case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
        return case_expr


def _coverage_mask(rule: Sequence[Threshold], examples: np.ndarray) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(examples) for condition in rule])


def _grow_rule(examples: np.ndarray, is_positive: np.ndarray) -> Rule:
    """Greedily add the highest-gain condition until only positives are covered or no gain remains."""
    rule = []
    while is_positive.any() and not is_positive.all():
        gain, _, condition = max(
            _find_best_split(examples, is_positive, feature, above)
            for feature in examples.dtype.names
            for above in (True, False)
        )
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(examples)
        examples, is_positive = examples[covered], is_positive[covered]
    return tuple(rule)


def _find_best_split(
    examples: np.ndarray, is_positive: np.ndarray, feature: str, above: bool
) -> tuple[float, float, Threshold]:
    """Return the information gain, margin and condition of the best split on a feature."""
    order = np.argsort(examples[feature])[:: -1 if above else 1]
    values = examples[feature][order]
    n_positives = is_positive[order].cumsum()
    splits = np.flatnonzero((values[:-1] != values[1:]) & (n_positives[:-1] > 0))
    if not len(splits):
        return 0.0, 0.0, Threshold(feature, above, 0.0)
    gains = n_positives[splits] * np.log2(
        n_positives[splits] / (splits + 1) / is_positive.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(values[best_split : best_split + 2].tolist())
    return (
        gains.max(),
        (high - low) / values.std(),
        Threshold(feature, above, _rounded_midpoint(low, high)),
    )


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value near the midpoint with few decimal places, to keep rules readable."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (round(midpoint, digits) for digits in range(16))
    candidates = (
        value
        for value in rounded
        if abs(value - midpoint) < tolerance and low <= value < high
    )
    return next(candidates, low)


def _prune_rule(rule: Rule, examples: np.ndarray, is_positive: np.ndarray) -> Rule:
    """Return the shortest prefix of the rule that minimizes errors on the examples."""

    def score_prefix(prefix: Rule) -> int:
        covered_labels = is_positive[_coverage_mask(prefix, examples)]
        return 2 * int(covered_labels.sum()) - len(covered_labels)

    return max((rule[:length] for length in range(1, len(rule) + 1)), key=score_prefix)
