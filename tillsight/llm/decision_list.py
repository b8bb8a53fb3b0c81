"""Learn an ordered list of threshold rules by sequential covering with reduced-error pruning (Cohen, 1995)."""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

Statistics = Mapping[str, np.ndarray] | Mapping[str, Column]

_MAX_CONDITIONS = 4
_MIN_SUPPORT = 2
# False positives are weighted higher: a later rule can fix a false negative, but not a false positive.
_FALSE_POSITIVE_COST = 5


@dataclass(frozen=True)
class Condition:
    """A threshold test on one statistic: ``>`` if ``above``, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Statistics) -> np.ndarray | Column:
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Statistics) -> np.ndarray | Column:
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], statistics: Mapping[str, Column]) -> Column:
    """Build a CASE expression that returns the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(None).cast("string"))
    return reduce(
        lambda acc, rule: acc.when(rule.holds(statistics), str(rule)), rules, case_expr
    )


def learn_rules(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray, min_precision: float = 0.8
) -> list[Rule]:
    """Learn rules that match the positive rows, fitting each on the rows not covered by earlier rules.

    Each rule is grown on two thirds of the rows and pruned on the rest. Learning stops at, and discards, the
    first rule with fewer than two true positives or with precision below ``min_precision``.
    """
    rules: list[Rule] = []
    uncovered = np.ones(len(labels), np.bool_)
    prune_mask = np.arange(len(labels)) % 3 == 2
    while conditions := _grow_rule(statistics, labels, uncovered & ~prune_mask):
        rule = _prune_rule(conditions, statistics, labels, uncovered & prune_mask)
        covered = uncovered & rule.holds(statistics)
        if labels[covered].sum() < max(_MIN_SUPPORT, min_precision * covered.sum()):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _grow_rule(
    statistics: Mapping[str, np.ndarray], labels: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until only positives are covered or no condition has positive gain."""
    conditions: list[Condition] = []
    while (
        len(conditions) < _MAX_CONDITIONS and 0 < labels[covered].sum() < covered.sum()
    ):
        candidates = [
            candidate
            for name in statistics
            for candidate in _find_candidate_conditions(
                name, statistics[name][covered], labels[covered]
            )
        ]
        gain, best = max(candidates, key=operator.itemgetter(0), default=(0, None))
        if gain <= 0:
            break
        conditions.append(best)
        covered = covered & best.holds(statistics)
    return conditions


def _find_candidate_conditions(
    name: str, values: np.ndarray, labels: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best condition in each direction with its FOIL gain, splitting midway between adjacent values."""
    distinct, ranks = np.unique(values, return_inverse=True)
    if len(distinct) < 2:
        return []
    counts_below = np.bincount(ranks).cumsum()[:-1]
    positives_below = np.bincount(ranks, labels).cumsum()[:-1]
    splits = {
        True: (len(labels) - counts_below, labels.sum() - positives_below),
        False: (counts_below, positives_below),
    }
    candidates = []
    for above, (counts, positives) in splits.items():
        gains = positives * np.log(
            _weighted_precision(np.maximum(positives, 1), counts)
            / _weighted_precision(labels.sum(), len(labels))
        )
        best_idx = gains.argmax()
        candidates.append(
            (
                gains[best_idx],
                Condition(name, above, float(distinct[best_idx : best_idx + 2].mean())),
            )
        )
    return candidates


def _weighted_precision(
    true_positives: np.ndarray, num_covered: np.ndarray
) -> np.ndarray:
    return true_positives / (
        true_positives + _FALSE_POSITIVE_COST * (num_covered - true_positives)
    )


def _prune_rule(
    conditions: list[Condition],
    statistics: Mapping[str, np.ndarray],
    labels: np.ndarray,
    prune_mask: np.ndarray,
) -> Rule:
    """Keep the prefix of ``conditions`` that scores best on the pruning set, preferring the shortest on ties."""

    def score_rule(rule: Rule) -> int:
        covered_labels = labels[prune_mask & rule.holds(statistics)]
        return covered_labels.sum() - _FALSE_POSITIVE_COST * (~covered_labels).sum()

    return max(
        (Rule(tuple(conditions[:length])) for length in range(1, len(conditions) + 1)),
        key=score_rule,
    )
