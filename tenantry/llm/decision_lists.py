"""Ordered threshold rules learned by sequential covering, based on IREP and RIPPER (Cohen, 1995)."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, lit, when

Features = Mapping[str, np.ndarray]


class Condition(NamedTuple):
    """A threshold predicate on one feature: ``>`` if ``above`` is true, otherwise ``<=``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, value: np.ndarray | Column) -> np.ndarray | Column:
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE`` expression that returns the text of the first rule matching a row's features, or null."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        is_match = reduce(
            and_, (condition.holds(col(condition.feature)) for condition in rule)
        )
        case_expr = case_expr.when(is_match, " and ".join(map(str, rule)))
    return case_expr


def learn_rules(features: Features, is_target: np.ndarray) -> list[Rule]:
    """Learn rules that identify the target class. Input rows must be in random order.

    Each rule is grown on two thirds of the uncovered rows and pruned on the remaining third.
    Learning stops at the first rule whose holdout error rate exceeds 50% or whose information gain
    is less than its description length, which avoids overfitting to mislabelled rows.
    """
    rules = []
    uncovered = np.ones(len(is_target), bool)
    holdout = np.arange(len(is_target)) % 3 == 2
    while unpruned_rule := _grow_rule(features, is_target, uncovered & ~holdout):
        rule = _prune_rule(unpruned_rule, features, is_target, uncovered & holdout)
        covered = uncovered & _coverage_mask(rule, features)
        true_positives, false_positives = _count_labels(is_target, covered & holdout)
        description_length = len(rule) * _bits_per_condition(features, uncovered)
        if (
            false_positives > true_positives
            or _foil_gain(
                is_target[covered].sum(), covered.sum(), is_target[uncovered].mean()
            )
            < description_length
        ):
            break
        rules.append(rule)
        uncovered &= ~covered
    return rules


def _coverage_mask(rule: Rule, features: Features) -> np.ndarray:
    return reduce(
        and_, (condition.holds(features[condition.feature]) for condition in rule)
    )


def _count_labels(is_target: np.ndarray, mask: np.ndarray) -> tuple[int, int]:
    return int(is_target[mask].sum()), int((~is_target[mask]).sum())


def _foil_gain(n_targets: np.ndarray, n_rows: np.ndarray, prior: float) -> np.ndarray:
    """Compute FOIL information gain: the bits saved on the target rows that a narrower rule still covers."""
    return n_targets * np.log2(np.maximum(n_targets, 1) / n_rows / prior)


def _bits_per_condition(features: Features, mask: np.ndarray) -> float:
    return np.log2(len(features) * mask.sum())


def _grow_rule(features: Features, is_target: np.ndarray, mask: np.ndarray) -> Rule:
    """Greedily add conditions until only targets are covered or no further gain exceeds its description length."""
    rule = ()
    while all(_count_labels(is_target, mask)):
        splits = [
            split
            for name, values in features.items()
            for split in _find_best_splits(name, values[mask], is_target[mask])
        ]
        gain, _, condition = max(splits, default=(0, 0, None))
        if gain <= (_bits_per_condition(features, mask) if rule else 0):
            break
        rule += (condition,)
        mask = mask & condition.holds(features[condition.feature])
    return rule


def _find_best_splits(
    feature: str, values: np.ndarray, is_target: np.ndarray
) -> list[tuple[float, float, Condition]]:
    """Return the best split in each direction as (gain, relative gap width around the threshold, condition)."""
    distinct, group_ids, counts = np.unique(
        values, return_inverse=True, return_counts=True
    )
    if len(distinct) < 2:
        return []
    rows_below = np.cumsum(counts)[:-1]
    targets_below = np.cumsum(np.bincount(group_ids, is_target))[:-1]
    counts_by_direction = {
        False: (targets_below, rows_below),
        True: (is_target.sum() - targets_below, len(values) - rows_below),
    }
    gaps = np.diff(distinct) / values.std()
    prior = is_target.mean()
    splits = []
    for above, (n_targets, n_rows) in counts_by_direction.items():
        gains = _foil_gain(n_targets, n_rows, prior)
        # Favour wide gaps so that a single mislabelled row near the boundary does not shift the threshold.
        best_index = np.argmax(gains * (1 + 0.05 * np.minimum(gaps, 1)))
        splits.append(
            (
                gains[best_index],
                gaps[best_index],
                Condition(
                    feature, above, float(distinct[best_index : best_index + 2].mean())
                ),
            )
        )
    return splits


def _prune_rule(
    rule: Rule, features: Features, is_target: np.ndarray, mask: np.ndarray
) -> Rule:
    """Return the shortest rule prefix with the best smoothed precision on the rows selected by ``mask``."""

    def smoothed_precision(prefix: Rule) -> float:
        true_positives, false_positives = _count_labels(
            is_target, mask & _coverage_mask(prefix, features)
        )
        return (true_positives + 1) / (true_positives + false_positives + 2)

    return max(
        (rule[: length + 1] for length in range(len(rule))), key=smoothed_precision
    )
