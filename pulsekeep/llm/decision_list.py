"""Decision lists learned by sequential covering with reduced-error pruning (Cohen, ICML 1995)."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

_PRUNING_FOLDS = 3

FeatureTable = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold test on one feature: `>` if `above` is true, otherwise `<=`."""

    statistic: str
    above: bool
    threshold: float

    def test(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A rule that predicts `verdict` for rows matching all of its conditions."""

    conditions: tuple[Condition, ...]
    verdict: bool

    def applies(self) -> Column:
        return reduce(
            and_,
            (
                condition.test(F.col(condition.statistic))
                for condition in self.conditions
            ),
        )

    def __str__(self) -> str:
        return " and ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """An ordered rule list that predicts with the first matching rule, or `default` if none match."""

    rules: tuple[Rule, ...]
    default: bool

    def verdict(self) -> Column:
        return self._first_of(
            [rule.verdict for rule in self.rules], F.lit(self.default)
        )

    def reason(self) -> Column:
        """Return the first matching rule as a string column, or null if no rule matches."""
        return self._first_of(
            [str(rule) for rule in self.rules], F.lit(None).cast("string")
        )

    def _first_of(self, outcomes: Sequence[bool | str], default: Column) -> Column:
        case_expr = F.when(F.lit(False), default)
        for rule, outcome in zip(self.rules, outcomes):
            case_expr = case_expr.when(rule.applies(), outcome)
        return case_expr.otherwise(default)


def learn_decision_list(
    features: FeatureTable,
    labels: np.ndarray,
    max_rules: int = 16,
    max_conditions: int = 4,
) -> DecisionList:
    """Learn rules for the minority class, using the majority class (true on a tie) as the default.

    Each rule is grown on two thirds of the uncovered rows and pruned on the rest, so the rows
    should be in random order. Learning stops when no fold yields a rule with more true positives
    than false positives on its pruning set.
    """
    default = bool(2 * labels.sum() >= len(labels))
    is_positive = labels != default
    rules: list[Rule] = []
    while len(rules) < max_rules and (
        conditions := _learn_next_rule(features, is_positive, max_conditions)
    ):
        rules.append(Rule(conditions, not default))
        uncovered = ~reduce(
            and_,
            (condition.test(features[condition.statistic]) for condition in conditions),
        )
        features, is_positive = (
            _select_rows(features, uncovered),
            is_positive[uncovered],
        )
    return DecisionList(tuple(rules), default)


def _select_rows(features: FeatureTable, mask: np.ndarray) -> FeatureTable:
    return {name: values[mask] for name, values in features.items()}


def _learn_next_rule(
    features: FeatureTable, is_positive: np.ndarray, max_conditions: int
) -> tuple[Condition, ...]:
    folds = (
        np.where(is_positive, np.cumsum(is_positive), np.cumsum(~is_positive))
        % _PRUNING_FOLDS
    )
    for fold in range(_PRUNING_FOLDS):
        is_holdout = folds == fold
        grown = _grow_rule(
            _select_rows(features, ~is_holdout),
            is_positive[~is_holdout],
            max_conditions,
        )
        if pruned := _prune_rule(
            grown, _select_rows(features, is_holdout), is_positive[is_holdout]
        ):
            return pruned
    return ()


def _grow_rule(
    features: FeatureTable, is_positive: np.ndarray, max_conditions: int
) -> list[Condition]:
    """Greedily add the condition with the highest information gain until only positives remain."""
    conditions: list[Condition] = []
    while (
        len(conditions) < max_conditions and is_positive.any() and not is_positive.all()
    ):
        candidates = [
            split
            for name in features
            for split in _find_best_splits(name, features[name], is_positive)
        ]
        gain, condition = max(
            candidates, key=lambda candidate: candidate[0], default=(0, None)
        )
        if gain <= 0:
            break
        conditions.append(condition)
        covered = condition.test(features[condition.statistic])
        features, is_positive = _select_rows(features, covered), is_positive[covered]
    return conditions


def _find_best_splits(
    name: str, values: np.ndarray, is_positive: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best `<=` split and the best `>` split on one feature, each with its FOIL gain."""
    unique_values, inverse = np.unique(values, return_inverse=True)
    if len(unique_values) < 2:
        return []
    rows_below = np.cumsum(np.bincount(inverse))[:-1]
    positives_below = np.cumsum(np.bincount(inverse, is_positive))[:-1]
    counts_by_direction = {
        False: (positives_below, rows_below),
        True: (is_positive.sum() - positives_below, len(is_positive) - rows_below),
    }
    splits = []
    for above, (num_positives, num_rows) in counts_by_direction.items():
        gains = num_positives * np.log2(
            np.maximum(num_positives, 1) / num_rows / is_positive.mean()
        )
        best_idx = int(gains.argmax())
        splits.append(
            (
                gains[best_idx],
                Condition(
                    name, above, float(unique_values[best_idx : best_idx + 2].mean())
                ),
            )
        )
    return splits


def _prune_rule(
    conditions: list[Condition], features: FeatureTable, is_positive: np.ndarray
) -> tuple[Condition, ...]:
    """Return the shortest prefix of `conditions` that maximizes true minus false positives.

    The result is empty if no prefix scores above zero.
    """
    covered = np.ones(len(is_positive), bool)
    prefix_scores = [0]
    for condition in conditions:
        covered &= condition.test(features[condition.statistic])
        prefix_scores.append(2 * is_positive[covered].sum() - covered.sum())
    return tuple(conditions[: int(np.argmax(prefix_scores))])
