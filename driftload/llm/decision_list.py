"""Decision lists, learned by sequential covering and applied as one ``CASE`` expression.

Each rule is grown on two thirds of the examples by information gain, then pruned to the prefix
that scores best on the held-out third. The examples that it covers are removed, and the next rule
is learned from the remainder (Cohen, "Fast effective rule induction", 1995).
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from driftload.llm.thresholds import find_candidate_splits

# A rule may fail on the holdout set because of an unlucky split, so allow a few retries.
_MAX_FAILED_SPLITS = 3


@dataclass(frozen=True)
class Condition:
    """The predicate ``statistic > threshold`` if ``above``, else ``statistic <= threshold``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, statistics: Mapping):
        """Evaluate the condition, returning a Column for Columns and an array for arrays."""
        value = statistics[self.statistic]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...]

    def holds(self, statistics: Mapping):
        """Evaluate the rule, returning a Column for Columns and an array for arrays."""
        return reduce(
            operator.and_,
            (condition.holds(statistics) for condition in self.conditions),
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules for the positive class. Rows that match no rule are negative."""

    rules: tuple[Rule, ...] = ()

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Return the text of the first matching rule, or null if none matches."""
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            case_expr = case_expr.when(rule.holds(statistics), str(rule))
        return case_expr

    def __str__(self) -> str:
        return "\n".join(
            f"{number}. {rule}" for number, rule in enumerate(self.rules, 1)
        )


@dataclass(frozen=True)
class _Examples:
    statistics: dict[str, np.ndarray]
    positive: np.ndarray

    def where(self, mask: np.ndarray) -> "_Examples":
        statistics = {name: values[mask] for name, values in self.statistics.items()}
        return _Examples(statistics, self.positive[mask])

    def hits_and_misses(self, rule: Rule) -> tuple[int, int]:
        covered_labels = self.positive[rule.holds(self.statistics)]
        return int(covered_labels.sum()), int((~covered_labels).sum())


def learn_decision_list(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    min_precision: float = 0.8,
    min_support: int = 3,
    seed: int = 0,
) -> DecisionList:
    """Learn rules for the positive class. ``features`` has one column per feature name.

    A rule is accepted if it covers at least ``min_support`` positive examples and reaches
    ``min_precision`` on both the holdout set and all remaining examples.
    """
    rng = np.random.default_rng(seed)
    remaining = _Examples(dict(zip(feature_names, features.T)), labels)
    rules, failures = [], 0
    while remaining.positive.sum() >= min_support and failures < _MAX_FAILED_SPLITS:
        is_holdout = _stratified_holdout(remaining.positive, rng)
        holdout = remaining.where(is_holdout)
        rule = _prune_rule(
            _grow_rule(remaining.where(~is_holdout)), holdout, min_precision
        )
        if (
            rule
            and _meets_precision_and_support(rule, holdout, min_precision, 1)
            and _meets_precision_and_support(
                rule, remaining, min_precision, min_support
            )
        ):
            rules.append(rule)
            remaining = remaining.where(~rule.holds(remaining.statistics))
        else:
            failures += 1
    return DecisionList(tuple(rules))


def _stratified_holdout(labels: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    is_holdout = np.zeros(len(labels), bool)
    for class_mask in (labels, ~labels):
        is_holdout[rng.permutation(np.flatnonzero(class_mask))[1::3]] = True
    return is_holdout


def _grow_rule(examples: _Examples) -> list[Condition]:
    conditions = []
    while condition := _find_best_condition(examples):
        conditions.append(condition)
        examples = examples.where(condition.holds(examples.statistics))
    return conditions


def _find_best_condition(examples: _Examples) -> Condition | None:
    """Return the condition with the highest information gain, or None if none improves purity."""
    n_rows = len(examples.positive)
    n_positives = examples.positive.sum()
    if n_positives in (0, n_rows):
        return None
    best, best_gain = None, 1e-9
    for name, values in examples.statistics.items():
        splits = find_candidate_splits(values, examples.positive)
        for above, n_covered, true_positives in (
            (True, n_rows - splits.rows_below, n_positives - splits.positives_below),
            (False, splits.rows_below, splits.positives_below),
        ):
            gains = true_positives * np.log2(
                np.maximum(true_positives, 1) / n_covered * n_rows / n_positives
            )
            if gains.max(initial=0) > best_gain:
                best = Condition(name, above, float(splits.thresholds[gains.argmax()]))
                best_gain = gains.max()
    return best


def _prune_rule(
    conditions: list[Condition], examples: _Examples, min_precision: float
) -> Rule | None:
    """Return the best prefix, dropping trailing conditions if excluded rows meet the precision."""

    def score_rule(rule: Rule) -> float:
        true_positives, false_positives = examples.hits_and_misses(rule)
        return true_positives - min_precision * (true_positives + false_positives)

    prefixes = (Rule(tuple(conditions[: last + 1])) for last in range(len(conditions)))
    return max(prefixes, key=score_rule, default=None)


def _meets_precision_and_support(
    rule: Rule, examples: _Examples, min_precision: float, min_support: int
) -> bool:
    true_positives, false_positives = examples.hits_and_misses(rule)
    return true_positives >= min_support and true_positives >= min_precision * (
        true_positives + false_positives
    )
