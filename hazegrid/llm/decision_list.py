"""Learn an ordered list of threshold rules by sequential covering.

The method follows Cohen, "Fast Effective Rule Induction" (1995). A rule is grown on two thirds of the examples,
one condition at a time, and pruned on the remaining third. The examples that it covers are removed, and the next
rule is learned from the rest.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

Features = Mapping[str, np.ndarray]

# A rule may be rejected because of an unlucky grow/prune split, so stop only after this many consecutive failures.
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on a single feature."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate the predicate on NumPy arrays or Spark columns."""
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions, with class counts of the examples for which it was the first matching rule."""

    conditions: tuple[Condition, ...]
    positives: int = 0
    negatives: int = 0

    def holds(self, features: Features | Mapping[str, Column]) -> np.ndarray | Column:
        """Evaluate whether all conditions hold, on NumPy arrays or Spark columns."""
        return reduce(
            and_, (condition.holds(features) for condition in self.conditions)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a CASE WHEN expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(features), str(rule))
    return case_expr


def learn_rules(
    features: Features,
    is_positive: np.ndarray,
    min_precision: float = 0.7,
    min_support: float = 0.001,
    seed: int = 0,
) -> list[Rule]:
    """Learn rules that cover the positive examples. Examples that match no rule are classified as negative.

    A rule is accepted if its Laplace-smoothed precision is at least ``min_precision`` and its true positives make up
    at least ``min_support`` of all examples. No rules are returned unless both classes are present.
    """
    rng = np.random.default_rng(seed)
    rules = []
    uncovered = np.ones(len(is_positive), bool)
    failures = 0
    while failures < _MAX_ATTEMPTS and (is_positive & uncovered).any():
        grow_mask = rng.random(len(is_positive)) < 2 / 3
        conditions = _grow_rule(features, is_positive, uncovered & grow_mask)
        rule = Rule(
            _drop_redundant_conditions(
                _prune_rule(
                    conditions,
                    features,
                    is_positive,
                    uncovered & ~grow_mask,
                    min_precision,
                )
            )
        )
        covered = uncovered & (rule.holds(features) if rule.conditions else False)
        true_pos = int((covered & is_positive).sum())
        false_pos = int((covered & ~is_positive).sum())
        if (
            true_pos >= max(1, min_support * len(is_positive))
            and _smoothed_precision(true_pos, false_pos) >= min_precision
        ):
            rules.append(Rule(rule.conditions, true_pos, false_pos))
            uncovered, failures = uncovered & ~covered, 0
        else:
            failures += 1
    return rules


def _smoothed_precision(true_pos: int, false_pos: int) -> float:
    return (true_pos + 1) / (true_pos + false_pos + 2)


def _grow_rule(
    features: Features, is_positive: np.ndarray, covered: np.ndarray
) -> list[Condition]:
    """Greedily add the highest-gain condition until no negatives are covered or no condition has positive gain."""
    conditions = []
    while (covered & is_positive).any() and (covered & ~is_positive).any():
        candidates = [
            _best_condition(name, above, values[covered], is_positive[covered])
            for name, values in features.items()
            for above in (True, False)
        ]
        (gain, _), best = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        conditions.append(best)
        covered = covered & best.holds(features)
    return conditions


def _best_condition(
    feature: str, above: bool, values: np.ndarray, is_positive: np.ndarray
) -> tuple[tuple[float, float], Condition]:
    """Find the feature's split with the highest FOIL gain. Return a (gain, relative margin) score and the condition."""
    order = np.argsort(-values if above else values, kind="stable")
    values = values[order]
    true_pos = is_positive[order].cumsum()[:-1]
    precision = np.maximum(true_pos, 1) / np.arange(1, len(values))
    gains = np.where(
        values[:-1] != values[1:],
        true_pos * np.log2(precision / is_positive.mean()),
        0.0,
    )
    split_index = gains.argmax()
    low, high = sorted(values[split_index : split_index + 2].tolist())
    margin = (high - low) / (abs(high) + abs(low) or 1)
    return (gains[split_index], margin), Condition(
        feature, above, _round_number_between(low, high)
    )


def _round_number_between(low: float, high: float) -> float:
    """Round the midpoint to the fewest significant digits that keep it in the middle half of the interval."""
    rounded = (float(f"{(low + high) / 2:.{digits}g}") for digits in range(1, 16))
    quarter = (high - low) / 4
    return next(
        (value for value in rounded if low + quarter <= value < high - quarter), low
    )


def _prune_rule(
    conditions: list[Condition],
    features: Features,
    is_positive: np.ndarray,
    covered: np.ndarray,
    min_precision: float,
) -> list[Condition]:
    """Return the prefix of ``conditions`` that scores best on the held-out pruning set, the shortest if tied.

    A group of covered examples raises the score if its fraction of positives exceeds ``min_precision``.
    """
    if not conditions or not (covered & conditions[0].holds(features)).any():
        return conditions
    scores = []
    for condition in conditions:
        covered = covered & condition.holds(features)
        scores.append((covered & is_positive).sum() - min_precision * covered.sum())
    return conditions[: int(np.argmax(scores)) + 1]


def _drop_redundant_conditions(conditions: list[Condition]) -> tuple[Condition, ...]:
    """Drop conditions implied by a later condition with the same feature and comparison direction."""
    return tuple(
        {
            (condition.feature, condition.above): condition for condition in conditions
        }.values()
    )
