"""Learn a decision list of threshold rules using sequential covering with reduced-error pruning.

Each rule is grown on two thirds of the examples not covered by earlier rules, adding one condition at a time by
information gain. It is then pruned to the prefix that performs best on the held-out third.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

MIN_PRECISION = 0.8
MIN_COVERAGE = 4

# A split in a wide gap generalizes better, so it is preferred over one with similar gain.
_WIDTH_BONUS = 0.5


class Condition(NamedTuple):
    """A threshold predicate on one statistic: ``>`` if ``above`` is true, otherwise ``<=``."""

    statistic: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, np.ndarray | Column]) -> np.ndarray | Column:
        """Evaluate the condition on NumPy arrays or Spark columns."""
        return (
            features[self.statistic] > self.threshold
            if self.above
            else features[self.statistic] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold}"


class Rule(NamedTuple):
    """A conjunction of conditions, with its training coverage (number of examples) and precision."""

    conditions: tuple[Condition, ...]
    covered: int
    precision: float

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


def _evaluate_conjunction(
    conditions: Sequence[Condition], features: Mapping[str, np.ndarray | Column]
) -> np.ndarray | Column:
    return reduce(
        operator.and_, (condition.holds(features) for condition in conditions)
    )


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a ``CASE`` expression that returns the text of the first matching rule, or null if none matches."""
    if not rules:
        return lit(None).cast("string")
    first, *rest = (
        (_evaluate_conjunction(rule.conditions, features), str(rule)) for rule in rules
    )
    return reduce(lambda case, branch: case.when(*branch), rest, when(*first))


def _choose_round_threshold(low: float, high: float) -> float:
    """Return the value with the fewest significant digits in the middle half of the gap, to keep rules readable."""
    midpoint = (low + high) / 2
    margin = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (
            value
            for value in rounded
            if abs(value - midpoint) <= margin and low <= value < high
        ),
        float(low),
    )


def _find_best_condition(
    features: Mapping[str, np.ndarray], target: np.ndarray, rows: np.ndarray
) -> Condition | None:
    """Return the condition with the highest FOIL gain on ``rows``, trying every split between adjacent values."""
    best, best_gain = None, 1e-9
    n_rows = len(rows)
    n_positives = target[rows].sum()
    for name, column in features.items():
        order = rows[np.argsort(column[rows], kind="stable")]
        sorted_values = column[order]
        splits = np.flatnonzero(np.diff(sorted_values) > 0)
        positives_below = np.cumsum(target[order])[splits]
        gap_widths = np.diff(sorted_values)[splits] / (np.ptp(sorted_values) or 1)
        for above, true_positives, coverage in (
            (False, positives_below, splits + 1),
            (True, n_positives - positives_below, n_rows - splits - 1),
        ):
            gain = (
                true_positives
                * np.log(
                    np.maximum(true_positives, 1) * n_rows / (coverage * n_positives)
                )
                * (1 + _WIDTH_BONUS * gap_widths)
            )
            if gain.max(initial=0) > best_gain:
                split = splits[gain.argmax()]
                best = Condition(
                    name,
                    above,
                    _choose_round_threshold(
                        sorted_values[split], sorted_values[split + 1]
                    ),
                )
                best_gain = gain.max()
    return best


def _grow_rule(
    features: Mapping[str, np.ndarray], target: np.ndarray, rows: np.ndarray
) -> list[Condition]:
    conditions = []
    while 0 < target[rows].sum() < len(rows) and (
        condition := _find_best_condition(features, target, rows)
    ):
        conditions.append(condition)
        rows = rows[condition.holds(features)[rows]]
    return conditions


def _prune_rule(
    conditions: list[Condition],
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    rows: np.ndarray,
) -> tuple[list[Condition], float]:
    """Return the shortest prefix with the best Laplace-corrected precision on ``rows``, along with that precision."""
    prefixes = [conditions[:length] for length in range(1, len(conditions) + 1)]
    covered_labels = (
        target[rows[_evaluate_conjunction(prefix, features)[rows]]]
        for prefix in prefixes
    )
    precisions = [(labels.sum() + 1) / (len(labels) + 2) for labels in covered_labels]
    return prefixes[int(np.argmax(precisions))], max(precisions)


def _drop_redundant_conditions(conditions: list[Condition]) -> tuple[Condition, ...]:
    """Keep only the last, and therefore tightest, condition for each statistic and direction."""
    return tuple(
        {
            (condition.statistic, condition.above): condition
            for condition in conditions
        }.values()
    )


def learn_rules(
    features: Mapping[str, np.ndarray],
    target: np.ndarray,
    min_precision: float = MIN_PRECISION,
    min_coverage: int = MIN_COVERAGE,
) -> list[Rule]:
    """Learn rules that cover the examples where ``target`` is true, and return them in evaluation order.

    Learning stops at the first rule that falls below ``min_coverage`` or ``min_precision``, or whose precision on
    the pruning set is below 0.5. Ties between conditions go to the earlier statistic in ``features``. Returns no
    rules if all examples belong to one class.
    """
    rules, rows = [], np.arange(len(target))
    while target[rows].sum() >= min_coverage:
        rows_by_class = rows[np.argsort(target[rows], kind="stable")]
        is_holdout = (np.arange(len(rows)) + len(rules)) % 3 == 2
        if not (unpruned := _grow_rule(features, target, rows_by_class[~is_holdout])):
            break
        conditions, holdout_precision = _prune_rule(
            unpruned, features, target, rows_by_class[is_holdout]
        )
        is_covered = _evaluate_conjunction(conditions, features)[rows]
        rule = Rule(
            _drop_redundant_conditions(conditions),
            int(is_covered.sum()),
            float(target[rows[is_covered]].mean()),
        )
        if (
            holdout_precision < 0.5
            or rule.covered < min_coverage
            or rule.precision < min_precision
        ):
            break
        rules.append(rule)
        rows = rows[~is_covered]
    return rules
