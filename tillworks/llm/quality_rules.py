"""Quality filtering with an interpretable decision list learned from labelled text statistics.

Rules are learned by sequential covering. As in RIPPER (Cohen, 1995), each rule is grown one
threshold at a time on two thirds of the examples and pruned on the rest, then the examples it
covers are removed. Training uses a bounded sample of numeric features. Feature extraction and rule
evaluation over the full corpus use only native Spark expressions.
"""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.labels import sample_labels
from tillworks.llm.text_statistics import RATIOS, compute_text_statistics
from tillworks.scratch import intermediates, materialize

FEATURES = ["n_words", *RATIOS]
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_THRESHOLD_DIGITS = 4

Examples = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Threshold:
    feature: str
    is_lower_bound: bool
    value: float

    def holds(self, values: np.ndarray | Column) -> np.ndarray | Column:
        return values > self.value if self.is_lower_bound else values <= self.value

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_lower_bound else '<='} {self.value:g}"


@dataclass(frozen=True)
class Rule:
    """A conjunction of thresholds. A document that satisfies all of them is rejected."""

    thresholds: tuple[Threshold, ...]

    def covers(self, examples: Examples) -> np.ndarray:
        return reduce(
            operator.and_, (t.holds(examples[t.feature]) for t in self.thresholds)
        )

    def condition(self) -> Column:
        return reduce(
            operator.and_, (t.holds(F.col(t.feature)) for t in self.thresholds)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.thresholds))


def judge_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 50_000
) -> DataFrame:
    """Apply the base quality checks and the learned rules to every document.

    Returns the ``compute_text_statistics`` columns plus ``base_failed``, ``rejected_by`` and
    ``kept``. A document fails the base checks if it has fewer than 50 words (including null or
    empty text) or over half of its words are in repeated windows. Rules are learned from the
    documents that pass, using at most ``max_examples`` rows of ``labels`` (``doc_id`` and
    ``quality``: 0 for bad, 1 for good). ``rejected_by`` describes the first matching rule. No rules
    are learned if there are no bad examples. Rows with null or duplicate ids are evaluated like any
    other.
    """
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    stats_df = materialize(compute_text_statistics(docs)).withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive
    )
    with intermediates(docs.sparkSession) as save:
        training_rows = (
            stats_df.filter(~F.col("base_failed"))
            .join(sample_labels(labels, "quality", max_examples, save), "doc_id")
            .orderBy(F.xxhash64("doc_id"), *FEATURES)
            .limit(max_examples)
            .select(*FEATURES, "label")
            .collect()
        )
    *feature_columns, is_good = (
        np.array(training_rows, float).reshape(-1, len(FEATURES) + 1).T
    )
    rules = learn_rules(dict(zip(FEATURES, feature_columns)), is_good == 0)
    result_df = stats_df.withColumn("rejected_by", rules_to_case_when(rules))
    return result_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("rejected_by").isNull()
    )


def rules_to_case_when(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE WHEN`` expression returning the text of the first matching rule, or null."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.condition(), str(rule))
    return case_expr


def learn_rules(
    examples: Examples,
    is_bad: np.ndarray,
    min_precision: float = 0.7,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules by sequential covering. Examples must already be shuffled.

    Stops at the first rule that covers fewer than ``min_support`` bad examples per threshold, or
    whose precision is below ``min_precision`` on either all remaining examples or the pruning set.
    """
    in_pruning_set = np.arange(len(is_bad)) % 3 == 2
    is_uncovered = np.ones(len(is_bad), bool)
    rules: list[Rule] = []
    while thresholds := _grow_rule(examples, is_bad, is_uncovered & ~in_pruning_set):
        rule = _prune_rule(thresholds, examples, is_bad, is_uncovered & in_pruning_set)
        covered = is_uncovered & rule.covers(examples)
        meets_precision = all(
            is_bad[mask].sum() >= min_precision * mask.sum()
            for mask in (covered, covered & in_pruning_set)
        )
        if not meets_precision or is_bad[covered].sum() < min_support * len(
            rule.thresholds
        ):
            break
        rules.append(rule)
        is_uncovered &= ~covered
    return rules


def _grow_rule(
    examples: Examples, is_bad: np.ndarray, covered: np.ndarray
) -> list[Threshold]:
    """Greedily add the threshold with the highest gain.

    Stops when no threshold has positive gain, e.g. when only bad examples remain covered.
    """
    thresholds = []
    while is_bad[covered].any():
        candidates = [
            _find_best_threshold(
                feature, values[covered], is_bad[covered], is_lower_bound
            )
            for feature, values in examples.items()
            for is_lower_bound in (True, False)
        ]
        gain, best = max(candidates, key=lambda candidate: candidate[0])
        if gain <= 0:
            break
        thresholds.append(best)
        covered = covered & best.holds(examples[best.feature])
    return thresholds


def _find_best_threshold(
    feature: str, values: np.ndarray, is_bad: np.ndarray, is_lower_bound: bool
) -> tuple[float, Threshold | None]:
    """Return the highest FOIL gain among splits between adjacent values, and its threshold."""
    order = np.argsort(-values if is_lower_bound else values)
    sorted_values = values[order]
    splits = np.flatnonzero(sorted_values[1:] != sorted_values[:-1])
    if not len(splits):
        return 0.0, None
    true_positives = np.cumsum(is_bad[order])[splits]
    gains = true_positives * np.log(
        np.maximum(true_positives, 1) / (splits + 1) / is_bad.mean()
    )
    best_split = splits[gains.argmax()]
    low, high = sorted(sorted_values[best_split : best_split + 2])
    midpoint = float(f"{(low + high) / 2:.{_THRESHOLD_DIGITS}g}")
    value = midpoint if low <= midpoint < high else float(low)
    return gains.max(), Threshold(feature, is_lower_bound, value)


def _prune_rule(
    thresholds: list[Threshold],
    examples: Examples,
    is_bad: np.ndarray,
    held_out: np.ndarray,
) -> Rule:
    """Return the shortest prefix of the rule that maximises accuracy on the held-out examples."""
    prefixes = [
        Rule(tuple(thresholds[:length])) for length in range(1, len(thresholds) + 1)
    ]
    weights = np.where(is_bad, 1, -1) * held_out
    return max(prefixes, key=lambda rule: weights[rule.covers(examples)].sum())
