"""Learn interpretable quality rules from labelled documents as a decision list.

Sequential covering follows Fürnkranz and Widmer, "Incremental reduced error pruning" (1994): grow a
conjunction of thresholds on two thirds of the examples, prune it on the other third, remove the
covered examples, and repeat. The list is applied as a single Spark ``CASE`` expression.
"""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import deterministic_sample, clean_labels
from tallyhouse.llm.text_statistics import FEATURES

MAX_EXAMPLES = 100_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Class weight of good documents relative to bad ones when growing a rule. A later rule can still
# reject a missed bad document, but a wrongly rejected good one cannot be recovered.
GOOD_WEIGHT = 10


class Condition(NamedTuple):
    statistic: str
    above: bool
    threshold: float

    def holds(self, values: Column | pd.Series) -> Column | pd.Series:
        return values > self.threshold if self.above else values <= self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def fails_base_rules() -> Column:
    """Return whether a text is too short or too repetitive. These two fixed rules precede the learned ones."""
    return (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )


def learn_rules(
    statistics: DataFrame,
    labels: DataFrame,
    features: Sequence[str] = FEATURES,
    max_examples: int = MAX_EXAMPLES,
    max_conditions: int = 4,
    max_rules: int = 32,
) -> list[Rule]:
    """Learn an ordered list of rules that identify documents whose ``quality`` label is 0.

    The rules are fitted on at most ``max_examples`` labelled documents, sampled by hash. Null and
    conflicting labels and examples with a null statistic are ignored. The list is empty unless both
    classes are present. Ties are broken in favour of the earlier feature.
    """
    sampled_labels_df = F.broadcast(
        deterministic_sample(clean_labels(labels), max_examples)
    )
    examples_df = (
        statistics.select("doc_id", *features)
        .join(sampled_labels_df, "doc_id")
        .dropna()
        .distinct()
    )
    remaining = (
        deterministic_sample(examples_df, max_examples)
        .withColumn("bad", F.col("quality") == 0)
        .toArrow()
        .to_pandas()
    )
    rules = []
    while len(rules) < max_rules and remaining["bad"].any():
        prune_mask = remaining.groupby("bad").cumcount() % 3 == 2
        rule = _prune_rule(
            _grow_rule(remaining[~prune_mask], features, max_conditions),
            remaining[prune_mask],
        )
        if (
            not rule
            or _score_rule(rule, remaining[prune_mask]) < 0
            or _score_rule(rule, remaining) <= 0
        ):
            break
        rules.append(rule)
        remaining = remaining[~_coverage_mask(rule, remaining)]
    return rules


def first_failed_rule(rules: Sequence[Rule]) -> Column:
    """Return the text of the first rejection rule that a row matches, or null if it matches none."""
    case_expr = F.when(F.lit(False), F.lit(None).cast("string"))
    for rule in rules:
        predicate = reduce(
            operator.and_,
            (condition.holds(F.col(condition.statistic)) for condition in rule),
        )
        case_expr = case_expr.when(predicate, " AND ".join(map(str, rule)))
    return case_expr


def apply_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add ``base_failed`` (too short or too repetitive), ``broken_rule``, and ``kept`` (true if neither applies).

    Null or empty text has no words, so it fails. A null statistic matches no condition. No rows are
    dropped, and existing columns with these names are overwritten.
    """
    flagged_df = statistics.withColumns(
        {"base_failed": fails_base_rules(), "broken_rule": first_failed_rule(rules)}
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & F.col("broken_rule").isNull()
    )


def _coverage_mask(rule: Rule, examples: pd.DataFrame) -> pd.Series:
    return reduce(
        operator.and_,
        (condition.holds(examples[condition.statistic]) for condition in rule),
    )


def _score_rule(rule: Rule, examples: pd.DataFrame) -> int:
    """Return the number of bad documents the rule covers minus the number of good ones."""
    covered_labels = examples["bad"][_coverage_mask(rule, examples)]
    return int(2 * covered_labels.sum() - len(covered_labels))


def _grow_rule(
    examples: pd.DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add the condition with the highest information gain until no good document is covered."""
    rule = ()
    while len(rule) < max_conditions and not examples["bad"].all():
        splits = [
            split
            for name in features
            for above in (True, False)
            if (split := _find_best_split(examples, name, above))
        ]
        if not splits:
            break
        rule += (max(splits, key=operator.itemgetter(0))[1],)
        examples = examples[_coverage_mask(rule, examples)]
    return rule


def _find_best_split(
    examples: pd.DataFrame, name: str, above: bool
) -> tuple[tuple[float, float], Condition] | None:
    """Find the best threshold for one feature and direction.

    Return a ranking key (gain, then the standardised gap at the split) and the condition, or ``None``
    if no split has a positive gain.
    """
    sorted_examples = examples[[name, "bad"]].sort_values(
        name, ascending=not above, kind="stable"
    )
    values = sorted_examples[name].to_numpy(float)
    cum_bad = sorted_examples["bad"].to_numpy().cumsum()
    split_indices = np.flatnonzero((values[:-1] != values[1:]) & (cum_bad[:-1] > 0))
    precision = cum_bad / (
        cum_bad + GOOD_WEIGHT * (np.arange(1, len(cum_bad) + 1) - cum_bad)
    )
    gains = cum_bad[split_indices] * np.log2(precision[split_indices] / precision[-1])
    if gains.max(initial=0) <= 0:
        return None
    last_covered, first_uncovered = values[split_indices[gains.argmax()] :][:2]
    return (gains.max(), abs(last_covered - first_uncovered) / values.std()), Condition(
        name, above, float(last_covered + first_uncovered) / 2
    )


def _prune_rule(rule: Rule, examples: pd.DataFrame) -> Rule:
    """Return the shortest rule prefix that scores best on held-out examples, or the full rule if none is bad."""
    if not rule or not examples["bad"].any():
        return rule
    return max(
        (rule[:length] for length in range(1, len(rule) + 1)),
        key=lambda prefix: _score_rule(prefix, examples),
    )
