"""Decision lists learned by sequential covering, with all counts computed in Spark.

A rule is a conjunction of threshold conditions. It is grown on two thirds of the examples, one condition at a time
using FOIL information gain, then pruned to the prefix that scores best on the remaining third. The examples it covers
are removed, and the next rule is learned on the rest. Only fixed-size histograms are collected to the driver.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caseloom.llm.joins import stored

# Thresholds are searched over log-scale bins from 2^-20 to 2^40, with this many bins per power of two.
CELLS_PER_OCTAVE = 16
LOWEST_VALUE, HIGHEST_VALUE = 2.0**-20, 2.0**40


@dataclass(frozen=True)
class Condition:
    """A predicate of the form ``statistic >= threshold`` or ``statistic < threshold``."""

    statistic: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold:g}"

    def holds(self) -> Column:
        """Return the condition as a boolean column."""
        value = F.col(self.statistic)
        return value >= self.threshold if self.at_least else value < self.threshold


@dataclass(frozen=True)
class Rule:
    """A conjunction of conditions."""

    conditions: tuple[Condition, ...] = ()

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))

    def holds(self) -> Column:
        """Return the rule as a boolean column."""
        return reduce(
            and_, (condition.holds() for condition in self.conditions), F.lit(True)
        )


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a single ``CASE`` expression that returns the first matching rule as a string, or null if none match."""
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.holds(), str(rule))
    return case_expr


def _compute_histograms(
    examples: DataFrame, statistics: Sequence[str]
) -> dict[str, list[tuple[int, int, int]]]:
    """Return each statistic's non-empty bins in order, as ``(bin, positive count, total count)`` tuples."""
    clamped = (
        F.least(F.greatest(F.col(name), F.lit(LOWEST_VALUE)), F.lit(HIGHEST_VALUE))
        for name in statistics
    )
    bins = F.array(*(F.floor(F.log2(value) * CELLS_PER_OCTAVE) for value in clamped))
    by_bin = examples.select("_positive", F.posexplode(bins)).groupBy("pos", "col")
    counts_df = by_bin.agg(F.count_if("_positive"), F.count("*"))
    histograms = defaultdict(list)
    for statistic_idx, *entry in sorted(counts_df.collect()):
        histograms[statistics[statistic_idx]].append(tuple(entry))
    return histograms


class CandidateSplit(NamedTuple):
    """A condition with its margin in bins (``gap``), gain, true positives (``hits``) and false positives (``misses``)."""

    condition: Condition
    gap: int
    gain: float
    hits: int
    misses: int


def _candidate_splits(
    statistic: str, histogram: Sequence[tuple[int, int, int]]
) -> Iterator[CandidateSplit]:
    """Yield the splits between non-empty bins that improve precision."""
    positives = sum(entry[1] for entry in histogram)
    total = sum(entry[2] for entry in histogram)
    positives_below = total_below = 0
    for (lower_bin, n_positive, n_examples), (upper_bin, _, _) in pairwise(histogram):
        positives_below = positives_below + n_positive
        total_below = total_below + n_examples
        midpoint = (
            2 ** ((lower_bin + 1) / CELLS_PER_OCTAVE)
            + 2 ** (upper_bin / CELLS_PER_OCTAVE)
        ) / 2
        side_counts = {
            False: (positives_below, total_below),
            True: (positives - positives_below, total - total_below),
        }
        for at_least, (true_positives, covered) in side_counts.items():
            if true_positives * total > positives * covered:
                condition = Condition(statistic, at_least, float(f"{midpoint:.4g}"))
                gain = true_positives * math.log2(
                    true_positives * total / (positives * covered)
                )
                yield CandidateSplit(
                    condition,
                    upper_bin - lower_bin,
                    gain,
                    true_positives,
                    covered - true_positives,
                )


def _select_widest_margin_split(splits: Sequence[CandidateSplit]) -> CandidateSplit:
    """Return the widest-margin split among those within one standard error of the highest gain."""
    best = max(splits, key=lambda split: split.gain)
    near_best = (
        split for split in splits if split.gain >= best.gain * (1 - best.hits**-0.5)
    )
    return max(near_best, key=lambda split: (split.gap, split.gain))


def _grow_rule(
    examples: DataFrame, statistics: Sequence[str], max_conditions: int
) -> Rule:
    rule, is_pure = Rule(), False
    while not is_pure and len(rule.conditions) < max_conditions:
        histograms = _compute_histograms(examples.filter(rule.holds()), statistics)
        splits = [
            split
            for name, histogram in histograms.items()
            for split in _candidate_splits(name, histogram)
        ]
        if not splits:
            break
        best_split = _select_widest_margin_split(splits)
        rule = Rule((*rule.conditions, best_split.condition))
        is_pure = not best_split.misses
    return rule


def _prune_rule(examples: DataFrame, rule: Rule, min_support: int) -> Rule | None:
    """Return the rule prefix with the best score (true positives minus false positives) on the pruning set.

    Ties are broken by the score on all examples, then by the shortest prefix. Return None if the best prefix has a
    negative score on the pruning set or scores below ``min_support`` on all examples.
    """
    prefixes = [
        Rule(rule.conditions[: length + 1]) for length in range(len(rule.conditions))
    ]
    row_scores = [
        F.when(prefix.holds(), F.when(F.col("_positive"), 1).otherwise(-1)).otherwise(0)
        for prefix in prefixes
    ]
    pruning_mask = F.col("_pruning").cast("int")
    scores = examples.agg(
        F.array(
            *(
                F.array(F.sum(score * pruning_mask), F.sum(score))
                for score in row_scores
            )
        )
    ).first()[0]
    (pruning_score, total_score), best_prefix = max(
        zip(scores, prefixes), key=lambda pair: pair[0]
    )
    return best_prefix if pruning_score >= 0 and total_score >= min_support else None


def learn_decision_list(
    examples: DataFrame,
    statistics: Sequence[str],
    is_positive: Column,
    max_rules: int = 16,
    max_conditions: int = 4,
    min_support: int = 2,
) -> list[Rule]:
    """Learn ordered rules on non-negative ``statistics`` that cover the examples where ``is_positive`` is true.

    Examples with a null statistic or label are dropped. All others are split into growing and pruning sets by a hash
    of their statistics, so duplicates land in the same set and results are deterministic. Ties between splits go to
    the first statistic. No rules are returned unless both classes are present.
    """
    pruning_mask = F.pmod(F.xxhash64(*statistics), F.lit(3)) == 0
    uncovered_df = stored(
        examples.select(
            *statistics, is_positive.alias("_positive"), pruning_mask.alias("_pruning")
        ).dropna()
    )
    rules = []
    while len(rules) < max_rules:
        grown_rule = _grow_rule(
            uncovered_df.filter("NOT _pruning"), statistics, max_conditions
        )
        if not grown_rule.conditions or not (
            rule := _prune_rule(uncovered_df, grown_rule, min_support)
        ):
            break
        rules.append(rule)
        uncovered_df = uncovered_df.filter(~rule.holds())
    return rules
