"""Decision lists learned by sequential covering, using Spark aggregations over all labelled rows.

As in IREP (Fürnkranz and Widmer, 1994), each rule is grown on two thirds of the uncovered rows and
pruned on the remaining third. The rows it covers are removed before the next rule is grown.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from pricewright.functions.sql import literal, quote

# Candidate thresholds lie between log-scale bins, which bounds the size of each feature's histogram.
BINS_PER_DOUBLING = 8


@dataclass(frozen=True)
class Condition:
    feature: str
    comparison: str
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {self.comparison} {self.threshold:.4g}"

    @property
    def sql(self) -> str:
        return f"{quote(self.feature)} {self.comparison} {literal(self.threshold)}"


Rule = Sequence[Condition]


def holds(rule: Rule) -> str:
    return " AND ".join(condition.sql for condition in rule) or "true"


def first_match_expression(rules: Sequence[Rule]) -> str:
    """Build a CASE expression that returns the description of the first matching rule, or null."""
    branches = [
        f"WHEN {holds(rule)} THEN {literal(' and '.join(map(str, rule)))}"
        for rule in rules
    ]
    return f"CASE {' '.join(branches)} END" if rules else "string(NULL)"


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    max_rules: int,
    max_conditions: int,
    min_precision: float,
) -> list[Rule]:
    """Learn rules that predict ``is_target``, as conjunctions of thresholds on finite, non-negative features.

    Training stops when the next rule's smoothed precision on the holdout rows is below
    ``min_precision``. Rows are split by a hash of their features, so duplicates land in the same split.
    Ties are broken by feature name, then by lower threshold, then by shorter rule.
    """
    in_grow_set = F.pmod(F.xxhash64(*map(quote, features)), F.lit(3)) > 0
    rules = []
    while len(rules) < max_rules and (
        unpruned_rule := _grow_rule(
            examples.filter(in_grow_set), features, max_conditions
        )
    ):
        rule, precision = _prune_rule(examples.filter(~in_grow_set), unpruned_rule)
        if precision < min_precision:
            break
        rules.append(rule)
        examples = examples.filter(f"NOT ({holds(rule)})")
    return rules


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    """Greedily add the highest-gain condition until the rule has no false positives or no split has positive gain."""
    rule = []
    while len(rule) < max_conditions:
        bins = _compute_histograms(examples.filter(holds(rule)), features)
        splits = [
            split
            for _, group in groupby(bins, lambda row: row.feature)
            for split in _candidate_splits(list(group))
        ]
        gain, n_false_positives, condition = max(
            splits, key=lambda split: split[0], default=(0, 0, None)
        )
        if gain > 0:
            rule.append(condition)
        if gain <= 0 or not n_false_positives:
            break
    return rule


def _compute_histograms(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    unpivoted = examples.unpivot(
        "is_target", list(map(quote, features)), "feature", "value"
    )
    binned = unpivoted.groupBy(
        "feature", F.floor(F.log2("value") * BINS_PER_DOUBLING)
    ).agg(
        F.min("value").alias("least"),
        F.max("value").alias("most"),
        F.count("*").alias("n_rows"),
        F.count_if("is_target").alias("n_targets"),
    )
    return sorted(binned.collect(), key=lambda row: (row.feature, row.least))


def _candidate_splits(bins: Sequence[Row]) -> Iterator[tuple[float, int, Condition]]:
    """Yield (FOIL gain, false positive count, condition) for each side of each midpoint between adjacent bins."""
    total_rows = sum(row.n_rows for row in bins)
    total_targets = sum(row.n_targets for row in bins)
    rows_below = targets_below = 0
    for lower_bin, upper_bin in pairwise(bins):
        rows_below = rows_below + lower_bin.n_rows
        targets_below = targets_below + lower_bin.n_targets
        split_counts = {
            "<=": (rows_below, targets_below),
            ">": (total_rows - rows_below, total_targets - targets_below),
        }
        for comparison, (n_rows, n_targets) in split_counts.items():
            if n_targets:
                gain = n_targets * math.log2(
                    n_targets * total_rows / (n_rows * total_targets)
                )
                yield gain, n_rows - n_targets, Condition(
                    lower_bin.feature,
                    comparison,
                    (lower_bin.most + upper_bin.least) / 2,
                )


def _prune_rule(examples: DataFrame, unpruned_rule: Rule) -> tuple[Rule, float]:
    """Return the rule prefix with the highest smoothed precision, along with that precision."""
    prefixes = [unpruned_rule[:length] for length in range(1, len(unpruned_rule) + 1)]
    precision_exprs = [
        f"(count_if(is_target AND {holds(rule)}) + 1) / (count_if({holds(rule)}) + 2)"
        for rule in prefixes
    ]
    return max(
        zip(prefixes, examples.selectExpr(precision_exprs).first()),
        key=lambda scored_rule: scored_rule[1],
    )
