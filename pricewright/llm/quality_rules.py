"""Readable quality rules, learned from labelled documents' statistics. They run no Python on executors."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import aliased
from pricewright.llm.decision_lists import Rule, first_match_expression, learn_rules
from pricewright.llm.expressions import (
    WORD,
    column,
    let,
    anonymize_columns,
    restore_column_names,
    text_or_empty,
    extract_words,
)
from pricewright.llm.staging import stage
from pricewright.runtime.stage import Fittable, Fitted

# Characters that are counted: markup and spam symbols, capitals, digits and sentence ends.
_CHARACTER_COUNTS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_capitals": r"[A-Z]",
    "n_digits": r"[0-9]",
    "n_stops": r"[.!?]",
}
STATISTICS = (
    "n_words",
    "word_chars",
    "n_repeat_words",
    "n_lines",
    "n_dup_lines",
    *_CHARACTER_COUNTS,
)

# What the learned rules may test, beside the number of words: one statistic over another.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stops_per_word": ("n_stops", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
}
FEATURES = ("n_words", *RATIOS)

_REPEAT_WIDTH = 3


def with_text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the columns of ``STATISTICS`` and ``RATIOS``, over whole texts. All are 0 for a null or blank text.

    Lines count only if they have a word, and ``n_dup_lines`` are those equal to an earlier one.
    ``n_repeat_words`` are the words in any run of three that the text has more than once.
    """
    content = text_or_empty(text)

    def measure(parts: Column) -> Column:
        counts = [
            F.size(parts.words),
            F.length(F.array_join(parts.words, "")),
            _count_repeat_words(parts.words),
            F.size(parts.lines),
            F.size(parts.lines) - F.size(F.array_distinct(parts.lines)),
            *(
                F.regexp_count(content, F.lit(pattern))
                for pattern in _CHARACTER_COUNTS.values()
            ),
        ]
        return F.struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(STATISTICS, counts, strict=True)
            )
        )

    lines = F.filter(F.split(content, "\n"), lambda line: line.rlike(WORD))
    parts = F.struct(extract_words(content).alias("words"), lines.alias("lines"))
    # As a generator's output, the statistics are not computed again for each filter that tests them.
    measured = docs.drop(*STATISTICS, *RATIOS).select(
        "*", F.inline(F.transform(F.array(parts), measure))
    )
    return measured.selectExpr(
        "*",
        *(aliased(f"{a} / greatest({b}, 1)", name) for name, (a, b) in RATIOS.items()),
    )


def _count_repeat_words(words: Column) -> Column:
    """Windows are first matched by a hash, packed into one number with their start, and only then by their words."""

    def window(start: Column) -> list[Column]:
        return [words[start + place] for place in range(_REPEAT_WIDTH)]

    def spell_out(packed: Column) -> Column:
        start = packed.bitwiseAND(2**32 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("phrase"), start.alias("start")
        )

    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WIDTH)
    hashed = F.transform(
        starts,
        lambda start: F.shiftleft(F.hash(*window(start)).cast("long"), 32) + start,
    )
    suspects = F.transform(
        _filter_duplicates_by_key(hashed, lambda packed: F.shiftright(packed, 32)),
        spell_out,
    )
    repeats = _filter_duplicates_by_key(suspects, lambda suspect: suspect.phrase)[
        "start"
    ]
    covered = F.flatten(
        F.transform(
            repeats, lambda start: F.sequence(start, start + (_REPEAT_WIDTH - 1))
        )
    )
    return F.when(
        F.size(words) > _REPEAT_WIDTH, F.size(F.array_distinct(covered))
    ).otherwise(0)


def _filter_duplicates_by_key(items: Column, key: Callable[[Column], Column]) -> Column:
    """The items that share their key with another. They must sort by key, which makes those neighbours."""

    def with_equal_neighbour(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, n: key(item).isin(
                key(F.get(ordered, n - 1)), key(F.get(ordered, n + 1))
            ),
        )

    return let(F.sort_array(items), with_equal_neighbour)


@dataclass
class QualityRuleLearner(Fittable):
    """Learns a decision list that rejects the documents labelled 0, from all rows labelled 0 or 1.

    Two fixed base rules come first: fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them repeated. The list is learned on the documents that pass them, and is empty if those give
    no evidence for any rule.
    """

    label: str = "quality"
    text: str = "text"
    min_words: int = 50
    max_repeat_percent: int = 50
    max_rules: int = 12
    max_conditions: int = 4
    min_precision: float = 0.75

    def _fit(self, docs: DataFrame) -> QualityFilter:
        labelled = docs.select(column(self.text), column(self.label).cast("int")).toDF(
            "text", "label"
        )
        base = QualityFilter("text", self.min_words, self.max_repeat_percent, [])
        passing = base.transform(labelled.filter("label IN (0, 1)")).filter(
            "NOT base_failed"
        )
        examples = stage(
            passing.selectExpr("label = 0 AS is_target", *FEATURES), "quality-examples"
        )
        rules = learn_rules(
            examples, FEATURES, self.max_rules, self.max_conditions, self.min_precision
        )
        return QualityFilter(self.text, self.min_words, self.max_repeat_percent, rules)


@dataclass
class QualityFilter(Fitted):
    """Adds the text statistics, ``base_failed``, ``rejected_by`` and ``kept``, judging each row alone.

    ``rejected_by`` words the first rule that rejects a document, and is null for a kept one. Null and
    blank texts have no words, so they fail the base rules.
    """

    text: str
    min_words: int
    max_repeat_percent: int
    rules: Sequence[Rule]

    def _transform(self, docs: DataFrame) -> DataFrame:
        base_failed = f"n_words < {self.min_words} OR 100 * n_repeat_words > {self.max_repeat_percent} * n_words"
        return (
            with_text_statistics(docs, self.text)
            .withColumn("base_failed", F.expr(base_failed))
            .withColumn(
                "rejected_by",
                F.expr(
                    f"IF(base_failed, 'base rules', {first_match_expression(self.rules)})"
                ),
            )
            .withColumn("kept", F.isnull("rejected_by"))
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """The rows that no rule rejects, with their columns unchanged."""
        rows, names = anonymize_columns(docs)
        return (
            replace(self, text=names[self.text])
            .transform(rows)
            .filter("kept")
            .select(restore_column_names(names))
        )
