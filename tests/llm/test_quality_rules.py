import random
from collections import Counter

from pyspark.sql import functions as F

from pricewright.llm.decision_lists import (
    Condition,
    first_match_expression,
    learn_rules,
)
from pricewright.llm.quality_rules import QualityFilter, QualityRuleLearner
from pricewright.llm.queries import apply_quality_rules, read_corpus_table
from tests.llm.corpus import prose, without_python, words
from tests.support import collect_sorted_rows, collect_column

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_edge_case_statistics_match_brute_force(table):
    half_repeated = f"{prose(1, 25)} {prose(2, 50)} {prose(1, 25)}"
    texts = [
        None,
        "",
        " \n\n ",
        "a",
        "a b c",
        "a a a a",
        "x\nx\n x\n\nx\r\n",
        "😀 é <#>\x0b|",
        prose(3, 49),
    ]
    texts += [
        prose(3, 50),
        prose(3, 50),
        half_repeated,
        half_repeated.replace(prose(2, 2), "one"),
    ]
    texts += [prose(4, 80_000, "ab")]
    docs = table(
        "text string, n_words string, kept int, quality int",
        *((text, "old", 7, None) for text in texts),
    )
    result_df = QualityRuleLearner().fit(docs).transform(docs)
    expected = list(map(brute_force, texts))
    assert collect_sorted_rows(result_df, *BASE_COLUMNS, "kept") == [
        (*row, not row[-1]) for row in expected
    ]


def test_sequential_covering_recovers_rules_from_noisy_labels(table):
    rng = random.Random(0)
    points = [
        (rng.uniform(0, 8), rng.uniform(0, 8), rng.uniform(0, 8)) for _ in range(3000)
    ]
    true_labels = [(x > 4 and y > 4) or z <= 1 for x, y, z in points]
    rows = [
        (*point, is_target != (rng.random() < 0.03))
        for point, is_target in zip(points, true_labels)
    ]
    examples_df = table("x double, y double, z double, is_target boolean", *rows)
    rules = learn_rules(
        examples_df, ["x", "y", "z"], max_rules=6, max_conditions=3, min_precision=0.75
    )
    matched_rules = collect_column(
        examples_df.withColumn("rule", F.expr(first_match_expression(rules))), "rule"
    )
    assert sum(
        (rule is not None) == is_target
        for rule, is_target in zip(matched_rules, true_labels)
    ) > 0.98 * len(true_labels)
    assert len(rules) < 6


def test_returns_first_matching_rule(table):
    rules = [
        [Condition("x", ">", 2), Condition("x", "<=", 4)],
        [Condition("x", ">", 1)],
    ]
    result_df = table("x int", 1, 2, 3).withColumn(
        "rule", F.expr(first_match_expression(rules))
    )
    assert collect_column(result_df, "rule") == [None, "x > 1", "x > 2 and x <= 4"]


def test_breaks_feature_ties_by_name(table):
    rows = [(float(n % 2), float(n % 2), float(n), n % 2 == 1) for n in range(100)]
    examples_df = table("b double, a double, noise double, is_target boolean", *rows)
    assert learn_rules(examples_df, ["b", "a", "noise"], 3, 3, 0.75) == [
        [Condition("a", ">", 0.5)]
    ]


def test_learned_rules_filter_rows_after_save_and_load(table, tmp_path):
    clean_rows = [(prose(seed, 60 + seed), 1, "x") for seed in range(30)]
    uppercase_rows = [(prose(seed, 60 + seed).upper(), 0, "x") for seed in range(30)]
    docs = table(
        "text string, quality int, kept string",
        *clean_rows,
        *uppercase_rows,
        (None, 1, "x"),
        (clean_rows[0][0], 9, "x"),
    )
    QualityRuleLearner().fit(docs).save(str(tmp_path / "rules"))
    loaded_model = QualityFilter.load(str(tmp_path / "rules"))
    assert loaded_model.rules == [[Condition("capital_share", ">", 0.5)]]
    assert [row[1:] for row in collect_sorted_rows(loaded_model.keep(docs))] == [
        *clean_rows,
        (clean_rows[0][0], 9, "x"),
    ]


def test_empty_table(table):
    empty_df = table("text string, quality int")
    model = QualityRuleLearner().fit(empty_df)
    assert model.rules == [] and model.keep(empty_df).collect() == []


def test_corpus_matches_brute_force_statistics_and_labels(spark, medium_dir):
    texts = collect_column(read_corpus_table(spark, medium_dir, "documents"), "text")
    with without_python(spark):
        result_df = apply_quality_rules(spark, medium_dir)
        assert collect_sorted_rows(result_df, *BASE_COLUMNS) == list(
            map(brute_force, texts)
        )
    labelled_df = result_df.filter("NOT base_failed").join(
        read_corpus_table(spark, medium_dir, "labels"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(int(kept) = quality))").first()[0] > 0.99
