import math
import re
from collections import Counter, defaultdict
from pathlib import Path
from statistics import fmean
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from pricewright.llm import lm_scoring
from pricewright.llm.lm_scoring import cross_entropy_difference
from pricewright.llm.queries import read_corpus_table, score_against_benchmark
from pricewright.runtime.scratch import get_checkpoint_root
from tests.llm.corpus import documents, prose
from tests.support import collect_sorted_rows, collect_column


def brute_force_scores(rows: list[tuple], target_texts: list[str], order: int) -> dict:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\W_]+|\S", (text or "").lower())

    target_tokens = sum(map(tokenize, target_texts), [])
    vocabulary = {
        "</s>",
        *target_tokens,
        *(token for _, text in rows for token in tokenize(text)),
    }

    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = tokenize(text)
        padded_tokens = ["<s>"] * (order - 1) + tokens
        return [
            (*padded_tokens[start : start + order - 1], token)
            for start, token in enumerate([*tokens, "</s>"])
            if tokens
        ]

    def fit(texts: list[str]):
        counts_by_context = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in extract_ngrams(text)):
            for start in range(order):
                counts_by_context[ngram[start:-1]][ngram[-1]] += 1
        totals = {
            context: counts.total() for context, counts in counts_by_context.items()
        }

        def estimate_probability(ngram: tuple) -> float:
            lower_order_prob = (
                estimate_probability(ngram[1:])
                if len(ngram) > 1
                else 1 / len(vocabulary)
            )
            counts = counts_by_context.get(ngram[:-1])
            return (
                (max(counts[ngram[-1]] - 0.7, 0) + 0.7 * len(counts) * lower_order_prob)
                / totals[ngram[:-1]]
                if counts
                else lower_order_prob
            )

        return estimate_probability

    models = [fit(target_texts), fit([text for _, text in rows])]
    expected = {}
    for key in {key for key, _ in rows}:
        texts = [text for row_key, text in rows if row_key == key]
        ngrams = sum(map(extract_ngrams, texts), [])
        losses = [
            fmean(-math.log2(model(ngram)) for ngram in ngrams) if ngrams else None
            for model in models
        ]
        n_tokens = sum(len(tokenize(text)) for text in texts)
        expected[key] = pytest.approx(
            (n_tokens, *losses, losses[0] - losses[1] if ngrams else None)
        )
    return expected


def collect_by_key(scored_df) -> dict:
    return {row[0]: row[1:] for row in scored_df.collect()}


@pytest.mark.parametrize(
    ("order", "max_broadcast_rows"), [(1, 1000), (2, 1_000_000), (3, 20)]
)
def test_edge_cases_match_brute_force(spark, table, order, max_broadcast_rows):
    target_texts = [*(prose(seed, 200, "ab") for seed in range(5)), None, "", "É é, é!"]
    overlapping_rows = [
        (n, f"{prose(100 + n, 10, 'abc')} {target_texts[n][:300]}") for n in range(5)
    ]
    rows = [*overlapping_rows, *((n, prose(100 + n, 60, "abc")) for n in range(5, 30))]
    rows += [
        (30, None),
        (31, ""),
        (32, " \n"),
        (33, "É?"),
        (34, prose(0, 30_000, "abcd")),
        (None, "ab"),
        rows[0],
    ]
    rows += [(35, rows[1][1])]
    docs = documents(spark, rows).withColumns(
        {name: F.lit("old") for name in ("id", "score", "ngram")}
    )
    target_df = table("text string", *target_texts)
    results = collect_by_key(
        cross_entropy_difference(
            docs, target_df, order=order, max_broadcast_rows=max_broadcast_rows
        )
    )
    assert results == brute_force_scores(rows, target_texts, order)
    assert max(results[n][-1] for n in range(5)) < min(
        results[n][-1] for n in range(5, 30)
    )


def test_background_model_learns_words_missing_from_target(spark, table):
    rows = [(0, "seldom"), *((n, "often") for n in range(1, 20))]
    scored_df = cross_entropy_difference(
        documents(spark, rows), table("text string", "a b a b")
    )
    losses = dict(collect_sorted_rows(scored_df, "doc_id", "background_loss"))
    assert losses[0] > losses[1] + 2


def test_background_model_learns_order_of_words_missing_from_target(spark, table):
    rows = [
        (0, "one three two four"),
        *((n, "one two three four") for n in range(1, 20)),
    ]
    scored_df = cross_entropy_difference(
        documents(spark, rows), table("text string", "a b a b")
    )
    losses = dict(collect_sorted_rows(scored_df, "doc_id", "background_loss"))
    assert losses[0] > losses[1] + 2


def test_counts_are_aggregated_across_chunks(spark, table, monkeypatch):
    monkeypatch.setattr(lm_scoring, "_TOKENS_PER_CHUNK", 1)
    rows = [*((n % 25, prose(n, 30, "abc")) for n in range(30)), (30, None), (31, "")]
    target_texts = [prose(seed, 50, "ab") for seed in range(3)]
    docs = documents(spark, rows[:30]).repartition(7).union(documents(spark, rows[30:]))
    assert collect_by_key(
        cross_entropy_difference(docs, table("text string", *target_texts))
    ) == brute_force_scores(rows, target_texts, 2)


def test_checkpoints_use_under_four_bytes_per_token(spark, table):
    words_expr = (
        "transform(sequence(1, 1000), n -> string(pmod(xxhash64(id, n), 5000)))"
    )
    docs = spark.range(300, numPartitions=2).selectExpr(
        "id AS doc_id", f"array_join({words_expr}, ' ') AS text"
    )
    checkpoint_root = Path(urlparse(get_checkpoint_root(spark)).path)
    existing_files = set(checkpoint_root.rglob("*.parquet"))
    n_tokens = sum(
        collect_column(
            cross_entropy_difference(docs, table("text string", "1 2")), "n_tokens"
        )
    )
    assert (
        0
        < sum(
            file.stat().st_size
            for file in set(checkpoint_root.rglob("*.parquet")) - existing_files
        )
        < 4 * n_tokens
    )


def test_empty_tables(spark, table):
    rows = [(1, "some words")]
    assert collect_by_key(
        cross_entropy_difference(documents(spark, rows), table("text string"))
    ) == brute_force_scores(rows, [], 2)
    assert (
        cross_entropy_difference(
            documents(spark, []), table("text string", "a a")
        ).collect()
        == []
    )


def test_corpus_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    target_texts = collect_column(
        read_corpus_table(spark, small_dir, "benchmark"), "text"
    )
    assert collect_by_key(
        score_against_benchmark(spark, small_dir)
    ) == brute_force_scores(rows, target_texts, 2)
