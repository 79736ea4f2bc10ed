import math
from collections import Counter
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from pricewright.llm.mixing import mix_sources, plan_mix
from pricewright.llm.prefix_sums import with_prefix_sums
from pricewright.llm.queries import mix_documents, read_corpus_table
from pricewright.runtime.session import default_settings
from tests.llm.corpus import documents, without_python, words
from tests.support import collect_sorted_rows, collect_column

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def compute_expected_targets(source_sizes: Counter) -> dict:
    sorted_sources = sorted(
        source_sizes, key=lambda source: (source is None, source or "")
    )
    uncapped_weights, targets = dict(zip(sorted_sources, cycle([5, 2, 1]))), {}
    while True:
        budget_per_weight = (source_sizes.total() - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        capped_sources = [
            source
            for source, weight in uncapped_weights.items()
            if weight * budget_per_weight > 3 * source_sizes[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * budget_per_weight
                for source, weight in uncapped_weights.items()
            }
        targets |= {source: 3 * source_sizes[source] for source in capped_sources}
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in capped_sources
        }


def assert_valid_mix(plan: list, docs: list) -> None:
    expected_sizes = Counter((doc.doc_id, len(words(doc.text))) for doc in docs)
    assert Counter((row.doc_id, row.size) for row in plan) == expected_sizes
    source_sizes = Counter()
    for row in plan:
        source_sizes[row.source] += row.size
    for source, target in compute_expected_targets(source_sizes).items():
        source_rows, sampling_rate = [
            row for row in plan if row.source == source
        ], target / max(source_sizes[source], 1)
        assert all(
            (row.source_size, row.target)
            == (source_sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            row.copies in (math.floor(sampling_rate), math.ceil(sampling_rate))
            for row in source_rows
        )
        assert all(row.taken == row.copies * row.size for row in source_rows)
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


@pytest.fixture(scope="module")
def odd_docs(spark):
    sources = ["hot"] * 12 + ["Zed", "é", "￿", "😀", "", None]
    rows = [(n, "w " * (n % 23), "en", sources[n % len(sources)]) for n in range(900)]
    rows += [
        (900, None, "en", "hot"),
        (901, "", None, "no words"),
        (902, "tiny", "en", "a"),
        (None, "a b", "en", None),
    ]
    rows += [(903, "w " * 50_000, "en", "long"), rows[1], rows[1]]
    return documents(spark, rows).withColumns(
        {name: F.lit("old") for name in ("size", "identity", "copies", "_0")}
    )


def test_edge_cases_meet_targets_regardless_of_partitioning(spark, odd_docs):
    plan = plan_mix(odd_docs, (5, 2, 1)).collect()
    assert_valid_mix(plan, odd_docs.collect())
    with default_settings(spark, NO_COALESCE_CONF):
        mixed_df = mix_sources(odd_docs.repartition(7), (5, 2, 1))
    assert mixed_df.dtypes == odd_docs.dtypes
    expected = Counter(
        (row.doc_id, row.text, "old") for row in plan for _ in range(row.copies)
    )
    assert (
        Counter((row.doc_id, row.text, row.copies) for row in mixed_df.collect())
        == expected
    )


def test_sampling_respects_named_weights_and_varies_by_seed(spark):
    docs = documents(
        spark,
        [(n, "one two", "en", ["a", None, "unlisted"][n % 3]) for n in range(300)],
    )
    weights = {"a": 3, None: 1}
    plans = [
        collect_sorted_rows(
            plan_mix(docs, weights, total_share=0.2, seed=seed), "source", "copies"
        )
        for seed in (0, 1)
    ]
    assert plans[0] != plans[1]
    for plan in plans:
        assert Counter(source for source, copies in plan for _ in range(copies)) == {
            "a": 45,
            None: 15,
        }


def test_oversized_budget_upsamples_every_source_to_its_cap(spark):
    docs = documents(spark, [(1, "a b", "en", "x"), (2, "c", "en", "y")])
    assert collect_column(plan_mix(docs, [1], total_share=10), "copies") == [3, 3]


def test_prefix_sums_accumulate_across_partitions(spark, table):
    rows = [(None if n % 10 == 0 else "hot", n % 7) for n in range(500)]
    with default_settings(spark, NO_COALESCE_CONF):
        result_rows = collect_sorted_rows(
            with_prefix_sums(
                table("g string, v long", *rows), "g", ["id"], F.col("v"), "total"
            )
        )
    for group in ("hot", None):
        assert [total for _, g, _, total in result_rows if g == group] == [
            *accumulate(v for g, v in rows if g == group)
        ]


def test_empty_table(spark):
    assert mix_sources(documents(spark, []), (5, 2, 1)).collect() == []


def test_rejects_negative_weights(spark):
    with pytest.raises(ValueError, match="not negative"):
        plan_mix(documents(spark, []), {"a": -1})


def test_corpus_mix_meets_targets(spark, medium_dir):
    with without_python(spark):
        plan = mix_documents(spark, medium_dir).collect()
    assert_valid_mix(plan, read_corpus_table(spark, medium_dir, "documents").collect())
