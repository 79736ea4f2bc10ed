from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pricewright.llm import set_skipping
from pricewright.llm.components import connected_components
from pricewright.llm.jaccard_join import jaccard_join
from pricewright.llm.queries import link_similar_documents, read_corpus_table
from pricewright.runtime.execution import create_small_dataframe
from tests.llm.corpus import (
    documents,
    make_near_duplicate,
    find_connected_components,
    prose,
    shingles,
)
from tests.support import collect_sorted_rows


def brute_force_jaccard_join(rows: list[tuple], width: int, percent: int) -> Counter:
    shingle_sets = [shingles(text, width) for _, text in rows]
    components = find_connected_components(
        [key for key, _ in rows],
        shingle_sets,
        lambda a, b: a and 100 * len(a & b) >= percent * len(a | b),
    )
    return Counter(
        (key, len(shingle_set), component_id, n_links)
        for shingle_set, (key, component_id, n_links) in zip(shingle_sets, components)
    )


def join_in_memory(sets: list[set], threshold: Fraction) -> dict[int, set]:
    frequencies = Counter(element for elements in sets for element in elements)
    shared_elements = [
        sorted(element for element in elements if frequencies[element] > 1)
        for elements in sets
    ]
    arrays = (
        sum(shared_elements, []),
        list(map(len, shared_elements)),
        list(map(len, sets)),
    )
    matches = set_skipping.similar_sets(
        *(np.array(values, np.int64) for values in arrays), threshold
    )
    return {index: set(neighbours) - {index} for index, neighbours in matches}


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sets(st.integers(1, 30), max_size=12), min_size=2, max_size=12),
    st.integers(1, 20),
)
def test_set_skipping_finds_all_similar_pairs(diffs, threshold_numerator):
    sets = [set(range(20)) ^ diff for diff in diffs]
    threshold = Fraction(threshold_numerator, 20)
    expected = {
        a: {
            b
            for b, right in enumerate(sets)
            if a != b and len(left & right) >= threshold * len(left | right)
        }
        for a, left in enumerate(sets)
    }
    assert join_in_memory(sets, threshold) == expected


def test_near_duplicates_share_one_index_probe(monkeypatch):
    calls = []
    original_probe = set_skipping._SkippingIndex.candidates
    monkeypatch.setattr(
        set_skipping._SkippingIndex,
        "candidates",
        lambda *args: calls.append(1) or original_probe(*args),
    )
    matches = join_in_memory(
        [set(range(100)) - {omitted} for omitted in range(50)], Fraction(85, 100)
    )
    assert len(calls) == 1 and all(
        len(neighbours) == 49 for neighbours in matches.values()
    )


def make_edge_case_rows() -> list[tuple]:
    base_text = prose(1, 150)
    shared_prefix = prose(2, 60)
    long_text = prose(3, 60_000)
    chain_words = prose(4, 400).split()
    boundary_words = prose(5, 23).split()
    texts = [
        *(make_near_duplicate(base_text, seed % 5, seed) for seed in range(120)),
        *(f"{shared_prefix} {prose(100 + seed, seed)}" for seed in range(25)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)),
        *(prose(seed, 12, "a") for seed in range(30)),
        *(" ".join(boundary_words[:length]) for length in (23, 20, 19)),
        *[prose(6, 40)] * 30,
        *[
            long_text,
            make_near_duplicate(long_text, 100, 0),
            long_text[: len(long_text) // 2],
        ],
        *[
            None,
            None,
            "",
            " \t\n",
            "One two",
            "one\nTWO ",
            "one",
            "É",
            "é",
            "a b",
            "a b",
        ],
    ]
    rows = [(1000 - index, text) for index, text in enumerate(texts)]
    return [
        *rows,
        rows[0],
        (None, base_text),
        (None, "no key"),
        (-(2**62), base_text),
        (999, "one key, two texts"),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(4, 85, 2**18), (4, 85, 4000), (2, 50, 8000)],
)
def test_edge_cases_match_brute_force(spark, width, percent, block_shingles):
    rows = make_edge_case_rows()
    conflicting_columns = {
        name: F.lit("old")
        for name in ("id", "size", "owner", "fingerprint", "component_id")
    }
    docs = documents(spark, rows).withColumns(conflicting_columns).repartition(3)
    joined_df = jaccard_join(docs, width, percent / 100, block_shingles=block_shingles)
    assert Counter(map(tuple, joined_df.collect())) == brute_force_jaccard_join(
        rows, width, percent
    )


def test_counts_links_in_near_duplicate_cluster_without_tiling(spark, monkeypatch):
    base_text = prose(7, 300)
    rows = [
        (doc_id, make_near_duplicate(base_text, 1, doc_id)) for doc_id in range(1500)
    ]
    monkeypatch.setattr("pricewright.llm.jaccard_join.similar_sets", None)
    joined_df = jaccard_join(documents(spark, rows), 4, 0.85, block_shingles=400)
    assert {row[2:] for row in joined_df.collect()} == {(0, 1499)}


def test_corpus_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(
        read_corpus_table(spark, small_dir, "documents"), "doc_id", "text"
    )
    joined_df = link_similar_documents(spark, small_dir)
    assert joined_df.dtypes == [
        (name, "bigint") for name in ("doc_id", "n_shingles", "component_id", "n_links")
    ]
    assert Counter(map(tuple, joined_df.collect())) == brute_force_jaccard_join(
        rows, 4, 85
    )


def test_empty_table(spark):
    assert jaccard_join(documents(spark, [])).collect() == []


def test_connected_components_of_path_and_star_graphs(spark):
    path = np.random.default_rng(0).permutation(60).tolist()
    edges = [
        *zip(path, path[1:]),
        *((900, leaf) for leaf in range(100, 400)),
        (7000, 7000),
        (900, 100),
    ]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 60), 0) | dict.fromkeys(
        [*range(101, 400), 900], 100
    )
