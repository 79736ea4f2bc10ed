from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewright.llm.embedding_dedup import link_embeddings
from pricewright.llm.queries import deduplicate_embeddings, read_corpus_table
from pricewright.llm.range_join import cluster_within_radius
from pricewright.runtime.execution import create_small_dataframe
from tests.llm.corpus import find_connected_components
from tests.support import INF, NAN, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_dedup(rows: list[tuple], threshold: float) -> Counter:
    def to_keyed_unit_vector(vector, label):
        values = np.array(vector or [], float)
        if label is None or not np.isfinite(values).all() or not values.any():
            return None
        values /= np.abs(values).max()
        return (label, len(values)), values / np.linalg.norm(values)

    keys = [row[0] for row in rows]
    keyed_vectors = [to_keyed_unit_vector(vector, label) for _, vector, label in rows]
    components = find_connected_components(
        keys,
        keyed_vectors,
        lambda a, b: a and b and a[0] == b[0] and a[1] @ b[1] >= threshold,
    )
    return Counter(
        (key, n_links, component_id, key in (None, component_id))
        for key, component_id, n_links in components
    )


def make_edge_case_rows() -> list[tuple]:
    rng = np.random.default_rng(0)
    centres = rng.standard_normal((6, 64))
    near_threshold = [
        (centres[n % 6] + rng.normal(0, 0.14, 64), n % 4 // 3) for n in range(300)
    ]
    dense_cluster = [
        (centres[0] * (1 + n) + rng.normal(0, 0.01, 64), 5) for n in range(150)
    ]
    arc = [([np.cos(angle), np.sin(angle), 0], 0) for angle in np.arange(0, 3, 0.15)]
    invalid_vectors = [None, [], [0.0] * 64, [1.0, None], [1.0, NAN], [1.0, INF]] * 2
    extreme_cases = [
        ([1e300, 1e300], 1),
        ([1e-300, 1e-300], 1),
        ([-1.0, -1.0], 1),
        *[(centres[1], None)] * 2,
    ]
    labelled_vectors = [
        *near_threshold,
        *dense_cluster,
        *arc,
        *extreme_cases,
        *[(centres[2], 0)] * 20,
        *((v, 1) for v in invalid_vectors),
    ]
    rows = [
        (900 - n, v.tolist() if isinstance(v, np.ndarray) else v, label)
        for n, (v, label) in enumerate(labelled_vectors)
    ]
    return [*rows, rows[0], (None, *rows[1][1:])]


@pytest.mark.parametrize(
    ("threshold", "options"),
    [
        (0.98, {}),
        (0.98, {"block_rows": 40, "seed": 3}),
        (0.98, {"block_points": 60, "block_rows": 40}),
        (0.9, {"subspace_dims": 5, "grid_dims": 2}),
    ],
)
def test_edge_cases_match_brute_force(spark, threshold, options):
    rows = make_edge_case_rows()
    vectors_df = create_small_dataframe(spark, rows, SCHEMA).withColumns(
        {name: F.lit("old") for name in ("id", "vector", "kept")}
    )
    assert Counter(
        map(tuple, link_embeddings(vectors_df, threshold, **options).collect())
    ) == brute_force_dedup(rows, threshold)


@pytest.mark.parametrize("centre", [0, 5000])
def test_range_join_clusters_pairs_within_radius(centre):
    rng = np.random.default_rng(0)
    points = centre + 20 * rng.integers(-20, 20, (2000, 3))
    bitmasks = rng.integers(0, 4, 2000)
    # Many pairs on this lattice are exactly at the distance threshold, and the next distance is well above it.
    are_neighbours = (np.square(points[:, None] - points).sum(axis=2) <= 1600) & (
        bitmasks[:, None] & bitmasks == 0
    )
    expected = np.arange(len(points))
    while (
        (
            min_labels := np.where(are_neighbours, expected, expected[:, None]).min(
                axis=1
            )
        )
        != expected
    ).any():
        expected = min_labels
    assert 1 < len(set(expected)) < len(points)
    assert cluster_within_radius(points, bitmasks, 1600).tolist() == expected.tolist()


def test_embeddings_table_matches_brute_force(spark, small_dir):
    rows = collect_sorted_rows(read_corpus_table(spark, small_dir, "embeddings"))
    linked_df = deduplicate_embeddings(spark, small_dir)
    assert (
        linked_df.schema.simpleString()
        == "struct<vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean>"
    )
    assert Counter(map(tuple, linked_df.collect())) == brute_force_dedup(rows, 0.98)


def test_empty_table(spark):
    assert (
        link_embeddings(create_small_dataframe(spark, [], SCHEMA), label=None).collect()
        == []
    )
