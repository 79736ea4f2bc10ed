"""Tests for lookups, salted joins and the ratio index."""

import pytest
from pyspark.sql import functions as F

from pricewright.operators import joins
from pricewright.operators.joins import (
    broadcast_if_small,
    collect_if_small,
    make_lookup,
    deduplicate_by_key,
    salted_join,
)
from pricewright.operators.ratio_index import RatioIndex, RatioIndexModel
from tests.support import physical_plan, collect_sorted_rows, collect_column


@pytest.fixture
def shuffle_joins_only(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("frequent_key", ["7", "NULL"])
def test_salted_join_distributes_skewed_key_across_partitions(
    spark, shuffle_joins_only, frequent_key
):
    skewed_df = spark.range(0, 24_000, numPartitions=8).selectExpr(
        "id", f"IF(id % 3 = 0, {frequent_key}, id) AS key"
    )
    lookup_df = spark.range(0, 20_000).selectExpr("int(id) AS key", "-id AS value")
    joined_df = salted_join(skewed_df, lookup_df, ["key"])
    assert collect_sorted_rows(joined_df.select("id", "value")) == collect_sorted_rows(
        skewed_df.join(lookup_df, "key", "left").select("id", "value")
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 24_000 / 4
    )


@pytest.mark.parametrize(
    ("limits", "join"),
    [((9, 9), None), ((1, 9), "BroadcastHashJoin"), ((1, 1), "SortMergeJoin")],
    ids=str,
)
def test_lookup_results_match_across_join_strategies(
    table, shuffle_joins_only, tmp_path, limits, join
):
    lookup_df = table(
        "a string, b bigint, value double", ("x", 1, 0.5), ("x", 2, 1.5), ("X", 1, 2.5)
    ).drop("id")
    RatioIndexModel("index", make_lookup(lookup_df, *limits)).save(
        str(tmp_path / "index")
    )
    df = table(
        "a string, b bigint", ("x", 2), ("X", 1), ("X", 2), (None, 1), ("x", None)
    )
    indexed_df = RatioIndexModel.load(str(tmp_path / "index")).transform(df)
    assert collect_column(indexed_df.select("id", "index"), "index") == [
        1.5,
        2.5,
        None,
        None,
        None,
    ]
    assert (
        join in physical_plan(indexed_df)
        if join
        else "Join" not in physical_plan(indexed_df)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_broadcast_uses_row_count_instead_of_size_estimate(spark, limit, join):
    assert join in physical_plan(
        spark.range(10).join(
            broadcast_if_small(spark.range(3), limit), "id", "left_anti"
        )
    )


def test_collect_if_small_enforces_character_limit(table, monkeypatch):
    monkeypatch.setattr(joins, "SMALL_TABLE_CHARACTERS", 10)
    assert collect_if_small(table("key string", "short")) is not None
    assert collect_if_small(table("key string", "rather longer")) is None


def test_ratio_index_normalizes_by_unweighted_mean_of_groups(table):
    sales = table(
        "place string, ratio double",
        *[("a", 1.0)] * 3,
        ("b", 3.0),
        ("c", None),
        (None, 9.0),
    )
    indexed_df = RatioIndex("index", ["place"], "ratio").fit(sales).transform(sales)
    assert collect_column(indexed_df, "index") == [0.5, 0.5, 0.5, 1.5, None, None]
    empty_model = RatioIndex("index", ["place"], "ratio").fit(sales.limit(0))
    assert collect_column(empty_model.transform(sales), "index") == [None] * 6


def test_deduplicate_by_key_keeps_latest_or_earliest_row(table):
    df = table(
        "key string, time int, value double",
        ("a", 2, None),
        ("a", 1, 5.0),
        ("b", 1, 6.0),
    ).drop("id")
    assert collect_sorted_rows(deduplicate_by_key(df, "key", ["time"])) == [
        ("a", 2, None),
        ("b", 1, 6.0),
    ]
    assert collect_sorted_rows(deduplicate_by_key(df, "key", ["time"], last=False))[
        0
    ] == ("a", 1, 5.0)
