"""Tests for recoding, imputation, encoding and outlier handling."""

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml.linalg import SparseVector

from pricewright.operators.chained import ChainedImputer, ChainedImputerModel
from pricewright.operators.encode import OneHot, OneHotModel, multi_hot
from pricewright.operators.impute import Imputer, fill_constant
from pricewright.operators.outliers import drop_outliers, oversample_outliers
from pricewright.operators.recode import (
    RANK_SCHEMA,
    rank_maps_from_table,
    recode_column,
    recode_ranks,
)
from tests.brute_force import impute_chained_equations
from tests.support import INF, NAN, collect_sorted_rows, collect_column


def test_recode_preserves_unmapped_values_and_fills_missing(table):
    assert collect_column(
        recode_column(table("x bigint", 1, 2, 3, None), "x", {1: 9, 2: 9}), "x"
    ) == [9, 9, 3, None]
    assert collect_column(
        recode_column(table("x double", 1.0, NAN), "x", {1: 0.5}, fill=7), "x"
    ) == [0.5, 7]
    grades = table("x string", "Gd", "4", None)
    assert collect_column(recode_column(grades, "x", {"Gd": 3}, fill=0), "x") == [
        3,
        4,
        0,
    ]
    assert collect_column(
        recode_column(grades, "x", {"Gd": 3, "TA": "fair"}, make_numeric=False), "x"
    ) == ["3", "4", None]


def test_numeric_recode_raises_on_unmapped_text(table):
    with pytest.raises(PySparkException, match="x holds text.*Ex"):
        recode_column(table("x string", "Gd", "Ex"), "x", {"Gd": 3}).collect()


def test_strict_rank_recode_reports_column_and_unmapped_value(table):
    ranks = {"fence": {"Gd": 3}}
    assert collect_column(
        recode_ranks(table("fence string", "Gd", None), ranks, strict=True), "fence"
    ) == [3, None]
    with pytest.raises(PySparkException, match="fence has no rank for the value gd"):
        recode_ranks(
            table("fence string", "Gd", "gd"), ranks, fills={"fence": 0}, strict=True
        ).collect()


def test_rank_maps_reject_conflicting_ranks(table):
    with pytest.raises(ValueError, match="two ranks"):
        rank_maps_from_table(table(RANK_SCHEMA, ("a", "x", 1), ("a", "x", 2)))


def test_constant_fill_covers_all_numeric_columns_and_keeps_types(table):
    df = table("a double, b int, c string", (NAN, None, None), (-INF, 1, ""))
    filled = fill_constant(fill_constant(df))
    assert filled.dtypes == df.dtypes
    assert collect_sorted_rows(filled) == [(1, 0, 0, None), (2, -INF, 1, "")]


@pytest.mark.parametrize(
    ("strategy", "values", "fill"),
    [
        ("median", [1, 2, 3, 10], 2.5),
        ("approximate_median", [1, 2, 10], 2),
        ("mean", [1, 2, 3, 10], 4),
        ("most_frequent", [3, 3, 1, 1, 2], 1),
        ("zero", [5], 0),
    ],
)
def test_imputer_fill_value_per_strategy(table, strategy, values, fill):
    df = table("x bigint", *values, None)
    assert collect_column(Imputer(["x"], strategy).fit(df).transform(df), "x") == [
        *values,
        fill,
    ]


@pytest.mark.parametrize("strategy", ["mean", "median", "most_frequent"])
def test_imputer_reports_column_without_finite_values(table, strategy):
    df = table("full double, void double", (1.0, None), (2.0, INF))
    with pytest.raises(ValueError, match="in: void$"):
        Imputer(strategy=strategy).fit(df)
    assert Imputer(strategy=strategy, constants={"void": 0}).fit(df).fills["void"] == 0
    assert Imputer(strategy=strategy, allow_empty=True).fit(df).fills["void"] is None


def test_imputer_rejects_unknown_strategy(table):
    with pytest.raises(ValueError, match="guess"):
        Imputer(strategy="guess").fit(table("x double"))


@pytest.fixture(scope="module")
def gappy_values():
    rng = np.random.default_rng(1)
    values = rng.normal(size=(120, 3)) @ rng.normal(size=(3, 3)) + [0, 2000, -5]
    values[rng.random(values.shape) < 0.2] = np.nan
    values[0], values[1, 0] = np.nan, np.inf
    return values


@pytest.mark.parametrize(
    "max_collected_bytes", [2**20, 0], ids=["collected", "distributed"]
)
def test_chained_imputation_matches_reference(table, gappy_values, max_collected_bytes):
    df = table("a double, b double, c double", *map(tuple, gappy_values))
    model = ChainedImputer(
        ["a", "b", "c"], "id", 9, 3, max_collected_bytes=max_collected_bytes
    ).fit(df)
    np.testing.assert_allclose(
        collect_sorted_rows(model.transform(df), *"abc"),
        impute_chained_equations(gappy_values, 9, 3),
    )


def test_random_draws_depend_on_seed_but_not_partitioning_or_save_load(
    table, gappy_values, tmp_path
):
    df = table("a double, b double, c double", *map(tuple, gappy_values))
    model, other_seed_model = (
        ChainedImputer(["a", "b", "c"], "id", random_draws=True, seed=seed).fit(df)
        for seed in (0, 1)
    )
    model.save(str(tmp_path / "chain"))
    draws = sorted(model.draws(df).collect())
    assert draws == sorted(
        ChainedImputerModel.load(str(tmp_path / "chain"))
        .draws(df.repartition(3))
        .collect()
    )
    assert draws != sorted(other_seed_model.draws(df).collect())


def test_chained_imputation_preserves_complete_data_and_rejects_all_null_columns(table):
    complete = table("a double, b double", (1.0, 2.0), (3.0, 5.0))
    assert collect_sorted_rows(
        ChainedImputer(["a", "b"], "id").fit(complete).transform(complete)
    ) == collect_sorted_rows(complete)
    with pytest.raises(ValueError, match="in: b$"):
        ChainedImputer(["a", "b"], "id").fit(table("a double, b double", (1.0, None)))


@pytest.mark.parametrize("max_inline_levels", [100, 2], ids=["inline", "joined"])
def test_saved_one_hot_model_orders_levels_and_encodes_new_data(
    table, tmp_path, max_inline_levels
):
    train_df = table(
        "code bigint, zone string", (120, "b"), (20, "B"), (-3, "C (all)"), (None, None)
    )
    OneHot(["code", "zone"], max_inline_levels).fit(train_df).save(
        str(tmp_path / "encoder")
    )
    encoder = OneHotModel.load(str(tmp_path / "encoder"))
    levels = ["-3", "20", "120", "B", "C (all)", "b"]
    assert collect_sorted_rows(encoder.indicators, "indicator_no", "level") == list(
        enumerate(levels)
    )
    scoring_df = table(
        "code bigint, zone string", (20, "b"), (7, "B"), (None, "unseen")
    )
    assert collect_column(encoder.with_positions(scoring_df, "id"), "positions") == [
        [1, 5],
        [3],
        [],
    ]


def test_one_hot_indicator_columns(table):
    zones = table("zone string, size double", ("1.5 R&D", NAN), (None, 2.5))
    encoded = OneHot(["zone", "size"]).fit(zones).transform(zones)
    assert encoded.columns == [
        "id",
        "zone=1.5 R&D",
        "size=2.5",
    ] and collect_sorted_rows(encoded) == [(1, 1, 0), (2, 0, 1)]
    join_encoded = (
        OneHot(["zone", "size"], max_inline_levels=1).fit(zones).transform(zones)
    )
    assert join_encoded.schema == encoded.schema and collect_sorted_rows(
        join_encoded
    ) == collect_sorted_rows(encoded)


def test_multi_hot_vectors(table):
    encoded = multi_hot(
        table("ids array<int>", [3, 0, 3, 4, -1, None], None), "ids", size=4
    )
    assert collect_sorted_rows(encoded, "vector", "n_ignored") == [
        (SparseVector(4, {0: 1, 3: 1}), 3),
        (SparseVector(4, {}), 0),
    ]


def test_outlier_bounds_are_inclusive_and_use_sample_stddev(table):
    df = table("x double", -1.0, 0.0, 1.0, None)
    assert collect_column(drop_outliers(df, "x", deviations=1), "id") == [1, 2, 3]
    assert collect_column(drop_outliers(df, "x", deviations=0.99), "id") == [2]
    assert collect_column(oversample_outliers(df, "x", deviations=0.99), "id") == [
        1,
        1,
        2,
        3,
        3,
        4,
    ]


def test_drop_outliers_keeps_constant_values_and_drops_single_observation(table):
    assert drop_outliers(table("x double", *[0.1] * 30), "x").count() == 30
    assert drop_outliers(table("x double", 0.1, None), "x", "2 * x").count() == 0
