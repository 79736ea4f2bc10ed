"""Tests for exact quantiles, row numbering and fold assignment."""

import numpy as np
import pytest

from pricewright.operators import quantiles
from pricewright.operators.quantiles import (
    order_statistics,
    summarize_columns,
    summarize_leave_one_group_out,
)
from pricewright.operators.splits import Folds, add_row_numbers, split_first_rows
from tests.support import (
    INF,
    NAN,
    count_jobs,
    physical_plan,
    collect_sorted_rows,
    collect_column,
)

QUANTILE_PROBABILITIES = (0, 0.1, 0.25, 0.5, 0.9, 1)


@pytest.fixture(scope="module")
def awkward(spark):
    """Build columns that need multiple passes: high cardinality, a dense cluster, extreme magnitudes and a heavy hitter."""
    return spark.range(0, 60_001, numPartitions=40).selectExpr(
        "id",
        "randn(1) AS smooth",
        "IF(id % 4 = 0, randn(2) * 1e12, 1e9 + rand(3)) AS clustered",
        "signum(randn(4)) * exp(randn(5) * 60) AS extreme",
        "IF(id % 3 = 0, IF(id % 2 = 0, 0D, -0D), randn(6) + 1) AS frequent",
    )


@pytest.mark.parametrize("max_buckets", [quantiles.MAX_BUCKETS, 64])
def test_quantiles_are_exact(awkward, monkeypatch, max_buckets):
    monkeypatch.setattr(quantiles, "MAX_BUCKETS", max_buckets)
    pdf = awkward.toPandas()
    for name, summary in summarize_columns(
        awkward, awkward.columns, QUANTILE_PROBABILITIES
    ).items():
        np.testing.assert_allclose(
            summary.quantiles,
            np.quantile(pdf[name], QUANTILE_PROBABILITIES),
            rtol=1e-15,
        )
        assert (summary.mean_value, summary.std_value) == pytest.approx(
            (pdf[name].mean(), pdf[name].std(ddof=0))
        )


def test_approximate_quantiles_run_in_single_pass(spark, awkward):
    summaries = {}
    assert (
        count_jobs(
            spark,
            lambda: summaries.update(
                summarize_columns(awkward, ["smooth"], [0.3], 0.001)
            ),
        )
        == 1
    )
    assert (
        awkward.toPandas().smooth <= summaries["smooth"].quantiles[0]
    ).mean() == pytest.approx(0.3, abs=0.001)


def test_leave_one_group_out_medians_are_exact(awkward):
    pdf = awkward.toPandas()
    for group, summaries in summarize_leave_one_group_out(
        awkward, ["clustered"], [0.5], "id % 3"
    ).items():
        assert summaries["clustered"].quantiles == (
            pdf.clustered[pdf.id % 3 != group].median(),
        )


def test_summary_uses_only_finite_values(table):
    summaries = summarize_columns(
        table("a double, b double", (1.0, NAN), (INF, None), (4.0, -INF)),
        ["a", "b"],
        [0.5],
    )
    assert [(s.n_values, s.n_missing, s.quantiles) for s in summaries.values()] == [
        (2, 1, (2.5,)),
        (0, 3, (None,)),
    ]
    assert summarize_columns(table("a double"), ["a"], [0.5])["a"].quantiles == (None,)


def test_post_imputation_statistics_are_derived_from_summary(table):
    imputed = summarize_columns(table("x double", 1.0, 4.0, None, None), ["x"], [])[
        "x"
    ].filled_with(9.0)
    assert (imputed.mean_value, imputed.std_value, imputed.max_value) == pytest.approx(
        (5.75, np.std([1, 4, 9, 9]), 9)
    )


def test_order_statistics_are_exact_beyond_double_precision(spark):
    keys = spark.range(2**62, 2**62 + 50_000).union(spark.range(-3, 0))
    assert order_statistics(keys, "id", lambda n: [1, 12_348, n - 1]) == [
        -2,
        2**62 + 12_345,
        2**62 + 49_999,
    ]


def test_folds_are_contiguous_with_remainder_in_first_folds(table):
    df = table("key bigint", 50, -4, 7, 8, 1000, 9, 3).drop("id")
    folds = Folds.of(df, "key", 3)
    assert collect_column(df.selectExpr("key", f"{folds.fold_no} AS fold"), "fold") == [
        1,
        1,
        1,
        2,
        2,
        3,
        3,
    ]
    assert [collect_column(split_df, "key") for split_df in folds.split(df, 2)] == [
        [-4, 3, 7, 50, 1000],
        [8, 9],
    ]
    with pytest.raises(ValueError, match="7 rows cannot be cut into 8 folds"):
        Folds.of(df, "key", 8)


@pytest.mark.parametrize(("count", "first"), [(0, []), (2, [3, 5]), (9, [3, 5, 8])])
def test_split_first_rows_holds_out_lowest_keys(table, count, first):
    validation_df, train_df = split_first_rows(
        table("key bigint", 8, 3, 5).drop("id"), "key", count
    )
    assert collect_column(
        validation_df, "key"
    ) == first and train_df.count() == 3 - len(first)


def test_add_row_numbers_avoids_single_partition(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        numbered_df, count = add_row_numbers(
            spark.range(1000).selectExpr("id * 7919 % 1000 AS key"), ["key"]
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert count == 1000 and collect_sorted_rows(numbered_df) == [
        (key, key + 1) for key in range(1000)
    ]
    assert len(numbered_df.inputFiles()) > 1 and "SinglePartition" not in physical_plan(
        numbered_df
    )
    assert add_row_numbers(spark.range(0), ["id"])[0].count() == 0
