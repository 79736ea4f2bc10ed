"""Tests for invalid value checks and column distribution edge cases."""

import pytest

from pricewright.operators.correlation import correlation_matrix
from pricewright.operators.distributions import (
    density_curves,
    histograms,
    joint_histogram,
)
from pricewright.operators.profile import (
    approximate_level_counts,
    assert_finite,
    drop_sparse_columns,
    invalid_columns,
    invalid_rows,
    select_invalid_columns,
    skewed_columns,
)
from tests.support import INF, NAN, collect_sorted_rows, collect_column


@pytest.fixture
def faulty(table):
    schema = "fine int, gap double, huge double, below double"
    return table(schema, (1, NAN, 1.0, 1.0), (1, 1.0, INF, 1.0), (1, 1.0, 1.0, -9.0))


def test_infinite_and_negative_checks_can_be_disabled(faulty):
    assert collect_column(invalid_columns(faulty), "column_name") == [
        "below",
        "gap",
        "huge",
    ]
    assert collect_column(invalid_columns(faulty, negative=False), "column_name") == [
        "gap",
        "huge",
    ]
    assert select_invalid_columns(faulty, "id", infinite=False).columns == [
        "id",
        "gap",
        "below",
    ]


def test_invalid_rows_does_not_flag_infinity_alone(faulty):
    invalid_df = invalid_rows(faulty, "id")
    assert collect_sorted_rows(
        invalid_df, "id", "missing_columns", "negative_columns"
    ) == [(1, "gap", ""), (3, "", "below")]
    assert collect_column(invalid_rows(faulty, "id", negative=False), "id") == [1]


def test_assert_finite_reports_invalid_columns(faulty):
    with pytest.raises(ValueError, match="in: gap, huge$"):
        assert_finite(faulty)
    assert_finite(faulty, ["fine", "below"])
    assert_finite(faulty.limit(0))


def test_sparse_columns_are_dropped_only_above_threshold(table):
    df = table("borderline string, sparse double", ("", None), *[(None, NAN)] * 4)
    pruned_df = drop_sparse_columns(df).table
    assert pruned_df.columns == ["id", "borderline"] and pruned_df.count() == 5


def test_skewed_columns_reports_only_positive_population_skewness(table):
    df = table("up double, down double", *((x, -x) for x in (1.0, 2.0, 3.0, 10.0)))
    assert collect_sorted_rows(skewed_columns(df, ["up", "down"])) == [
        ("up", 4, pytest.approx(1.018234))
    ]


@pytest.fixture
def degenerate(table):
    return table(
        "same double, void double, varied double",
        (0.1, None, 1.0),
        (0.1, NAN, 2.0),
        (0.1, INF, 4.0),
    )


def test_correlation_is_null_for_constant_and_empty_columns(degenerate):
    correlations = correlation_matrix(degenerate, degenerate.columns[1:]).filter(
        "right_column = 'varied'"
    )
    assert collect_sorted_rows(correlations, "n_pairs", "pearson_r") == [
        (3, None),
        (3, pytest.approx(1)),
        (0, None),
    ]


def test_constant_column_has_one_bin_and_no_density_curve(degenerate):
    assert collect_sorted_rows(histograms(degenerate, ["same", "void"])) == [
        ("same", 0, 0.1, 0.1, 3, None)
    ]
    assert density_curves(degenerate, ["same", "void"]).count() == 0
    assert set(
        collect_sorted_rows(
            joint_histogram(degenerate, "same", "varied"), "x_bin", "pearson_r"
        )
    ) == {(-1, None), (0, None)}
    assert joint_histogram(degenerate, "void", "varied").count() == 0


def test_level_counts_for_all_null_and_high_cardinality_columns(spark):
    df = spark.range(200_000).selectExpr(
        "id", "string(NULL) AS void", "IF(id < 9, 0D, -0D) AS zero"
    )
    counts = collect_sorted_rows(approximate_level_counts(df))
    assert counts == [
        ("id", 200_000, pytest.approx(200_000, rel=0.03)),
        ("void", 0, 0),
        ("zero", 200_000, 1),
    ]
