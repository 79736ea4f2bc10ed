"""Tests for column selection, role tagging and schema alignment."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pricewright.functions.sql import literal
from pricewright.operators.alignment import (
    align_intersect,
    align_to_template,
    align_union,
    fields_by_title,
    union_tables,
)
from pricewright.operators.columns import (
    drop_columns,
    filter_membership,
    select_columns,
    names_matching,
    numeric_names,
    make_safe_column_names,
    with_expressions,
)
from pricewright.operators.encode import OneHot
from pricewright.operators.roles import (
    cast_categorical,
    infer_roles,
    roles_of,
    set_roles,
    split_by_role,
)
from pricewright.operators.targets import split_target
from tests.support import INF, collect_sorted_rows, collect_column


@pytest.fixture
def mixed(table):
    return table(
        "`Lot.Area` double, lot_code int, zone string, is_new boolean",
        (1.5, 20, "RL", True),
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text() | st.floats(allow_nan=False) | st.integers(-(2**63), 2**63 - 1),
        min_size=20,
        max_size=20,
    )
)
def test_sql_literals_round_trip(spark, values):
    values = [*values, "${env:HOME}", "it's \\n", "--", "/* */", None, True]
    assert (
        list(spark.range(1).selectExpr([literal(value) for value in values]).first())
        == values
    )


def test_name_matching_is_literal_and_supports_case_sensitivity_and_inversion(mixed):
    assert names_matching(mixed, "LOT") == ["Lot.Area", "lot_code"]
    assert names_matching(mixed, "t.") == ["Lot.Area"]
    assert names_matching(mixed, "lot", ignore_case=False) == ["lot_code"]
    assert names_matching(mixed, "lot", invert=True) == ["id", "zone", "is_new"]


def test_booleans_and_categorical_codes_are_not_numeric(mixed):
    assert numeric_names(mixed, exclude=["id"]) == ["Lot.Area", "lot_code"]
    assert numeric_names(
        set_roles(mixed, {"lot_code": "categorical"}), invert=True
    ) == ["lot_code", "zone", "is_new"]


def test_select_columns_uses_requested_order_and_rejects_unknown_columns(mixed):
    assert select_columns(mixed, ["zone", "Lot.Area"]).columns == ["zone", "Lot.Area"]
    with pytest.raises(ValueError, match="street"):
        select_columns(mixed, ["zone", "street"])


def test_drop_columns_logs_unknown_columns_or_raises_when_strict(mixed, caplog):
    assert drop_columns(mixed, ["id", "street"]).columns == mixed.columns[1:]
    assert "street" in caplog.text
    with pytest.raises(ValueError, match="street"):
        drop_columns(mixed, ["id", "street"], strict=True)


def test_negated_membership_filter_returns_complement(table):
    sales = table("kind string", "WD", "wd", None, "New")
    assert collect_column(filter_membership(sales, "kind", ["WD", "New"]), "id") == [
        1,
        4,
    ]
    assert collect_column(
        filter_membership(sales, "kind", ["WD", "New"], negate=True), "id"
    ) == [2, 3]
    assert filter_membership(sales, "kind", [], negate=True).count() == 4


def test_infer_roles_preserves_existing_roles_unless_forced(mixed):
    tagged = set_roles(mixed, {"zone": "ordinal"})
    assert list(roles_of(infer_roles(tagged)).values()) == [
        *["continuous"] * 3,
        "ordinal",
        "categorical",
    ]
    forced_roles = roles_of(infer_roles(tagged, force=True, integers_as_ordinal=True))
    assert (forced_roles["zone"], forced_roles["lot_code"]) == (
        "categorical",
        "ordinal",
    )
    with pytest.raises(ValueError, match="decorative"):
        set_roles(mixed, {"zone": "decorative"})


def test_split_by_role_after_transform_and_parquet_round_trip(spark, mixed, tmp_path):
    doubled = with_expressions(
        infer_roles(cast_categorical(mixed, ["lot_code"])),
        {"Lot.Area": "2 * `Lot.Area`"},
    )
    doubled.write.parquet(str(tmp_path / "tagged"))
    dfs_by_role = split_by_role(spark.read.parquet(str(tmp_path / "tagged")), "id")
    assert collect_sorted_rows(dfs_by_role["continuous"]) == [(1, 3.0)]
    assert collect_sorted_rows(dfs_by_role["categorical"]) == [(1, "20", "RL", True)]


def test_case_insensitive_name_collisions_get_suffix():
    assert make_safe_column_names(["z=RL", "z=rl", "z=rl~2", "ID"], taken=["id"]) == [
        "z=RL",
        "z=rl~2",
        "z=rl~2~2",
        "ID~2",
    ]


def test_schema_alignment_by_template_union_and_intersection(table):
    left_df = table("a int, b int", (1, 2))
    right_df = table("c double, b int", (3.0, 4))
    assert align_to_template(right_df, left_df, fill=9).first().asDict() == {
        "id": 1,
        "c": 3.0,
        "b": 4,
        "a": 9,
    }
    assert [collect_sorted_rows(df) for df in align_union(left_df, right_df)] == [
        [(1, 1, 2, 0.0)],
        [(1, 0, 4, 3.0)],
    ]
    assert [collect_sorted_rows(df) for df in align_intersect(left_df, right_df)] == [
        [(1, 2)],
        [(1, 4)],
    ]


def test_alignment_of_one_hot_levels_is_case_sensitive(table):
    encoded = [
        OneHot(["z"]).fit(df).transform(df)
        for df in (table("z string", "RL", "rl"), table("z string", "rl"))
    ]
    _, right_df = align_union(*encoded)
    assert dict(zip(fields_by_title(right_df), right_df.first())) == {
        "id": 1,
        "z=RL": 0,
        "z=rl": 1,
    }
    assert collect_sorted_rows(align_intersect(*encoded)[0]) == [(1, 0), (2, 1)]


def test_union_keeps_duplicates_and_fills_missing_columns_with_null(table):
    union_df = union_tables(
        {"a": table("x int, y int", (1, 2)), "b": table("y int", 2)}
    )
    assert collect_sorted_rows(union_df) == [("a", 1, 1, 2), ("b", 1, None, 2)]


def test_split_target_separates_features_and_labels(table):
    sales = table("extras double, paid double", (10.0, 110.0), (INF, -1.0))
    features, labels = split_target(sales, "id", "paid", "extras")
    assert features.columns == ["id", "extras"]
    assert collect_sorted_rows(labels) == [
        pytest.approx((1, math.log(111), math.log(101))),
        (2, None, None),
    ]
    assert collect_sorted_rows(
        split_target(sales, "id", "paid", "extras", use_log=False).labels
    )[0] == (1, 110, 100)

    unlabelled = split_target(sales.drop("paid"), "id", "paid", "extras")
    assert unlabelled.labels is None and collect_sorted_rows(
        unlabelled.features
    ) == collect_sorted_rows(features)
