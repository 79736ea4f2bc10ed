"""Tests for feature transforms, scalers, interactions, recipes and feature selection."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.ml import Pipeline, PipelineModel

from pricewright.operators.cells import ColumnStatistics
from pricewright.operators.chi_squared import ChiSquaredSelector
from pricewright.operators.impute import Imputer
from pricewright.operators.interactions import Interactions, add_interaction
from pricewright.operators.pca import PrincipalComponents
from pricewright.operators.quantiles import summarize_columns
from pricewright.operators.recipe_arrays import is_provably_finite
from pricewright.operators.recipe_features import RecipeFeatures, RecipeModel
from pricewright.operators.recipes import (
    ALL_FORMS,
    Operand,
    Recipe,
    form_recipes,
    recipes_from_table,
    recipes_to_table,
)
from pricewright.operators.scale import SCALER_KINDS, Scaler, ScalerModel
from pricewright.operators.transforms import add_forms, transform_columns
from tests.support import INF, count_jobs, collect_sorted_rows, collect_column


@pytest.fixture
def pair(table):
    return table("a bigint, b bigint", (1, 3), (2, 4))


def test_transforms_return_null_outside_their_domain(table):
    df = table("x double", -2.0, -1.0, 0.0, 3.0, 1e200, INF)
    transformed = add_forms(df, ["x"], ["log", "inverse", "root", "quadratic"])
    assert collect_column(transformed, "x_log")[:4] == [
        None,
        None,
        0,
        pytest.approx(math.log(4)),
    ]
    assert collect_column(transformed, "x_inverse") == [
        None,
        None,
        1,
        0.25,
        1e-200,
        None,
    ]
    assert collect_column(transformed, "x_root") == [
        None,
        None,
        0,
        math.sqrt(3),
        1e100,
        None,
    ]
    assert collect_column(transformed, "x_quadratic") == [4, 1, 0, 9, None, None]


def test_powers_of_int_columns_do_not_overflow(table):
    assert collect_column(
        add_forms(table("x int", 100_000), ["x"], ["cubic"]), "x_cubic"
    ) == [1e15]


def test_transform_columns_replace_and_rename_options(pair):
    assert collect_sorted_rows(
        transform_columns(pair, ["a", "b"], "quadratic").table
    ) == [(1, 1, 3, 1, 9), (2, 2, 4, 4, 16)]
    assert transform_columns(pair, ["a"], "log", replace=True).table.columns == [
        "id",
        "b",
        "a_log",
    ]
    assert (
        transform_columns(pair, ["a"], "log", replace=True, rename=False).table.columns
        == pair.columns
    )
    with pytest.warns(UserWarning, match="renamed"):
        assert (
            "a_log" in transform_columns(pair, ["a"], "log", rename=False).table.columns
        )


@pytest.mark.parametrize("kind", ["sine", None])
def test_transform_rejects_unknown_or_missing_kind(pair, kind):
    with pytest.raises(ValueError, match=kind or "Give a kind"):
        transform_columns(pair, ["a"], kind)


def test_transform_reuses_fitted_scaler_and_rejects_kind_mismatch(pair, table):
    scaled, scaler = transform_columns(pair, ["a", "b"], "normal", replace=True)
    assert collect_sorted_rows(scaled) == [(1, -1, -1), (2, 1, 1)]
    for kind in (None, "normal"):
        assert collect_column(
            transform_columns(table("a int", 4), ["a"], kind, scaler=scaler).table,
            "a_normal",
        ) == [5]
    with pytest.raises(ValueError, match="scale01"):
        transform_columns(pair, ["a"], "scale01", scaler=scaler)


@pytest.mark.parametrize("kind", ["normal", "scale01"])
def test_scaler_handles_constant_and_all_null_columns(table, kind):
    scaler = Scaler(["same", "void"], kind).fit(
        table("same double, void double", *[(0.1, None)] * 23)
    )
    scoring_df = table("same double, void double", (0.1, 1.0), (1.1, 2.0))
    assert collect_sorted_rows(scaler.transform(scoring_df)) == [
        (1, 0, None),
        (2, 1, None),
    ]


def test_pairwise_operations(pair):
    differences = transform_columns(
        pair, ["a", "b"], "subtract", symmetric=False, replace=True
    ).table
    assert differences.first().asDict() == {
        "id": 1,
        "a_subtract_b": -2,
        "b_subtract_a": 2,
    }
    interaction_columns = (
        Interactions(["a", "b"], reverse_differences=True)
        .fit(pair)
        .transform(pair)
        .columns[3:]
    )
    assert interaction_columns == [
        "a_add_b",
        "a_subtract_b",
        "b_subtract_a",
        "a_multiply_b",
        "a_divide_b",
        "b_divide_a",
    ]
    assert collect_column(add_interaction(pair, "a", "*", "b"), "a_multiply_b") == [
        3,
        8,
    ]
    with pytest.warns(UserWarning, match="once"):
        assert len(Interactions(["a", "b", "a"], ["+"]).fit(pair).candidates) == 1


@pytest.mark.parametrize("bad", [0.0, None, INF])
def test_ratio_feature_is_rejected_if_any_row_is_invalid(table, bad):
    df = table("a double, b double", (1.0, 2.0), (1.0, bad))
    assert add_interaction(df, "a", "/", "b").columns == df.columns
    assert Interactions(["a", "b"], ["divide"]).fit(df).candidates[0].n_bad == 1


def test_recipe_combines_two_transformed_operands(pair):
    recipe = Recipe.of(Operand("a", "quadratic"), "multiply", Operand("b", "cubic"))
    assert collect_column(
        RecipeFeatures([recipe]).fit(pair).transform(pair), "quadratic(a)*cubic(b)"
    ) == [27, 256]


def test_recipe_replaces_existing_column_case_insensitively(pair):
    transformed = (
        RecipeFeatures([Recipe("A", Operand("a", "cubic"))]).fit(pair).transform(pair)
    )
    assert transformed.columns == ["id", "b", "A"] and collect_column(
        transformed, "A"
    ) == [1, 8]


def test_invalid_rows_reject_recipes_at_fit_and_yield_null_at_transform(table, caplog):
    a = Operand("a")
    b = Operand("b")
    log_a = Operand("a", "log")
    normal_b = Operand("b", "normal")
    recipes = [
        Recipe.of(a, "/", b),
        Recipe.of(b, "/", a),
        Recipe.of(a, "/", normal_b),
        Recipe.of(log_a),
    ]
    model = RecipeFeatures(recipes).fit(
        table("a double, b double", (-1.0, 1.0), (0.0, 2.0), (1.0, 3.0))
    )
    assert model.rejected == ["b/a", "a/normal(b)", "log(a)"] and "b/a" in caplog.text
    assert collect_column(
        model.transform(table("a double, b double", (1.0, 0.0), (1.0, 4.0))), "a/b"
    ) == [None, 0.25]
    with pytest.raises(ValueError, match="b/a"):
        RecipeFeatures(recipes, strict=True).fit(
            table("a double, b double", (0.0, 1.0))
        )


def test_fit_scans_rows_only_for_recipes_not_provably_finite(spark, table):
    def count_ratio_fit_jobs(form: str, *values: float) -> int:
        df = table("b double", *values)
        recipe = Recipe.of(Operand("b"), "divide", Operand("b", form))
        estimator = RecipeFeatures([recipe], known=summarize_columns(df, ["b"], []))
        return count_jobs(spark, lambda: estimator.fit(df))

    assert (
        count_ratio_fit_jobs("root", 0.5, 2.0)
        == count_ratio_fit_jobs("normal", 0.0, 1.0)
        == 0
    )
    assert (
        count_ratio_fit_jobs("normal", 0.5, 2.0)
        == count_ratio_fit_jobs("normal", 0.0, 2.0)
        == 1
    )


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.integers(-3, 3) | st.floats(-1e150, 1e150), min_size=1, max_size=4),
    st.sampled_from(ALL_FORMS),
    st.sampled_from("+-*/"),
    st.sampled_from(ALL_FORMS),
)
def test_provably_finite_recipe_produces_finite_values(
    values, left_form, operation, right_form
):
    x = np.array(values, dtype=float)
    statistics = {
        "x": ColumnStatistics(
            0, len(x), x.mean(), x.std(), x.min(), x.max(), is_whole=all(x % 1 == 0)
        )
    }
    scalers = {
        kind: ScalerModel.from_statistics(kind, statistics) for kind in SCALER_KINDS
    }
    recipe = Recipe.of(Operand("x", left_form), operation, Operand("x", right_form))
    if is_provably_finite(recipe, statistics, scalers):
        with np.errstate(all="ignore"):
            assert np.isfinite(
                RecipeModel([recipe], scalers).vectorized()[1](x[:, None])
            ).all()


def test_sql_and_vectorized_recipe_results_match(table):
    df = table(
        "x double, zone string, is_new boolean",
        (0.5, "a=b", True),
        (2.0, None, False),
        (7.0, "c", True),
    )
    interaction_recipes = [
        Recipe.of(Operand("x", "log"), op, Operand.named("zone=a=b", "normal"))
        for op in "+-*/"
    ]
    model = RecipeFeatures(
        [*form_recipes(["x", "is_new"], ALL_FORMS), *interaction_recipes]
    ).fit(df)
    operands, compute_features = model.vectorized()
    sql_features = np.array(model.select(df, []).collect())
    np.testing.assert_allclose(
        compute_features(np.vstack(df.selectExpr(operands).collect()).astype(float)),
        sql_features,
        rtol=1e-14,
    )
    weights = np.arange(sql_features.shape[1], dtype=float)
    np.testing.assert_allclose(
        np.ravel(df.select(model.weighted_sum(weights)).collect()),
        sql_features @ weights,
    )


def test_recipes_round_trip_through_table_and_report_invalid_inputs(spark):
    recipes = [
        Recipe("f1", Operand("a", "log")),
        Recipe("f2", Operand.named("z=C (all)"), "divide", Operand("b")),
    ]
    assert recipes_from_table(recipes_to_table(spark, recipes)) == recipes
    with pytest.raises(ValueError, match="sine"):
        Operand("a", "sine")
    with pytest.raises(ValueError, match="modulo"):
        Recipe("f", Operand("a"), "modulo", Operand("b"))
    with pytest.raises(ValueError, match="lacks the columns: a"):
        RecipeFeatures(recipes[:1]).fit(spark.range(1))


def test_chi_squared_selector_drops_unselected_features(table):
    df = table(
        "flat double, telling double, zero double, y string",
        (1.0, 4.0, 0.0, "p"),
        (1.0, -9.0, None, "q"),
    )
    assert ChiSquaredSelector(["flat", "telling", "zero"], "y").fit(df).scores == {
        "telling": 4,
        "flat": 0,
    }
    model = ChiSquaredSelector(["flat", "telling", "zero"], "y", count=1).fit(df)
    assert model.transform(df).columns == ["id", "telling", "y"]
    assert model.select(df, keep=["id"]).columns == ["id", "telling"]


def test_stages_work_in_saved_pipeline(table, tmp_path):
    df = table("a double, b double", (0.0, 0.0), (None, 2.0), (4.0, 4.0))
    stages = [
        Imputer(["a", "b"]),
        Scaler(["a", "b"], "scale01"),
        PrincipalComponents(["a", "b"], count=1),
    ]
    Pipeline(stages=stages).fit(df).save(str(tmp_path / "pipeline"))
    scores = collect_column(
        PipelineModel.load(str(tmp_path / "pipeline")).transform(df), "pc01"
    )
    assert scores == pytest.approx([-math.sqrt(0.5), 0, math.sqrt(0.5)])


def test_save_does_not_overwrite_and_load_validates_model_type(pair, tmp_path):
    imputer = Imputer().fit(pair)
    imputer.save(str(tmp_path / "imputer"))
    with pytest.raises(FileExistsError):
        imputer.save(str(tmp_path / "imputer"))
    with pytest.raises(TypeError, match="ImputerModel"):
        ScalerModel.load(str(tmp_path / "imputer"))
