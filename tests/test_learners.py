"""Tests for learners, cross-validation, error metrics and feature selection."""

import math

import numpy as np
import pytest
from pyspark.ml import Pipeline

from pricewright.learners import LEARNERS, make_learner
from pricewright.learners.base import Regressor
from pricewright.learners.level_effects import LeastSquaresWithLevels
from pricewright.learners.linear import (
    ElasticNet,
    LassoCV,
    LeastSquares,
    StochasticGradient,
)
from pricewright.learners.selection import select_interactions
from pricewright.learners.validation import cross_validate
from pricewright.operators.least_squares import penalized_weights
from pricewright.operators.metrics import rmse, worst_predictions
from pricewright.operators.recipe_features import RecipeFeatures
from pricewright.operators.recipes import form_recipes
from pricewright.operators.scale import Scaler
from pricewright.operators.splits import Folds
from tests.brute_force import consecutive_folds, rms
from tests.support import (
    SMALL_ENSEMBLE_PARAMS,
    NAN,
    count_jobs,
    collect_sorted_rows,
    collect_column,
)


@pytest.fixture(scope="module")
def sample(spark):
    keys = spark.range(0, 1500, numPartitions=3)
    features = keys.selectExpr(
        "id", "randn(1) AS a", "randn(2) AS `b.c`", "randn(3) AS noise"
    )
    return features.selectExpr(
        "*", "5 + 2 * a - `b.c` + randn(4) / 10 AS label"
    ).cache()


@pytest.mark.parametrize("name", LEARNERS)
def test_saved_model_beats_mean_baseline_and_resolves_features_by_name(
    sample, table, tmp_path, name
):
    train_df = sample.filter("id % 5 != 0")
    holdout_df = sample.filter("id % 5 = 0")
    fitted = make_learner(name, **SMALL_ENSEMBLE_PARAMS.get(name, {})).fit(train_df)
    fitted.save(str(tmp_path / "model"))
    loaded = Regressor.load(str(tmp_path / "model"))
    assert loaded.features == ["a", "b.c", "noise"]
    assert rmse(loaded.transform(holdout_df), "label", "prediction") < 0.75 * math.sqrt(
        5
    )

    reordered_df = table(
        "noise double, extra string, `b.c` double, a double",
        (0.0, "x", 1.0, 1.0),
        (None, "x", 1.0, 1.0),
    )
    predictions = collect_column(loaded.transform(reordered_df), "prediction")
    assert (
        predictions
        == collect_column(fitted.transform(reordered_df), "prediction")
        == [pytest.approx(6, abs=1.5), None]
    )
    with pytest.raises(ValueError, match="lacks the columns: noise"):
        loaded.transform(reordered_df.drop("noise"))


@pytest.mark.parametrize("name", ["ols", "poly_svr", "random_forest"])
def test_fit_rejects_nan_features_and_empty_input(table, name):
    with pytest.raises(ValueError, match="in: b$"):
        make_learner(name).fit(
            table("a double, b double, label double", (1.0, NAN, 1.0), (2.0, 1.0, 2.0))
        )
    with pytest.raises(ValueError, match="no rows"):
        make_learner(name).fit(table("a double, label double"))


def test_make_learner_rejects_unknown_name():
    with pytest.raises(ValueError, match="crystal_ball"):
        make_learner("crystal_ball")


def test_features_exclude_key_and_ignored_columns(sample):
    assert LeastSquares(features=["id", "a", "noise"], ignore=["noise"]).fit(
        sample
    ).features == ["a"]


def test_least_squares_handles_constant_collinear_and_badly_scaled_features(sample):
    ill_conditioned_df = sample.selectExpr(
        "label",
        "0.1D AS same",
        "a * 1e9 AS big",
        "a + 1e6 AS shifted",
        "`b.c` / 1e9 AS tiny",
    )
    model = LeastSquares().fit(ill_conditioned_df)
    assert model.weights[0] == 0
    assert model.train_rmse == pytest.approx(
        LeastSquares(features=["a", "b.c"]).fit(sample).train_rmse
    )
    assert model.train_rmse == pytest.approx(
        rmse(model.transform(ill_conditioned_df), "label", "prediction")
    )


@pytest.mark.parametrize("seed", range(20))
def test_penalized_weights_satisfy_kkt_conditions(seed):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(30, 25)) * 10.0 ** rng.integers(-2, 3, 25)
    features = np.column_stack([base, base[:, :5], base[:, :15] + base[:, 10:]])
    covariance = np.cov(np.column_stack([features, rng.normal(size=30)]).T, bias=True)
    l1 = np.full(45, 10.0 ** rng.integers(-4, 0))
    l2 = np.full(45, seed % 2 * 0.01)
    weights = penalized_weights(covariance[:-1, :-1], covariance[-1, :-1], l1, l2)
    neg_gradient = covariance[-1, :-1] - covariance[:-1, :-1] @ weights - l2 * weights
    assert (np.abs(neg_gradient) <= l1 + 1e-6).all()
    np.testing.assert_allclose(
        neg_gradient[weights != 0], (l1 * np.sign(weights))[weights != 0], atol=1e-6
    )


def test_lasso_selects_features_and_prefers_larger_alpha_on_ties(sample):
    assert LassoCV(alphas=[0.05, 0.5]).fit(sample).kept_features == ["a", "b.c"]
    assert LassoCV(alphas=[50, 90]).fit(sample).alpha == 90


def test_sgd_depends_on_seed_but_not_partitioning(sample):
    weights = StochasticGradient().fit(sample).weights
    np.testing.assert_allclose(
        StochasticGradient().fit(sample.repartition(5)).weights, weights, rtol=1e-9
    )
    assert not np.allclose(
        StochasticGradient(seed=1).fit(sample).weights, weights, rtol=1e-9, atol=0
    )


def dual_svr_objective(
    kernel: np.ndarray, labels: np.ndarray, cost: float = 1000, epsilon: float = 0.1
) -> float:
    """Solve the SVR dual with a barrier method and return a lower bound on the optimum, tight to six digits."""
    signs = np.repeat([1.0, -1.0], len(labels))
    hessian = np.tile(kernel, (2, 2)) * np.outer(signs, signs)
    linear_term = signs * np.tile(labels, 2) - epsilon
    alphas = np.full(len(signs), cost / 2)
    for barrier in np.geomspace(1e3, 1e-9, 80):
        gradient = (
            linear_term
            - hessian @ alphas
            + barrier * (1 / alphas - 1 / (cost - alphas))
        )
        barrier_hessian = hessian + np.diag(
            barrier * (1 / alphas**2 + 1 / (cost - alphas) ** 2)
        )
        unconstrained_step, correction = np.linalg.solve(
            barrier_hessian, np.column_stack([gradient, signs])
        ).T
        step = unconstrained_step - correction * (signs @ unconstrained_step) / (
            signs @ correction
        )
        alphas += step / max(
            1, np.maximum(-step / alphas, step / (cost - alphas)).max() / 0.95
        )
    return linear_term @ alphas - alphas @ hessian @ alphas / 2


def test_small_training_set_is_repartitioned_to_default_parallelism(spark, sample):
    packed_df = make_learner("random_forest").pack(sample.coalesce(1))
    assert packed_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism


def test_cross_validation_with_one_row_per_fold(table):
    df = table("x bigint, label double", (3, 1.0), (4, 6.0))
    assert ElasticNet().cross_validate(
        df, Folds.of(df, "id", 2)
    ).mean_rmse == pytest.approx(5)


def test_single_pass_cross_validation_matches_refitting(spark, sample):
    folds = Folds.of(sample, "id", 4)
    refitted = cross_validate(
        Pipeline(stages=[Scaler(["a"]), LeastSquares()]), sample, folds, "label"
    )
    single_pass = LeastSquares().cross_validate(sample, folds, refit=True)
    assert (
        count_jobs(
            spark, lambda: LeastSquares().cross_validate(sample, folds, refit=True)
        )
        == 1
    )
    np.testing.assert_allclose(
        collect_sorted_rows(single_pass.report(spark)),
        collect_sorted_rows(refitted.report(spark)),
    )
    np.testing.assert_allclose(
        *(
            collect_column(result.out_of_fold(sample), "prediction")
            for result in (single_pass, refitted)
        )
    )
    np.testing.assert_allclose(
        single_pass.model.weights, LeastSquares().fit(sample).weights
    )


def test_error_metrics(table):
    df = table("guess bigint, truth double", (3, 1.0), (4, 6.0), (None, 1.0))
    assert rmse(df, "truth", "guess") == 2
    assert rmse(df, "truth", "guess", take_log=True) == pytest.approx(
        rms(np.log([4 / 2, 5 / 7]))
    )
    assert collect_column(
        worst_predictions(df, "truth", "guess", "id", top=1), "id"
    ) == [1]


def test_fit_is_exact_when_levels_are_nearly_collinear_with_feature(table):
    rng = np.random.default_rng(0)
    zones = rng.integers(8, size=200)
    kinds = rng.integers(3, size=200)
    size_residuals = rng.normal(size=200) / 100
    sizes = zones + size_residuals
    labels = 50 * size_residuals + zones % 3 + kinds + rng.normal(size=200) / 100
    columns = (column.tolist() for column in (zones, kinds, sizes, labels))
    df = table("zone long, kind long, size double, label double", *zip(*columns))
    level_rows = [
        *(("zone", str(zone)) for zone in range(1, 8)),
        ("kind", "1"),
        ("kind", "2"),
    ]
    levels = table("column_name string, level string", *level_rows).drop("id")
    recipes = RecipeFeatures(form_recipes(["size"], ["plain"])).fit(df)
    model = LeastSquaresWithLevels(
        recipes=recipes, levels=levels, key="id", label="label"
    ).fit(df)

    design_matrix = np.column_stack([sizes, np.eye(8)[zones], np.eye(3)[kinds]])
    predictions = [
        value
        for _, value in sorted(
            collect_sorted_rows(
                model.transform(recipes.transform(df)), "id", "prediction"
            )
        )
    ]
    assert predictions == pytest.approx(
        design_matrix @ np.linalg.lstsq(design_matrix, labels)[0], abs=1e-6
    )


@pytest.fixture(scope="module")
def planted(spark):
    features = spark.range(2000).selectExpr(
        "id", *(f"1 + 3 * rand({n}00) AS {name}" for n, name in enumerate("abcde"))
    )
    return features.selectExpr(
        "*", "a * b + 4 * c / d + randn(9) / 100 AS label"
    ).cache()


def test_select_interactions_recovers_true_interactions(planted):
    model, selected = select_interactions(planted, list("abcde"), "label")
    assert {"a*b", "c/d"} <= {
        recipe.name for recipe in selected
    } and model.train_rmse < 0.02
