"""Test queries with no SQL equivalent against in-memory reference implementations or their accuracy guarantees."""

from itertools import product

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from pricewright.houses.schema import (
    CODE_COLUMNS,
    ORDINAL_COLUMNS,
    MEASURE_COLUMNS,
    NOMINAL_COLUMNS,
)
from pricewright.plans.catalog import QUERIES
from pricewright.plans.common_sql import AMOUNTS, FLAGS, LATEST_RECORDS
from pricewright.plans.profiling_sql import exact_density_curves
from tests import brute_force as plain
from tests.brute_force import (
    BASELINE_FEATURES,
    fit_least_squares,
    load,
    impute_median,
    load_labeled_sales,
    rms,
)
from tests.support import run_sql


@pytest.fixture
def run(spark, data_dir):
    def run_query(name: str, *sort_columns: str) -> pd.DataFrame:
        result = QUERIES[name](spark, data_dir).toArrow().to_pandas()
        return result.sort_values(
            list(sort_columns) or result.columns[0], ignore_index=True
        )

    return run_query


@pytest.fixture
def sales(data_dir) -> pd.DataFrame:
    return load_labeled_sales(data_dir)


@pytest.fixture
def houses(data_dir) -> pd.DataFrame:
    return load(data_dir, "house_score")


def to_price(log_prices: pd.Series) -> pd.Series:
    with np.errstate(over="ignore"):
        return plain.inf_to_nan(np.expm1(log_prices))


def extract_coefficients(terms: pd.DataFrame, features) -> tuple[np.ndarray, float]:
    weight_by_term = terms.set_index("term").weight
    assert set(weight_by_term.index) <= {"intercept", *features}
    return (
        weight_by_term.reindex(features, fill_value=0).to_numpy(),
        weight_by_term["intercept"],
    )


@pytest.mark.parametrize("name", ["train_and_predict", "stream_score_houses"])
def test_recipe_feature_predictions_match_reference(run, sales, houses, data_dir, name):
    train_features, score_features = plain.build_recipe_features(
        sales, houses, data_dir
    )
    prices = run(name)
    assert prices.house_id.tolist() == houses.house_id.tolist()
    assert_allclose(
        prices.sale_price,
        to_price(fit_least_squares(train_features, sales.y)(score_features)),
        rtol=1e-6,
    )


def test_predictions_net_of_misc_value_match_reference(run, sales, houses, data_dir):
    train_offsets, score_offsets = (
        plain.inf_to_nan(df.misc_val).clip(lower=0).fillna(0) for df in (sales, houses)
    )
    is_valid = sales.sale_price > train_offsets
    train_features, score_features = plain.build_recipe_features(
        sales[is_valid], houses, data_dir
    )
    predict = fit_least_squares(
        train_features, np.log1p((sales.sale_price - train_offsets)[is_valid])
    )
    prices = run("predict_net_of_misc_value")
    assert_allclose(prices.offset_value, score_offsets)
    assert_allclose(
        prices.sale_price, to_price(predict(score_features)) + score_offsets, rtol=1e-6
    )


def test_all_features_training_rmse_is_near_optimal(run, sales, houses, data_dir):
    operands, _ = plain.operands(sales, houses, load(data_dir, "rank_maps"))
    transforms = product(
        [*MEASURE_COLUMNS[:-1], *AMOUNTS],
        ["plain", "log", "inverse", "root", "quadratic"],
    )
    columns = [
        plain.transform_operand(operands, operands, *spec)
        for spec in [*transforms, ("misc_val", "log")]
    ]
    one_hot = pd.get_dummies(
        operands[[*CODE_COLUMNS, *NOMINAL_COLUMNS, "season"]].astype("category")
    )
    features = pd.DataFrame(
        np.column_stack(
            [*columns, operands[[*ORDINAL_COLUMNS, *FLAGS]], one_hot]
        ).astype(float)
    )
    optimal_rmse = rms(fit_least_squares(features, sales.y)(features) - sales.y)

    predictions = run("train_and_predict_all_features", "dataset", "house_id")
    assert predictions.house_id.tolist() == [*houses.house_id, *sales.house_id]
    assert np.isfinite(predictions.log_prediction).all()
    assert (
        rms(predictions.log_prediction[len(houses) :].to_numpy() - sales.y)
        < 1.02 * optimal_rmse
    )


def test_saved_model_scores_both_tables(run, sales, houses, data_dir):
    combined = pd.concat([houses, load(data_dir, "house_train")], ignore_index=True)
    expected = fit_least_squares(impute_median(sales, sales), sales.y)(
        impute_median(combined, sales)
    )
    scored = run("score_with_saved_model", "dataset", "house_id")
    assert_allclose(scored.log_prediction, expected, rtol=1e-8)
    assert_allclose(scored.predicted_price, to_price(expected), rtol=1e-7)


def test_retraining_uses_merged_history(run, houses, data_dir):
    updates = run_sql(data_dir, f"FROM {LATEST_RECORDS}").to_pandas()
    merged = plain.prepare_labeled_sales(
        pd.concat([updates, load(data_dir, "house_train")]).drop_duplicates("house_id")
    )
    expected = fit_least_squares(impute_median(merged, merged), merged.y)(
        impute_median(houses, merged)
    )
    assert_allclose(
        run("retrain_after_deliveries").sale_price, to_price(expected), rtol=1e-6
    )


def held_out_mse(sales: pd.DataFrame, l1: float, l2: float) -> float:
    features = impute_median(sales, sales).to_numpy()
    labels = sales.y.to_numpy()
    fold_mses = []
    for fold in plain.consecutive_folds(len(sales), 3):
        weights, intercept = plain.elastic_net(features[~fold], labels[~fold], l1, l2)
        fold_mses.append(rms(features[fold] @ weights + intercept - labels[fold]) ** 2)
    return np.mean(fold_mses)


def test_principal_component_scores(run, data_dir):
    train_df = load(data_dir, "house_train")
    centred = (
        impute_median(train_df, train_df).pipe(lambda df: df - df.mean()).to_numpy()
    )
    components = np.linalg.svd(centred, full_matrices=False).Vh[:30]
    expected = (
        centred @ np.array([c * np.sign(c[np.abs(c).argmax()]) for c in components]).T
    )
    scores = run("pca_scores").drop(columns="house_id").to_numpy()
    assert_allclose(
        scores / expected.std(axis=0), expected / expected.std(axis=0), atol=1e-4
    )


def test_chained_imputation(run, data_dir):
    train_df = load(data_dir, "house_train").set_index("house_id")[
        list(MEASURE_COLUMNS)
    ]
    reference = pd.DataFrame(
        plain.impute_chained_equations(train_df.to_numpy()),
        train_df.index,
        train_df.columns,
    )
    expected = reference.where(~np.isfinite(train_df)).stack().sort_index()
    imputed = (
        run("impute_chained", "house_id", "column_name")
        .set_index(["house_id", "column_name"])
        .imputed_value
    )
    assert imputed.index.tolist() == expected.index.tolist()
    assert_allclose(imputed, expected, rtol=1e-6, atol=1e-4)


def test_chained_imputation_draws_vary_only_for_missing_values(run, data_dir):
    observed = plain.inf_to_nan(
        load(data_dir, "house_train")[list(MEASURE_COLUMNS)]
    ).to_numpy()
    draws = (
        run("impute_chained_draws", "draw_no", "house_id")[list(MEASURE_COLUMNS)]
        .to_numpy()
        .reshape(10, *observed.shape)
    )
    missing_mask = np.isnan(observed)
    frontage_idx = MEASURE_COLUMNS.index("lot_frontage")
    assert (
        np.isfinite(draws).all()
        and (draws[:, ~missing_mask] == observed[~missing_mask]).all()
    )

    draw_means = pd.DataFrame(draws.mean(axis=0))
    missing_frontage = missing_mask[:, frontage_idx]
    labels = draw_means[frontage_idx][~missing_frontage]
    features = draw_means.drop(columns=frontage_idx)
    predict = fit_least_squares(features[~missing_frontage], labels)
    residual_std = rms(predict(features[~missing_frontage]) - labels)
    noise = (
        draws[:, missing_frontage, frontage_idx]
        - predict(features[missing_frontage]).to_numpy()
    ) / residual_std
    assert noise.std(axis=0).min() > 0
    assert_allclose([noise.mean(), noise.std()], [0, 1], atol=0.1)


def test_approximate_medians_are_within_rank_tolerance(run, houses, data_dir):
    train_df = plain.inf_to_nan(load(data_dir, "house_train")[BASELINE_FEATURES])
    imputed = run("impute_median_approx")
    assert (
        len(imputed)
        == train_df.isna().sum().sum()
        + plain.inf_to_nan(houses[BASELINE_FEATURES]).isna().sum().sum()
    )
    for column, (fill_value,) in (
        imputed.groupby("column_name").fill_value.unique().items()
    ):
        values = train_df[column].dropna()
        assert (
            min((values <= fill_value).mean(), (values >= fill_value).mean()) >= 0.499
        )


def test_approximate_distinct_counts(run, data_dir):
    train_df = load(data_dir, "house_train")
    counts = run("level_counts_approx").set_index("column_name")
    assert counts.n_values.to_dict() == train_df.count().to_dict()
    assert_allclose(
        counts.approx_levels[train_df.columns], train_df.nunique(), rtol=0.03
    )


def test_approximate_density_curves(run, data_dir):
    sort_columns = ["column_name", "point_no"]
    exact = (
        run_sql(data_dir, exact_density_curves(MEASURE_COLUMNS))
        .to_pandas()
        .sort_values(sort_columns, ignore_index=True)
    )
    curves = run("density_curves_approx", *sort_columns)
    assert_allclose(curves.grid_value, exact.grid_value, atol=1e-9)
    peak_densities = exact.groupby("column_name").density.transform("max")
    assert ((curves.density - exact.density).abs() <= 0.002 * peak_densities).all()


def test_image_reconstruction(run, data_dir):
    lines = load(data_dir, "image_lines")
    lines = lines[lines.line_text.str.fullmatch(r"[0-9]{1,3}(,[0-9]{1,3}){784}")]
    pixels = np.array([text.split(",")[1:] for text in lines.line_text], dtype=float)
    activation_fns = {
        "sigmoid": lambda x: (1 + np.tanh(x / 2)) / 2,
        "tanh": np.tanh,
        "relu": lambda x: x.clip(0),
        "linear": np.asarray,
    }
    errors = run("reconstruct_images")
    for name, units in (
        load(data_dir, "net_weights").sort_values("unit_no").groupby("net_name")
    ):
        activations = pixels
        for _, layer in units.groupby("layer_no"):
            outputs = [
                activation_fns[unit.activation](activations @ unit.weights + unit.bias)
                for unit in layer.itertuples()
            ]
            activations = np.column_stack(outputs)
        network_errors = errors[errors.net_name == name]
        assert network_errors.image_id.tolist() == lines.image_id.tolist()
        assert_allclose(network_errors.mean_output, activations.mean(axis=1))
        assert_allclose(
            network_errors.mse, np.square(activations - pixels).mean(axis=1)
        )
