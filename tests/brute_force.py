"""In-memory pandas and NumPy reference implementations of preprocessing and model fitting."""

from pathlib import Path

import numpy as np
import pandas as pd

from pricewright.houses.schema import (
    CODE_COLUMNS,
    ORDINAL_COLUMNS,
    MEASURE_COLUMNS,
    MEASURE_AND_YEAR_COLUMNS,
    NOMINAL_COLUMNS,
    OPTIONAL_ORDINAL_COLUMNS,
)
from pricewright.plans.common_sql import AMOUNTS

BASELINE_FEATURES = list(MEASURE_AND_YEAR_COLUMNS)


def load(data_dir: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(Path(data_dir, f"{name}.parquet"))
    return df.sort_values(df.columns[0], kind="stable", ignore_index=True)


def prepare_labeled_sales(sales: pd.DataFrame) -> pd.DataFrame:
    valid_sales = sales[np.isfinite(sales.sale_price) & (sales.sale_price > 0)]
    return valid_sales.assign(y=np.log1p(valid_sales.sale_price)).reset_index(drop=True)


def load_labeled_sales(data_dir: str) -> pd.DataFrame:
    return prepare_labeled_sales(load(data_dir, "house_train"))


def inf_to_nan(values):
    return values.astype(float).replace([np.inf, -np.inf], np.nan)


def impute_median(
    df: pd.DataFrame, train_df: pd.DataFrame, columns=BASELINE_FEATURES
) -> pd.DataFrame:
    return inf_to_nan(df[list(columns)]).fillna(
        inf_to_nan(train_df[list(columns)]).median()
    )


def standardize(features: pd.DataFrame) -> pd.DataFrame:
    return (
        (features - features.mean())
        / features.std(ddof=0).where(features.nunique() > 1)
    ).fillna(0)


def fit_least_squares(features: pd.DataFrame, labels):
    """Fit ordinary least squares and return a prediction function."""
    nonconstant_columns = features.columns[features.nunique() > 1]
    mean = features[nonconstant_columns].mean()
    std = features[nonconstant_columns].std()
    weights = np.linalg.lstsq(
        (features[nonconstant_columns] - mean) / std, labels - labels.mean(), rcond=1e-9
    )[0]
    return lambda df: (
        ((df[nonconstant_columns] - mean) / std) @ weights + labels.mean()
    ).where(df.notna().all(axis=1))


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def consecutive_folds(n_rows: int, n_folds: int) -> list[np.ndarray]:
    return [
        np.isin(np.arange(n_rows), indices)
        for indices in np.array_split(np.arange(n_rows), n_folds)
    ]


def elastic_net(
    features: np.ndarray, labels: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, float]:
    """Fit an elastic net by accelerated proximal gradient descent and return its weights and intercept."""
    scale = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), np.inf)
    standardized = (features - features.mean(axis=0)) / scale
    hessian = standardized.T @ standardized / len(standardized) + np.diag(l2 / scale**2)
    xty = standardized.T @ labels / len(standardized)
    step_size = 1 / np.linalg.eigvalsh(hessian)[-1]
    weights = lookahead = np.zeros(len(scale))
    for iteration in range(4000):
        updated = lookahead + step_size * (xty - hessian @ lookahead)
        thresholded = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 / scale, 0
        )
        weights, lookahead = thresholded, thresholded + iteration / (iteration + 3) * (
            thresholded - weights
        )
    return weights / scale, labels.mean() - features.mean(axis=0) @ (weights / scale)


def penalized_objective(
    features, labels, weights, intercept, l1: float, l2: float
) -> float:
    penalty = l1 * np.abs(weights).sum() + l2 * (weights**2).sum() / 2
    return rms(features @ weights + intercept - labels) ** 2 / 2 + penalty


def _derive_recipe_fields(houses: pd.DataFrame, ranks: pd.DataFrame) -> pd.DataFrame:
    df = inf_to_nan(houses[[*MEASURE_AND_YEAR_COLUMNS, *CODE_COLUMNS]])
    df = pd.concat(
        [df.where(df >= 0), houses[list(NOMINAL_COLUMNS)].fillna({"garage_type": "0"})],
        axis=1,
    )
    for name, column_ranks in ranks.groupby("column_name"):
        df[name] = (
            houses[name]
            .map(column_ranks.set_index("grade_code").grade_rank)
            .astype(float)
        )
    zero_fill_columns = [
        "lot_frontage",
        "garage_area",
        "garage_cars",
        "garage_yr_blt",
        *OPTIONAL_ORDINAL_COLUMNS,
    ]
    df = df.fillna(dict.fromkeys(zero_fill_columns, 0)).copy()
    df["total_sqf"] = df.total_bsmt_sf + df.gr_liv_area
    df["sqf_per_room"] = inf_to_nan(df.total_sqf / df.tot_rms_abv_grd)
    df["house_age"] = (df.yr_sold - df.year_built).clip(lower=0)
    df["remodel_age"] = (df.yr_sold - df.year_remod_add).clip(lower=0)
    df["garage_age_inv"] = 1 / (1 + (df.yr_sold - df.garage_yr_blt).clip(lower=0))
    df["garage_idx"] = df.garage_age_inv * df.garage_finish * df.garage_cars
    df["prch_sq"] = df.filter(like="porch").sum(axis=1)
    df["season"] = df.mo_sold // 4
    df["new_house"] = (df.yr_sold - df.year_built).abs() < 2
    df["summer_sale"] = df.mo_sold.isin([4, 5, 6, 7, 8])
    df["large_house"] = df.total_sqf > 4000
    df["has_pool"] = df.pool_area > 0
    return df


def operands(
    train_df: pd.DataFrame, test_df: pd.DataFrame, ranks: pd.DataFrame
) -> list[pd.DataFrame]:
    """Return the cleaned, derived and imputed columns of the training and test sets."""
    dfs = [
        _derive_recipe_fields(train_df, ranks),
        _derive_recipe_fields(test_df, ranks),
    ]
    ratios = dfs[0].assign(ratio=inf_to_nan(train_df.sale_price / dfs[0].total_sqf))
    for name, keys in [
        ("neighborhood_index", ["neighborhood"]),
        ("time_index", ["yr_sold", "season"]),
    ]:
        means = ratios.groupby(keys).ratio.mean()
        dfs = [df.join((means / means.mean()).rename(name), on=keys) for df in dfs]
    medians = dfs[0][[*MEASURE_COLUMNS, *ORDINAL_COLUMNS, *AMOUNTS]].median()
    return [df.fillna(medians) for df in dfs]


def _operand(df: pd.DataFrame, name: str) -> pd.Series:
    column, is_indicator, level = name.partition("=")
    if not is_indicator:
        return df[column].astype(float)
    return (
        df[column] == (level if column in NOMINAL_COLUMNS else float(level))
    ).astype(float)


def transform_operand(
    df: pd.DataFrame, train_df: pd.DataFrame, name: str, transform: str
) -> pd.Series:
    x = _operand(df, name)
    x_train = _operand(train_df, name)
    train_range = x_train.max() - x_train.min()
    scaled = {
        "normal": (x - x_train.mean()) / x_train.std(ddof=0),
        "scale01": (x - x_train.min()) / train_range,
    }
    if transform in scaled:
        return scaled[transform] if train_range else x - x_train.min()
    stateless = {
        "plain": x,
        "log": np.log1p(x),
        "inverse": 1 / (1 + x),
        "root": x**0.5,
        "quadratic": x**2,
        "cubic": x**3,
    }
    return stateless[transform]


def build_recipe_features(
    train_df: pd.DataFrame, test_df: pd.DataFrame, data_dir: str
) -> list[pd.DataFrame]:
    """Compute recipe features for the training and test sets, keeping those that are finite on all training rows."""
    operand_dfs = operands(train_df, test_df, load(data_dir, "rank_maps"))

    def compute_feature(df: pd.DataFrame, recipe) -> pd.Series:
        left = transform_operand(
            df, operand_dfs[0], recipe.left_operand, recipe.left_form
        )
        if recipe.combine_op == "none":
            return left
        right = transform_operand(
            df, operand_dfs[0], recipe.right_operand, recipe.right_form
        )
        return left * right if recipe.combine_op == "multiply" else left / right

    recipes = list(load(data_dir, "model_recipes").itertuples())
    feature_dfs = [
        inf_to_nan(
            pd.DataFrame({r.recipe_name: compute_feature(df, r) for r in recipes})
        )
        for df in operand_dfs
    ]
    return [df.loc[:, feature_dfs[0].notna().all()] for df in feature_dfs]


def impute_chained_equations(
    values: np.ndarray, burn_in: int = 10, n_imputations: int = 10
) -> np.ndarray:
    """Return the imputed matrix, fitting one regression per column per iteration and averaging after burn-in."""
    missing_mask = ~np.isfinite(values)
    imputed = pd.DataFrame(np.where(missing_mask, np.nan, values))
    imputed = imputed.fillna(imputed.mean().where(imputed.nunique() > 1, imputed.min()))
    total = np.zeros(values.shape)
    for iteration in range(burn_in + n_imputations):
        for column in (
            c
            for c in np.argsort(missing_mask.sum(axis=0), kind="stable")
            if missing_mask[:, c].any()
        ):
            predictors = imputed.drop(columns=column)
            is_missing = missing_mask[:, column]
            imputed.loc[is_missing, column] = fit_least_squares(
                predictors[~is_missing], imputed[column][~is_missing]
            )(predictors[is_missing])
        total += imputed.to_numpy() * (iteration >= burn_in)
    return total / n_imputations
