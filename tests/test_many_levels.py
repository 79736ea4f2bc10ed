"""Tests for categorical encoding queries on a high-cardinality column (5,000 levels)."""

import shutil
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from pricewright.houses.features import CATEGORICAL_COLUMNS
from pricewright.houses.fields import AMOUNTS, FLAGS
from pricewright.houses.schema import ORDINAL_COLUMNS, MEASURE_COLUMNS
from pricewright.operators.least_squares import least_squares_weights
from pricewright.plans.tables import SCHEMAS
from tests import brute_force as plain
from tests.support import assert_same_table, run_sql
from tests.test_queries_against_sql import SQL_BY_QUERY


@pytest.fixture(scope="module")
def many_levels_dir(medium_dir, tmp_path_factory) -> str:
    """Build a dataset with one synthetic neighborhood per two sales in key order; half also appear in the scoring set."""
    data_dir = tmp_path_factory.mktemp("levels")
    for name in SCHEMAS:
        shutil.copyfile(
            Path(medium_dir, f"{name}.parquet"), data_dir / f"{name}.parquet"
        )
    for name, step in [("house_train", 0.5), ("house_score", 2.01)]:
        houses = pq.read_table(Path(medium_dir, f"{name}.parquet")).sort_by("house_id")
        neighborhoods = pa.array([f"Block {int(i * step)}" for i in range(len(houses))])
        updated = houses.set_column(
            houses.column_names.index("neighborhood"), "neighborhood", neighborhoods
        )
        pq.write_table(updated, data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def running(start_queries, many_levels_dir):
    return start_queries(many_levels_dir)


@pytest.mark.parametrize("name", ["train_and_predict_all_features"])
def test_all_features_model_has_near_optimal_training_rmse(
    running, many_levels_dir, name
):
    sales = plain.load_labeled_sales(many_levels_dir)
    fields, _ = plain.operands(sales, sales, plain.load(many_levels_dir, "rank_maps"))
    transform_specs = product(
        [*MEASURE_COLUMNS[:-1], *AMOUNTS, "time_index"],
        ["plain", "log", "inverse", "root", "quadratic"],
    )
    columns = [
        plain.transform_operand(fields, fields, *spec)
        for spec in [*transform_specs, ("misc_val", "log")]
    ]
    indicators = pd.get_dummies(
        fields[[name for name in CATEGORICAL_COLUMNS if name != "neighborhood"]].astype(
            "category"
        )
    )
    train_pdf = pd.DataFrame(
        np.column_stack(
            [*columns, fields[[*ORDINAL_COLUMNS, *FLAGS]], indicators, sales.y]
        ).astype(float)
    )
    # Demeaning by neighborhood gives the same residuals as one-hot encoding it.
    demeaned = train_pdf - train_pdf.groupby(sales.neighborhood.to_numpy()).transform(
        "mean"
    )
    features = demeaned.iloc[:, :-1]
    labels = demeaned.iloc[:, -1]
    optimal_rmse = plain.rms(
        plain.fit_least_squares(features, labels)(features) - labels
    )
    matrix = features.to_numpy()
    normal_equations_rmse = plain.rms(
        matrix @ least_squares_weights(matrix.T @ matrix, matrix.T @ labels.to_numpy())
        - labels
    )

    predictions = running[name].result().to_pandas().sort_values("house_id")
    assert (
        np.isfinite(predictions.log_prediction).all()
        and len(predictions) == len(sales) + 2500
    )
    train_rmse = plain.rms(
        predictions.log_prediction[predictions.dataset == "train"].to_numpy() - sales.y
    )
    assert train_rmse < 1.02 * optimal_rmse
    assert train_rmse == pytest.approx(normal_equations_rmse, rel=1e-6)


@pytest.mark.parametrize(
    "name",
    [
        "prepare_features",
        "prepare_features_trimmed",
        "align_union",
        "align_intersect",
        "align_to_schema",
    ],
)
def test_query_matches_reference_sql(running, many_levels_dir, name):
    expected = run_sql(many_levels_dir, SQL_BY_QUERY[name])
    assert len(expected) > 5000
    assert_same_table(running[name].result(), expected)
