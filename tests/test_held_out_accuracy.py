"""Compare learners, networks and recipe search results with baselines on held-out data, at full training settings."""

import os
from pathlib import Path

import numpy as np
import pytest
from pricewright.houses.pricing import training_rows
from pricewright.jobs import images, tokens
from pricewright.learners.network_training import compute_gradients, init_random_network
from pricewright.operators.networks import forward, networks_from_table
from pricewright.plans.catalog import QUERIES
from pricewright.plans.tables import TableReader
from tests.brute_force import (
    consecutive_folds,
    fit_least_squares,
    load,
    load_labeled_sales,
    rms,
)
from tests.support import collect_column


@pytest.fixture(scope="module")
def running(start_queries, small_dir, medium_dir):
    return start_queries(
        medium_dir, search_feature_recipes=small_dir, compare_learners=small_dir
    )


def test_backpropagation_matches_finite_differences():
    network = init_random_network(
        4, [(3, "tanh"), (3, "relu"), (3, "sigmoid"), (2, "linear")]
    )
    inputs, targets = np.split(
        np.random.default_rng(1).normal(size=(5, 6)), [4], axis=1
    )
    params = [param for layer in network for param in (layer.weights, layer.biases)]
    for param, gradient in zip(
        params, compute_gradients(network, inputs, targets), strict=True
    ):
        for index in np.ndindex(param.shape):
            base_loss = np.square(forward(network, inputs) - targets).mean()
            param[index] += 1e-8
            loss_delta = (
                np.square(forward(network, inputs) - targets).mean() - base_loss
            )
            assert loss_delta / 1e-8 == pytest.approx(gradient[index], abs=1e-5)


def test_review_network_beats_mean_baseline_and_scores_new_data(spark, table, tmp_path):
    token_lists = TableReader(
        spark, str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    ).read("token_lists")
    trained = tokens.train_review_network(token_lists, str(tmp_path))
    validation = trained.validation.where("label_value IN (0, 1)").toPandas()
    assert np.square(
        validation.prediction - validation.label_value
    ).mean() <= 0.8 * validation.label_value.var(ddof=0)
    assert trained.errors[-1] == pytest.approx(
        rms(np.log1p(validation.prediction) - np.log1p(validation.label_value)) ** 2
    )

    network = networks_from_table(trained.units, tokens.VOCABULARY_SIZE)["reviews"]
    first_token_ids = list(validation.token_ids[0])
    scoring_df = table(
        "token_ids array<int>",
        *(
            (ids,)
            for ids in (
                [*first_token_ids[::-1], *first_token_ids, None, -1],
                None,
                [10_000],
            )
        ),
    )
    scores = collect_column(tokens.score_reviews(scoring_df, network), "prediction")
    assert scores[0] == validation.prediction[0] and scores[1] == scores[2] >= 0


def test_autoencoder_halves_mse_of_mean_image_baseline(spark, medium_dir):
    lines = load(medium_dir, "image_lines").line_text
    valid_lines = lines[lines.str.fullmatch(r"[0-9]{1,3}(,[0-9]{1,3}){784}")]
    pixels = np.array([line.split(",")[1:] for line in valid_lines], float)
    weights = QUERIES["train_image_autoencoder"](spark, medium_dir).toPandas()
    activations = pixels
    for layer_no, layer in weights.groupby("layer_no"):
        matrix = layer.pivot(
            index="input_no", columns="unit_no", values="weight"
        ).to_numpy()
        activations = matrix[0] + activations @ matrix[1:]
        activations = 1 / (1 + np.exp(-activations)) if layer_no < 3 else activations
    np.testing.assert_allclose(
        weights.train_mse, np.square(activations - pixels).mean()
    )
    assert (
        len(weights) == 52_048 and weights.train_mse[0] <= pixels.var(axis=0).mean() / 2
    )


def test_autoencoder_reports_reconstruction_mse_and_handles_empty_input(
    tables, tmp_path
):
    lines = tables.read("image_lines")
    trained = images.train_autoencoder(lines, str(tmp_path), n_passes=2)
    errors = images.reconstruct(
        lines, networks_from_table(trained.units, images.N_PIXELS)
    ).errors
    assert (
        errors.selectExpr("avg(mse)").first()[0]
        == pytest.approx(trained.mse)
        == min(trained.losses)
    )
    assert images.train_autoencoder(lines.limit(0), str(tmp_path)).units.isEmpty()
