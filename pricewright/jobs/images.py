"""Load floor-plan images from CSV lines, train autoencoders on them, and compute reconstruction errors."""

import logging
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from pricewright.learners.network_training import NetworkTrainer
from pricewright.operators.moments import Moments, array_moments
from pricewright.operators.networks import (
    Layer,
    Network,
    forward,
    network_to_table,
    reconstruction_errors,
)
from pricewright.runtime import files
from pricewright.runtime.blocks import aggregate_arrays, to_matrix
from pricewright.runtime.execution import run_concurrently, repartition_if_small
from pricewright.runtime.scratch import materialize
from pricewright.sources.csv_lines import IS_MALFORMED, IS_RECORD
from pricewright.sources.snapshots import SnapshotTable
from pricewright.sources.vectors import classify_vector_lines, parse_vectors

logger = logging.getLogger(__name__)

IMAGE_KEY = "image_id"
N_PIXELS = 28 * 28
_PIXEL_PATTERN = "[0-9]{1,3}+"
_MAX_PIXEL_VALUE = 255

# Initial standard deviation of a sigmoid unit's input, small enough to keep the unit in its near-linear range.
_INITIAL_STD = 0.5
_SIGMOID_SLOPE = 0.25


def _classify_image_lines(lines: DataFrame) -> DataFrame:
    return classify_vector_lines(
        repartition_if_small(lines, IMAGE_KEY), N_PIXELS, _PIXEL_PATTERN
    )


def _parse_images(classified: DataFrame) -> DataFrame:
    return parse_vectors(classified, IMAGE_KEY, "smallint")


def load_images(lines: DataFrame, folder: str) -> DataFrame:
    """Overwrite the ``vectors`` and ``quarantine`` tables in ``folder`` and return the stored vectors."""
    spark = lines.sparkSession
    classified = _classify_image_lines(lines)
    tables = {
        "vectors": _parse_images(classified),
        "quarantine": classified.filter(IS_MALFORMED),
    }
    writes = [
        partial(SnapshotTable(spark, files.join(folder, name)).replace, df)
        for name, df in tables.items()
    ]
    return run_concurrently(spark, writes)[0]


class ReconstructionResult(NamedTuple):
    errors: DataFrame
    n_skipped: int


def reconstruct(
    lines: DataFrame, networks: Mapping[str, Network]
) -> ReconstructionResult:
    """Compute ``mean_output`` and ``mse`` per image and network, and count the skipped non-image lines."""
    counts = Observation()
    classified = _classify_image_lines(lines).observe(
        counts, F.expr(f"count_if(NOT ({IS_RECORD})) AS n_skipped")
    )
    errors = materialize(
        reconstruction_errors(_parse_images(classified), IMAGE_KEY, "vector", networks),
        "reconstruction",
    )
    n_skipped = counts.get["n_skipped"]
    logger.info("Skipped %d lines that are not pictures", n_skipped)
    return ReconstructionResult(errors, n_skipped)


class AutoencoderResult(NamedTuple):
    """The stored network units, their reconstruction MSE, and the loss before training and after each epoch."""

    units: DataFrame
    mse: float | None
    losses: list[float]


def train_autoencoder(
    lines: DataFrame,
    path: str,
    *,
    n_hidden: int = 32,
    n_passes: int = 5,
    learning_rate: float = 2e-5,
    seed: int = 0,
) -> AutoencoderResult:
    """Train an autoencoder (two sigmoid layers, one linear) on all images and overwrite the table at ``path``.

    Weights are initialized with PCA, and those with the lowest loss are saved. The saved weights
    apply to unscaled pixels. If there are no images, the table is empty.
    """
    spark = lines.sparkSession
    images = materialize(_parse_images(_classify_image_lines(lines)), "pictures")
    network_table = SnapshotTable(spark, path)
    if images.isEmpty():
        return AutoencoderResult(
            network_table.replace(network_to_table(spark, "autoencoder", [])), None, []
        )
    moments = array_moments(images, "vector", lambda pixels: pixels / _MAX_PIXEL_VALUE)
    mean, network = moments.mean, _init_network_from_pca(moments, n_hidden)

    def build_examples(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        centred = to_matrix(batch["vector"]) / _MAX_PIXEL_VALUE - mean
        return centred, centred

    def evaluate(network: Network, epoch: int) -> tuple[float, Network]:
        fused = _fuse_pixel_normalization(network, mean)
        squared_error = aggregate_arrays(
            images, "vector", lambda x: np.square(forward(fused, x) - x).sum(), np.add
        )
        loss = float(squared_error[0]) / (moments.n_rows * N_PIXELS)
        logger.info("Mean squared error after %d passes: %.4f", epoch, loss)
        return loss, fused

    trainer = NetworkTrainer(build_examples, IMAGE_KEY, learning_rate, seed=seed)
    results = [evaluate(network, 0)]
    for epoch in range(1, n_passes + 1):
        network = trainer.run_pass(images, network, epoch)
        results.append(evaluate(network, epoch))
    mse, best = min(results, key=lambda result: result[0])
    return AutoencoderResult(
        network_table.replace(network_to_table(spark, "autoencoder", best)),
        mse,
        [loss for loss, _ in results],
    )


def _init_network_from_pca(moments: Moments, n_hidden: int) -> Network:
    """Initialize an autoencoder that encodes centred pixels as their leading principal components."""
    variances, components = np.linalg.eigh(moments.covariance)
    scales = (
        np.sqrt(variances[-n_hidden:].clip(min=_MAX_PIXEL_VALUE**-2)) / _INITIAL_STD
    )
    components = components[:, -n_hidden:]
    activations = np.full(n_hidden, "sigmoid")
    hidden_weights = np.eye(n_hidden) / _SIGMOID_SLOPE
    decoder_weights = (components * scales).T / _SIGMOID_SLOPE
    return [
        Layer(components / scales, np.zeros(n_hidden), activations),
        Layer(hidden_weights, -hidden_weights.sum(axis=0) / 2, activations),
        Layer(
            decoder_weights,
            -decoder_weights.sum(axis=0) / 2,
            np.full(N_PIXELS, "linear"),
        ),
    ]


def _fuse_pixel_normalization(network: Network, mean: np.ndarray) -> Network:
    """Fuse pixel scaling and centring into the first and last layers."""
    first, middle, last = network
    return [
        first._replace(
            weights=first.weights / _MAX_PIXEL_VALUE,
            biases=first.biases - mean @ first.weights,
        ),
        middle,
        last._replace(
            weights=last.weights * _MAX_PIXEL_VALUE,
            biases=(last.biases + mean) * _MAX_PIXEL_VALUE,
        ),
    ]
