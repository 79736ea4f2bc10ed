"""Inference over a vector column with user-supplied dense neural networks."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.sql import array_lookup, quote
from pricewright.runtime.blocks import from_matrix, multiply_rows, to_matrix
from pricewright.runtime.execution import create_small_dataframe

UNIT_SCHEMA = "net_name string, layer_no int, unit_no int, activation string, bias double, weights array<double>"

# Networks are collected to the driver and sent to every task, so their total size is limited.
MAX_WEIGHTS = 10_000_000

ACTIVATIONS = {
    "sigmoid": lambda x: np.exp(-np.logaddexp(0, -x)),
    "tanh": np.tanh,
    "relu": lambda x: np.maximum(x, 0),
    "linear": lambda x: x,
}


class Layer(NamedTuple):
    """A dense layer. ``weights`` has shape (n_inputs, n_units); the other fields have one entry per unit."""

    weights: np.ndarray
    biases: np.ndarray
    activations: np.ndarray


Network = Sequence[Layer]


def networks_from_table(units_df: DataFrame, n_inputs: int) -> dict[str, Network]:
    """Load networks, keyed by name, from a DataFrame with one row per unit (see ``UNIT_SCHEMA``).

    Raises ValueError if a network has mismatched layer sizes or an unknown activation.
    """
    if (
        units_df.selectExpr("sum(1 + array_size(weights))").first()[0] or 0
    ) > MAX_WEIGHTS:
        raise ValueError(f"The networks have more than {MAX_WEIGHTS} weights")
    networks: dict[str, list[Layer]] = {}
    rows = sorted(units_df.collect(), key=attrgetter("net_name", "layer_no", "unit_no"))
    for (name, layer_no), layer_units in groupby(
        rows, attrgetter("net_name", "layer_no")
    ):
        layers = networks.setdefault(name, [])
        input_size = len(layers[-1].biases) if layers else n_inputs
        layers.append(
            _build_layer(
                list(layer_units), input_size, f"Layer {layer_no} of network {name!r}"
            )
        )
    return networks


def network_to_table(spark: SparkSession, name: str, network: Network) -> DataFrame:
    """Convert a network to a DataFrame with one row per unit, in the format read by ``networks_from_table``."""
    units = [
        (name, layer_no, unit_no, *unit)
        for layer_no, (weights, biases, activations) in enumerate(network, start=1)
        for unit_no, unit in enumerate(
            zip(activations.tolist(), biases.tolist(), weights.T.tolist()), start=1
        )
    ]
    return create_small_dataframe(spark, units, UNIT_SCHEMA)


def _build_layer(units: Sequence[Row], n_inputs: int, error_context: str) -> Layer:
    for unit in units:
        if unit.activation not in ACTIVATIONS:
            raise ValueError(
                f"{error_context} has the unknown activation {unit.activation!r}"
            )
        if len(unit.weights) != n_inputs:
            raise ValueError(
                f"{error_context} has a unit with {len(unit.weights)} weights for {n_inputs} inputs"
            )
    weights = np.array([unit.weights for unit in units], dtype=float).T.copy()
    return Layer(
        weights,
        np.array([unit.bias for unit in units]),
        np.array([unit.activation for unit in units]),
    )


def forward(network: Network, x: np.ndarray) -> np.ndarray:
    """Run a forward pass and return the last layer's outputs. Identical input rows produce identical outputs."""
    for weights, biases, activations in network:
        x = multiply_rows(x, weights) + biases
        distinct_activations = set(activations)
        for activation in distinct_activations:
            unit_selector = (
                activations == activation
                if len(distinct_activations) > 1
                else slice(None)
            )
            x[:, unit_selector] = ACTIVATIONS[activation](x[:, unit_selector])
    return x


def apply_network(
    df: DataFrame, vector_column: str, network: Network, output_column: str = "output"
) -> DataFrame:
    """Append the network's output for each vector as an array column."""

    @F.arrow_udf("array<double>")
    def predict(vectors: pa.Array) -> pa.Array:
        return from_matrix(forward(network, to_matrix(vectors).astype(float)))

    return df.withColumn(output_column, predict(quote(vector_column)))


def reconstruction_errors(
    df: DataFrame, key: str, vector_column: str, networks: Mapping[str, Network]
) -> DataFrame:
    """Return each autoencoder's ``mean_output`` and reconstruction ``mse``, per key and ``net_name``.

    All networks score each batch while it is in memory, and tasks emit only the two metrics rather
    than the reconstructed vectors.
    """
    for name, network in networks.items():
        if len(network[-1].biases) != len(network[0].weights):
            raise ValueError(
                f"Network {name!r} does not give as many outputs as it takes inputs"
            )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            inputs = to_matrix(batch.column(1)).astype(float)
            for net_no, network in enumerate(networks.values()):
                outputs = forward(network, inputs)
                columns = [
                    np.full(len(inputs), net_no),
                    outputs.mean(axis=1),
                    np.square(outputs - inputs).mean(axis=1),
                ]
                yield pa.record_batch(
                    [batch.column(0), *columns], [key, "net_no", "mean_output", "mse"]
                )

    schema = f"{quote(key)} {df.schema[key].dataType.simpleString()}, net_no bigint, mean_output double, mse double"
    scored_df = df.select(quote(key), quote(vector_column)).mapInArrow(
        score_batches, schema
    )
    return scored_df.selectExpr(
        quote(key),
        f"string({array_lookup(networks, 'int(net_no)')}) AS net_name",
        "mean_output",
        "mse",
    )
