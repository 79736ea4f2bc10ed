"""Distributed training of dense networks with squared loss, using model averaging.

In each epoch, every partition runs Adam on its rows from the same initial weights, and the results are
averaged, weighted by row count. Only model parameters are transferred between tasks.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import quote
from pricewright.operators.networks import ACTIVATIONS, Layer, Network
from pricewright.runtime.blocks import add_each, aggregate_partitions

# Each activation's derivative, in terms of its output.
_ACTIVATION_DERIVATIVES = {
    "sigmoid": lambda output: output * (1 - output),
    "tanh": lambda output: 1 - output * output,
    "relu": lambda output: output > 0,
    "linear": lambda output: 1,
}
# Adam's default beta1, beta2 and epsilon.
_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.999
_FLOOR = 1e-8


def init_random_network(
    n_inputs: int, layers: Sequence[tuple[int, str]], seed: int = 0
) -> list[Layer]:
    """Create layers with the given sizes and activations, using Glorot uniform weights and zero biases."""
    rng, network = np.random.default_rng(seed), []
    for n_units, activation in layers:
        weights = rng.uniform(-1, 1, (n_inputs, n_units)) * np.sqrt(
            6 / (n_inputs + n_units)
        )
        network.append(Layer(weights, np.zeros(n_units), np.full(n_units, activation)))
        n_inputs = n_units
    return network


def compute_gradients(
    network: Network, inputs: np.ndarray, targets: np.ndarray, masks: Sequence = ()
) -> list[np.ndarray]:
    """Return the MSE gradients for each layer's weights and biases. ``masks`` apply dropout to the first layers."""
    activations, derivatives = [inputs], []
    for layer, mask in zip_longest(network, masks, fillvalue=1):
        output = ACTIVATIONS[layer.activations[0]](
            activations[-1] @ layer.weights + layer.biases
        )
        activations.append(output * mask)
        derivatives.append(_ACTIVATION_DERIVATIVES[layer.activations[0]](output) * mask)
    delta = 2 * (activations.pop() - targets) / targets.size
    gradients = []
    for layer in reversed(network):
        delta = delta * derivatives.pop()
        gradients[:0] = [activations.pop().T @ delta, delta.sum(axis=0)]
        delta = delta @ layer.weights.T if activations else None
    return gradients


@dataclass(frozen=True)
class NetworkTrainer:
    """Trains a network with one activation per layer. ``examples`` maps a batch to input and target matrices.

    ``dropout`` lists the dropout rates used during training, starting from the first layer.
    """

    examples: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]
    key: str
    learning_rate: float = 1e-3
    batch_rows: int = 32
    dropout: Sequence[float] = ()
    seed: int = 0

    def run_pass(self, df: DataFrame, network: Network, epoch: int) -> Network:
        """Train for one epoch in a new random row order. Return the network unchanged if ``df`` is empty."""
        permuted = df.sortWithinPartitions(
            F.xxhash64(quote(self.key), F.lit(self.seed), F.lit(epoch))
        )
        totals = aggregate_partitions(
            permuted,
            lambda batches: {0: self._train(batches, network, epoch)},
            add_each,
        )
        n_rows, *weighted_sums = totals.get(0, [0])
        if not n_rows:
            return network
        means = iter(total / n_rows for total in weighted_sums)
        return [Layer(next(means), next(means), layer.activations) for layer in network]

    def _train(
        self, batches: Iterator[pa.RecordBatch], initial_network: Network, epoch: int
    ) -> tuple:
        """Train on one partition. Return its row count, then the weights and biases multiplied by that count."""
        network = [
            Layer(layer.weights.copy(), layer.biases.copy(), layer.activations)
            for layer in initial_network
        ]
        params = [array for layer in network for array in (layer.weights, layer.biases)]
        first_moments, second_moments = (
            [np.zeros_like(array) for array in params] for _ in range(2)
        )
        rng, n_rows = np.random.default_rng([self.seed, epoch]), 0
        minibatches = (
            batch.slice(i, self.batch_rows)
            for batch in batches
            for i in range(0, len(batch), self.batch_rows)
        )
        for step_no, minibatch in enumerate(minibatches, start=1):
            shapes = ((len(minibatch), len(layer.biases)) for layer in network)
            masks = [
                (rng.random(shape) >= drop_rate) / (1 - drop_rate)
                for drop_rate, shape in zip(self.dropout, shapes)
            ]
            step_size = (
                self.learning_rate
                * np.sqrt(1 - _SQUARE_DECAY**step_no)
                / (1 - _MEAN_DECAY**step_no)
            )
            gradients = compute_gradients(network, *self.examples(minibatch), masks)
            for param, first_moment, second_moment, grad in zip(
                params, first_moments, second_moments, gradients
            ):
                first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
                second_moment += (1 - _SQUARE_DECAY) * (grad * grad - second_moment)
                param -= step_size * first_moment / (np.sqrt(second_moment) + _FLOOR)
            n_rows += len(minibatch)
        return n_rows, *(param * n_rows for param in params)
