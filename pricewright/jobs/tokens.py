"""Encode tokenized reviews as labelled multi-hot vectors and train a neural network on them."""

import logging
from statistics import fmean
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.learners.network_training import NetworkTrainer, init_random_network
from pricewright.learners.validation import PREDICTION
from pricewright.operators.encode import active_ids, ids_in_range, multi_hot
from pricewright.operators.networks import Network, forward, network_to_table
from pricewright.operators.splits import TRAINING, VALIDATION, first_rows_predicate
from pricewright.runtime import files
from pricewright.runtime.execution import repartition_if_small
from pricewright.sources.snapshots import SnapshotTable

logger = logging.getLogger(__name__)

LIST_KEY = "list_id"
VOCABULARY_SIZE = 10_000

_IS_TRAIN_SOURCE = "(source_set <=> 'train')"
_IS_LABELLED = "label_value IN (0, 1)"

_REVIEW_LAYERS = ((50, "relu"), (50, "relu"), (50, "relu"), (1, "relu"))
_REVIEW_DROPOUT = (0.3, 0.2)


class TokenDataset(NamedTuple):
    """Stored rows (key, ``label_value``, ``vector``, ``n_ignored``, ``split_name``) and the total ignored ID count."""

    rows: DataFrame
    n_ignored: int


def _is_validation(reviews: DataFrame, validate_one_in: int) -> str:
    """Build a predicate that selects the first rows for validation, ordered with source 'train' first, then by key."""
    n_rows, n_train_source = reviews.selectExpr(
        "count(*)", f"count_if({_IS_TRAIN_SOURCE})"
    ).first()
    n_validation = n_rows // validate_one_in
    if n_validation <= n_train_source:
        return f"{_IS_TRAIN_SOURCE} AND {first_rows_predicate(reviews.filter(_IS_TRAIN_SOURCE), LIST_KEY, n_validation)}"
    return f"{_IS_TRAIN_SOURCE} OR {first_rows_predicate(reviews.filter(f'NOT {_IS_TRAIN_SOURCE}'), LIST_KEY, n_validation - n_train_source)}"


def prepare_tokens(
    reviews: DataFrame,
    path: str,
    *,
    size: int = VOCABULARY_SIZE,
    validate_one_in: int = 5,
) -> TokenDataset:
    """Multi-hot encode the reviews and overwrite the table at ``path``, partitioned by ``split_name``."""
    encoded_df = multi_hot(
        repartition_if_small(reviews, LIST_KEY), "token_ids", size
    ).selectExpr(
        LIST_KEY,
        "double(liked) AS label_value",
        "vector",
        "n_ignored",
        f"IF({_is_validation(reviews, validate_one_in)}, '{VALIDATION}', '{TRAINING}') AS split_name",
    )
    rows = SnapshotTable(reviews.sparkSession, path).replace(
        encoded_df, partition_by=["split_name"]
    )
    n_ignored = rows.selectExpr("coalesce(sum(n_ignored), 0)").first()[0]
    logger.info("Ignored %d ids that are null or outside the vocabulary", n_ignored)
    return TokenDataset(rows, n_ignored)


def score_reviews(
    reviews: DataFrame, network: Network, ids_col: str = "token_ids"
) -> DataFrame:
    """Append the network's ``prediction`` for each review without building its dense multi-hot vector."""
    weights = network[0].weights
    n_units = len(network[0].biases)
    network_head = [network[0]._replace(weights=np.eye(n_units)), *network[1:]]

    @F.arrow_udf("double")
    def predict(token_ids: pa.Array) -> pa.Array:
        weight_sums = np.array(
            [
                weights[ids].sum(axis=0)
                for ids in token_ids.to_numpy(zero_copy_only=False)
            ]
        )
        return pa.array(forward(network_head, weight_sums)[:, 0])

    return reviews.withColumn(
        PREDICTION, predict(F.expr(active_ids(ids_in_range(ids_col, len(weights)))))
    )


class ReviewNetworkResult(NamedTuple):
    """The stored network units, scored validation rows, and their mean squared logarithmic error per epoch."""

    units: DataFrame
    validation: DataFrame
    errors: list[float]


def train_review_network(
    reviews: DataFrame, folder: str, *, n_passes: int = 5, seed: int = 0
) -> ReviewNetworkResult:
    """Train a dense network to predict ``liked``, overwriting the ``dataset`` and ``network`` tables in ``folder``.

    Only training rows labelled 0 or 1 are used for fitting. Validation rows are used only for reporting.
    """
    dataset = prepare_tokens(reviews, files.join(folder, "dataset")).rows
    rows = dataset.select(
        LIST_KEY,
        "split_name",
        "label_value",
        F.unwrap_udt("vector")["indices"].alias("token_ids"),
    )
    train_df = rows.filter(f"split_name = '{TRAINING}' AND {_IS_LABELLED}")
    validation_df = rows.filter(f"split_name = '{VALIDATION}'")
    network = init_random_network(VOCABULARY_SIZE, _REVIEW_LAYERS, seed)
    errors = []
    # Initialize the output bias between the labels to avoid a dead ReLU, which would never learn.
    network[-1].biases[:] = 0.5
    trainer = NetworkTrainer(
        _build_review_examples, LIST_KEY, dropout=_REVIEW_DROPOUT, seed=seed
    )
    for epoch in range(1, n_passes + 1):
        network = trainer.run_pass(train_df, network, epoch)
        predictions = score_reviews(validation_df.filter(_IS_LABELLED), network)
        (error,) = predictions.selectExpr(
            f"avg(pow(log1p({PREDICTION}) - log1p(label_value), 2))"
        ).first()
        if error is not None:
            errors.append(error)
            logger.info(
                "Validation error after pass %d: %.6f; mean so far: %.6f",
                epoch,
                error,
                fmean(errors),
            )
    network_table = SnapshotTable(reviews.sparkSession, files.join(folder, "network"))
    units = network_table.replace(
        network_to_table(reviews.sparkSession, "reviews", network)
    )
    return ReviewNetworkResult(units, score_reviews(validation_df, network), errors)


def _build_review_examples(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    ids = rows["token_ids"]
    vectors = np.zeros((len(rows), VOCABULARY_SIZE))
    vectors[
        np.repeat(np.arange(len(rows)), ids.value_lengths().to_numpy()),
        ids.flatten().to_numpy(),
    ] = 1
    return vectors, rows["label_value"].to_numpy()[:, None]
