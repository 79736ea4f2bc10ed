"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Each shard of the labelled rows trains from a
shared state, and the shard states are averaged after every epoch.

Features are unigrams and bigrams of the raw words and of their word shapes. A shape encodes case,
digits and punctuation but not spelling, and flags whether the word repeats the previous one or starts
a repeated phrase. Shapes let the model generalise to words and languages absent from the training data.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import (
    TokenizedBatch,
    extend_hashes,
    hash_strings,
    map_partitions,
    sanitize_utf8,
    with_batch_columns,
)
from pricewright.llm.expressions import column
from pricewright.runtime.execution import cached
from pricewright.runtime.stage import Fittable, Fitted

# Character-class patterns and their replacement symbols in a word shape.
_SHAPE_CLASSES = ((r"[\p{Ll}\p{Lo}\p{M}]+", "a"), (r"\p{Lu}+", "A"), (r"\p{N}+", "0"))
_PHRASE_WORDS = 3
_BIAS_SLOT = 0


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with a learning rate, smoothing term and L1/L2 penalties. A state has two rows: z and n."""

    alpha: float = 0.5
    beta: float = 0.5
    l1: float = 0.02
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def update(
        self, state: np.ndarray, slots: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        z, n = active_state = state.take(slots, axis=1)
        weights = self.weights(active_state)
        gradient = (_sigmoid((weights * values).sum()) - label) * values
        updated_n = n + gradient * gradient
        state[0, slots] = (
            z + gradient - (np.sqrt(updated_n) - np.sqrt(n)) / self.alpha * weights
        )
        state[1, slots] = updated_n


@dataclass
class QualityClassifier(Fittable):
    """Trains on the documents labelled 0 or 1 in ``labels``, a table with key and label columns.

    At most ``max_examples`` labels are used, selected by smallest key hash. This limit allows them to be
    broadcast, so the other texts are never shuffled. Null and non-binary labels are ignored, a key with
    conflicting labels resolves to 0, and documents are not deduplicated. The model depends on
    ``n_shards`` but not on the cluster or the row order.
    """

    labels: DataFrame
    label: str = "quality"
    key: str = "doc_id"
    text: str = "text"
    max_examples: int = 200_000
    n_slots: int = 2**18
    n_shards: int = 8
    n_epochs: int = 4
    optimizer: Ftrl = Ftrl()

    def _fit(self, docs: DataFrame) -> QualityModel:
        state = np.zeros((2, self.n_slots))
        with cached(self._examples(docs)) as examples:
            for _ in range(self.n_epochs):
                state = _run_epoch(examples, state, self.optimizer)
        return QualityModel(self.text, self.optimizer.weights(state))

    def _examples(self, docs: DataFrame) -> DataFrame:
        """Return the labelled texts with one partition per shard, in a deterministic pseudo-random order."""
        labels = self.labels.select(
            column(self.key), column(self.label).cast("int")
        ).toDF("id", "label")
        labels = (
            labels.filter("id IS NOT NULL AND label IN (0, 1)")
            .groupBy("id")
            .agg(F.min("label").alias("label"))
        )
        sampled_labels = labels.orderBy(F.xxhash64("id"), "id").limit(self.max_examples)
        texts = docs.select(column(self.key), sanitize_utf8(self.text)).toDF(
            "id", "text"
        )
        examples = texts.join(F.broadcast(sampled_labels), "id")
        sharded = examples.repartitionById(
            self.n_shards, F.pmod(F.hash("id"), F.lit(self.n_shards))
        )
        return sharded.sortWithinPartitions(F.xxhash64("id", "text")).select(
            "text", "label"
        )


@dataclass
class QualityModel(Fitted):
    """Adds ``score``, the probability of label 1, computed from a sparse dot product over each full text.

    A null or blank text is scored by the intercept alone. A model trained without labels returns 0.5.
    """

    text: str
    weights: np.ndarray

    def _transform(self, docs: DataFrame) -> DataFrame:
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            offsets, slots, values = extract_hashed_features(texts, len(weights.value))
            return [
                _sigmoid(np.add.reduceat(weights.value[slots] * values, offsets[:-1]))
            ]

        return with_batch_columns(
            docs, sanitize_utf8(self.text), score_batch, "score double"
        )


def extract_hashed_features(
    texts: pa.Array, n_slots: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' sparse vectors as CSR offsets, slots and values. Feature values are ``sqrt(count / n_words)``."""
    words = TokenizedBatch.of(texts)
    text_indices = words.text_numbers
    shapes = words.vocabulary
    for pattern, symbol in _SHAPE_CLASSES:
        shapes = pc.replace_substring_regex(shapes, pattern, symbol)
    word_hashes = hash_strings(words.vocabulary)[words.codes]
    phrase_ids = extend_hashes(
        words.ngram_hashes(word_hashes, _PHRASE_WORDS), text_indices.view(np.uint64)
    )
    phrase_ids = pa.array(phrase_ids).dictionary_encode().indices.to_numpy()
    repeats_previous = (word_hashes == np.roll(word_hashes, 1)) & (
        np.arange(len(word_hashes)) > words.offsets[text_indices]
    )
    shape_hashes = extend_hashes(
        hash_strings(shapes)[words.codes],
        (np.bincount(phrase_ids)[phrase_ids] > 1) | repeats_previous,
    )

    flat_indices = [np.arange(len(texts)) * n_slots + _BIAS_SLOT]
    for hashes in (
        word_hashes,
        shape_hashes,
        words.ngram_hashes(word_hashes, 2),
        words.ngram_hashes(shape_hashes, 2),
    ):
        flat_indices.append(
            text_indices * n_slots
            + 1
            + (hashes % np.uint64(n_slots - 1)).view(np.int64)
        )
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    row_indices, slots = np.divmod(flat_indices, n_slots)
    values = np.where(
        slots == _BIAS_SLOT,
        1,
        np.sqrt(counts / np.maximum(words.lengths, 1)[row_indices]),
    )
    return np.searchsorted(row_indices, np.arange(len(texts) + 1)), slots, values


def _sigmoid(margins):
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _run_epoch(examples: DataFrame, state: np.ndarray, optimizer: Ftrl) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and return the mean of the resulting states."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast(state)

    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_state = broadcast_state.value.copy()
        n_rows = 0
        for batch in filter(len, batches):
            offsets, slots, values = extract_hashed_features(
                batch["text"], local_state.shape[1]
            )
            for start, stop, label in zip(
                offsets, offsets[1:], batch["label"].to_numpy()
            ):
                optimizer.update(
                    local_state, slots[start:stop], values[start:stop], label
                )
            n_rows += len(batch)
        if n_rows:
            yield pa.record_batch({"state": [local_state.tobytes()]})

    shard_states = map_partitions(examples, train_shard, "state binary").collect()
    broadcast_state.unpersist()
    return np.mean(
        [np.frombuffer(row.state).reshape(state.shape) for row in shard_states]
        or [state],
        axis=0,
    )
