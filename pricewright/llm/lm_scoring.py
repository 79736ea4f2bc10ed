"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two n-gram models are trained: a target model on in-domain texts, and a background model on all documents.
They share the same order, smoothing and vocabulary. The vocabulary contains every token from both
inputs, so it grows with the corpus. Both models are stored in distributed Spark tables with no size limit.

Contexts and predicted tokens use the same vocabulary, so each model counts every n-gram in its texts.

The texts are tokenised once and staged in chunks. One shuffle gives each chunk the global counts
of its n-grams, and a second the global counts of their contexts. The texts are then scored per chunk.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from pricewright.llm.batches import (
    extend_hashes,
    list_array,
    map_partitions,
    lengths_to_offsets,
    concat_ranges,
)
from pricewright.llm.expressions import column, text_or_empty
from pricewright.llm.shared_sums import (
    distinct,
    pack,
    read_global_sums,
    aggregate_across_chunks,
    sum_by_index,
    unpack_int_matrix,
)
from pricewright.llm.staging import stage

# A token is a run of letters and digits, or any other single non-whitespace character.
TOKEN_PATTERN = r"[\p{L}\p{M}\p{N}]+|\S"
MODELS = ("target", "background")

# Pads the start and end of a text. It cannot collide with a real token.
_BOUNDARY = " "
_TOKENS_PER_CHUNK = 2**19

_CHUNK_SCHEMA = "n_tokens long, lengths binary, vocabulary binary, codes binary"
_BITS_SCHEMA = "n_events long, target_bits double, background_bits double"


def cross_entropy_difference(
    docs: DataFrame,
    target: DataFrame,
    *,
    order: int = 2,
    discount: float = 0.7,
    key: str = "doc_id",
    text: str = "text",
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Return one row per key with ``n_tokens``, ``target_loss``, ``background_loss`` and the loss difference, ``score``.

    Losses are in bits per lower-cased token, counting the end of the text as an extra token. A lower score
    means a document is more similar to ``target``. Both models use interpolated absolute discounting, and
    back off to a shorter context when the longer one is unseen.

    Null and blank texts are excluded from both models, and get 0 tokens and null losses. Rows that share a
    key, including null, are scored as one document. An empty target gives a uniform target model.
    Other columns are ignored. The counts are broadcast if the texts have at most ``max_broadcast_rows``
    n-grams, which does not change the result.
    """
    if order < 1 or not 0 < discount < 1:
        raise ValueError("The order must be positive, and the discount between 0 and 1")
    corpus = docs.select(column(key).alias("id"), text_or_empty(text).alias("text"))
    key_type = corpus.schema["id"].dataType
    in_domain = target.select(
        F.lit(None).cast(key_type).alias("id"), text_or_empty(text).alias("text")
    )
    by_model = [
        _build_chunks(df, order).withColumn("model", F.lit(model))
        for model, df in zip(MODELS, (in_domain, corpus))
    ]
    chunks = stage(
        by_model[0]
        .union(by_model[1])
        .withColumn("chunk", F.monotonically_increasing_id()),
        "token-chunks",
    )
    n_ngrams = order * (chunks.agg(F.sum("n_tokens")).first()[0] or 0)

    for name, count_fn in (("ngrams", _count_ngrams), ("contexts", _count_contexts)):
        sums = aggregate_across_chunks(
            chunks.filter("n_tokens > 0").drop("ids"),
            partial(count_fn, order=order),
            n_ngrams,
            name,
        )
        chunks = chunks.join(
            sums.hint("broadcast" if n_ngrams <= max_broadcast_rows else "merge"),
            "chunk",
            "left",
        )

    schema = StructType.fromDDL(_BITS_SCHEMA).add("id", key_type)
    column_names = schema.names

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, chunk in zip(batch["ids"], batch.drop_columns("ids").to_pylist()):
                yield pa.record_batch(
                    [*_sum_bits(chunk, order, discount), ids.values], column_names
                )

    bits = map_partitions(
        chunks.filter("model = 'background'"), score_partition, schema
    )
    loss_exprs = [
        f"try_divide(sum({model}_bits), sum(n_events)) AS {model}_loss"
        for model in MODELS
    ]
    scored = bits.groupBy("id").agg(
        *map(
            F.expr, ["nvl(sum(greatest(n_events - 1, 0)), 0) AS n_tokens", *loss_exprs]
        )
    )
    return scored.withColumn(
        "score", F.col("target_loss") - F.col("background_loss")
    ).withColumnRenamed("id", key)


def _build_chunks(texts: DataFrame, order: int) -> DataFrame:
    """Return one row per chunk of whole texts, with their ``ids`` and padded tokens as indices into a hashed ``vocabulary``."""
    boundary = F.lit(_BOUNDARY)
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(TOKEN_PATTERN), 0)
    padded = F.concat(F.array_repeat(boundary, order - 1), tokens, F.array(boundary))
    hashes = F.when(
        F.col("text").rlike(TOKEN_PATTERN),
        F.transform(padded, lambda token: F.xxhash64(token)),
    )
    schema = StructType.fromDDL(_CHUNK_SCHEMA).add(
        "ids", ArrayType(texts.schema["id"].dataType)
    )
    column_names = schema.names
    chunk_size = _TOKENS_PER_CHUNK

    def encode_chunk(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        ids, token_lists = (
            values.combine_chunks() for values in pa.Table.from_batches(batches).columns
        )
        lengths = token_lists.value_lengths().fill_null(0).to_numpy()
        packed = [
            [pack(array[:, None])]
            for array in (lengths, *distinct(token_lists.flatten()))
        ]
        return pa.record_batch(
            [[int(lengths.sum())], *packed, list_array([0, len(ids)], ids)],
            column_names,
        )

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_size = [], 0
        for batch in filter(len, batches):
            buffer.append(batch)
            if (
                buffer_size := buffer_size + len(batch) + len(batch["tokens"].values)
            ) >= chunk_size:
                yield encode_chunk(buffer)
                buffer, buffer_size = [], 0
        if buffer:
            yield encode_chunk(buffer)

    return map_partitions(
        texts.select("id", hashes.alias("tokens")), chunk_partition, schema
    )


class _Ngrams(NamedTuple):
    """Hashes of a chunk's distinct n-grams of all orders, hashes of their contexts, and each n-gram's context index.

    An event is a predicted token or the end of a text. ``events`` has one column per event, holding the
    indices of the n-grams that end at that position, shortest first.
    """

    hashes: np.ndarray
    context_hashes: np.ndarray
    contexts: np.ndarray
    events: np.ndarray
    n_events: np.ndarray


def _extract_ngrams(chunk: dict, order: int) -> _Ngrams:
    lengths, vocabulary, tokens = (
        unpack_int_matrix(chunk[name])[:, 0]
        for name in ("lengths", "vocabulary", "codes")
    )
    n_events = np.maximum(lengths - (order - 1), 0)
    end_offsets = lengths_to_offsets(lengths)[1:]
    positions = concat_ranges(end_offsets - n_events, end_offsets)
    hashes = [np.zeros(1, np.uint64)]
    contexts = []
    events = []
    level_offset = 0
    pairs, codes = np.arange(len(vocabulary)), tokens
    for level in range(order):
        if level:
            pairs, codes = distinct(np.roll(codes, 1) * len(vocabulary) + tokens)
        context, token = np.divmod(pairs, len(vocabulary))
        contexts.append(level_offset + context)
        level_offset += len(hashes[-1])
        events.append(level_offset - 1 + codes[positions])
        hashes.append(
            extend_hashes(hashes[-1][context], vocabulary.view(np.uint64)[token])
        )
    # The contexts are the empty n-gram and all n-grams below the highest order.
    all_hashes = np.concatenate(hashes).view(np.int64)
    return _Ngrams(
        all_hashes[1:],
        all_hashes[:level_offset],
        np.concatenate(contexts),
        np.array(events),
        n_events,
    )


def _count_ngrams(chunk: dict, order: int) -> np.ndarray:
    """Return each n-gram hash in a chunk with the chunk's partial count for each model."""
    ngrams = _extract_ngrams(chunk, order)
    counts = np.bincount(ngrams.events.ravel(), minlength=len(ngrams.hashes))
    return np.column_stack(
        [ngrams.hashes, *(counts * (chunk["model"] == model) for model in MODELS)]
    )


def _count_contexts(chunk: dict, order: int) -> np.ndarray:
    """Return each context hash in a chunk with its continuation counts: total and distinct per model, and distinct overall.

    Each n-gram is counted only by the chunk that owns it, to avoid double counting.
    """
    ngrams = _extract_ngrams(chunk, order)
    counts, is_owner = read_global_sums(chunk["ngrams"], ngrams.hashes)
    counts = counts.compress(is_owner, axis=0).T
    ngram_stats = np.vstack([counts, counts > 0, sum(counts) > 0]).T
    sums = sum_by_index(
        ngrams.contexts[is_owner], ngram_stats, len(ngrams.context_hashes)
    )
    return np.column_stack([ngrams.context_hashes, sums])


def _sum_bits(chunk: dict, order: int, discount: float) -> list[np.ndarray]:
    """Return each text's event count and its negative log-likelihood in bits under each model."""
    hashes, context_hashes, contexts, events, n_events = _extract_ngrams(chunk, order)
    if not n_events.any():
        return [n_events, *np.zeros((len(MODELS), len(n_events)))]
    counts = read_global_sums(chunk["ngrams"], hashes)[0].T
    context_stats = read_global_sums(chunk["contexts"], context_hashes)[0].T
    text_indices = np.repeat(np.arange(len(n_events)), n_events)
    bits = []
    for count, totals, n_distinct in zip(counts, *np.split(context_stats[:-1], 2)):
        discounted_probs = (
            np.maximum(count - discount, 0) / np.maximum(totals, 1)[contexts]
        )
        backoff_weights = np.where(
            totals > 0, discount * n_distinct / np.maximum(totals, 1), 1
        )[contexts]
        # Start from a uniform distribution: the empty context's distinct continuation count is the vocabulary size.
        probability = 1 / context_stats[-1, 0]
        for ngram_indices in events:
            probability = (
                discounted_probs[ngram_indices]
                + backoff_weights[ngram_indices] * probability
            )
        bits.append(np.bincount(text_indices, -np.log2(probability), len(n_events)))
    return [n_events, *bits]
