"""Arrow batch utilities for processing text in Python workers, using flat arrays instead of one object per word."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewright.llm.expressions import column
from pricewright.runtime.session import set_if_unset

# Intermediate arrays use about 50 times the memory of the text, so keep batches well below Spark's default size.
MAX_BATCH_BYTES = 2 * 2**20


def _limit_batch_size(spark: SparkSession) -> None:
    set_if_unset(spark, {"spark.sql.execution.arrow.maxBytesPerBatch": MAX_BATCH_BYTES})


def sanitize_utf8(name: str) -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD so that Python can decode it."""
    return F.make_valid_utf8(column(name))


def with_batch_columns(
    df: DataFrame,
    input_col: Column,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    """Add or replace the columns in ``schema`` using an Arrow UDF. ``batch_fn`` returns one array per column."""
    _limit_batch_size(df.sparkSession)
    struct = StructType.fromDDL(schema)
    names = struct.names

    def compute_struct(values: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(batch_fn(values), names)

    result = F.arrow_udf(compute_struct, struct)(input_col)
    return df.withColumns({name: result[name] for name in names})


def map_partitions(
    df: DataFrame, partition_fn: Callable[[Iterator], Iterator], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a batch size limit suitable for long texts."""
    _limit_batch_size(df.sparkSession)
    return df.mapInArrow(partition_fn, schema)


def flat_map(
    df: DataFrame, batch_fn: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Map each non-empty batch to any number of rows. ``batch_fn`` takes and returns one array per column."""
    names = StructType.fromDDL(schema).names

    def compute_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield pa.record_batch(list(batch_fn(*batch.columns)), names)

    return map_partitions(df, compute_batches, schema)


def broadcast_lazy_singleton[Built](
    spark: SparkSession, factory: Callable[..., Built], *args
) -> Callable[[], Built]:
    """Broadcast plain ``args`` and return a getter that lazily calls ``factory(*args)`` once per Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_instance() -> Built:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_instance


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, stop) into a single array."""
    offsets = lengths_to_offsets(stops - starts)
    return np.repeat(starts - offsets[:-1], stops - starts) + np.arange(offsets[-1])


def list_array(
    offsets: np.ndarray, values: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values, mask=null_mask
    )


def extend_hashes(hashes: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Update each 64-bit sequence hash with one more item, using the SplitMix64 constants."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15) + items
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded words: text i is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``. Null texts are empty."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        split = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = split.flatten()
        is_word = pc.binary_length(tokens).to_numpy() > 0
        encoded = tokens.filter(is_word).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_word)[split.offsets.to_numpy()],
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def text_numbers(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def ngram_hashes(self, word_hashes: np.ndarray, width: int) -> np.ndarray:
        """Return the hash of the n-gram starting at each word, truncating n-grams at the end of their text."""
        remaining = np.repeat(self.offsets[1:], self.lengths) - np.arange(
            len(word_hashes)
        )
        ngrams = word_hashes
        for shift in range(1, width):
            ngrams = extend_hashes(
                ngrams, np.roll(word_hashes, -shift) * (remaining > shift)
            )
        return ngrams
