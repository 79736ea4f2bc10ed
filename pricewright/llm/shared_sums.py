"""Sum values by hashed key across all chunks of a corpus, and return to each chunk the totals for its keys.

One row per key would take several times as much space as the text. Instead, each chunk's keys are
shuffled as one packed matrix per hash bucket, and the sums are returned in the same order without
the keys. Keys are unique within a chunk, which limits skew: even a hot key has at most one row per chunk.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.llm.batches import map_partitions, lengths_to_offsets
from pricewright.llm.staging import stage

_PIECES_SCHEMA = "chunk long, bucket long, piece binary"
_PIECE_COLUMNS = ["chunk", "bucket", "piece"]
_KEYS_PER_BUCKET = 2**20
_N_PREFIXES = 2**16


def pack(matrix: np.ndarray) -> bytes:
    """Serialize and compress an int64 matrix, split into byte planes so that small values compress well."""
    planes = np.ascontiguousarray(matrix, np.int64).view(np.uint8).T
    return np.array(planes.shape, np.int32).tobytes() + pa.compress(
        planes.tobytes(), "zstd", asbytes=True
    )


def unpack_int_matrix(packed: bytes) -> np.ndarray:
    n_planes, n_rows = np.frombuffer(packed, np.int32, 2).tolist()
    planes = np.frombuffer(
        pa.decompress(packed[8:], n_planes * n_rows, "zstd"), np.uint8
    )
    return planes.reshape(n_planes, n_rows).T.copy().view(np.int64)


def distinct(keys: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys in order of first appearance, and each input key's index into them."""
    encoded = pc.dictionary_encode(keys)
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.int64)


def sum_by_index(indices: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """Sum the rows of ``values``, grouped by ``indices``."""
    sums = np.zeros((values.shape[1], n_groups), np.int64)
    for total, column in zip(sums, values.T):
        np.add.at(total, indices, column)
    return sums.T


def aggregate_across_chunks(
    chunks: DataFrame,
    pre_aggregate: Callable[[dict], np.ndarray],
    n_keys: int,
    output_col: str,
) -> DataFrame:
    """Return one row per ``chunk``, with the global sums for its keys packed into ``output_col``.

    ``pre_aggregate`` maps a chunk's fields to a matrix in which each row is a distinct key hash
    followed by its values. ``n_keys`` is an upper bound on the total row count of these matrices.
    Use ``read_global_sums`` to unpack ``output_col`` into one row per row of the chunk's matrix.
    """
    n_buckets = max(
        n_keys // _KEYS_PER_BUCKET + 1,
        chunks.sparkSession.sparkContext.defaultParallelism,
    )

    def split_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bounds = np.arange(1, n_buckets) * _N_PREFIXES // n_buckets
        for chunk in (chunk for batch in batches for chunk in batch.to_pylist()):
            matrix = pre_aggregate(chunk)
            matrix = matrix.take(_argsort_by_prefix(matrix[:, 0]), axis=0)
            parts = enumerate(
                np.split(matrix, np.searchsorted(_key_prefixes(matrix[:, 0]), bounds))
            )
            if pieces := {bucket: pack(part) for bucket, part in parts if len(part)}:
                yield pa.record_batch(
                    [[chunk["chunk"]] * len(pieces), [*pieces], [*pieces.values()]],
                    _PIECE_COLUMNS,
                )

    sums = stage(
        map_partitions(chunks, split_by_bucket, _PIECES_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(_sum_bucket, _PIECES_SCHEMA),
        output_col,
    )
    sorted_pieces = F.sort_array(F.collect_list(F.struct("bucket", "piece")))
    return (
        sums.repartition("chunk")
        .groupBy("chunk")
        .agg(sorted_pieces["piece"].alias(output_col))
    )


def read_global_sums(
    pieces: list[bytes], keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the global sums for a chunk's keys, and an ownership flag that is true in exactly one chunk per key."""
    inverse_order = np.empty(len(keys), np.int64)
    inverse_order[_argsort_by_prefix(keys)] = np.arange(len(keys))
    matrix = np.vstack([unpack_int_matrix(piece) for piece in pieces]).take(
        inverse_order, axis=0
    )
    return matrix[:, :-1], matrix[:, -1] > 0


def _key_prefixes(keys: np.ndarray) -> np.ndarray:
    return (keys >> 48).astype(np.uint16)


def _argsort_by_prefix(keys: np.ndarray) -> np.ndarray:
    return np.argsort(_key_prefixes(keys), kind="stable")


def _sum_bucket(pieces: pa.Table) -> pa.Table:
    rows = pieces.to_pylist()
    matrices = [unpack_int_matrix(row["piece"]) for row in rows]
    offsets = lengths_to_offsets([*map(len, matrices)])
    matrix = np.vstack(matrices)
    keys, key_indices = distinct(matrix[:, 0])
    sums = sum_by_index(key_indices, matrix[:, 1:], len(keys))
    is_first = np.diff(np.maximum.accumulate(key_indices), prepend=-1)
    for row, start, stop in zip(rows, offsets, offsets[1:]):
        row["piece"] = pack(
            np.column_stack([sums[key_indices[start:stop]], is_first[start:stop]])
        )
    return pa.Table.from_pylist(rows)
