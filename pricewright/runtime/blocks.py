"""Matrix operations inside Spark tasks, for aggregations that would otherwise need thousands of SQL expressions."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from pricewright.functions.sql import array_of

Summary = TypeVar("Summary")

# Maximum number of partial summaries merged at each node of the aggregation tree.
MERGE_FAN_IN = 16


def double_array(expressions: Iterable[str]) -> str:
    return array_of(f"double({expression})" for expression in expressions)


def to_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert a non-empty batch of equal-length arrays to matrix rows, mapping null to NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def from_matrix(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list level per extra dimension, mapping NaN to null."""
    if matrix.ndim == 1:
        return pa.array(matrix, from_pandas=True)
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, from_matrix(matrix.reshape(-1, *matrix.shape[2:]))
    )


def multiply_rows(rows: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Compute ``rows @ matrix`` row by row, so results are bitwise identical regardless of batching."""
    return np.matmul(np.ascontiguousarray(rows)[:, None, :], matrix)[:, 0]


def add_each(first: tuple, second: tuple) -> tuple:
    """Add two tuples of partial sums element-wise."""
    return tuple(a + b for a, b in zip(first, second))


def make_tuple_merger(*merge_funcs: Callable) -> Callable[[tuple, tuple], tuple]:
    """Return a function that merges two tuples of summaries, using one merge function per position."""
    return lambda first, second: tuple(
        merge(a, b) for merge, a, b in zip(merge_funcs, first, second)
    )


def make_dict_merger(
    merge: Callable[[Summary, Summary], Summary],
) -> Callable[[dict, dict], dict]:
    """Return a function that merges two dicts of summaries by key. The dicts may have different keys."""

    def merge_dicts(first: dict, second: dict) -> dict:
        return (
            first
            | second
            | {
                key: merge(first[key], second[key])
                for key in first.keys() & second.keys()
            }
        )

    return merge_dicts


def aggregate_partitions(
    df: DataFrame,
    summarize: Callable[[Iterator[pa.RecordBatch]], dict],
    merge: Callable[[Summary, Summary], Summary],
) -> dict:
    """Summarize each partition's non-empty batches by key, then merge the results with a tree aggregation."""
    merge_dicts = make_dict_merger(merge)

    def summarize_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            [pa.array([pickle.dumps(summarize(filter(len, batches)))])], ["summaries"]
        )

    def merge_partial(acc: dict, row: tuple[bytes]) -> dict:
        return merge_dicts(acc, pickle.loads(row[0]))

    partials = df.mapInArrow(summarize_and_serialize, "summaries binary").rdd
    depth = math.ceil(math.log(max(partials.getNumPartitions(), 2), MERGE_FAN_IN))
    # Merge on the driver when the tree has one level, to avoid a second Python worker per task.
    return (
        reduce(merge_partial, partials.collect(), {})
        if depth == 1
        else partials.treeAggregate({}, merge_partial, merge_dicts, depth)
    )


def aggregate_arrays(
    df: DataFrame,
    array_expr: str,
    summarize: Callable[[np.ndarray], Summary],
    merge: Callable[[Summary, Summary], Summary],
    group_expr: str = "0",
) -> dict[int, Summary]:
    """Aggregate each group of rows into a fixed-size summary, in one pass and without shuffling rows.

    Each task stacks the values of ``array_expr`` into matrices and summarizes them. The partial
    summaries, which must contain only built-in and NumPy types, are merged with a tree aggregation.
    ``group_expr`` is a low-cardinality integer expression, such as a fold number. Empty groups
    are omitted from the result.
    """
    merge_groups = make_dict_merger(merge)

    def summarize_partition(batches: Iterator[pa.RecordBatch]) -> dict[int, Summary]:
        acc = {}
        for batch in batches:
            group_ids, matrix = batch.column(0).to_numpy(), to_matrix(batch.column(1))
            unique_ids = np.unique(group_ids).tolist()
            with np.errstate(all="ignore"):
                partials = {
                    g: summarize(
                        matrix[group_ids == g] if len(unique_ids) > 1 else matrix
                    )
                    for g in unique_ids
                }
                acc = merge_groups(acc, partials)
        return acc

    arrays_df = df.selectExpr(
        f"int({group_expr}) AS group_no", f"{array_expr} AS cells"
    )
    return aggregate_partitions(arrays_df, summarize_partition, merge)
