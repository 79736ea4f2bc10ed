"""Cross-product sums grouped by missingness pattern, for use in chained imputation.

Columns are centered, missing values are set to 0, and an intercept column of ones is appended.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame

from pricewright.functions.sql import quote
from pricewright.runtime.blocks import (
    double_array,
    from_matrix,
    aggregate_arrays,
    to_matrix,
)
from pricewright.runtime.execution import cached
from pricewright.runtime.scratch import materialize

# The sums are collected to the driver if they fit in this much memory, and stay distributed otherwise.
MAX_COLLECTED_BYTES = 64 * 2**20

# Distributed sums are rematerialized once this many pending steps would have to be replayed on them.
_STEPS_PER_REWRITE = 32


class ImputationStep(NamedTuple):
    """Imputes the missing values of column ``target`` as a weighted sum of the row plus Gaussian noise."""

    target: int
    weights: np.ndarray
    noise_std: float


def _apply_step(
    missing_mask: np.ndarray, products: np.ndarray, step: ImputationStep
) -> None:
    """Apply a step to each pattern's cross-products in place, using the expected contribution of the noise."""
    target, weights, noise_std = step
    missing_indices = np.flatnonzero(missing_mask[:, target])
    target_products = products[missing_indices] @ weights
    target_products[:, target] = (
        target_products @ weights + products[missing_indices, -1, -1] * noise_std**2
    )
    products[missing_indices, target, :] = products[missing_indices, :, target] = (
        target_products
    )


def _unpack_patterns(patterns: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    return (
        patterns[:, :width] > 0,
        patterns[:, width:].reshape(-1, width + 1, width + 1).copy(),
    )


class CollectedPatterns:
    """Holds a small number of patterns on the driver, where each step runs in NumPy."""

    def __init__(self, patterns: np.ndarray, width: int):
        self._gaps, self._products = _unpack_patterns(patterns, width)

    def where_observed(self, target: int) -> np.ndarray:
        """Return the cross-products summed over the rows where column ``target`` is observed."""
        return self._products.sum(axis=0, where=~self._gaps[:, target, None, None])

    def apply(self, step: ImputationStep) -> None:
        _apply_step(self._gaps, self._products, step)


class DistributedPatterns:
    """Equivalent to ``CollectedPatterns`` when there are too many patterns to collect. Each step runs a Spark job."""

    def __init__(self, table: DataFrame, width: int):
        self._table = materialize(table, "gap-patterns")
        self._width = width
        self._pending: list[tuple] = []

    def _catch_up(self):
        width = self._width
        pending_steps = list(self._pending)

        def apply_pending_steps(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            missing_mask, products = _unpack_patterns(patterns, width)
            for step in pending_steps:
                _apply_step(missing_mask, products, step)
            return missing_mask, products

        return apply_pending_steps

    def where_observed(self, target: int) -> np.ndarray:
        apply_pending_steps = self._catch_up()

        def sum_observed_products(patterns: np.ndarray) -> np.ndarray:
            missing_mask, products = apply_pending_steps(patterns)
            return products[~missing_mask[:, target]].sum(axis=0)

        return aggregate_arrays(self._table, "pattern", sum_observed_products, np.add)[
            0
        ]

    def apply(self, step: ImputationStep) -> None:
        self._pending.append(tuple(step))
        if len(self._pending) < _STEPS_PER_REWRITE:
            return
        apply_pending_steps = self._catch_up()

        def update_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                mask, products = apply_pending_steps(to_matrix(batch.column(0)))
                yield pa.record_batch(
                    [from_matrix(np.hstack([mask, products.reshape(len(mask), -1)]))],
                    ["pattern"],
                )

        self._table = materialize(
            self._table.mapInArrow(update_batches, "pattern array<double>"),
            "gap-patterns",
        )
        self._pending = []


def aggregate_missing_patterns(
    df: DataFrame,
    columns: Sequence[str],
    means: np.ndarray,
    max_collected_bytes: int = MAX_COLLECTED_BYTES,
) -> CollectedPatterns | DistributedPatterns:
    """Sum the cross-products per missingness pattern, pre-aggregating each batch to avoid shuffling input rows."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = to_matrix(batch.column(0))
            missing_mask = ~np.isfinite(rows)
            design_matrix = np.column_stack(
                [np.where(missing_mask, 0.0, rows - means), np.ones(len(rows))]
            )
            sort_order = np.lexsort(np.packbits(missing_mask, axis=1).T)
            groups = np.split(
                sort_order,
                np.flatnonzero(np.diff(missing_mask[sort_order], axis=0).any(axis=1))
                + 1,
            )
            patterns = np.array(
                [missing_mask[indices[0]] for indices in groups], dtype=np.int8
            )
            products = np.array(
                [
                    (design_matrix[indices].T @ design_matrix[indices]).ravel()
                    for indices in groups
                ]
            )
            yield pa.record_batch(
                [from_matrix(patterns), from_matrix(products)], ["gaps", "products"]
            )

    features_df = df.selectExpr(
        f"{double_array([quote(name) for name in columns])} AS cells"
    )
    patterns_df = (
        features_df.mapInArrow(
            aggregate_batches, "gaps array<tinyint>, products array<double>"
        )
        .groupBy("gaps")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector("products"))).alias(
                "products"
            )
        )
        .selectExpr("concat(CAST(gaps AS ARRAY<DOUBLE>), products) AS pattern")
    )
    width = len(columns)
    max_patterns = max_collected_bytes // (8 * (width + (width + 1) ** 2))
    with cached(patterns_df):
        collected = patterns_df.limit(max_patterns + 1).toArrow()
        if len(collected) > max_patterns:
            return DistributedPatterns(patterns_df, width)
    return CollectedPatterns(to_matrix(collected.column(0).combine_chunks()), width)
