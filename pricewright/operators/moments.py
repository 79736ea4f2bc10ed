"""Column means and cross-products: the sufficient statistics for linear models and PCA.

Moments of disjoint sets of rows can be merged, so a single pass grouped by fold supports every fit
and validation error in a cross-validation. Partial results are merged as centred moments (Chan,
Golub and LeVeque, 1979), which avoids precision loss on columns such as years and keeps the variance
of a constant column at exactly 0.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from pricewright.operators.columns import raise_if_non_finite
from pricewright.runtime.blocks import make_dict_merger, aggregate_arrays

Expansion = Callable[[np.ndarray], np.ndarray]


class Moments(NamedTuple):
    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @property
    def covariance(self) -> np.ndarray:
        return self.scatter / self.n_rows

    @property
    def std(self) -> np.ndarray:
        return np.sqrt(np.diag(self.scatter) / self.n_rows)

    def select(self, indices: Sequence[int]) -> Moments:
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.n_rows,
            self.mean[list(indices)],
            self.scatter[np.ix_(indices, indices)],
        )


def block_moments(block: np.ndarray) -> tuple:
    """Return a block's row count, column means and scatter matrix.

    A NaN affects only the statistics that involve its column.
    """
    centred = block - block[0]
    shift = centred.mean(axis=0)
    centred -= shift
    return len(block), block[0] + shift, centred.T @ centred


def pool_two(first: tuple, second: tuple) -> tuple:
    (n_first, mean_first, scatter_first), (n_second, mean_second, scatter_second) = (
        first,
        second,
    )
    n_rows = n_first + n_second
    delta = mean_second - mean_first
    scatter_between = np.outer(delta, delta) * (n_first * n_second / n_rows)
    return (
        n_rows,
        mean_first + delta * (n_second / n_rows),
        scatter_first + scatter_second + scatter_between,
    )


def merge_moments(partial_moments: Iterable[Moments]) -> Moments:
    """Merge partial moments into the moments of all their rows. An input passed twice is counted twice."""
    partial_moments = list(partial_moments)
    if not partial_moments:
        raise ValueError("There are no rows to fit on")
    with np.errstate(invalid="ignore"):
        return Moments(*reduce(pool_two, partial_moments))


def moments_by_group(
    df: DataFrame, array_expr: str, group: str, expand: Expansion | None = None
) -> dict[int, Moments]:
    """Compute the moments of an array expression's elements for each group of rows in one pass.

    ``expand`` derives features from the elements on the executors, for cases where that is cheaper than SQL.
    """

    def summarize(block: np.ndarray) -> tuple:
        return block_moments(expand(block) if expand else block)

    summaries = aggregate_arrays(df, array_expr, summarize, pool_two, group)
    return {group_id: Moments(*summaries[group_id]) for group_id in sorted(summaries)}


def moments_by_subset(
    df: DataFrame,
    array_expr: str,
    split: Callable[[np.ndarray], Iterable[tuple[Hashable, np.ndarray]]],
) -> dict[Hashable, Moments]:
    """Compute the moments of each named subset produced by ``split`` in one pass. Subsets may overlap."""

    def summarize(block: np.ndarray) -> dict:
        return {
            name: block_moments(subset) for name, subset in split(block) if len(subset)
        }

    summaries = aggregate_arrays(df, array_expr, summarize, make_dict_merger(pool_two))
    return {name: Moments(*stats) for name, stats in summaries.get(0, {}).items()}


def array_moments(
    df: DataFrame, array_expr: str, expand: Expansion | None = None
) -> Moments:
    return merge_moments(moments_by_group(df, array_expr, "0", expand).values())


def require_finite(moments: Moments, columns: Sequence[str]) -> None:
    """Raise an error listing any columns that contained missing or infinite values."""
    raise_if_non_finite(
        [
            name
            for name, sum_sq in zip(columns, np.diag(moments.scatter))
            if not np.isfinite(sum_sq)
        ]
    )
