"""Pearson correlation over pairwise-complete observations."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from pricewright.functions.numeric import is_finite
from pricewright.functions.sql import quote
from pricewright.runtime.blocks import double_array, aggregate_arrays
from pricewright.runtime.execution import create_small_dataframe

# The built-in corr fails on a constant column; this expression returns null instead.
PEARSON_R = """IF(min(x) < max(x) AND min(y) < max(y),
    try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)), NULL)"""
_BOTH_FINITE = f"{is_finite('x')} AND {is_finite('y')}"
_MATRIX_SCHEMA = (
    "left_column string, right_column string, n_pairs bigint, pearson_r double"
)


def correlation(df: DataFrame, first: str, second: str) -> float | None:
    pairs_df = df.selectExpr(
        f"double({quote(first)}) AS x", f"double({quote(second)}) AS y"
    ).filter(_BOTH_FINITE)
    return pairs_df.selectExpr(PEARSON_R).first()[0]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_pairs`` and ``pearson_r`` for every ordered pair of ``left_column`` and ``right_column``.

    Each pair uses the rows where both values are finite, regardless of other columns. All pairs
    are computed in one pass, using a few masked matrix products per batch.
    """
    moments = aggregate_arrays(
        df,
        double_array(map(quote, columns)),
        _pairwise_moments,
        _merge_pairwise_moments,
    )
    counts, _, squares, products, mins, maxs = moments.get(0) or _pairwise_moments(
        np.full((1, len(columns)), np.nan)
    )
    with np.errstate(all="ignore"):
        pearson_r = (
            (products + products.T) / 2 / (np.sqrt(squares) * np.sqrt(squares.T))
        )
    has_variance = (mins < maxs) & (mins < maxs).T
    rows = [
        (
            columns[i],
            columns[j],
            int(counts[i, j]),
            float(pearson_r[i, j]) if has_variance[i, j] else None,
        )
        for i, j in np.ndindex(counts.shape)
    ]
    return create_small_dataframe(df.sparkSession, rows, _MATRIX_SCHEMA)


def _pairwise_moments(block: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return pairwise counts, means, centered sums of squares and cross-products, minimums and maximums.

    Entry [i, j] covers the rows where columns i and j are both finite. Univariate statistics describe column i.
    """
    is_present = np.isfinite(block)
    shift = np.ma.median(np.ma.masked_invalid(block), axis=0).filled(0)
    values = np.where(is_present, block - shift, 0)
    present = is_present.astype(float)
    counts = present.T @ present
    sums = values.T @ present
    means = sums / np.maximum(counts, 1)
    min_input = np.where(is_present, block, np.inf).T.copy()
    max_input = np.where(is_present, block, -np.inf).T.copy()
    mins = np.column_stack(
        [
            min_input.min(axis=1, where=row_mask, initial=np.inf)
            for row_mask in is_present.T
        ]
    )
    maxs = np.column_stack(
        [
            max_input.max(axis=1, where=row_mask, initial=-np.inf)
            for row_mask in is_present.T
        ]
    )
    squares = np.square(values).T @ present - sums * means
    products = values.T @ values - sums * means.T
    return counts, means + shift[:, None], squares, products, mins, maxs


def _merge_pairwise_moments(first: tuple, second: tuple) -> tuple[np.ndarray, ...]:
    counts, means, squares, products, mins, maxs = zip(first, second)
    delta = means[1] - means[0]
    weight = counts[1] / np.maximum(sum(counts), 1)
    weighted_delta = delta * weight * counts[0]
    pooled = (
        sum(squares) + weighted_delta * delta,
        sum(products) + weighted_delta * delta.T,
    )
    return (
        sum(counts),
        means[0] + delta * weight,
        *pooled,
        np.minimum(*mins),
        np.maximum(*maxs),
    )
