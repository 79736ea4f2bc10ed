"""Exact order statistics without shuffling rows or collecting a column into a single task.

Spark's exact ``percentile`` gathers every distinct value of a column in one task. Here each task
builds a bounded-size histogram per column, and the merged histograms identify the bucket that
contains each target rank. A rank resolves immediately if it is at a bucket boundary or in a
single-valued bucket, which is the usual case. Otherwise the bucket is refined by another pass over
only its values. Data skew, such as one value filling a third of the column, adds no cost.
"""

from __future__ import annotations

import math
import operator
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import DataFrame

from pricewright.functions.sql import array_of, chain, literal, quote
from pricewright.operators.cells import ColumnStatistics
from pricewright.operators.moments import Moments, block_moments, pool_two
from pricewright.runtime.blocks import (
    make_dict_merger,
    make_tuple_merger,
    aggregate_arrays,
)

MAX_BUCKETS = 16_384
MEDIAN = (0.5,)

# (ignored_bits, mins, maxs, counts), with buckets in ascending order. Values share a bucket if
# they differ only in the lowest ignored_bits bits.
Histogram = tuple[int, np.ndarray, np.ndarray, np.ndarray]


def _coarsen_histogram(
    ignored_bits: int, mins: np.ndarray, maxs: np.ndarray, counts: np.ndarray
) -> Histogram:
    """Merge sorted buckets, ignoring the fewest additional low bits needed to stay within ``MAX_BUCKETS``."""
    bits = mins.view(np.uint64)
    bit_diffs = bits[1:] ^ bits[:-1]
    if np.count_nonzero(bit_diffs >> ignored_bits) >= MAX_BUCKETS:
        ignored_bits = int(
            np.partition(bit_diffs, -MAX_BUCKETS)[-MAX_BUCKETS]
        ).bit_length()
    starts = np.flatnonzero(np.append(len(mins) > 0, bit_diffs >> ignored_bits > 0))
    return (
        ignored_bits,
        mins[starts],
        np.maximum.reduceat(maxs, starts),
        np.add.reduceat(counts, starts),
    )


def _histogram(values: np.ndarray) -> Histogram:
    # Adding 0 normalizes -0.0, which has a different bit pattern, to 0.0.
    distinct, counts = np.unique(values + 0, return_counts=True)
    return _coarsen_histogram(0, distinct, distinct, counts)


def _merge_histograms(first: Histogram, second: Histogram) -> Histogram:
    mins, maxs, counts = (np.concatenate(parts) for parts in zip(first[1:], second[1:]))
    order = np.argsort(mins, kind="stable")
    return _coarsen_histogram(
        max(first[0], second[0]), mins[order], maxs[order], counts[order]
    )


@dataclass
class _RankSearch:
    """Search state for one order statistic: the value at ``offset`` among ``size`` values in [``low``, ``high``].

    ``slack`` is the allowed absolute rank error.
    """

    expression: str
    offset: int
    slack: int = 0
    low: float = -math.inf
    high: float = math.inf
    size: int = 0

    def narrow(self, histogram: Histogram) -> _RankSearch:
        _, mins, maxs, counts = histogram
        bucket = np.searchsorted(counts.cumsum(), self.offset, side="right")
        self.offset -= int(counts[:bucket].sum())
        self.low, self.high, self.size = (
            mins[bucket].item(),
            maxs[bucket].item(),
            counts[bucket].item(),
        )
        return self

    @property
    def value(self) -> float | None:
        if self.offset <= self.slack or self.low == self.high:
            return self.low
        return self.high if self.offset + self.slack >= self.size - 1 else None


def _histograms_for_searches(
    df: DataFrame, searches: Sequence[_RankSearch]
) -> list[Histogram]:
    bounds = [(search.low, search.high) for search in searches]
    predicates = [
        f"{s.expression} >= {literal(s.low)} AND {s.expression} <= {literal(s.high)}"
        for s in searches
    ]
    return aggregate_arrays(
        df.filter(chain("OR", list(dict.fromkeys(predicates)))),
        array_of(search.expression for search in searches),
        lambda block: [
            _histogram(x[(x >= low) & (x <= high)])
            for x, (low, high) in zip(block.T, bounds)
        ],
        lambda first, second: list(map(_merge_histograms, first, second)),
    )[0]


def _resolve_searches(df: DataFrame, searches: Sequence[_RankSearch]) -> None:
    while searches := [search for search in searches if search.value is None]:
        for search, histogram in zip(searches, _histograms_for_searches(df, searches)):
            search.narrow(histogram)


def order_statistics(
    df: DataFrame, column: str, ranks: Callable[[int], Sequence[int]]
) -> list[int]:
    """Return an integer column's values at the zero-based ranks given by ``ranks(non_null_count)``."""
    non_null_df = df.filter(f"{quote(column)} IS NOT NULL")
    expression = f"bigint({quote(column)})"
    histograms = aggregate_arrays(
        non_null_df,
        array_of([expression]),
        lambda block: _histogram(block[:, 0]),
        _merge_histograms,
    )
    n_values = int(histograms[0][-1].sum()) if histograms else 0
    searches = [
        _RankSearch(expression, rank).narrow(histograms[0]) for rank in ranks(n_values)
    ]
    _resolve_searches(non_null_df, searches)
    return [search.value for search in searches]


def _summarize_block(block: np.ndarray) -> tuple[int, dict]:
    """Return the row count, plus the histogram and moments of each column that has finite values."""
    columns = (values[np.isfinite(values)] for values in block.T.copy())
    return len(block), {
        i: (_histogram(x), block_moments(x[:, None]))
        for i, x in enumerate(columns)
        if len(x)
    }


_merge_summaries = make_tuple_merger(
    operator.add, make_dict_merger(make_tuple_merger(_merge_histograms, pool_two))
)


def _finalize_statistics(
    df: DataFrame,
    columns: Mapping[str, tuple[int, tuple | None]],
    shares: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, ColumnStatistics]:
    """Resolve quantiles and build each expression's statistics from its row count and merged summary."""
    searches = {}
    for expression, (_, summary) in columns.items():
        if summary:
            histogram, (n_values, _, _) = summary
            for rank in {
                round_fn(prob * (n_values - 1))
                for prob in shares
                for round_fn in (math.floor, math.ceil)
            }:
                searches[expression, rank] = _RankSearch(
                    expression, rank, int(rank_error * n_values)
                ).narrow(histogram)
    _resolve_searches(df, list(searches.values()))

    def interpolate_quantile(expression: str, position: float) -> float:
        lower, upper = (
            searches[expression, round_fn(position)].value
            for round_fn in (math.floor, math.ceil)
        )
        return (
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )

    def build_statistics(
        expression: str, n_rows: int, summary: tuple | None
    ) -> ColumnStatistics:
        if not summary:
            return ColumnStatistics(n_missing=n_rows, quantiles=(None,) * len(shares))
        (_, mins, maxs, _), moments = summary[0], Moments(*summary[1])
        return ColumnStatistics(
            n_missing=n_rows - moments.n_rows,
            n_values=moments.n_rows,
            mean_value=moments.mean.item(),
            std_value=moments.std.item(),
            min_value=mins[0].item(),
            max_value=maxs[-1].item(),
            quantiles=tuple(
                interpolate_quantile(expression, prob * (moments.n_rows - 1))
                for prob in shares
            ),
            is_whole=bool(((mins == maxs) & (mins % 1 == 0)).all()),
        )

    return {
        expression: build_statistics(expression, *aggregates)
        for expression, aggregates in columns.items()
    }


def _summarize_by_group(
    df: DataFrame, expressions: Sequence[str], group: str = "0"
) -> dict[int, tuple[int, dict]]:
    return (
        aggregate_arrays(
            df, array_of(expressions), _summarize_block, _merge_summaries, group
        )
        if expressions
        else {}
    )


def summarize_columns(
    df: DataFrame,
    columns: Sequence[str],
    shares: Sequence[float],
    rank_error: float = 0.0,
) -> dict[str, ColumnStatistics]:
    """Compute statistics over each column's finite values, with linearly interpolated quantiles.

    Quantiles are exact by default. A nonzero ``rank_error`` allows that relative rank error, which
    can avoid the refinement passes.
    """
    expressions = [f"double({quote(name)})" for name in columns]
    n_rows, by_column = _summarize_by_group(df, expressions).get(0, (0, {}))
    stats = _finalize_statistics(
        df,
        {expr: (n_rows, by_column.get(i)) for i, expr in enumerate(expressions)},
        shares,
        rank_error,
    )
    return {name: stats[expression] for name, expression in zip(columns, expressions)}


def summarize_leave_one_group_out(
    df: DataFrame, columns: Sequence[str], shares: Sequence[float], group: str
) -> dict[int, dict[str, ColumnStatistics]]:
    """Compute ``summarize_columns`` with each group held out, in shared passes. Assumes a small number of groups."""

    def mask_group(group_id: int, name: str) -> str:
        return f"IF({group} = {group_id}, NULL, double({quote(name)}))"

    by_group = _summarize_by_group(
        df, [f"double({quote(name)})" for name in columns], group
    )
    merged = {}
    for group_id in by_group:
        other_summaries = [
            summary for other_id, summary in by_group.items() if other_id != group_id
        ]
        n_rows, by_column = reduce(_merge_summaries, other_summaries, (0, {}))
        merged |= {
            mask_group(group_id, name): (n_rows, by_column.get(i))
            for i, name in enumerate(columns)
        }
    stats = _finalize_statistics(df, merged, shares)
    return {
        group_id: {name: stats[mask_group(group_id, name)] for name in columns}
        for group_id in by_group
    }
