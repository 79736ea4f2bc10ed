"""Aggregations for distribution plots: histograms, density curves and 2D histograms."""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import is_finite
from pricewright.functions.sql import aliased, literal, array_lookup, quote
from pricewright.operators.cells import (
    ColumnStatistics,
    column_statistics,
    finite_cells,
    attach_column_names,
)
from pricewright.operators.correlation import correlation
from pricewright.operators.quantiles import summarize_columns
from pricewright.runtime.execution import run_concurrently, create_small_dataframe

MAX_BINS = 50
ALL_BINS = -1

GRID_POINTS = 100
# A density curve extends this many bandwidths beyond the minimum and maximum.
GRID_MARGIN = 3
# A Gaussian kernel underflows to 0 at this many bandwidths, so skipping farther points loses no accuracy.
KERNEL_CUTOFF = 39
NEGLIGIBLE_DENSITY = 1e-30


class Bins(NamedTuple):
    """Equal-width bins over the range of a column's finite values."""

    n_values: int
    low: float
    high: float
    n_bins: int

    @classmethod
    def from_quartiles(cls, stats: ColumnStatistics, max_bins: int) -> Bins:
        """Compute bins with the Freedman-Diaconis rule, or the square-root rule if the interquartile range is 0."""
        n, low, high, (q1, q3) = (
            stats.n_values,
            stats.min_value,
            stats.max_value,
            stats.quantiles,
        )
        if n == 0:
            return cls(0, 0.0, 0.0, 0)
        if low == high:
            return cls(n, low, high, 1)
        estimated_bins = (
            (high - low) / (2 * (q3 - q1) / math.cbrt(n)) if q3 > q1 else math.isqrt(n)
        )
        return cls(n, low, high, math.ceil(min(estimated_bins, max_bins)))


def learn_bins(
    df: DataFrame, columns: Sequence[str], max_bins: int = MAX_BINS
) -> list[Bins]:
    column_stats = summarize_columns(df, columns, [0.25, 0.75])
    return [Bins.from_quartiles(column_stats[name], max_bins) for name in columns]


def _column_lookup_expressions(column_params: Sequence[tuple]) -> list[str]:
    """Given a tuple of parameters per column, build one lookup expression per parameter, indexed by ``column_no``."""
    return [array_lookup(values, "column_no") for values in zip(*column_params)]


def _bin_no(x: str, low: str, high: str, n_bins: str) -> str:
    """Return a SQL expression for a value's zero-based bin index. The maximum falls in the last bin."""
    return f"int(least(floor(try_divide({n_bins} * ({x} - {low}), {high} - {low})), {n_bins} - 1))"


def histograms(
    df: DataFrame, columns: Sequence[str], max_bins: int = MAX_BINS
) -> DataFrame:
    """Return the edges, ``n_values`` and ``density`` per column and ``bin_no``, including empty bins."""
    bins = learn_bins(df, columns, max_bins)
    n, low, high, n_bins = _column_lookup_expressions(bins)
    width = f"(({high} - {low}) / {n_bins})"
    bin_expr = _bin_no("value", low, high, n_bins)
    binned_df = finite_cells(df, columns).selectExpr(
        "column_no", f"{bin_expr} AS bin_no", "1 AS n"
    )
    zero_rows = [
        (column_no, bin_no, 0)
        for column_no, spec in enumerate(bins)
        for bin_no in range(spec.n_bins)
    ]
    by_bin = binned_df.union(
        create_small_dataframe(df.sparkSession, zero_rows, binned_df.schema)
    ).groupBy("column_no", "bin_no")
    histogram_df = by_bin.agg(F.sum("n").alias("n_values")).selectExpr(
        "column_no",
        "bin_no",
        f"{low} + bin_no * {width} AS lower_edge",
        f"IF(bin_no + 1 = {n_bins}, {high}, {low} + (bin_no + 1) * {width}) AS upper_edge",
        "n_values",
        f"try_divide(n_values, {n} * {width}) AS density",
    )
    return attach_column_names(histogram_df, columns)


def joint_histogram(
    df: DataFrame, x: str, y: str, max_bins: int = MAX_BINS
) -> DataFrame:
    """Return ``n_rows`` per non-empty (``x_bin``, ``y_bin``), with the ``pearson_r`` of the unbinned columns.

    Only rows where both values are finite are counted. Marginals and the grand total use ``ALL_BINS`` as the bin.
    """
    pairs_df = df.selectExpr(f"double({quote(x)}) AS x", f"double({quote(y)}) AS y")
    pairs_df = pairs_df.filter(f"{is_finite('x')} AND {is_finite('y')}")
    bins, pearson_r = run_concurrently(
        df.sparkSession,
        [
            lambda: learn_bins(pairs_df, ["x", "y"], max_bins),
            lambda: correlation(pairs_df, "x", "y"),
        ],
    )
    bin_columns = [
        F.expr(
            aliased(
                _bin_no(
                    axis, literal(spec.low), literal(spec.high), literal(spec.n_bins)
                ),
                f"{axis}_bin",
            )
        )
        for axis, spec in zip("xy", bins)
    ]
    counts_df = pairs_df.groupBy(*bin_columns).count()
    return (
        counts_df.cube("x_bin", "y_bin")
        .agg(F.sum("count").alias("n_rows"))
        .selectExpr(
            f"coalesce(x_bin, {ALL_BINS}) AS x_bin",
            f"coalesce(y_bin, {ALL_BINS}) AS y_bin",
            "n_rows",
            f"double({literal(pearson_r)}) AS pearson_r",
        )
    )


def density_curves(
    df: DataFrame,
    columns: Sequence[str],
    *,
    points: int = GRID_POINTS,
    cells_per_bandwidth: int | None = None,
) -> DataFrame:
    """Estimate the Gaussian kernel ``density`` of each column at each ``grid_value``, using Scott's bandwidth.

    Equal values are aggregated first, and each contributes to the grid points within the kernel cutoff.
    With ``cells_per_bandwidth``, values are grouped into that many buckets per bandwidth and replaced by
    the bucket mean, which makes the work after the scan independent of the number of distinct values.
    Columns with fewer than two distinct values are skipped.
    """
    column_stats = column_statistics(df, columns)
    nonconstant_stats = {
        name: stats for name, stats in column_stats.items() if stats.std_value
    }
    if not nonconstant_stats:
        return create_small_dataframe(
            df.sparkSession,
            [],
            "column_name string, point_no int, grid_value double, density double",
        )

    grid_params = []
    for stats in nonconstant_stats.values():
        sample_std = stats.std_value * math.sqrt(stats.n_values / (stats.n_values - 1))
        h = sample_std * stats.n_values ** (-1 / 5)
        low = stats.min_value - GRID_MARGIN * h
        high = stats.max_value + GRID_MARGIN * h
        grid_params.append(
            (
                h,
                low,
                (high - low) / (points - 1),
                stats.n_values * h * math.sqrt(2 * math.pi),
            )
        )
    bandwidth, start, step, normalizer = _column_lookup_expressions(grid_params)
    grid_value = f"({start} + point_no * {step})"

    bucket = (
        f"floor((value - {start}) / {bandwidth} * {cells_per_bandwidth})"
        if cells_per_bandwidth
        else "value"
    )
    by_bucket = finite_cells(df, list(nonconstant_stats)).groupBy(
        "column_no", F.expr(f"{bucket} AS cell")
    )
    first_point = f"int(greatest(floor((centre - {KERNEL_CUTOFF} * {bandwidth} - {start}) / {step}), 0))"
    last_point = f"int(least(ceil((centre + {KERNEL_CUTOFF} * {bandwidth} - {start}) / {step}), {points - 1}))"
    kernels_df = (
        by_bucket.agg(F.count("*").alias("n"), F.avg("value").alias("centre"))
        .selectExpr("*", f"explode(sequence({first_point}, {last_point})) AS point_no")
        .selectExpr("*", f"({grid_value} - centre) / {bandwidth} AS z")
        .selectExpr("column_no", "point_no", "n * exp(-z * z / 2) AS mass")
    )
    zero_rows = [
        (column_no, point_no, 0.0)
        for column_no in range(len(nonconstant_stats))
        for point_no in range(points)
    ]
    density_df = (
        kernels_df.union(
            create_small_dataframe(df.sparkSession, zero_rows, kernels_df.schema)
        )
        .groupBy("column_no", "point_no")
        .agg(F.expr(f"sum(mass) / {normalizer} AS density"))
    )
    density_expr = (
        f"IF(density < {literal(NEGLIGIBLE_DENSITY)}, 0D, density) AS density"
    )
    curves_df = density_df.selectExpr(
        "column_no", "point_no", f"{grid_value} AS grid_value", density_expr
    )
    return attach_column_names(curves_df, list(nonconstant_stats))
