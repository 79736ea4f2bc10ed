"""Data profiling: missing values, invalid values and column distributions."""

import math
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField

from pricewright.functions.numeric import INFINITY, is_missing
from pricewright.functions.sql import array_of, chain, literal, array_lookup, quote
from pricewright.operators.cells import (
    describe_columns,
    explode_cells,
    attach_column_names,
)
from pricewright.operators.columns import (
    select_columns,
    numeric_names,
    raise_if_non_finite,
)
from pricewright.operators.moments import Expansion
from pricewright.operators.quantiles import summarize_columns
from pricewright.operators.scale import SKEW_THRESHOLD
from pricewright.runtime.blocks import double_array, make_tuple_merger, aggregate_arrays
from pricewright.runtime.execution import create_small_dataframe

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
SKETCH_BITS = 14

_PROFILE_SCHEMA = (
    "column_name string, n_values bigint, min_value double, q1 double, median_value double, q3 double, "
    "max_value double, mean_value double, std_value double"
)


def _count_missing_cells(df: DataFrame, *extra_conditions: str) -> DataFrame:
    """Return ``n_missing`` per ``column_no``. Extra conditions are counted as additional trailing columns."""
    flags_df = explode_cells(
        df, array_of([*map(is_missing, df.schema), *extra_conditions])
    )
    return (
        flags_df.filter("value")
        .groupBy("column_no")
        .agg(F.count("*").alias("n_missing"))
    )


def null_counts(df: DataFrame) -> DataFrame:
    """Return ``column_name`` and ``n_missing`` for each column, of any type, that has null or NaN values."""
    return attach_column_names(_count_missing_cells(df), df.columns)


class SparseColumnsResult(NamedTuple):
    table: DataFrame
    report: DataFrame


def drop_sparse_columns(
    df: DataFrame, max_missing_share: float = 0.8
) -> SparseColumnsResult:
    """Drop columns whose fraction of missing values exceeds ``max_missing_share``.

    Returns the remaining table and a report of each column's ``missing_share`` and ``is_kept``.
    """
    counts = dict(_count_missing_cells(df, "true").collect())
    n_rows = counts.get(len(df.columns))
    shares = [
        n_rows and counts.get(column_no, 0) / n_rows
        for column_no in range(len(df.columns))
    ]
    rows = [
        (name, share, share is None or share <= max_missing_share)
        for name, share in zip(df.columns, shares)
    ]
    report_df = create_small_dataframe(
        df.sparkSession,
        rows,
        "column_name string, missing_share double, is_kept boolean",
    )
    return SparseColumnsResult(
        select_columns(df, [name for name, _, is_kept in rows if is_kept]), report_df
    )


def invalid_columns(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    *,
    infinite: bool = True,
    negative: bool = True,
) -> DataFrame:
    """Return ``n_missing``, ``n_infinite`` and ``n_negative`` for each numeric column that has such values.

    If ``infinite`` or ``negative`` is false, those values are still counted but do not cause a
    column to be reported.
    """
    names = numeric_names(df) if columns is None else columns
    conditions = {
        "n_missing": "value IS NULL OR isnan(value)",
        "n_infinite": f"abs(value) = {INFINITY}",
        "n_negative": "value < 0",
    }
    invalid_df = explode_cells(df, double_array(map(quote, names))).filter(
        chain("OR", list(conditions.values()))
    )
    count_exprs = [
        F.expr(f"count_if({condition}) AS {name}")
        for name, condition in conditions.items()
    ]
    checks = [
        f"{name} > 0"
        for name, is_enabled in zip(conditions, (True, infinite, negative))
        if is_enabled
    ]
    return attach_column_names(
        invalid_df.groupBy("column_no").agg(*count_exprs).filter(chain("OR", checks)),
        names,
    )


def select_invalid_columns(
    df: DataFrame, key: str, *, infinite: bool = True, negative: bool = True
) -> DataFrame:
    """Select the key and the columns reported by ``invalid_columns``."""
    names = numeric_names(df, exclude=[key])
    invalid = {
        row.column_name
        for row in invalid_columns(
            df, names, infinite=infinite, negative=negative
        ).collect()
    }
    return select_columns(df, [key, *(name for name in names if name in invalid)])


def invalid_rows(df: DataFrame, key: str, *, negative: bool = True) -> DataFrame:
    """Return rows with a missing or, optionally, negative numeric value.

    Appends ``missing_columns`` and ``negative_columns``, comma-separated lists of the affected
    columns in schema order.
    """
    names = numeric_names(df, exclude=[key])
    missing_checks = [is_missing(df.schema[name]) for name in names]
    negative_checks = [f"{quote(name)} < 0" for name in names]

    def build_names_expr(conditions: Sequence[str]) -> str:
        name_exprs = ", ".join(
            f"IF({condition}, {literal(name)}, NULL)"
            for condition, name in zip(conditions, names)
        )
        return f"concat_ws(',', {name_exprs})"

    invalid_df = df.filter(
        chain("OR", missing_checks + negative_checks if negative else missing_checks)
    )
    return invalid_df.selectExpr(
        "*",
        f"{build_names_expr(missing_checks)} AS missing_columns",
        f"{build_names_expr(negative_checks)} AS negative_columns",
    )


def non_finite_positions(
    df: DataFrame, array_expr: str, expand: Expansion = np.asarray
) -> list[int]:
    """Return the array indices that hold a missing or infinite value in any row, after applying ``expand``."""
    masks = aggregate_arrays(
        df,
        array_expr,
        lambda block: ~np.isfinite(expand(block)).all(axis=0),
        np.logical_or,
    )
    return np.flatnonzero(masks.get(0, [])).tolist()


def assert_finite(df: DataFrame, columns: Sequence[str] | None = None) -> None:
    """Raise an error listing any numeric columns that contain missing or infinite values."""
    if names := numeric_names(df) if columns is None else columns:
        raise_if_non_finite(
            [
                names[index]
                for index in non_finite_positions(df, double_array(map(quote, names)))
            ]
        )


class ValueRange(NamedTuple):
    """A column's minimum, maximum and sum of absolute values. All three are NaN if any value is missing."""

    n_rows: int = 0
    min_value: float | None = None
    max_value: float | None = None
    total_abs: float = 0.0

    @property
    def is_finite(self) -> bool:
        return not self.n_rows or (
            math.isfinite(self.min_value) and math.isfinite(self.max_value)
        )

    @property
    def mean_abs(self) -> float | None:
        return self.total_abs / self.n_rows if self.n_rows else None


def value_ranges(df: DataFrame, columns: Sequence[str]) -> dict[str, ValueRange]:
    """Compute each column's range in one pass. Handles hundreds of columns and expects no missing values."""

    def summarize(block: np.ndarray) -> tuple:
        return (
            len(block),
            block.min(axis=0),
            block.max(axis=0),
            np.abs(block).sum(axis=0),
        )

    merge = make_tuple_merger(np.add, np.minimum, np.maximum, np.add)
    summaries = (
        aggregate_arrays(df, double_array(map(quote, columns)), summarize, merge)
        if columns
        else {}
    )
    if not summaries:
        return dict.fromkeys(columns, ValueRange())
    n_rows, *stats = summaries[0]
    return {
        name: ValueRange(int(n_rows), *values)
        for name, values in zip(columns, np.transpose(stats).tolist())
    }


def profile_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the count, range, exact quartiles, mean and population standard deviation of each column.

    Only finite values are included.
    """
    rows = [
        (
            name,
            stats.n_values,
            stats.min_value,
            *stats.quantiles,
            stats.max_value,
            stats.mean_value,
            stats.std_value,
        )
        for name, stats in summarize_columns(df, columns, [0.25, 0.5, 0.75]).items()
    ]
    return create_small_dataframe(df.sparkSession, rows, _PROFILE_SCHEMA)


def describe_contents(df: DataFrame) -> DataFrame:
    """Return each column's ``column_type``, ``n_rows`` and null count ``n_missing``.

    Numeric columns also report ``mean_abs``. String columns report ``n_chars`` (total length) and
    ``n_multiline`` (number of values containing a line feed). The result is empty if ``df`` is empty.
    """

    def build_cell_struct(field: StructField) -> str:
        name = quote(field.name)
        is_string = isinstance(field.dataType, StringType)
        numeric_expr = name if isinstance(field.dataType, NumericType) else "NULL"
        string_expr = f"coalesce({name}, '')" if is_string else "string(NULL)"
        return f"struct({name} IS NULL AS is_null, double({numeric_expr}) AS number, {string_expr} AS text)"

    agg_exprs = {
        "n_rows": "count(*)",
        "n_missing": "count_if(value.is_null)",
        "mean_abs": "avg(abs(value.number))",
        "n_chars": "sum(length(value.text))",
        "n_multiline": "sum(int(contains(value.text, chr(10))))",
    }
    cells_df = explode_cells(df, array_of(map(build_cell_struct, df.schema)))
    stats_df = cells_df.groupBy("column_no").agg(
        *(F.expr(expr).alias(name) for name, expr in agg_exprs.items())
    )
    type_expr = (
        f"{array_lookup((dtype for _, dtype in df.dtypes), 'column_no')} AS column_type"
    )
    return attach_column_names(
        stats_df.selectExpr("column_no", type_expr, *agg_exprs), df.columns
    )


def skewed_columns(
    df: DataFrame, columns: Sequence[str], threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Return ``n_values`` and ``skew_value`` for columns whose population skewness exceeds ``threshold``."""
    return describe_columns(df, columns, ["n_values", "skew_value"]).filter(
        f"skew_value > {literal(threshold)}"
    )


def approximate_level_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact count ``n_values`` and approximate distinct count ``approx_levels``.

    Distinct counts are estimated with a HyperLogLog sketch. Null and NaN are excluded from both counts.
    """

    def build_counts_struct(field: StructField) -> str:
        sketch = f"hll_sketch_agg(IF({is_missing(field)}, NULL, xxhash64({quote(field.name)})), {SKETCH_BITS})"
        return f"struct(count_if(NOT {is_missing(field)}) AS n_values, hll_sketch_estimate({sketch}) AS approx_levels)"

    counts_df = explode_cells(
        df.selectExpr(f"{array_of(map(build_counts_struct, df.schema))} AS counts"),
        "counts",
    )
    return attach_column_names(counts_df.select("column_no", "value.*"), df.columns)
