"""Compute statistics for many columns in a single pass.

Most are computed by unpivoting to long form (one row per cell), which keeps the aggregation narrow
enough for whole-stage code generation regardless of column count. Each task partially aggregates
its cells before the shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import finite_or_null
from pricewright.functions.sql import aliased, array_lookup, quote
from pricewright.operators.columns import title_of
from pricewright.runtime.blocks import double_array

_IS_CONSTANT = "min(value) = max(value)"

# Aggregate expressions over a column's finite values. Results are exact for constant columns.
STATISTICS = {
    "n_missing": "count_if(value IS NULL)",
    "n_values": "count(value)",
    "mean_value": f"IF({_IS_CONSTANT}, min(value), avg(value))",
    "std_value": f"IF({_IS_CONSTANT}, 0D, stddev_pop(value))",
    "min_value": "min(value)",
    "max_value": "max(value)",
    "skew_value": f"IF({_IS_CONSTANT}, NULL, skewness(value))",
}
SCALING_STATISTICS = (
    "n_missing",
    "n_values",
    "mean_value",
    "std_value",
    "min_value",
    "max_value",
)


def explode_cells(
    df: DataFrame, array_expr: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array expression into one row per element, with the ``keep`` columns, ``column_no`` and ``value``."""
    id_cols = [quote(name) for name in keep]
    return df.selectExpr(*id_cols, f"{array_expr} AS cells").selectExpr(
        *id_cols, "posexplode_outer(cells) AS (column_no, value)"
    )


def numeric_cells(
    df: DataFrame, expressions: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric expressions to long form. ``value`` is a double, with non-finite values set to null."""
    return explode_cells(df, double_array(expressions), keep).withColumn(
        "value", F.expr(finite_or_null("value"))
    )


def finite_cells(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return numeric_cells(df, [quote(name) for name in columns]).filter(
        "value IS NOT NULL"
    )


def attach_column_names(cells: DataFrame, names: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name``, preserving column order."""
    name_expr = aliased(array_lookup(names, "column_no"), "column_name")
    return cells.selectExpr(
        [name_expr if name == "column_no" else quote(name) for name in cells.columns]
    )


def to_long_form(df: DataFrame, key: str) -> DataFrame:
    """Unpivot a numeric DataFrame to one row per cell: the key, ``column_name`` (the column's title) and ``value``."""
    fields = [field for field in df.schema if field.name != key]
    if not fields:
        return df.selectExpr(quote(key), "'' AS column_name", "0D AS value").limit(0)
    cells = explode_cells(
        df, double_array(quote(field.name) for field in fields), [key]
    )
    return attach_column_names(cells, [title_of(field) for field in fields])


def describe_columns(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    statistics: Sequence[str] = SCALING_STATISTICS,
) -> DataFrame:
    """Return one row per ``column_name`` with the requested ``STATISTICS``. Supports streaming DataFrames.

    ``columns`` is either a sequence of column names or a mapping from names to numeric expressions.
    """
    expressions = (
        columns
        if isinstance(columns, Mapping)
        else {name: quote(name) for name in columns}
    )
    aggregates = [F.expr(aliased(STATISTICS[name], name)) for name in statistics]
    stats_df = (
        numeric_cells(df, list(expressions.values()))
        .groupBy("column_no")
        .agg(*aggregates)
    )
    return attach_column_names(stats_df, list(expressions))


@dataclass(frozen=True)
class ColumnStatistics:
    """Summary statistics of a column's finite values, using population standard deviation and skewness.

    ``is_whole`` is true if all values are known to be integers.
    """

    n_missing: int = 0
    n_values: int = 0
    mean_value: float | None = None
    std_value: float | None = None
    min_value: float | None = None
    max_value: float | None = None
    skew_value: float | None = None
    quantiles: Sequence[float | None] = ()
    is_whole: bool = False

    def filled_with(self, fill: float) -> ColumnStatistics:
        """Return the count, range, mean and standard deviation after imputing missing values with ``fill``."""
        if not self.n_missing:
            return self
        n_rows = self.n_values + self.n_missing
        delta = fill - self.mean_value
        missing_ratio = self.n_missing / n_rows
        std = math.sqrt(
            (1 - missing_ratio)
            * (self.std_value * self.std_value + missing_ratio * delta * delta)
        )
        low = min(self.min_value, fill)
        high = max(self.max_value, fill)
        is_whole = self.is_whole and fill % 1 == 0
        return ColumnStatistics(
            0,
            n_rows,
            self.mean_value + missing_ratio * delta,
            std,
            low,
            high,
            is_whole=is_whole,
        )


def column_statistics(
    df: DataFrame,
    columns: Sequence[str] | Mapping[str, str],
    statistics: Sequence[str] = SCALING_STATISTICS,
) -> dict[str, ColumnStatistics]:
    """Collect the results of ``describe_columns`` to the driver, keyed by column name."""
    rows = describe_columns(df, columns, statistics).collect() if columns else []
    stats_by_column = {
        row.column_name: ColumnStatistics(**{name: row[name] for name in statistics})
        for row in rows
    }
    return {name: stats_by_column.get(name, ColumnStatistics()) for name in columns}
