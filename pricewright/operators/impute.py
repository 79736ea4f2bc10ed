"""Missing value imputation with a constant or a statistic fitted on training data."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricewright.functions.numeric import is_finite, is_missing
from pricewright.functions.sql import aliased, literal, array_lookup, quote
from pricewright.operators.cells import (
    ColumnStatistics,
    column_statistics,
    finite_cells,
    attach_column_names,
    numeric_cells,
)
from pricewright.operators.columns import (
    numeric_names,
    require_columns,
    with_expressions,
)
from pricewright.operators.quantiles import MEDIAN, summarize_columns
from pricewright.runtime.stage import Fittable, Fitted

# Maximum rank error of an approximate median, as a fraction of the column's value count.
MEDIAN_RANK_ERROR = 0.0009


def fill_constant(
    df: DataFrame, columns: Sequence[str] | None = None, value: float | str = 0
) -> DataFrame:
    """Replace null and NaN with ``value`` in ``columns`` (default: all numeric columns).

    The value is converted to a string for string columns.
    """
    column_names = numeric_names(df) if columns is None else columns
    require_columns(df, column_names)

    def build_fill_expr(name: str) -> str:
        schema_field = df.schema[name]
        fill_literal = literal(
            str(value) if isinstance(schema_field.dataType, StringType) else value
        )
        return f"IF({is_missing(schema_field)}, {fill_literal}, {quote(name)})"

    return with_expressions(df, {name: build_fill_expr(name) for name in column_names})


def _means(df: DataFrame, columns: Sequence[str]) -> dict:
    return {
        name: stats.mean_value
        for name, stats in column_statistics(df, columns, ["mean_value"]).items()
    }


def _modes(df: DataFrame, columns: Sequence[str]) -> dict:
    """Return the mode of each column.

    Uses two aggregations because the built-in ``mode`` holds all of a column's distinct values in one task.
    """
    counts_df = (
        finite_cells(df, columns)
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n"))
    )
    modes_df = counts_df.groupBy("column_no").agg(
        F.expr("min_by(value, struct(-n, value)) AS mode")
    )
    return dict(attach_column_names(modes_df, columns).collect())


def _medians(df: DataFrame, columns: Sequence[str], rank_error: float = 0.0) -> dict:
    return {
        name: stats.quantiles[0]
        for name, stats in summarize_columns(df, columns, MEDIAN, rank_error).items()
    }


STRATEGIES = {
    "zero": lambda df, columns: dict.fromkeys(columns, 0.0),
    "mean": _means,
    "median": _medians,
    "most_frequent": _modes,
    "approximate_median": partial(_medians, rank_error=MEDIAN_RANK_ERROR),
}


def _require_fill_values(fill_values: Mapping[str, float | None]) -> None:
    if empty_columns := [name for name, value in fill_values.items() if value is None]:
        raise ValueError(
            f"No value to learn a fill from in: {', '.join(empty_columns)}"
        )


def fill_with_medians(
    statistics: Mapping[str, ColumnStatistics],
) -> tuple[dict[str, float], dict[str, ColumnStatistics]]:
    """Return the median fill values and the column statistics after imputation.

    Each entry in ``statistics`` must have the median as its only quantile.
    """
    medians = {name: stats.quantiles[0] for name, stats in statistics.items()}
    _require_fill_values(medians)
    return medians, {
        name: stats.filled_with(medians[name]) for name, stats in statistics.items()
    }


@dataclass
class ImputerModel(Fitted):
    """Casts the fitted columns to double and replaces null, NaN and infinite values with their fill values."""

    fills: dict[str, float | None]

    @property
    def columns(self) -> list[str]:
        return list(self.fills)

    def filled(self, name: str) -> str:
        return f"IF({is_finite(quote(name))}, double({quote(name)}), {literal(self.fills[name])})"

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.fills)
        return with_expressions(df, {name: self.filled(name) for name in self.fills})

    def filled_cells(self, df: DataFrame, key: str) -> DataFrame:
        """Return the key, ``column_name`` and ``fill_value`` of every cell that ``transform`` would impute."""
        missing_df = numeric_cells(
            df, [quote(name) for name in self.fills], keep=[key]
        ).filter("value IS NULL")
        fill_expr = aliased(
            f"double({array_lookup(self.fills.values(), 'column_no')})", "fill_value"
        )
        return attach_column_names(
            missing_df.selectExpr(quote(key), "column_no", fill_expr), list(self.fills)
        )


@dataclass
class Imputer(Fittable):
    """Fits a fill value for each column from its finite values, processing all columns together.

    The ``median`` strategy is exact, and ``most_frequent`` breaks ties by the smallest value. Columns
    in ``constants`` use the given value instead. A column with no finite values raises an error
    unless ``allow_empty`` is set, in which case it is not imputed.
    """

    columns: Sequence[str] | None = None
    strategy: str = "median"
    constants: Mapping[str, float] = field(default_factory=dict)
    allow_empty: bool = False

    def _fit(self, df: DataFrame) -> ImputerModel:
        if self.strategy not in STRATEGIES:
            raise ValueError(
                f"Unknown strategy {self.strategy!r}; choose from {', '.join(STRATEGIES)}"
            )
        columns = numeric_names(df) if self.columns is None else self.columns
        require_columns(df, columns)
        columns_to_fit = [name for name in columns if name not in self.constants]
        fitted = STRATEGIES[self.strategy](df, columns_to_fit) if columns_to_fit else {}
        fills = {name: fitted.get(name) for name in columns} | {
            name: float(v) for name, v in self.constants.items()
        }
        if not self.allow_empty:
            _require_fill_values(fills)
        return ImputerModel(fills)
