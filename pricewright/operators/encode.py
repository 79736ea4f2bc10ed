"""One-hot encoding of categorical columns and multi-hot encoding of id arrays."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from pricewright.functions.numeric import is_missing
from pricewright.functions.sql import (
    aliased,
    array_of,
    is_in,
    literal,
    map_lookup,
    quote,
)
from pricewright.operators.cells import explode_cells, attach_column_names
from pricewright.operators.columns import (
    CATEGORICAL,
    ROLE,
    TITLE,
    require_columns,
    make_safe_column_names,
    with_metadata,
)
from pricewright.operators.joins import collect_if_small, salted_join
from pricewright.operators.splits import add_row_numbers
from pricewright.runtime.execution import create_small_dataframe
from pricewright.runtime.scratch import materialize
from pricewright.runtime.stage import Fittable, Fitted

# Maximum number of levels to look up in a map literal. Above this, a join is used.
MAX_INLINE_LEVELS = 1024

_INDICATOR_SCHEMA = "indicator_no int, column_name string, level string"


def indicator_title(column: str, level: str) -> str:
    return f"{column}={level}"


def indicator(column: str, level: str) -> str:
    """Return a SQL expression that is 1 if the column cast to string equals ``level``, else 0 (including for null)."""
    return f"int(string({quote(column)}) <=> {literal(level)})"


def _level_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    require_columns(df, columns)
    string_exprs = [
        f"IF({is_missing(df.schema[name])}, NULL, string({quote(name)}))"
        for name in columns
    ]
    cells_df = explode_cells(df, array_of(string_exprs), keep)
    return cells_df.filter("value IS NOT NULL").withColumnRenamed("value", "level")


def named_level_cells(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot non-missing values into ``column_name`` and ``level``, retaining the ``keep`` columns."""
    return attach_column_names(_level_cells(df, columns, keep), columns)


def levels_by_column(
    columns: Sequence[str], levels: Iterable[tuple[str, str]]
) -> dict[str, list[str]]:
    grouped = {name: [] for name in columns}
    for name, level in levels:
        grouped[name].append(level)
    return grouped


def split_off_frequent_levels(
    df: DataFrame, columns: Sequence[str], top_n: int
) -> tuple[dict[str, list[str]], DataFrame]:
    """Return the ``top_n`` most frequent levels overall, grouped by column, and a DataFrame of the rest.

    The DataFrame has the columns ``column_name`` and ``level``.
    """
    counts_df = materialize(
        named_level_cells(df, columns).groupBy("column_name", "level").count(), "levels"
    )
    frequent_df = (
        counts_df.orderBy(F.desc("count"), "column_name", "level")
        .limit(top_n)
        .drop("count")
    )
    infrequent_df = counts_df.drop("count").join(
        F.broadcast(frequent_df), frequent_df.columns, "left_anti"
    )
    return levels_by_column(columns, frequent_df.collect()), infrequent_df


def levels_in_multiple_groups(
    df: DataFrame, columns: Sequence[str], group_expr: str
) -> dict[str, list[str]]:
    """Return, per column, the levels that occur with more than one value of ``group_expr``."""
    cells_df = named_level_cells(
        df.selectExpr("*", f"{group_expr} AS _group"), columns, ["_group"]
    )
    levels_df = cells_df.groupBy("column_name", "level").agg(
        F.expr("min(_group) < max(_group) AS is_shared")
    )
    return levels_by_column(
        columns, sorted(levels_df.filter("is_shared").drop("is_shared").collect())
    )


def distinct_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each distinct ``column_no`` and string ``level``, with its value as ``number`` for numeric columns."""
    cells_df = _level_cells(df, columns)
    numeric_indices = [
        i
        for i, name in enumerate(columns)
        if isinstance(df.schema[name].dataType, NumericType)
    ]
    number_expr = f"IF({is_in('column_no', numeric_indices)}, try_cast(level AS DECIMAL(38, 18)), NULL)"
    return cells_df.distinct().selectExpr(
        "column_no", f"{number_expr} AS number", "level"
    )


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the exact distinct count, ``n_levels``, per ``column_name``. Columns with no values are omitted."""
    counts_df = (
        _level_cells(df, columns)
        .distinct()
        .groupBy("column_no")
        .agg(F.count("*").alias("n_levels"))
    )
    return attach_column_names(counts_df, columns)


@dataclass
class OneHotModel(Fitted):
    """A fitted one-hot encoder. Null and unseen values are encoded as all zeros.

    ``indicators`` holds each indicator's ``indicator_no``, ``column_name`` and ``level``. ``inline_levels``
    holds the same levels by column, or ``None`` if there are too many to inline in a query plan.
    """

    columns: Sequence[str]
    indicators: DataFrame
    n_indicators: int
    inline_levels: dict[str, list[str]] | None

    @classmethod
    def of(
        cls,
        columns: Sequence[str],
        levels_df: DataFrame,
        max_inline_levels: int = MAX_INLINE_LEVELS,
    ) -> OneHotModel:
        """Build an encoder from a DataFrame of levels with the schema returned by ``distinct_levels``."""
        rows = collect_if_small(levels_df, max_inline_levels)
        if rows is None:
            indexed_df, n_indicators = add_row_numbers(
                levels_df, levels_df.columns, "indicator_no", start=0
            )
            indexed_df = indexed_df.selectExpr(
                "int(indicator_no) AS indicator_no", "column_no", "level"
            )
            return cls(
                columns, attach_column_names(indexed_df, columns), n_indicators, None
            )
        rows.sort(
            key=lambda row: (
                row.column_no,
                row.number is not None,
                row.number,
                row.level,
            )
        )
        indexed_rows = [
            (index, columns[row.column_no], row.level) for index, row in enumerate(rows)
        ]
        levels = levels_by_column(columns, (entry[1:] for entry in indexed_rows))
        return cls(
            columns,
            create_small_dataframe(
                levels_df.sparkSession, indexed_rows, _INDICATOR_SCHEMA
            ),
            len(rows),
            levels,
        )

    @property
    def levels(self) -> Mapping[str, Sequence[str]]:
        """All levels grouped by column, for callers that create one column per level."""
        if self.inline_levels is not None:
            return self.inline_levels
        levels_df = self.indicators.orderBy("indicator_no").select(
            "column_name", "level"
        )
        return levels_by_column(self.columns, levels_df.toLocalIterator())

    def _transform(self, df: DataFrame) -> DataFrame:
        """Replace the encoded columns with one 0/1 column per indicator, titled ``COLUMN=LEVEL``."""
        require_columns(df, self.columns)
        passthrough = [name for name in df.columns if name not in self.columns]
        pairs = [
            (column, level)
            for column, levels in self.levels.items()
            for level in levels
        ]
        titles = [indicator_title(*pair) for pair in pairs]
        names = make_safe_column_names(titles, taken=passthrough)
        encoded_df = df.selectExpr(
            [
                *map(quote, passthrough),
                *(aliased(indicator(*pair), n) for pair, n in zip(pairs, names)),
            ]
        )
        return with_metadata(
            encoded_df,
            {
                name: {ROLE: CATEGORICAL, TITLE: title}
                for name, title in zip(names, titles)
            },
        )

    def with_positions(
        self, df: DataFrame, key: str, output_column: str = "positions"
    ) -> DataFrame:
        """Append the sorted indices of each row's active indicators. This sparse form suits any number of levels."""
        require_columns(df, self.columns)
        if self.inline_levels is None:
            return self._join_positions(df, key, output_column)
        indices = iter(range(self.n_indicators))
        position_exprs = [
            f"int({map_lookup(dict(zip(levels, indices)), f'string({quote(column)})')})"
            for column, levels in self.inline_levels.items()
        ]
        return df.selectExpr(
            "*", aliased(f"array_compact({array_of(position_exprs)})", output_column)
        )

    def _join_positions(self, df: DataFrame, key: str, output_column: str) -> DataFrame:
        cells_df = named_level_cells(df, self.columns, [key])
        matched_df = salted_join(
            cells_df, self.indicators, ["column_name", "level"], "inner"
        )
        # A row has at most one position per encoded column.
        positions_df = matched_df.groupBy(quote(key)).agg(
            F.expr("sort_array(collect_list(indicator_no)) AS _positions")
        )
        joined_df = df.join(positions_df.hint("merge"), key, "left")
        return joined_df.selectExpr(
            *map(quote, df.columns),
            aliased("coalesce(_positions, array())", output_column),
        )

    def count_ones(
        self, encoded_df: DataFrame, positions_column: str = "positions"
    ) -> DataFrame:
        """Return each indicator's title as ``column_name`` and the number of rows where it is set as ``n_ones``."""
        counts_df = (
            encoded_df.selectExpr(f"explode({positions_column}) AS indicator_no")
            .groupBy("indicator_no")
            .count()
        )
        joined_df = self.indicators.join(
            counts_df.hint("merge"), "indicator_no", "left"
        )
        return joined_df.selectExpr(
            "concat(column_name, '=', level) AS column_name",
            "coalesce(count, 0) AS n_ones",
        )


@dataclass
class OneHot(Fittable):
    """Learns one indicator per distinct value of each column; no level is dropped.

    Indicators are indexed from 0 by column, then by level: numbers sort numerically and strings by code point.
    """

    columns: Sequence[str]
    max_inline_levels: int = MAX_INLINE_LEVELS

    def _fit(self, df: DataFrame) -> OneHotModel:
        return OneHotModel.of(
            self.columns, distinct_levels(df, self.columns), self.max_inline_levels
        )


def ids_in_range(column: str, size: int) -> str:
    """Return a SQL expression for an array's ids in [0, ``size``), keeping duplicates. A null array becomes empty."""
    return f"filter(coalesce({quote(column)}, array()), id -> id >= 0 AND id < {size})"


def active_ids(ids_expr: str) -> str:
    """Return a SQL expression for an array's sorted distinct ids, the active indices of its multi-hot vector."""
    return f"sort_array(array_distinct({ids_expr}))"


def sparse_binary_vector(indices: str, size: int) -> Column:
    """Build a sparse MLlib vector of length ``size`` with a 1 at each of the ascending ``indices``.

    SQL has no constructor for sparse vectors, but the JSON reader builds one without leaving the JVM.
    """
    fields = f"0 AS type, {size} AS size, {indices} AS indices, array_repeat(1, size({indices})) AS values"
    vector_json = F.expr(f"to_json(struct(struct({fields}) AS vector))")
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def multi_hot(
    df: DataFrame, column: str, size: int, output_column: str = "vector"
) -> DataFrame:
    """Append a fixed-width multi-hot vector of the ids in an array column, and ``n_ignored``.

    Duplicate ids count once. Null and out-of-range ids are skipped and counted in ``n_ignored``.
    """
    validated_df = df.selectExpr("*", f"{ids_in_range(column, size)} AS _valid")
    active_ids_df = validated_df.selectExpr(
        "* EXCEPT (_valid)",
        f"coalesce(array_size({quote(column)}), 0) - size(_valid) AS n_ignored",
        f"{active_ids('_valid')} AS _active",
    )
    return active_ids_df.withColumn(
        output_column, sparse_binary_vector("_active", size)
    ).drop("_active")
