"""Value recoding and ordinal encoding for categorical columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pricewright.functions.numeric import is_missing
from pricewright.functions.sql import (
    array_of,
    is_in,
    literal,
    map_lookup,
    result_or_raise,
    quote,
)
from pricewright.operators.cells import explode_cells, attach_column_names
from pricewright.operators.columns import ORDINAL, require_columns, with_expressions
from pricewright.operators.joins import collect_settings
from pricewright.operators.roles import set_roles

RankMaps = Mapping[str, Mapping[str, int]]
RANK_SCHEMA = "column_name string, grade_code string, grade_rank int"


def rank_maps_from_table(df: DataFrame) -> dict[str, dict[str, int]]:
    """Load rank maps from a DataFrame with ``column_name``, ``grade_code`` and ``grade_rank``."""
    rank_maps: dict[str, dict[str, int]] = {}
    for column, code, rank in collect_settings(
        df.select("column_name", "grade_code", "grade_rank"), "ranks"
    ):
        if rank_maps.setdefault(column, {}).setdefault(code, rank) != rank:
            raise ValueError(f"The value {code!r} of {column} has two ranks")
    return rank_maps


def _as_text(value: object) -> str | None:
    return None if value is None else str(value)


def recode_column(
    df: DataFrame,
    column: str,
    mapping: Mapping,
    *,
    fill: float | str | None = None,
    make_numeric: bool = True,
) -> DataFrame:
    """Apply ``mapping`` to a column, keeping unmapped values and replacing missing ones with ``fill``.

    With ``make_numeric``, string results are cast to double and non-numeric strings raise an error.
    """
    require_columns(df, [column])
    field = df.schema[column]
    is_string = isinstance(field.dataType, StringType) or any(
        isinstance(v, str) for v in [*mapping.values(), fill]
    )
    source = quote(column)
    fallback = f"string({quote(column)})" if is_string else quote(column)
    if is_string:
        mapping, fill = {old: _as_text(new) for old, new in mapping.items()}, _as_text(
            fill
        )
    mapped_expr = (
        f"IF({is_in(source, mapping)}, {map_lookup(mapping, source)}, {fallback})"
    )
    recoded_df = with_expressions(
        df,
        {
            column: f"coalesce(IF({is_missing(field)}, NULL, {mapped_expr}), {literal(fill)})"
        },
    )
    if not (make_numeric and is_string):
        return recoded_df
    cast_expr = result_or_raise(
        f"try_cast({quote(column)} AS DOUBLE)",
        quote(column),
        f"{column} holds text that is no number: ",
    )
    return with_expressions(recoded_df, {column: cast_expr})


def rank_of(
    column: str, ranks: Mapping[str, int], fill: int | None = None, strict: bool = False
) -> str:
    """Build an expression that looks up a value's rank by exact match, using ``fill`` if null or unmapped."""
    rank_expr = f"int({map_lookup(ranks, quote(column))})"
    if strict:
        rank_expr = result_or_raise(
            rank_expr, quote(column), f"{column} has no rank for the value "
        )
    return rank_expr if fill is None else f"coalesce({rank_expr}, {literal(fill)})"


def recode_ranks(
    df: DataFrame,
    rank_maps: RankMaps,
    *,
    fills: Mapping[str, int] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Encode the columns in ``rank_maps`` as ranks in a single projection and tag them as ordinal.

    Null or unmapped values become the column's entry in ``fills``, or null if it has none. With
    ``strict``, an unmapped value fails the job with an error naming the column and value.
    """
    require_columns(df, rank_maps)
    rank_exprs = {
        name: rank_of(name, ranks, (fills or {}).get(name), strict)
        for name, ranks in rank_maps.items()
    }
    return set_roles(
        with_expressions(df, rank_exprs), dict.fromkeys(rank_exprs, ORDINAL)
    )


def unranked_values(df: DataFrame, rank_maps: RankMaps, key: str) -> DataFrame:
    """Report each unmapped (``column_name``, ``grade_code``) with ``n_rows`` and its minimum key, ``first_key``."""
    unmapped_expr = array_of(
        f"IF({is_in(quote(name), ranks)}, NULL, {quote(name)})"
        for name, ranks in rank_maps.items()
    )
    counts_df = (
        explode_cells(df, unmapped_expr, keep=[key])
        .filter("value IS NOT NULL")
        .groupBy("column_no", F.col("value").alias("grade_code"))
        .agg(F.count("*").alias("n_rows"), F.min(quote(key)).alias("first_key"))
    )
    return attach_column_names(counts_df, list(rank_maps))
