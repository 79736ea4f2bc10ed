"""Schema alignment and unions of DataFrames."""

from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from pricewright.functions.sql import aliased, literal, quote
from pricewright.operators.columns import (
    TITLE,
    make_safe_column_names,
    title_of,
    with_metadata,
)
from pricewright.operators.encode import OneHotModel, distinct_levels


def fields_by_title(df: DataFrame) -> dict[str, StructField]:
    return {title_of(field): field for field in df.schema}


def _conform_to_schema(
    df: DataFrame, target: Mapping[str, StructField], fill: float | str | None = None
) -> DataFrame:
    """Select the target columns, matching by exact title and setting missing columns to ``fill``."""
    source = fields_by_title(df)
    select_exprs, metadata = [], {}
    for name, (title, field) in zip(make_safe_column_names(target), target.items()):
        fill_expr = f"CAST({literal(fill)} AS {field.dataType.simpleString()})"
        select_exprs.append(
            aliased(quote(source[title].name) if title in source else fill_expr, name)
        )
        metadata[name] = source.get(title, field).metadata | (
            {TITLE: title} if title != name else {}
        )
    return with_metadata(df.selectExpr(select_exprs), metadata)


def align_to_template(
    df: DataFrame, template: DataFrame, fill: float | str | None = 0
) -> DataFrame:
    """Add any template columns missing from ``df``, set to ``fill``. Existing columns are preserved."""
    return _conform_to_schema(df, fields_by_title(df) | fields_by_title(template), fill)


def align_union(
    first: DataFrame, second: DataFrame, fill: float | str | None = 0
) -> tuple[DataFrame, DataFrame]:
    """Align both DataFrames to the union of their columns, in the same order."""
    all_fields = fields_by_title(first) | fields_by_title(second)
    return _conform_to_schema(first, all_fields, fill), _conform_to_schema(
        second, all_fields, fill
    )


def align_intersect(first: DataFrame, second: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align both DataFrames to the intersection of their columns, in the same order."""
    second_fields = fields_by_title(second)
    common_fields = {
        title: field
        for title, field in fields_by_title(first).items()
        if title in second_fields
    }
    return _conform_to_schema(first, common_fields), _conform_to_schema(
        second, common_fields
    )


class AlignedIndicators(NamedTuple):
    """Two DataFrames whose ``positions`` index the same one-hot features, and the encoder that defines them."""

    first: DataFrame
    second: DataFrame
    encoder: OneHotModel


def align_indicators(
    first: DataFrame,
    second: DataFrame,
    key: str,
    columns: Sequence[str],
    *,
    shared_only: bool = False,
) -> AlignedIndicators:
    """One-hot encode two DataFrames using the union of their levels, or the intersection if ``shared_only``.

    This is the sparse equivalent of ``align_union`` or ``align_intersect``. Alignment runs on
    DataFrames of distinct levels, so the cost does not scale with rows times levels.
    """
    first_levels = distinct_levels(first, columns)
    second_levels = distinct_levels(second, columns)
    level_counts = (
        first_levels.union(second_levels).groupBy(first_levels.columns).count()
    )
    encoder = OneHotModel.of(
        columns,
        level_counts.filter(f"count >= {2 if shared_only else 1}").drop("count"),
    )
    return AlignedIndicators(
        encoder.with_positions(first, key), encoder.with_positions(second, key), encoder
    )


def union_tables(tables: Mapping[str, DataFrame], tag: str = "dataset") -> DataFrame:
    """Union all tables, adding a leading ``tag`` column with each row's source table name.

    Columns are matched by name, and missing columns are filled with nulls.
    """
    tagged = [
        df.selectExpr(aliased(literal(name), tag), "*") for name, df in tables.items()
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged)
