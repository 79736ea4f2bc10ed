"""Helpers for selecting, dropping, adding and naming columns."""

import logging
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from pricewright.functions.sql import aliased, is_in, quote

logger = logging.getLogger(__name__)

# Column metadata keys: the column's role, and its original name if the stored name differs.
ROLE = "role"
TITLE = "title"

CONTINUOUS = "continuous"
ORDINAL = "ordinal"
CATEGORICAL = "categorical"
PASS_THROUGH = "pass-through"
LABEL = "label"


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    existing = set(df.columns)
    if missing := [name for name in names if name not in existing]:
        raise ValueError(f"The table lacks the columns: {', '.join(missing)}")


def raise_if_non_finite(invalid_columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any columns were reported to contain missing or infinite values."""
    if invalid_columns:
        raise ValueError(f"Missing or infinite values in: {', '.join(invalid_columns)}")


def names_matching(
    df: DataFrame, substring: str, *, ignore_case: bool = True, invert: bool = False
) -> list[str]:
    """Return the column names containing the literal ``substring``, or the rest if ``invert``, in schema order."""
    normalize = str.lower if ignore_case else str
    return [
        name
        for name in df.columns
        if (normalize(substring) in normalize(name)) != invert
    ]


def numeric_names(
    df: DataFrame, *, invert: bool = False, exclude: Sequence[str] = ()
) -> list[str]:
    """Return the numeric column names, or the rest if ``invert``. Boolean and categorical columns are non-numeric."""
    return [
        field.name
        for field in df.schema
        if field.name not in exclude
        and (
            isinstance(field.dataType, NumericType)
            and field.metadata.get(ROLE) != CATEGORICAL
        )
        != invert
    ]


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Select the given columns in order. Raise ``ValueError`` if any are missing."""
    require_columns(df, names)
    return df.selectExpr([quote(name) for name in names])


def drop_columns(
    df: DataFrame, names: Sequence[str], *, strict: bool = False
) -> DataFrame:
    """Drop the given columns. Missing columns are logged and skipped, or raise ``ValueError`` if ``strict``."""
    if strict:
        require_columns(df, names)
    elif missing := [name for name in names if name not in df.columns]:
        logger.warning(
            "Not dropped because the table lacks them: %s", ", ".join(missing)
        )
    return select_columns(df, [name for name in df.columns if name not in names])


def filter_membership(
    df: DataFrame, column: str, values: Sequence, *, negate: bool = False
) -> DataFrame:
    """Keep the rows where ``column`` is in ``values``, or all other rows if ``negate``. Null never matches."""
    condition = is_in(quote(column), values)
    return df.filter(f"{condition} IS NOT TRUE" if negate else condition)


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace or append columns in one projection. A replaced column keeps its position and metadata."""
    projection = {name: quote(name) for name in df.columns}
    projection |= {
        name: aliased(expression, name) for name, expression in expressions.items()
    }
    metadata = {
        field.name: field.metadata
        for field in df.schema
        if field.metadata and field.name in expressions
    }
    return with_metadata(df.selectExpr(list(projection.values())), metadata)


def with_metadata(df: DataFrame, metadata: Mapping[str, dict]) -> DataFrame:
    """Merge entries into the metadata of multiple columns in one projection."""
    if not metadata:
        return df
    require_columns(df, metadata)

    def merge_metadata(field: StructField) -> Column:
        column = F.expr(quote(field.name))
        merged = field.metadata | metadata.get(field.name, {})
        return (
            column
            if merged == field.metadata
            else column.alias(field.name, metadata=merged)
        )

    return df.select([merge_metadata(field) for field in df.schema])


def caseless(name: str) -> str:
    """Normalize case so that names Spark resolves to the same column compare equal."""
    return name.upper().casefold().replace("\N{COMBINING DOT ABOVE}", "")


def make_safe_column_names(
    titles: Iterable[str], taken: Iterable[str] = ()
) -> list[str]:
    """Return a sanitized column name per title, unique even in a case-insensitive session or file format.

    Titles derived from data can collide, such as ``zone=RL`` and ``zone=rl``. The first keeps its name
    and later ones get a suffix, as in ``zone=rl~2``. Backticks and dollar signs become underscores.
    """
    used_names = set(map(caseless, taken))
    names = []
    for title in titles:
        name = base_name = re.sub(r"[`$]", "_", title)
        suffix = 1
        while caseless(name) in used_names:
            suffix += 1
            name = f"{base_name}~{suffix}"
        used_names.add(caseless(name))
        names.append(name)
    return names


def title_of(field: StructField) -> str:
    """Return a column's original name, before ``make_safe_column_names`` sanitized it."""
    return field.metadata.get(TITLE, field.name)
