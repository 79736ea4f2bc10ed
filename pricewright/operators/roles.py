"""Column roles, stored in schema metadata so that they survive a Parquet round trip."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, IntegralType, NumericType

from pricewright.functions.sql import quote
from pricewright.operators.columns import (
    CATEGORICAL,
    CONTINUOUS,
    LABEL,
    ORDINAL,
    PASS_THROUGH,
    ROLE,
    select_columns,
    with_expressions,
    with_metadata,
)

ROLES = (PASS_THROUGH, CONTINUOUS, CATEGORICAL, ORDINAL, LABEL)


def roles_of(df: DataFrame) -> dict[str, str]:
    """Return the role of each tagged column, in schema order."""
    return {
        field.name: field.metadata[ROLE]
        for field in df.schema
        if ROLE in field.metadata
    }


def set_roles(df: DataFrame, roles: Mapping[str, str]) -> DataFrame:
    if unknown_roles := sorted(set(roles.values()) - set(ROLES)):
        raise ValueError(f"Unknown roles: {', '.join(unknown_roles)}")
    return with_metadata(df, {name: {ROLE: role} for name, role in roles.items()})


def infer_roles(
    df: DataFrame, *, force: bool = False, integers_as_ordinal: bool = False
) -> DataFrame:
    """Tag numeric columns as continuous and the rest as categorical. Keep existing tags unless ``force`` is set."""

    def infer_role(data_type: DataType) -> str:
        if integers_as_ordinal and isinstance(data_type, IntegralType):
            return ORDINAL
        return CONTINUOUS if isinstance(data_type, NumericType) else CATEGORICAL

    return set_roles(
        df,
        {
            f.name: infer_role(f.dataType)
            for f in df.schema
            if force or ROLE not in f.metadata
        },
    )


def cast_categorical(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast numeric code columns to string and tag them as categorical."""
    cast_df = with_expressions(df, {name: f"string({quote(name)})" for name in columns})
    return set_roles(cast_df, dict.fromkeys(columns, CATEGORICAL))


def split_by_role(df: DataFrame, key: str) -> dict[str, DataFrame]:
    """Return one DataFrame per role, with the key and that role's columns. Untagged columns are omitted."""
    roles = roles_of(df)
    return {
        role: select_columns(
            df, [key, *(name for name in roles if roles[name] == role and name != key)]
        )
        for role in ROLES
    }
