"""A single entry point for column transforms: stateless transforms, scalers and pairwise interactions."""

import warnings
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from pricewright.functions.numeric import OPERATION_SYMBOLS, apply_finite_transform
from pricewright.functions.sql import quote
from pricewright.operators.columns import (
    drop_columns,
    require_columns,
    with_expressions,
)
from pricewright.operators.interactions import Interactions
from pricewright.operators.scale import SCALER_KINDS, Scaler, ScalerModel


class TransformResult(NamedTuple):
    table: DataFrame
    scaler: ScalerModel | None = None


def add_forms(
    df: DataFrame,
    columns: Sequence[str],
    forms: Sequence[str],
    *,
    replace: bool = False,
) -> DataFrame:
    """Add ``COLUMN_FORM`` per column and stateless transform, null where undefined. ``replace`` drops the inputs."""
    require_columns(df, columns)
    exprs = {
        f"{name}_{form}": apply_finite_transform(form, quote(name))
        for name in columns
        for form in forms
    }
    transformed_df = with_expressions(df, exprs)
    return drop_columns(transformed_df, columns) if replace else transformed_df


def transform_columns(
    df: DataFrame,
    columns: Sequence[str],
    kind: str | None = None,
    *,
    scaler: ScalerModel | None = None,
    replace: bool = False,
    rename: bool = True,
    symmetric: bool | None = None,
) -> TransformResult:
    """Apply one transform to all ``columns``, either appending the results or replacing the inputs.

    For a scaling ``kind``, a scaler is fitted on ``df`` unless a fitted ``scaler`` is passed, which is
    used without refitting and determines the kind. Output columns are named ``COLUMN_KIND``; with
    ``rename=False`` they keep the names of the columns they replace.
    """
    require_columns(df, columns)
    if kind is None and scaler is None:
        raise ValueError("Give a kind of transform or a fitted scaler")
    if scaler is not None and kind not in (None, scaler.kind):
        raise ValueError(f"A {scaler.kind!r} scaler cannot be used as {kind!r}")
    if not rename and not replace:
        warnings.warn("Appended columns are always renamed", stacklevel=2)

    if kind in OPERATION_SYMBOLS or kind in OPERATION_SYMBOLS.values():
        transformed_df = Interactions(columns, [kind], symmetric).fit(df).transform(df)
    else:
        if scaler is None and kind in SCALER_KINDS:
            scaler = Scaler(columns, kind).fit(df)
        exprs = {
            name: (
                scaler.scaled(name)
                if scaler
                else apply_finite_transform(kind, quote(name))
            )
            for name in columns
        }
        if replace and not rename:
            return TransformResult(with_expressions(df, exprs), scaler)
        transformed_df = with_expressions(
            df, {f"{name}_{kind or scaler.kind}": expr for name, expr in exprs.items()}
        )
    return TransformResult(
        drop_columns(transformed_df, columns) if replace else transformed_df, scaler
    )
