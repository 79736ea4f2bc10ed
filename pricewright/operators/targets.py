"""Derive labels from the target column and separate them from the features."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from pricewright.functions.numeric import apply_transform, finite_or_null
from pricewright.functions.sql import quote
from pricewright.operators.columns import (
    LABEL,
    drop_columns,
    select_columns,
    require_columns,
    with_expressions,
)
from pricewright.operators.roles import roles_of, set_roles

LABEL_NAMES = ("price", "net_price", "log_price", "log_net_price")


class TargetSplit(NamedTuple):
    features: DataFrame
    labels: DataFrame | None


def label_name(*, use_log: bool = True, net: bool = False) -> str:
    """Return the label column name for the given options, one of ``LABEL_NAMES``."""
    return ("log_" if use_log else "") + ("net_" if net else "") + "price"


def label_expressions(
    target_expr: str, offset_expr: str, use_log: bool = True
) -> dict[str, str]:
    """Return expressions for the gross label (target) and net label (target minus offset), keyed by name."""
    transform = "log" if use_log else "plain"
    return {
        label_name(use_log=use_log): apply_transform(
            transform, finite_or_null(target_expr)
        ),
        label_name(use_log=use_log, net=True): apply_transform(
            transform, finite_or_null(f"{target_expr} - {offset_expr}")
        ),
    }


def with_labels(
    df: DataFrame, target: str, offset: str, *, use_log: bool = True
) -> DataFrame:
    """Replace the target column, if present, with the gross and net labels, tagged with the label role.

    With ``use_log``, log1p is applied to the labels and the offset column. The offset is transformed
    even when the target is absent, so that training and scoring features stay consistent.
    """
    require_columns(df, [offset])
    offset_exprs = (
        {offset: apply_transform("log", finite_or_null(quote(offset)))}
        if use_log
        else {}
    )
    if target not in df.columns:
        return with_expressions(df, offset_exprs)
    label_exprs = label_expressions(quote(target), quote(offset), use_log)
    labelled_df = set_roles(
        with_expressions(df, offset_exprs | label_exprs),
        dict.fromkeys(label_exprs, LABEL),
    )
    return labelled_df if target in label_exprs else drop_columns(labelled_df, [target])


def split_target(
    df: DataFrame, key: str, target: str, offset: str, *, use_log: bool = True
) -> TargetSplit:
    """Split into ``features`` (non-label columns) and ``labels`` (the key and both labels, or None if unlabelled)."""
    labelled_df = with_labels(df, target, offset, use_log=use_log)
    labels = [name for name, role in roles_of(labelled_df).items() if role == LABEL]
    return TargetSplit(
        drop_columns(labelled_df, labels),
        select_columns(labelled_df, [key, *labels]) if labels else None,
    )
