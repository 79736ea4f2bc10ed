"""Regression error metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewright.functions.sql import quote


def prediction_error(label: str, prediction: str, *, take_log: bool = False) -> str:
    """Return a SQL expression for prediction minus label, applying ``log1p`` to both if ``take_log`` is set."""
    sql_function = "log1p" if take_log else "double"
    return f"({sql_function}({quote(prediction)}) - {sql_function}({quote(label)}))"


def root_mean_square(error_expr: str) -> str:
    return f"sqrt(avg({error_expr} * {error_expr}))"


def rmse(
    df: DataFrame, label: str, prediction: str, *, take_log: bool = False
) -> float | None:
    """Return the root mean squared error (RMSLE with ``take_log``), ignoring rows where either column is null."""
    return df.selectExpr(
        root_mean_square(prediction_error(label, prediction, take_log=take_log))
    ).first()[0]


def worst_predictions(
    df: DataFrame,
    label: str,
    prediction: str,
    key: str,
    *,
    top: int = 20,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Return the ``top`` rows with the largest ``abs_error``, breaking ties by ascending key.

    With ``group_by``, rows are selected within each group and ranked in ``rank_no``. In both cases,
    each task keeps only its local top rows before the shuffle.
    """
    errors_df = df.selectExpr(
        "*", f"abs({prediction_error(label, prediction)}) AS abs_error"
    )
    errors_df = errors_df.filter("abs_error IS NOT NULL AND NOT isnan(abs_error)")
    sort_order = [F.desc("abs_error"), F.asc(quote(key))]
    if not group_by:
        return errors_df.orderBy(sort_order).limit(top)
    window = Window.partitionBy([quote(name) for name in group_by]).orderBy(sort_order)
    return errors_df.withColumn("rank_no", F.row_number().over(window)).filter(
        F.col("rank_no") <= top
    )
