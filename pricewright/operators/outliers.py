"""Z-score outlier detection, removal and oversampling."""

from pyspark.sql import DataFrame

from pricewright.functions.numeric import finite_or_null
from pricewright.functions.sql import literal

# Values more than this many sample standard deviations from the mean are outliers.
OUTLIER_DEVIATIONS = 3.5


def is_inlier(df: DataFrame, expr: str, deviations: float = OUTLIER_DEVIATIONS) -> str:
    """Return a SQL predicate that checks ``expr`` is within ``deviations`` standard deviations of its mean in ``df``.

    The predicate is null for non-finite values, and for all rows if ``df`` has fewer than two finite values.
    """
    # Clamp the mean to [min, max], because averaging identical values can introduce rounding error.
    agg_exprs = "least(greatest(avg(x), min(x)), max(x))", "stddev_samp(x)"
    mean, std = (
        df.selectExpr(f"{finite_or_null(expr)} AS x").selectExpr(*agg_exprs).first()
    )
    if std is None:
        return "boolean(NULL)"
    return f"(abs({finite_or_null(expr)} - {literal(mean)}) <= {literal(deviations * std)})"


def is_sequential_inlier(
    df: DataFrame, *exprs: str, deviations: float = OUTLIER_DEVIATIONS
) -> str:
    """Return a SQL predicate that applies ``is_inlier`` to each expression in order.

    The statistics for each expression are computed over the rows that passed the previous checks.
    """
    predicate = "true"
    for expr in exprs:
        predicate = (
            f"({predicate} AND {is_inlier(df.filter(predicate), expr, deviations)})"
        )
    return predicate


def drop_outliers(
    df: DataFrame, *exprs: str, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Filter out outliers once per expression, in order. Rows with missing or infinite values are also dropped."""
    return df.filter(is_sequential_inlier(df, *exprs, deviations=deviations))


def oversample_outliers(
    df: DataFrame, expr: str, deviations: float = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Duplicate the rows where ``expr`` is an outlier. ``copy_no`` is 1 for original rows and 2 for duplicates."""
    copy_numbers = f"IF(NOT {is_inlier(df, expr, deviations)}, array(1, 2), array(1))"
    return df.selectExpr("*", f"explode({copy_numbers}) AS copy_no")
