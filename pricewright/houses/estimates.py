"""Evaluate third-party price estimates against actual sale prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

from pricewright.functions.numeric import non_negative_or_null
from pricewright.houses.fields import IS_PRICED
from pricewright.houses.schema import KEY, PRICE
from pricewright.operators.joins import deduplicate_by_key, salted_join
from pricewright.operators.metrics import prediction_error, root_mean_square

ESTIMATE_SCHEMA = (
    StructType()
    .add("estimate_id", LongType())
    .add(KEY, LongType())
    .add("estimator", StringType())
    .add("estimated_at", TimestampNTZType())
    .add("estimate", DoubleType())
)

LOG_ERROR = prediction_error(PRICE, "estimate", take_log=True)


def join_sale_prices(
    estimates: DataFrame, sales: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join distinct estimates to sale prices. The join is salted because estimates may be heavily skewed by house."""
    return salted_join(
        estimates.distinct(),
        sales.filter(IS_PRICED).select(KEY, PRICE),
        [KEY],
        how,
        keys_of=estimates,
    )


def compute_errors_by_estimator(estimates: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute ``rmse`` and ``rmsle`` per ``estimator``, counting usable (``n_pairs``) and other (``n_skipped``) rows."""
    cleaned = estimates.selectExpr(
        "estimate_id",
        KEY,
        "estimator",
        f"{non_negative_or_null('estimate')} AS estimate",
    )
    error = prediction_error(PRICE, "estimate")
    return (
        join_sale_prices(cleaned, sales, "left")
        .groupBy("estimator")
        .agg(
            F.expr(f"count({error}) AS n_pairs"),
            F.expr(f"count_if({error} IS NULL) AS n_skipped"),
            F.expr(f"{root_mean_square(error)} AS rmse"),
            F.expr(f"{root_mean_square(LOG_ERROR)} AS rmsle"),
        )
    )


def deduplicate_estimates(estimates: DataFrame, *, last: bool = True) -> DataFrame:
    """Return the latest or earliest estimate for each house, breaking timestamp ties by id."""
    return deduplicate_by_key(
        estimates.filter(f"{KEY} IS NOT NULL"),
        KEY,
        ["estimated_at", "estimate_id"],
        last=last,
    )
