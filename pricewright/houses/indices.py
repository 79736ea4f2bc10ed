"""Price-per-square-foot indices by neighborhood and time period."""

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.houses.fields import MONTHS_PER_SEASON, PERIODS, VALID_PRICE_PER_SQF
from pricewright.operators.columns import require_columns
from pricewright.operators.ratio_index import RatioIndex, group_ratios, with_price_index

INDICES = {
    "neighborhood_index": ("neighborhood",),
    "time_index": ("yr_sold", "period_no"),
}


def price_index(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_sales``, ``mean_ratio`` (price to total area) and ``price_index`` for each group."""
    return with_price_index(group_ratios(sales, keys, VALID_PRICE_PER_SQF))


def with_period(houses: DataFrame, grain: str) -> DataFrame:
    """Add ``period_no``, the season or month of the sale. It is null if the year or the month is invalid."""
    if grain not in PERIODS:
        raise ValueError(
            f"Unknown time grain {grain!r}; choose from {', '.join(PERIODS)}"
        )
    require_columns(houses, ["yr_sold", "mo_sold"])
    return houses.selectExpr(
        "*", f"IF(yr_sold >= 0, {PERIODS[grain]}, NULL) AS period_no"
    )


def compute_time_indices(sales: DataFrame) -> dict[str, DataFrame]:
    """Compute the monthly and seasonal time indices. Seasons are rolled up from months, so sales are read once."""
    monthly = group_ratios(
        with_period(sales, "month"), INDICES["time_index"], VALID_PRICE_PER_SQF
    )
    seasonal = monthly.groupBy(
        "yr_sold", F.expr(f"period_no DIV {MONTHS_PER_SEASON} AS period_no")
    ).agg(
        F.expr("sum(n_sales) AS n_sales"),
        F.expr("sum(n_sales * mean_ratio) / sum(n_sales) AS mean_ratio"),
    )
    return {"month": with_price_index(monthly), "season": with_price_index(seasonal)}


def build_index_estimators(names: Container[str] = INDICES) -> list[RatioIndex]:
    """Build estimators for the named indices. Their input is expected to have a ``period_no`` column."""
    return [
        RatioIndex(name, keys, VALID_PRICE_PER_SQF)
        for name, keys in INDICES.items()
        if name in names
    ]
