"""Per-group relative index of a ratio, such as price per unit area by neighborhood."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import finite_or_null
from pricewright.functions.sql import chain, quote
from pricewright.operators.columns import select_columns, require_columns
from pricewright.operators.joins import Lookup, make_lookup
from pricewright.runtime.stage import Fittable, Fitted


def group_ratios(df: DataFrame, keys: Sequence[str], ratio_expr: str) -> DataFrame:
    """Aggregate ``n_sales`` and ``mean_ratio`` per group. Also supports streaming DataFrames.

    Rows with a null key or without a finite ``ratio_expr`` value are excluded.
    """
    key_columns = [quote(key) for key in keys]
    return (
        df.selectExpr(*key_columns, f"{finite_or_null(ratio_expr)} AS ratio")
        .filter(chain("AND", [f"{column} IS NOT NULL" for column in key_columns]))
        .groupBy(*key_columns)
        .agg(F.expr("count(ratio) AS n_sales"), F.expr("avg(ratio) AS mean_ratio"))
        .filter("n_sales > 0")
    )


def with_price_index(ratios_df: DataFrame) -> DataFrame:
    """Add ``price_index``: ``mean_ratio`` divided by its unweighted mean across groups, so indices average 1.

    The overall mean is a scalar subquery, which reuses the aggregation's shuffle.
    """
    overall_mean = ratios_df.agg(F.avg("mean_ratio")).scalar()
    return ratios_df.withColumn("price_index", F.try_divide("mean_ratio", overall_mean))


@dataclass
class RatioIndexModel(Fitted):
    """Appends the fitted index to any DataFrame with the key columns. Unseen groups get null."""

    name: str
    index: Lookup

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.index.keys)
        return self.index.attach(df, self.name)


@dataclass
class RatioIndex(Fittable):
    """Fits an index of the ``ratio`` expression grouped by ``keys``, with output column ``name``."""

    name: str
    keys: Sequence[str]
    ratio: str

    def _fit(self, df: DataFrame) -> RatioIndexModel:
        index_df = with_price_index(group_ratios(df, self.keys, self.ratio))
        return RatioIndexModel(
            self.name,
            make_lookup(select_columns(index_df, [*self.keys, "price_index"])),
        )
