"""Readers for job inputs. Paths ending in ``.csv`` are read as CSV with a header, and all others as Parquet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from pricewright.houses.schema import HEADER_ALIASES, PRICE, SALE_SCHEMA
from pricewright.operators.recipes import RECIPE_SCHEMA, Recipe, recipes_from_table
from pricewright.operators.recode import RANK_SCHEMA, RankMaps, rank_maps_from_table
from pricewright.runtime.scratch import materialize
from pricewright.sources.tables import is_csv, read_table


def read_sales(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    return _read_wide_table(spark, path, multiline=multiline)


def read_houses(spark: SparkSession, path: str, *, multiline: bool = True) -> DataFrame:
    """Read the houses to score, including actual sale prices if present."""
    return _read_wide_table(spark, path, multiline=multiline, optional=[PRICE])


def _read_wide_table(spark: SparkSession, path: str, **options) -> DataFrame:
    """Read a table with the sale schema.

    Jobs make several passes over a few columns each, so CSV is parsed and validated once, then materialized.
    """
    df = read_table(spark, path, SALE_SCHEMA, aliases=HEADER_ALIASES, **options)
    return materialize(df, "parsed-csv") if is_csv(path) else df


def read_recipes(spark: SparkSession, path: str) -> list[Recipe]:
    return recipes_from_table(
        read_table(spark, path, StructType.fromDDL(RECIPE_SCHEMA))
    )


def read_rank_maps(spark: SparkSession, path: str) -> RankMaps:
    return rank_maps_from_table(
        read_table(spark, path, StructType.fromDDL(RANK_SCHEMA))
    )
