"""Schemas and a reader for the input tables in a data directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricewright.houses.estimates import ESTIMATE_SCHEMA
from pricewright.houses.features import HouseFeatures
from pricewright.houses.schema import ORDINAL_COLUMNS, HOUSE_SCHEMA, SALE_SCHEMA
from pricewright.jobs.deliveries import LINE_SCHEMA
from pricewright.jobs.preparation import SCORE, TRAIN
from pricewright.operators.networks import UNIT_SCHEMA
from pricewright.operators.recipes import RECIPE_SCHEMA, Recipe, recipes_from_table
from pricewright.operators.recode import RANK_SCHEMA, RankMaps, rank_maps_from_table
from pricewright.runtime import files
from pricewright.runtime.session import tune_for_wide_tables
from pricewright.sources.tables import stream_table

SCHEMAS = {
    "house_train": SALE_SCHEMA,
    "house_score": HOUSE_SCHEMA,
    "sale_file_lines": LINE_SCHEMA,
    "price_estimates": ESTIMATE_SCHEMA,
    "image_lines": "image_id bigint, line_text string",
    "token_lists": "list_id bigint, source_set string, liked int, token_ids array<int>",
    "rank_maps": RANK_SCHEMA,
    "model_recipes": RECIPE_SCHEMA,
    "net_weights": UNIT_SCHEMA,
}


@dataclass(frozen=True)
class TableReader:
    """Reads ``NAME.parquet`` (a file or directory) using the table's declared schema."""

    spark: SparkSession
    data_dir: str

    def __post_init__(self) -> None:
        tune_for_wide_tables(self.spark)

    def path(self, name: str) -> str:
        return files.join(self.data_dir, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.path(name), SCHEMAS[name])

    def sales(self) -> DataFrame:
        """Read the train table of historical sales, including prices."""
        return self.read("house_train")

    def houses(self) -> DataFrame:
        """Read the score table of houses to be priced."""
        return self.read("house_score")

    def both(self) -> dict[str, DataFrame]:
        return {TRAIN: self.sales(), SCORE: self.houses()}

    def rank_maps(self) -> RankMaps:
        configured_maps = rank_maps_from_table(self.read("rank_maps"))
        return {name: configured_maps.get(name, {}) for name in ORDINAL_COLUMNS}

    def recipes(self) -> list[Recipe]:
        return recipes_from_table(self.read("model_recipes"))

    def features(self) -> HouseFeatures:
        """Build the feature estimator from the data directory's recipes and rank maps."""
        return HouseFeatures(self.recipes(), self.rank_maps())
