"""Streaming house price prediction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pricewright.houses.pricing import PriceModel
from pricewright.houses.schema import KEY, PRICE
from pricewright.runtime import files
from pricewright.streaming.publish import create_checkpointed_writer


def score_stream(
    houses: DataFrame, model_path: str, folder: str, *, every: str | None = None
) -> StreamingQuery:
    """Append a predicted price for each incoming house. The query is stateless and never refits the saved model."""
    predictions = (
        PriceModel.read()
        .session(houses.sparkSession)
        .load(model_path)
        .transform(houses)
        .select(KEY, PRICE)
    )
    return (
        create_checkpointed_writer(predictions, folder, every)
        .format("parquet")
        .start(files.join(folder, "prices"))
    )


def read_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Read the predicted prices from all committed micro-batches."""
    return spark.read.schema(f"{KEY} bigint, {PRICE} double").parquet(
        files.join(folder, "prices")
    )
