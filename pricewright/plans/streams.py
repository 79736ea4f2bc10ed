"""Streaming plans. Each runs a job until all available input files are processed and returns its stored output."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.houses.pricing import PriceEstimator
from pricewright.houses.schema import KEY, PRICE
from pricewright.plans.tables import TableReader
from pricewright.runtime import files
from pricewright.runtime.scratch import new_scratch_path
from pricewright.streaming import monitors, scoring, upserts
from pricewright.streaming.publish import get_result_table


def stream_score_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a price model on the configured features, then use it to score the stream of houses."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    model_path = files.join(output_dir, "model")
    PriceEstimator(reader.features()).fit(reader.sales()).save(model_path)
    scoring.score_stream(
        reader.stream("house_score"), model_path, output_dir
    ).awaitTermination()
    return scoring.read_prices(spark, output_dir)


def stream_upsert_sale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streamed sale records and return the latest version and version count of each sale."""
    output_dir = new_scratch_path(spark, "upserts")
    upserts.upsert_stream(
        TableReader(spark, data_dir).stream("sale_file_lines"), output_dir
    ).awaitTermination()
    current_sales = upserts.read_current_sales(spark, output_dir)
    return current_sales.select(
        KEY, "n_versions", "line_id", "neighborhood", "gr_liv_area", PRICE
    )


def stream_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price index by neighborhood and year from the sales stream."""
    output_dir = new_scratch_path(spark, "price-index")
    monitors.track_price_index(
        TableReader(spark, data_dir).stream("house_train"), output_dir
    ).awaitTermination()
    return get_result_table(spark, output_dir).read()


def stream_estimate_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly RMSLE per estimator from a stream that includes late and duplicate estimates."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "estimate-errors")
    monitors.track_estimate_errors(
        reader.stream("price_estimates"), reader.sales(), output_dir
    ).awaitTermination()
    return get_result_table(spark, output_dir).read().drop("squared_error")


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each measure's missing count and its standard and min-max scaler statistics from the sales stream."""
    output_dir = new_scratch_path(spark, "scaler-statistics")
    monitors.track_scaler_statistics(
        TableReader(spark, data_dir).stream("house_train"), output_dir
    ).awaitTermination()
    return get_result_table(spark, output_dir).read()
