"""Ingestion of sale files, images and reviews, and versioned exports."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewright.functions.numeric import is_finite
from pricewright.houses.estimates import deduplicate_estimates
from pricewright.houses.schema import KEY, PRICE, SALE_SCHEMA
from pricewright.jobs import deliveries, images, tokens
from pricewright.operators.alignment import union_tables
from pricewright.operators.networks import networks_from_table
from pricewright.plans.tables import TableReader
from pricewright.runtime import files
from pricewright.runtime.execution import repartition_if_small
from pricewright.runtime.scratch import new_scratch_path
from pricewright.sources.csv_files import export_versioned, read_csv
from pricewright.sources.csv_lines import classify_lines, infer_types_by_file


def validate_sale_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines in each delivered file by validation outcome."""
    classified_df = classify_lines(
        TableReader(spark, data_dir).read("sale_file_lines"), SALE_SCHEMA
    )
    by_outcome = classified_df.groupBy("file_name", "outcome")
    return by_outcome.agg(
        F.count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def infer_file_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file to expose schema drift between files."""
    lines_df = repartition_if_small(
        TableReader(spark, data_dir).read("sale_file_lines"), "line_id"
    )
    return infer_types_by_file(lines_df, SALE_SCHEMA.names)


def merge_sale_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the sales data, write the result and return the merge action for each house."""
    reader = TableReader(spark, data_dir)
    result = deliveries.merge_deliveries(
        reader.sales(), reader.read("sale_file_lines"), new_scratch_path(spark, "merge")
    )
    return result.audit.select(
        KEY, "merge_action", "line_id", "neighborhood", "gr_liv_area", PRICE
    )


def refresh_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored neighborhood price index from the deliveries and return the old and new values."""
    reader = TableReader(spark, data_dir)
    return deliveries.refresh_index(
        reader.sales(), reader.read("sale_file_lines"), new_scratch_path(spark, "index")
    )


def retrain_after_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the baseline model after upserting all deliveries and return the updated price predictions."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "retraining")
    return deliveries.retrain(
        reader.sales(), reader.read("sale_file_lines"), reader.houses(), output_dir
    ).prices


def export_predictions_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each house's earliest estimate, then its latest twice, to the same path and read back all versions."""
    estimates_df = (
        TableReader(spark, data_dir)
        .read("price_estimates")
        .filter(is_finite("estimate"))
        .drop("estimator")
    )
    output_path = files.join(new_scratch_path(spark, "exports"), "output.csv")
    exports = {}
    for keep_latest in (False, True, True):
        prices_df = deduplicate_estimates(estimates_df, last=keep_latest).selectExpr(
            KEY, f"estimate AS {PRICE}"
        )
        versioned_path = export_versioned(prices_df, output_path, KEY)
        exports[posixpath.basename(versioned_path)] = read_csv(
            spark, versioned_path, prices_df.schema
        )
    return union_tables(exports, tag="export_name")


def read_image_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the images as vectors and return three checksums for each stored vector."""
    vectors_df = images.load_images(
        TableReader(spark, data_dir).read("image_lines"),
        new_scratch_path(spark, "images"),
    )
    weighted_pixels_expr = "transform(vector, (pixel, place) -> pixel * (place + 1))"
    return vectors_df.selectExpr(
        images.IMAGE_KEY,
        "size(array_remove(vector, 0S)) AS n_lit",
        "aggregate(vector, 0L, (total, pixel) -> total + pixel) AS pixel_sum",
        f"aggregate({weighted_pixels_expr}, 0L, (total, term) -> total + term) AS position_sum",
    )


def reconstruct_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each image's reconstruction error for each supplied autoencoder."""
    reader = TableReader(spark, data_dir)
    networks = networks_from_table(reader.read("net_weights"), images.N_PIXELS)
    return images.reconstruct(reader.read("image_lines"), networks).errors


def prepare_token_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reviews as multi-hot vectors with a train/validation split and list each stored vector's token IDs."""
    dataset = tokens.prepare_tokens(
        TableReader(spark, data_dir).read("token_lists"),
        new_scratch_path(spark, "tokens"),
    )
    return dataset.rows.withColumn(
        "active", F.unwrap_udt("vector")["indices"]
    ).selectExpr(
        tokens.LIST_KEY,
        "split_name",
        "label_value",
        "size(active) AS n_active",
        "concat_ws(',', CAST(active AS ARRAY<STRING>)) AS active_ids",
    )


def train_review_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a dense network on the training reviews and predict the sentiment of each validation review."""
    result = tokens.train_review_network(
        TableReader(spark, data_dir).read("token_lists"),
        new_scratch_path(spark, "reviews"),
    )
    return result.validation.select(tokens.LIST_KEY, "label_value", "prediction")


def train_image_autoencoder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train an autoencoder on all images and return one row per weight, with each unit's bias at ``input_no`` 0."""
    lines_df = TableReader(spark, data_dir).read("image_lines")
    result = images.train_autoencoder(lines_df, new_scratch_path(spark, "autoencoder"))
    weights_expr = "posexplode(array_prepend(weights, bias)) AS (input_no, weight)"
    weights_df = result.units.selectExpr("layer_no", "unit_no", weights_expr)
    return weights_df.withColumn("train_mse", F.lit(result.mse).cast("double"))
