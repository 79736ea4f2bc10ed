"""End-to-end feature preparation, model training and price prediction."""

from pyspark.sql import DataFrame, SparkSession

from pricewright.houses.pricing import PriceEstimator, PriceModel, PriceTarget
from pricewright.houses.schema import KEY, OFFSET, PRICE
from pricewright.jobs.preparation import (
    SCORE,
    TRAIN,
    prepare_tables,
    prepare_trimmed_tables,
)
from pricewright.jobs.pricing import PricingResult, price_houses
from pricewright.learners.validation import PREDICTION
from pricewright.operators.alignment import union_tables
from pricewright.plans.tables import TableReader
from pricewright.runtime import files
from pricewright.runtime.scratch import new_scratch_path


def _run_pricing(reader: TableReader, **options) -> PricingResult:
    output_path = files.join(new_scratch_path(reader.spark, "pricing"), "output.csv")
    input_paths = reader.path("house_train"), reader.path("house_score")
    return price_houses(
        reader.spark, *input_paths, output_path, rank_maps=reader.rank_maps(), **options
    )


def train_and_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job: build the recipe features, fit and cross-validate a least squares model, and predict prices."""
    reader = TableReader(spark, data_dir)
    return _run_pricing(reader, recipes=reader.recipes()).prices.select(KEY, PRICE)


def train_and_predict_all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all prepared features (several hundred columns) and predict log prices for both datasets."""
    result = _run_pricing(
        TableReader(spark, data_dir), n_folds=None, write_prepared=False
    )
    predictions_df = union_tables({TRAIN: result.training_prices, SCORE: result.prices})
    return predictions_df.selectExpr("dataset", KEY, f"{PREDICTION} AS log_prediction")


def predict_net_of_misc_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the sale price minus the known miscellaneous value, then add that offset back to the predictions."""
    reader = TableReader(spark, data_dir)
    target = PriceTarget(net_of_extras=True)
    result = _run_pricing(
        reader,
        recipes=reader.recipes(),
        target=target,
        n_folds=None,
        write_prepared=False,
    )
    return result.prices.select(KEY, OFFSET, PRICE)


def score_with_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, save and reload the baseline model, then score both datasets with it."""
    reader = TableReader(spark, data_dir)
    model_path = new_scratch_path(spark, "model")
    PriceEstimator().fit(reader.sales()).save(model_path)
    predictions_df = PriceModel.load(model_path).transform(union_tables(reader.both()))
    return predictions_df.selectExpr(
        "dataset", KEY, f"{PREDICTION} AS log_prediction", f"{PRICE} AS predicted_price"
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both datasets with all features and return summary statistics for each stored feature."""
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "prepared")
    return prepare_tables(
        reader.sales(), reader.houses(), output_dir, rank_maps=reader.rank_maps()
    ).summary


def prepare_features_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write both datasets after trimming and return summary statistics for each feature.

    Trimming drops outliers, redundant columns and category levels that appear in only one dataset.
    """
    reader = TableReader(spark, data_dir)
    output_dir = new_scratch_path(spark, "prepared")
    return prepare_trimmed_tables(
        reader.sales(), reader.houses(), output_dir, rank_maps=reader.rank_maps()
    ).summary
