"""The main pricing job: train on historical sales, score houses and export the predicted prices."""

import logging
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from pricewright.houses.features import HouseFeatures
from pricewright.houses.inputs import read_houses, read_sales
from pricewright.houses.pricing import (
    PriceModel,
    PriceTarget,
    fit_price_model,
    training_rows,
)
from pricewright.houses.schema import KEY, OFFSET, PRICE, DEFAULT_RANK_MAPS
from pricewright.jobs.preparation import SCORE, TRAIN, feature_table, stage_features
from pricewright.learners import make_learner
from pricewright.learners.validation import PREDICTION, CrossValidation
from pricewright.operators.columns import raise_if_non_finite
from pricewright.operators.metrics import rmse
from pricewright.operators.recipes import Recipe
from pricewright.operators.recode import RankMaps
from pricewright.operators.splits import Folds
from pricewright.runtime.execution import run_concurrently, repartition_if_small
from pricewright.runtime.scratch import materialize
from pricewright.runtime.session import tune_for_wide_tables
from pricewright.sources.csv_files import export_versioned
from pricewright.sources.snapshots import Snapshot

logger = logging.getLogger(__name__)


def _predict_prices(model: PriceModel, houses: DataFrame) -> DataFrame:
    return model.transform(repartition_if_small(houses, KEY)).select(
        KEY, OFFSET, PREDICTION, PRICE
    )


@dataclass(frozen=True)
class PricingResult:
    """Outputs of a pricing run, including the excluded sales count and rejected recipes.

    ``prices`` holds each house's key, ``offset_value``, ``prediction`` and predicted ``sale_price``.
    ``scoring_rmse`` is set only if the scoring data includes actual prices.
    """

    model: PriceModel
    training_rows: DataFrame
    prices: DataFrame
    export_path: str
    n_sales_left_out: int
    validation: CrossValidation | None
    scoring_rmse: float | None

    @property
    def rejected_recipes(self) -> Sequence[str]:
        return self.model.preparation.recipes.rejected

    @property
    def training_prices(self) -> DataFrame:
        """Predictions for the training data, with the same schema as ``prices``."""
        return _predict_prices(self.model, self.training_rows)


def price_houses(
    spark: SparkSession,
    training_path: str,
    scoring_path: str,
    output_path: str,
    *,
    learner: str = "ols",
    recipes: Sequence[Recipe] | None = None,
    rank_maps: RankMaps = DEFAULT_RANK_MAPS,
    time_grain: str = "season",
    target: PriceTarget = PriceTarget(),
    learner_settings: Mapping | None = None,
    n_folds: int | None = 5,
    write_prepared: bool = True,
    file_format: str = "parquet",
    multiline: bool = True,
) -> PricingResult:
    """Prepare features, fit and cross-validate a learner, and export one price per house.

    Both inputs are Parquet tables or CSV files with a header; see ``read_csv`` for ``multiline``.
    Prices are written to the next available version of ``output_path``. Feature tables are written in
    ``file_format`` and overwrite those in the sibling ``prepared`` folder.

    If ``recipes`` is omitted, all features are used. Otherwise, recipes that are non-finite on any
    training row are dropped, and houses with an undefined feature get a null price. Nothing is
    published if fitting or scoring fails.
    """
    tune_for_wide_tables(spark)
    estimator = make_learner(learner, **(learner_settings or {}))
    features = HouseFeatures(recipes, rank_maps, time_grain, log_extras=target.use_log)
    sales = read_sales(spark, training_path, multiline=multiline)
    houses = read_houses(spark, scoring_path, multiline=multiline)

    train_df = training_rows(sales, target)
    excluded_df = sales.filter(f"{target.is_usable} IS NOT TRUE")
    preprocessor, n_excluded, folds = run_concurrently(
        spark,
        [
            partial(features.fit, train_df),
            excluded_df.count,
            lambda: Folds.of(train_df, KEY, n_folds) if n_folds else None,
        ],
    )
    rejected_recipes = preprocessor.recipes.rejected
    logger.info(
        "Left out %d sales without a usable price and %d recipes",
        n_excluded,
        len(rejected_recipes),
    )

    def fit_and_predict() -> tuple[PriceModel, CrossValidation | None, DataFrame]:
        model, validation = fit_price_model(
            estimator, preprocessor, train_df, target, folds
        )
        prices = materialize(_predict_prices(model, houses), "prices")
        if recipes is None and not prices.filter(f"{PREDICTION} IS NULL").isEmpty():
            raise_if_non_finite(
                preprocessor.recipes.undefined_on(preprocessor.operands(houses))
            )
        return model, validation, prices

    def stage_feature_tables() -> Iterable[Snapshot]:
        if not write_prepared:
            return []
        tables = {
            TRAIN: feature_table(preprocessor, train_df, target.labels),
            SCORE: feature_table(preprocessor, houses),
        }
        folder = posixpath.join(posixpath.dirname(str(output_path)), "prepared")
        return stage_features(
            tables, folder, file_format, preprocessor.encoder
        ).values()

    (model, validation, prices), staged = run_concurrently(
        spark, [fit_and_predict, stage_feature_tables]
    )
    for snapshot in staged:
        snapshot.publish()
    if validation:
        logger.info(
            "Mean error of %s over %d folds: %.6f",
            learner,
            n_folds,
            validation.mean_rmse,
        )

    export_path = export_versioned(prices.select(KEY, PRICE), output_path, KEY)
    logger.info("Wrote the prices to %s", export_path)
    scoring_rmse = None
    if PRICE in houses.columns:
        scoring_rmse = rmse(
            model.transform(training_rows(houses, target)), target.label, PREDICTION
        )
    return PricingResult(
        model, train_df, prices, export_path, n_excluded, validation, scoring_rmse
    )
