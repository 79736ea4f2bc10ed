"""Out-of-sample evaluation of a price model on newly delivered sales."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.houses.features import HouseFeatures
from pricewright.houses.pricing import (
    LOG_PRICE,
    PriceEstimator,
    PriceTarget,
    training_rows,
)
from pricewright.houses.schema import KEY, PRICE, DEFAULT_RANK_MAPS
from pricewright.jobs.deliveries import get_latest_sales
from pricewright.jobs.preparation import SCORE, TRAIN, feature_table, stage_features
from pricewright.learners.validation import PREDICTION
from pricewright.operators.metrics import prediction_error, root_mean_square
from pricewright.operators.recipes import Recipe
from pricewright.operators.recode import RankMaps
from pricewright.runtime import files
from pricewright.runtime.execution import run_concurrently
from pricewright.runtime.scratch import materialize
from pricewright.sources.snapshots import SnapshotTable

ALL_MONTHS = "all"


class EvaluationResult(NamedTuple):
    """The stored actual and predicted prices of the new sales, and error metrics by delivery month."""

    prices: DataFrame
    errors: DataFrame


def evaluate_on_deliveries(
    sales: DataFrame,
    lines: DataFrame,
    folder: str,
    recipes: Sequence[Recipe],
    *,
    rank_maps: RankMaps = DEFAULT_RANK_MAPS,
    time_grain: str = "season",
    file_format: str = "parquet",
) -> EvaluationResult:
    """Fit least squares on ``sales`` only, and evaluate it on labelled deliveries for houses not in ``sales``.

    Overwrites the ``prices``, ``train`` and ``score`` tables in ``folder``; the last two hold features
    and labels. The metrics have one row per ``delivery_month`` plus an overall row, with ``n_scored``,
    ``n_unscored`` (sales with an undefined feature), ``rmsle``, and ``train_rmsle`` for comparison.
    """
    spark = sales.sparkSession
    unseen = training_rows(
        get_latest_sales(lines).join(sales.select(KEY).hint("merge"), KEY, "left_anti")
    )
    estimator = PriceEstimator(HouseFeatures(recipes, rank_maps, time_grain))
    model, new_sales = run_concurrently(
        spark,
        [partial(estimator.fit, sales), partial(materialize, unseen, "new-sales")],
    )
    predictions = model.transform(
        new_sales.withColumn("known_price", F.col(PRICE))
    ).selectExpr(
        KEY,
        "date_format(delivered_at, 'yyyy-MM') AS delivery_month",
        "known_price",
        f"{PRICE} AS predicted_price",
        f"{prediction_error(LOG_PRICE, PREDICTION)} AS log_error",
    )
    datasets = {TRAIN: training_rows(sales), SCORE: new_sales}
    tables = {
        name: feature_table(model.preparation, df, PriceTarget().labels)
        for name, df in datasets.items()
    }
    stage_prices = partial(
        SnapshotTable(spark, files.join(folder, "prices")).stage, predictions
    )
    staged_prices, staged = run_concurrently(
        spark, [stage_prices, partial(stage_features, tables, folder, file_format)]
    )
    prices, *_ = [snapshot.publish() for snapshot in (staged_prices, *staged.values())]

    metric_exprs = [
        "count(log_error) AS n_scored",
        "count_if(log_error IS NULL) AS n_unscored",
        f"{root_mean_square('log_error')} AS rmsle",
    ]
    monthly_metrics = prices.groupBy("delivery_month").agg(*map(F.expr, metric_exprs))
    metrics = monthly_metrics.union(prices.selectExpr(f"'{ALL_MONTHS}'", *metric_exprs))
    return EvaluationResult(
        prices, metrics.withColumn("train_rmsle", F.lit(model.regressor.train_rmse))
    )
