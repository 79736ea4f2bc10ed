"""Cross-validation that refits the price indices, medians and scalers per fold to prevent target leakage."""

import math
from collections.abc import Hashable, Iterator
from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame

from pricewright.houses.features import (
    FoldPreprocessors,
    HouseFeatures,
    fold_column_name,
)
from pricewright.houses.pricing import (
    LOG_PRICE,
    PriceEstimator,
    PriceModel,
    PriceTarget,
    training_rows,
)
from pricewright.houses.schema import KEY
from pricewright.learners.base import Learner
from pricewright.learners.linear import DirectLearner, LeastSquares
from pricewright.learners.validation import CrossValidation, FoldFit, cross_validate
from pricewright.operators.moments import Moments, moments_by_subset
from pricewright.operators.recipe_arrays import OperandLayout
from pricewright.operators.splits import Folds
from pricewright.runtime.blocks import double_array
from pricewright.runtime.execution import repartition_if_small

_TRAINING, _HELD_OUT = "training", "held out"


def cross_validate_with_preparation(
    sales: DataFrame,
    features: HouseFeatures,
    learner: Learner | None = None,
    n_folds: int = 10,
) -> CrossValidation:
    """Cross-validate the full pricing pipeline, skipping held-out sales with undefined features.

    Least squares and elastic net need no more passes over the wide table than a single fit.
    Other learners are refitted once per fold.
    """
    train_df = training_rows(sales)
    learner = learner or LeastSquares()
    folds = Folds.of(train_df, KEY, n_folds)
    if not isinstance(learner, DirectLearner):
        return cross_validate(
            PriceEstimator(features, learner), train_df, folds, LOG_PRICE
        )

    preprocessors = features.fit_without_each_fold(train_df, folds)
    moments = _compute_fold_moments(preprocessors, folds)
    fits = []
    for fold_no, preprocessor in preprocessors.models.items():
        regressor = learner.solve(preprocessor.columns, moments[fold_no, _TRAINING])
        held_out = moments.get((fold_no, _HELD_OUT))
        n_rows, rmse = (
            (held_out.n_rows, math.sqrt(regressor.mse(held_out)))
            if held_out
            else (0, None)
        )
        fits.append(
            FoldFit(
                fold_no,
                PriceModel(preprocessor, regressor, PriceTarget()),
                n_rows,
                rmse,
            )
        )
    return CrossValidation(folds, fits)


def _compute_fold_moments(
    preprocessors: FoldPreprocessors, folds: Folds
) -> dict[Hashable, Moments]:
    """Compute the training and held-out moments of each fold's features in a single pass."""
    positions, fold_specs = {folds.fold_no: 0}, {}
    for fold_no, model in preprocessors.models.items():
        layout = OperandLayout.of(model.recipes.recipes)
        fold_layout = replace(
            layout, numbers=[fold_column_name(name, fold_no) for name in layout.numbers]
        )
        input_indices = [
            positions.setdefault(expr, len(positions))
            for expr in [*fold_layout.expressions, LOG_PRICE]
        ]
        medians = [model.medians[name] for name in layout.numbers]
        fold_specs[fold_no] = (
            input_indices,
            medians,
            layout.expansion(model.recipes.recipes, model.recipes.scalers),
        )

    def split_by_fold(block: np.ndarray) -> Iterator[tuple[Hashable, np.ndarray]]:
        for fold_no, (input_indices, medians, expand) in fold_specs.items():
            operands = block[:, input_indices]
            is_held_out = block[:, 0] == fold_no
            numeric_operands = operands[:, : len(medians)]
            np.copyto(numeric_operands, medians, where=np.isnan(numeric_operands))
            held_out = expand(operands[is_held_out])
            yield (fold_no, _HELD_OUT), held_out[np.isfinite(held_out).all(axis=1)]
            yield (fold_no, _TRAINING), expand(operands[~is_held_out])

    packed_df = preprocessors.fields.selectExpr(
        KEY, f"{double_array(positions)} AS cells"
    )
    return moments_by_subset(
        repartition_if_small(packed_df, KEY), "cells", split_by_fold
    )
