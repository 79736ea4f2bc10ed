"""Build features from recipes, using scalers fitted on the training data."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import (
    apply_transform,
    apply_operation,
    finite_or_null,
    apply_finite_transform,
    rescale,
)
from pricewright.functions.sql import aliased, quote
from pricewright.operators.cells import ColumnStatistics, column_statistics
from pricewright.operators.columns import (
    TITLE,
    caseless,
    raise_if_non_finite,
    require_columns,
    make_safe_column_names,
    with_metadata,
)
from pricewright.operators.encode import indicator
from pricewright.operators.moments import Expansion
from pricewright.operators.profile import non_finite_positions
from pricewright.operators.recipe_arrays import (
    OperandLayout,
    Scalers,
    is_provably_finite,
)
from pricewright.operators.recipes import PLAIN, Operand, Recipe, source_columns
from pricewright.operators.scale import SCALER_KINDS, ScalerModel
from pricewright.runtime.blocks import to_matrix
from pricewright.runtime.stage import Fittable, Fitted

logger = logging.getLogger(__name__)


@dataclass
class RecipeModel(Fitted):
    """Appends one feature column per accepted recipe. Non-finite values become null."""

    recipes: Sequence[Recipe]
    scalers: Scalers = field(default_factory=dict)
    rejected: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The output column name of each recipe."""
        return make_safe_column_names(recipe.name for recipe in self.recipes)

    def only(self, columns: Sequence[str]) -> RecipeModel:
        """Return a model restricted to the recipes that produce ``columns``."""
        recipes_by_column = dict(zip(self.columns, self.recipes))
        return RecipeModel([recipes_by_column[name] for name in columns], self.scalers)

    def _operand(self, operand: Operand) -> str:
        if operand.form in SCALER_KINDS:
            scaler = self.scalers[operand.form]
            return rescale(
                operand.source,
                scaler.centres[operand.name],
                scaler.scales[operand.name],
            )
        return apply_transform(operand.form, operand.source)

    def _value(self, recipe: Recipe) -> str:
        left = recipe.left
        if recipe.right is not None:
            return finite_or_null(
                apply_operation(
                    recipe.operation, self._operand(left), self._operand(recipe.right)
                )
            )
        if left.form in SCALER_KINDS:
            return finite_or_null(self._operand(left))
        if left.level is not None and left.form == PLAIN:
            return indicator(left.column, left.level)
        return apply_finite_transform(left.form, left.source)

    def select(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns followed by the feature columns."""
        require_columns(df, [*keep, *source_columns(self.recipes)])
        features = dict(zip(self.columns, self.recipes))
        if name_conflicts := [name for name in keep if name in features]:
            raise ValueError(f"Recipes may not be named: {', '.join(name_conflicts)}")
        feature_exprs = [
            aliased(self._value(recipe), name) for name, recipe in features.items()
        ]
        metadata = {
            name: {TITLE: recipe.name}
            for name, recipe in features.items()
            if name != recipe.name
        }
        return with_metadata(
            df.selectExpr([*map(quote, keep), *feature_exprs]), metadata
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        output_names = set(map(caseless, self.columns))
        return self.select(
            df, [name for name in df.columns if caseless(name) not in output_names]
        )

    def vectorized(self, *extra_exprs: str) -> tuple[str, Expansion]:
        """Return an array expression of the operands and ``extra_exprs``, and a function to expand it into features."""
        layout = OperandLayout.of(self.recipes)
        return layout.packed(*extra_exprs), layout.expansion(self.recipes, self.scalers)

    def weighted_sum(self, weights: np.ndarray) -> Column:
        """Return the weighted feature sum, or null if non-finite. For feature sets too large for one SQL expression."""
        operands_expr, expand = self.vectorized()

        @F.arrow_udf("double")
        def weighted_sum_udf(rows: pa.Array) -> pa.Array:
            with np.errstate(all="ignore"):
                sums = sum(
                    weight * feature
                    for weight, feature in zip(weights, expand(to_matrix(rows)).T)
                )
            return pa.array(sums, mask=~np.isfinite(sums))

        return weighted_sum_udf(F.expr(operands_expr))

    def undefined_on(self, df: DataFrame) -> list[str]:
        """Return the names of recipes that are non-finite on at least one row."""
        return (
            [self.recipes[i].name for i in non_finite_positions(df, *self.vectorized())]
            if self.recipes
            else []
        )


@dataclass
class RecipeFeatures(Fittable):
    """Fits the scalers that the recipes require and validates the feature values.

    A recipe that is non-finite on any training row is logged and dropped, or raises an error if
    ``strict`` is set. Only recipes that cannot be proven finite from operand statistics are
    checked row by row. Pass precomputed statistics as ``known``.
    """

    recipes: Sequence[Recipe]
    strict: bool = False
    known: Mapping[str, ColumnStatistics] = field(default_factory=dict)

    def _fit(self, df: DataFrame) -> RecipeModel:
        recipes = list(dict.fromkeys(self.recipes))
        if len({recipe.name for recipe in recipes}) < len(recipes):
            raise ValueError("Different recipes must have different names")
        require_columns(df, source_columns(recipes))

        operands = [operand for recipe in recipes for operand in recipe.operands]
        to_profile = [
            o
            for o in operands
            if o.name not in self.known and (o.level is None or o.form in SCALER_KINDS)
        ]
        statistics = {
            **self.known,
            **column_statistics(
                df, {operand.name: operand.source for operand in to_profile}
            ),
        }
        scaler_stats = {
            operand.name: statistics[operand.name]
            for operand in operands
            if operand.form in SCALER_KINDS
        }
        scalers = {
            kind: ScalerModel.from_statistics(kind, scaler_stats)
            for kind in SCALER_KINDS
        }

        to_validate = [
            recipe
            for recipe in recipes
            if not is_provably_finite(recipe, statistics, scalers)
        ]
        rejected = RecipeModel(to_validate, scalers).undefined_on(df)
        if self.strict:
            raise_if_non_finite(rejected)
        if rejected:
            logger.warning(
                "Recipes rejected because they are not finite on every row: %s",
                ", ".join(rejected),
            )
        return RecipeModel(
            [recipe for recipe in recipes if recipe.name not in rejected],
            scalers,
            rejected,
        )
