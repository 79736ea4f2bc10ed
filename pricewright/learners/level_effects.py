"""Least squares with high-cardinality categorical fixed effects, whose coefficients are stored in a DataFrame."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.sql import quote
from pricewright.learners.base import Learner, Regressor
from pricewright.learners.linear import LeastSquares, LinearModel
from pricewright.learners.validation import PREDICTION
from pricewright.operators.columns import select_columns
from pricewright.operators.encode import named_level_cells
from pricewright.operators.joins import Lookup, make_lookup, salted_join
from pricewright.operators.least_squares import least_squares_weights
from pricewright.operators.moments import array_moments
from pricewright.operators.recipe_features import RecipeModel
from pricewright.operators.recipes import source_columns
from pricewright.runtime.scratch import materialize

_LEVEL_KEYS = ["column_name", "level"]
# Solver state per level: the residual-based search direction, the previous step, and the current coefficient.
_STATE_COLUMNS = ["move", "step", "effect"]


@dataclass
class LevelEffectsModel(Regressor):
    """A linear model plus a per-level effect for each categorical column. Levels with no effect contribute 0."""

    linear: LinearModel
    effects: dict[str, Lookup]

    def add_effects(self, predictions: DataFrame) -> DataFrame:
        """Add the level effects to the linear model's predictions."""
        columns = list(map(quote, predictions.columns))
        for category, lookup in self.effects.items():
            joined = lookup.attach(
                predictions.selectExpr("*", f"string({quote(category)}) AS _level"),
                "_effect",
            )
            predictions = joined.withColumn(
                PREDICTION, F.expr(f"{PREDICTION} + coalesce(_effect, 0)")
            ).selectExpr(columns)
        return predictions

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.add_effects(self.linear.transform(df))


@dataclass(kw_only=True)
class LeastSquaresWithLevels(Learner):
    """Jointly fits ``recipes`` and an indicator for each (``column_name``, ``level``) pair in ``levels``.

    Uses conjugate gradients: each iteration solves exactly for the recipe weights and the step sizes along two
    search directions for the level effects: the per-level mean residuals and the previous step. The cost of an
    iteration is linear in the row count, regardless of cardinality. At the optimum, every level's mean residual
    is 0. Iteration stops once those means are within ``tolerance`` times the RMSE, or rounding stalls progress.
    """

    recipes: RecipeModel
    levels: DataFrame
    tolerance: float = 1e-6

    def _fit(self, df: DataFrame) -> LevelEffectsModel:
        features = self.features or self.recipes.columns
        recipes = self.recipes.only(features)
        categories = sorted(
            name for (name,) in self.levels.select("column_name").distinct().collect()
        )
        input_df = select_columns(
            df, [self.key, self.label, *source_columns(recipes.recipes)]
        )
        train_df = materialize(input_df, "operands")
        row_levels = self._cells(df, categories)
        ols = LeastSquares(
            label="_rest", key=self.key, features=features, recipes=self.recipes
        )
        adjusted = train_df.withColumn("_rest", F.col(quote(self.label)))
        effects = row_levels.limit(0).selectExpr(
            *_LEVEL_KEYS, "0D AS step", "0D AS effect"
        )
        linear = ols.fit(adjusted)
        weights, previous_rmse = linear.weights, math.inf
        while linear.train_rmse < previous_rmse:
            residual = F.col("_rest") - recipes.weighted_sum(weights) - linear.intercept
            state = self._with_moves(
                effects,
                row_levels,
                adjusted.select(quote(self.key), residual.alias("residual")),
            )
            (max_mean_residual,) = state.agg(F.expr("nvl(max(abs(move)), 0)")).first()
            if max_mean_residual <= self.tolerance * linear.train_rmse:
                break
            adjusted = self._with_offsets(train_df, row_levels, state)
            moments = array_moments(
                adjusted, *recipes.vectorized("_move", "_step", "_rest")
            )
            solution = least_squares_weights(
                moments.covariance[:-1, :-1], moments.covariance[:-1, -1]
            )
            previous_rmse = linear.train_rmse
            linear = LinearModel.of([*features, "_move", "_step"], solution, moments)
            weights, (move_coef, step_coef) = solution[:-2], solution[-2:].tolist()
            step, row_step = (
                move_coef * F.col(f"{prefix}move") + step_coef * F.col(f"{prefix}step")
                for prefix in ("", "_")
            )
            effects = state.select(
                *_LEVEL_KEYS,
                step.alias("step"),
                (F.col("effect") + step).alias("effect"),
            )
            adjusted = adjusted.withColumn("_rest", F.col("_rest") - row_step)
        by_category = {
            name: effects.filter(F.col("column_name") == name) for name in categories
        }
        lookups = {
            name: make_lookup(group.selectExpr("level AS _level", "effect"))
            for name, group in by_category.items()
        }
        return LevelEffectsModel(features, ols.fit(adjusted), lookups)

    def _with_moves(
        self, effects: DataFrame, row_levels: DataFrame, residuals: DataFrame
    ) -> DataFrame:
        """Compute and materialize the per-level solver state. A row's residual is shared among its listed levels."""
        directions = row_levels.join(residuals.hint("merge"), self.key).groupBy(
            _LEVEL_KEYS
        )
        directions = directions.agg(F.expr("sum(residual) / sum(n_levels) AS move"))
        state = directions.unionByName(effects, allowMissingColumns=True).groupBy(
            _LEVEL_KEYS
        )
        return materialize(
            state.agg(
                *(F.expr(f"nvl(sum({name}), 0) AS {name}") for name in _STATE_COLUMNS)
            ),
            "level-effects",
        )

    def _with_offsets(
        self, df: DataFrame, row_levels: DataFrame, state: DataFrame
    ) -> DataFrame:
        """Add the solver state summed over each row's levels, and ``_rest``, the label minus the level effects."""
        sums = {f"_{name}": F.sum(name) for name in _STATE_COLUMNS}
        offsets = row_levels.join(state.hint("merge"), _LEVEL_KEYS).groupBy(
            quote(self.key)
        )
        offsets = offsets.agg(*(total.alias(name) for name, total in sums.items()))
        joined = df.join(offsets.hint("merge"), self.key, "left").fillna(0, list(sums))
        return joined.withColumn("_rest", F.col(quote(self.label)) - F.col("_effect"))

    def _cells(self, df: DataFrame, categories: Sequence[str]) -> DataFrame:
        """Return one row per key and matching level in ``levels``, with the key's match count as ``n_levels``."""
        matched = salted_join(
            named_level_cells(df, categories, [self.key]),
            self.levels,
            _LEVEL_KEYS,
            "inner",
        )
        with_counts = matched.selectExpr(
            "*", f"count(*) OVER (PARTITION BY {quote(self.key)}) AS n_levels"
        )
        return materialize(with_counts, "level-cells")
