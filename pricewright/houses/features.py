"""Build numeric features from raw house records. All parameters are fitted on the training data only."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame

from pricewright.houses.fields import AMOUNTS, FLAGS, derive_fields
from pricewright.houses.indices import INDICES, build_index_estimators, with_period
from pricewright.houses.schema import (
    CODE_COLUMNS,
    EXTRAS,
    ORDINAL_COLUMNS,
    KEY,
    MEASURE_COLUMNS,
    NOMINAL_COLUMNS,
    OFFSET,
    PRICE,
    DEFAULT_RANK_MAPS,
)
from pricewright.learners.validation import PREDICTION
from pricewright.operators.cells import ColumnStatistics
from pricewright.operators.columns import CATEGORICAL, CONTINUOUS, ORDINAL, PASS_THROUGH
from pricewright.operators.encode import OneHot, OneHotModel
from pricewright.operators.impute import fill_with_medians
from pricewright.operators.quantiles import (
    MEDIAN,
    summarize_columns,
    summarize_leave_one_group_out,
)
from pricewright.operators.ratio_index import RatioIndexModel
from pricewright.operators.recipe_features import RecipeFeatures, RecipeModel
from pricewright.operators.recipes import (
    PLAIN,
    Operand,
    Recipe,
    form_recipes,
    source_columns,
)
from pricewright.operators.recode import RankMaps
from pricewright.operators.splits import Folds
from pricewright.operators.targets import LABEL_NAMES
from pricewright.runtime.execution import run_concurrently, run_concurrently_by_name
from pricewright.runtime.stage import Fittable, Fitted

NUMERIC_OPERANDS = (*MEASURE_COLUMNS, *AMOUNTS, *INDICES, *ORDINAL_COLUMNS, *FLAGS)
CATEGORICAL_COLUMNS = (*CODE_COLUMNS, *NOMINAL_COLUMNS, "season")

_RESERVED_NAMES = (KEY, PRICE, OFFSET, PREDICTION, *LABEL_NAMES)


def validate_recipes(recipes: Sequence[Recipe]) -> None:
    """Raise ``ValueError`` listing reserved recipe names, or operands that aren't numeric fields or indicators."""
    if conflicts := [
        recipe.name for recipe in recipes if recipe.name.lower() in _RESERVED_NAMES
    ]:
        raise ValueError(f"Recipes may not be named: {', '.join(conflicts)}")
    operands = [operand for recipe in recipes for operand in recipe.operands]
    unknown = [
        o.name
        for o in operands
        if o.column
        not in (NUMERIC_OPERANDS if o.level is None else CATEGORICAL_COLUMNS)
    ]
    if unknown:
        raise ValueError(f"Unknown operands: {', '.join(dict.fromkeys(unknown))}")


def build_indicator_recipes(levels: Mapping[str, Sequence[str]]) -> list[Recipe]:
    return [
        Recipe.of(Operand(column, level=level))
        for column in levels
        for level in levels[column]
    ]


def build_numeric_recipes(log_extras: bool = True) -> list[Recipe]:
    """Build recipes for seven transforms of each measure, amount and index, one of extras, and all ranks and flags."""
    return [
        *form_recipes(
            [name for name in (*MEASURE_COLUMNS, *AMOUNTS, *INDICES) if name != EXTRAS]
        ),
        *form_recipes([EXTRAS], ["log" if log_extras else PLAIN]),
        *(Recipe.of(Operand(name)) for name in (*ORDINAL_COLUMNS, *FLAGS)),
    ]


def _get_recipe_role(recipe: Recipe) -> str:
    column = recipe.left.column
    transform = recipe.left.form
    level = recipe.left.level
    if recipe.right is None and column == EXTRAS:
        return PASS_THROUGH
    if recipe.right is None and transform == PLAIN and column in ORDINAL_COLUMNS:
        return ORDINAL
    if (
        recipe.right is None
        and transform == PLAIN
        and (column in FLAGS or level is not None)
    ):
        return CATEGORICAL
    return CONTINUOUS


def get_recipe_roles(model: RecipeModel) -> dict[str, str]:
    """Return the role of each feature column."""
    return {
        name: _get_recipe_role(recipe)
        for name, recipe in zip(model.columns, model.recipes)
    }


@dataclass
class HouseFeaturesModel(Fitted):
    """Adds price indices, cleans the input, derives fields, imputes missing values and computes recipe features.

    A row's features never depend on other input rows. If ``encoder`` is set, its one-hot indicators
    are also features. Their number is unbounded, so they are only expanded into columns on request.
    """

    rank_maps: RankMaps
    time_grain: str
    indices: Sequence[RatioIndexModel]
    medians: dict[str, float]
    recipes: RecipeModel
    encoder: OneHotModel | None = None

    def with_indicator_columns(
        self, levels: Mapping[str, Sequence[str]] | None = None
    ) -> HouseFeaturesModel:
        """Return a model with the encoder replaced by one recipe per level. Defaults to all of the encoder's levels."""
        if self.encoder is None:
            return self
        indicators = build_indicator_recipes(
            self.encoder.levels if levels is None else levels
        )
        return replace(
            self,
            recipes=replace(self.recipes, recipes=[*self.recipes.recipes, *indicators]),
            encoder=None,
        )

    @property
    def columns(self) -> list[str]:
        return self.recipes.columns

    def operands(self, houses: DataFrame) -> DataFrame:
        """Return the imputed numeric fields that the recipes take as input."""
        return derive_fields(
            _with_indices(houses, self.time_grain, self.indices),
            self.rank_maps,
            self.medians,
        )

    def select(self, houses: DataFrame, keep: Sequence[str]) -> DataFrame:
        """Select the ``keep`` columns followed by the feature columns."""
        return self.recipes.select(self.operands(houses), keep)

    def _transform(self, houses: DataFrame) -> DataFrame:
        return self.recipes.transform(self.operands(houses))


def _with_indices(
    houses: DataFrame, time_grain: str, indices: Sequence[RatioIndexModel]
) -> DataFrame:
    return (
        PipelineModel(indices)
        .transform(with_period(houses, time_grain))
        .drop("period_no")
    )


def fold_column_name(name: str, fold_no: int) -> str:
    """Return the name of the ``FoldPreprocessors.fields`` column for a field fitted with ``fold_no`` held out."""
    return f"{name}_without_{fold_no}" if name in INDICES else name


class FoldPreprocessors(NamedTuple):
    """Feature models keyed by held-out fold, and the unimputed sales fields with every model's index columns."""

    models: dict[int, HouseFeaturesModel]
    fields: DataFrame


@dataclass
class HouseFeatures(Fittable):
    """Fits price indices, medians and scaling on historical sales, only for the fields that the recipes use.

    If ``recipes`` is omitted, it also fits the categorical levels and uses ``build_numeric_recipes``,
    whose features must all be finite. Explicit recipes that produce non-finite values are dropped.
    Imputation runs after the fields are derived, so each derived amount gets its own median.
    """

    recipes: Sequence[Recipe] | None = None
    rank_maps: RankMaps = field(default_factory=DEFAULT_RANK_MAPS.copy)
    time_grain: str = "season"
    log_extras: bool = True

    def __post_init__(self) -> None:
        super().__post_init__()
        validate_recipes(self.recipes or [])

    @property
    def _numbers(self) -> Sequence[str]:
        """Names of the numeric fields used by the recipes."""
        input_columns = (
            NUMERIC_OPERANDS if self.recipes is None else source_columns(self.recipes)
        )
        return [name for name in input_columns if name in NUMERIC_OPERANDS]

    def _fit_indices(self, sales: DataFrame) -> list[RatioIndexModel]:
        sales_with_period = with_period(sales, self.time_grain)
        fit_tasks = [
            partial(estimator.fit, sales_with_period)
            for estimator in build_index_estimators(self._numbers)
        ]
        return run_concurrently(sales.sparkSession, fit_tasks)

    def _fit_encoder(self, sales: DataFrame) -> OneHotModel | None:
        return (
            OneHot(CATEGORICAL_COLUMNS).fit(derive_fields(sales, self.rank_maps))
            if self.recipes is None
            else None
        )

    def _finish(
        self,
        sales: DataFrame,
        encoder: OneHotModel | None,
        indices: Sequence[RatioIndexModel],
        statistics: Mapping[str, ColumnStatistics],
    ) -> HouseFeaturesModel:
        medians, imputed_stats = fill_with_medians(statistics)
        operands = derive_fields(
            _with_indices(sales, self.time_grain, indices), self.rank_maps, medians
        )
        recipes = (
            build_numeric_recipes(self.log_extras)
            if self.recipes is None
            else self.recipes
        )
        recipe_model = RecipeFeatures(
            recipes, strict=self.recipes is None, known=imputed_stats
        ).fit(operands)
        return HouseFeaturesModel(
            self.rank_maps, self.time_grain, indices, medians, recipe_model, encoder
        )

    def _fit(self, sales: DataFrame) -> HouseFeaturesModel:
        def fit_indices_and_stats() -> (
            tuple[list[RatioIndexModel], dict[str, ColumnStatistics]]
        ):
            indices = self._fit_indices(sales)
            fields = derive_fields(
                _with_indices(sales, self.time_grain, indices), self.rank_maps
            )
            return indices, summarize_columns(fields, self._numbers, MEDIAN)

        encoder, indices_and_stats = run_concurrently(
            sales.sparkSession,
            [partial(self._fit_encoder, sales), fit_indices_and_stats],
        )
        return self._finish(sales, encoder, *indices_and_stats)

    def fit_without_each_fold(
        self, sales: DataFrame, folds: Folds
    ) -> FoldPreprocessors:
        """Fit one model per held-out fold. Equivalent to separate ``fit`` calls, but shares the wide-table scan."""
        spark = sales.sparkSession
        train_splits = {
            fold_no: folds.split(sales, fold_no)[0] for fold_no in folds.numbers
        }
        indices = run_concurrently_by_name(
            spark, lambda _, train_df: self._fit_indices(train_df), train_splits
        )
        renamed_indices = [
            replace(index, name=fold_column_name(index.name, n))
            for n in folds.numbers
            for index in indices[n]
        ]
        fields = derive_fields(
            _with_indices(sales, self.time_grain, renamed_indices), self.rank_maps
        )
        columns = list(
            dict.fromkeys(
                fold_column_name(name, fold_no)
                for name in self._numbers
                for fold_no in folds.numbers
            )
        )
        statistics = summarize_leave_one_group_out(
            fields, columns, MEDIAN, folds.fold_no
        )

        def fit_fold_model(fold_no: int, train_df: DataFrame) -> HouseFeaturesModel:
            fold_stats = {
                name: statistics[fold_no][fold_column_name(name, fold_no)]
                for name in self._numbers
            }
            return self._finish(
                train_df, self._fit_encoder(train_df), indices[fold_no], fold_stats
            ).with_indicator_columns()

        return FoldPreprocessors(
            run_concurrently_by_name(spark, fit_fold_model, train_splits), fields
        )
