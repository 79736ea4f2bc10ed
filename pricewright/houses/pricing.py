"""Price model that preprocesses raw house records, applies a regressor and converts predictions back to prices."""

from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame

from pricewright.functions.numeric import finite_or_null
from pricewright.functions.sql import aliased, quote
from pricewright.houses.features import (
    CATEGORICAL_COLUMNS,
    HouseFeatures,
    HouseFeaturesModel,
)
from pricewright.houses.fields import IS_PRICED, EXTRAS_OR_ZERO
from pricewright.houses.schema import KEY, MEASURE_AND_YEAR_COLUMNS, OFFSET, PRICE
from pricewright.learners.base import Learner, Regressor
from pricewright.learners.level_effects import LeastSquaresWithLevels, LevelEffectsModel
from pricewright.learners.linear import LeastSquares, LinearLearner, LinearModel
from pricewright.learners.validation import PREDICTION, CrossValidation
from pricewright.operators.columns import select_columns, with_expressions
from pricewright.operators.encode import split_off_frequent_levels
from pricewright.operators.impute import Imputer, ImputerModel
from pricewright.operators.splits import Folds
from pricewright.operators.targets import label_expressions, label_name
from pricewright.runtime.execution import repartition_if_small
from pricewright.runtime.stage import Fittable, Fitted

LOG_PRICE = label_name()

# Deterministic 20% holdout set used to compare models.
IS_HOLDOUT = f"({KEY} % 5 = 0)"

# Above this count, recipes cost more than the scan and their weighted sum exceeds the codegen method size limit.
_RECIPE_COUNT_THRESHOLD = 150

# Least squares solves for this many of the most frequent levels directly, and for the others by conjugate gradients.
_MAX_DIRECT_LEVELS = 512

Preprocessor = HouseFeaturesModel | ImputerModel


@dataclass(frozen=True)
class PriceTarget:
    """Regression target: the sale price, optionally net of the known value of extras and log1p-transformed."""

    use_log: bool = True
    net_of_extras: bool = False

    @property
    def label(self) -> str:
        return label_name(use_log=self.use_log, net=self.net_of_extras)

    @property
    def labels(self) -> dict[str, str]:
        """SQL expressions for both labels, keyed by column name."""
        return label_expressions(PRICE, EXTRAS_OR_ZERO, self.use_log)

    @property
    def offset(self) -> str:
        return EXTRAS_OR_ZERO if self.net_of_extras else "0D"

    @property
    def is_usable(self) -> str:
        """SQL predicate that selects sales valid for training."""
        return f"({IS_PRICED} AND {PRICE} > {self.offset})"

    @property
    def price(self) -> str:
        """SQL expression that converts a prediction back to a price, or null if the result is not finite."""
        return finite_or_null(
            f"{f'expm1({PREDICTION})' if self.use_log else PREDICTION} + {OFFSET}"
        )


def training_rows(sales: DataFrame, target: PriceTarget = PriceTarget()) -> DataFrame:
    """Filter to sales valid for training and add both label columns."""
    return with_expressions(sales.filter(target.is_usable), target.labels)


def median_filled_measures() -> Imputer:
    """Return the baseline preprocessor, a median imputer over the raw measure and year columns."""
    return Imputer(MEASURE_AND_YEAR_COLUMNS)


@dataclass
class PriceModel(Fitted):
    """Cleans raw house records and appends ``offset_value``, ``prediction`` and a predicted ``sale_price``.

    Feature columns are never included in the output; use ``preparation`` to compute them. The model
    stores all fitted state, so a saved copy can score without the training data.
    """

    preparation: Preprocessor
    regressor: Regressor
    target: PriceTarget

    def _predict(self, houses: DataFrame, regressor: Regressor) -> DataFrame:
        if not isinstance(self.preparation, HouseFeaturesModel):
            return regressor.transform(self.preparation.transform(houses))
        if isinstance(regressor, LevelEffectsModel):
            return regressor.add_effects(self._predict(houses, regressor.linear))
        recipes = self.preparation.recipes
        operands = self.preparation.operands(houses.drop(PREDICTION))
        if (
            isinstance(regressor, LinearModel)
            and len(regressor.features) > _RECIPE_COUNT_THRESHOLD
        ):
            weighted_sum = recipes.only(regressor.features).weighted_sum(
                regressor.weights
            )
            return operands.withColumn(PREDICTION, weighted_sum + regressor.intercept)
        # Recipe names can collide with field names, so pass the fields through under temporary aliases.
        aliases = {f"_field_{i}": name for i, name in enumerate(operands.columns)}
        aliased_df = operands.selectExpr(
            "*", *(aliased(quote(name), alias) for alias, name in aliases.items())
        )
        predictions = regressor.transform(recipes.select(aliased_df, list(aliases)))
        return predictions.selectExpr(
            *(aliased(alias, name) for alias, name in aliases.items()), PREDICTION
        )

    def _transform(self, houses: DataFrame) -> DataFrame:
        predictions = self._predict(
            with_expressions(houses, {OFFSET: self.target.offset}), self.regressor
        )
        return with_expressions(predictions, {PRICE: self.target.price})


def _configure_indicators(
    learner: Learner, preprocessor: Preprocessor, train_df: DataFrame
) -> tuple[Learner, Preprocessor]:
    """Return a learner and preprocessor that together cover all fitted one-hot indicators."""
    if not isinstance(preprocessor, HouseFeaturesModel) or preprocessor.encoder is None:
        return learner, preprocessor
    if (
        not isinstance(learner, LeastSquares)
        or preprocessor.encoder.n_indicators <= _MAX_DIRECT_LEVELS
    ):
        return learner, preprocessor.with_indicator_columns()
    frequent_levels, rare_levels = split_off_frequent_levels(
        preprocessor.operands(train_df), CATEGORICAL_COLUMNS, _MAX_DIRECT_LEVELS
    )
    preprocessor = preprocessor.with_indicator_columns(frequent_levels)
    return (
        LeastSquaresWithLevels(
            recipes=preprocessor.recipes, levels=rare_levels, ignore=learner.ignore
        ),
        preprocessor,
    )


def _prepare_training_inputs(
    learner: Learner, preprocessor: Preprocessor, train_df: DataFrame, label: str
) -> tuple[Learner, DataFrame]:
    """Return the learner configured with the preprocessor's features, along with its training DataFrame.

    Linear learners evaluate recipes during each pass, so their DataFrame contains only the recipe operands.
    """
    features = [name for name in preprocessor.columns if name not in learner.ignore]
    learner = replace(learner, label=label, key=KEY, features=features)
    if not isinstance(learner, (LinearLearner, LeastSquaresWithLevels)):
        return learner, select_columns(
            preprocessor.transform(repartition_if_small(train_df, KEY)),
            [KEY, label, *features],
        )
    if isinstance(preprocessor, HouseFeaturesModel):
        operands = preprocessor.operands(
            repartition_if_small(train_df, KEY)
            if len(features) > _RECIPE_COUNT_THRESHOLD
            else train_df
        )
        return replace(learner, recipes=preprocessor.recipes), operands
    return learner, preprocessor.transform(train_df)


def fit_price_model(
    learner: Learner,
    preprocessor: Preprocessor,
    train_df: DataFrame,
    target: PriceTarget,
    folds: Folds | None = None,
) -> tuple[PriceModel, CrossValidation | None]:
    """Fit a learner on the output of a fitted preprocessor, and cross-validate it if ``folds`` is given."""
    learner, preprocessor = _configure_indicators(learner, preprocessor, train_df)
    configured_learner, prepared_df = _prepare_training_inputs(
        learner, preprocessor, train_df, target.label
    )
    if folds is None:
        return (
            PriceModel(preprocessor, configured_learner.fit(prepared_df), target),
            None,
        )
    cv_result = configured_learner.cross_validate(prepared_df, folds, refit=True)
    fits = [
        replace(fit, model=PriceModel(preprocessor, fit.model, target))
        for fit in cv_result.fits
    ]
    return PriceModel(preprocessor, cv_result.model, target), CrossValidation(
        folds, fits
    )


@dataclass
class PriceEstimator(Fittable):
    """Fits a preprocessor and then a learner on the valid rows of a sales DataFrame."""

    preparation: HouseFeatures | Imputer = field(default_factory=median_filled_measures)
    learner: Learner = field(default_factory=LeastSquares)
    target: PriceTarget = PriceTarget()

    def _fit(self, sales: DataFrame) -> PriceModel:
        train_df = training_rows(sales, self.target)
        return fit_price_model(
            self.learner, self.preparation.fit(train_df), train_df, self.target
        )[0]
