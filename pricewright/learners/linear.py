"""Linear models, each fitted from feature and label moments aggregated in a single pass.

MLlib's ``LinearRegression`` would rescan the data for every fold and every penalty, and it
scales its penalties by the label's standard deviation.
"""

from __future__ import annotations

import math
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial
from statistics import fmean

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from pricewright.functions.sql import chain, literal, array_lookup, quote
from pricewright.learners.base import Learner, Regressor
from pricewright.learners.validation import PREDICTION, CrossValidation, FoldFit
from pricewright.operators.columns import require_columns, with_expressions
from pricewright.operators.least_squares import least_squares_weights, penalized_weights
from pricewright.operators.moments import (
    Moments,
    moments_by_group,
    merge_moments,
    require_finite,
)
from pricewright.operators.recipe_features import RecipeModel
from pricewright.operators.splits import Folds
from pricewright.runtime.blocks import double_array
from pricewright.runtime.execution import run_concurrently, create_small_dataframe

INTERCEPT = "intercept"


@dataclass
class LinearModel(Regressor):
    """A fitted linear model, with weights on the original feature scales and training statistics.

    ``means`` and ``stds`` are per feature. ``objective`` is half the mean squared error plus the
    penalty at ``alpha``, and ``cv_mse`` maps each candidate alpha to its cross-validation MSE.
    """

    weights: np.ndarray
    intercept: float
    means: np.ndarray
    stds: np.ndarray
    train_rmse: float
    objective: float
    alpha: float = 0.0
    cv_mse: dict[float, float] = field(default_factory=dict)

    @classmethod
    def of(
        cls,
        features: Sequence[str],
        weights: np.ndarray,
        moments: Moments,
        intercept: float | None = None,
    ) -> LinearModel:
        """Build a model from ``weights``, computing the least-squares intercept if none is given."""
        if intercept is None:
            intercept = moments.mean[-1] - weights @ moments.mean[:-1]
        mse = _mean_squared_error(weights, intercept, moments)
        return cls(
            features,
            weights,
            float(intercept),
            moments.mean[:-1],
            moments.std[:-1],
            math.sqrt(mse),
            mse / 2,
        )

    @property
    def kept_features(self) -> list[str]:
        """The features with a non-zero weight, for use as an allowlist in later runs."""
        return [
            name for name, weight in zip(self.features, self.weights) if weight != 0
        ]

    def mse(self, moments: Moments) -> float:
        """Return the mean squared error over the rows summarised by ``moments``."""
        return _mean_squared_error(self.weights, self.intercept, moments)

    def terms(
        self,
        spark: SparkSession,
        *,
        standardized: bool = False,
        kept_only: bool = False,
    ) -> DataFrame:
        """Return the ``weight`` of each ``term``, optionally rescaled for standardised features."""
        weights = self.weights * self.stds if standardized else self.weights
        intercept = self.intercept + (
            float(self.weights @ self.means) if standardized else 0.0
        )
        rows = [
            (name, weight)
            for name, weight in zip(self.features, weights.tolist())
            if weight or not kept_only
        ]
        return create_small_dataframe(
            spark, [(INTERCEPT, intercept), *rows], "term string, weight double"
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.features)
        terms = [
            f"{literal(weight)} * double({quote(name)})"
            for name, weight in zip(self.features, self.weights)
        ]
        return with_expressions(
            df, {PREDICTION: chain("+", [literal(self.intercept), *terms])}
        )


def _mean_squared_error(
    weights: np.ndarray, intercept: float, moments: Moments
) -> float:
    residual_coefs = np.append(weights, -1.0)
    bias = residual_coefs @ moments.mean + intercept
    return float(
        max(residual_coefs @ moments.covariance @ residual_coefs, 0.0) + bias**2
    )


class _LinearCrossValidation(CrossValidation):
    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Add out-of-fold predictions in a single scan by looking up the weights for each row's fold."""
        models = [fit.model for fit in self.fits]
        by_feature = zip(
            models[0].features, np.transpose([model.weights for model in models])
        )
        terms = [
            f"{array_lookup(weights, '_fold')} * double({quote(name)})"
            for name, weights in by_feature
        ]
        prediction = chain(
            "+", [array_lookup((model.intercept for model in models), "_fold"), *terms]
        )
        with_fold = df.selectExpr("*", f"{self.folds.fold_no} - 1 AS _fold")
        return with_expressions(with_fold, {PREDICTION: prediction}).drop("_fold")


def _pool_excluding_fold(by_fold: Mapping[int, Moments], fold_no: int) -> Moments:
    return merge_moments(
        moments for fold, moments in by_fold.items() if fold != fold_no
    )


@dataclass(kw_only=True)
class LinearLearner(Learner):
    """Base linear learner. With ``recipes``, features are computed from source columns on the executors, not stored."""

    recipes: RecipeModel | None = None

    def _moments(
        self, df: DataFrame, group_expr: str = "0"
    ) -> tuple[list[str], dict[int, Moments]]:
        """Return the feature names and the per-group moments of the features and label."""
        if self.recipes is None:
            features = self.feature_names(df)
            array_expr = double_array(map(quote, [*features, self.label]))
            expand = None
        else:
            features = self.features or self.recipes.columns
            array_expr, expand = self.recipes.only(features).vectorized(
                quote(self.label)
            )
        by_group = moments_by_group(df, array_expr, group_expr, expand)
        require_finite(merge_moments(by_group.values()), [*features, self.label])
        return features, by_group

    def _fit_part(
        self, train_df: DataFrame, features: Sequence[str], moments: Moments
    ) -> LinearModel:
        """Fit on a training split whose pooled moments are precomputed."""
        return self.fit(train_df)

    def cross_validate(
        self, df: DataFrame, folds: Folds, *, refit: bool = False
    ) -> CrossValidation:
        """Cross-validate, computing held-out errors from per-fold moments instead of scoring rows."""
        features, by_fold = self._moments(df, folds.fold_no)

        def fit_fold(fold_no: int, held_out: Moments) -> FoldFit:
            model = self._fit_part(
                folds.split(df, fold_no)[0],
                features,
                _pool_excluding_fold(by_fold, fold_no),
            )
            return FoldFit(
                fold_no, model, held_out.n_rows, math.sqrt(model.mse(held_out))
            )

        def fit_all() -> LinearModel | None:
            return (
                self._fit_part(df, features, merge_moments(by_fold.values()))
                if refit
                else None
            )

        *fits, model = run_concurrently(
            df.sparkSession,
            [*(partial(fit_fold, *fold) for fold in by_fold.items()), fit_all],
        )
        return _LinearCrossValidation(folds, fits, model)


class DirectLearner(LinearLearner):
    """A learner that fits from pooled moments alone, so cross-validation takes a single pass over the data."""

    @abstractmethod
    def solve(self, features: Sequence[str], moments: Moments) -> LinearModel:
        """Fit a model from ``moments``, whose last column is the label."""

    def _fit_part(
        self, train_df: DataFrame, features: Sequence[str], moments: Moments
    ) -> LinearModel:
        return self.solve(features, moments)

    def _fit(self, df: DataFrame) -> LinearModel:
        features, by_group = self._moments(df)
        return self.solve(features, by_group[0])


@dataclass(kw_only=True)
class LeastSquares(DirectLearner):
    """Ordinary least squares with an intercept. Features may be constant or collinear."""

    def solve(self, features: Sequence[str], moments: Moments) -> LinearModel:
        covariance = moments.covariance
        return LinearModel.of(
            features,
            least_squares_weights(covariance[:-1, :-1], covariance[-1, :-1]),
            moments,
        )


@dataclass(kw_only=True)
class ElasticNet(DirectLearner):
    """Minimises MSE / 2 + alpha (l1_share sum |w| + (1 - l1_share) sum w^2 / 2), with an unpenalised intercept.

    The penalty applies on the original feature scales, or on unit-variance features if ``standardize`` is set.
    """

    alpha: float = 0.0005
    l1_share: float = 0.3
    standardize: bool = False

    def solve(
        self, features: Sequence[str], moments: Moments, start: np.ndarray | None = None
    ) -> LinearModel:
        covariance = moments.covariance
        scale = moments.std[:-1] if self.standardize else np.ones(len(features))
        l1 = self.alpha * self.l1_share * scale
        l2 = self.alpha * (1 - self.l1_share) * scale**2
        weights = penalized_weights(
            covariance[:-1, :-1], covariance[-1, :-1], l1, l2, start
        )
        model = LinearModel.of(features, weights, moments)
        penalty = float(l1 @ np.abs(weights) + l2 @ weights**2 / 2)
        return replace(
            model, alpha=float(self.alpha), objective=model.objective + penalty
        )


@dataclass(kw_only=True)
class ElasticNetCV(LinearLearner):
    """An elastic net refitted with the alpha that minimises cross-validation MSE. Ties go to the larger alpha."""

    alphas: Sequence[float] = (1, 0.5, 0.1, 0.005, 0.001, 0.0005, 0.0001)
    l1_share: float = 0.5
    n_folds: int = 3

    def _fit(self, df: DataFrame) -> LinearModel:
        features, by_fold = self._moments(
            df, Folds.of(df, self.key, self.n_folds).fold_no
        )
        errors = {float(alpha): [] for alpha in sorted(self.alphas, reverse=True)}
        for fold_no, held_out in by_fold.items():
            train_moments = _pool_excluding_fold(by_fold, fold_no)
            weights = None
            for alpha, fold_errors in errors.items():
                model = ElasticNet(alpha=alpha, l1_share=self.l1_share).solve(
                    features, train_moments, start=weights
                )
                fold_errors.append(model.mse(held_out))
                weights = model.weights
        cv_mse = {alpha: fmean(fold_errors) for alpha, fold_errors in errors.items()}
        best_learner = ElasticNet(
            alpha=min(cv_mse, key=cv_mse.get), l1_share=self.l1_share
        )
        return replace(
            best_learner.solve(features, merge_moments(by_fold.values())), cv_mse=cv_mse
        )


@dataclass(kw_only=True)
class LassoCV(ElasticNetCV):
    """A cross-validated elastic net with only the L1 penalty, which selects features."""

    alphas: Sequence[float] = (1, 0.9, 0.5, 0.1, 0.005, 0.001, 0.0005, 0.0001)
    l1_share: float = 1.0


@dataclass(kw_only=True)
class StochasticGradient(LinearLearner):
    """Mini-batch gradient descent on standardised features, with squared loss and an L2 penalty.

    Rows are bucketed into ``n_batches`` mini-batches by a seeded hash of the key. A batch's
    gradient depends only on its moments, so one pass over the data is enough for any number of steps.
    The learning rate at step t is ``initial_step`` / t ** ``step_decay``, and each epoch permutes the batches.
    """

    alpha: float = 0.0001
    initial_step: float = 0.01
    step_decay: float = 0.25
    n_batches: int = 16
    n_steps: int = 20_000

    def _fit(self, df: DataFrame) -> LinearModel:
        batch_no = (
            f"pmod(xxhash64({quote(self.key)}, {literal(self.seed)}), {self.n_batches})"
        )
        features, by_batch = self._moments(df, batch_no)
        pooled = merge_moments(by_batch.values())
        scale = np.append(np.where(pooled.std[:-1] > 0, pooled.std[:-1], 1.0), 1.0)
        gradients = [
            self._gradient_terms(batch, pooled.mean, scale)
            for batch in by_batch.values()
        ]

        rng = np.random.default_rng(self.seed)
        epochs = [
            rng.permutation(len(gradients))
            for _ in range(math.ceil(self.n_steps / len(gradients)))
        ]
        solution = np.zeros(len(features) + 1)
        for step_no, batch in enumerate(
            np.concatenate(epochs)[: self.n_steps], start=1
        ):
            hessian, linear_term = gradients[batch]
            solution -= (
                self.initial_step
                / step_no**self.step_decay
                * (hessian @ solution - linear_term)
            )
        if not np.isfinite(solution).all():
            raise ArithmeticError("Gradient descent diverged; lower initial_step")

        weights = solution[1:] / scale[:-1]
        intercept = pooled.mean[-1] + solution[0] - weights @ pooled.mean[:-1]
        model = LinearModel.of(features, weights, pooled, intercept)
        penalty = self.alpha * float(solution[1:] @ solution[1:]) / 2
        return replace(model, alpha=self.alpha, objective=model.objective + penalty)

    def _gradient_terms(
        self, batch: Moments, centre: np.ndarray, scale: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return A and b in the batch gradient A v - b, where v is the intercept followed by the weights."""
        mean = np.append(1.0, (batch.mean - centre) / scale)
        gram = np.outer(mean, mean) + np.pad(
            batch.covariance / np.outer(scale, scale), (1, 0)
        )
        penalty = np.diag(np.append(0.0, np.full(len(scale) - 1, self.alpha)))
        return gram[:-1, :-1] + penalty, gram[-1, :-1]
