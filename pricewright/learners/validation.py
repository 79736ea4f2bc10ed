"""K-fold cross-validation over contiguous folds."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from statistics import fmean, pstdev

from pyspark.ml import Estimator, Transformer
from pyspark.sql import DataFrame, SparkSession

from pricewright.operators.metrics import prediction_error, root_mean_square
from pricewright.operators.splits import Folds
from pricewright.runtime.execution import run_concurrently, create_small_dataframe

PREDICTION = "prediction"


@dataclass(frozen=True)
class FoldFit:
    """A model fitted with one fold held out, and its RMSE on the ``n_rows`` rows of that fold it could score."""

    fold_no: int
    model: Transformer
    n_rows: int
    rmse: float | None


@dataclass(frozen=True)
class CrossValidation:
    """Per-fold results and, if a refit was requested, the ``model`` fitted on the full dataset."""

    folds: Folds
    fits: Sequence[FoldFit]
    model: Transformer | None = None

    @property
    def _errors(self) -> list[float]:
        return [fit.rmse for fit in self.fits if fit.rmse is not None]

    @property
    def mean_rmse(self) -> float:
        """The unweighted mean RMSE across folds."""
        return fmean(self._errors)

    @property
    def std_rmse(self) -> float:
        return pstdev(self._errors)

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [
            (fit.fold_no, fit.n_rows, fit.rmse, self.mean_rmse, self.std_rmse)
            for fit in self.fits
        ]
        return create_small_dataframe(
            spark,
            rows,
            "fold_no int, n_rows bigint, rmse double, mean_rmse double, std_rmse double",
        )

    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Add out-of-fold predictions, scoring each row with the model that was not trained on it."""
        predictions = [
            fit.model.transform(df.filter(self.folds.holds(fit.fold_no)))
            for fit in self.fits
        ]
        return reduce(DataFrame.unionByName, predictions)


def cross_validate(
    estimator: Estimator,
    df: DataFrame,
    folds: Folds,
    label: str,
    *,
    refit: bool = False,
) -> CrossValidation:
    """Cross-validate any estimator, fitting folds concurrently and evaluating ``prediction`` on each held-out fold.

    If the estimator is a ``Pipeline`` that includes the preprocessing stages, there is no data
    leakage from the held-out fold.
    """
    return score_folds(estimator.fit, df, df, folds, label, refit=refit)


def score_folds(
    fit: Callable[[DataFrame], Transformer],
    train_df: DataFrame,
    df: DataFrame,
    folds: Folds,
    label: str,
    refit: bool,
) -> CrossValidation:
    """For each fold, fit on the rest of ``train_df`` and evaluate on that fold of ``df``. Their keys must match."""
    error = prediction_error(label, PREDICTION)

    def fit_fold(fold_no: int) -> FoldFit:
        model = fit(folds.split(train_df, fold_no)[0])
        held_out = df.filter(folds.holds(fold_no))
        n_rows, rmse = (
            model.transform(held_out)
            .selectExpr(f"count({error})", root_mean_square(error))
            .first()
        )
        return FoldFit(fold_no, model, n_rows, rmse)

    actions = [partial(fit_fold, fold_no) for fold_no in folds.numbers]
    *fits, model = run_concurrently(
        df.sparkSession, [*actions, lambda: fit(train_df) if refit else None]
    )
    return CrossValidation(folds, fits, model)
