"""Imputation by chained equations (van Buuren and Groothuis-Oudshoorn, 2011).

Missing values are initialized to their column's mean. Each sweep regresses every incomplete column
in turn on the current values of the others, and replaces its missing values with the predictions.
A naive implementation scans the table once for each of these hundreds of regressions.

However, every step is a linear map shared by all rows with the same missingness pattern. One pass
therefore aggregates the cross-products per pattern, and the steps update those sums instead of the
rows. A second pass replays the fitted steps on the rows with missing values.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewright.functions.numeric import is_finite
from pricewright.functions.sql import chain, quote
from pricewright.operators.cells import column_statistics, attach_column_names
from pricewright.operators.columns import require_columns, with_expressions
from pricewright.operators.gap_patterns import (
    MAX_COLLECTED_BYTES,
    ImputationStep,
    aggregate_missing_patterns,
)
from pricewright.operators.least_squares import least_squares_weights
from pricewright.runtime.blocks import double_array, from_matrix, to_matrix
from pricewright.runtime.stage import Fittable, Fitted

# A predictor whose variance is below this fraction of its mean square is constant up to rounding error.
_CONSTANT_TOLERANCE = 1e-12
# A small ridge penalty keeps the weights' posterior proper for collinear columns, such as a total and its parts.
_RIDGE = 1e-4


def _fit_regression_step(
    products: np.ndarray, target: int, rng: np.random.Generator | None
) -> ImputationStep:
    """Regress one column on the others, given cross-products with the intercept in the last row and column."""
    n_rows = products[-1, -1]
    mean = products[-1, :-1] / n_rows
    covariance = products[:-1, :-1] / n_rows - np.outer(mean, mean)
    predictors = (
        np.diag(covariance) > _CONSTANT_TOLERANCE * np.diag(products)[:-1] / n_rows
    )
    predictors[target] = False
    cov_xx = covariance[np.ix_(predictors, predictors)]
    cov_xy = covariance[target, predictors]

    weights = np.zeros(len(mean))
    target_mean = mean[target]
    noise_std = 0.0
    if rng is None:
        weights[predictors] = least_squares_weights(cov_xx, cov_xy)
    else:
        # Sample the noise standard deviation, the weights and the target mean from their posterior.
        cholesky = np.linalg.cholesky(cov_xx + _RIDGE * np.diag(np.diag(cov_xx)))
        explained = np.linalg.solve(cholesky, cov_xy)
        residual_ss = n_rows * max(
            covariance[target, target] - explained @ explained, 0.0
        )
        noise_std = math.sqrt(
            residual_ss / rng.chisquare(max(n_rows - len(explained) - 1, 1))
        )
        errors = rng.normal(
            scale=noise_std / math.sqrt(n_rows), size=len(explained) + 1
        )
        weights[predictors], target_mean = (
            np.linalg.solve(cholesky.T, explained + errors[1:]),
            target_mean + errors[0],
        )
    return ImputationStep(
        target, np.append(weights, target_mean - weights @ mean), noise_std
    )


def _row_noise(row_seeds: np.ndarray, step_no: int) -> np.ndarray:
    """Draw a standard normal value per row from only its seed and the step, so retries are deterministic."""

    def draw_uniform(stream: int) -> np.ndarray:
        # The increment and multipliers of the SplitMix64 generator.
        bits = row_seeds + np.uint64(stream * 0x9E3779B97F4A7C15 % 2**64)
        bits = (bits ^ (bits >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
        bits = (bits ^ (bits >> 27)) * np.uint64(0x94D049BB133111EB)
        return (((bits ^ (bits >> 31)) >> 12) + 0.5) / 2**52

    return np.sqrt(-2 * np.log(draw_uniform(2 * step_no + 1))) * np.cos(
        2 * np.pi * draw_uniform(2 * step_no + 2)
    )


def _replay_sweeps(
    rows: np.ndarray,
    row_seeds: np.ndarray,
    means: np.ndarray,
    sweeps: Iterable[Sequence[ImputationStep]],
    burn_in: int,
) -> Iterator[np.ndarray]:
    """Yield the imputed values in row-major order for each sweep after the burn-in."""
    missing_mask = ~np.isfinite(rows)
    design_matrix = np.column_stack(
        [np.where(missing_mask, 0.0, rows - means), np.ones(len(rows))]
    )
    missing_by_column = [np.flatnonzero(column) for column in missing_mask.T]
    missing_rows, missing_columns = np.nonzero(missing_mask)
    for sweep_no, sweep in enumerate(sweeps):
        for target, weights, noise_std in sweep:
            values = (design_matrix[missing_by_column[target]] * weights).sum(axis=1)
            if noise_std:
                values += noise_std * _row_noise(
                    row_seeds[missing_by_column[target]], sweep_no * len(means) + target
                )
            design_matrix[missing_by_column[target], target] = values
        if sweep_no >= burn_in:
            yield design_matrix[missing_rows, missing_columns] + means[missing_columns]


@dataclass
class ChainedImputerModel(Fitted):
    """A fitted imputer. ``transform`` fills each missing value with its mean over the sweeps after the burn-in.

    Observed values never change. In new data, missing values in a column that was complete during
    training are filled with the column's training mean.
    """

    columns: Sequence[str]
    key: str
    means: np.ndarray
    sweeps: Sequence[Sequence[ImputationStep]]
    burn_in: int
    seed: int

    def _with_fills(self, df: DataFrame, *, averaged: bool) -> DataFrame:
        """Append ``_copies``: an array of imputed values per kept sweep, or their mean. Observed cells are null."""
        require_columns(df, [self.key, *self.columns])
        means = self.means
        sweeps = [list(map(tuple, sweep)) for sweep in self.sweeps]
        burn_in = self.burn_in

        @F.arrow_udf("array<array<double>>")
        def impute(features: pa.Array, row_seeds: pa.Array) -> pa.Array:
            rows = to_matrix(features)
            values = np.array(
                list(
                    _replay_sweeps(
                        rows,
                        row_seeds.to_numpy().view(np.uint64),
                        means,
                        sweeps,
                        burn_in,
                    )
                )
            )
            imputations = values.mean(axis=0, keepdims=True) if averaged else values
            fill_values = np.full((len(rows), len(imputations), len(means)), np.nan)
            fill_values.swapaxes(0, 1)[:, ~np.isfinite(rows)] = imputations
            return from_matrix(fill_values)

        features = F.expr(double_array(map(quote, self.columns)))
        return df.withColumn(
            "_copies", impute(features, F.xxhash64(quote(self.key), F.lit(self.seed)))
        )

    def _completed(self, df: DataFrame) -> DataFrame:
        fill_exprs = {
            name: f"coalesce(_fills[{i}], {quote(name)})"
            for i, name in enumerate(self.columns)
        }
        return with_expressions(df, fill_exprs).drop("_copies", "_fills")

    def _transform(self, df: DataFrame) -> DataFrame:
        return self._completed(
            self._with_fills(df, averaged=True).selectExpr("*", "_copies[0] AS _fills")
        )

    def draws(self, df: DataFrame) -> DataFrame:
        """Return one imputed copy of the table per sweep after the burn-in, numbered by ``draw_no`` from 1."""
        draws_df = self._with_fills(df, averaged=False).selectExpr(
            "*", "posexplode_outer(_copies) AS (draw_no, _fills)"
        )
        return self._completed(draws_df).withColumn("draw_no", F.col("draw_no") + 1)

    def imputed_cells(self, df: DataFrame) -> DataFrame:
        """Return the key, ``column_name`` and ``imputed_value`` of every missing cell."""
        incomplete_df = df.filter(
            chain(
                "OR", [f"{is_finite(quote(name))} IS NOT TRUE" for name in self.columns]
            )
        )
        cells_df = self._with_fills(incomplete_df, averaged=True).selectExpr(
            quote(self.key),
            "posexplode_outer(_copies[0]) AS (column_no, imputed_value)",
        )
        return attach_column_names(
            cells_df.filter("imputed_value IS NOT NULL"), self.columns
        )


@dataclass
class ChainedImputer(Fittable):
    """Fits ``burn_in`` + ``kept_sweeps`` sweeps over the incomplete columns, in ascending order of missing count.

    Missing values are imputed with least-squares predictions. With ``random_draws`` they are sampled
    from the Bayesian predictive distribution, which makes the kept sweeps a set of multiple imputations.
    """

    columns: Sequence[str]
    key: str
    burn_in: int = 10
    kept_sweeps: int = 10
    random_draws: bool = False
    seed: int = 0
    max_collected_bytes: int = MAX_COLLECTED_BYTES

    def _fit(self, df: DataFrame) -> ChainedImputerModel:
        require_columns(df, [self.key, *self.columns])
        column_stats = column_statistics(df, self.columns, ["n_missing", "mean_value"])
        if empty_columns := [
            name for name, stats in column_stats.items() if stats.mean_value is None
        ]:
            raise ValueError(f"No observed value in: {', '.join(empty_columns)}")
        means = np.array([stats.mean_value for stats in column_stats.values()])
        missing_counts = sorted(
            (stats.n_missing, column_no)
            for column_no, stats in enumerate(column_stats.values())
        )
        imputation_order = [
            column_no for n_missing, column_no in missing_counts if n_missing
        ]

        patterns = aggregate_missing_patterns(
            df, self.columns, means, self.max_collected_bytes
        )
        rng = np.random.default_rng(self.seed) if self.random_draws else None
        sweeps = [[] for _ in range(self.burn_in + self.kept_sweeps)]
        for sweep in sweeps:
            for target in imputation_order:
                sweep.append(
                    _fit_regression_step(patterns.where_observed(target), target, rng)
                )
                patterns.apply(sweep[-1])
        return ChainedImputerModel(
            self.columns, self.key, means, sweeps, self.burn_in, self.seed
        )
