"""Feature scaling based on training data statistics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from pricewright.functions.numeric import apply_transform, finite_or_null, rescale
from pricewright.functions.sql import quote
from pricewright.operators.cells import ColumnStatistics, column_statistics
from pricewright.operators.columns import require_columns, with_expressions
from pricewright.runtime.stage import Fittable, Fitted

STANDARD = "normal"
MIN_MAX = "scale01"
SCALER_KINDS = (STANDARD, MIN_MAX)

# Population skewness above which a column is treated as right-skewed.
SKEW_THRESHOLD = 0.75


@dataclass
class ScalerModel(Fitted):
    """Scales each fitted column to (x - centre) / scale, without clipping. Non-finite values become null."""

    kind: str
    centres: dict[str, float | None]
    scales: dict[str, float]

    @classmethod
    def from_statistics(
        cls, kind: str, statistics: Mapping[str, ColumnStatistics]
    ) -> ScalerModel:
        centres, scales = {}, {}
        for name, stats in statistics.items():
            if kind == STANDARD:
                centres[name], scale = stats.mean_value, stats.std_value
            else:
                centres[name], scale = (
                    stats.min_value,
                    stats.n_values and stats.max_value - stats.min_value,
                )
            scales[name] = scale or 1.0
        return cls(kind, centres, scales)

    def scaled(self, name: str) -> str:
        return rescale(
            finite_or_null(quote(name)), self.centres[name], self.scales[name]
        )

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.centres)
        return with_expressions(df, {name: self.scaled(name) for name in self.centres})


@dataclass
class Scaler(Fittable):
    """Fits the mean and population standard deviation (``normal``) or the minimum and range (``scale01``).

    Constant columns become 0 and columns without finite values become null. MLlib's scalers differ:
    they use the sample standard deviation, and min-max scaling maps a constant column to 0.5.
    """

    columns: Sequence[str]
    kind: str = STANDARD

    def _fit(self, df: DataFrame) -> ScalerModel:
        if self.kind not in SCALER_KINDS:
            raise ValueError(
                f"Unknown scaler {self.kind!r}; choose from {', '.join(SCALER_KINDS)}"
            )
        require_columns(df, self.columns)
        stat_names = (
            ("mean_value", "std_value")
            if self.kind == STANDARD
            else ("n_values", "min_value", "max_value")
        )
        return ScalerModel.from_statistics(
            self.kind, column_statistics(df, self.columns, stat_names)
        )


@dataclass
class DeskewerModel(Fitted):
    """Applies log1p to the skewed columns and rescales the rest."""

    skewed: Sequence[str]
    scaler: ScalerModel

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.skewed)
        log_exprs = {
            name: apply_transform("log", finite_or_null(quote(name)))
            for name in self.skewed
        }
        return with_expressions(self.scaler.transform(df), log_exprs)


@dataclass
class Deskewer(Fittable):
    """Detects right-skewed columns and fits a min-max scaler on the rest."""

    columns: Sequence[str]
    threshold: float = SKEW_THRESHOLD

    def _fit(self, df: DataFrame) -> DeskewerModel:
        statistics = column_statistics(
            df, self.columns, ("n_values", "min_value", "max_value", "skew_value")
        )
        skewness = {
            name: stats.skew_value
            for name, stats in statistics.items()
            if stats.skew_value is not None
        }
        skewed_columns = [
            name for name, skew in skewness.items() if skew > self.threshold
        ]
        scaler_stats = {
            name: stats
            for name, stats in statistics.items()
            if name not in skewed_columns
        }
        return DeskewerModel(
            skewed_columns, ScalerModel.from_statistics(MIN_MAX, scaler_stats)
        )
